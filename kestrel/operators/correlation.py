"""The phi-K correlation between columns of mixed types.

phi-K (Baak, Koopman, Snoek and Klous, 2020) measures the association of two
variables of any type (categorical, ordinal or interval) on the scale of a
Pearson correlation.  Interval columns are cut into equal-width bins; for
each pair of columns the contingency table of the two codes gives an
observed chi-square.  phi-K is the correlation rho of a bivariate normal
distribution, discretised on cut points that reproduce the two observed
marginals, whose chi-square against independence equals the observed one
(less the number of degrees of freedom, the chi-square that noise alone
produces on average; a result at or below that level is 0).

The data work is Spark's: one pass finds the interval ranges, one grouped
aggregate counts every pair's contingency cells (the rows are exploded into
one entry per pair, combined map-side).  Only the solve for rho runs in
Python, per pair in ``applyInPandas``, on a group of at most bins x bins
cells whatever the table's size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators._util import with_row

DEFAULT_BINS = 10

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(48)
_CUT = 8.0


def _erf(x: np.ndarray) -> np.ndarray:
    """erf with absolute error below 1.2e-7 (Numerical Recipes' erfc fit)."""
    z = np.abs(x)
    t = 1.0 / (1.0 + 0.5 * z)
    poly = (-z * z - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418 + t * (
        -0.18628806 + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587 + t * (
            -0.82215223 + t * 0.17087277)))))))))
    erfc = t * np.exp(poly)
    return np.where(x >= 0, 1.0 - erfc, erfc - 1.0)


def _phi_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _erf(x / math.sqrt(2.0)))


def _normal_cuts(weights: np.ndarray) -> np.ndarray:
    """Cut points on the standard normal scale that give cells of these shares."""
    from statistics import NormalDist
    cum = np.cumsum(weights)[:-1] / weights.sum()
    inner = [NormalDist().inv_cdf(min(max(c, 1e-12), 1 - 1e-12)) for c in cum]
    return np.array([-_CUT, *inner, _CUT])


def _cell_probabilities(rho: float, xcuts: np.ndarray, ycuts: np.ndarray) -> np.ndarray:
    """P(cell i, j) of a standard bivariate normal with correlation rho: for
    each x cell, Gauss-Legendre integration of phi(x) times the conditional
    probability of each y cell, all cells at once."""
    s = math.sqrt(max(1.0 - rho * rho, 1e-12))
    a, b = xcuts[:-1, None], xcuts[1:, None]
    x = 0.5 * (b - a) * _NODES[None, :] + 0.5 * (a + b)
    w = 0.5 * (b - a) * _WEIGHTS[None, :] * np.exp(-0.5 * x * x) / math.sqrt(2 * math.pi)
    cdf = _phi_cdf((ycuts[None, None, :] - rho * x[:, :, None]) / s)
    return np.einsum("ik,ikj->ij", w, np.diff(cdf, axis=2))


def _chi2_of_rho(rho, xcuts, ycuts, expected_share, n):
    p = _cell_probabilities(rho, xcuts, ycuts)
    return float(n * (((p - expected_share) ** 2) / expected_share).sum())


def phik_from_table(table: np.ndarray) -> tuple[float, float, int, int]:
    """(phik, chi2, dof, n) of a contingency table of counts."""
    table = table[table.sum(axis=1) > 0][:, table.sum(axis=0) > 0]
    n = int(table.sum())
    r, c = table.shape
    if r < 2 or c < 2:
        return float("nan"), 0.0, 0, n
    rows, cols = table.sum(axis=1), table.sum(axis=0)
    expected = np.outer(rows, cols) / n
    chi2 = float(((table - expected) ** 2 / expected).sum())
    dof = (r - 1) * (c - 1)
    target = chi2 - dof
    if target <= 0:
        return 0.0, chi2, dof, n
    xcuts, ycuts = _normal_cuts(rows), _normal_cuts(cols)
    share = np.outer(rows / n, cols / n)
    lo, hi = 0.0, 0.9999
    if _chi2_of_rho(hi, xcuts, ycuts, share, n) <= target:
        return 1.0, chi2, dof, n
    for _ in range(50):
        mid = 0.5 * (lo + hi)
        if _chi2_of_rho(mid, xcuts, ycuts, share, n) < target:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi), chi2, dof, n


_RESULT = T.StructType([
    T.StructField("column_a", T.StringType()), T.StructField("column_b", T.StringType()),
    T.StructField("phik", T.DoubleType()), T.StructField("chi2", T.DoubleType()),
    T.StructField("dof", T.LongType()), T.StructField("n", T.LongType())])


def _solve(cells: pd.DataFrame) -> pd.DataFrame:
    xs = {v: i for i, v in enumerate(sorted(cells["code_a"].unique()))}
    ys = {v: i for i, v in enumerate(sorted(cells["code_b"].unique()))}
    table = np.zeros((len(xs), len(ys)))
    for a, b, cnt in zip(cells["code_a"], cells["code_b"], cells["cnt"]):
        table[xs[a], ys[b]] += cnt
    phik, chi2, dof, n = phik_from_table(table)
    a, b = cells["column_a"].iloc[0], cells["column_b"].iloc[0]
    return pd.DataFrame({"column_a": [a, b], "column_b": [b, a], "phik": [phik, phik],
                         "chi2": [chi2, chi2], "dof": [dof, dof], "n": [n, n]})


def phik_matrix(df: DataFrame, interval: Sequence[str], categorical: Sequence[str] = (),
                bins: int = DEFAULT_BINS) -> DataFrame:
    """phi-K of every pair of the given columns, both orders and the diagonal
    (1.0): rows of (column_a, column_b, phik, chi2, dof, n).  Rows where
    either column of a pair is missing are left out of that pair."""
    interval, categorical = list(interval), list(categorical)
    names = interval + categorical
    if interval:
        ranges = df.agg(*[F.min(F.col(c).cast("double")).alias(f"_lo_{c}") for c in interval],
                        *[F.max(F.col(c).cast("double")).alias(f"_hi_{c}") for c in interval])
        staged = with_row(df, ranges)
    else:
        staged = df
    codes = []
    for c in interval:
        v = F.col(c).cast("double")
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        code = F.when(v.isNull() | F.isnan(v), F.lit(None)).when(hi == lo, F.lit(0)).otherwise(
            F.least(F.floor((v - lo) * bins / (hi - lo)), F.lit(bins - 1))).cast("string")
        codes.append(code.alias(c))
    codes += [F.col(c).cast("string").alias(c) for c in categorical]
    coded = staged.select(*codes)
    pairs = list(combinations(names, 2))
    entries = F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                 F.col(a).alias("code_a"), F.col(b).alias("code_b")) for a, b in pairs]))
    cells = (coded.select(entries.alias("_e")).select("_e.*")
             .where(F.col("code_a").isNotNull() & F.col("code_b").isNotNull())
             .groupBy("column_a", "column_b", "code_a", "code_b").agg(F.count("*").alias("cnt")))
    solved = cells.groupBy("column_a", "column_b").applyInPandas(_solve, _RESULT)
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in names])
    diagonal = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_a"), F.lit(c).alias("column_b"), F.lit(1.0).alias("phik"),
                 F.lit(None).cast("double").alias("chi2"), F.lit(None).cast("long").alias("dof"),
                 F.col(c).cast("long").alias("n")) for c in names])).alias("_d")).select("_d.*")
    return solved.unionByName(diagonal)
