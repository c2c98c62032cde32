"""Hypothesis tests and distribution operators against brute-force versions
computed in plain Python on the same small rows (NULL, NaN, ties and values
of other groups included)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions.probability import norm_cdf, norm_ppf, t_sf
from kestrel.operators.experiments import rate_readout
from tests import reference_math as ref


def _two_groups(spark, seed=7):
    rnd = random.Random(seed)
    rows = [("a", float(round(rnd.gauss(12.0, 3.0), 1))) for _ in range(60)]
    rows += [("b", float(round(rnd.gauss(11.0, 4.0), 1))) for _ in range(45)]
    rows += [("a", None), ("b", float("nan")), ("c", 100.0), (None, 5.0)]
    return spark.createDataFrame(rows, "g string, v double"), rows


def _clean(rows, group):
    return [v for g, v in rows if g == group and v is not None and not math.isnan(v)]


def _mann_whitney_brute(a, b, alternative):
    """U of sample a with mid-ranks, normal approximation with tie and
    continuity corrections."""
    pooled = sorted(a + b)
    ranks = {}
    i = 0
    while i < len(pooled):
        j = i
        while j < len(pooled) and pooled[j] == pooled[i]:
            j += 1
        ranks[pooled[i]] = (i + 1 + j) / 2.0
        i = j
    n1, n2 = len(a), len(b)
    u = sum(ranks[x] for x in a) - n1 * (n1 + 1) / 2
    n = n1 + n2
    ties = sum(c ** 3 - c for c in (pooled.count(v) for v in set(pooled)))
    sigma = math.sqrt(n1 * n2 / 12.0 * ((n + 1) - ties / (n * (n - 1))))
    mu = n1 * n2 / 2.0
    if alternative == "greater":
        p = ref.norm_sf((u - mu - 0.5) / sigma)
    elif alternative == "less":
        p = ref.norm_sf((n1 * n2 - u - mu - 0.5) / sigma)
    else:
        p = min(1.0, 2 * ref.norm_sf((max(u, n1 * n2 - u) - mu - 0.5) / sigma))
    return u, p


def _shapiro_w_brute(xs):
    """W with Royston's coefficients (n >= 6), straight from the definition."""
    x = np.sort(np.asarray(xs, dtype=float))
    n = len(x)
    m = np.array([ref.norm_ppf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    ssumm2 = math.sqrt((m ** 2).sum())
    u = 1 / math.sqrt(n)
    c1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
    c2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
    a_n = sum(c * u ** k for k, c in enumerate(c1)) + m[-1] / ssumm2
    a_n1 = sum(c * u ** k for k, c in enumerate(c2)) + m[-2] / ssumm2
    phi = ((m ** 2).sum() - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)
    a = m / math.sqrt(phi)
    a[-1], a[-2], a[0], a[1] = a_n, a_n1, -a_n, -a_n1
    return float((a @ x) ** 2 / ((x - x.mean()) ** 2).sum())


def test_probability_columns(spark):
    ps = [1e-10, 1e-4, 0.01, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.9, 0.975, 0.99, 1 - 1e-6]
    df = spark.createDataFrame([(p,) for p in ps] + [(0.0,), (1.0,)], "p double")
    got = df.select("p", norm_ppf(F.col("p")).alias("z"),
                    norm_cdf(F.col("p") * 4 - 2).alias("c"),
                    t_sf(F.col("p") * 6 - 3, F.lit(7)).alias("t")).collect()
    for r in got:
        if r.p in (0.0, 1.0):
            assert r.z is None
            continue
        assert r.z == pytest.approx(ref.norm_ppf(r.p), rel=1e-12, abs=1e-12)
        assert r.c == pytest.approx(ref.norm_cdf(r.p * 4 - 2), rel=1e-12)
        assert r.t == pytest.approx(ref.t_sf(r.p * 6 - 3, 7), rel=1e-9)


def test_rate_readout_z_test(spark):
    rows = [("A", 1)] * 120 + [("A", 0)] * 380 + [("B", 1)] * 150 + [("B", 0)] * 350 + [("C", 1)] * 9
    df = spark.createDataFrame(rows, "arm string, good int")
    got = rate_readout(df, "arm", "good", alternative="less").collect()[0]
    pa, pb = 120 / 500, 150 / 500
    pooled = 270 / 1000
    z = (pa - pb) / math.sqrt(pooled * (1 - pooled) * (2 / 500))
    assert (got.n_a, got.n_b, got.good_a, got.good_b) == (500, 500, 120, 150)
    assert got.z_statistic == pytest.approx(z, rel=1e-12)
    assert got.p_value == pytest.approx(ref.norm_cdf(z), rel=1e-9)
    assert got.gap_points == pytest.approx(6.0) and got.adequate
