"""Whiten vectors: rotate them to their principal components and give each unit variance.

Spark adds up the covariance.  Its size depends on the vectors' length alone, so the components
are found from it with numpy, by spectral divide and conquer: the polar factor of the
covariance less a shift is its matrix sign, which gives the projector onto the
components with more variance than the shift.  The two subspaces are split further until
each component stands alone.  Polar factors come from dynamically weighted Halley
iterations with QR decompositions (QDWH), which need no inverse and at most a handful of steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.llm.vectors import as_integers, matrix, rows_of
from kestrel.session import new_run_dir

_EPSILON = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix by QDWH."""
    size, least = len(a), _EPSILON
    x = a / np.linalg.norm(a)
    while abs(1 - least) > 10 * _EPSILON:
        square = least * least
        d = (4 * (1 - square) / square ** 2) ** (1 / 3)
        weight = np.sqrt(1 + d) + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        least = min(1.0, least * (weight + b * square) / (1 + c * square))
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces of a symmetric matrix, that with the larger
    eigenvalues first; None if all eigenvalues are equal."""
    size = len(a)
    middle = np.trace(a) / size
    spread = np.linalg.norm(a - middle * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * _EPSILON * np.linalg.norm(a):
        return None
    # some eigenvalues lie above and some below each of these shifts; one may hit an eigenvalue
    for part in np.concatenate(([0], np.linspace(-1, 1, 2 * size + 3)[1:-1])):
        sign = polar_factor(a - (middle + part * spread / np.sqrt(size)) * np.eye(size))
        projector = (np.eye(size) + (sign + sign.T) / 2) / 2
        rank = int(round(np.trace(projector)))
        if 0 < rank < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            basis = projector @ np.random.default_rng(1).normal(size=(size, rank))
            basis = np.linalg.qr(projector @ np.linalg.qr(basis)[0], mode="complete")[0]
            return basis[:, :rank], basis[:, rank:]
    return None


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    halves = _split(a) if len(a) > 1 else None
    if halves is None:
        return np.diag(a)[:count].copy(), np.eye(len(a))[:, :count]
    values, vectors = [], []
    for basis in halves:
        if count > 0:
            block = basis.T @ a @ basis
            value, vector = leading_components((block + block.T) / 2, count)
            values, vectors, count = [*values, value], [*vectors, basis @ vector], count - len(value)
    return np.concatenate(values), np.hstack(vectors)


@dataclass
class Whitening:
    """A fitted rotation: ``n`` distinct vectors with the component sums ``sums``; the eigenvalues and
    unit eigenvectors (columns) of the leading components; their shares of the whole variance; and the
    largest difference between the covariance of the whitened vectors and the identity."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """One column for each component; NaN for one without variance."""
        mean = np.array([s / self.n for s in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.values > 0, (x - mean) @ self.vectors / np.sqrt(self.values), np.nan)


def _add_products(table: DataFrame, size: int, transform) -> np.ndarray:
    """The sum of the products of all pairs of columns of ``transform(x)``, over the rows of all tasks."""
    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = transform(matrix(batch.column(0), size))
            total = total + rows.T @ rows
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"products": rows_of(total)}).add_column(0, "i", pa.array(np.arange(len(total))))

    cells = (table.mapInArrow(products, "i long, products array<double>")
             .select("i", F.posexplode("products").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value")))
    found = cells.toArrow()  # one row for each pair of columns
    i, j, value = (found.column(c).to_numpy() for c in ("i", "j", "value"))
    out = np.zeros((i.max() + 1, i.max() + 1))
    out[i, j] = value
    return out


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit ``components`` components to the distinct vectors ``x`` of a table; None for an empty one."""
    fit = stored(vectors.select("x").distinct(), new_run_dir(vectors.sparkSession, "whitening"), "fit")
    sums = (fit.select(F.posexplode("x").alias("i", "value")).groupBy("i")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("sum")).orderBy("i").collect())
    if not sums:
        return None
    if len({r.n for r in sums}) > 1:
        raise ValueError("vectors have different lengths")
    n, size, totals = sums[0].n, len(sums), [int(r["sum"]) for r in sums]
    mean = np.array([s / n for s in totals])
    covariance = _add_products(fit, size, lambda x: x - mean) / n
    values, directions = leading_components(covariance, min(components, size))
    # rounding leaves traces of variance where there is none
    values = np.where(values > 64 * size * _EPSILON * max(values[0], 0), values, 0.0)
    variance = np.trace(covariance)
    fitted = Whitening(n, totals, values, directions, values / variance if variance > 0 else np.full(len(values), np.nan), None)
    real = int((values > 0).sum())
    if real:
        spread = _add_products(fit, size, lambda x: fitted.whiten(x)[:, :real]) / n
        fitted.identity_error = float(abs(spread - np.eye(real)).max())
    return fitted


def whiten_vectors(table: DataFrame, components: int, vector: str = "embedding") -> DataFrame:
    """Whitened vectors, one row for each vector and component: ``vec_id, component, n, deviation, whitened, explained,
    identity_error``.

    Vectors count as floor(256 * component); the fit uses each distinct one once, ``n`` in all.  Components are numbered
    from 1 by falling variance; ``explained`` is a component's share of it.  ``deviation`` is the exact squared distance
    of ``n`` times the vector from the sum of the fit, NULL when beyond 64 bits.  A component without variance is NULL.

    Vectors that are NULL or hold NULL, NaN or infinite entries are left out; others must have one length.  Repeated rows
    give repeated results; extra columns are ignored; an empty table gives no rows."""
    vectors = as_integers(table, vector).filter(F.size("x") > 0)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        return table.sparkSession.createDataFrame([], schema)
    size, sums, n = len(fitted.sums), fitted.sums, fitted.n

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), size)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "squares": (x.astype(np.int64) ** 2).sum(1),
                                              "x": batch.column(1), "whitened": rows_of(fitted.whiten(x))})

    exact = lambda value: F.lit(Decimal(value)).cast("decimal(38,0)")
    # |n x - S|^2 = n^2 |x|^2 - 2 n x.S + |S|^2, in decimals, which 64 bits would not hold
    totals = F.array(*[F.lit(s).cast("decimal(20,0)") for s in sums])
    product = F.aggregate(F.zip_with("x", totals, lambda a, b: (a * b).cast("decimal(38,0)")), exact(0),
                          lambda a, b: (a + b).cast("decimal(38,0)"))
    deviation = (exact(n * n) * F.col("squares") - exact(2 * n) * product + exact(sum(s * s for s in sums))).try_cast("long")
    spread = vectors.mapInArrow(apply, "vec_id long, squares long, x array<int>, whitened array<double>").select(
        "vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return spread.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.when(~F.isnan("whitened"), F.col("whitened")).alias("whitened"), F.nanvl(shares[F.col("at")], F.lit(None)).alias("explained"),
        F.lit(fitted.identity_error).cast("double").alias("identity_error"))
