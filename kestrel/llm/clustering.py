"""Cluster vectors around centroids, skipping distances that pivots rule out.

Ptolemy's inequality bounds the distance of a vector x and a centroid c from below by the
distances of both to two pivots p and q: d(x, c) d(p, q) >= |d(x, p) d(c, q) - d(x, q) d(c, p)|.
The centroids after the first round are the pivots.  Each vector's distances to them are stored once.
In later rounds a centroid is still near its own pivot, where the bound is sharp, so
most distances need not be computed.  Those that the bounds leave are computed in
integers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.llm.vectors import as_integers, matrix, rows_of
from kestrel.session import new_run_dir

#: Pivot distances are stored with 24 bits; bounds give way by more than that loses.
SLACK = 4e-7
#: Vectors handled at once in a task.
BLOCK = 4096

Nearest = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row of ``x`` to every centroid."""
    largest = max(abs(x).max(initial=0), abs(centroids).max(initial=0))
    if 4 * x.shape[1] * int(largest) ** 2 < 1 << 53:  # doubles are exact and faster
        x, centroids = x.astype(float), centroids.astype(float)
    else:
        x, centroids = x.astype(np.int64), centroids.astype(np.int64)
    return ((x * x).sum(1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(1)).astype(np.int64)


def lower_bounds(cached: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Lower bounds of the distances of vectors to ``centroids`` from their distances to ``pivots``.

    Each centroid uses its own pivot with the two pivots farthest from it."""
    between = np.sqrt(squared_distances(pivots, pivots))
    moved = np.sqrt(squared_distances(centroids, pivots))
    own = np.arange(len(centroids))
    best = np.zeros((len(cached), len(centroids)))
    for partner in np.argsort(-between, axis=1, kind="stable")[:, :2].T:
        apart = between[own, partner]
        left, right = cached * moved[own, partner], cached[:, partner] * moved[own, own]
        with np.errstate(divide="ignore", invalid="ignore"):
            bound = (abs(left - right) - SLACK * (left + right)) / apart
        best = np.maximum(best, np.where(apart > 0, bound, 0))
    return best * (1 - SLACK)


def nearest_by_pivots(x: np.ndarray, cached: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (ties: the smaller number), its squared distance, and how many
    distances were computed."""
    guess, rows = cached.argmin(1), np.arange(len(x))
    near = np.empty(len(x), np.int64)
    for c in np.unique(guess):
        near[guess == c] = squared_distances(x[guess == c], centroids[c:c + 1])[:, 0]
    possible = lower_bounds(cached, pivots, centroids) <= np.sqrt(near)[:, None]
    possible[rows, guess] = False
    best, computed = guess.copy(), len(x) + int(possible.sum())
    for c in np.flatnonzero(possible.any(0)):
        at = np.flatnonzero(possible[:, c])
        found = squared_distances(x[at], centroids[c:c + 1])[:, 0]
        better = (found < near[at]) | ((found == near[at]) & (c < best[at]))
        near[at[better]], best[at[better]] = found[better], c
    return best, near, computed


def _sums(batches: Iterable[pa.RecordBatch], nearest: Nearest, k: int, size: int) -> Iterator[pa.RecordBatch]:
    sums, count = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
    for batch in batches:
        x = matrix(batch.column(0), size)
        for start in range(0, len(x), BLOCK):
            part = x[start:start + BLOCK]
            cluster = nearest(part, batch.slice(start, BLOCK))
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            sums[found] += np.add.reduceat(part[order].astype(np.int64), first, axis=0)
            count += np.bincount(cluster, minlength=k)
    some = np.flatnonzero(count)
    yield pa.RecordBatch.from_pydict({"cluster": some, "n": count[some], "sums": rows_of(sums[some])})


def _means(vectors: DataFrame, nearest: Nearest, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the rounded-down means of their vectors; those without vectors stay."""
    k, size = centroids.shape
    parts = vectors.mapInArrow(lambda b: _sums(b, nearest, k, size), "cluster long, n long, sums array<long>")
    total = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    found = (parts.select("cluster", "n", F.posexplode("sums").alias("at", "value")).groupBy("cluster", "at")
             .agg(total("n").alias("n"), total("value").alias("value")).collect())
    moved = centroids.copy()
    for r in found:  # one row for each centroid and dimension
        moved[r.cluster, r.at] = int(r.value) // int(r.n)
    return moved


def cluster_vectors(table: DataFrame, first: list, rounds: int = 5, vector: str = "embedding", size: int = 64,
                    k: int = 40) -> tuple[DataFrame, np.ndarray]:
    """Lloyd's algorithm in exact integers.  Returns ``vec_id, cluster, distance`` for each vector, and the
    centroids.

    Vectors with exactly ``size`` components, none of them NULL or not finite, take part, as
    floor(256 * component).  The first centroids are the ``k`` vectors that come first when ordered by the columns
    ``first`` (ties: by their components); with fewer vectors there are fewer.  Distances are squared and
    Euclidean.  Repeated rows count each; extra columns are ignored; an empty table gives no rows."""
    folder = new_run_dir(table.sparkSession, "clusters")
    vectors = as_integers(table.filter(F.size(vector) == size), vector)
    start = vectors.orderBy(*first, "x").limit(k).collect()
    schema = "vec_id long, cluster int, distance long"
    if not start:
        return table.sparkSession.createDataFrame([], schema), np.empty((0, size), np.int64)
    centroids = np.array([r.x for r in start], np.int64)
    pivots = _means(vectors.select("x"), lambda x, _: squared_distances(x, centroids).argmin(1), centroids)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = np.sqrt(squared_distances(matrix(batch.column(1), size), pivots)).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "x": batch.column(1), "pivots": rows_of(far)})

    def by_pivots(targets: np.ndarray) -> Callable[[np.ndarray, pa.RecordBatch], tuple[np.ndarray, np.ndarray, int]]:
        return lambda x, batch: nearest_by_pivots(x, matrix(batch.column(1), len(pivots)).astype(float), pivots, targets)

    cached = stored(vectors.mapInArrow(measure, "vec_id long, x array<int>, pivots array<float>"), folder, "vectors")
    centroids = pivots
    for _ in range(rounds - 1):
        search = by_pivots(centroids)
        centroids = _means(cached.select("x", "pivots"), lambda x, batch, search=search: search(x, batch)[0], centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = by_pivots(centroids)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                cluster, distance, _ = search(matrix(part.column(0), size), part)
                yield pa.RecordBatch.from_pydict({"vec_id": part.column(2), "cluster": cluster.astype(np.int32), "distance": distance})

    return stored(cached.select("x", "pivots", "vec_id").mapInArrow(assign, schema), folder, "clusters"), centroids
