"""Clustering and whitening of vectors against plain versions, over generated tables and rows made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from kestrel.llm import queries
from kestrel.llm.clustering import lower_bounds, nearest_by_pivots, squared_distances
from kestrel.llm.whitening import leading_components, whiten_vectors


@pytest.fixture(scope="module", params=["sf0.01", "odd", "made up", "few", "empty"])
def folder(request, spark, tables_dir, tmp_path_factory):
    if request.param in ("sf0.01", "odd"):
        return f"{tables_dir}/{request.param}"
    random, out = np.random.default_rng(3), str(tmp_path_factory.mktemp("vectors"))
    # invented vectors: many copies of one, whole numbers with ties, NULLs, infinite and missing entries
    rows = [(i, [float(x) for x in random.integers(-2, 3, 64)], i % 3) for i in range(300)]
    rows += [(1000 + i, [0.25] * 64, None) for i in range(200)]
    rows += [(2000, None, 1), (2001, [None] + [1.0] * 63, 1), (2002, [math.inf] + [1.0] * 63, 1), (2003, [math.nan] * 64, 1)]
    rows = {"made up": rows, "few": rows[:3] + rows[-4:], "empty": []}[request.param]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").write.parquet(f"{out}/embeddings.parquet")
    return out


@pytest.fixture(scope="module")
def vectors(spark, folder):
    found = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    return [(r.vec_id, [math.floor(256 * float(c)) for c in r.embedding]) for r in found
            if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)]


def test_clusters(spark, folder, vectors):
    found = {(r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256)
             for r in queries.vector_clusters(spark, folder).collect()}
    if not vectors:
        assert not found
        return
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))
    centroids, x = np.array([v for _, v in order[:40]]), np.array([v for _, v in vectors])
    for turn in range(6):
        far = ((x[:, None] - centroids) ** 2).sum(2)
        nearest = far.argmin(1)
        if turn < 5:
            for c in np.unique(nearest):
                centroids[c] = x[nearest == c].sum(0) // (nearest == c).sum()
    near, names = far.min(1), [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert found == {(v, c, d, near[nearest == c].sum(), near.sum(), names[c]) for (v, _), c, d in zip(vectors, nearest, near)}


def test_pivots_save_distances_and_never_the_nearest():
    random = np.random.default_rng(5)
    centres = random.integers(-200, 200, (20, 16))
    x = centres[random.integers(0, 20, 3000)] + random.integers(-30, 30, (3000, 16))
    pivots, targets = centres, centres + random.integers(-3, 4, centres.shape)
    targets[7] = targets[3]  # a tie
    cached = np.sqrt(squared_distances(x, pivots)).astype(np.float32).astype(float)
    exact = squared_distances(x, targets)
    assert (lower_bounds(cached, pivots, targets) <= np.sqrt(exact)).all()
    best, near, computed = nearest_by_pivots(x, cached, pivots, targets)
    assert (best == exact.argmin(1)).all() and (near == exact.min(1)).all()
    assert computed < 0.2 * exact.size


def test_distances_beyond_double_precision():
    x = np.array([[1 << 27, 3], [-(1 << 27), 5]])
    assert squared_distances(x, x).tolist() == [[0, (1 << 56) + 4], [(1 << 56) + 4, 0]]


def test_whitened_vectors(spark, folder, vectors):
    found = queries.whitened_vectors(spark, folder).collect()
    assert len(found) == 4 * len(vectors)
    if not vectors:
        return
    fit = np.unique(np.array([v for _, v in vectors]), axis=0)
    n, sums = len(fit), [int(s) for s in fit.sum(0)]
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    by_id = dict(vectors)
    for component in range(1, 5):
        rows = sorted((r for r in found if r.component == component), key=lambda r: (r.vec_id, r.deviation))
        e = values[component - 1]
        if e < 1e-9 * values[0]:  # fewer distinct vectors than components
            assert all(r.whitened is None for r in rows)
            continue
        x = np.array([by_id[r.vec_id] for r in rows])
        expected = (x - fit.mean(0)) @ directions[:, component - 1] / np.sqrt(e)
        got = np.array([r.whitened for r in rows])
        assert min(abs(got - expected).max(), abs(got + expected).max()) < 1e-8
        for r, v in zip(rows, x.tolist()):
            assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(v, sums))
            assert r.explained == pytest.approx(e / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_components_of_matrices_with_equal_eigenvalues():
    random = np.random.default_rng(7)
    q = np.linalg.qr(random.normal(size=(30, 30)))[0]
    for values in ([3, 2, 1], [5, 5, 5, 1], [2, 2, 2], [0, 0], [1, 0, 0, 0], [9] * 10 + [4] * 10 + [1e-9] * 10):
        basis = q if len(values) == 30 else np.eye(len(values))
        a = (basis * np.array(values, float)) @ basis.T
        found, directions = leading_components(a, len(values))
        assert np.allclose(found, values, atol=1e-13) and np.allclose(a @ directions, directions * found, atol=1e-12)
        assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)


def test_vectors_of_several_lengths_are_refused(spark):
    mixed = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="lengths"):
        whiten_vectors(mixed, 1)
