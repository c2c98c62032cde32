"""phi-K: known behaviour of the solve and agreement of the Spark matrix with
a plain pandas contingency computation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kestrel.operators.correlation import _cell_probabilities, _normal_cuts, phik_from_table, phik_matrix


def test_cell_probabilities_sum_and_marginals():
    rows, cols = np.array([3.0, 5.0, 2.0]), np.array([1.0, 1.0, 2.0, 4.0])
    p = _cell_probabilities(0.6, _normal_cuts(rows), _normal_cuts(cols))
    assert p.sum() == pytest.approx(1.0, abs=1e-6)
    assert p.sum(axis=1) == pytest.approx(rows / rows.sum(), abs=1e-6)
    assert p.sum(axis=0) == pytest.approx(cols / cols.sum(), abs=1e-6)


def test_independent_table_gives_zero_and_diagonal_gives_one():
    independent = np.outer([10, 20, 30], [5, 5, 10]).astype(float)
    assert phik_from_table(independent)[0] == 0.0
    assert phik_from_table(np.diag([50.0, 50.0, 50.0, 50.0]))[0] == pytest.approx(1.0, abs=1e-3)


def test_phik_recovers_a_bivariate_normal_correlation():
    rng = np.random.default_rng(1)
    for rho in (0.3, 0.7):
        xy = rng.multivariate_normal([0, 0], [[1, rho], [rho, 1]], size=40_000)
        edges = np.linspace(-4, 4, 11)
        table, _, _ = np.histogram2d(xy[:, 0], xy[:, 1], bins=[edges, edges])
        assert phik_from_table(table)[0] == pytest.approx(rho, abs=0.03)


def test_matrix_matches_pandas_contingency(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(600):
        x = rnd.uniform(0, 100)
        y = x * 2 + rnd.gauss(0, 30) if i % 7 else None
        rows.append((x, y, "a" if x > 50 else rnd.choice("bc")))
    df = spark.createDataFrame(rows, "x double, y double, g string")
    got = {(r.column_a, r.column_b): r for r in phik_matrix(df, ["x", "y"], ["g"], bins=5).collect()}
    assert len(got) == 9 and got[("x", "x")].phik == 1.0
    xs = np.array([r[0] for r in rows])
    ys = np.array([np.nan if r[1] is None else r[1] for r in rows])
    ok = ~np.isnan(ys)

    def code(v, lo, hi):
        return np.minimum(np.floor((v - lo) * 5 / (hi - lo)), 4)
    cx = code(xs[ok], xs.min(), xs.max())
    cy = code(ys[ok], np.nanmin(ys), np.nanmax(ys))
    table = np.zeros((5, 5))
    for a, b in zip(cx, cy):
        table[int(a), int(b)] += 1
    want = phik_from_table(table)
    assert got[("x", "y")].phik == pytest.approx(want[0], abs=1e-9)
    assert got[("y", "x")].phik == got[("x", "y")].phik
    assert got[("x", "y")].n == ok.sum() and got[("x", "y")].chi2 == pytest.approx(want[1])
    assert got[("x", "g")].phik > 0.5
