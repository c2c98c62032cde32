"""Ride and app-test queries whose statistics have no SQL form, against
brute-force versions: samples from SQL over the same tables, statistics
worked out in plain Python."""

from __future__ import annotations

import math
from statistics import fmean, stdev

import pytest

from kestrel.plans import app
from tests import reference_math as ref
from tests.conftest import data_dir
from tests.duck import run_sql

FOLDERS = ["sf0.001", "odd"]

RIDES_SQL = """
WITH r AS (SELECT DISTINCT * FROM riders)
SELECT r.subscription_type, rides.duration, rides.distance FROM rides JOIN r USING (user_id)"""

DAILY_SESSIONS_SQL = """
SELECT test_group, count(DISTINCT session_id) AS daily FROM app_sessions
WHERE test_group IS NOT NULL GROUP BY test_group, session_date"""


def _samples(root: str, sql: str, value: int):
    _, rows = run_sql(root, sql)
    out: dict[str, list[float]] = {}
    for row in rows:
        out.setdefault(row[0], []).append(float(row[value]))
    return out


def _pooled_t(a: list[float], b: list[float]):
    n_a, n_b = len(a), len(b)
    dof = n_a + n_b - 2
    pooled = ((n_a - 1) * stdev(a) ** 2 + (n_b - 1) * stdev(b) ** 2) / dof
    if pooled <= 0:
        return None, None
    return (fmean(a) - fmean(b)) / math.sqrt(pooled * (1 / n_a + 1 / n_b)), dof


def _check_two_sample(got, a, b, two_sided: bool):
    assert (got["n_a"], got["n_b"]) == (len(a), len(b))
    assert got["mean_a"] == pytest.approx(fmean(a), rel=1e-9)
    assert got["mean_b"] == pytest.approx(fmean(b), rel=1e-9)
    t, dof = _pooled_t(a, b)
    if t is None:
        assert got["t_statistic"] is None and got["p_value"] is None
        return
    p = 2 * ref.t_sf(abs(t), dof) if two_sided else ref.t_sf(t, dof)
    assert got["t_statistic"] == pytest.approx(t, rel=1e-9)
    assert got["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-12)
    assert got["reject"] == (p < 0.05)


@pytest.mark.parametrize("folder", FOLDERS)
def test_app_daily_volume_test(spark, folder):
    root = f"{data_dir()}/{folder}"
    daily = _samples(root, DAILY_SESSIONS_SQL, 1)
    got = app.app_daily_volume_test(spark, root).collect()[0]
    _check_two_sample(got, daily.get("A", []), daily.get("B", []), two_sided=True)
