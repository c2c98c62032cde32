"""Table profile, numeric downcast plan and the good-session readout against
brute-force versions computed with pandas and plain Python."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from kestrel.plans import app, tickets
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]
INT_RANGES = [("tinyint", 2 ** 7), ("smallint", 2 ** 15), ("int", 2 ** 31), ("bigint", 2 ** 63)]


def _table(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir()}/{folder}/{name}.parquet").to_pandas()


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_profile(spark, folder):
    raw = _table(folder, "ticket_orders")
    got = {r["column"]: r for r in tickets.table_profile(spark, f"{data_dir()}/{folder}").collect()}
    assert set(got) == set(raw.columns)
    for name in raw.columns:
        values = raw[name]
        present = values.notna()
        row = got[name]
        assert row["rows"] == len(raw)
        assert row["non_null"] == int(present.sum()), name
        assert row["distinct"] == values[present].nunique(), name


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_downcast_plan(spark, folder):
    raw = _table(folder, "ticket_orders")
    root = f"{data_dir()}/{folder}"
    got = {r["column"]: r for r in tickets.column_downcast_plan(spark, root).collect()}
    schema = {f.name: f.dataType.simpleString() for f in spark.read.parquet(f"{root}/ticket_orders.parquet").schema}
    numeric = [c for c, t in schema.items() if t in ("tinyint", "smallint", "int", "bigint", "float", "double")]
    assert set(got) == set(numeric)
    for name in numeric:
        values = raw[name].dropna()
        row = got[name]
        if values.empty:
            assert row["narrowest"] == schema[name]
            continue
        lo, hi = float(values.min()), float(values.max())
        assert (row["min"], row["max"]) == (pytest.approx(lo), pytest.approx(hi))
        if schema[name] in ("float", "double"):
            as_double = values.to_numpy(dtype=np.float64)
            same = np.array_equal(as_double.astype(np.float32).astype(np.float64), as_double, equal_nan=True)
            want = "float" if same else "double"
        else:
            want = next(t for t, half in INT_RANGES if -half <= int(values.min()) and int(values.max()) < half)
        assert row["narrowest"] == want, name


@pytest.mark.parametrize("folder", FOLDERS)
def test_good_session_readout(spark, folder):
    s = _table(folder, "app_sessions")
    s = s[s["test_group"].isin(["A", "B"])]
    n = s.groupby("test_group").size()
    good = s[s["page_counter"] >= 4].groupby("test_group").size()
    n_a, n_b = int(n.get("A", 0)), int(n.get("B", 0))
    g_a, g_b = int(good.get("A", 0)), int(good.get("B", 0))
    got = app.app_good_session_readout(spark, f"{data_dir()}/{folder}").collect()[0]
    assert (got["n_a"], got["n_b"], got["good_a"], got["good_b"]) == (n_a, n_b, g_a, g_b)
    share_a, share_b = g_a / n_a, g_b / n_b
    assert got["share_a"] == pytest.approx(share_a)
    assert got["gap_points"] == pytest.approx(abs(share_a - share_b) * 100)
    assert got["adequate"] == all(v > 10 for v in (g_a, n_a - g_a, g_b, n_b - g_b))
    pooled = (g_a + g_b) / (n_a + n_b)
    z = (share_a - share_b) / math.sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b))
    p = NormalDist().cdf(z)
    assert got["z_statistic"] == pytest.approx(z, rel=1e-9)
    assert got["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-12)
    assert got["reject"] == (p < 0.05)


def test_table_profile_of_empty_table_and_signed_zero(spark):
    from kestrel.operators.profile import profile_table
    df = spark.createDataFrame([(0.0, "a"), (-0.0, "a"), (float("nan"), None), (None, "b")], "x double, s string")
    got = {r["column"]: tuple(r)[1:] for r in profile_table(df).collect()}
    assert got == {"x": ("double", 4, 2, 2), "s": ("string", 4, 3, 2)}
    empty = {r["column"]: tuple(r)[1:] for r in profile_table(df.limit(0)).collect()}
    assert empty == {"x": ("double", 0, 0, 0), "s": ("string", 0, 0, 0)}
