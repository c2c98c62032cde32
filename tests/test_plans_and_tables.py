"""Test plans by the power of the t-test, pivots over values found in the data, and tables in narrow types."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.functions.power import t_tail, t_test_power, t_test_sample_size
from kestrel.plans.app import app_segment_test_plan
from kestrel.plans.tickets import ticket_order_compaction


def test_known_sample_sizes_and_tails():
    # widely published sizes for power 0.8 at level 0.05 (Cohen 1988, table 2.4.1, and later exact tables)
    assert [t_test_sample_size(d) for d in (0.2, 0.5, 0.8, 1.0)] == [394, 64, 26, 17]
    assert t_test_power(64, 0.5) == pytest.approx(0.8015, abs=1e-4)
    # quantiles of Student's t from printed tables
    for t, freedom in ((12.7062, 1), (4.30265, 2), (2.22814, 10), (1.98397, 100)):
        assert t_tail(t, freedom) == pytest.approx(0.025, abs=1e-6)
    assert t_test_sample_size(50.0) == 2


def test_segment_plan_matches_plain_python(spark, tables_dir):
    root = f"{tables_dir}/sf0.001"
    rows = {r.session_id: r for r in spark.read.parquet(f"{root}/app_sessions.parquet").where(F.col("test_group").isNull()).collect()}
    segments = defaultdict(list)
    for r in rows.values():
        for key in (("all", "all"), ("region", r.region), ("device", r.device)):
            segments[key].append(r)
    found = {(r.dimension, r.value): r for r in app_segment_test_plan(spark, root).collect()}
    assert set(found) == set(segments)
    for key, own in segments.items():
        days = defaultdict(set)
        for r in own:
            days[r.session_date].add(r.user_id)
        p, r = sum(x.page_counter >= 4 for x in own) / len(own), found[key]
        users = math.ceil(sum(map(len, days.values())) / len(days))
        assert (r.sessions, r.baseline, r.daily_users) == (len(own), pytest.approx(p), users)
        if 0 < p < 1:
            assert r.effect == pytest.approx(0.03 / math.sqrt(p * (1 - p)))
            assert t_test_power(r.n_per_arm, r.effect) >= 0.8 > t_test_power(r.n_per_arm - 1, r.effect)
            assert r.days == math.ceil(2 * r.n_per_arm / users)
        else:
            assert r.effect is None and r.n_per_arm is None and r.days is None


def test_compact_orders_hold_the_same_values(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/sf0.001/ticket_orders.parquet")
    compact = ticket_order_compaction(spark, f"{tables_dir}/sf0.001")
    types = dict(compact.dtypes)
    assert compact.columns == raw.columns and types["age_limit"] == types["tickets_count"] == "tinyint"
    back = compact.select(*[F.col(f.name).cast(f.dataType) for f in raw.schema])
    assert back.exceptAll(raw).isEmpty() and back.count() == raw.count()
