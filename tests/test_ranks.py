"""Distributed ranks, row numbers, quantiles and previous-row values against
plain Python."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.operators.quantiles import exact_quantiles
from kestrel.operators.ranks import ntile_of_row, row_numbers, value_ranks
from kestrel.operators.sequence import previous_values
from tests import reference_math as ref


def _grouped_values(seed=1):
    rnd = random.Random(seed)
    rows = []
    for g, n in (("hot", 500), ("mid", 40), ("one", 1)):
        rows += [(g, float(rnd.randint(0, 60))) for _ in range(n)]
    rows += [("mid", None), (None, 3.0), (None, 3.0), (None, 1.0)]
    return rows


def test_value_ranks(spark):
    rows = _grouped_values()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.v): r for r in value_ranks(df, "v", by="g").collect()}
    for (g, v), r in got.items():
        xs = [x for gg, x in rows if gg == g and x is not None]
        assert r.n == xs.count(v)
        assert r.below == sum(1 for x in xs if x < v)
        assert r.total == len(xs)
        assert r.mid_rank == pytest.approx(r.below + (r.n + 1) / 2)


def test_exact_quantiles(spark):
    rows = _grouped_values(2)
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    lin = {r.g: r for r in exact_quantiles(df, "v", probs, by="g").collect()}
    disc = {r.g: r for r in exact_quantiles(df, "v", probs, by="g", method="disc").collect()}
    for g in ("hot", "mid", "one", None):
        xs = [x for gg, x in rows if gg == g and x is not None]
        for name, p in probs.items():
            assert getattr(lin[g], name) == pytest.approx(ref.linear_quantile(xs, p))
            assert getattr(disc[g], name) == pytest.approx(ref.discrete_quantile(xs, p))


def test_row_numbers_and_ntile(spark):
    rnd = random.Random(4)
    rows = [(f"u{i:03d}", float(rnd.randint(1, 9))) for i in range(101)]
    df = spark.createDataFrame(rows, "id string, gap double")
    got = row_numbers(df, [("gap", "desc"), "id"], name="rn") \
        .withColumn("tier", ntile_of_row("rn", "rn_of", 3)).collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    want = {r[0]: i + 1 for i, r in enumerate(order)}
    assert {r.id: r.rn for r in got} == want
    assert all(r.rn_of == 101 for r in got)
    tiers = pd.Series({r.id: r.tier for r in got})
    assert sorted(tiers.value_counts().tolist()) == [33, 34, 34]
    assert tiers[order[0][0]] == 1 and tiers[order[-1][0]] == 3
    assert tiers[order[33][0]] == 1 and tiers[order[34][0]] == 2


def test_quantiles_follow_a_replaced_file(spark, tmp_path):
    path, found = str(tmp_path / "values"), []
    for values in ([1.0, 2.0, 3.0], [7.0, 8.0, 9.0]):
        spark.createDataFrame([(v,) for v in values], "v double").write.mode("overwrite").parquet(path)
        found.append(exact_quantiles(spark.read.parquet(path), "v", {"median": 0.5}).first().median)
    assert found == [2.0, 8.0]
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().isEmpty()


def test_previous_values_cross_day_boundaries(spark):
    rows = [("u1", "2025-06-01 10:00:00", 1), ("u1", "2025-06-01 12:00:00", 2),
            ("u1", "2025-06-03 09:00:00", 3), ("u1", "2025-06-03 09:30:00", 4),
            ("u2", "2025-06-02 00:00:00", 5), (None, "2025-06-01 00:00:00", 6),
            (None, "2025-06-05 00:00:00", 7)]
    df = spark.createDataFrame(rows, "u string, ts string, k int") \
        .withColumn("ts", F.to_timestamp("ts"))
    got = previous_values(df, "u", ["ts", "k"], ["ts", "k"], F.to_date("ts"))
    prev = {r.k: r.prev_k for r in got.collect()}
    assert prev == {1: None, 2: 1, 3: 2, 4: 3, 5: None, 6: None, 7: 6}


def test_previous_values_hot_entity_matches_brute_force(spark):
    rnd = random.Random(11)
    rows, k = [], 0
    for user, count in (("hot", 600), ("a", 300), ("b", 250), (None, 50)):
        for _ in range(count):
            k += 1
            # a few repeated timestamps per user, ordered by k among themselves
            minute = rnd.randrange(0, 60 * 24 * 40, 7)
            rows.append((user, "2025-06-01 00:00:00", minute, k))
    df = (spark.createDataFrame(rows, "u string, base string, minute int, k int")
          .withColumn("ts", F.to_timestamp("base") + F.make_interval(mins=F.col("minute")))
          .select("u", "ts", "k"))
    got = previous_values(df, "u", ["ts", "k"], ["k"], F.to_date("ts"))
    prev = {r.k: r.prev_k for r in got.collect()}
    want = {}
    by_user: dict = {}
    for user, _, minute, key in rows:
        by_user.setdefault(user, []).append((minute, key))
    for events in by_user.values():
        events.sort()
        for i, (_, key) in enumerate(events):
            want[key] = events[i - 1][1] if i else None
    assert prev == want
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "_seq_bucket" in plan
