"""Relational building blocks the analyses rely on, checked for the semantics
they must keep: NULL keys in joins and groups, anti joins against NOT IN,
full-outer alignment, pivots and crosstabs with zero cells, NULL placement
in sorts, head and tail, union distinct, ntile with a tie-break, and the
date and rounding rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.functions.dates import add_days, weekday
from kestrel.functions.numeric import round_half_away, round_half_even
from kestrel.operators._util import null_safe_join


def test_null_keys_in_joins_and_groups(spark):
    left = spark.createDataFrame([(1, "a"), (None, "n"), (2, "b")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (None, "y")], "k int, r string")
    inner = sorted((r.l, r.r) for r in left.join(right, "k").collect())
    assert inner == [("a", "x")]
    safe = sorted((r.l, r.r) for r in null_safe_join(left, right, ["k"]).collect())
    assert safe == [("a", "x"), ("n", "y")]
    groups = {r.k: r.c for r in left.groupBy("k").agg(F.count("*").alias("c")).collect()}
    assert groups == {1: 1, None: 1, 2: 1}


def test_anti_join_is_not_emptied_by_null(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    right = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r.k for r in left.join(right, "k", "left_anti").collect()) == [2, 3]
    left.createOrReplaceTempView("l_keys")
    right.createOrReplaceTempView("r_keys")
    assert spark.sql("SELECT k FROM l_keys WHERE k NOT IN (SELECT k FROM r_keys)").count() == 0


def test_full_outer_alignment(spark):
    a = spark.createDataFrame([(1, 10), (2, 20)], "month int, opened int")
    b = spark.createDataFrame([(2, 5), (3, 7)], "month int, closed int")
    got = sorted(tuple(r) for r in a.join(b, "month", "full_outer")
                 .select("month", F.coalesce("opened", F.lit(0)), F.coalesce("closed", F.lit(0))).collect())
    assert got == [(1, 10, 0), (2, 20, 5), (3, 0, 7)]


def test_pivot_and_crosstab_fill_zero(spark):
    df = spark.createDataFrame([("u1", "mobile"), ("u1", "mobile"), ("u2", "desktop"), ("u3", "mobile")],
                               "user string, device string")
    wide = df.groupBy("user").pivot("device", ["mobile", "desktop"]).count().fillna(0)
    got = {r.user: (r.mobile, r.desktop) for r in wide.collect()}
    assert got == {"u1": (2, 0), "u2": (0, 1), "u3": (1, 0)}


def test_first_non_null_by_order(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, "x"), ("a", 3, "y"), ("b", 1, None)],
                               "g string, t int, v string")
    got = {r.g: r.v for r in df.groupBy("g").agg(
        F.min_by("v", F.when(F.col("v").isNotNull(), F.col("t"))).alias("v")).collect()}
    assert got == {"a": "x", "b": None}


def test_sort_null_placement_head_and_tail(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (2,)], "v int")
    assert [r.v for r in df.orderBy(F.col("v").asc_nulls_last()).collect()] == [1, 2, 3, None]
    assert [r.v for r in df.orderBy(F.col("v").desc_nulls_last()).limit(2).collect()] == [3, 2]
    tail = df.orderBy(F.col("v").desc_nulls_first()).limit(2).orderBy(F.col("v").asc_nulls_first())
    assert [r.v for r in tail.collect()] == [None, 3]


def test_union_distinct_and_all(spark):
    a = spark.createDataFrame([(1,), (2,)], "k int")
    b = spark.createDataFrame([(2,), (3,)], "k int")
    assert a.unionByName(b).count() == 4
    assert sorted(r.k for r in a.unionByName(b).distinct().collect()) == [1, 2, 3]


def test_ntile_with_tie_break(spark):
    df = spark.createDataFrame([(f"u{i}", float(i % 3)) for i in range(10)], "id string, gap double")
    w = Window.orderBy(F.col("gap").desc(), F.col("id"))
    got = [r.t for r in df.select(F.ntile(3).over(w).alias("t")).collect()]
    assert sorted(got) == [1, 1, 1, 1, 2, 2, 2, 3, 3, 3]


def test_date_and_rounding_rules(spark):
    df = spark.createDataFrame([(dt.date(2025, 9, 1), 2.5, 1.5)], "d date, a double, b double")
    r = df.select(weekday(F.col("d")).alias("wd"), add_days(F.col("d"), F.lit(1.6)).alias("later"),
                  round_half_away(F.col("a")).alias("ra"), round_half_even(F.col("a")).alias("ea"),
                  round_half_even(F.col("b")).alias("eb"), (F.lit(7).cast("long") / 2).alias("div"),
                  F.try_divide(F.lit(7).cast("long"), F.lit(0)).alias("by_zero")).collect()[0]
    assert r.wd == 0
    assert r.later == dt.date(2025, 9, 2)
    assert (r.ra, r.ea, r.eb) == (3.0, 2.0, 2.0)
    assert r.div == 3.5 and r.by_zero is None
