"""Group limits on both ways of attaching them, quantiles under ties and hot values, and inputs that leave a
statistic undefined.  All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kestrel.functions.dates import combine_date_time
from kestrel.operators._util import attach_groups
from kestrel.operators.cleaning import clean_column_names
from kestrel.operators.experiments import arm_balance, conversion
from kestrel.operators.profile import profile_table
from kestrel.operators.quantiles import exact_quantiles
from kestrel.plans.app import history_sample_size
from tests import reference_math as ref


def test_group_limits_are_the_same_sent_to_tasks_or_joined_by_key(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", 1), (None, 2), ("other", 3)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(7)
    limits = spark.createDataFrame([("hot", 10), ("cold", 20), (None, 30)], "g string, cap long")
    for null_matches in (True, False):
        sent, joined = (attach_groups(df, limits, ["g"], null_matches, small_rows=n) for n in (10, 1))
        want = sorted((g or "", v, {"hot": 10, "cold": 20, None: 30}[g]) for g, v in rows
                      if g != "other" and (g is not None or null_matches))
        for found in (sent, joined):
            assert sorted((r.g or "", r.v, r.cap) for r in found.collect()) == want
    plan = attach_groups(df, limits, ["g"])._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan


def test_quantiles_with_a_hot_value_and_a_wide_range(spark):
    rnd = random.Random(3)
    values = [0.0] * 700 + [rnd.lognormvariate(0, 9) * rnd.choice((-1, 1)) for _ in range(300)] + [float("inf"), 5e-324, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = {f"p{i}": i / 40 for i in range(40)}
    for method, brute in (("linear", ref.linear_quantile), ("disc", ref.discrete_quantile)):
        found = exact_quantiles(df, "v", probs, method=method).first()
        for name, p in probs.items():
            assert found[name] == pytest.approx(brute(values, p)), (method, p)


def test_sample_size_without_variance_is_null(spark):
    for pages in (1, 9):
        history = spark.createDataFrame([(pages,)] * 3, "page_counter int")
        found = history_sample_size(history).first()
        assert found.history_sessions == 3 and found.effect is None and found.n_normal is None and found.n_t is None


def test_balance_and_conversion_keep_empty_arms(spark):
    df = spark.createDataFrame([("t1", "A", "u"), ("t1", "A", None), ("t2", "C", "v")], "t string, g string, u string")
    found = {r.t: (r.users_a, r.users_b, r.both) for r in arm_balance(df, "u", "g", by="t").collect()}
    assert found == {"t1": (1, 0, 0), "t2": (0, 0, 0)}
    assert arm_balance(df.limit(0), "u", "g").first().users_a == 0
    arms = {r.g: (r.visitors, r.rate, r.p_value) for r in conversion(df, "u", "g", F.lit(True)).collect()}
    assert arms == {"A": (1, 1.0, None), "B": (0, None, None)}


def test_local_times_that_a_clock_change_skips(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([("2025-03-30", "02:30:00"), ("2025-13-30", "02:30:00"), (None, "02:30:00")], "d string, t string")
        found = [r.t for r in df.select(combine_date_time("d", "t").cast("string").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == ["2025-03-30 02:30:00", None, None]


def test_odd_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a` int, `a_2` int, `A` int")
    assert clean_column_names(df).columns == ["a", "a_2", "a_3"]
    dotted = spark.createDataFrame([(1, None)], "`a.b` int, `c``d` string")
    assert {r.column: (r.non_null, r.distinct) for r in profile_table(dotted).collect()} == {"a.b": (1, 1), "c`d": (0, 0)}
