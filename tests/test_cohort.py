"""The cohort of a studied test over made-up participants and events, and the shuffles it needs."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from kestrel.operators.experiments import clean_participants
from kestrel.plans import webshop

STUDIED, OTHER = webshop.STUDIED_TEST, webshop.OTHER_TEST


@pytest.fixture
def large_tables(spark):
    """Plan joins as for tables that are too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _participants(spark):
    return spark.createDataFrame([
        ("a", "A", STUDIED, "pc"), ("a", "A", STUDIED, "mac"), ("b", "B", STUDIED, "pc"),
        ("both_arms", "A", STUDIED, "pc"), ("both_arms", "B", STUDIED, "pc"),
        ("both_tests", "A", STUDIED, "pc"), ("both_tests", "A", OTHER, "pc"), ("other", "A", OTHER, "pc"),
        ("no_arm", None, STUDIED, "pc"), ("half_known", "B", STUDIED, "pc"), ("half_known", None, None, "pc"),
        (None, "A", STUDIED, "pc")], 'user_id string, `group` string, ab_test string, device string')


def _events(spark):
    at = lambda day, hour=0: datetime(2025, 12, day, hour)
    rows = [("a", at(1), "unknown", None), (None, at(1), "login", None), ("a", None, "login", None),
            ("a", at(1), None, None), ("a", at(2, 23), "login", None), ("a", at(2, 23), "login", None),
            ("a", at(3), "purchase", 0.0), ("a", at(3), "purchase", -0.0), ("a", at(3), "purchase", 5.0),
            ("b", at(4), "login", None), ("b", at(12), "purchase", 9.0), ("half_known", at(5), "login", None),
            *[(u, at(2), "login", None) for u in ("both_arms", "both_tests", "other", "no_arm", "stranger")]]
    return spark.createDataFrame(rows, "user_id string, event_dt timestamp_ntz, event_name string, details double")


def _exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_clean_participants_are_found_with_one_shuffle(spark):
    got = clean_participants(_participants(spark), STUDIED)
    assert len(_exchanges(got)) == 1
    assert sorted(map(tuple, got.collect())) == [("a", "A"), ("b", "B"), ("half_known", "B")]


@pytest.mark.parametrize("spread", [True, False])
def test_cohort_keeps_distinct_valid_events_of_clean_users(spark, large_tables, spread):
    got = webshop.cohort(_participants(spark), _events(spark), spread=spread)
    assert sorted(map(tuple, got.drop("event_dt").collect()), key=str) == sorted([
        ("a", "A", "login", None, date(2025, 12, 2), 0),
        ("a", "A", "purchase", 0.0, date(2025, 12, 2), 1), ("a", "A", "purchase", 5.0, date(2025, 12, 2), 1),
        ("b", "B", "login", None, date(2025, 12, 4), 0), ("b", "B", "purchase", 9.0, date(2025, 12, 4), 8),
        ("half_known", "B", "login", None, date(2025, 12, 5), 0)], key=str)


def test_cohort_compares_only_the_participants_events(spark, large_tables):
    found = _exchanges(webshop.cohort(_participants(spark), _events(spark)))
    assert sum("event_dt" in line for line in found) == 1


def test_conversion_shuffles_events_by_user_alone(spark, large_tables, tmp_path):
    _participants(spark).write.parquet(f"{tmp_path}/ab_participants.parquet")
    _events(spark).write.parquet(f"{tmp_path}/ab_events.parquet")
    got = webshop.ab_conversion_test(spark, str(tmp_path))
    assert not [line for line in _exchanges(got) if "event_dt" in line]
    assert {r["group"]: (r.visitors, r.buyers) for r in got.collect()} == {"A": (1, 1), "B": (2, 0)}
