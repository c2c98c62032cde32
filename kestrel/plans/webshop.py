"""Web-shop experiments: participant checks, the clean cohort of the
studied test and its seven-day readouts.

Participants may sit in both tests, in both arms of one test, or on several
devices; such users are dropped from the cohort.  Events are validated and
deduplicated the same way as the event ingest keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import safe_ratio
from kestrel.operators._util import one_row_of
from kestrel.operators.experiments import (arm_balance, clean_participants, contamination,
                                           conversion, lifetime_days)
from kestrel.operators.setops import overlap_two
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table

STUDIED_TEST = "checkout_redesign_test"
OTHER_TEST = "search_ranking_test"
# Event names the shop emits, in funnel order.
EVENT_NAMES = ["registration", "login", "product_page", "product_cart", "purchase"]
EVENT_KEY = ["user_id", "event_dt", "event_name", "details"]
LIFETIME_DAYS = 7


def event_problem() -> Column:
    """Why an event row fails validation, or NULL when it passes."""
    return (F.when(F.col("user_id").isNull(), "missing user_id")
            .when(F.col("event_dt").isNull(), "missing event_dt")
            .when(F.col("event_name").isNull(), "missing event_name")
            .when(~F.col("event_name").isin(*EVENT_NAMES), "unknown event_name"))


def clean_events(events: DataFrame, *more: str) -> DataFrame:
    """Distinct valid events (NULL details equal) with their event_day; ``more``
    names columns to keep that depend on the event alone."""
    return (events.where(event_problem().isNull()).select(*EVENT_KEY, *more).distinct()
            .withColumn("event_day", F.to_date("event_dt")))


def cohort(participants: DataFrame, events: DataFrame, studied: str = STUDIED_TEST,
           spread: bool = True) -> DataFrame:
    """Events of clean participants of ``studied`` with arm, first day and day since first.

    Repeated events do not change a user's first day, so they are dropped last,
    when only the participants' events are left.  ``spread`` deals these over all
    tasks for that, so one very active user does not fill a task.  Pass False
    where repeats make no difference: Spark can then leave the step out."""
    users = clean_participants(participants, studied)
    valid = events.where(event_problem().isNull()).select(*EVENT_KEY)
    dated = lifetime_days(valid.join(users, "user_id"), "user_id", "event_dt")
    if spread:
        dated = dated.repartition("user_id", "event_dt")
    return clean_events(dated, "group", "first_day", "day_since_first").select(
        "user_id", "group", "event_dt", "event_name", "details", "first_day", "day_since_first")


def _tables(spark: SparkSession, root: str):
    return read_table(spark, root, "ab_participants"), read_table(spark, root, "ab_events")


def _window(spark: SparkSession, root: str, spread: bool = True) -> DataFrame:
    return cohort(*_tables(spark, root), spread=spread).where(F.col("day_since_first").between(0, LIFETIME_DAYS))


def ab_participant_balance(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per test and arm, and the relative gap between arms."""
    participants = read_table(spark, root, "ab_participants")
    return arm_balance(participants, "user_id", "group", by="ab_test") \
        .select("ab_test", "users_a", "users_b", "gap_percent")


def ab_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Participants in both tests, both arms of one test, or on several devices."""
    return contamination(read_table(spark, root, "ab_participants"))


def ab_test_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the two tests' participant sets and of their overlap."""
    p = read_table(spark, root, "ab_participants")
    return overlap_two(p.where(F.col("ab_test") == STUDIED_TEST).select("user_id"),
                       p.where(F.col("ab_test") == OTHER_TEST).select("user_id"))


def ab_clean_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Write the cohort of the studied test and a report of users dropped for
    contamination; return the written cohort."""
    participants, events = _tables(spark, root)
    table = cohort(participants, events)
    out = new_run_dir(spark, "ab_clean_cohort")
    table.write.mode("error").parquet(f"{out}/cohort")
    studied_users = participants.where(F.col("ab_test") == STUDIED_TEST).select("user_id").distinct()
    kept = clean_participants(participants, STUDIED_TEST)
    report = one_row_of(
        studied_users.join(kept, "user_id", "left_anti").agg(F.count("*").alias("users_dropped")),
        studied_users.agg(F.count("*").alias("studied_users")))
    report.write.mode("error").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/cohort")


def ab_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cohort events by name, with the cohort's active users on every row.

    One rollup over the cohort gives the per-name rows and the grand total
    together.  The cohort keeps only the five known event names, so the
    rollup has at most six rows and the total is spread over them with a
    window on that small result."""
    c = cohort(*_tables(spark, root))
    rolled = c.rollup("event_name").agg(F.count("*").alias("events"),
                                        F.count_distinct("user_id").alias("users"),
                                        F.grouping("event_name").alias("_total"))
    active = F.max(F.when(F.col("_total") == 1, F.col("users"))).over(Window.partitionBy())
    return rolled.withColumn("active_users", active).where(F.col("_total") == 0) \
        .select("event_name", "events", "users", "active_users")


def ab_conversion_test(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day purchase conversion per arm, lift and one-sided pooled z-test.
    Users are counted once, however often an event is repeated."""
    return conversion(_window(spark, root, spread=False), "user_id", "group", F.col("event_name") == "purchase")


def ab_revenue_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day purchase revenue per visitor and per buyer in each arm."""
    w = _window(spark, root)
    buy = F.col("event_name") == "purchase"
    per = w.groupBy("group").agg(
        F.count_distinct("user_id").alias("visitors"),
        F.count_distinct(F.when(buy, F.col("user_id"))).alias("buyers"),
        F.count_if(buy).alias("purchases"),
        F.coalesce(F.sum(F.when(buy, F.col("details"))), F.lit(0.0)).alias("revenue"))
    return per.select("group", "visitors", "buyers", "purchases", "revenue",
                      safe_ratio("revenue", "visitors").alias("revenue_per_visitor"),
                      safe_ratio("revenue", "buyers").alias("revenue_per_buyer"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COHORT_CTE = """
ev AS (SELECT DISTINCT user_id, event_dt, event_name, details FROM ab_events
       WHERE user_id IS NOT NULL AND event_dt IS NOT NULL AND event_name IS NOT NULL
         AND event_name IN ('registration', 'login', 'product_page', 'product_cart', 'purchase')),
pu AS (SELECT user_id, count(DISTINCT ab_test) AS tests,
              max(CASE WHEN ab_test = 'checkout_redesign_test' THEN 1 ELSE 0 END) AS in_studied,
              count(DISTINCT CASE WHEN ab_test = 'checkout_redesign_test' THEN "group" END) AS arms,
              max(CASE WHEN ab_test = 'checkout_redesign_test' THEN "group" END) AS "group"
       FROM ab_participants WHERE user_id IS NOT NULL GROUP BY user_id),
clean AS (SELECT user_id, "group" FROM pu WHERE tests = 1 AND in_studied = 1 AND arms = 1),
tagged AS (SELECT e.*, c."group" FROM ev e JOIN clean c USING (user_id)),
firsts AS (SELECT user_id, CAST(min(event_dt) AS DATE) AS first_day FROM tagged GROUP BY user_id),
cohort AS (SELECT t.user_id, t."group", t.event_dt, t.event_name, t.details, f.first_day,
                  CAST(CAST(t.event_dt AS DATE) - f.first_day AS INTEGER) AS day_since_first
           FROM tagged t JOIN firsts f USING (user_id)),
win AS (SELECT * FROM cohort WHERE day_since_first BETWEEN 0 AND 7)"""

AB_CLEAN_COHORT_SQL = f"WITH {_COHORT_CTE} SELECT * FROM cohort"

AB_PARTICIPANT_BALANCE_SQL = """
SELECT ab_test, count(DISTINCT CASE WHEN "group" = 'A' THEN user_id END) AS users_a,
       count(DISTINCT CASE WHEN "group" = 'B' THEN user_id END) AS users_b,
       abs(count(DISTINCT CASE WHEN "group" = 'A' THEN user_id END)
           - count(DISTINCT CASE WHEN "group" = 'B' THEN user_id END)) * 100.0
       / nullif(count(DISTINCT CASE WHEN "group" = 'A' THEN user_id END), 0) AS gap_percent
FROM ab_participants GROUP BY ab_test"""

AB_CONTAMINATION_SQL = """
WITH pt AS (SELECT user_id, ab_test, count(DISTINCT "group") AS arms FROM ab_participants GROUP BY ALL),
a AS (SELECT user_id, count(ab_test) AS tests, max(arms) AS max_arms FROM pt GROUP BY user_id),
d AS (SELECT user_id, count(DISTINCT device) AS devices FROM ab_participants GROUP BY user_id)
SELECT user_id, tests, max_arms, devices, tests > 1 AS in_both_tests, max_arms > 1 AS in_both_arms,
       devices > 1 AS multi_device
FROM a JOIN d USING (user_id) WHERE tests > 1 OR max_arms > 1 OR devices > 1"""

AB_TEST_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT user_id FROM ab_participants
           WHERE ab_test = 'checkout_redesign_test' AND user_id IS NOT NULL),
b AS (SELECT DISTINCT user_id FROM ab_participants
      WHERE ab_test = 'search_ranking_test' AND user_id IS NOT NULL)
SELECT (SELECT count(*) FROM a WHERE user_id NOT IN (SELECT user_id FROM b)) AS only_a,
       (SELECT count(*) FROM a WHERE user_id IN (SELECT user_id FROM b)) AS both,
       (SELECT count(*) FROM b WHERE user_id NOT IN (SELECT user_id FROM a)) AS only_b"""

AB_EVENT_COUNTS_SQL = f"""WITH {_COHORT_CTE}
SELECT event_name, count(*) AS events, count(DISTINCT user_id) AS users,
       (SELECT count(DISTINCT user_id) FROM cohort) AS active_users
FROM cohort GROUP BY event_name"""

AB_REVENUE_PER_USER_SQL = f"""WITH {_COHORT_CTE},
per AS (SELECT "group", count(DISTINCT user_id) AS visitors,
               count(DISTINCT CASE WHEN event_name = 'purchase' THEN user_id END) AS buyers,
               count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
               coalesce(sum(CASE WHEN event_name = 'purchase' THEN details END), 0.0) AS revenue
        FROM win GROUP BY "group")
SELECT "group", visitors, buyers, purchases, revenue, revenue / nullif(visitors, 0) AS revenue_per_visitor,
       revenue / nullif(buyers, 0) AS revenue_per_buyer FROM per"""
