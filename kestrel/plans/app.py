"""App sessions: split into history and test parts, usage metrics, test
design from history, split validation and the good-session readout.

A session is good when it viewed at least four pages.  History is the part
of the log without a test arm; the test part carries arm 'A' or 'B'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.bands import threshold_flag
from kestrel.functions.dates import hours_between
from kestrel.functions.power import users_per_arm
from kestrel.operators._util import with_row
from kestrel.operators.experiments import (arm_balance, covariate_balance, distinct_by_arm,
                                           duration_days, rate_readout, sample_size)
from kestrel.operators.inference import t_test_two_sample
from kestrel.operators.sequence import previous_values
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table

GOOD_PAGES = 4
MIN_DETECTABLE_CHANGE = 0.03


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """The session log, one row per session id (rows sharing an id are copies)."""
    return read_table(spark, root, "app_sessions").dropDuplicates(["session_id"])


def _test(spark: SparkSession, root: str) -> DataFrame:
    return sessions(spark, root).where(F.col("test_group").isNotNull())


def _history(spark: SparkSession, root: str) -> DataFrame:
    return sessions(spark, root).where(F.col("test_group").isNull())


def good_session() -> Column:
    return threshold_flag(F.col("page_counter"), GOOD_PAGES)


def session_problem() -> Column:
    """Why a session fails validation, or NULL when it passes."""
    return (F.when(F.col("session_date") != F.to_date("session_start_ts"),
                   "session_date differs from start date")
            .when(F.col("session_date") < F.col("install_date"), "session before install")
            .when(F.col("test_group").isNotNull() & ~F.col("test_group").isin("A", "B"),
                  "unknown test_group"))


def split(log: DataFrame) -> DataFrame:
    """Per session: part, good_session flag, start hour and validity."""
    return log.select(
        "session_id", "user_id", "session_date",
        F.when(F.col("test_group").isNull(), "history").otherwise("test").alias("part"),
        good_session().alias("good_session"),
        F.hour("session_start_ts").alias("session_hour"),
        session_problem().isNull().alias("valid"))


def app_sessions_split(spark: SparkSession, root: str) -> DataFrame:
    """Write the valid history and test tables and quarantine invalid sessions
    with their reason; return the split view of every session."""
    log = sessions(spark, root)
    staged = log.withColumn("good_session", good_session()) \
        .withColumn("session_hour", F.hour("session_start_ts")) \
        .withColumn("problem", session_problem())
    out = new_run_dir(spark, "app_sessions_split")
    valid = staged.where(F.col("problem").isNull()).drop("problem")
    valid.where(F.col("test_group").isNull()).write.mode("error").parquet(f"{out}/history")
    valid.where(F.col("test_group").isNotNull()).write.mode("error").parquet(f"{out}/test")
    staged.where(F.col("problem").isNotNull()).write.mode("error").parquet(f"{out}/quarantine")
    return split(log)


def app_daily_registered_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct users, summed registration flags and their ratio."""
    return sessions(spark, root).groupBy("session_date").agg(
        F.count_distinct("user_id").alias("users"),
        F.sum("registration_flag").cast("long").alias("registered")
    ).withColumn("registered_share", F.col("registered") / F.col("users"))


def app_session_depth(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per page count, with shares of all sessions."""
    log = sessions(spark, root)
    per = log.groupBy("page_counter").agg(F.count("*").alias("sessions"))
    total = log.agg(F.count("*").alias("_n"))
    return with_row(per, total) \
        .select("page_counter", "sessions", (F.col("sessions") / F.col("_n")).alias("share"))


def app_daily_good_session_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily unweighted mean of users' good-session shares, and the pooled share."""
    log = sessions(spark, root).withColumn("_good", good_session())
    per_user = log.groupBy("session_date", "user_id").agg(
        F.sum("_good").alias("_g"), F.count("*").alias("_s"))
    return per_user.groupBy("session_date").agg(
        F.count("*").alias("users"), F.avg(F.col("_g") / F.col("_s")).alias("mean_user_share"),
        (F.sum("_g") / F.sum("_s")).alias("session_share"))


def app_test_balance(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per arm of the app test and the relative gap."""
    return arm_balance(_test(spark, root), "user_id", "test_group") \
        .select("users_a", "users_b", "both", "gap_percent")


def app_covariate_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each arm's mix of test users by device and by region."""
    return covariate_balance(_test(spark, root), "user_id", "test_group", ["device", "region"])


def app_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Distinct test users per hour of day and arm."""
    t = _test(spark, root).withColumn("hour", F.hour("session_start_ts"))
    return distinct_by_arm(t, "hour", "user_id", "test_group")


def app_test_overview(spark: SparkSession, root: str) -> DataFrame:
    """Participants, sessions and date span of the test period."""
    return _test(spark, root).agg(
        F.count_distinct("user_id").alias("participants"), F.count("*").alias("sessions"),
        F.min("session_date").alias("first_date"), F.max("session_date").alias("last_date")
    ).withColumn("span_days", F.datediff("last_date", "first_date"))


def app_daily_volume_test(spark: SparkSession, root: str) -> DataFrame:
    """Two-sided pooled t-test on daily distinct sessions per arm."""
    daily = _test(spark, root).groupBy("test_group", "session_date").agg(
        F.count_distinct("session_id").alias("daily"))
    return t_test_two_sample(daily, "daily", "test_group", "A", "B", "two-sided")


def app_good_session_readout(spark: SparkSession, root: str) -> DataFrame:
    """Good-session share per arm, gap, adequacy and one-sided z-test (A < B)."""
    t = _test(spark, root).where(F.col("test_group").isin("A", "B")) \
        .withColumn("_good", good_session())
    return rate_readout(t, "test_group", "_good", alternative="less")


def app_session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days and hours since the same user's previous session."""
    log = sessions(spark, root)
    prev = previous_values(log, "user_id", ["session_start_ts", "session_id"],
                           ["session_start_ts", "session_date"],
                           bucket=F.to_date("session_start_ts"))
    return prev.select(
        "session_id", "user_id",
        F.datediff("session_date", "prev_session_date").alias("days_since_prev"),
        hours_between(F.col("prev_session_start_ts"), F.col("session_start_ts")).alias("hours_since_prev"))


def history_sample_size(history: DataFrame) -> DataFrame:
    """Users per arm to detect a 3-point change in the good-session share."""
    base = history.agg(F.count("*").alias("history_sessions"),
                       F.avg(good_session().cast("double")).alias("baseline"))
    effect, n_normal, n_t = sample_size(F.col("baseline"), MIN_DETECTABLE_CHANGE)
    return base.select("history_sessions", "baseline", effect.alias("effect"),
                       n_normal.alias("n_normal"), n_t.alias("n_t"))


def ab_sample_size(spark: SparkSession, root: str) -> DataFrame:
    """Sample size per arm from the history part of the session log."""
    return history_sample_size(_history(spark, root))


def ab_duration(spark: SparkSession, root: str) -> DataFrame:
    """Days a test must run to gather the needed users at the historical daily audience."""
    history = _history(spark, root)
    daily = history.groupBy("session_date").agg(F.count_distinct("user_id").alias("_users"))
    mean_daily = daily.agg(F.ceil(F.avg("_users")).cast("long").alias("mean_daily_users"))
    n = history_sample_size(history).select(F.col("n_normal").alias("n_per_arm"))
    return with_row(mean_daily, n).select(
        "mean_daily_users", "n_per_arm",
        duration_days(F.col("mean_daily_users"), F.col("n_per_arm")).alias("days"))


def segment_test_plan(history: DataFrame, dimensions: Sequence[str] = ("region", "device")) -> DataFrame:
    """Users per arm and days that a test needs, over all sessions and for each value of each dimension.

    Users are planned by the exact power of the t-test.  A segment whose sessions are all good, or none, has no plan."""
    segments = F.explode(F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions]))
    daily = (history.select(segments.alias("_s"), "session_date", "user_id", good_session().cast("long").alias("_good"))
             .groupBy("_s.dimension", "_s.value", "session_date")
             .agg(F.count("*").alias("_rows"), F.sum("_good").alias("_good"), F.count_distinct("user_id").alias("_users")))
    per = daily.groupBy("dimension", "value").agg(
        F.sum("_rows").alias("sessions"), (F.sum("_good") / F.sum("_rows")).alias("baseline"),
        F.ceil(F.avg("_users")).alias("daily_users"))
    planned = per.withColumn("effect", sample_size(F.col("baseline"), MIN_DETECTABLE_CHANGE)[0]) \
        .withColumn("n_per_arm", users_per_arm("effect"))
    return planned.select("dimension", "value", "sessions", "baseline", "effect", "n_per_arm", "daily_users",
                          duration_days(F.col("daily_users"), F.col("n_per_arm")).alias("days"))


def app_segment_test_plan(spark: SparkSession, root: str) -> DataFrame:
    """Plan app tests per region and device from the history part of the session log."""
    return segment_test_plan(_history(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LOG = "(SELECT DISTINCT * FROM app_sessions)"

APP_SESSIONS_SPLIT_SQL = f"""
SELECT session_id, user_id, session_date,
       CASE WHEN test_group IS NULL THEN 'history' ELSE 'test' END AS part,
       CASE WHEN page_counter >= 4 THEN 1 ELSE 0 END AS good_session,
       CAST(hour(session_start_ts) AS INTEGER) AS session_hour,
       NOT (coalesce(session_date <> CAST(session_start_ts AS DATE), false)
            OR coalesce(session_date < install_date, false)
            OR (test_group IS NOT NULL AND test_group NOT IN ('A', 'B'))) AS valid
FROM {_LOG}"""

APP_DAILY_REGISTERED_SHARE_SQL = f"""
SELECT session_date, count(DISTINCT user_id) AS users, CAST(sum(registration_flag) AS BIGINT) AS registered,
       sum(registration_flag) / count(DISTINCT user_id) AS registered_share
FROM {_LOG} GROUP BY session_date"""

APP_SESSION_DEPTH_SQL = f"""
SELECT page_counter, count(*) AS sessions, count(*) / (SELECT count(*) FROM {_LOG}) AS share
FROM {_LOG} GROUP BY page_counter"""

APP_DAILY_GOOD_SESSION_SHARE_SQL = f"""
WITH u AS (SELECT session_date, user_id, sum(CASE WHEN page_counter >= 4 THEN 1 ELSE 0 END) AS g,
                  count(*) AS s FROM {_LOG} GROUP BY ALL)
SELECT session_date, count(*) AS users, avg(g / s) AS mean_user_share, sum(g) / sum(s) AS session_share
FROM u GROUP BY session_date"""

APP_TEST_BALANCE_SQL = f"""
WITH t AS (SELECT * FROM {_LOG} WHERE test_group IS NOT NULL),
u AS (SELECT user_id, max(CASE WHEN test_group = 'A' THEN 1 ELSE 0 END) AS a,
             max(CASE WHEN test_group = 'B' THEN 1 ELSE 0 END) AS b
      FROM t WHERE test_group IN ('A', 'B') AND user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(sum(a) AS BIGINT) AS users_a, CAST(sum(b) AS BIGINT) AS users_b,
       count(*) FILTER (WHERE a = 1 AND b = 1) AS both,
       abs(sum(a) - sum(b)) * 100.0 / nullif(sum(a), 0) AS gap_percent FROM u"""

APP_COVARIATE_BALANCE_SQL = f"""
WITH t AS (SELECT * FROM {_LOG} WHERE test_group IS NOT NULL),
long AS (SELECT 'device' AS dimension, device AS value, test_group, user_id FROM t
         UNION ALL SELECT 'region', region, test_group, user_id FROM t),
c AS (SELECT dimension, value, test_group, count(DISTINCT user_id) AS users FROM long GROUP BY ALL)
SELECT dimension, value, test_group, users,
       users / sum(users) OVER (PARTITION BY dimension, test_group) AS share FROM c"""

APP_HOURLY_TRAFFIC_SQL = f"""
SELECT CAST(hour(session_start_ts) AS INTEGER) AS hour,
       count(DISTINCT CASE WHEN test_group = 'A' THEN user_id END) AS users_a,
       count(DISTINCT CASE WHEN test_group = 'B' THEN user_id END) AS users_b
FROM {_LOG} WHERE test_group IS NOT NULL GROUP BY 1"""

APP_TEST_OVERVIEW_SQL = f"""
SELECT count(DISTINCT user_id) AS participants, count(*) AS sessions, min(session_date) AS first_date,
       max(session_date) AS last_date, CAST(max(session_date) - min(session_date) AS INTEGER) AS span_days
FROM {_LOG} WHERE test_group IS NOT NULL"""

APP_SESSION_GAPS_SQL = f"""
SELECT session_id, user_id,
       CAST(session_date - lag(session_date) OVER w AS INTEGER) AS days_since_prev,
       (epoch_us(session_start_ts) - epoch_us(lag(session_start_ts) OVER w)) / 3600000000.0 AS hours_since_prev
FROM {_LOG}
WINDOW w AS (PARTITION BY user_id ORDER BY session_start_ts, session_id)"""

AB_SAMPLE_SIZE_SQL = f"""
WITH b AS (SELECT count(*) AS history_sessions,
                  avg(CASE WHEN page_counter >= 4 THEN 1.0 ELSE 0.0 END) AS baseline
           FROM {_LOG} WHERE test_group IS NULL),
e AS (SELECT *, 0.03 / sqrt(baseline * (1 - baseline)) AS effect FROM b)
SELECT history_sessions, baseline, effect,
       CAST(ceil(2 * pow((1.959963984540054 + 0.8416212335729143) / effect, 2)) AS BIGINT) AS n_normal,
       CAST(ceil(2 * pow((1.959963984540054 + 0.8416212335729143) / effect, 2)
                 + 1.959963984540054 * 1.959963984540054 / 4) AS BIGINT) AS n_t
FROM e"""

AB_DURATION_SQL = f"""
WITH h AS (SELECT * FROM {_LOG} WHERE test_group IS NULL),
d AS (SELECT CAST(ceil(avg(u)) AS BIGINT) AS mean_daily_users
      FROM (SELECT session_date, count(DISTINCT user_id) AS u FROM h GROUP BY session_date)),
b AS (SELECT avg(CASE WHEN page_counter >= 4 THEN 1.0 ELSE 0.0 END) AS baseline FROM h),
n AS (SELECT CAST(ceil(2 * pow((1.959963984540054 + 0.8416212335729143)
                               / (0.03 / sqrt(baseline * (1 - baseline))), 2)) AS BIGINT) AS n_per_arm FROM b)
SELECT mean_daily_users, n_per_arm, CAST(ceil(2.0 * n_per_arm / mean_daily_users) AS BIGINT) AS days
FROM d, n"""
