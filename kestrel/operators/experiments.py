"""A/B experiment operators: design (sample size, duration), split
validation (balance, contamination, covariate mix, hourly traffic), cohort
building (clean participants, lifetime window) and readouts (conversion
and rate z-tests).  All work on event or session tables of any size; each
check is one or two grouped aggregates."""

from __future__ import annotations


from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numeric import safe_ratio
from kestrel.functions.probability import normal_quantile_literal
from kestrel.operators._util import as_list
from kestrel.operators.inference import z_test_columns


def arm_balance(df: DataFrame, user: str, arm: str, a="A", b="B",
                by: Sequence[str] | str | None = None) -> DataFrame:
    """Distinct users in arm ``a`` and ``b`` (a user in both counts in both),
    users in both, and gap_percent = 100 |users_a - users_b| / users_a.  Every ``by`` group has a row,
    also one without users in these arms."""
    by = as_list(by)
    per_user = df.groupBy(*by, user).agg(
        (F.count_if(F.col(arm) == F.lit(a)) > 0).alias("_in_a"),
        (F.count_if(F.col(arm) == F.lit(b)) > 0).alias("_in_b"))
    known = F.col(user).isNotNull()
    counts = per_user.groupBy(*by).agg(
        F.count_if(known & F.col("_in_a")).alias("users_a"), F.count_if(known & F.col("_in_b")).alias("users_b"),
        F.count_if(known & F.col("_in_a") & F.col("_in_b")).alias("both"))
    return counts.withColumn(
        "gap_percent", safe_ratio(F.abs(F.col("users_a") - F.col("users_b")) * 100.0, "users_a"))


def contamination(participants: DataFrame, user: str = "user_id", test: str = "ab_test",
                  arm: str = "group", device: str = "device") -> DataFrame:
    """Users in more than one test, in both arms of one test, or on more than
    one device, with the counts behind each flag."""
    per_test = participants.groupBy(user, test).agg(F.count_distinct(arm).alias("_arms"))
    arms = per_test.groupBy(user).agg(F.count(test).alias("tests"), F.max("_arms").alias("max_arms"))
    devices = participants.groupBy(user).agg(F.count_distinct(device).alias("devices"))
    flagged = arms.join(devices, user).select(
        user, F.col("tests").cast("long"), F.col("max_arms").cast("long"), F.col("devices").cast("long"),
        (F.col("tests") > 1).alias("in_both_tests"), (F.col("max_arms") > 1).alias("in_both_arms"),
        (F.col("devices") > 1).alias("multi_device"))
    return flagged.where(F.col("in_both_tests") | F.col("in_both_arms") | F.col("multi_device"))


def clean_participants(participants: DataFrame, studied: str, user: str = "user_id",
                       test: str = "ab_test", arm: str = "group") -> DataFrame:
    """(user, arm) of users in the studied test, in no other test, and in
    exactly one of its arms.  A user is in one arm when their least and
    greatest arm are the same, so no distinct values have to be counted."""
    in_studied = F.col(test) == studied
    studied_arm = F.when(in_studied, F.col(arm))
    per_user = participants.where(F.col(user).isNotNull()).groupBy(user).agg(
        F.count_if(~in_studied).alias("_elsewhere"),
        F.min(studied_arm).alias("_least_arm"), F.max(studied_arm).alias(arm))
    return per_user.where((F.col("_elsewhere") == 0) & (F.col("_least_arm") == F.col(arm))).select(user, arm)


def lifetime_days(events: DataFrame, user: str, ts: str, first: str = "first_day",
                  day: str = "day_since_first") -> DataFrame:
    """Add the date of each user's earliest event and whole calendar days
    since it.  The first day comes from a grouped aggregate joined back, not
    a per-user window, so a very active user does not pin one task."""
    firsts = events.groupBy(user).agg(F.to_date(F.min(ts)).alias(first))
    return events.join(firsts, user).withColumn(day, F.datediff(F.to_date(F.col(ts)), F.col(first)))


def covariate_balance(df: DataFrame, user: str, arm: str, dims: Sequence[str]) -> DataFrame:
    """Per (dimension, value, arm): distinct users and their share of the sum
    over the dimension's values within the arm."""
    long = df.select(user, arm, F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dims])).alias("_d")).select(user, arm, "_d.dimension", "_d.value")
    cells = long.groupBy("dimension", "value", arm).agg(F.count_distinct(user).alias("users"))
    totals = cells.groupBy("dimension", arm).agg(F.sum("users").alias("_arm_users"))
    return cells.join(totals, ["dimension", arm]).select(
        "dimension", "value", arm, "users", (F.col("users") / F.col("_arm_users")).alias("share"))


def distinct_by_arm(df: DataFrame, key: Sequence[str] | str, user: str, arm: str, a="A", b="B",
                    names=("users_a", "users_b")) -> DataFrame:
    """Distinct users per key in arm ``a`` and ``b`` (0 when none)."""
    key = as_list(key)
    return df.groupBy(*key).agg(
        F.count_distinct(F.when(F.col(arm) == F.lit(a), F.col(user))).alias(names[0]),
        F.count_distinct(F.when(F.col(arm) == F.lit(b), F.col(user))).alias(names[1]))


def sample_size(baseline_col, mde: float, alpha: float = 0.05, power: float = 0.8):
    """Users per arm to detect an absolute change ``mde`` in a share with the
    given baseline: standardised effect d = mde / sqrt(p (1 - p)),
    n_normal = ceil(2 ((z_a + z_b) / d)^2) with two-sided z_a, and the
    t-based n_t adding z_a^2 / 4.  Returns (effect, n_normal, n_t) columns, NULL for a baseline of 0 or 1."""
    z_a = normal_quantile_literal(1 - alpha / 2)
    z_b = normal_quantile_literal(power)
    sd = F.sqrt(baseline_col * (F.lit(1.0) - baseline_col))
    effect = F.try_divide(F.lit(float(mde)), sd)
    core = F.lit(2.0) * F.pow(F.lit(z_a + z_b) / effect, 2)
    return effect, F.ceil(core).cast("long"), F.ceil(core + F.lit(z_a * z_a / 4.0)).cast("long")


def duration_days(mean_daily_users, n_per_arm, arms: int = 2):
    """ceil(arms x n_per_arm / mean_daily_users) days."""
    return F.ceil(F.try_divide(F.lit(float(arms)) * n_per_arm, mean_daily_users)).cast("long")


def rate_readout(flags: DataFrame, arm: str, flag: str, a="A", b="B", alpha: float = 0.05,
                 alternative: str = "less", min_cell: int = 10) -> DataFrame:
    """Success share per arm, gap in points, adequacy (successes and failures
    above ``min_cell`` in both arms) and the pooled z-test; one row."""
    in_a, in_b = F.col(arm) == F.lit(a), F.col(arm) == F.lit(b)
    g = F.col(flag) == 1
    counts = flags.agg(F.count_if(in_a).alias("n_a"), F.count_if(in_b).alias("n_b"),
                       F.count_if(in_a & g).alias("good_a"), F.count_if(in_b & g).alias("good_b"))
    share_a, share_b = safe_ratio("good_a", "n_a"), safe_ratio("good_b", "n_b")
    adequate = ((F.col("good_a") > min_cell) & (F.col("n_a") - F.col("good_a") > min_cell)
                & (F.col("good_b") > min_cell) & (F.col("n_b") - F.col("good_b") > min_cell))
    return counts.select(
        "n_a", "n_b", "good_a", "good_b", share_a.alias("share_a"), share_b.alias("share_b"),
        (F.abs(share_a - share_b) * 100.0).alias("gap_points"), adequate.alias("adequate"),
        *z_test_columns(F.col("good_a"), F.col("n_a"), F.col("good_b"), F.col("n_b"),
                        alternative, alpha))


def conversion(cohort: DataFrame, user: str, arm: str, goal, a="A", b="B",
               alpha: float = 0.05, alternative: str = "less") -> DataFrame:
    """Per arm: visitors (distinct users), buyers (distinct users meeting
    ``goal``), rate, lift of b over a in percent, and the pooled z-test of
    rate_a against rate_b, repeated on both rows.

    Both arms are counted in one aggregate (one row), which then unfolds
    into a row per arm, so the cohort is read once.  An arm without
    visitors has counts of 0 and a NULL rate."""
    in_a, in_b = F.col(arm) == F.lit(a), F.col(arm) == F.lit(b)
    wide = cohort.where(in_a | in_b).agg(
        F.count_distinct(F.when(in_a, F.col(user))).alias("_va"),
        F.count_distinct(F.when(in_a & goal, F.col(user))).alias("_ba"),
        F.count_distinct(F.when(in_b, F.col(user))).alias("_vb"),
        F.count_distinct(F.when(in_b & goal, F.col(user))).alias("_bb"))
    ra, rb = safe_ratio("_ba", "_va"), safe_ratio("_bb", "_vb")
    tested = wide.select(
        "*", F.try_divide((rb - ra) * 100.0, ra).alias("lift_percent"),
        *z_test_columns(F.col("_ba"), F.col("_va"), F.col("_bb"), F.col("_vb"), alternative, alpha))
    arms = F.explode(F.array(
        F.struct(F.lit(a).alias("arm"), F.col("_va").alias("visitors"), F.col("_ba").alias("buyers")),
        F.struct(F.lit(b).alias("arm"), F.col("_vb").alias("visitors"), F.col("_bb").alias("buyers"))))
    rows = tested.select(arms.alias("_arm"), "lift_percent", "z_statistic", "p_value", "reject")
    return rows.select(
        F.col("_arm.arm").alias(arm), F.col("_arm.visitors").alias("visitors"),
        F.col("_arm.buyers").alias("buyers"),
        safe_ratio(F.col("_arm.buyers"), F.col("_arm.visitors")).alias("rate"),
        "lift_percent", "z_statistic", "p_value", "reject")


__all__ = ["arm_balance", "contamination", "clean_participants", "lifetime_days",
           "covariate_balance", "distinct_by_arm", "sample_size", "duration_days",
           "rate_readout", "conversion"]
