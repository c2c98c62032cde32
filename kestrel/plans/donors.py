"""Blood-donor programme: regional leaders and donors by first login channel.

The analyses take a donor table (one row per donor with its region and
login flags) and a donation table (one row per donation); the caller maps
its source tables onto those shapes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators._util import with_row

# Login channels in the order that decides a donor's first channel.
CHANNELS = ["vk", "ok", "tg", "yandex", "google"]


def region_leaders(donors: DataFrame, region: str = "region", k: int = 10) -> DataFrame:
    """The ``k`` regions with most donors (ties by region name): rank, region,
    donors.  Counting is one grouped aggregate; only the per-region counts
    are ordered, through a top-k that keeps k rows per task, and the rank
    is numbered over those k rows only."""
    order = [F.col("donors").desc(), F.col("region").asc()]
    counts = donors.groupBy(F.col(region).alias("region")).agg(F.count("*").alias("donors"))
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "region", "donors")


def top_donors(donors: DataFrame, donor: str = "donor_id", count: str = "confirmed_donations",
               k: int = 10) -> DataFrame:
    """The ``k`` donors with most confirmed donations (ties by donor id): rank,
    donor, count.  Only ``k`` rows per task survive the top-k, and the rank
    is numbered over those ``k`` rows."""
    order = [F.col(count).desc(), F.col(donor).asc()]
    top = donors.select(donor, count).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), donor, count)


def first_channel(flags: Sequence[str] = CHANNELS) -> F.Column:
    """Name of the first true flag column, else 'none'."""
    expr = None
    for name in flags:
        expr = F.when(F.col(name), name) if expr is None else expr.when(F.col(name), name)
    return expr.otherwise("none")


def channel_attribution(donors: DataFrame, donations: DataFrame, donor: str = "donor_id",
                        flags: Sequence[str] = CHANNELS) -> DataFrame:
    """Donors with at least one donation, by first login channel, and their
    mean donation count.  Donations are counted per donor before the join,
    so a donor with very many donations is reduced map-side."""
    per_donor = donations.groupBy(donor).agg(F.count("*").alias("_donations"))
    joined = donors.select(donor, first_channel(flags).alias("channel")).join(per_donor, donor)
    return joined.groupBy("channel").agg(
        F.count("*").alias("donors"), F.avg("_donations").alias("mean_donations"))


def monthly_series(actual: DataFrame, planned: DataFrame, actual_year: int, plan_year: int,
                   date: str = "donation_date") -> DataFrame:
    """Donations per month: ``actual_year`` from actual donations and
    ``plan_year`` from planned ones, with the source of each row."""
    def per_month(df: DataFrame, year: int, source: str) -> DataFrame:
        return df.where(F.year(date) == year).groupBy(F.trunc(date, "month").alias("month")).agg(
            F.count("*").alias("donations")).withColumn("source", F.lit(source))
    return per_month(actual, actual_year, "actual").unionByName(per_month(planned, plan_year, "plan"))


def bonus_effect(donors: DataFrame, bonuses: DataFrame, donor: str = "donor_id") -> DataFrame:
    """Donors and mean confirmed donations with and without any bonus.
    Bonus rows are reduced to one row per donor before the join, so a donor
    with many bonuses is counted once."""
    per_donor = bonuses.groupBy(donor).agg(F.count("*").alias("_bonuses"))
    joined = donors.join(per_donor, donor, "left")
    status = F.when(F.coalesce(F.col("_bonuses"), F.lit(0)) > 0, "with bonus").otherwise("without bonus")
    return joined.groupBy(status.alias("bonus_status")).agg(
        F.count("*").alias("donors"), F.avg("confirmed_donations").alias("mean_donations"))


# Donation-count bands of the cohort table: (upper bound inclusive, label); the last is open.
COUNT_BANDS = [(1, "1"), (3, "2-3"), (5, "4-5"), (None, "6+")]


def cohort_frequency(donations: DataFrame, as_of=None, donor: str = "donor_id",
                     date: str = "donation_date", exact: bool = False) -> DataFrame:
    """Per first-donation year and donation-count band: donors, mean count,
    mean span in days (last minus first), mean gap and mean whole years
    since the first donation at ``as_of`` (default: the latest donation).

    The gap is the span divided by the donation count with whole-day
    truncation, as the programme's report defines it; ``exact`` gives the
    true mean gap, span / (count - 1), NULL for a single donation."""
    per = donations.groupBy(donor).agg(
        F.count("*").alias("_n"), F.min(date).alias("_first"), F.max(date).alias("_last"))
    if as_of is None:
        ref = donations.agg(F.max(date).alias("_as_of"))
    else:
        ref = donations.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("_as_of"))
    per = with_row(per, ref)
    span = F.datediff("_last", "_first")
    gap = F.when(F.col("_n") > 1, span / (F.col("_n") - 1)) if exact else F.floor(span / F.col("_n"))
    band = None
    for upper, label in COUNT_BANDS:
        if upper is None:
            band = band.otherwise(label)
        else:
            band = F.when(F.col("_n") <= upper, label) if band is None else band.when(F.col("_n") <= upper, label)
    years = F.floor(F.months_between("_as_of", "_first") / 12)
    staged = per.select(F.year("_first").alias("first_year"), band.alias("count_band"), "_n",
                        span.alias("_span"), gap.alias("_gap"), years.alias("_years"))
    return staged.groupBy("first_year", "count_band").agg(
        F.count("*").alias("donors"), F.avg("_n").alias("mean_donations"),
        F.avg("_span").alias("mean_span_days"), F.avg("_gap").alias("mean_gap_days"),
        F.avg("_years").alias("mean_years_since_first"))


def plan_completion(planned: DataFrame, actual: DataFrame, donor: str = "donor_id",
                    date: str = "donation_date", kind: str = "donation_type") -> DataFrame:
    """Per donation type: distinct planned (donor, date, type) rows, those
    matched by an actual donation of the donor on that date, and the percent
    completed (2 decimals).  Actual donations are reduced to distinct
    (donor, date) first, so several donations on one day match once."""
    plans = planned.select(donor, date, kind).distinct()
    done = actual.select(donor, date).distinct().withColumn("_done", F.lit(1))
    joined = plans.join(done, [donor, date], "left")
    per = joined.groupBy(kind).agg(F.count("*").alias("planned"),
                                   F.count("_done").alias("completed"))
    return per.withColumn("completion_percent",
                          F.round(F.col("completed") * 100.0 / F.col("planned"), 2))


def plan_calendar(planned: DataFrame, actual: DataFrame) -> DataFrame:
    """Plans and donations per calendar month: plans kept on their day, plans missed, and donations
    without a plan.  A donor counts once a day on each side; rows without donor or date are left out."""
    def marked(rows: DataFrame, is_plan: bool) -> DataFrame:
        return rows.select("donor_id", "donation_date", F.lit(is_plan).alias("plan"))
    days = (marked(planned, True).union(marked(actual, False)).dropna(subset=["donor_id", "donation_date"])
            .groupBy("donor_id", "donation_date").agg(
                F.bool_or("plan").alias("plan"), F.bool_or(~F.col("plan")).alias("gave")))
    months = days.groupBy(F.trunc("donation_date", "month").alias("month")).agg(
        F.count_if("plan").alias("planned"), F.count_if("gave").alias("donated"),
        F.count_if(F.col("plan") & F.col("gave")).alias("kept"))
    return months.select("*", (F.col("planned") - F.col("kept")).alias("missed"),
                         (F.col("donated") - F.col("kept")).alias("unplanned"))
