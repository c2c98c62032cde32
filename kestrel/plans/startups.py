"""Start-up funding: rounds and median amount raised per year, and the
check of whether a key column can join three company tables.

The analyses take tables in the start-up domain's own shape (a rounds table
with a funding date and an amount, and key sets of company tables); the
caller maps its source tables onto those shapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import age_years, days_between
from kestrel.operators._util import null_safe_join
from kestrel.operators.quantiles import exact_quantiles
from kestrel.operators.setops import overlap_counts
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table

MIN_ROUNDS = 50


def funding_by_year(rounds: DataFrame, date: str = "funded_at", amount: str = "raised",
                    min_rounds: int = MIN_ROUNDS) -> DataFrame:
    """Rounds and interpolated median amount per funding year, for years with
    more than ``min_rounds`` rounds (rounds without a date form their own
    year, NULL).  The median comes from a distributed rank, so one busy year
    is never gathered into a single buffer."""
    years = rounds.select(F.year(date).alias("funded_year"), F.col(amount).cast("double").alias("_v"))
    counts = years.groupBy("funded_year").agg(F.count("*").alias("rounds")) \
        .where(F.col("rounds") > min_rounds)
    kept = years.join(counts.select(F.col("funded_year").alias("_y")),
                      F.col("funded_year").eqNullSafe(F.col("_y")), "left_semi")
    medians = exact_quantiles(kept, "_v", {"median_raised": 0.5}, by="funded_year").drop("n")
    return null_safe_join(counts, medians, ["funded_year"], "left").select(
        "funded_year", "rounds", "median_raised")


def key_overlap_three(a: DataFrame, b: DataFrame, c: DataFrame) -> DataFrame:
    """Sizes of all seven regions of three key sets (distinct non-NULL keys of
    each one-column input): in_a, in_b, in_c and keys, empty regions as 0."""
    counts = overlap_counts([a, b, c])
    return counts.select(F.col("in_0").alias("in_a"), F.col("in_1").alias("in_b"),
                         F.col("in_2").alias("in_c"), "keys")


# Company head-count bands, right-closed: (lower, upper] with their labels.
SIZE_EDGES = [0, 1, 2, 3, 5, 10, 25, float("inf")]
SIZE_LABELS = ["1", "2", "3", "4-5", "6-10", "11-25", "26+"]
TOKEN_PRICE = 2.0
MIN_CATEGORY_DEALS = 15


def staff_education_by_size(people: DataFrame, education: DataFrame, person: str = "person_id",
                            company: str = "company_id") -> DataFrame:
    """Per head-count band of companies: staff, staff with and without an
    education record and both shares.  People are counted once (education
    rows are reduced to the set of people who have one before the join)."""
    from kestrel.functions.bands import right_closed_bin
    sizes = people.groupBy(company).agg(F.count_distinct(person).alias("_size"))
    educated = education.select(F.col(person)).distinct().withColumn("_educated", F.lit(1))
    staff = people.select(person, company).distinct().join(educated, person, "left") \
        .join(sizes, company)
    number, label = right_closed_bin(F.col("_size"), SIZE_EDGES, SIZE_LABELS)
    per = staff.groupBy(number.alias("band"), label.alias("size_band")).agg(
        F.count("*").alias("staff"), F.count("_educated").alias("with_education"))
    return per.select(
        "band", "size_band", "staff", "with_education",
        (F.col("staff") - F.col("with_education")).alias("without_education"),
        (F.col("with_education") / F.col("staff")).alias("share_with"),
        ((F.col("staff") - F.col("with_education")) / F.col("staff")).alias("share_without"))


def deal_review(companies: DataFrame, acquisitions: DataFrame, company: str = "company_id",
                token_price: float = TOKEN_PRICE, min_deals: int = MIN_CATEGORY_DEALS) -> DataFrame:
    """Deal candidates and prices as rows of (section, key, value, n):

    * ``candidates``: companies with funding rounds or acquired (key NULL);
    * ``mean_rounds``: mean funding rounds of candidates per status;
    * ``token_deals``: acquisitions for less than ``token_price`` of companies
      with known, non-zero funding (key NULL, value = their count);
    * ``price_median`` and ``price_std``: per category with more than
      ``min_deals`` positive prices below the category's upper IQR fence,
      the median and standard deviation of those prices (n = deals kept).

    ``companies`` has company, status, category, funding_total and
    funding_rounds; ``acquisitions`` has company and price_amount."""
    from kestrel.operators.outliers import trim_above_iqr_fence
    acquired = acquisitions.select(company).distinct().withColumn("_acquired", F.lit(True))
    marked = companies.join(acquired, company, "left")
    candidate = (F.coalesce(F.col("funding_rounds"), F.lit(0)) > 0) | F.col("_acquired").isNotNull()
    cands = marked.where(candidate)
    section = [
        cands.agg(F.lit("candidates").alias("section"), F.lit(None).cast("string").alias("key"),
                  F.count("*").cast("double").alias("value"), F.count("*").alias("n")),
        cands.groupBy(F.col("status").alias("key")).agg(
            F.lit("mean_rounds").alias("section"), F.avg("funding_rounds").alias("value"),
            F.count("*").alias("n")).select("section", "key", "value", "n")]
    deals = acquisitions.join(companies.select(company, "category", "funding_total"), company, "left")
    token = deals.where((F.col("price_amount") < token_price) & F.col("funding_total").isNotNull()
                        & (F.col("funding_total") != 0))
    section.append(token.agg(F.lit("token_deals").alias("section"), F.lit(None).cast("string").alias("key"),
                             F.count("*").cast("double").alias("value"), F.count("*").alias("n")))
    positive = deals.where(F.col("price_amount") > 0).select("category", F.col("price_amount").cast("double").alias("p"))
    kept = trim_above_iqr_fence(positive, "p", by="category")
    from kestrel.operators.quantiles import exact_quantiles
    stats = kept.groupBy("category").agg(F.count("*").alias("n"), F.stddev_samp("p").alias("_std")) \
        .where(F.col("n") > min_deals)
    med = exact_quantiles(kept, "p", {"_median": 0.5}, by="category").drop("n")
    spread = stats.join(med, "category")
    section.append(spread.select(F.lit("price_median").alias("section"), F.col("category").alias("key"),
                                 F.col("_median").alias("value"), "n"))
    section.append(spread.select(F.lit("price_std").alias("section"), F.col("category").alias("key"),
                                 F.col("_std").alias("value"), "n"))
    out = section[0]
    for s in section[1:]:
        out = out.unionByName(s)
    return out


# ---------------------------------------------------------------- exports of companies beside rounds

COMPANY_COLUMNS = ["name", "category_code", "status", "founded_at", "closed_at", "domain", "country_code",
                   "investment_rounds", "funding_rounds", "funding_total", "milestones"]
ROUND_COLUMNS = ["funding_round_id", "round_company_id", "funded_at", "funding_round_type", "raised_amount",
                 "pre_money_valuation", "participants", "is_first_round", "is_last_round"]


def companies_of(export: DataFrame) -> DataFrame:
    """One row per company id; each column is the company's first non-NULL value in row order."""
    return export.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(*[
        F.min_by(c, F.when(F.col(c).isNotNull(), F.col("row_no"))).alias(c) for c in COMPANY_COLUMNS])


def rounds_of(export: DataFrame) -> DataFrame:
    """The distinct funding rounds, whatever company shares their row."""
    return export.where(F.col("funding_round_id").isNotNull()).select(*ROUND_COLUMNS).distinct()


def with_round_figures(companies: DataFrame, rounds: DataFrame) -> DataFrame:
    """Add each company's number of rounds (0 if none) and the amount they raised."""
    figures = rounds.groupBy(F.col("round_company_id").alias("company_id")).agg(
        F.count("*").alias("rounds"), F.sum("raised_amount").alias("raised"))
    return companies.join(figures, "company_id", "left").select(
        *companies.columns, F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds"), "raised")


def company_rounds_split(spark: SparkSession, root: str) -> DataFrame:
    """Split the export into a written company table and a written round table, and report how
    many rounds have no known company; return the companies with their round figures."""
    export, out = read_table(spark, root, "company_rounds"), new_run_dir(spark, "company_rounds_split")
    companies_of(export).write.mode("error").parquet(f"{out}/companies")
    rounds_of(export).write.mode("error").parquet(f"{out}/rounds")
    companies, rounds = spark.read.parquet(f"{out}/companies"), spark.read.parquet(f"{out}/rounds")
    known = companies.select(F.col("company_id").alias("round_company_id"), F.lit(True).alias("_known"))
    rounds.join(known, "round_company_id", "left").agg(
        F.count("*").alias("rounds"), F.count_if(F.col("_known").isNull()).alias("rounds_without_company")) \
        .write.mode("error").parquet(f"{out}/report")
    return with_round_figures(companies, rounds)


def deal_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Companies that raised money, invested in others or were sold."""
    sold = (F.col("funding_rounds") > 0) | (F.col("investment_rounds") > 0) | (F.col("status") == "acquired")
    return companies_of(read_table(spark, root, "company_rounds")).where(sold).select(
        "company_id", "name", "category_code", "status", "funding_rounds", "investment_rounds", "funding_total")


def funding_pace(companies: DataFrame, rounds: DataFrame) -> DataFrame:
    """How old companies were at their first dated round, in completed years, and the mean days between rounds."""
    dated = rounds.where(F.col("funded_at").isNotNull()).groupBy(F.col("round_company_id").alias("company_id")).agg(
        F.count("*").alias("dated_rounds"), F.min("funded_at").alias("first_funded_at"), F.max("funded_at").alias("last_funded_at"))
    first, last, founded = F.col("first_funded_at"), F.col("last_funded_at"), F.col("founded_at")
    return companies.join(dated, "company_id").select(
        "company_id", "category_code", "status", "founded_at", "dated_rounds", "first_funded_at", "last_funded_at",
        F.when(founded <= first, age_years(founded, first)).cast("int").alias("age_at_first"),
        F.try_divide(days_between(first, last), F.col("dated_rounds") - 1).alias("mean_days_between"))


def company_funding_pace(spark: SparkSession, root: str) -> DataFrame:
    """How old companies are at their first funding round, and how fast further rounds follow."""
    export = read_table(spark, root, "company_rounds")
    return funding_pace(companies_of(export), rounds_of(export))


_COMPANIES_SQL = """
WITH companies AS (
  SELECT company_id, """ + ", ".join(
    f"arg_min({c}, row_no) FILTER ({c} IS NOT NULL) AS {c}" for c in COMPANY_COLUMNS) + """
  FROM company_rounds WHERE company_id IS NOT NULL GROUP BY company_id)
"""

COMPANY_ROUNDS_SPLIT_SQL = _COMPANIES_SQL + """,
rounds AS (
  SELECT DISTINCT funding_round_id, round_company_id, funded_at, funding_round_type, raised_amount,
         pre_money_valuation, participants, is_first_round, is_last_round
  FROM company_rounds WHERE funding_round_id IS NOT NULL)
SELECT c.*, count(r.funding_round_id) AS rounds, sum(r.raised_amount) AS raised
FROM companies c LEFT JOIN rounds r ON r.round_company_id = c.company_id GROUP BY ALL
"""

DEAL_CANDIDATES_SQL = _COMPANIES_SQL + """
SELECT company_id, name, category_code, status, funding_rounds, investment_rounds, funding_total
FROM companies WHERE funding_rounds > 0 OR investment_rounds > 0 OR status = 'acquired'
"""

COMPANY_FUNDING_PACE_SQL = _COMPANIES_SQL + """,
rounds AS (
  SELECT DISTINCT funding_round_id, round_company_id, funded_at, funding_round_type, raised_amount,
         pre_money_valuation, participants, is_first_round, is_last_round
  FROM company_rounds WHERE funding_round_id IS NOT NULL AND funded_at IS NOT NULL),
dated AS (SELECT round_company_id, count(*) AS n, min(funded_at) AS first_at, max(funded_at) AS last_at FROM rounds GROUP BY 1)
SELECT company_id, category_code, status, founded_at, n AS dated_rounds, first_at AS first_funded_at, last_at AS last_funded_at,
       CASE WHEN founded_at <= first_at THEN CAST(year(first_at) - year(founded_at)
            - CASE WHEN (month(first_at), day(first_at)) < (month(founded_at), day(founded_at)) THEN 1 ELSE 0 END AS INTEGER) END AS age_at_first,
       CASE WHEN n > 1 THEN (last_at - first_at) / (n - 1) END AS mean_days_between
FROM companies JOIN dated ON round_company_id = company_id
"""
