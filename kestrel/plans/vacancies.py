"""Job vacancies: salaries, who offers what kind of work, and the skills in demand."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import round_half_away
from kestrel.sources.tables import read_table


def salary_range(vacancies: DataFrame) -> DataFrame:
    """Mean (whole numbers, halves away from zero), minimum and maximum of
    both salary bounds; missing bounds are ignored."""
    lo, hi = F.col("salary_from").cast("double"), F.col("salary_to").cast("double")
    stats = vacancies.agg(
        F.avg(lo).alias("_from_mean"), F.min(lo).alias("from_min"), F.max(lo).alias("from_max"),
        F.avg(hi).alias("_to_mean"), F.min(hi).alias("to_min"), F.max(hi).alias("to_max"))
    return stats.select(round_half_away(F.col("_from_mean"), 0).alias("from_mean"),
                        "from_min", "from_max",
                        round_half_away(F.col("_to_mean"), 0).alias("to_mean"), "to_min", "to_max")


# Breakdowns of the vacancy table: (name, grouping columns, how many top rows; None keeps all).
BREAKDOWNS = [
    ("area", ["area"], 5),
    ("employer", ["employer"], 10),
    ("employment", ["employment"], 10),
    ("schedule", ["schedule"], 10),
    ("schedule_employment", ["schedule", "employment"], 10),
    ("first_skill", ["key_skill"], 10),
    ("experience", ["experience"], None),
]
# Title fragments of analyst jobs; case matters.
ANALYST_TITLES = ["Аналитик данных", "Системный аналитик"]


def breakdown_counts(vacancies: DataFrame, breakdowns=BREAKDOWNS) -> DataFrame:
    """Vacancy counts per breakdown with its own top-k (ties by value): rows of
    (breakdown, value, second_value, vacancies, rank).  NULL is a value.

    The table is read once: one grouping-sets aggregate counts all breakdowns.
    Each breakdown is first cut to its top rows in slices, so a long list of
    employers is not sorted in one task."""
    columns = sorted({c for _, cols, _ in breakdowns for c in cols})
    counts = vacancies.groupingSets([cols for _, cols, _ in breakdowns], *columns).agg(
        F.count("*").alias("vacancies"), F.grouping_id(*columns).alias("_gid"))
    described = F.lit(None)
    for name, cols, k in breakdowns:
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in cols)
        described = F.when(F.col("_gid") == gid, F.struct(
            F.lit(name).alias("breakdown"), F.col(cols[0]).cast("string").alias("value"),
            (F.col(cols[1]) if len(cols) > 1 else F.lit(None)).cast("string").alias("second_value"),
            F.lit(k).cast("int").alias("k"))).otherwise(described)
    rows = counts.select(described.alias("_d"), "vacancies").select("_d.*", "vacancies")
    order = [F.col("vacancies").desc(), F.col("value").asc_nulls_first(), F.col("second_value").asc_nulls_first()]
    for slot in ([F.pmod(F.hash("value", "second_value"), F.lit(64))], []):
        rank = F.row_number().over(Window.partitionBy("breakdown", *slot).orderBy(*order))
        rows = rows.withColumn("rank", rank).where(F.col("k").isNull() | (F.col("rank") <= F.col("k")))
    return rows.select("breakdown", "value", "second_value", "vacancies", "rank")


def _title_matches(patterns: Sequence[str]) -> Column:
    return F.coalesce(reduce(or_, (F.col("name").contains(p) for p in patterns)), F.lit(False))


def grade_share(vacancies: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Vacancies per experience grade among titles containing any pattern
    (case-sensitive), with their percent of those vacancies (2 decimals)."""
    per = vacancies.where(_title_matches(patterns)).groupBy("experience").agg(F.count("*").alias("vacancies"))
    total = F.sum("vacancies").over(Window.partitionBy())  # over one row per grade
    return per.select("experience", "vacancies",
                      round_half_away(F.col("vacancies") * 100.0 / total, 2).alias("percent"))


def top_offers(vacancies: DataFrame, patterns: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` (employer, schedule, employment) combinations with most
    matching vacancies (ties by the combination), with mean salary bounds
    (2 decimals)."""
    per = vacancies.where(_title_matches(patterns)).groupBy("employer", "schedule", "employment").agg(
        round_half_away(F.avg("salary_from"), 2).alias("salary_from_mean"),
        round_half_away(F.avg("salary_to"), 2).alias("salary_to_mean"),
        F.count("*").alias("vacancies"))
    return per.orderBy(F.col("vacancies").desc(), "employer", "schedule", "employment").limit(k)


def skill_demand(vacancies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` skills that most vacancies of each experience grade list (ties by skill).

    A skill counts once per vacancy; text is compared exactly; NULL skills add nothing
    and a NULL grade is a grade of its own."""
    counts = (vacancies.select("experience", F.explode(F.array_distinct("key_skills")).alias("skill"))
              .where(F.col("skill").isNotNull()).groupBy("experience", "skill").agg(F.count("*").alias("vacancies")))
    order = Window.partitionBy("experience").orderBy(F.col("vacancies").desc(), "skill")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "experience", "rank", "skill", "vacancies")


# ---------------------------------------------------------------- over the raw table

def vacancy_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Vacancies by area, employer, employment, schedule, first listed skill and experience."""
    raw = read_table(spark, root, "vacancies")
    return breakdown_counts(raw.withColumn("key_skill", F.get("key_skills", F.lit(0))))


def vacancy_grade_share(spark: SparkSession, root: str) -> DataFrame:
    """Analyst vacancies by experience grade."""
    return grade_share(read_table(spark, root, "vacancies"), ANALYST_TITLES)


def vacancy_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    """The ten skills most in demand at each experience grade."""
    return skill_demand(read_table(spark, root, "vacancies"))


def employer_offers(spark: SparkSession, root: str) -> DataFrame:
    """The five commonest kinds of offers to analysts, with their mean salaries."""
    return top_offers(read_table(spark, root, "vacancies"), ANALYST_TITLES)


# ---------------------------------------------------------------- reference SQL

VACANCY_GRADE_SHARE_SQL = """
WITH v AS (SELECT experience FROM vacancies
           WHERE contains(name, 'Аналитик данных') OR contains(name, 'Системный аналитик'))
SELECT experience, count(*) AS vacancies, round(count(*) * 100.0 / (SELECT count(*) FROM v), 2) AS percent
FROM v GROUP BY experience
"""

VACANCY_SKILL_DEMAND_SQL = """
WITH s AS (SELECT experience, unnest(list_distinct(key_skills)) AS skill FROM vacancies),
c AS (SELECT experience, skill, count(*) AS vacancies FROM s WHERE skill IS NOT NULL GROUP BY ALL)
SELECT experience, row_number() OVER (PARTITION BY experience ORDER BY vacancies DESC, skill) AS rank, skill, vacancies
FROM c QUALIFY rank <= 10
"""

EMPLOYER_OFFERS_SQL = """
SELECT employer, schedule, employment, round(avg(salary_from), 2) AS salary_from_mean,
       round(avg(salary_to), 2) AS salary_to_mean, count(*) AS vacancies
FROM vacancies WHERE contains(name, 'Аналитик данных') OR contains(name, 'Системный аналитик')
GROUP BY employer, schedule, employment
ORDER BY vacancies DESC, employer NULLS FIRST, schedule NULLS FIRST, employment NULLS FIRST LIMIT 5
"""

VACANCY_BREAKDOWNS_SQL = """
WITH v AS (SELECT *, key_skills[1] AS key_skill FROM vacancies),
c AS (
  SELECT 'area' AS breakdown, area AS value, NULL::VARCHAR AS second_value, count(*) AS vacancies, 5 AS k FROM v GROUP BY area
  UNION ALL SELECT 'employer', employer, NULL, count(*), 10 FROM v GROUP BY employer
  UNION ALL SELECT 'employment', employment, NULL, count(*), 10 FROM v GROUP BY employment
  UNION ALL SELECT 'schedule', schedule, NULL, count(*), 10 FROM v GROUP BY schedule
  UNION ALL SELECT 'schedule_employment', schedule, employment, count(*), 10 FROM v GROUP BY schedule, employment
  UNION ALL SELECT 'first_skill', key_skill, NULL, count(*), 10 FROM v GROUP BY key_skill
  UNION ALL SELECT 'experience', experience, NULL, count(*), NULL FROM v GROUP BY experience)
SELECT breakdown, value, second_value, vacancies,
       row_number() OVER (PARTITION BY breakdown ORDER BY vacancies DESC, value NULLS FIRST, second_value NULLS FIRST) AS rank
FROM c QUALIFY k IS NULL OR rank <= k
"""
