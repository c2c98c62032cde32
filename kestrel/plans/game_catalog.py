"""Video-game catalog: cleaning a raw catalog export and summarising it by
score band and platform.

The raw export has free-form headers, placeholder tokens in numeric
columns ('unknown' sales, 'tbd' user scores), names in mixed case, repeated
rows and releases outside the studied years.  Cleaning is a chain of the
cleaning operators; every step is a column expression or a grouped
aggregate, so the catalog can be any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.bands import score_band
from kestrel.functions.text import title_case
from kestrel.operators.cleaning import (clean_column_names, clean_sentinels, fill_constant,
                                        impute_group_median)
from kestrel.operators.profile import profile_categories

NUMERIC_TYPES = {"year_of_release": "int", "na_sales": "double", "eu_sales": "double",
                 "jp_sales": "double", "other_sales": "double", "critic_score": "double",
                 "user_score": "double"}
SALES = ["na_sales", "eu_sales", "jp_sales", "other_sales"]
CATALOG_COLUMNS = ["name", "platform", "year_of_release", "genre", "na_sales", "eu_sales",
                   "jp_sales", "other_sales", "critic_score", "user_score", "rating", "total_sales"]
FIRST_YEAR, LAST_YEAR = 2000, 2013
# Score bands, highest first: user scores are 0-10, critic scores 0-100.
USER_BANDS = ([8.0, 3.0, 0.0], ["high", "medium", "low"])
CRITIC_BANDS = ([80.0, 30.0, 0.0], ["high", "medium", "low"])
NO_SCORE = "no data"
TOP_PLATFORMS = 7


def clean_catalog(raw: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Cleaned catalog: snake_case headers; tokens to NULL and numeric types;
    names title-cased, platform and genre case-folded; missing rating filled
    with 'unknown'; missing regional sales imputed from the genre's median
    (each column from itself); rows that are equal in every column once;
    releases
    within [first_year, last_year]; total_sales added."""
    df = clean_sentinels(clean_column_names(raw), NUMERIC_TYPES)
    df = (df.withColumn("name", title_case(F.trim("name")))
          .withColumn("platform", F.lower(F.trim("platform")))
          .withColumn("genre", F.lower(F.trim("genre")))
          .withColumn("rating", F.upper(F.trim("rating"))))
    df = fill_constant(df, {"rating": "unknown"})
    df = impute_group_median(df, SALES, by="genre")
    in_years = (df.where(F.col("name").isNotNull() & F.col("year_of_release").between(first_year, last_year))
                .distinct())
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in SALES[1:]), F.coalesce(F.col(SALES[0]), F.lit(0.0)))
    return in_years.withColumn("total_sales", total).select(*CATALOG_COLUMNS)


def catalog_summary(catalog: DataFrame, k: int = TOP_PLATFORMS) -> DataFrame:
    """Games per user-score band, per critic-score band and for the ``k``
    platforms with most games (ties by platform name), as rows of
    (dimension, value, games, share).

    The three breakdowns are counted in one pass over the catalog: each game
    contributes one (dimension, value) pair per breakdown."""
    bands = catalog.select(
        score_band(F.col("user_score"), *USER_BANDS, NO_SCORE).alias("user_score_band"),
        score_band(F.col("critic_score"), *CRITIC_BANDS, NO_SCORE).alias("critic_score_band"),
        F.col("platform").alias("top_platform"))
    counts = profile_categories(bands, bands.columns).select(
        F.col("column").alias("dimension"), "value", F.col("rows").alias("games"), "share")
    top = counts.where(F.col("dimension") == "top_platform") \
        .orderBy(F.col("games").desc(), F.col("value").asc_nulls_last()).limit(k)
    return counts.where(F.col("dimension") != "top_platform").unionByName(top)
