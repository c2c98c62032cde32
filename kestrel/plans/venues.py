"""Restaurants of a city: the venue mix by category and district, chain
against independent venues, the largest chains, and seats, ratings and
bills by segment.

The analyses take a venue table with name, category, district, chain (0/1
or boolean), seats, rating, price and avg_bill.  Names are title-cased and
venues deduplicated on (name, address) first.  All results are long tables
(dimension, value, measures), one grouped aggregate per dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import contains_flag, range_midpoint
from kestrel.operators._util import null_safe_join, one_row_of
from kestrel.operators.aggregates import value_counts
from kestrel.operators.cleaning import dedup_normalized
from kestrel.operators.profile import profile_missing
from kestrel.operators.quantiles import exact_quantiles
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table

TOP_CHAINS = 15


def clean_venues(raw: DataFrame, order_by: Sequence[str] = ("id",)) -> DataFrame:
    """Title-case names and addresses and keep the first venue per (name, address)."""
    return dedup_normalized(raw, ["name", "address"], list(order_by))


def _is_chain() -> F.Column:
    return F.col("chain").cast("int") == 1


def venue_mix(venues: DataFrame, district: str | None = None) -> DataFrame:
    """Venues by category, by district, and (when ``district`` is given) by
    category inside that district: (dimension, value, venues, share)."""
    parts = [
        value_counts(venues.select(F.col("category").alias("value")), "value", count_name="venues")
        .select(F.lit("category").alias("dimension"), "value", "venues", "share"),
        value_counts(venues.select(F.col("district").alias("value")), "value", count_name="venues")
        .select(F.lit("district").alias("dimension"), "value", "venues", "share")]
    if district is not None:
        inside = venues.where(F.col("district") == district).select(F.col("category").alias("value"))
        parts.append(value_counts(inside, "value", count_name="venues")
                     .select(F.lit(f"category in {district}").alias("dimension"), "value", "venues", "share"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chain_share(venues: DataFrame) -> DataFrame:
    """Chain and independent venues, count and percent, overall (category
    NULL) and per category."""
    per = venues.rollup("category").agg(
        F.count_if(_is_chain()).alias("chain"), F.count_if(~_is_chain()).alias("independent"),
        F.count("*").alias("venues"), F.grouping("category").alias("_all"))
    return per.select(
        F.when(F.col("_all") == 1, F.lit(None)).otherwise(F.col("category")).alias("category"),
        "chain", "independent", "venues",
        (F.col("chain") * 100.0 / F.col("venues")).alias("chain_percent"),
        (F.col("independent") * 100.0 / F.col("venues")).alias("independent_percent"))


def top_chains(venues: DataFrame, k: int = TOP_CHAINS, chains_only: bool = True) -> DataFrame:
    """The ``k`` names with most outlets (ties by name): outlets, mean rating
    and the name's first category alphabetically, then the count of those
    chains per category as rows with name NULL."""
    pool = venues.where(_is_chain()) if chains_only else venues
    per_name = pool.groupBy("name").agg(
        F.count("*").alias("outlets"), F.avg("rating").alias("mean_rating"),
        F.min("category").alias("category"))
    top = per_name.orderBy(F.col("outlets").desc(), F.col("name").asc()).limit(k)
    mix = top.groupBy("category").agg(F.count("*").alias("outlets")).select(
        F.lit(None).cast("string").alias("name"), "category", "outlets",
        F.lit(None).cast("double").alias("mean_rating"))
    return top.select("name", "category", "outlets", "mean_rating").unionByName(mix)


# (dimension, measure) pairs of the segment profile.
SEGMENTS = [("category", "seats"), ("category", "rating"), ("price", "rating"), ("district", "avg_bill")]


def segment_profile(venues: DataFrame, segments=SEGMENTS) -> DataFrame:
    """Median seats and mean rating by category; mean and median rating by
    price level; mean and median bill by district.  Rows of (dimension,
    value, measure, mean, median); medians are interpolated.

    Every (dimension, measure) pair is unpivoted into one long table, so
    all means come from one aggregate and all medians from one ranked pass."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(dim).cast("string").alias("value"),
                 F.lit(measure).alias("measure"), F.col(measure).cast("double").alias("_v"))
        for dim, measure in segments]))
    long = venues.select(cells.alias("_c")).select("_c.*") \
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    keys = ["dimension", "measure", "value"]
    means = long.groupBy(*keys).agg(F.avg("_v").alias("mean"))
    medians = exact_quantiles(long, "_v", {"median": 0.5}, by=keys).drop("n")
    return null_safe_join(means, medians, keys, "left").select(
        "dimension", "value", "measure", "mean", "median")


# ---------------------------------------------------------------- over the raw table

CENTRAL_DISTRICT = "Центральный административный округ"
ALWAYS_OPEN = "ежедневно, круглосуточно"
PREPARED_COLUMNS = ["id", "name", "address", "district", "category", "hours", "rating", "chain", "seats", "price",
                    "avg_bill", "is_24_7", "middle_avg_bill", "middle_coffee_cup"]


def prepare_venues(raw: DataFrame) -> DataFrame:
    """One row per place, with missing texts as empty text, whether it never closes, and the middle
    of its bill and of its price for a cup of coffee."""
    filled = clean_venues(raw).fillna("", ["hours", "price", "avg_bill"])
    return filled.withColumns({
        "is_24_7": contains_flag("hours", ALWAYS_OPEN),
        "middle_avg_bill": range_midpoint("avg_bill", "Средний счёт"),
        "middle_coffee_cup": range_midpoint("avg_bill", "Цена чашки капучино")}).select(*PREPARED_COLUMNS)


def venue_preparation(spark: SparkSession, root: str) -> DataFrame:
    """Write the prepared venues, the missing values per raw column, and how many venues were dropped
    as copies; return the written venues."""
    raw, out = read_table(spark, root, "venues"), new_run_dir(spark, "venue_preparation")
    prepare_venues(raw).write.mode("error").parquet(f"{out}/venues")
    written = spark.read.parquet(f"{out}/venues")
    profile_missing(raw).write.mode("error").parquet(f"{out}/missing")
    dropped = F.col("raw_rows") - F.col("venues")
    one_row_of(raw.agg(F.count("*").alias("raw_rows")), written.agg(F.count("*").alias("venues"))).select(
        "raw_rows", dropped.alias("dropped"), F.try_divide(dropped * 100.0, F.col("raw_rows")).alias("dropped_percent")) \
        .write.mode("error").parquet(f"{out}/copies")
    return written


def category_mix(venues: DataFrame, district: str = CENTRAL_DISTRICT) -> DataFrame:
    """Venues, chains and independents per category, in the whole city (scope ``all``) and in one
    district (scope ``central``), counted in one pass."""
    scopes = F.when(F.col("district") == district, F.array(F.lit("all"), F.lit("central"))).otherwise(F.array(F.lit("all")))
    per = venues.select(F.explode(scopes).alias("scope"), "category", "chain").groupBy("scope", "category").agg(
        F.count("*").alias("venues"), F.count_if(F.col("chain") == 1).alias("chains"),
        F.count_if(F.col("chain") == 0).alias("independents"))
    known = F.col("chains") + F.col("independents")
    return per.select(
        "scope", "category", "venues",
        (F.col("venues") * 100.0 / F.sum("venues").over(Window.partitionBy("scope"))).alias("venue_percent"),
        "chains", "independents", F.try_divide(F.col("chains") * 100.0, known).alias("chain_percent"),
        F.try_divide(F.col("independents") * 100.0, known).alias("independent_percent"))


def venue_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Categories of venues in the whole city and in its central district."""
    return category_mix(prepare_venues(read_table(spark, root, "venues")))


def venue_mix_and_chains(spark: SparkSession, root: str) -> DataFrame:
    """Rows of (dimension, value) with their measures: venues by category and district, chains and
    independents by category, and the largest chains with the categories they belong to."""
    clean = clean_venues(read_table(spark, root, "venues"))
    mix = venue_mix(clean).select("dimension", "value", "venues", (F.col("share") * 100.0).alias("percent"))
    shares = chain_share(clean).select(
        F.lit("chain share").alias("dimension"), F.coalesce("category", F.lit("all")).alias("value"), "venues",
        "chain_percent", "independent_percent")
    top = top_chains(clean).select(
        F.when(F.col("name").isNull(), "category of top chains").otherwise("top chain").alias("dimension"),
        F.coalesce("name", "category").alias("value"), F.col("outlets").alias("venues"), "mean_rating")
    return mix.unionByName(shares, allowMissingColumns=True).unionByName(top, allowMissingColumns=True)


def venue_segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Seats and ratings by category, ratings by price level and bills by district."""
    venues = prepare_venues(read_table(spark, root, "venues"))
    return segment_profile(venues.withColumns({"price": F.nullif("price", F.lit("")), "avg_bill": F.col("middle_avg_bill")}))


# ---------------------------------------------------------------- reference SQL

_TITLE_SQL = "list_aggregate([upper(r[1]) || r[2:] for r in regexp_extract_all(lower({}), '\\p{{L}}+|\\P{{L}}+')], 'string_agg', '')"

_PREPARED_SQL = """
WITH titled AS (
  SELECT * REPLACE (""" + _TITLE_SQL.format("name") + " AS name, " + _TITLE_SQL.format("address") + """ AS address,
                    coalesce(hours, '') AS hours, coalesce(price, '') AS price, coalesce(avg_bill, '') AS avg_bill),
         [CAST(n AS DOUBLE) for n in regexp_extract_all(coalesce(avg_bill, ''), '[0-9]+')] AS numbers
  FROM venues),
prepared AS (
  SELECT id, name, address, district, category, hours, rating, chain, seats, price, avg_bill,
         contains(hours, 'ежедневно, круглосуточно') AS is_24_7,
         CASE WHEN starts_with(avg_bill, 'Средний счёт') THEN list_avg(numbers) END AS middle_avg_bill,
         CASE WHEN starts_with(avg_bill, 'Цена чашки капучино') THEN list_avg(numbers) END AS middle_coffee_cup
  FROM titled QUALIFY row_number() OVER (PARTITION BY name, address ORDER BY id NULLS FIRST) = 1)
"""

VENUE_PREPARATION_SQL = _PREPARED_SQL + "SELECT * FROM prepared"

VENUE_CATEGORY_MIX_SQL = _PREPARED_SQL + """,
scoped AS (
  SELECT 'all' AS scope, category, chain FROM prepared
  UNION ALL SELECT 'central', category, chain FROM prepared WHERE district = 'Центральный административный округ'),
counts AS (
  SELECT scope, category, count(*) AS venues, count(*) FILTER (chain = 1) AS chains,
         count(*) FILTER (chain = 0) AS independents
  FROM scoped GROUP BY scope, category)
SELECT scope, category, venues, 100.0 * venues / sum(venues) OVER (PARTITION BY scope) AS venue_percent,
       chains, independents, 100.0 * chains / nullif(chains + independents, 0) AS chain_percent,
       100.0 * independents / nullif(chains + independents, 0) AS independent_percent
FROM counts
"""
