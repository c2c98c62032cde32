"""Flat listings: outlier trim, time-on-market segments, seasonality,
locality sell-through and price distributions.

Every segment analysis starts from the same trim: listings whose area,
rooms, balconies or ceiling height lie beyond the discrete 99th percentile
(and ceilings below the 1st) are dropped, all limits taken over the
untrimmed table with strict bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import add_days, month_name
from kestrel.functions.numeric import round_half_away, safe_ratio
from kestrel.operators.distributions import box_stats, describe
from kestrel.operators._util import one_row_of, with_row
from kestrel.operators.outliers import percentile_limits, strictly_inside
from kestrel.operators.profile import profile_missing
from kestrel.operators.quantiles import exact_quantiles
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table

MAIN_CITY = "Severograd"

TRIM_RULES = {
    "area_cap": ("total_area", 0.99),
    "rooms_cap": ("rooms", 0.99),
    "balcony_cap": ("balcony", 0.99),
    "ceiling_high": ("ceiling_height", 0.99),
    "ceiling_low": ("ceiling_height", 0.01),
}


def trim_limits(flats: DataFrame) -> DataFrame:
    """The five discrete-percentile limits, one row."""
    return percentile_limits(flats, TRIM_RULES, method="disc")


def trim_listings(flats: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Listings inside all limits; NULL rooms, balconies and ceilings pass, area must be known."""
    limits = trim_limits(flats) if limits is None else limits
    keep = (strictly_inside("total_area", high=F.col("area_cap"), keep_null=False)
            & strictly_inside("rooms", high=F.col("rooms_cap"))
            & strictly_inside("balcony", high=F.col("balcony_cap"))
            & strictly_inside("ceiling_height", low=F.col("ceiling_low"), high=F.col("ceiling_high")))
    return with_row(flats, limits).where(keep).select(*flats.columns)


def listing_outlier_trim(spark: SparkSession, root: str) -> DataFrame:
    """Trim the listings, write the kept rows and a report of the limits and
    rows removed, and return the written listings."""
    flats = read_table(spark, root, "flat_ads")
    limits = trim_limits(flats).cache()
    kept = trim_listings(flats, limits)
    out = new_run_dir(spark, "listing_outlier_trim")
    kept.write.mode("error").parquet(f"{out}/listings")
    written = spark.read.parquet(f"{out}/listings")
    before = flats.agg(F.count("*").alias("rows_before"))
    after = written.agg(F.count("*").alias("rows_after"))
    report = (one_row_of(limits, before, after)
              .withColumn("removed", F.col("rows_before") - F.col("rows_after"))
              .withColumn("removed_percent", F.col("removed") * 100.0 / F.col("rows_before")))
    report.write.mode("error").parquet(f"{out}/report")
    limits.unpersist()
    return written


def _trimmed(spark: SparkSession, root: str) -> DataFrame:
    return trim_listings(read_table(spark, root, "flat_ads"))


def _price_per_m2():
    return safe_ratio("last_price", "total_area")


def duration_segments(trimmed: DataFrame) -> DataFrame:
    """Closed city-type listings by (main city or rest) x time-on-market band."""
    closed = (trimmed.where((F.col("type") == "city") & F.col("days_exposition").isNotNull())
              .withColumn("region", F.when(F.col("city") == MAIN_CITY, "main").otherwise("rest"))
              .withColumn("band", F.when(F.col("days_exposition") <= 30, "month")
                          .when(F.col("days_exposition") <= 90, "quarter")
                          .when(F.col("days_exposition") <= 180, "half_year")
                          .otherwise("more")))
    keys = ["region", "band"]
    means = closed.groupBy(*keys).agg(
        F.count("*").alias("listings"),
        round_half_away(F.avg(_price_per_m2()), 2).alias("price_per_m2"),
        round_half_away(F.avg("total_area"), 2).alias("mean_area"))
    medians = _discrete_medians(closed, keys, {"rooms": "median_rooms",
                                               "balcony": "median_balcony",
                                               "floor": "median_floor"})
    return (means.join(medians, keys, "left")
            .select("region", "band", "listings", "price_per_m2", "mean_area",
                    F.col("median_rooms").cast("int"), F.col("median_balcony").cast("int"),
                    F.col("median_floor").cast("int")))


def _discrete_medians(df: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    from kestrel.operators.outliers import long_values
    q = exact_quantiles(long_values(df, list(columns), by=keys), "v", {"m": 0.5},
                        by=keys + ["measure"], method="disc")
    return q.groupBy(*keys).agg(*[F.max(F.when(F.col("measure") == c, F.col("m"))).alias(out)
                                  for c, out in columns.items()])


def listing_duration_segments(spark: SparkSession, root: str) -> DataFrame:
    """Closed city-type listings by main city or rest and by time on market."""
    return duration_segments(_trimmed(spark, root))


def seasonality(trimmed: DataFrame) -> DataFrame:
    """Per calendar month, city-type listings opened and closed: counts, ranks
    by count, mean price per m2 and area.  Months on only one side drop out."""
    city = trimmed.where(F.col("type") == "city").withColumn("_ppm", _price_per_m2())
    opened = city.withColumn("month", F.month("first_day_exposition"))
    closed = city.where(F.col("days_exposition").isNotNull()) \
        .withColumn("month", F.month(add_days(F.col("first_day_exposition"),
                                              F.col("days_exposition"))))

    def side(df: DataFrame, name: str) -> DataFrame:
        agg = df.groupBy("month").agg(
            F.count("*").alias(name),
            round_half_away(F.avg("_ppm"), 2).alias(f"{name}_price_per_m2"),
            round_half_away(F.avg("total_area"), 2).alias(f"{name}_mean_area"))
        # at most twelve rows, so a single-partition window is fine
        return agg.withColumn(f"{name}_rank",
                              F.rank().over(Window.orderBy(F.col(name).desc())).cast("int"))

    both = side(opened, "opened").join(side(closed, "closed"), "month", "inner")
    return both.select(F.col("month").cast("int"), month_name(F.col("month")).alias("month_name"),
                       "opened", "opened_rank", "opened_price_per_m2", "opened_mean_area",
                       "closed", "closed_rank", "closed_price_per_m2", "closed_mean_area")


def listing_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Opened and closed city-type listings per calendar month."""
    return seasonality(_trimmed(spark, root))


def sell_through(trimmed: DataFrame, k: int = 15, min_listings: int = 50) -> DataFrame:
    """The ``k`` busiest localities outside the main city, if above ``min_listings``."""
    rest = trimmed.where(F.col("city") != MAIN_CITY)
    per_city = rest.groupBy("city").agg(
        F.count("*").alias("listings"),
        F.count("days_exposition").alias("_closed"),
        F.avg(_price_per_m2()).alias("_ppm"),
        F.avg("total_area").alias("_area"),
        F.avg("days_exposition").alias("_days"))
    top = per_city.orderBy(F.col("listings").desc(), F.col("city").asc()).limit(k)
    return top.where(F.col("listings") > min_listings).select(
        "city", "listings",
        round_half_away(F.col("_closed") / F.col("listings"), 3).alias("closed_share"),
        round_half_away("_ppm", 2).alias("price_per_m2"),
        round_half_away("_area", 2).alias("mean_area"),
        round_half_away("_days", 2).alias("mean_days"))


def locality_sell_through(spark: SparkSession, root: str) -> DataFrame:
    """The 15 busiest localities outside the main city with over 50 listings."""
    return sell_through(_trimmed(spark, root))


def _with_price_per_m2(flats: DataFrame) -> DataFrame:
    return flats.withColumn("price_per_m2", _price_per_m2())


def listing_price_describe(spark: SparkSession, root: str) -> DataFrame:
    """Price, area and price per m2 described per settlement type."""
    flats = _with_price_per_m2(read_table(spark, root, "flat_ads"))
    return describe(flats, ["last_price", "total_area", "price_per_m2"], by=["type"])


def listing_price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of price per m2 per settlement type."""
    flats = _with_price_per_m2(read_table(spark, root, "flat_ads"))
    return box_stats(flats, "price_per_m2", by=["type"])


def table_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the raw listings."""
    return profile_missing(read_table(spark, root, "flat_ads"))


# Reference SQL (DuckDB dialect) stating the same results over the raw tables.
_TRIM_CTE = """
limits AS (
    SELECT quantile_disc(total_area, 0.99) AS area_cap,
           quantile_disc(rooms, 0.99) AS rooms_cap,
           quantile_disc(balcony, 0.99) AS balcony_cap,
           quantile_disc(ceiling_height, 0.99) AS ceiling_high,
           quantile_disc(ceiling_height, 0.01) AS ceiling_low
    FROM flat_ads
),
kept AS (
    SELECT f.* FROM flat_ads f, limits l
    WHERE f.total_area < l.area_cap
      AND (f.rooms < l.rooms_cap OR f.rooms IS NULL)
      AND (f.balcony < l.balcony_cap OR f.balcony IS NULL)
      AND ((f.ceiling_height > l.ceiling_low AND f.ceiling_height < l.ceiling_high)
           OR f.ceiling_height IS NULL)
)"""

LISTING_OUTLIER_TRIM_SQL = f"WITH {_TRIM_CTE} SELECT * FROM kept"

LISTING_DURATION_SEGMENTS_SQL = f"""
WITH {_TRIM_CTE},
closed AS (
    SELECT CASE WHEN city = 'Severograd' THEN 'main' ELSE 'rest' END AS region,
           CASE WHEN days_exposition <= 30 THEN 'month'
                WHEN days_exposition <= 90 THEN 'quarter'
                WHEN days_exposition <= 180 THEN 'half_year' ELSE 'more' END AS band,
           *
    FROM kept WHERE type = 'city' AND days_exposition IS NOT NULL
)
SELECT region, band, count(*) AS listings,
       round(avg(last_price / nullif(total_area, 0)), 2) AS price_per_m2,
       round(avg(total_area), 2) AS mean_area,
       CAST(quantile_disc(rooms, 0.5) AS INTEGER) AS median_rooms,
       CAST(quantile_disc(balcony, 0.5) AS INTEGER) AS median_balcony,
       CAST(quantile_disc(floor, 0.5) AS INTEGER) AS median_floor
FROM closed GROUP BY region, band
"""

LISTING_SEASONALITY_SQL = f"""
WITH {_TRIM_CTE},
city AS (SELECT *, last_price / nullif(total_area, 0) AS ppm FROM kept WHERE type = 'city'),
opened AS (
    SELECT month(first_day_exposition) AS month, count(*) AS opened,
           round(avg(ppm), 2) AS opened_price_per_m2, round(avg(total_area), 2) AS opened_mean_area
    FROM city GROUP BY 1
),
closed AS (
    SELECT month(CAST(first_day_exposition AS TIMESTAMP)
                 + to_microseconds(CAST(days_exposition * 86400000000 AS BIGINT))) AS month,
           count(*) AS closed,
           round(avg(ppm), 2) AS closed_price_per_m2, round(avg(total_area), 2) AS closed_mean_area
    FROM city WHERE days_exposition IS NOT NULL GROUP BY 1
)
SELECT CAST(o.month AS INTEGER) AS month, monthname(make_date(2000, o.month, 1)) AS month_name,
       o.opened, CAST(o.r AS INTEGER) AS opened_rank,
       o.opened_price_per_m2, o.opened_mean_area,
       c.closed, CAST(c.r AS INTEGER) AS closed_rank,
       c.closed_price_per_m2, c.closed_mean_area
FROM (SELECT *, rank() OVER (ORDER BY opened DESC) r FROM opened) o
JOIN (SELECT *, rank() OVER (ORDER BY closed DESC) r FROM closed) c USING (month)
"""

LOCALITY_SELL_THROUGH_SQL = f"""
WITH {_TRIM_CTE},
per_city AS (
    SELECT city, count(*) AS listings, count(days_exposition) AS closed_rows,
           avg(last_price / nullif(total_area, 0)) AS ppm, avg(total_area) AS area,
           avg(days_exposition) AS days
    FROM kept WHERE city <> 'Severograd' GROUP BY city
),
top AS (SELECT * FROM per_city ORDER BY listings DESC, city ASC LIMIT 15)
SELECT city, listings, round(closed_rows / listings, 3) AS closed_share,
       round(ppm, 2) AS price_per_m2, round(area, 2) AS mean_area, round(days, 2) AS mean_days
FROM top WHERE listings > 50
"""

LISTING_PRICE_DESCRIBE_SQL = """
WITH base AS (
    SELECT type, 'last_price' AS measure, CAST(last_price AS DOUBLE) AS v FROM flat_ads
    UNION ALL SELECT type, 'total_area', CAST(total_area AS DOUBLE) FROM flat_ads
    UNION ALL SELECT type, 'price_per_m2', last_price / nullif(total_area, 0) FROM flat_ads
)
SELECT type, measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM base WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY type, measure
"""

LISTING_PRICE_BOX_STATS_SQL = """
WITH base AS (
    SELECT type, last_price / nullif(total_area, 0) AS v FROM flat_ads
),
clean AS (SELECT * FROM base WHERE v IS NOT NULL AND NOT isnan(v)),
q AS (
    SELECT type, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3 FROM clean GROUP BY type
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.type, f.q1, f.median, f.q3,
       min(CASE WHEN c.v >= f.lo THEN c.v END) AS whisker_low,
       max(CASE WHEN c.v <= f.hi THEN c.v END) AS whisker_high,
       count(CASE WHEN c.v < f.lo OR c.v > f.hi THEN 1 END) AS outliers
FROM clean c JOIN f USING (type)
GROUP BY f.type, f.q1, f.median, f.q3
"""

TABLE_MISSING_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n FROM flat_ads),
m AS (
    SELECT 'id' AS "column", count(*) FILTER (WHERE id IS NULL) AS missing FROM flat_ads
    UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM flat_ads
    UNION ALL SELECT 'type', count(*) FILTER (WHERE type IS NULL) FROM flat_ads
    UNION ALL SELECT 'first_day_exposition', count(*) FILTER (WHERE first_day_exposition IS NULL) FROM flat_ads
    UNION ALL SELECT 'days_exposition', count(*) FILTER (WHERE days_exposition IS NULL OR isnan(days_exposition)) FROM flat_ads
    UNION ALL SELECT 'last_price', count(*) FILTER (WHERE last_price IS NULL OR isnan(last_price)) FROM flat_ads
    UNION ALL SELECT 'total_area', count(*) FILTER (WHERE total_area IS NULL OR isnan(total_area)) FROM flat_ads
    UNION ALL SELECT 'rooms', count(*) FILTER (WHERE rooms IS NULL) FROM flat_ads
    UNION ALL SELECT 'balcony', count(*) FILTER (WHERE balcony IS NULL) FROM flat_ads
    UNION ALL SELECT 'ceiling_height', count(*) FILTER (WHERE ceiling_height IS NULL OR isnan(ceiling_height)) FROM flat_ads
    UNION ALL SELECT 'floor', count(*) FILTER (WHERE floor IS NULL) FROM flat_ads
)
SELECT "column", missing, missing / (SELECT n FROM t) AS share FROM m
UNION ALL
SELECT '__all__', sum(missing), sum(missing) / ((SELECT n FROM t) * 11) FROM m
"""


# Listing columns for the correlation matrix: interval-scaled, then categorical.
PHIK_INTERVAL = ["last_price", "total_area", "price_per_m2", "rooms", "balcony", "ceiling_height",
                 "floor", "days_exposition"]
PHIK_CATEGORICAL = ["type", "main_city", "exposition_month"]


def listing_phik_matrix(spark: SparkSession, root: str) -> DataFrame:
    """phi-K correlation of every pair of trimmed-listing columns, to see which
    attributes move with the price."""
    from kestrel.operators.correlation import phik_matrix
    flats = _trimmed(spark, root).select(
        *[c for c in PHIK_INTERVAL if c != "price_per_m2"], "type",
        _price_per_m2().alias("price_per_m2"),
        (F.col("city") == MAIN_CITY).alias("main_city"),
        F.month("first_day_exposition").alias("exposition_month"))
    return phik_matrix(flats, PHIK_INTERVAL, PHIK_CATEGORICAL)
