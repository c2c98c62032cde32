"""Ticket sales: order preparation and the analyses that read it.

The preparation is a daily batch job.  Raw orders are trimmed per currency
below the interpolated 99th percentile of revenue, reloaded copies (equal in
every column but the order id) are folded into one order, tenge amounts are
converted to roubles at the order date's rate, and event attributes are
attached.  The analyses (calendar, seasonal mix and prices, daily KPIs,
market shares, device tests) all read the prepared table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.bands import right_closed_bin
from kestrel.functions.dates import hours_between, season_of, weekday
from kestrel.functions.numeric import relative_change, safe_ratio
from kestrel.operators._util import attach_groups, column, one_row_of, with_row
from kestrel.operators.aggregates import pivot_found, share_of_total
from kestrel.operators.distributions import histogram
from kestrel.operators.inference import rank_and_normality_tests
from kestrel.operators.outliers import iqr_fences, trim_below_group_quantile
from kestrel.operators.profile import (downcast, downcast_plan, profile_categories, profile_duplicates,
                                       profile_table)
from kestrel.operators.sequence import frequent, previous_values
from kestrel.operators.setops import membership_masks, overlap_two
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table

RAW_COLUMNS = ["order_id", "user_id", "created_dt_msk", "created_ts_msk", "event_id",
               "cinema_circuit", "age_limit", "currency_code", "device_type_canonical",
               "revenue", "service_name", "tickets_count", "total", "days_since_prev"]
PREPARED_COLUMNS = RAW_COLUMNS + ["revenue_rub", "one_ticket_revenue_rub", "month", "season",
                                  "event_type_main", "region_name", "city_name"]
CATEGORY_COLUMNS = ["cinema_circuit", "age_limit", "currency_code", "device_type_canonical",
                    "service_name"]


# ---------------------------------------------------------------- preparation

def trim_revenue(orders: DataFrame, p: float = 0.99) -> DataFrame:
    """Orders with revenue strictly below their currency's interpolated p-quantile."""
    return trim_below_group_quantile(orders, "revenue", p, by="currency_code")


def fold_reloads(orders: DataFrame, copies: str | None = None) -> DataFrame:
    """One row per group of orders equal in every column but order_id (NULLs
    equal); the group keeps its smallest order_id, and the column ``copies`` counts its rows.
    A grouped aggregate with map-side combining, so one huge group never lands on one task unreduced."""
    others = [c for c in orders.columns if c != "order_id"]
    count = [F.count(F.lit(1)).alias(copies)] if copies else []
    return orders.groupBy(*others).agg(F.min("order_id").alias("order_id"), *count).select(*orders.columns, *([copies] if copies else []))


def to_roubles(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add revenue_rub: roubles as they are; tenge times the day's rate over its
    nominal; NULL when the day has no rate.  The rate table has one row per
    calendar day, so it is broadcast."""
    kzt = rates.where(F.col("cdx") == "kzt").select(
        F.col("data").alias("_rate_day"), (F.col("curs") / F.col("nominal")).alias("_per_unit"))
    joined = orders.join(F.broadcast(kzt),
                         (F.col("currency_code") == "kzt") & (F.col("created_dt_msk") == F.col("_rate_day")),
                         "left")
    rub = (F.when(F.col("currency_code") == "rub", F.col("revenue"))
           .when(F.col("currency_code") == "kzt", F.col("revenue") * F.col("_per_unit")))
    return joined.withColumn("revenue_rub", rub).drop("_rate_day", "_per_unit")


def prepare_orders(orders: DataFrame, events: DataFrame, rates: DataFrame) -> DataFrame:
    """The prepared order table: trim, fold reloads, convert, derive, enrich."""
    return enrich_orders(fold_reloads(trim_revenue(orders)), events, rates)


def enrich_orders(orders: DataFrame, events: DataFrame, rates: DataFrame, *more: str) -> DataFrame:
    """Add amounts in roubles, month, season and event attributes; ``more`` names further columns to keep."""
    converted = to_roubles(orders, rates)
    derived = (converted
               .withColumn("one_ticket_revenue_rub", safe_ratio("revenue_rub", "tickets_count"))
               .withColumn("month", F.month("created_dt_msk"))
               .withColumn("season", season_of(F.col("month"))))
    attrs = events.select("event_id", "event_type_main", "region_name", "city_name")
    return derived.join(attrs, "event_id", "left").select(*PREPARED_COLUMNS, *more)


def raw_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw orders, events and exchange rates."""
    return (read_table(spark, root, "ticket_orders"), read_table(spark, root, "ticket_events"),
            read_table(spark, root, "tenge_rates"))


def prepared(spark: SparkSession, root: str) -> DataFrame:
    return prepare_orders(*raw_tables(spark, root))


def ticket_order_preparation(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily preparation: write the prepared orders and a report of rows
    removed by the trim and the reload fold (count and percent of raw rows)
    and of orders left without a rate or an event; return the written table."""
    orders, events, rates = raw_tables(spark, root)
    trimmed = trim_revenue(orders)
    folded = fold_reloads(trimmed)
    table = enrich_orders(folded, events, rates)
    out = new_run_dir(spark, "ticket_order_preparation")
    table.write.mode("error").parquet(f"{out}/orders")
    written = spark.read.parquet(f"{out}/orders")
    counts = one_row_of(orders.agg(F.count("*").alias("raw_rows")),
                        trimmed.agg(F.count("*").alias("after_trim")),
                        folded.agg(F.count("*").alias("after_fold")),
                        written.agg(
                            F.count("*").alias("prepared_rows"),
                            F.count_if(F.col("revenue_rub").isNull()).alias("without_rate"),
                            F.count_if(F.col("event_type_main").isNull()).alias("without_event")))
    report = counts.select(
        "*",
        (F.col("raw_rows") - F.col("after_trim")).alias("trim_removed"),
        ((F.col("raw_rows") - F.col("after_trim")) * 100.0 / F.col("raw_rows")).alias("trim_removed_percent"),
        (F.col("after_trim") - F.col("after_fold")).alias("fold_removed"),
        ((F.col("after_trim") - F.col("after_fold")) * 100.0 / F.col("raw_rows")).alias("fold_removed_percent"))
    report.write.mode("error").parquet(f"{out}/report")
    return written


# ---------------------------------------------------------------- raw-table checks

def ticket_order_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders repeating another order in every column but the id."""
    orders = read_table(spark, root, "ticket_orders")
    return profile_duplicates(orders, [c for c in orders.columns if c != "order_id"])


def ticket_event_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Can event_id join orders to events?  Keys only in orders, in both, only in events."""
    orders, events = read_table(spark, root, "ticket_orders"), read_table(spark, root, "ticket_events")
    masks = membership_masks([orders.select("event_id"), events.select("event_id")], key="event_id")
    sizes = masks.agg(F.count_if(F.col("mask") == 1).alias("only_orders"),
                      F.count_if(F.col("mask") == 3).alias("both"),
                      F.count_if(F.col("mask") == 2).alias("only_events"))
    orphan_keys = masks.where(F.col("mask") == 1).select("event_id")
    orphans = orders.join(orphan_keys, "event_id", "left_semi") \
        .agg(F.count("*").alias("orders_without_event"))
    return with_row(sizes, orphans)


def ticket_revenue_fences(spark: SparkSession, root: str) -> DataFrame:
    """Per currency: revenue quartiles, p99 cap and IQR fences, with the rows beyond them."""
    orders = read_table(spark, root, "ticket_orders")
    fences = iqr_fences(orders, "revenue", by="currency_code", extra={"p99": 0.99}).drop("n")
    limits = ["q1", "median", "q3", "p99", "lower_fence", "upper_fence"]
    return attach_groups(orders, fences, ["currency_code"], null_matches=False).groupBy("currency_code", *limits).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("revenue") > F.col("upper_fence")).alias("above_upper"),
        F.count_if(F.col("revenue") >= F.col("p99")).alias("at_or_above_p99"),
        F.count_if(F.col("revenue") < 0).alias("negative")).select(
        "currency_code", "n", "q1", "median", "q3", "p99", "lower_fence", "upper_fence",
        "above_upper", "at_or_above_p99", "negative")


def ticket_revenue_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width 50-bin histogram of raw order revenue per currency."""
    return histogram(read_table(spark, root, "ticket_orders"), "revenue", 50, by="currency_code")


def order_gaps(orders: DataFrame) -> DataFrame:
    """Hours and whole days since the same user's previous order, ordered by
    timestamp then order id; NULL on a first order."""
    prev = previous_values(orders, "user_id", ["created_ts_msk", "order_id"],
                           ["created_ts_msk", "created_dt_msk"],
                           bucket=F.to_date("created_ts_msk"), large=frequent(orders, "user_id"))
    return prev.select(
        "order_id", "user_id",
        hours_between(F.col("prev_created_ts_msk"), F.col("created_ts_msk")).alias("hours_since_prev"),
        F.datediff("created_dt_msk", "prev_created_dt_msk").alias("days_since_prev_calc"))


def ticket_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """For every raw order, hours and days since the user's previous order."""
    return order_gaps(read_table(spark, root, "ticket_orders"))


USER_ORDER_BANDS = [0, 1, 2, 3, 5, 10, 25, float("inf")]
USER_ORDER_LABELS = ["1", "2", "3", "4-5", "6-10", "11-25", "26+"]


def ticket_user_order_bands(spark: SparkSession, root: str) -> DataFrame:
    """Users per right-closed band of their raw order count."""
    per_user = read_table(spark, root, "ticket_orders").groupBy("user_id") \
        .agg(F.count("*").alias("orders"))
    band_no, band = right_closed_bin(F.col("orders"), USER_ORDER_BANDS, USER_ORDER_LABELS)
    banded = per_user.select(band_no.alias("band_no"), band.alias("band"), "orders") \
        .groupBy("band_no", "band").agg(F.count("*").alias("users"), F.sum("orders").alias("orders"))
    return share_of_total(banded, {"users": "share_users"}) \
        .select(F.col("band_no").cast("int"), "band", "users", F.col("orders").cast("long"),
                "share_users")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, fill and distinct count of every raw order column."""
    return profile_table(read_table(spark, root, "ticket_orders"))


def category_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Value counts of the order table's categorical columns, NULL included."""
    return profile_categories(read_table(spark, root, "ticket_orders"), CATEGORY_COLUMNS)


def column_downcast_plan(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest lossless type of each numeric order column."""
    return downcast_plan(read_table(spark, root, "ticket_orders"))


def ticket_order_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw orders with every numeric column in its narrowest lossless type; return the written table."""
    compact, out = downcast(read_table(spark, root, "ticket_orders")), new_run_dir(spark, "ticket_order_compaction")
    compact.write.mode("error").parquet(f"{out}/orders")
    return spark.read.schema(compact.schema).parquet(f"{out}/orders")


# ---------------------------------------------------------------- prepared-table analyses

def _autumn(spark: SparkSession, root: str) -> DataFrame:
    return prepared(spark, root).where(F.col("season") == "autumn")


def ticket_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Prepared orders per calendar month."""
    return prepared(spark, root).groupBy(
        F.year("created_dt_msk").alias("year"), F.month("created_dt_msk").alias("month")
    ).agg(F.count("*").alias("orders"))


def ticket_autumn_weekday_orders(spark: SparkSession, root: str) -> DataFrame:
    """Autumn orders per weekday (Monday = 0)."""
    return _autumn(spark, root).groupBy(weekday("created_dt_msk").alias("weekday")).agg(
        F.count("*").alias("orders"), F.count_distinct("user_id").alias("users"),
        F.avg("one_ticket_revenue_rub").alias("one_ticket_revenue_rub_mean"))


def seasonal_mix(orders: DataFrame, dims=("event_type_main", "device_type_canonical", "age_limit"),
                 seasons=("summer", "autumn")) -> DataFrame:
    """Percent of each season's orders by value of each dimension."""
    chosen = orders.where(F.col("season").isin(*seasons))
    long = chosen.select("season", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dims])).alias("_d")).select("_d.dimension", "_d.value", "season")
    counts = long.groupBy("dimension", "value", "season").agg(F.count("*").alias("orders"))
    totals = chosen.groupBy("season").agg(F.count("*").alias("_season_orders"))
    return counts.join(F.broadcast(totals), "season").select(
        "dimension", "value", "season", "orders",
        (F.col("orders") * 100.0 / F.col("_season_orders")).alias("percent"))


def ticket_seasonal_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders by event type, device and age limit, summer against autumn."""
    return seasonal_mix(prepared(spark, root))


def ticket_seasonal_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of mean revenue per ticket from summer to autumn, per event type."""
    orders = prepared(spark, root).where(F.col("season").isin("summer", "autumn"))
    r = F.col("one_ticket_revenue_rub")
    means = orders.groupBy("event_type_main").agg(
        F.avg(F.when(F.col("season") == "summer", r)).alias("summer_mean"),
        F.avg(F.when(F.col("season") == "autumn", r)).alias("autumn_mean"))
    return means.withColumn("change_percent", relative_change("summer_mean", "autumn_mean"))


def ticket_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily autumn orders, users, mean ticket revenue and orders per user."""
    return _autumn(spark, root).groupBy(F.col("created_dt_msk").alias("day")).agg(
        F.count("*").alias("orders"), F.count_distinct("user_id").alias("users"),
        F.avg("one_ticket_revenue_rub").alias("one_ticket_revenue_rub_mean")
    ).withColumn("orders_per_user", F.col("orders") / F.col("users"))


def market_share(orders: DataFrame, dim: str) -> DataFrame:
    """Orders, distinct events and rouble revenue per value of ``dim`` with
    each one's share of the total over all values."""
    per = orders.groupBy(dim).agg(
        F.count("*").alias("orders"), F.count_distinct("event_id").alias("events"),
        F.coalesce(F.sum("revenue_rub"), F.lit(0.0)).alias("revenue_rub"))
    return share_of_total(per, {"orders": "order_share", "events": "event_share",
                                "revenue_rub": "revenue_share"})


def ticket_region_share(spark: SparkSession, root: str) -> DataFrame:
    """Autumn market share of each region."""
    return market_share(_autumn(spark, root), "region_name")


def ticket_partner_share(spark: SparkSession, root: str) -> DataFrame:
    """Autumn market share of each ticket partner."""
    return market_share(_autumn(spark, root), "service_name")


def ticket_device_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Autumn buyers ordering only from mobile, only from desktop, or from both."""
    autumn = _autumn(spark, root)
    mobile = autumn.where(F.col("device_type_canonical") == "mobile").select("user_id")
    desktop = autumn.where(F.col("device_type_canonical") == "desktop").select("user_id")
    return overlap_two(mobile, desktop, "mobile_only", "both", "desktop_only") \
        .select("mobile_only", "both", "desktop_only")


def users_by_device(autumn: DataFrame) -> DataFrame:
    """``user_id, device, orders`` for each user whose orders all carry one device, 'mobile' or 'desktop'."""
    device = F.col("device_type_canonical")
    users = autumn.groupBy("user_id").agg(F.count("*").alias("orders"), F.count(device).alias("_known"), *[
        F.count_if(device == d).alias(d) for d in ("mobile", "desktop")])
    one = F.when(F.col("mobile") == F.col("_known"), "mobile").when(F.col("desktop") == F.col("_known"), "desktop")
    return users.where("_known > 0").select("user_id", one.alias("device"), "orders").where("device IS NOT NULL")


def gaps_by_device(autumn: DataFrame) -> DataFrame:
    """``device, gap``: the hours between consecutive orders of users whose orders all carry one device."""
    prev = previous_values(autumn, "user_id", ["created_ts_msk", "order_id"], ["created_ts_msk"],
                           bucket=F.to_date("created_ts_msk"))
    gaps = prev.where(F.col("prev_created_ts_msk").isNotNull()).select(
        "user_id", hours_between(F.col("prev_created_ts_msk"), F.col("created_ts_msk")).alias("gap"))
    return gaps.join(users_by_device(autumn), "user_id").select("device", "gap")


def _device_test(sample: DataFrame, value: str) -> DataFrame:
    """Shapiro-Wilk p per device and one-sided Mann-Whitney mobile > desktop; one row."""
    return rank_and_normality_tests(sample, value, "device", "mobile", "desktop", "greater")


def ticket_device_order_test(spark: SparkSession, root: str) -> DataFrame:
    """Do mobile buyers place more autumn orders per user than desktop buyers?"""
    return _device_test(users_by_device(_autumn(spark, root)), "orders")


def ticket_device_gap_test(spark: SparkSession, root: str) -> DataFrame:
    """Are hours between consecutive autumn orders longer for mobile buyers?  The prepared orders are used in several
    places, so the columns needed are written once."""
    autumn = _autumn(spark, root).select("user_id", "order_id", "created_ts_msk", "device_type_canonical")
    path = f"{new_run_dir(spark, 'ticket_device_gap_test')}/orders"
    autumn.write.mode("error").parquet(path)
    return _device_test(gaps_by_device(spark.read.schema(autumn.schema).parquet(path)), "gap")


def ticket_region_event_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Orders and tickets of each event type in each region, pairs without orders included.

    The types are those found in the data.  Writes the orders also as a wide table with one row per region and
    one column per type."""
    out = new_run_dir(spark, "ticket_region_event_matrix")
    pair = F.col("region_name").isNotNull() & F.col("event_type_main").isNotNull()
    cells = prepared(spark, root).where(pair).groupBy("region_name", "event_type_main").agg(
        F.struct(F.count("*").alias("orders"), F.sum("tickets_count").alias("tickets")).alias("sold"))
    cells.write.mode("error").parquet(f"{out}/cells")
    wide = pivot_found(spark.read.schema(cells.schema).parquet(f"{out}/cells"), "region_name", "event_type_main", "sold")
    types = wide.columns[1:]
    if not types:
        return wide.select("region_name", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("event_type_main", "string"), ("orders", "long"), ("tickets", "long"), ("region_percent", "double"), ("overall_percent", "double"))])
    sold = lambda name, field: F.coalesce(column(name)[field], F.lit(0))
    wide.select("region_name", *[sold(t, "orders").alias(t) for t in types]).write.mode("error").parquet(f"{out}/orders_by_region")
    rows = wide.select("region_name", F.explode(F.array(*[
        F.struct(F.lit(t).alias("event_type_main"), sold(t, "orders").alias("orders"), sold(t, "tickets").alias("tickets"))
        for t in types])).alias("_c")).select("region_name", "_c.*")
    # the matrix is small: one row per region and type
    total = lambda *keys: F.sum("orders").over(Window.partitionBy(*keys))
    return rows.select("*", (F.col("orders") * 100.0 / total("region_name")).alias("region_percent"),
                       (total("event_type_main") * 100.0 / total()).alias("overall_percent"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PREPARED_CTE = """
caps AS (SELECT currency_code, quantile_cont(revenue, 0.99) AS cap
         FROM ticket_orders GROUP BY currency_code),
trimmed AS (SELECT o.* FROM ticket_orders o JOIN caps c USING (currency_code)
            WHERE o.revenue < c.cap),
folded AS (SELECT min(order_id) AS order_id, user_id, created_dt_msk, created_ts_msk, event_id,
                  cinema_circuit, age_limit, currency_code, device_type_canonical, revenue,
                  service_name, tickets_count, total, days_since_prev
           FROM trimmed GROUP BY ALL),
conv AS (SELECT f.*, CASE WHEN f.currency_code = 'rub' THEN f.revenue
                          WHEN f.currency_code = 'kzt' THEN f.revenue * (r.curs / r.nominal) END
                     AS revenue_rub
         FROM folded f LEFT JOIN (SELECT * FROM tenge_rates WHERE cdx = 'kzt') r
              ON f.currency_code = 'kzt' AND f.created_dt_msk = r.data),
prep AS (SELECT c.*, c.revenue_rub / nullif(c.tickets_count, 0) AS one_ticket_revenue_rub,
                CAST(month(c.created_dt_msk) AS INTEGER) AS month,
                CASE WHEN month(c.created_dt_msk) IN (12, 1, 2) THEN 'winter'
                     WHEN month(c.created_dt_msk) IN (3, 4, 5) THEN 'spring'
                     WHEN month(c.created_dt_msk) IN (6, 7, 8) THEN 'summer'
                     ELSE 'autumn' END AS season,
                e.event_type_main, e.region_name, e.city_name
         FROM conv c LEFT JOIN ticket_events e USING (event_id)),
autumn AS (SELECT * FROM prep WHERE season = 'autumn')"""

TICKET_ORDER_PREPARATION_SQL = f"WITH {_PREPARED_CTE} SELECT * FROM prep"

TICKET_ORDERS_BY_MONTH_SQL = f"""WITH {_PREPARED_CTE}
SELECT CAST(year(created_dt_msk) AS INTEGER) AS year, CAST(month(created_dt_msk) AS INTEGER) AS month,
       count(*) AS orders FROM prep GROUP BY 1, 2"""

TICKET_AUTUMN_WEEKDAY_ORDERS_SQL = f"""WITH {_PREPARED_CTE}
SELECT CAST(isodow(created_dt_msk) - 1 AS INTEGER) AS weekday, count(*) AS orders,
       count(DISTINCT user_id) AS users, avg(one_ticket_revenue_rub) AS one_ticket_revenue_rub_mean
FROM autumn GROUP BY 1"""

TICKET_SEASONAL_MIX_SQL = f"""WITH {_PREPARED_CTE},
chosen AS (SELECT * FROM prep WHERE season IN ('summer', 'autumn')),
long AS (SELECT 'event_type_main' AS dimension, event_type_main AS value, season FROM chosen
         UNION ALL SELECT 'device_type_canonical', device_type_canonical, season FROM chosen
         UNION ALL SELECT 'age_limit', CAST(age_limit AS VARCHAR), season FROM chosen),
tot AS (SELECT season, count(*) AS n FROM chosen GROUP BY season)
SELECT dimension, value, season, count(*) AS orders, count(*) * 100.0 / max(tot.n) AS percent
FROM long JOIN tot USING (season) GROUP BY dimension, value, season"""

TICKET_SEASONAL_PRICE_CHANGE_SQL = f"""WITH {_PREPARED_CTE},
m AS (SELECT event_type_main,
             avg(CASE WHEN season = 'summer' THEN one_ticket_revenue_rub END) AS summer_mean,
             avg(CASE WHEN season = 'autumn' THEN one_ticket_revenue_rub END) AS autumn_mean
      FROM prep WHERE season IN ('summer', 'autumn') GROUP BY event_type_main)
SELECT event_type_main, summer_mean, autumn_mean,
       (autumn_mean - summer_mean) * 100.0 / nullif(summer_mean, 0) AS change_percent FROM m"""

TICKET_DAILY_KPIS_SQL = f"""WITH {_PREPARED_CTE}
SELECT created_dt_msk AS day, count(*) AS orders, count(DISTINCT user_id) AS users,
       avg(one_ticket_revenue_rub) AS one_ticket_revenue_rub_mean,
       count(*) / count(DISTINCT user_id) AS orders_per_user
FROM autumn GROUP BY created_dt_msk"""

_SHARE_SQL = """WITH {cte},
per AS (SELECT {dim}, count(*) AS orders, count(DISTINCT event_id) AS events,
               coalesce(sum(revenue_rub), 0.0) AS revenue_rub FROM autumn GROUP BY {dim})
SELECT {dim}, orders, events, revenue_rub,
       orders / sum(orders) OVER () AS order_share, events / sum(events) OVER () AS event_share,
       revenue_rub / nullif(sum(revenue_rub) OVER (), 0) AS revenue_share FROM per"""

TICKET_REGION_SHARE_SQL = _SHARE_SQL.format(cte=_PREPARED_CTE, dim="region_name")
TICKET_PARTNER_SHARE_SQL = _SHARE_SQL.format(cte=_PREPARED_CTE, dim="service_name")

TICKET_DEVICE_OVERLAP_SQL = f"""WITH {_PREPARED_CTE},
u AS (SELECT user_id, bool_or(device_type_canonical = 'mobile') AS m,
             bool_or(device_type_canonical = 'desktop') AS d
      FROM autumn WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT count(*) FILTER (WHERE m AND NOT d) AS mobile_only, count(*) FILTER (WHERE m AND d) AS both,
       count(*) FILTER (WHERE d AND NOT m) AS desktop_only FROM u"""

TICKET_ORDER_DUPLICATES_SQL = """
WITH g AS (SELECT count(*) AS k FROM ticket_orders
           GROUP BY user_id, created_dt_msk, created_ts_msk, event_id, cinema_circuit, age_limit,
                    currency_code, device_type_canonical, revenue, service_name, tickets_count,
                    total, days_since_prev)
SELECT CAST(sum(k) AS BIGINT) AS rows, count(*) AS groups, CAST(sum(k) - count(*) AS BIGINT) AS extra_rows,
       (sum(k) - count(*)) * 100.0 / sum(k) AS extra_percent,
       count(*) FILTER (WHERE k > 1) AS repeated_groups FROM g"""

TICKET_EVENT_KEY_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT event_id FROM ticket_orders WHERE event_id IS NOT NULL),
b AS (SELECT DISTINCT event_id FROM ticket_events WHERE event_id IS NOT NULL)
SELECT (SELECT count(*) FROM a WHERE event_id NOT IN (SELECT event_id FROM b)) AS only_orders,
       (SELECT count(*) FROM a WHERE event_id IN (SELECT event_id FROM b)) AS both,
       (SELECT count(*) FROM b WHERE event_id NOT IN (SELECT event_id FROM a)) AS only_events,
       (SELECT count(*) FROM ticket_orders WHERE event_id IN (SELECT event_id FROM a)
            AND event_id NOT IN (SELECT event_id FROM b)) AS orders_without_event"""

TICKET_REVENUE_FENCES_SQL = """
WITH q AS (SELECT currency_code, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS median,
                  quantile_cont(revenue, 0.75) AS q3, quantile_cont(revenue, 0.99) AS p99
           FROM ticket_orders GROUP BY currency_code),
f AS (SELECT *, q1 - (q3 - q1) * 1.5 AS lower_fence, q3 + (q3 - q1) * 1.5 AS upper_fence FROM q)
SELECT f.currency_code, count(*) AS n, f.q1, f.median, f.q3, f.p99, f.lower_fence, f.upper_fence,
       count(*) FILTER (WHERE o.revenue > f.upper_fence) AS above_upper,
       count(*) FILTER (WHERE o.revenue >= f.p99) AS at_or_above_p99,
       count(*) FILTER (WHERE o.revenue < 0) AS negative
FROM ticket_orders o JOIN f USING (currency_code)
GROUP BY f.currency_code, f.q1, f.median, f.q3, f.p99, f.lower_fence, f.upper_fence"""

TICKET_REVENUE_HISTOGRAM_SQL = """
WITH r AS (SELECT currency_code, min(revenue) AS lo, max(revenue) AS hi FROM ticket_orders
           WHERE revenue IS NOT NULL AND NOT isnan(revenue) GROUP BY currency_code),
b AS (SELECT o.currency_code,
             CASE WHEN r.hi = r.lo THEN 1
                  ELSE least(CAST(floor((o.revenue - r.lo) * 50 / (r.hi - r.lo)) AS BIGINT) + 1, 50) END AS bin
      FROM ticket_orders o JOIN r USING (currency_code)
      WHERE o.revenue IS NOT NULL AND NOT isnan(o.revenue)),
c AS (SELECT currency_code, bin, count(*) AS rows FROM b GROUP BY ALL),
g AS (SELECT r.*, CAST(s.bin AS INTEGER) AS bin FROM r, range(1, 51) s(bin))
SELECT g.currency_code, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 50) AS low,
       CASE WHEN g.bin = 50 THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 50) END AS high,
       coalesce(c.rows, 0) AS rows
FROM g LEFT JOIN c ON g.currency_code = c.currency_code AND g.bin = c.bin"""

TICKET_ORDER_GAPS_SQL = """
SELECT order_id, user_id,
       (epoch_us(created_ts_msk) - epoch_us(lag(created_ts_msk) OVER w)) / 3600000000.0 AS hours_since_prev,
       CAST(created_dt_msk - lag(created_dt_msk) OVER w AS INTEGER) AS days_since_prev_calc
FROM ticket_orders
WINDOW w AS (PARTITION BY user_id ORDER BY created_ts_msk, order_id)"""

TICKET_USER_ORDER_BANDS_SQL = """
WITH u AS (SELECT user_id, count(*) AS orders FROM ticket_orders GROUP BY user_id),
b AS (SELECT CASE WHEN orders <= 1 THEN 1 WHEN orders <= 2 THEN 2 WHEN orders <= 3 THEN 3
                  WHEN orders <= 5 THEN 4 WHEN orders <= 10 THEN 5 WHEN orders <= 25 THEN 6
                  ELSE 7 END AS band_no, orders FROM u)
SELECT CAST(band_no AS INTEGER) AS band_no,
       ['1', '2', '3', '4-5', '6-10', '11-25', '26+'][band_no] AS band,
       count(*) AS users, CAST(sum(orders) AS BIGINT) AS orders,
       count(*) / sum(count(*)) OVER () AS share_users
FROM b GROUP BY band_no"""

CATEGORY_VALUE_COUNTS_SQL = """
WITH long AS (
    SELECT 'cinema_circuit' AS "column", cinema_circuit AS value FROM ticket_orders
    UNION ALL SELECT 'age_limit', CAST(age_limit AS VARCHAR) FROM ticket_orders
    UNION ALL SELECT 'currency_code', currency_code FROM ticket_orders
    UNION ALL SELECT 'device_type_canonical', device_type_canonical FROM ticket_orders
    UNION ALL SELECT 'service_name', service_name FROM ticket_orders)
SELECT "column", value, count(*) AS rows, count(*) / (SELECT count(*) FROM ticket_orders) AS share
FROM long GROUP BY ALL"""

TICKET_REGION_EVENT_MATRIX_SQL = f"""WITH {_PREPARED_CTE},
placed AS (SELECT * FROM prep WHERE region_name IS NOT NULL AND event_type_main IS NOT NULL),
pairs AS (SELECT * FROM (SELECT DISTINCT region_name FROM placed), (SELECT DISTINCT event_type_main FROM placed)),
sold AS (SELECT region_name, event_type_main, count(p.order_id) AS orders,
                CAST(coalesce(sum(p.tickets_count), 0) AS BIGINT) AS tickets
         FROM pairs LEFT JOIN placed p USING (region_name, event_type_main) GROUP BY ALL)
SELECT region_name, event_type_main, orders, tickets,
       orders * 100.0 / sum(orders) OVER (PARTITION BY region_name) AS region_percent,
       sum(orders) OVER (PARTITION BY event_type_main) * 100.0 / sum(orders) OVER () AS overall_percent
FROM sold"""
