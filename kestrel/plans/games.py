"""In-game purchases: purchase-table preparation, payer shares, amount
summaries, item popularity, monetisation per race and purchase-frequency
tiers.

A "buy" is a purchase with a known, non-zero amount; zero and missing
amounts are kept in the raw summaries but never count as spending.  One
player can hold a large share of all purchases, so purchases are always
reduced per player (or per player and time) before they meet the player
table: the reduction combines map-side, and the join that follows sees one
row per player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.dates import combine_date_time
from kestrel.functions.numeric import round_half_away, safe_ratio
from kestrel.operators._util import one_row_of, with_row
from kestrel.operators.quantiles import exact_quantiles
from kestrel.operators.ranks import ntile_of_row, row_numbers
from kestrel.session import new_run_dir
from kestrel.sources.tables import read_table

TIER_LABELS = {1: "low frequency", 2: "moderate frequency", 3: "high frequency"}
MIN_GAPS = 25
TIERS = 3

PREPARED_COLUMNS = ["transaction_id", "id", "purchase_ts", "item_code", "amount",
                    "known_player", "status"]


def is_buy() -> F.Column:
    return F.col("amount").isNotNull() & (F.col("amount") != 0)


def purchase_status() -> F.Column:
    """First failing check of a typed purchase row, or 'ok'."""
    return (F.when(F.col("amount").isNull(), "missing_amount")
            .when(F.col("amount") == 0, "zero_amount")
            .when(~F.col("known_player"), "unknown_player")
            .when(F.col("purchase_ts").isNull(), "bad_time")
            .otherwise("ok"))


def type_purchases(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """One typed row per purchase: timestamp from date and time text, amount
    as double, whether the player is registered, and the row's status."""
    known = players.select("id", F.lit(True).alias("_known"))
    typed = purchases.join(known, "id", "left").select(
        "transaction_id", "id",
        combine_date_time(F.col("date"), F.col("time")).alias("purchase_ts"),
        "item_code", F.col("amount").cast("double").alias("amount"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_player"))
    return typed.withColumn("status", purchase_status()).select(*PREPARED_COLUMNS)


def _raw(spark: SparkSession, root: str):
    return read_table(spark, root, "purchases"), read_table(spark, root, "players")


def purchase_events_preparation(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed purchases that pass every check and quarantine the rest
    with their status; return both parts as read back from storage."""
    purchases, players = _raw(spark, root)
    typed = type_purchases(purchases, players)
    out = new_run_dir(spark, "purchase_events_preparation")
    typed.where(F.col("status") == "ok").write.mode("error").parquet(f"{out}/purchases")
    typed.where(F.col("status") != "ok").write.mode("error").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/purchases").unionByName(
        spark.read.parquet(f"{out}/quarantine"))


# ---------------------------------------------------------------- players and amounts

def payer_share(players: DataFrame) -> DataFrame:
    """Players, payers and payer share per race and over all players (race NULL)."""
    per = players.rollup("race_id").agg(
        F.count("*").alias("players"), F.count_if(F.col("payer") == 1).alias("payers"))
    share = F.when(F.col("payers") > 0,
                   round_half_away(F.col("payers") / F.col("players"), 4))
    return per.select("race_id", "players", "payers", share.alias("payer_share"))


def player_payer_share(spark: SparkSession, root: str) -> DataFrame:
    return payer_share(read_table(spark, root, "players"))


def amount_stats(purchases: DataFrame) -> DataFrame:
    """Rows, amounts present, total, min, max, mean, discrete median and
    sample standard deviation of purchase amounts, zeros included."""
    a = F.col("amount").cast("double")
    moments = purchases.agg(
        F.count("*").alias("rows"), F.count(a).alias("n"), F.sum(a).alias("total"),
        F.min(a).alias("min"), F.max(a).alias("max"), F.avg(a).alias("mean"),
        F.stddev_samp(a).alias("std"))
    median = exact_quantiles(purchases.select(a.alias("amount")), "amount", {"median": 0.5},
                             method="disc").drop("n")
    return moments.join(median, F.lit(True), "left").select(
        "rows", "n", "total", "min", "max", "mean", "median", "std")


def purchase_amount_stats(spark: SparkSession, root: str) -> DataFrame:
    return amount_stats(read_table(spark, root, "purchases"))


def zero_amounts(purchases: DataFrame) -> DataFrame:
    """Zero-amount rows and their share per item that has any, and over all
    purchases (item NULL)."""
    per = purchases.rollup("item_code").agg(
        F.count_if(F.col("amount") == 0).alias("zero_rows"), F.count("*").alias("rows"),
        F.grouping("item_code").alias("_all"))
    return per.where((F.col("_all") == 1) | (F.col("zero_rows") > 0)).select(
        "item_code", "zero_rows", "rows", (F.col("zero_rows") / F.col("rows")).alias("zero_share"))


def zero_amount_purchases(spark: SparkSession, root: str) -> DataFrame:
    return zero_amounts(read_table(spark, root, "purchases"))


# ---------------------------------------------------------------- buyers

def buys_per_player(purchases: DataFrame) -> DataFrame:
    """Per player with buys: number of buys and spend."""
    return purchases.where(is_buy()).groupBy("id").agg(
        F.count("*").alias("buys"), F.sum(F.col("amount").cast("double")).alias("spend"))


def payer_activity(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Registered buyers by payer flag: buyers, buys, spend and per-buyer rates."""
    per = buys_per_player(purchases).join(players.select("id", "payer"), "id")
    agg = per.groupBy("payer").agg(
        F.count("*").alias("buyers"), F.sum("buys").alias("purchases"), F.sum("spend").alias("spend"))
    return agg.select("payer", "buyers", "purchases", "spend",
                      (F.col("purchases") / F.col("buyers")).alias("purchases_per_buyer"),
                      (F.col("spend") / F.col("buyers")).alias("spend_per_buyer"))


def payer_purchase_activity(spark: SparkSession, root: str) -> DataFrame:
    return payer_activity(*_raw(spark, root))


def popularity(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Per item with buys: sales, share of all sales, distinct buyers and
    buyers over all registered players."""
    buys = purchases.where(is_buy())
    per = buys.groupBy("item_code").agg(
        F.count("*").alias("sales"), F.count_distinct("id").alias("buyers"))
    totals = one_row_of(buys.agg(F.count("*").alias("_sales")),
                        players.agg(F.count("*").alias("_players")))
    return with_row(per, totals).select(
        "item_code", "sales", (F.col("sales") / F.col("_sales")).alias("sales_share"),
        "buyers", (F.col("buyers") / F.col("_players")).alias("buyer_share"))


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    return popularity(*_raw(spark, root))


def monetization(purchases: DataFrame, players: DataFrame) -> DataFrame:
    """Per race over all its players: buyers, buyer share, payer ratios,
    buys per buyer, mean purchase and spend per buyer (2 decimals)."""
    per = players.select("id", "race_id", "payer").join(buys_per_player(purchases), "id", "left")
    buyer = F.col("buys").isNotNull()
    agg = per.groupBy("race_id").agg(
        F.count("*").alias("players"), F.count_if(buyer).alias("buyers"),
        F.count_if(F.col("payer") == 1).alias("_payers"),
        F.count_if(buyer & (F.col("payer") == 1)).alias("_paying_buyers"),
        F.sum("buys").alias("_buys"), F.sum("spend").alias("_spend"))

    def ratio(num, den):
        return round_half_away(safe_ratio(num, den), 2)
    return agg.select(
        "race_id", "players", "buyers",
        ratio("buyers", "players").alias("buyer_share"),
        ratio("_payers", "buyers").alias("payers_per_buyer"),
        ratio("_paying_buyers", "buyers").alias("paying_buyer_share"),
        ratio("_buys", "buyers").alias("purchases_per_buyer"),
        ratio("_spend", "_buys").alias("mean_purchase"),
        ratio("_spend", "buyers").alias("spend_per_buyer"))


def race_monetization(spark: SparkSession, root: str) -> DataFrame:
    return monetization(*_raw(spark, root))


def frequency_tiers(purchases: DataFrame, players: DataFrame, min_gaps: int = MIN_GAPS,
                    tiers: int = TIERS) -> DataFrame:
    """Frequent buyers (at least ``min_gaps`` gaps between distinct purchase
    times) cut into equal tiers by mean gap, longest gaps first, and each
    tier's buyers, payer share, mean gap count and mean gap in whole days.

    Distinct (player, time) pairs are formed before the per-player
    reduction, so the busiest player's times spread over many tasks; the
    tier cut numbers the players with a distributed row number."""
    ts = combine_date_time(F.col("date"), F.col("time"))
    times = purchases.where(is_buy()).select("id", ts.alias("_ts")) \
        .where(F.col("_ts").isNotNull()).distinct()
    per = times.groupBy("id").agg(
        (F.count("*") - 1).alias("gaps"), F.min("_ts").alias("_first"), F.max("_ts").alias("_last"))
    frequent = per.where(F.col("gaps") >= min_gaps).select(
        "id", "gaps",
        (F.timestamp_diff("SECOND", F.col("_first"), F.col("_last")).cast("double")
         / F.col("gaps")).alias("mean_gap_seconds"))
    numbered = row_numbers(frequent, [("mean_gap_seconds", "desc"), "id"], name="_rn")
    tiered = numbered.withColumn("tier", ntile_of_row("_rn", "_rn_of", tiers)) \
        .join(players.select("id", "payer"), "id", "left")
    agg = tiered.groupBy("tier").agg(
        F.count("*").alias("buyers"), F.count_if(F.col("payer") == 1).alias("payers"),
        F.avg("gaps").alias("mean_gaps"), F.avg("mean_gap_seconds").alias("_gap_s"))
    label = F.element_at(F.create_map(*[F.lit(x) for kv in TIER_LABELS.items() for x in kv]),
                         F.col("tier"))
    return agg.select(
        "tier", label.alias("label"), "buyers", "payers",
        (F.col("payers") / F.col("buyers")).alias("payer_share"), "mean_gaps",
        F.floor(F.col("_gap_s") / 86400.0).cast("int").alias("mean_gap_days"))


def purchase_frequency_tiers(spark: SparkSession, root: str) -> DataFrame:
    return frequency_tiers(*_raw(spark, root))


# ---------------------------------------------------------------- reference SQL

PURCHASE_EVENTS_PREPARATION_SQL = """
WITH t AS (
  SELECT p.transaction_id, p.id,
         CAST(try_strptime(p.date || ' ' || p.time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS purchase_ts,
         p.item_code, CAST(p.amount AS DOUBLE) AS amount,
         EXISTS (SELECT 1 FROM players pl WHERE pl.id = p.id) AS known_player
  FROM purchases p)
SELECT *, CASE WHEN amount IS NULL THEN 'missing_amount' WHEN amount = 0 THEN 'zero_amount'
               WHEN NOT known_player THEN 'unknown_player' WHEN purchase_ts IS NULL THEN 'bad_time'
               ELSE 'ok' END AS status
FROM t
"""

PLAYER_PAYER_SHARE_SQL = """
SELECT race_id, count(*) AS players, count(*) FILTER (WHERE payer = 1) AS payers,
       CASE WHEN count(*) FILTER (WHERE payer = 1) > 0
            THEN round(count(*) FILTER (WHERE payer = 1) / count(*), 4) END AS payer_share
FROM players GROUP BY ROLLUP (race_id)
"""

PURCHASE_AMOUNT_STATS_SQL = """
SELECT count(*) AS rows, count(amount) AS n, sum(CAST(amount AS DOUBLE)) AS total,
       min(CAST(amount AS DOUBLE)) AS min, max(CAST(amount AS DOUBLE)) AS max,
       avg(CAST(amount AS DOUBLE)) AS mean,
       CAST(quantile_disc(amount, 0.5) AS DOUBLE) AS median,
       stddev_samp(CAST(amount AS DOUBLE)) AS std
FROM purchases
"""

ZERO_AMOUNT_PURCHASES_SQL = """
SELECT * FROM (
  SELECT item_code, count(*) FILTER (WHERE amount = 0) AS zero_rows, count(*) AS rows,
         count(*) FILTER (WHERE amount = 0) / count(*) AS zero_share
  FROM purchases GROUP BY ROLLUP (item_code))
WHERE item_code IS NULL OR zero_rows > 0
"""

PAYER_PURCHASE_ACTIVITY_SQL = """
SELECT pl.payer, count(DISTINCT p.id) AS buyers, count(*) AS purchases,
       sum(CAST(p.amount AS DOUBLE)) AS spend,
       count(*) / count(DISTINCT p.id) AS purchases_per_buyer,
       sum(CAST(p.amount AS DOUBLE)) / count(DISTINCT p.id) AS spend_per_buyer
FROM purchases p JOIN players pl ON p.id = pl.id
WHERE p.amount IS NOT NULL AND p.amount <> 0
GROUP BY pl.payer
"""

ITEM_POPULARITY_SQL = """
WITH b AS (SELECT * FROM purchases WHERE amount IS NOT NULL AND amount <> 0)
SELECT item_code, count(*) AS sales, count(*) / (SELECT count(*) FROM b) AS sales_share,
       count(DISTINCT id) AS buyers, count(DISTINCT id) / (SELECT count(*) FROM players) AS buyer_share
FROM b GROUP BY item_code
"""

RACE_MONETIZATION_SQL = """
WITH b AS (SELECT id, count(*) AS buys, sum(CAST(amount AS DOUBLE)) AS spend FROM purchases
           WHERE amount IS NOT NULL AND amount <> 0 GROUP BY id),
j AS (SELECT pl.race_id, pl.payer, b.buys, b.spend FROM players pl LEFT JOIN b ON pl.id = b.id),
a AS (SELECT race_id, count(*) AS players, count(buys) AS buyers,
             count(*) FILTER (WHERE payer = 1) AS payers,
             count(*) FILTER (WHERE buys IS NOT NULL AND payer = 1) AS paying_buyers,
             sum(buys) AS buys, sum(spend) AS spend
      FROM j GROUP BY race_id)
SELECT race_id, players, buyers,
       round(buyers / nullif(players, 0), 2) AS buyer_share,
       round(payers / nullif(buyers, 0), 2) AS payers_per_buyer,
       round(paying_buyers / nullif(buyers, 0), 2) AS paying_buyer_share,
       round(buys / nullif(buyers, 0), 2) AS purchases_per_buyer,
       round(spend / nullif(buys, 0), 2) AS mean_purchase,
       round(spend / nullif(buyers, 0), 2) AS spend_per_buyer
FROM a
"""

PURCHASE_FREQUENCY_TIERS_SQL = """
WITH t AS (SELECT DISTINCT id, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts
           FROM purchases WHERE amount IS NOT NULL AND amount <> 0),
g AS (SELECT id, count(*) - 1 AS gaps,
             CAST(date_diff('second', min(ts), max(ts)) AS DOUBLE) / (count(*) - 1) AS mg
      FROM t WHERE ts IS NOT NULL GROUP BY id HAVING count(*) - 1 >= 25),
n AS (SELECT *, ntile(3) OVER (ORDER BY mg DESC, id) AS tier FROM g)
SELECT CAST(tier AS INTEGER) AS tier,
       CASE tier WHEN 1 THEN 'low frequency' WHEN 2 THEN 'moderate frequency'
                 ELSE 'high frequency' END AS label,
       count(*) AS buyers, count(*) FILTER (WHERE pl.payer = 1) AS payers,
       count(*) FILTER (WHERE pl.payer = 1) / count(*) AS payer_share,
       avg(gaps) AS mean_gaps, CAST(floor(avg(mg) / 86400) AS INTEGER) AS mean_gap_days
FROM n LEFT JOIN players pl ON n.id = pl.id
GROUP BY tier
"""
