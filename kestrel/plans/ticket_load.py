"""Keep the prepared ticket orders up to date as each day's orders arrive.

The full preparation drops the orders at or above their currency's 99th percentile of revenue over all raw orders.
A new day moves these caps, so it can bring back orders of earlier days or remove some.  The stored table therefore
holds every order, prepared and with copies folded, and a log holds the caps after each batch.  Readers see the orders below
the latest caps.  A batch is settled by three steps:

* its orders are prepared and written, in order of revenue;
* its rows are counted per range of revenue, and these counts, added up over the days, tell in which range each cap now lies;
* only orders in these ranges and between the old and the new cap are read again, for the exact cap and the report.

Days that arrive together take these steps together, and still get a cap and a report each.

Nothing that was written is changed.  Batches count once they are in the log, so a run that stops can be repeated,
and a batch that is delivered again is skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.ranks import value_range
from kestrel.plans.tickets import PREPARED_COLUMNS, enrich_orders, fold_reloads, raw_tables
from kestrel.session import new_run_dir

LOG = "batch date, run string, currency_code string, cap double, added long, brought_back long, removed long"
COUNTS = "batch date, currency_code string, range long, raw_rows long"
ORDERS = ("order_id long, user_id string, created_dt_msk date, created_ts_msk timestamp_ntz, event_id long, cinema_circuit string, "
          "age_limit int, currency_code string, device_type_canonical string, revenue double, service_name string, tickets_count int, "
          "total double, days_since_prev double, revenue_rub double, one_ticket_revenue_rub double, month int, season string, "
          "event_type_main string, region_name string, city_name string, copies long, range long, batch date")


def revenue_range(revenue: Column) -> Column:
    """A whole number that never falls as ``revenue`` rises; amounts within about one percent share it."""
    return F.shiftright(value_range(revenue), 6)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


class OrderTable:
    """The stored orders under ``folder``, a shared folder that is new or holds such a table."""

    def __init__(self, spark: SparkSession, folder: str, p: float = 0.99):
        self.spark, self.folder, self.p = spark, folder, p
        self.batches: set[dt.date] = set()
        self.runs: set[str] = set()
        self.caps: dict[str, float] = {}
        if not self._exists():
            spark.createDataFrame([], LOG).write.parquet(f"{folder}/log")
        for r in self.log().select("batch", "run", "currency_code", "cap").orderBy("batch").collect():
            self.batches.add(r.batch)
            self.runs.add(r.run)
            self.caps[r.currency_code] = r.cap

    def _exists(self) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/log")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def log(self) -> DataFrame:
        """One row per batch and currency: the cap after the batch, and the orders that the batch added itself, brought
        back from earlier batches, or removed from them."""
        return self.spark.read.schema(LOG).parquet(f"{self.folder}/log")

    def _stored(self, runs: Iterable[str]) -> DataFrame:
        tables = [self.spark.read.schema(ORDERS).parquet(f"{self.folder}/orders/{run}") for run in sorted(runs)]
        return reduce(DataFrame.unionByName, tables, self.spark.createDataFrame([], ORDERS))

    def _counts(self, runs: Iterable[str]) -> DataFrame:
        """Raw rows per batch, currency and range of revenue."""
        return self.spark.read.schema(COUNTS).parquet(*[f"{self.folder}/ranges/{run}" for run in sorted(runs)])

    def orders(self) -> DataFrame:
        """The prepared orders of all batches so far, as one full preparation of them would give them."""
        below = _any((F.col("currency_code") == c) & (F.col("revenue") < cap) for c, cap in self.caps.items())
        return self._stored(self.runs).where(below).select(*PREPARED_COLUMNS)

    def add(self, orders: DataFrame, events: DataFrame, rates: DataFrame) -> list[dt.date]:
        """Add the orders of one or more days, one batch per ``created_dt_msk``, and return the days that were new.

        Batches of one delivery count from the moment when all are in the log."""
        usable = orders.where(F.col("currency_code").isNotNull() & ~F.isnan("revenue") & F.col("revenue").isNotNull())
        if self.batches:
            usable = usable.where(~F.col("created_dt_msk").isin(sorted(self.batches)))
        run = f"run-{uuid.uuid4().hex}"
        prepared = (enrich_orders(fold_reloads(usable, copies="copies"), events, rates, "copies")
                    .withColumns({"batch": F.col("created_dt_msk"), "range": revenue_range(F.col("revenue"))}))
        prepared.hint("rebalance", "batch").sortWithinPartitions("batch", "range").write.partitionBy("batch").parquet(f"{self.folder}/orders/{run}")
        (self._stored([run]).groupBy("batch", "currency_code", "range").agg(F.sum("copies").alias("raw_rows"))
         .write.parquet(f"{self.folder}/ranges/{run}"))
        steps = self._steps(run)
        if steps:
            lines = self._settle(run, steps)
            self.spark.createDataFrame(lines, LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
            self.runs.add(run)
            for batch, _, currency, cap, *_ in lines:
                self.batches.add(batch)
                self.caps[currency] = cap
        return sorted({r.step for r in steps})

    def _steps(self, run: str) -> list[Row]:
        """For each batch of ``run`` and currency, in order: the cap's ``position`` among all raw rows so far, the ranges
        ``low`` and ``high`` of the amounts around it, and the raw rows ``under`` them."""
        counts = self._counts(self.runs | {run})
        steps = self._counts([run]).select("batch", "currency_code").distinct()
        asked = counts.select("currency_code", "range").distinct().join(steps, "currency_code")
        # an empty entry for each new batch and range takes up what was counted there until then
        entries = counts.withColumn("asked", F.lit(False)).unionByName(asked.withColumns({"raw_rows": F.lit(0), "asked": F.lit(True)}))
        until = Window.partitionBy("currency_code", "range").orderBy("batch")
        step = Window.partitionBy("batch", "currency_code")
        ends = entries.withColumn("n", F.sum("raw_rows").over(until)).where("asked").select(
            F.col("batch").alias("step"), F.col("currency_code").alias("currency"), "range",
            F.sum("n").over(step.orderBy("range")).alias("end"), ((F.sum("n").over(step) - 1) * self.p).alias("position"))
        end, place = F.col("end"), F.col("position")
        return ends.groupBy("step", "currency", "position").agg(
            F.min(F.when(end > F.floor(place), F.col("range"))).alias("low"), F.min(F.when(end > F.ceil(place), F.col("range"))).alias("high"),
            F.coalesce(F.max(F.when(end <= F.floor(place), end)), F.lit(0)).alias("under")).orderBy("step", "currency").collect()

    def _exact_caps(self, stored: DataFrame, steps: list[Row]) -> dict[tuple[dt.date, str], float]:
        """The interpolated cap after each step."""
        near = _any((F.col("currency_code") == c) & F.col("range").between(min(r.low for r in steps if r.currency == c),
                                                                          max(r.high for r in steps if r.currency == c))
                    for c in {r.currency for r in steps})
        # one row for each new day and currency
        known = F.broadcast(self.spark.createDataFrame(steps, "step date, currency string, position double, low long, high long, under long"))
        upto = stored.where(near).join(known, (F.col("currency_code") == F.col("currency")) & (F.col("batch") <= F.col("step"))
                                       & F.col("range").between(F.col("low"), F.col("high")))
        values = upto.groupBy("step", "currency", "revenue", "under", "position").agg(F.sum("copies").alias("n"))
        running = Window.partitionBy("step", "currency").orderBy("revenue")
        place = F.col("position")
        at = lambda position: F.min(F.when((F.col("end") - F.col("n") <= position) & (position < F.col("end")), F.col("revenue")))
        caps = (values.withColumn("end", F.col("under") + F.sum("n").over(running)).groupBy("step", "currency", "position")
                .agg(at(F.floor(place)).alias("lower"), at(F.ceil(place)).alias("upper"))
                .select("step", "currency", (F.col("lower") + (place - F.floor(place)) * (F.col("upper") - F.col("lower"))).alias("cap")))
        return {(r.step, r.currency): r.cap for r in caps.collect()}

    def _settle(self, run: str, steps: list[Row]) -> list[tuple]:
        """The log lines of the batches of ``run``.  Each batch is judged by the orders up to its day."""
        stored = self._stored(self.runs | {run})
        caps, last, moves = self._exact_caps(stored, steps), dict(self.caps), []
        for r in steps:
            cap = caps[r.step, r.currency]
            moves.append((r.step, r.currency, cap, last.get(r.currency, cap)))
            last[r.currency] = cap
        known = F.broadcast(self.spark.createDataFrame(moves, "step date, currency string, cap double, old double"))
        same, revenue = F.col("currency_code") == F.col("currency"), F.col("revenue")
        own = self._stored([run]).join(known, same & (F.col("batch") == F.col("step"))).where(revenue < F.col("cap"))
        between = _any((F.col("currency_code") == c) & (revenue >= min(min(m[2:]) for m in moves if m[1] == c))
                       & (revenue < max(max(m[2:]) for m in moves if m[1] == c)) for c in {m[1] for m in moves})
        moved = stored.where(between).join(known, same & (F.col("batch") < F.col("step")) & (revenue >= F.least("cap", "old"))
                                           & (revenue < F.greatest("cap", "old")))
        count = lambda df: {(r.step, r.currency): r.n for r in df.groupBy("step", "currency").agg(F.count(F.lit(1)).alias("n")).collect()}
        added, crossed = count(own), count(moved)
        return [(step, run, currency, cap, added.get((step, currency), 0), crossed.get((step, currency), 0) if cap > old else 0,
                 crossed.get((step, currency), 0) if cap < old else 0) for step, currency, cap, old in moves]


def ticket_order_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all raw orders day by day into a new stored table, and return its prepared orders."""
    table = OrderTable(spark, new_run_dir(spark, "ticket_order_daily_load"))
    table.add(*raw_tables(spark, root))
    return table.orders()
