"""Restartable ingest of web-shop experiment events.

Event files are read as a Structured Streaming file source with a declared
schema.  Each micro-batch is validated: failing rows go to a quarantine
folder with their reason, and passing rows are deduplicated on
(user_id, event_dt, event_name, details), NULL details equal to NULL.

Late rows of any age are kept, so no watermark can bound the deduplication
state.  Instead of keeping every key in the stream's state store, the
stored table itself is the state: a batch drops the keys already written
by earlier batches with an anti join that reads only the event days the
batch touches (the table is partitioned by event_day, then batch_id).

Exactly-once output after a stop: the stream's checkpoint pins the files of
every batch, and a batch writes only its own partitions (batch_id = its
number) with dynamic overwrite, so a batch replayed after a failure
replaces exactly what its first attempt wrote and reads only the batches
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.session import new_run_dir
from kestrel.sources.tables import SCHEMAS

EVENT_NAMES = ["registration", "login", "product_page", "product_cart", "purchase"]
EVENT_KEYS = ["user_id", "event_dt", "event_name", "details"]
EVENT_COLUMNS = EVENT_KEYS + ["event_day"]
TABLE_SCHEMA = T.StructType(
    list(SCHEMAS["ab_events"].fields)
    + [T.StructField("event_day", T.DateType(), True), T.StructField("batch_id", T.LongType(), True)])


def event_problem() -> Column:
    """Why an event row fails validation, or NULL when it passes."""
    return (F.when(F.col("user_id").isNull(), "missing user_id")
            .when(F.col("event_dt").isNull(), "missing event_dt")
            .when(F.col("event_name").isNull(), "missing event_name")
            .when(~F.col("event_name").isin(*EVENT_NAMES), "unknown event_name"))


def _same_key(left_prefix: str) -> Column:
    cond = None
    for k in EVENT_KEYS + ["event_day"]:
        c = F.col(k).eqNullSafe(F.col(f"{left_prefix}{k}"))
        cond = c if cond is None else cond & c
    return cond


class _BatchWriter:
    """foreachBatch sink: quarantine, deduplicate against earlier batches, write."""

    def __init__(self, table_dir: str):
        self.events_dir = f"{table_dir}/events"
        self.quarantine_dir = f"{table_dir}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # the batch feeds two writes; keep it for the call so its files are read once
        batch.persist()
        try:
            self._write(batch, batch_id)
        finally:
            batch.unpersist()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = batch.withColumn("problem", event_problem())
        staged.where(F.col("problem").isNotNull()) \
            .write.mode("overwrite").parquet(f"{self.quarantine_dir}/batch_id={batch_id}")
        fresh = (staged.where(F.col("problem").isNull()).drop("problem")
                 .withColumn("event_day", F.to_date("event_dt"))
                 .dropDuplicates(EVENT_KEYS))
        days = fresh.select(F.col("event_day").alias("_day")).distinct()
        earlier = (spark.read.schema(TABLE_SCHEMA).parquet(self.events_dir)
                   .where(F.col("batch_id") < batch_id)
                   .join(days, F.col("event_day").eqNullSafe(F.col("_day")), "left_semi")
                   .select(*[F.col(k).alias(f"_old_{k}") for k in EVENT_COLUMNS]))
        new = fresh.join(earlier, _same_key("_old_"), "left_anti")
        (new.select(*EVENT_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_day", "batch_id").parquet(self.events_dir))


def start_event_ingest(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start (or resume, when ``checkpoint_dir`` holds a previous run) the
    ingest of the event files under ``source`` into ``table_dir``.

    With ``available_now`` the stream processes every file present and
    stops; otherwise it keeps watching ``source`` for new files."""
    writer = _BatchWriter(table_dir)
    spark.createDataFrame([], TABLE_SCHEMA).write.mode("append") \
        .partitionBy("event_day", "batch_id").parquet(writer.events_dir)
    reader = spark.readStream.schema(SCHEMAS["ab_events"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source).writeStream.foreachBatch(writer) \
        .option("checkpointLocation", checkpoint_dir)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    return stream.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The deduplicated event table written by the ingest."""
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{table_dir}/events").select(*EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows that failed validation, with their reason and batch."""
    return spark.read.parquet(f"{table_dir}/quarantine")


def event_files(root: str) -> str:
    """Glob of the experiment event files in folder ``root``: the table file
    itself and any later files named ab_events*.parquet beside it."""
    return f"{root.rstrip('/')}/ab_events*.parquet"


def ab_events_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every experiment event file present under ``root`` into a fresh
    table and return the table once the input is consumed."""
    run = new_run_dir(spark, "ab_events_ingest")
    query = start_event_ingest(spark, event_files(root), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return read_ingested(spark, f"{run}/table")


AB_EVENTS_INGEST_SQL = """
SELECT DISTINCT user_id, event_dt, event_name, details, CAST(event_dt AS DATE) AS event_day
FROM ab_events
WHERE user_id IS NOT NULL AND event_dt IS NOT NULL AND event_name IN
      ('registration', 'login', 'product_page', 'product_cart', 'purchase')
"""
