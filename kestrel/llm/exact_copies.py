"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by SHA-256 digest.  A batch is
reduced to one row per digest, anti-joined with the index by sort-merge (only
the batch is shuffled), and what is new is appended.  The index therefore
grows by distinct texts, and later batches are deduplicated against all
earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import stored, whole_rows
from kestrel.session import new_run_dir


def text_digest(text: str | Column = "text") -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes; NULL counts as the empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(column, F.lit("")), 256))


class DigestIndex:
    """One row per distinct text: its digest and the id of the document that stays."""

    def __init__(self, spark: SparkSession, table: str, buckets: int | None = None):
        """Open the index ``table``, or create it with ``buckets`` buckets (default:
        the session's shuffle partitions).  An existing table keeps its own number."""
        self.spark, self.table = spark, table
        if not spark.catalog.tableExists(table):
            self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
            self._append(spark.createDataFrame([], "digest binary, keep_id bigint"))
        else:
            described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
            self.buckets = int(described["Num Buckets"])

    def _append(self, rows: DataFrame) -> None:
        (rows.repartition(self.buckets, "digest").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> DataFrame:
        """Add a batch with columns ``doc_id`` and ``digest``.

        Returns one row per digest of the batch: ``digest``, ``keep_id`` (the
        document that stays: of an earlier batch if the index had the text, else
        the largest id of this batch; NULL ids are smallest), ``group_size`` (rows
        of this batch with the text)."""
        folder = new_run_dir(self.spark, "digest-index")
        groups = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                                      F.count(F.lit(1)).alias("group_size")),
                        folder, "groups")
        self._append(groups.drop("group_size")
                     .join(self.rows().select("digest").hint("merge"), "digest", "left_anti"))
        known = self.rows().hint("merge")
        return stored(groups.drop("keep_id").join(known, "digest"), folder, "winners")


def mark_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are; NULL equals the empty text.  ``kept`` is
    true for the document with the largest id of equal texts.  Rows that repeat both
    id and text get equal verdicts.  Extra columns are ignored.  An empty table gives
    no rows."""
    folder = new_run_dir(docs.sparkSession, "exact-copies")
    digests = stored(docs.select("doc_id", text_digest(docs["text"]).alias("digest")), folder, "digests")
    winners = index.add(digests)
    return digests.join(winners, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that stay, with all their columns: one row for each text new to
    the index.  Of rows that repeat id and text, the smallest by the other columns stays."""
    marks = mark_copies(docs, index)
    folder = new_run_dir(docs.sparkSession, "exact-copies")
    per_id = stored(marks.groupBy("doc_id", "text_sha256").agg(F.first("kept").alias("kept"),
                                                               F.count(F.lit(1)).alias("times")),
                    folder, "verdicts")
    keyed = whole_rows(docs).withColumn("digest", F.sha2(F.coalesce("row.text", F.lit("")), 256))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    left = keyed.join(per_id.filter(~F.col("kept")), same, "left_anti")
    repeated = per_id.filter(F.col("kept") & (F.col("times") > 1))
    if repeated.isEmpty():
        return left.select("row.*")
    once = left.join(repeated, same, "left_semi").groupBy("row.doc_id", "digest").agg(F.min("row").alias("row"))
    return left.join(repeated, same, "left_anti").select("row.*").union(once.select("row.*"))
