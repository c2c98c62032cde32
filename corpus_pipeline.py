"""Prepare a text corpus for training: filter, deduplicate, mix and pack documents.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but the
last return the columns of ``documents``; the last returns packed sequences.

A NULL text counts as empty.  Documents with a NULL id are judged like others; rows that
repeat an id are told apart by their texts.  An empty table gives no sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import exact_copies, mixing, near_copies, packing, quality
from kestrel.llm.storage import read_documents, stored
from kestrel.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    table = f"corpus_digests_{uuid.uuid4().hex}"
    kept = exact_copies.drop_copies(docs, exact_copies.DigestIndex(spark, table))
    spark.sql(f"DROP TABLE {table}")  # the verdicts are stored; no later batch follows
    return kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_copies.drop_near_copies(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources get their shares of the words."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each stage's rows are written and read back."""
    docs, out = read_documents(spark, folder), new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), out, f"{number}-{name.replace(' ', '-')}")
    return docs
