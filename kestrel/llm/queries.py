"""The corpus operators over a folder of tables (``<folder>/documents.parquet``, ``pages.parquet``)."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (archives, clustering, exact_copies, extraction, language_model, licences, mixing, near_copies, packing, passages,
                         quality, token_files, whitening)
from kestrel.llm.storage import read_documents, read_embeddings, read_pages
from kestrel.operators._util import with_row


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(read_documents(spark, folder), end_id=2, capacity=4096, with_ids=False)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, and list the records that the archives hold."""
    return archives.archive_round_trip(read_pages(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    index = exact_copies.DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}")
    return exact_copies.mark_copies(read_documents(spark, folder), index)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and list what the files hold."""
    return token_files.token_file_round_trip(read_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    return quality.judge(read_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix in which the sources weigh 1, 2, 3, and so on in turn."""
    return mixing.mix_sources(read_documents(spark, folder), weights=(1, 2, 3), cap=3).withColumn(
        "copies", F.col("copies").cast("int"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90% of common three-word shingles."""
    return near_copies.similar_groups(read_documents(spark, folder), words=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 50 words that an earlier document has too."""
    return passages.remove_repeats(read_documents(spark, folder), words=50, with_text=False).withColumnRenamed(
        "kept", "kept_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, without what its site repeats around it."""
    return extraction.main_texts(read_pages(spark, folder)).withColumn("n_chars", F.length("text").cast("long"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named or quoted in each document."""
    return licences.find_licences(read_documents(spark, folder))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is by a language model that learns from four fifths of the documents."""
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    return language_model.score_texts(read_documents(spark, folder), held_out=part == 1)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster among 40, with the spread of the cluster and of the whole."""
    start = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    found, centroids = clustering.cluster_vectors(read_embeddings(spark, folder), [start], rounds=5, size=64, k=40)
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = (spark.createDataFrame(names, "cluster int, centroid_sha256 string")
               .join(found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")), "cluster"))
    inertia = with_row(inertia, found.agg(F.sum("distance").alias("inertia")))
    # one row for each of the 40 clusters
    return found.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading components of every embedding, with unit variance."""
    return whitening.whiten_vectors(read_embeddings(spark, folder), components=4)
