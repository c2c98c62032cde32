"""Intermediate tables and plain files in the cluster's shared folder."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` under ``folder`` and read it back.

    Cuts the lineage: a lost executor costs the work since this table, and
    plans that use the rows twice do not compute them twice.  The shuffle files of
    the write are deleted as soon as the table is complete."""
    path, conf = f"{folder}/{name}", df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_parts(parts: Iterable[DataFrame], folder: str, name: str) -> DataFrame:
    """Write ``parts``, which have the same columns, one after the other, and read them back as one table.

    Only one part at a time has shuffle files."""
    tables = [stored(part, f"{folder}/{name}", str(number)) for number, part in enumerate(parts)]
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*[f"{folder}/{name}/{i}" for i in range(len(tables))])


def discard(folder: str, *names: str) -> None:
    """Delete tables that ``stored`` wrote under ``folder`` in this run, once nothing reads them any more."""
    for name in names:
        system, path = open_folder(f"{folder}/{name}")
        system.delete_dir(path)


def whole_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` packed into one column ``row``, so that no name of theirs clashes in a join."""
    return docs.select(F.struct(F.col("*")).alias("row"))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` (local mount, HDFS, S3, GCS) and the path in it."""
    if re.match(r"file:/|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``pages`` table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
