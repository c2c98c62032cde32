"""Header CSV and zipped-CSV readers that turn placeholder tokens into NULL.

Raw exports mark missing values with words such as ``unknown`` or ``tbd``.
Read with type inference, such a column silently becomes text, and Spark
keeps ``NaN`` comparable (``NaN >= 8`` is true).  These readers therefore
read every cell as text, map placeholder tokens (compared trimmed and
case-folded) to NULL, and convert to the declared type with ``try_cast``,
so an unparsable value becomes NULL rather than failing the job.  The
conversion is plain column expressions and runs in generated code.

Zip archives cannot be split or read by Spark's CSV source.  The archive
folder is read with the ``binaryFile`` source, whose partitions hold whole
archives, and each archive is unpacked and parsed inside its task with
``mapInPandas``, so archives are processed in parallel and only text rows
leave the Python worker.  One archive must fit in a task (binaryFile
caps a file at 2 GB).
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_TOKENS = ("", "unknown", "tbd", "n/a", "na", "nan", "none", "null", "-")


def _is_token(col: Column, tokens: Sequence[str]) -> Column:
    return F.lower(F.trim(col)).isin(*[t.lower() for t in tokens])


def typed_column(text: Column, dtype: T.DataType, date_format: str | None = None) -> Column:
    """Convert a text column to ``dtype``; NULL when it does not parse."""
    if isinstance(dtype, T.StringType):
        return F.trim(text)
    if isinstance(dtype, T.DateType):
        return F.try_to_date(F.trim(text), F.lit(date_format)) if date_format else \
            F.try_to_date(F.trim(text))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if date_format is None:
            return F.trim(text).try_cast(dtype)
        parsed = F.try_to_timestamp(F.trim(text), F.lit(date_format))
        if isinstance(dtype, T.TimestampNTZType):  # local time must not pass through the session's zone
            return F.when(parsed.isNotNull(), F.to_timestamp_ntz(F.trim(text), F.lit(date_format)))
        return parsed.cast(dtype)
    if isinstance(dtype, T.BooleanType):
        t = F.lower(F.trim(text))
        return F.when(t.isin("true", "t", "yes", "y", "1"), F.lit(True)) \
            .when(t.isin("false", "f", "no", "n", "0"), F.lit(False))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        # "12.0" is a whole number written by a float export; keep it.  Decimals hold
        # every long exactly, doubles do not.
        number = F.trim(text).try_cast("decimal(38,9)")
        return F.when(number == F.floor(number), number.try_cast("decimal(29,0)").try_cast(dtype))
    number = F.trim(text).try_cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(number), number)
    return number


def type_text_columns(df: DataFrame, schema: T.StructType, tokens: Sequence[str] = DEFAULT_TOKENS,
                      date_formats: dict[str, str] | None = None,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Select the fields of ``schema`` from text columns of ``df``: tokens
    to NULL, then typed.  Fields missing from ``df`` come out NULL; columns
    named in ``keep`` pass through unchanged."""
    date_formats = date_formats or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(field.name).cast("string")
        value = typed_column(text, field.dataType, date_formats.get(field.name))
        cols.append(F.when(text.isNull() | _is_token(text, tokens), F.lit(None).cast(field.dataType))
                    .otherwise(value).cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   tokens: Sequence[str] = DEFAULT_TOKENS,
                   date_formats: dict[str, str] | None = None, multi_line: bool = False) -> DataFrame:
    """Read header CSV files (a file, folder or glob) into ``schema``'s
    columns, matched by header name; tokens and unparsable cells are NULL.

    Files are split across tasks unless ``multi_line`` says that quoted cells
    may hold line breaks."""
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
           .option("inferSchema", False).csv(path))
    return type_text_columns(raw, schema, tokens, date_formats)


def _unzip_csv(columns: list[str]):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in archive.namelist():
                        if not member.lower().endswith(".csv"):
                            continue
                        with archive.open(member) as fh:
                            for chunk in pd.read_csv(fh, dtype=str, keep_default_na=False,
                                                     chunksize=100_000):
                                out = pd.DataFrame(index=chunk.index)
                                for c in columns:
                                    out[c] = chunk[c] if c in chunk else None
                                out["_archive"] = path
                                out["_member"] = member
                                yield out
    return parse


def read_zipped_csv(spark: SparkSession, folder: str, schema: T.StructType,
                    tokens: Sequence[str] = DEFAULT_TOKENS,
                    date_formats: dict[str, str] | None = None,
                    with_source: bool = False) -> DataFrame:
    """Read every ``*.zip`` under ``folder``; each CSV member (with header) is
    parsed and typed to ``schema``.  With ``with_source`` the archive path and
    member name are kept as ``source_archive`` and ``source_member``."""
    columns = [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns]
                               + [T.StructField("_archive", T.StringType(), True),
                                  T.StructField("_member", T.StringType(), True)])
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
                .option("recursiveFileLookup", True).load(folder).select("path", "content"))
    text = archives.mapInPandas(_unzip_csv(columns), text_schema)
    if not with_source:
        return type_text_columns(text, schema, tokens, date_formats)
    source = text.withColumnsRenamed({"_archive": "source_archive", "_member": "source_member"})
    return type_text_columns(source, schema, tokens, date_formats,
                             keep=("source_archive", "source_member"))
