"""Cleaning operators: column names, placeholder tokens, fills, group-median
imputation, keep-first deduplication, normalised deduplication and the
split of a denormalised table into entity tables.

Deduplication that keeps "the first" row always takes an explicit order
ending in a unique key, because file order is not stable in a distributed
read.  The kept row per key is chosen with ``min_by`` / ``max_by`` over a
struct of the order columns: a grouped aggregate that combines map-side, so
a key with millions of rows is reduced in pieces rather than sorted in one
window partition.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.text import title_case
from kestrel.operators._util import as_list, null_safe_join
from kestrel.operators.outliers import long_values
from kestrel.operators.quantiles import exact_quantiles
from kestrel.sources.csv import DEFAULT_TOKENS, typed_column

TYPE_NAMES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
              "double": T.DoubleType(), "float": T.FloatType(), "boolean": T.BooleanType(),
              "date": T.DateType(), "timestamp": T.TimestampNTZType()}
_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_NON_WORD = re.compile(r"[^0-9a-zA-Z]+")


def snake_name(name: str) -> str:
    """'User Score' and 'userScore' both become 'user_score'."""
    spaced = _CAMEL.sub("_", name.strip())
    return _NON_WORD.sub("_", spaced).strip("_").lower() or "column"


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; a name already taken gets the first free one of _2, _3, ..."""
    names: list[str] = []
    for c in df.columns:
        base = snake_name(c)
        free = (name for name in chain([base], (f"{base}_{i}" for i in count(2))) if name not in names)
        names.append(next(free))
    return df.toDF(*names)


def clean_sentinels(df: DataFrame, types: Mapping[str, str], tokens: Sequence[str] = DEFAULT_TOKENS
                    ) -> DataFrame:
    """Turn placeholder tokens of the named columns into NULL and cast them to
    the given type names (keys of ``TYPE_NAMES``); values
    that do not parse become NULL.  Other columns are unchanged."""
    out = df
    for name, type_name in types.items():
        dtype = TYPE_NAMES[type_name]
        text = F.col(name).cast("string")
        token = F.lower(F.trim(text)).isin(*[t.lower() for t in tokens])
        out = out.withColumn(name, F.when(text.isNull() | token, F.lit(None).cast(dtype))
                             .otherwise(typed_column(text, dtype)).cast(dtype))
    return out


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with a constant per column."""
    out = df
    for name, value in values.items():
        c = F.col(name)
        missing = c.isNull()
        if df.schema[name].dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        out = out.withColumn(name, F.when(missing, F.lit(value)).otherwise(c).cast(df.schema[name].dataType))
    return out


def impute_group_median(df: DataFrame, columns: Sequence[str], by: Sequence[str] | str) -> DataFrame:
    """Fill missing values of each column with its group's interpolated
    median; a group with no values stays missing.

    All columns are unpivoted into (group, column, value) rows and ranked in
    one distributed pass; the medians, one row per group with a column per
    filled column, are joined back once by key."""
    by, columns = as_list(by), list(columns)
    cells = long_values(df, columns, by=by, name="_column", value="_value")
    medians = exact_quantiles(cells, "_value", {"_median": 0.5}, by=by + ["_column"])
    wide = medians.groupBy(*by).agg(*[
        F.max(F.when(F.col("_column") == c, F.col("_median"))).alias(f"_med_{c}") for c in columns])
    out = null_safe_join(df, wide, by, "left")
    for name in columns:
        c = F.col(name)
        missing = c.isNull() | F.isnan(c) if df.schema[name].dataType.typeName() in ("double", "float") \
            else c.isNull()
        out = out.withColumn(name, F.when(missing, F.col(f"_med_{name}")).otherwise(c)
                             .cast(df.schema[name].dataType))
    return out.select(*df.columns)


def dedup_keep(df: DataFrame, subset: Sequence[str] | str, order_by: Sequence[str],
               keep: str = "first") -> DataFrame:
    """One row per ``subset`` key (NULLs equal): the first or last row under
    ``order_by``, which should end in a unique column."""
    subset, order_by = as_list(subset), list(order_by)
    others = [c for c in df.columns if c not in subset]
    if not others:
        return df.dropDuplicates(subset)
    order = F.struct(*[F.col(c) for c in order_by])
    payload = F.struct(*[F.col(c) for c in others])
    pick = F.min_by(payload, order) if keep == "first" else F.max_by(payload, order)
    return df.groupBy(*subset).agg(pick.alias("_kept")) \
        .select(*subset, *[F.col(f"_kept.{c}").alias(c) for c in others]).select(*df.columns)


def dedup_normalized(df: DataFrame, columns: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Title-case the text columns, then keep the first row per their values."""
    out = df
    for name in columns:
        out = out.withColumn(name, title_case(F.col(name)))
    return dedup_keep(out, columns, order_by)


def split_entities(df: DataFrame, parent: Sequence[str], child: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a denormalised table into its distinct parent rows and distinct
    child rows; rows whose columns are all NULL are left out."""
    def distinct_rows(cols):
        cols = list(cols)
        any_value = None
        for c in cols:
            cond = F.col(c).isNotNull()
            any_value = cond if any_value is None else any_value | cond
        return df.select(*cols).where(any_value).distinct()
    return distinct_rows(parent), distinct_rows(child)
