"""Table profiles: types, fill, distinct counts, missing values, value
counts, duplicates and narrowest numeric types.  Each is one wide aggregate
over the table, reshaped into one row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators._util import column, is_floating, with_row

_INT_TYPES = {"byte": 0, "short": 1, "integer": 2, "long": 3}
_INT_RANGES = [("tinyint", -(2 ** 7), 2 ** 7 - 1), ("smallint", -(2 ** 15), 2 ** 15 - 1),
               ("int", -(2 ** 31), 2 ** 31 - 1), ("bigint", -(2 ** 63), 2 ** 63 - 1)]


def _missing(df: DataFrame, name: str) -> Column:
    c = column(name)
    return c.isNull() | F.isnan(c) if is_floating(df.schema[name].dataType) else c.isNull()


def _rows_of(columns: Sequence[str], cells) -> Column:
    """Array of structs, one per column, to explode into rows."""
    return F.explode(F.array(*[cells(c) for c in columns]))


def _as_text(df: DataFrame, name: str) -> Column:
    """The value as text for distinct counting; -0.0 is folded into 0.0 the way
    Spark's grouping folds it."""
    c = column(name)
    if is_floating(df.schema[name].dataType):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    return c.cast("string")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: its type, the table's row count, non-missing
    values (NaN counts as missing) and exact distinct non-NULL values.

    Every cell becomes a narrow (column, value) row, so one grouped
    aggregate with map-side combining counts all columns' distinct values
    at once; the per-column totals come from that small per-value table."""
    cols = df.columns
    cells = df.select(_rows_of(range(len(cols)), lambda i: F.struct(
        F.lit(i).alias("i"), _as_text(df, cols[i]).alias("v"),
        _missing(df, cols[i]).alias("m"))).alias("c")).select("c.*")
    per_value = cells.groupBy("i", "v").agg(F.count("*").alias("n"), F.max("m").alias("m"))
    per_col = per_value.groupBy("i").agg(
        F.count("v").alias("distinct"),
        F.sum(F.when(~F.col("m"), F.col("n")).otherwise(F.lit(0))).alias("non_null"))
    rows = df.agg(F.count("*").alias("rows"))
    listed = df.sparkSession.range(1).select(_rows_of(range(len(cols)), lambda i: F.struct(
        F.lit(i).alias("i"), F.lit(cols[i]).alias("column"),
        F.lit(df.schema[cols[i]].dataType.simpleString()).alias("type"))).alias("c")).select("c.*")
    return with_row(listed.join(per_col, "i", "left"), rows).select(
        "column", "type", "rows", F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"))


def profile_missing(df: DataFrame) -> DataFrame:
    """Missing (NULL or NaN) count and share per column, and an '__all__' row
    over every cell."""
    cols = df.columns
    wide = df.agg(F.count("*").alias("_rows"),
                  *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    per_col = wide.select("_rows", _rows_of(range(len(cols)), lambda i: F.struct(
        F.lit(cols[i]).alias("column"), F.col(f"_m{i}").alias("missing"))).alias("r"))
    per_col = per_col.select("_rows", "r.*")
    per_col = per_col.withColumn("share", F.try_divide(F.col("missing").cast("double"),
                                                       F.col("_rows")))
    total = wide.select(
        F.lit("__all__").alias("column"),
        sum((F.col(f"_m{i}") for i in range(len(cols))), F.lit(0)).cast("long").alias("missing"),
        F.col("_rows"))
    total = total.withColumn("share", F.try_divide(F.col("missing").cast("double"),
                                                   F.col("_rows") * len(cols)))
    return per_col.drop("_rows").unionByName(total.drop("_rows"))


def profile_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value counts of several columns at once, NULL included as a value:
    one row per (column, value) with rows and share of all table rows."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), column(c).cast("string").alias("value"))
        for c in columns])).alias("r")).select("r.*")
    counts = long.groupBy("column", "value").agg(F.count("*").alias("rows"))
    total = df.agg(F.count("*").alias("_n"))
    return with_row(counts, total) \
        .withColumn("share", F.col("rows") / F.col("_n")).drop("_n")


def profile_duplicates(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows, groups equal on ``subset`` (NULLs equal), rows beyond the first of
    their group, their percent, and groups with more than one row."""
    groups = df.groupBy(*subset).agg(F.count("*").alias("_k"))
    return groups.agg(
        F.sum("_k").cast("long").alias("rows"), F.count("*").alias("groups"),
        F.count_if(F.col("_k") > 1).alias("repeated_groups")).select(
        "rows", "groups", (F.col("rows") - F.col("groups")).alias("extra_rows"),
        F.try_divide((F.col("rows") - F.col("groups")) * 100.0, F.col("rows")).alias("extra_percent"),
        "repeated_groups")


def downcast_plan(df: DataFrame) -> DataFrame:
    """For each numeric column: type, min, max (as double) and the narrowest
    type holding every value: the first integer type whose range holds min and
    max, or 'float' when every value survives a 32-bit round trip."""
    numeric = [f for f in df.schema.fields
               if f.dataType.typeName() in _INT_TYPES or is_floating(f.dataType)]
    aggs = []
    for i, f in enumerate(numeric):
        c = column(f.name)
        aggs += [F.min(c).cast("double").alias(f"_mn{i}"), F.max(c).cast("double").alias(f"_mx{i}"),
                 F.count(c).alias(f"_n{i}")]
        if is_floating(f.dataType):
            lossy = c.isNotNull() & ~(c.cast("float").cast("double") == c.cast("double"))
            aggs.append(F.count_if(lossy).alias(f"_lossy{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(numeric):
        own = f.dataType.simpleString()
        mn, mx = F.col(f"_mn{i}"), F.col(f"_mx{i}")
        if is_floating(f.dataType):
            narrow = F.when(F.col(f"_n{i}") == 0, own) \
                .when(F.col(f"_lossy{i}") == 0, "float").otherwise("double")
        else:
            narrow = F.when(F.col(f"_n{i}") == 0, F.lit(own))
            for name, lo, hi in _INT_RANGES:
                narrow = narrow.when((mn >= float(lo)) & (mx <= float(hi)), name)
            narrow = narrow.otherwise("bigint")
        rows.append(F.struct(F.lit(f.name).alias("column"), F.lit(own).alias("type"),
                             mn.alias("min"), mx.alias("max"), narrow.alias("narrowest")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def downcast(df: DataFrame) -> DataFrame:
    """Cast every numeric column to the narrowest type that holds its values without loss, as :func:`downcast_plan`
    finds it; other columns stay as they are."""
    narrowest = {r.column: r.narrowest for r in downcast_plan(df).collect()}  # one row for each column
    return df.select(*[column(c).cast(narrowest[c]).alias(c) if c in narrowest else column(c) for c in df.columns])
