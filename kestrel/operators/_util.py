"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_list(cols: str | Sequence[str] | None) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach every column of ``one_row`` (a global aggregate: at most one
    row) to every row of ``df``.

    The row is evaluated once as a scalar subquery and read as a constant,
    so ``df`` keeps its partitioning: no join, no exchange, no broadcast of
    anything that grows with the data.  An empty ``one_row`` gives NULLs.
    The row is held in one struct column first so that the subquery runs
    once, not once per field.
    """
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("_row")).scalar()
    return (df.withColumn("_with_row", packed)
            .select(*[column(c) for c in df.columns],
                    *[F.col("_with_row")[c].alias(c) for c in one_row.columns]))


def one_row_of(*parts: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row."""
    first, *rest = parts
    for part in rest:
        first = with_row(first, part)
    return first


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on same-named keys where NULL matches NULL; keeps one copy of each key.
    With no keys, ``right`` must be one row, which is attached to every row."""
    keys = list(keys)
    if not keys:
        return with_row(left, right)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


#: A table of groups is sent to all tasks when it has at most this many rows.
SMALL_ROWS = 10_000
#: Larger ones are repeated this often, so that a group's rows can be joined in as many tasks.
SALTS = 32


def attach_groups(df: DataFrame, groups: DataFrame, by: Sequence[str], null_matches: bool = True,
                  small_rows: int = SMALL_ROWS) -> DataFrame:
    """Attach the columns of ``groups``, one row per ``by`` group, to the rows of ``df`` in that group; other rows
    are left out.  Without ``by``, ``groups`` is one row for all.

    A few groups can hold nearly all rows, so a join by key alone would gather them in a few tasks.  ``groups``
    is computed first: up to ``small_rows`` rows of it are sent to the tasks and ``df`` stays where it is; beyond
    that, both sides also carry a number that spreads each group."""
    by = list(by)
    if not by:
        return with_row(df, groups)
    found = groups.limit(small_rows + 1).collect()
    keys = [F.col(k).alias(f"_key{i}") for i, k in enumerate(by)]
    rest = [c for c in groups.columns if c not in by]

    def joined(rows: DataFrame, small: DataFrame, *conditions: Column) -> DataFrame:
        pairs = [(rows[f"`{k}`"], F.col(f"_key{i}")) for i, k in enumerate(by)]
        same = [a.eqNullSafe(b) if null_matches else a == b for a, b in pairs]
        return rows.join(small, [*same, *conditions]).select(*[rows[f"`{c}`"] for c in df.columns], *rest)

    if len(found) <= small_rows:
        held = df.sparkSession.createDataFrame(found, groups.schema).select(*keys, *rest)
        return joined(df, F.broadcast(held))
    salts = groups.select(*keys, *rest, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    spread = df.withColumn("_part", F.spark_partition_id() % SALTS)
    return joined(spread, salts, F.col("_part") == F.col("_salt"))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def is_floating(dtype) -> bool:
    return dtype.typeName() in ("double", "float")


def not_missing(col: Column, floating: bool) -> Column:
    return col.isNotNull() & ~F.isnan(col) if floating else col.isNotNull()
