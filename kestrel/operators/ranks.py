"""Distributed ranks and prefix sums.

A window over a whole table without ``partitionBy`` runs in a single task.
Ranks of numbers are found by counting instead: each value belongs to a
narrow range of its magnitude, rows are counted per range, and a value's
prefix sum is the sum of all lower ranges (a small table) plus a running sum
inside its own range.  Nothing is sampled, sorted as a whole or written, and
a caller that wants only a few positions looks into their ranges alone.

Row numbers under several keys can tie on the first one, so they take balanced
buckets of the whole key instead (:func:`prefix_sums`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators._util import as_list, null_safe_join, shuffle_partitions
from kestrel.session import checkpoint_root


#: Value ranges per doubling of the magnitude.
RANGES = 4096


def value_range(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises; values within a 4096th of a doubling share it."""
    v = value.cast("double")
    size = F.floor((F.least(F.log2(F.abs(v)), F.lit(1100.0)) + 1100) * RANGES)
    return F.when(v > 0, size).when(v < 0, -size).otherwise(0)


def ranks_by_counting(counts: DataFrame, value: str, weights: Sequence[str], by: Sequence[str] | str | None = None,
                      wanted: Callable[[Column, Column, Column], Column] | None = None) -> DataFrame:
    """Add for each of ``weights``, whole numbers, ``below_<weight>``: its sum over rows of the same ``by`` group
    with a smaller ``value``; and ``total_<weight>``: the group's sum.

    ``counts`` has one row per group and numeric value, and no other columns, so that Spark computes it once for both uses.
    ``wanted`` takes the below, own and total sum of the first weight for a range of values, and tells whether the range
    is needed; rows of others are left out."""
    by = as_list(by)
    ranged = counts.withColumn("_range", value_range(F.col(value)))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*by, "_range").agg(*[F.sum(w).alias(w) for w in weights]).select(
        *by, "_range", *[F.col(w).alias(f"_in_{w}") for w in weights],
        *[F.coalesce(F.sum(w).over(earlier), F.lit(0)).alias(f"_under_{w}") for w in weights],
        *[F.sum(w).over(group).alias(f"total_{w}") for w in weights])
    if wanted is not None:
        first = weights[0]
        ranges = ranges.where(wanted(F.col(f"_under_{first}"), F.col(f"_in_{first}"), F.col(f"total_{first}")))
    inside = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return null_safe_join(ranged, ranges, by + ["_range"]).select(
        *counts.columns, *[F.col(f"total_{w}") for w in weights],
        *[(F.col(f"_under_{w}") + F.coalesce(F.sum(w).over(inside), F.lit(0))).alias(f"below_{w}") for w in weights])


def value_ranks(df: DataFrame, value: str, by: Sequence[str] | str | None = None,
                wanted: Callable[[Column, Column, Column], Column] | None = None) -> DataFrame:
    """One row per (by, value) with ``n`` rows holding it, ``below`` rows with a
    smaller value, ``total`` rows in the group and ``mid_rank`` = below + (n + 1) / 2.
    NULL values are left out.  ``wanted`` limits the result to ranges of values, as in
    :func:`ranks_by_counting`."""
    by = as_list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("n"))
    return ranks_by_counting(counts, value, ["n"], by, wanted).select(
        *by, value, "n", F.col("below_n").alias("below"), F.col("total_n").alias("total"),
        (F.col("below_n") + (F.col("n") + 1) / 2.0).alias("mid_rank"))


def prefix_sums(df: DataFrame, order: Sequence[str] | str, weight: str,
                by: Sequence[str] | str | None = None, buckets: int | None = None,
                below: str = "_below", total: str = "_total") -> DataFrame:
    """Add ``below`` = sum of ``weight`` over rows of the same ``by`` group whose
    ``order`` key is strictly smaller, and ``total`` = the group's sum.

    ``order`` must be unique within a group, so ``below`` is well defined.

    The rows are range-partitioned into ``buckets``, so every task is bounded.  The bucket
    numbers are fixed by a checkpoint: a recomputation after an executor loss cannot
    move rows between buckets.
    """
    order, by = as_list(order), as_list(by)
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(buckets or shuffle_partitions(df), *[F.col(c).asc_nulls_first() for c in by + order])
              .withColumn("_bucket", F.spark_partition_id())
              .checkpoint(eager=True))
    per_bucket = ranged.groupBy(*by, "_bucket").agg(F.sum(weight).alias("_bucket_sum"))
    earlier = Window.partitionBy(*by).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_bucket
               .withColumn("_offset", F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0)))
               .withColumn(total, F.sum("_bucket_sum").over(Window.partitionBy(*by)))
               .drop("_bucket_sum"))
    joined = null_safe_join(ranged, offsets, by + ["_bucket"])
    inside = Window.partitionBy(*by, "_bucket").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (joined
            .withColumn(below, F.col("_offset") + F.coalesce(F.sum(weight).over(inside), F.lit(0)))
            .drop("_offset", "_bucket"))


# A value's positions are listed in chunks of this many, spread over tasks, so that one
# held by a third of all rows is not listed by a single task.
CHUNK_POSITIONS = 1_000_000


def positions(ranked: DataFrame, spread: Sequence[str], chunk: int = CHUNK_POSITIONS, name: str = "i") -> DataFrame:
    """One row for each of the ``n`` 1-based positions after ``below`` that a value holds, as column ``name``.
    ``spread`` names the columns that tell the rows of ``ranked`` apart."""
    size = F.lit(int(chunk))
    chunks = (ranked.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / size))))
              .repartition(*spread, "_chunk"))
    start = F.col("below") + 1 + F.col("_chunk") * size
    return chunks.withColumn(name, F.explode(F.sequence(start, F.least(start + size - 1, F.col("below") + F.col("n"))))).drop("_chunk")


def row_numbers(df: DataFrame, order: Sequence, by: Sequence[str] | str | None = None,
                buckets: int | None = None, name: str = "row_number") -> DataFrame:
    """1-based row number in ``order`` within each ``by`` group, plus
    ``<name>_of`` = the group's row count, computed without an unpartitioned
    window.  ``order`` must be a unique key within a group; entries are column
    names or ``(name, 'desc')`` pairs (descending needs a numeric column)."""
    by = as_list(by)
    staged = df.withColumn("_one", F.lit(1))
    keys = []
    for i, item in enumerate(order):
        col_name, direction = (item, "asc") if isinstance(item, str) else item
        key = f"_ord{i}"
        staged = staged.withColumn(
            key, F.col(col_name) if direction == "asc" else _descending(staged, col_name))
        keys.append(key)
    ranked = prefix_sums(staged, keys, "_one", by, buckets, below="_rn_below", total=f"{name}_of")
    return ranked.withColumn(name, F.col("_rn_below") + 1).drop("_one", "_rn_below", *keys)


def _descending(df: DataFrame, name: str):
    """An ascending sort key equivalent to ``name`` descending."""
    dtype = df.schema[name].dataType.typeName()
    if dtype in ("double", "float", "integer", "long", "short", "byte", "decimal"):
        return -F.col(name).cast("double") if dtype in ("double", "float") else -F.col(name)
    raise TypeError(f"descending order needs a numeric column, got {name}: {dtype}")


def ntile_of_row(row_number, total, n: int):
    """Bucket 1..n of a 1-based row number, first buckets one larger when uneven
    (the SQL ``ntile`` rule)."""
    rn, tot = F.col(row_number) if isinstance(row_number, str) else row_number, \
        F.col(total) if isinstance(total, str) else total
    q = F.floor(tot / n)
    rem = tot - q * n
    big = rem * (q + 1)
    return F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((rn - big - 1) / q) + 1).cast("int")
