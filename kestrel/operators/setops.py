"""Key-set overlaps: the region sizes of a Venn diagram of several key sets.

Each set contributes its distinct non-NULL keys tagged with one bit; a
``bit_or`` per key gives its membership mask, and a count per mask gives
every region in one aggregate.  No set is ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def membership_masks(sets: Sequence[DataFrame], key: str = "key") -> DataFrame:
    """One row per distinct non-NULL key with ``mask``: bit i set when the
    key is in ``sets[i]``.  Each input has a single column holding keys."""
    tagged = None
    for i, s in enumerate(sets):
        part = s.select(F.col(s.columns[0]).alias(key)).where(F.col(key).isNotNull()) \
            .distinct().withColumn("_bit", F.lit(1 << i))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy(key).agg(F.bit_or("_bit").alias("mask"))


def overlap_counts(sets: Sequence[DataFrame]) -> DataFrame:
    """Row per non-empty membership combination: in_0..in_{k-1} booleans and
    keys, with empty combinations reported as 0 (always 2^k - 1 rows)."""
    k = len(sets)
    counts = membership_masks(sets).groupBy("mask").agg(F.count("*").alias("keys"))
    spark = sets[0].sparkSession
    all_masks = spark.range(1, 1 << k).select(F.col("id").cast("int").alias("mask"))
    full = all_masks.join(counts, "mask", "left")
    return full.select(*[((F.col("mask").bitwiseAND(1 << i)) != 0).alias(f"in_{i}") for i in range(k)],
                       F.coalesce(F.col("keys"), F.lit(0)).cast("long").alias("keys"))


def overlap_two(a: DataFrame, b: DataFrame, only_a: str = "only_a", both: str = "both",
                only_b: str = "only_b") -> DataFrame:
    """One row: |A - B|, |A and B|, |B - A| over distinct non-NULL keys."""
    masks = membership_masks([a, b])
    return masks.agg(F.count_if(F.col("mask") == 1).alias(only_a),
                     F.count_if(F.col("mask") == 3).alias(both),
                     F.count_if(F.col("mask") == 2).alias(only_b))
