"""Previous row per entity, safe for entities with a huge share of the rows.

``lag(...).over(Window.partitionBy(entity))`` sends all rows of an entity to
one task, so one user holding a third of all orders stalls the job.  Here
rows are windowed per (entity, bucket), where the bucket (a day or an hour
of the ordering timestamp) never decreases along the entity's order.  The
first row of every bucket takes the last row of the entity's previous
non-empty bucket from a small table with one row per (entity, bucket).

Buckets cost further shuffles, so a caller can keep them for the entities
that need them (:func:`frequent`); all others take one window each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators._util import as_list, shuffle_partitions


def frequent(df: DataFrame, name: str) -> Column:
    """Tell the rows of ``df`` whose value of column ``name`` is NULL or so common
    that its rows would take up a tenth of a shuffle partition or more.

    The values are found at once, in one pass over the column without a shuffle.
    They are at most ten per shuffle partition (10,000 in all), and a few rarer
    ones can be among them."""
    share = max(0.1 / shuffle_partitions(df), 1e-4)
    found = df.stat.freqItems([name], share).first()[0]
    return F.col(name).isNull() | F.col(name).isin([v for v in found if v is not None])


def previous_values(df: DataFrame, entity: Sequence[str] | str, order: Sequence[str],
                    values: Sequence[str], bucket: Column, prefix: str = "prev_",
                    large: Column | None = None) -> DataFrame:
    """Add ``prefix + v`` for each column in ``values``: its value on the previous
    row of the same ``entity`` under ``order`` (NULL on the entity's first row).

    ``order`` must be unique within an entity and ``bucket`` must not decrease
    along it (for example ``to_date(ts)`` when ``ts`` leads ``order``).
    Rows with a NULL entity are treated as one entity, as SQL windows do.
    ``large`` is true for all rows of an entity that is too large for one task and
    false for all rows of any other; without it every entity is split into buckets.
    """
    entity, order, values = as_list(entity), list(order), list(values)
    if large is not None:
        whole = Window.partitionBy(*entity).orderBy(*order)
        small = df.where(~large).select("*", *[F.lag(v).over(whole).alias(prefix + v) for v in values])
        return small.unionByName(previous_values(df.where(large), entity, order, values, bucket, prefix))
    keyed = df.withColumn("_seq_bucket", bucket)
    w = Window.partitionBy(*entity, "_seq_bucket").orderBy(*order)
    staged = keyed.withColumn("_seq_first", F.row_number().over(w) == 1)
    for v in values:
        staged = staged.withColumn(f"_seq_lag_{v}", F.lag(v).over(w))
    last = (staged.groupBy(*entity, "_seq_bucket")
            .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_seq_last")))
    carry = last.withColumn(
        "_seq_carry",
        F.lag("_seq_last").over(Window.partitionBy(*entity).orderBy("_seq_bucket"))
    ).drop("_seq_last")
    joined = staged.join(carry.select(*[F.col(k).alias(f"_seq_r_{k}") for k in entity + ["_seq_bucket"]],
                                      "_seq_carry"),
                         [F.col(k).eqNullSafe(F.col(f"_seq_r_{k}")) for k in entity + ["_seq_bucket"]],
                         "left")
    for v in values:
        joined = joined.withColumn(
            prefix + v,
            F.when(F.col("_seq_first"), F.col("_seq_carry")[v]).otherwise(F.col(f"_seq_lag_{v}")))
    return joined.drop("_seq_bucket", "_seq_first", "_seq_carry",
                       *[f"_seq_lag_{v}" for v in values],
                       *[f"_seq_r_{k}" for k in entity + ["_seq_bucket"]])
