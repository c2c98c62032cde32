"""Exact quantiles computed from distributed ranks.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and for an ungrouped call that buffer sits in a single
task.  These quantiles are selected by counting: rows are counted per range of
values (:mod:`kestrel.operators.ranks`), and only the ranges that hold the
wanted positions are looked into, so nothing is sorted as a whole and memory
per task stays bounded however large the table is.

Two definitions are offered:

* ``"linear"``: the value at 0-based position h = (n - 1) p, interpolated
  between its neighbours (the default of NumPy and pandas);
* ``"disc"``: the smallest value whose cumulative share of non-missing rows
  is at least p (SQL ``percentile_disc``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators._util import as_list, is_floating
from kestrel.operators.ranks import value_ranks


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
                    by: Sequence[str] | str | None = None, method: str = "linear") -> DataFrame:
    """One row per ``by`` group with a column per entry of ``probs``
    (output name -> probability), plus ``n`` = non-missing values.

    NULL and NaN values are ignored; a group with no values is absent.
    """
    by = as_list(by)
    v = F.col(value)
    floating = is_floating(df.schema[value].dataType)
    clean = df.select(*by, v.cast("double").alias("_v") if floating else v.alias("_v"))
    if floating:
        clean = clean.where(~F.isnan("_v"))
    if method not in ("linear", "disc"):
        raise ValueError(f"unknown quantile method {method!r}")

    def place(total: Column, p: float) -> Column:
        return (total - 1).cast("double") * F.lit(float(p))

    def reached(count: Column, total: Column, p: float) -> Column:
        return count.cast("double") / total.cast("double") >= F.lit(float(p))

    def holds(below: Column, count: Column, position: Column) -> Column:
        return (below <= position) & (position < below + count)

    def wanted(below: Column, count: Column, total: Column) -> Column:
        if method == "disc":
            return reduce(or_, [reached(below + count, total, p) & ((below == 0) | ~reached(below, total, p))
                                for p in probs.values()])
        return reduce(or_, [holds(below, count, end(place(total, p))) for p in probs.values() for end in (F.floor, F.ceil)])

    ranked = value_ranks(clean, "_v", by, wanted)
    below, count, total = F.col("below"), F.col("n"), F.col("total")
    aggs = [F.max("total").alias("n")]
    for out, p in probs.items():
        if method == "disc":
            aggs.append(F.min(F.when(reached(below + count, total, p), F.col("_v"))).cast("double").alias(out))
            continue
        h = place(total, p)
        low, high = (F.min(F.when(holds(below, count, end(h)), F.col("_v"))).cast("double") for end in (F.floor, F.ceil))
        part = F.max(h - F.floor(h))
        aggs.append((low + part * (high - low)).alias(out))
    return ranked.groupBy(*by).agg(*aggs)
