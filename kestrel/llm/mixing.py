"""Mix sources to target weights by entropy balancing.

Every document gets a rate at which the mix takes it.  Of all rates that meet
the token target of each source, the balance takes those closest to one per
document in token-weighted relative entropy.  The minimiser tilts the rates
exponentially, ``exp(lambda)`` with one multiplier per source, and the
multipliers solve a convex dual problem that Newton steps find from the token
totals per source.  Rates are then rounded into whole copies so that the words
taken from each source stay near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored, whole_rows
from kestrel.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 64
#: Documents of one source and size are dealt into buckets of about this many rows of the whole table.
ROWS_PER_BUCKET = 100_000
#: Sources times document lengths up to which every task gets the whole table of places, some 50 MB.
BROADCAST_PLACES = 500_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw_order(doc_id: Column) -> Column:
    """The order in which documents of one source and size take an extra copy."""
    return F.xxhash64(F.coalesce(doc_id, F.lit(-1)))


def capped_targets(sizes: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order (NULL last) take the ``weights`` in turn and share the
    total size by weight.  A target ends at ``cap`` times the source's size; what is
    beyond is shared again until no target is above.  That is one common level: in the
    order of capacity per weight, full sources come first, the rest share what is left."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                     (rank % len(weights) + 1).cast("int")))
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy())
              - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(rest))
    fits = level * F.col("weight") <= cap * F.col("source_size")
    marked = ranked.withColumn("_level", level).withColumn("_fits", fits)
    # the first source that is not full fixes the level of all that follow
    common = F.first(F.when(F.col("_fits"), F.col("_level")), ignorenulls=True).over(
        full.rowsBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("target", F.coalesce(common * F.col("weight"), cap * F.col("source_size"))
                             ).drop("_level", "_fits", "weight")


def balanced_rate(size: Column, target: Column, cap: float) -> Column:
    """The rate ``exp(lambda)`` that meets ``size * exp(lambda) = target``.

    Newton on the dual ``size * exp(lambda) - target * lambda`` from lambda = 0:
    each step subtracts gradient over curvature.  A source without words has rate 0."""
    size, target = size.cast("double"), target.cast("double")
    step = lambda x, _: x - (size * F.exp(x) - target) / (size * F.exp(x))
    solved = F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step))
    return F.when((size > 0) & (target > 0), F.least(F.lit(float(cap)), F.round(solved, 9))).otherwise(0.0)


def _extra_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size take one copy above the whole part of the rate.

    From the largest size down, each size makes up for the words that larger ones took
    too many or too few, so what stays open at the end is about the smallest document."""
    rows = rows.sort_values("size", ascending=False)
    part, owed, extra = float(rows["rate"].iloc[0]) % 1.0, 0.0, []
    for size, docs in zip(rows["size"].tolist(), rows["docs"].tolist()):
        owed += part * size * docs
        n = min(docs, max(0, round(owed / size))) if size and part else 0
        owed -= n * size
        extra.append(n)
    return rows.assign(extra=extra)[["source", "size", "rate", "target", "source_size", "extra"]]


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), cap: float = 3) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, copies, taken, source``.

    ``size`` is the number of words (NULL text: 0), ``copies`` how often the mix takes
    the document (at most ``cap``), ``taken`` its words so taken.  Documents of a source
    and size are ranked by hash of their id, so reruns agree; rows with equal ids are
    ranked in any order but as many of them are taken.  NULL is a source of its own.  An
    empty table gives no rows; sources without words get target 0.  Extra columns are
    ignored.

    A source may hold any share of the rows: sums are combined before they are
    shuffled, the pass over sizes sees one row per distinct size, and ranks are taken
    within hash buckets of a source and size."""
    folder = new_run_dir(docs.sparkSession, "mixing")
    sized = stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), folder, "sizes")
    buckets = sized.count() // ROWS_PER_BUCKET + 64
    upper = F.shiftright("_order", 32) + 2**31  # buckets are ranges of the order
    sized = sized.withColumn("_order", draw_order(F.col("doc_id"))).withColumn("_bucket", F.shiftright(upper * buckets, 32))

    counts = stored(sized.groupBy("source", "size", "_bucket").agg(F.count(F.lit(1)).alias("docs")), folder, "counts")
    per_size = counts.groupBy("source", "size").agg(F.sum("docs").alias("docs"))
    totals = per_size.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    rates = capped_targets(totals, weights, cap).withColumn(
        "rate", balanced_rate(F.col("source_size"), F.col("target"), cap))
    with_rate = per_size.withColumnRenamed("source", "_source").join(
        rates, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    extra = with_rate.groupBy("source").applyInPandas(
        _extra_copies, "source string, size long, rate double, target double, source_size long, extra long")
    ahead = F.coalesce(F.sum("docs").over(
        Window.partitionBy("source", "size").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.withColumn("_ahead", ahead).drop("docs")
    same = lambda left, right, keys: [left[k].eqNullSafe(right[f"r_{k}"]) for k in keys]
    renamed = extra.select(*[F.col(k).alias(f"r_{k}") for k in ("source", "size")],
                           "rate", "target", "source_size", "extra")
    plan = stored(counts.join(renamed, same(counts, renamed, ("source", "size"))).drop("r_source", "r_size"),
                  folder, "plan")
    plan = plan.select(*[F.col(k).alias(f"r_{k}") for k in ("source", "size", "_bucket")],
                       "rate", "target", "source_size", "extra", "_ahead")
    rank = F.row_number().over(Window.partitionBy("source", "size", "_bucket").orderBy("_order", "doc_id"))
    copies = F.floor("rate") + (F.col("_ahead") + rank <= F.col("extra")).cast("long")
    return (sized.join(plan, same(sized, plan, ("source", "size", "_bucket")))
            .withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), sized["source"]))


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as the mix takes them: each row repeated for its copies, same columns.

    Rows that repeat an id, a source and a size all take the largest number of copies found for them.

    Documents of a source and size take equally many copies but for one more up to a place in
    their order.  That place is all a row needs to know.  The table of places grows with the sources
    and lengths, not with the documents; up to ``BROADCAST_PLACES`` rows it goes to the texts, so that
    these are not shuffled."""
    folder = new_run_dir(docs.sparkSession, "mixing")
    least, most = F.min("copies"), F.max(F.struct("copies", draw_order(F.col("doc_id")).alias("last")))
    places = stored(mix.groupBy(F.col("source").alias("of"), "size").agg(least.alias("least"), most.alias("most")), folder, "places")
    if places.count() <= BROADCAST_PLACES:
        places = F.broadcast(places)
    rows = whole_rows(docs)
    same = F.col("row.source").eqNullSafe(F.col("of")) & (word_count(F.col("row.text")) == F.col("size"))
    copies = F.when(draw_order(F.col("row.doc_id")) <= F.col("most.last"), F.col("most.copies")).otherwise(F.col("least"))
    return (rows.join(places, same).withColumn("copies", copies).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*"))
