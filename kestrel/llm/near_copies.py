"""Groups of near copies: an exact n-gram Jaccard join as a sparse matrix product.

The rows of the matrix are documents, its columns n-grams.  Three bounds that follow from the
sizes of two documents keep the product small, and none of them loses a link:

- The n-grams of a document are dealt into a few more blocks than linked documents can differ
  in.  Linked documents agree on a whole block, so only documents that do enter the matrix.
- Linked documents share one of their rarest n-grams, so only those are multiplied.
- Pairs whose sizes, own n-grams or parity signatures rule a link out are dropped before the
  overlap of their full sets is counted.

Large groups do not cost all their pairs.  For each n-gram the documents are first compared with
the most typical one.  Only documents that this leaves outside its group are compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm import word_hashes
from kestrel.llm.components import connected_components
from kestrel.llm.storage import discard, stored, stored_in_parts, whole_rows
from kestrel.session import new_run_dir

#: Words of 64 bits in the parity signature of a document.
SIGNATURE = 8
_SIGNS = [f"s{i}" for i in range(SIGNATURE)]
#: Blocks and n-grams are shuffled in this many parts, one after the other, which bounds the disk space in use.
PARTS = 4
SETS = f"doc_id long, n long, node long, least long, {', '.join(f'{s} long' for s in _SIGNS)}, blocks array<long>"


def _shingles(texts: pa.Array, words: int, lower: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct ``words``-word shingles per text as hashes: ``(first row, hashes, edges)``.  A shorter
    text is one shingle; one without words has none."""
    for row, _, hashes, edges in word_hashes.slices(texts, lower):
        sizes = np.diff(edges)
        counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
        document = np.repeat(np.arange(len(sizes)), counts)
        starts = edges[document] + np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = word_hashes.windows(hashes, starts, np.minimum(words, sizes)[document])
        order = np.lexsort((found, document))
        found, document = found[order], document[order]
        first = np.ones(len(found), bool)
        first[1:] = (found[1:] != found[:-1]) | (document[1:] != document[:-1])
        found, document = found[first], document[first]
        yield row, found, np.concatenate(([0], np.cumsum(np.bincount(document, minlength=len(sizes)))))


def _sums(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Sums modulo 2 ** 64 per group; halves of 32 bits add up exactly in double precision."""
    low = np.bincount(group, (values & np.uint64(0xFFFFFFFF)).astype(float), groups).astype(np.uint64)
    high = np.bincount(group, (values >> np.uint64(32)).astype(float), groups).astype(np.uint64)
    return low + (high << np.uint64(32))


def _size_classes(largest: int, percent: int) -> np.ndarray:
    """Lower bounds of size classes, so wide that linked sizes lie in one class or in neighbours."""
    ratio, bounds = max(1.25, 100 / percent), [1]
    while bounds[-1] <= 2 * largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * ratio)))
    return np.array(bounds)


def _blocks(found: np.ndarray, edges: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block keys of each document, ``(document, key)``, and how many each has in common at least with
    any linked document.

    Linked documents of sizes up to u differ in at most K = 2u (100 - percent) / (100 + percent)
    n-grams.  With more than K blocks, at least one is equal.  Equal blocks may all be empty only if
    both documents have at most K filled ones; such documents give the keys of empty blocks too."""
    sizes = np.diff(edges)
    bounds = _size_classes(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(bounds, sizes, "right") - 1
    out, least = [], np.full(len(sizes), np.iinfo(np.int64).max)
    for up in (0, 1):  # a document also meets larger partners in the next class
        chosen = np.flatnonzero((sizes > 0) & ((percent * bounds[own + 1] <= 100 * sizes) if up else True))
        kind = own[chosen] + up
        differ = 2 * (bounds[kind + 1] - 1) * (100 - percent) // (100 + percent)
        blocks = differ + 2 + differ // 16
        first = np.cumsum(blocks) - blocks
        take = np.repeat(edges[chosen] - (np.cumsum(sizes[chosen]) - sizes[chosen]), sizes[chosen]) + np.arange(sizes[chosen].sum())
        grams, of = found[take], np.repeat(np.arange(len(chosen)), sizes[chosen])
        slot = (word_hashes.mix(grams) >> np.uint64(32)) * blocks[of].astype(np.uint64) >> np.uint64(32)
        group, total = first[of] + slot.astype(np.int64), int(blocks.sum())
        content = _sums(word_hashes.mix(grams + np.uint64(2)), group, total)
        filled = np.bincount(group, minlength=total) > 0
        document = np.repeat(np.arange(len(chosen)), blocks)
        full = np.bincount(document, filled, len(chosen)).astype(np.int64)
        weak = full <= differ
        least[chosen] = np.minimum(least[chosen], np.maximum(1, full - differ))
        number = np.arange(total) - first[document]
        keys = word_hashes.mix(word_hashes.mix(content) + (number + (kind[document] << 32)).astype(np.uint64))
        use = filled | weak[document]
        out.append((chosen[document[use]], keys[use]))
    documents, keys = map(np.concatenate, zip(*out))
    return documents, keys, least


def _describe(batches: Iterable[pa.RecordBatch], words: int, percent: int, lower: bool) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        for row, found, edges in _shingles(batch.column(1), words, lower):
            sizes, signed = np.diff(edges), lambda x: x.view(np.int64)
            document = np.repeat(np.arange(len(sizes)), sizes)
            node = word_hashes.mix(_sums(word_hashes.mix(found + np.uint64(1)), document, len(sizes)) + sizes.astype(np.uint64))
            # parity signature: each n-gram flips one bit, so signatures differ in at most as many
            # bits as sets differ in n-grams
            bit, place = np.uint64(1) << (found & np.uint64(63)), (found >> np.uint64(6)) % np.uint64(SIGNATURE)
            parity, some = np.zeros((SIGNATURE, len(sizes)), np.uint64), sizes > 0
            for i in range(SIGNATURE if some.any() else 0):
                parity[i][some] = np.bitwise_xor.reduceat(np.where(place == i, bit, np.uint64(0)), edges[:-1][some])
            of, keys, least = _blocks(found, edges, percent)
            # copies of a set have its blocks too; a task gives them once, so a hot text adds few entries
            new = _first_seen(node, seen)
            of, keys = of[new[of]], keys[new[of]]
            order = np.argsort(of, kind="stable")
            ends = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=len(sizes)))))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).slice(row, len(sizes)), "n": sizes, "node": signed(node), "least": least,
                **{name: signed(parity[i]) for i, name in enumerate(_SIGNS)},
                "blocks": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(signed(keys[order])))})


def _first_seen(nodes: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which of ``nodes`` stand there for the first time and are not in ``seen``, to which they are added."""
    new = np.zeros(len(nodes), bool)
    new[np.unique(nodes, return_index=True)[1]] = True
    new &= [x not in seen for x in nodes.tolist()]
    seen.update(nodes.tolist())
    return new


def _full_sets(batches: Iterable[pa.RecordBatch], words: int, lower: bool) -> Iterator[pa.RecordBatch]:
    """The distinct sets of a task, so that a hot text is shuffled once for each task."""
    seen: set[int] = set()
    for batch in batches:
        for _, found, edges in _shingles(batch.column(0), words, lower):
            sizes = np.diff(edges)
            document = np.repeat(np.arange(len(sizes)), sizes)
            node = word_hashes.mix(_sums(word_hashes.mix(found + np.uint64(1)), document, len(sizes)) + sizes.astype(np.uint64))
            new = pa.array(_first_seen(node, seen))
            yield pa.RecordBatch.from_pydict({"node": pa.array(node.view(np.int64)).filter(new), "grams": pa.ListArray.from_arrays(
                pa.array(edges, pa.int32()), pa.array(found.view(np.int64))).filter(new)})


def _linkable(percent: int, signs: list[str]) -> Column:
    """Whether sizes, own n-grams and the signature columns ``signs`` of ``l`` and ``r`` allow a link.

    N-grams that only one of the two has anywhere count fully in how far the sets differ."""
    n, m = F.col("l.n"), F.col("r.n")
    flips = reduce(add, (F.bit_count(F.col(f"l.{s}").bitwiseXOR(F.col(f"r.{s}"))) for s in signs))
    differ = F.greatest(flips, 2 * F.col("l.own") + m - n, 2 * F.col("r.own") + n - m)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differ <= (100 - percent) * (n + m))


def _first_shared(percent: int) -> Column:
    """Whether the n-gram at ``l.place`` and ``r.place`` can be the rarest that two linked documents share.

    From there on, both still need as many n-grams as their sizes demand in common."""
    rest = F.least(F.col("l.n") - F.col("l.place"), F.col("r.n") - F.col("r.place")) + 1
    return (100 + percent) * rest >= percent * (F.col("l.n") + F.col("r.n"))


def _folded() -> dict[str, Column]:
    """The signature folded to 128 bits, which still differ no more than the sets."""
    fold = lambda names: reduce(lambda a, b: a.bitwiseXOR(b), map(F.col, names))
    return {"even": fold(_SIGNS[::2]), "odd": fold(_SIGNS[1::2])}


def _rare_entries(full: DataFrame, often: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The incidence matrix cut to the rarest n-grams of each document: ``gram, node, place, own, score``.

    Linked documents lack at most ``100 - percent`` percent of each other's n-grams, so they share one
    among the rarest of that many and one more.  ``own`` counts those that no other document has; they
    come first in ``place`` and need no entry.  A document with too many has no link and no entry."""
    cells = full.select("node", F.explode("grams").alias("gram"))
    document = Window.partitionBy("node")
    ranked = cells.join(often, "gram").select(
        "gram", "node", F.row_number().over(document.orderBy("often", "gram")).alias("rank"),
        F.count(F.lit(1)).over(document).alias("common"), F.sum("often").over(document).alias("score"))
    return (ranked.join(nodes.select("node", "n"), "node").withColumn("own", F.col("n") - F.col("common"))
            .withColumn("place", F.col("own") + F.col("rank"))
            .filter(100 * (F.col("place") - 1) <= (100 - percent) * F.col("n"))
            .select("gram", "node", "place", "own", "score"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their sets of ``words``-word shingles overlap in at least
    ``percent`` of their union; ``component_id`` is the smallest id reachable by links.  A text
    with fewer words is one shingle; NULL, empty and blank texts have none and no link.  Rows
    that repeat an id are compared text by text; rows with a NULL id link like others but name
    no component.  An empty table gives no rows; extra columns are ignored.

    Sets are compared by 64-bit hashes.  Documents with the same set are one node from the start,
    whatever their number."""
    folder = new_run_dir(docs.sparkSession, "near-copies")
    texts = docs.select("doc_id", "text")
    sets = stored(texts.mapInArrow(lambda b: _describe(b, words, percent, lower), SETS), folder, "sets")
    nodes = stored(sets.filter("n > 0").groupBy("node").agg(
        *[F.min(c).alias(c) for c in ("doc_id", "n", "least", *_SIGNS)]), folder, "nodes")

    # Most documents share fewer blocks with all others than a link takes.  Two numbers an entry tell.
    same, blocks = Window.partitionBy("block"), sets.select("node", F.explode("blocks").alias("block"))
    part_of = lambda name, part: F.pmod(F.col(name), F.lit(PARTS)) == part
    met = stored_in_parts((
        blocks.filter(part_of("block", part))
        .select("node", F.min("node").over(same).alias("first"), F.max("node").over(same).alias("last"))
        .filter("first < last").groupBy("node").agg(F.count(F.lit(1)).alias("met")) for part in range(PARTS)), folder, "met")
    met = met.groupBy("node").agg(F.sum("met").alias("met"))
    meeting = stored(nodes.join(met, "node").filter("met >= least").select("node"), folder, "meeting")
    documents = stored(sets.select("doc_id", "n", "node"), folder, "documents")
    discard(folder, "sets", "met")
    full = texts.select("text").mapInArrow(lambda b: _full_sets(b, words, lower), "node long, grams array<long>")
    full = stored(full.join(meeting, "node", "left_semi").dropDuplicates(["node"]), folder, "full")
    often = full.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("often"))
    often = stored(often.filter("often > 1"), folder, "often")
    entries = stored_in_parts((_rare_entries(full.filter(part_of("node", part)), often, nodes, percent) for part in range(PARTS)),
                              folder, "entries")
    discard(folder, "often")
    bounds = stored(nodes.join(entries.select("node", "own").distinct(), "node"), folder, "bounds")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The true links among ``pairs`` (``left, right``): bounds first, then the full overlap."""
        close = (pairs.join(bounds.alias("l"), F.col("left") == F.col("l.node"))
                 .join(bounds.alias("r"), F.col("right") == F.col("r.node")).filter(_linkable(percent, _SIGNS))
                 .select("left", "right", F.col("l.n").alias("n"), F.col("r.n").alias("m")))
        overlap = F.size(F.array_intersect("a.grams", "b.grams"))
        return stored(close.join(full.alias("a"), F.col("left") == F.col("a.node"))
                      .join(full.alias("b"), F.col("right") == F.col("b.node"))
                      .select("left", "right", "n", "m", overlap.alias("both"))
                      .filter(100 * F.col("both") >= percent * (F.col("n") + F.col("m") - F.col("both")))
                      .select("left", "right"), folder, name)

    heads = stored(entries.groupBy("gram").agg(F.max(F.struct("score", "node"))["node"].alias("head")), folder, "heads")
    links = linked(entries.join(heads, "gram").filter("node <> head").select(
        F.col("head").alias("left"), F.col("node").alias("right")).distinct(), "head-links")
    groups = connected_components(links, f"{folder}/head-groups")

    placed = entries.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = heads.join(groups.withColumnRenamed("node", "head"), "head", "left").select(
        "gram", F.coalesce("component", "head").alias("main"))
    placed = stored(placed.join(main, "gram").join(nodes.select("node", "n", *[c.alias(k) for k, c in _folded().items()]), "node")
                    .drop("score"), folder, "placed")
    # Two documents of different groups can't both belong to the head's: one of them is a stray.
    stray, other = placed.filter("component <> main").alias("l"), placed.alias("r")
    once = (F.col("r.component") == F.col("r.main")) | (F.col("l.node") < F.col("r.node"))
    apart = (F.col("l.gram") == F.col("r.gram")) & (F.col("l.component") != F.col("r.component")) & once
    again = stray.join(other, apart & _first_shared(percent) & _linkable(percent, ["even", "odd"])).select(
        F.least("l.node", "r.node").alias("left"), F.greatest("l.node", "r.node").alias("right")).distinct()
    groups = connected_components(links.union(linked(again, "stray-links")), f"{folder}/all-groups")

    member = stored(nodes.join(groups, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component")), folder, "members")
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = stored(member.join(smallest, "component").select("node", "component_id"), folder, "names")
    discard(folder, "nodes", "meeting", "full", "entries", "bounds", "heads", "head-links", "head-groups", "placed",
            "stray-links", "all-groups", "members")
    out = documents.join(names, "node", "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"),
                      F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one left of each group of near copies: that with the smallest id.

    Rows that repeat an id go only when all of them are copies."""
    groups = similar_groups(docs, words, percent)
    gone = (groups.groupBy(F.col("doc_id").alias("_id"))
            .agg(F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("_stays")).filter("NOT _stays"))
    return whole_rows(docs).join(gone, F.col("row.doc_id").eqNullSafe(F.col("_id")), "left_anti").select("row.*")
