"""Remove passages that repeat across documents, found by doubling the window length.

A window of words can only repeat if both its halves do.  So windows of half the
length are counted first, and only those seen in several documents are extended to
the full length.  Of the half windows inside each full one, only the one with the
smallest hash is counted: equal windows choose the same one, and a few per cent of
all windows are enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import word_hashes
from kestrel.llm.storage import stored
from kestrel.session import new_run_dir


def _smallest_halves(hashes: np.ndarray, edges: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every full window, and the smallest hash among the half windows inside it."""
    half = (words + 1) // 2
    if len(hashes) < words:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    low = word_hashes.windows(hashes, np.arange(len(hashes) - half + 1), half)
    width, reach = words - half + 1, 1
    while reach < width:  # minima over runs of 1, 2, 4, ... starts, the last step just reaching the width
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    sizes = np.diff(edges)
    ends = np.repeat(edges[1:], sizes)
    starts = np.flatnonzero(np.arange(len(hashes)) + words <= ends)
    return starts, low[starts]


def _whole(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return word_hashes.windows(hashes, edges[:-1], np.diff(edges)).view(np.int64)


def _lists(document: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    """``values``, in the order of their documents, as one list for each of ``rows`` documents."""
    ends = np.cumsum(np.bincount(document, minlength=rows))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values))


def _first_level(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, hashes, edges in word_hashes.slices(batch.column(1)):
            starts, low = _smallest_halves(hashes, edges, words)
            document = np.searchsorted(edges, starts, "right") - 1
            new = np.ones(len(low), bool)
            new[1:] = (low[1:] != low[:-1]) | (document[1:] != document[:-1])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).slice(row, len(edges) - 1), "n_words": np.diff(edges),
                "whole": _whole(hashes, edges), "halves": _lists(document[new], low[new].view(np.int64), len(edges) - 1)})


def _finish(words: Iterable[bytes], with_text: bool) -> str:
    """The words joined by one space, or the SHA-256 of that text."""
    text = b" ".join(words)
    return text.decode() if with_text else hashlib.sha256(text).hexdigest()


_SECOND = "doc_id long, n_words long, n_removed long, kept string, text string, starts array<int>, windows array<long>"


def _second_level(batches: Iterable[pa.RecordBatch], words: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    """Extend repeated half windows; documents without any, and copies, are finished here."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()),
                        ("text", pa.string()), ("starts", pa.list_(pa.int32())), ("windows", pa.list_(pa.int64()))])
    for batch in batches:
        texts, halves, copies = batch.column(1), batch.column(2), batch.column(3)
        for row, _, hashes, edges in word_hashes.slices(texts):
            starts, low = _smallest_halves(hashes, edges, words)
            bounds, whole, low = np.searchsorted(starts, edges), _whole(hashes, edges), low.view(np.int64)
            hit = np.zeros(len(starts), bool)
            for i in range(len(edges) - 1):
                if seen := halves[row + i].as_py():
                    mine = slice(bounds[i], bounds[i + 1])
                    hit[mine] = np.isin(low[mine], np.array(seen, np.int64))
            starts = starts[hit]
            found, bounds, rows = word_hashes.windows(hashes, starts, words).view(np.int64), np.searchsorted(starts, edges), []
            for i in range(len(edges) - 1):
                text, size, mine = texts[row + i].as_py() or "", int(edges[i + 1] - edges[i]), slice(bounds[i], bounds[i + 1])
                out = {"doc_id": batch.column(0)[row + i].as_py(), "n_words": size, "n_removed": 0}
                if size >= words and int(whole[i]) in (copies[row + i].as_py() or ()):
                    out |= {"n_removed": size, "kept": _finish([], with_text)}
                elif bounds[i] < bounds[i + 1]:
                    out |= {"text": text, "starts": starts[mine] - edges[i], "windows": found[mine]}
                else:
                    out["kept"] = _finish(text.encode().split(), with_text)
                rows.append(out)
            yield pa.RecordBatch.from_pylist(rows, schema)


def _remove(batches: Iterable[pa.RecordBatch], words: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    """Cut the words under the windows that a document with a smaller id has too."""
    for batch in batches:
        removed, kept = [], []
        for text, starts, windows, earlier in zip(*batch.columns[2:]):
            own = text.as_py().encode().split()  # bytes are split at ASCII white space only
            hit = starts.values.to_numpy()[np.isin(windows.values.to_numpy(), np.array(earlier.as_py() or [], np.int64))]
            change = np.bincount(hit, minlength=len(own) + 1) - np.bincount(hit + words, minlength=len(own) + 1)
            keep = np.cumsum(change[:len(own)]) == 0
            removed.append(len(own) - int(keep.sum()))
            kept.append(_finish(compress(own, keep), with_text))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_words": batch.column(1),
                                          "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})


def remove_repeats(docs: DataFrame, words: int = 50, with_text: bool = True) -> DataFrame:
    """Remove every word inside a run of ``words`` words that also occurs in a document with a smaller id.

    One row per document: ``doc_id, n_words, n_removed`` and ``kept``, the words left joined by
    one space (their SHA-256 in hex if ``with_text`` is false).  Runs are judged on the texts as
    they came.  NULL and blank texts have no words.  Rows with a NULL id stay whole and take nothing
    from others; rows that repeat an id do not take from each other.  An empty table gives no
    rows; extra columns are ignored.  Runs are compared by 64-bit hashes.

    A run may occur in any share of the documents: only its smallest id is kept per run, combined
    before the shuffle.  Whole copies are told apart first and do not enter the search."""
    folder, texts = new_run_dir(docs.sparkSession, "passages"), docs.select("doc_id", "text")
    first = stored(texts.mapInArrow(lambda b: _first_level(b, words), "doc_id long, n_words long, whole long, halves array<long>"),
                   folder, "halves")
    named = first.filter(F.col("doc_id").isNotNull() & (F.col("n_words") >= words))
    original = stored(named.groupBy("whole").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
                      .filter("original < last").drop("last"), folder, "originals")
    copies = stored(named.select("doc_id", "whole").join(original, "whole").filter("doc_id > original")
                    .select("doc_id", "whole").distinct(), folder, "copies")
    entries = named.join(copies, ["doc_id", "whole"], "left_anti").select("doc_id", F.explode("halves").alias("half"))
    repeated = entries.groupBy("half").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("half")
    search = (entries.join(repeated, "half", "left_semi").withColumn("whole", F.lit(None).cast("long"))
              .unionByName(copies.withColumn("half", F.lit(None).cast("long")))
              .groupBy("doc_id").agg(F.collect_set("half").alias("halves"), F.collect_set("whole").alias("copies"))
              .withColumnRenamed("doc_id", "_id"))
    second = stored(texts.join(search, texts["doc_id"] == F.col("_id"), "left").select("doc_id", "text", "halves", "copies")
                    .mapInArrow(lambda b: _second_level(b, words, with_text), _SECOND), folder, "windows")
    runs = second.filter(F.col("windows").isNotNull()).select("doc_id", F.explode("windows").alias("run"))
    owner = stored(runs.groupBy("run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                   .filter("owner < last").drop("last"), folder, "owners")
    earlier = (runs.join(owner, "run").filter("doc_id > owner").groupBy("doc_id")
               .agg(F.collect_set("run").alias("earlier")).withColumnRenamed("doc_id", "_id"))
    open_rows = second.filter(F.col("windows").isNotNull())
    cut = open_rows.join(earlier, open_rows["doc_id"] == F.col("_id"), "left").select(
        "doc_id", "n_words", "text", "starts", "windows", "earlier").mapInArrow(
        lambda b: _remove(b, words, with_text), "doc_id long, n_words long, n_removed long, kept string")
    return second.filter(F.col("windows").isNull()).select("doc_id", "n_words", "n_removed", "kept").unionByName(cut)
