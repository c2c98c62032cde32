"""Pack tokenised documents into sequences of a fixed length.

Harmonic packing: a document of length n belongs to class k when it fits k times
into a sequence but not k + 1 times, and a sequence of class k takes exactly k
such documents.  No sequence depends on another, so every task packs the
documents it reads by itself and nothing is shuffled.  The space that a class
leaves open is closed by cutting: the documents that fit their class worst are
held back and poured into the gaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kestrel.llm.encoding import default_tokenizer, encoder

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, input_ids array<int>")


def pack_lengths(lengths: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Cut documents of the given ``lengths`` into pieces and lay these in sequences.

    Returns ``document, start, length, sequence, offset`` per piece.  Every sequence
    is full, but for a few at the end whose lengths are powers of two."""
    lengths = np.asarray(lengths, np.int64)
    whole, rest = np.divmod(lengths, capacity)
    ids = np.repeat(np.arange(len(lengths)), whole)
    steps = np.arange(len(ids)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = [(ids, steps * capacity, np.full(len(ids), capacity), np.arange(len(ids)), np.zeros(len(ids), np.int64))]
    used = len(ids)

    short = np.flatnonzero(rest)
    size = rest[short]
    per_sequence = capacity // size
    # A document's share of a sequence is capacity / k.  Holding one back both removes the
    # gap it would leave and gives its tokens to others, its whole share together.
    share = capacity / per_sequence
    worst_first = np.argsort(size / share, kind="stable")
    gaps = float(np.sum(share - size))
    held = np.zeros(len(short), bool)
    held[worst_first[:np.searchsorted(np.cumsum(share[worst_first]), gaps) + 1]] = gaps > 0

    kept = np.flatnonzero(~held)
    kept = kept[np.argsort(per_sequence[kept], kind="stable")]
    classes, first, count = np.unique(per_sequence[kept], return_index=True, return_counts=True)
    position = np.arange(len(kept)) - np.repeat(first, count)
    complete = position < np.repeat(count // classes * classes, count)
    held[kept[~complete]] = True  # what would open an incomplete sequence fills gaps too
    kept, position = kept[complete], position[complete]
    filled = count // classes
    sequence = np.repeat(np.cumsum(filled) - filled, filled * classes) + position // per_sequence[kept]
    ends = np.cumsum(size[kept])
    opens = position % per_sequence[kept] == 0
    base = np.repeat((ends - size[kept])[opens], per_sequence[kept][opens])
    pieces.append((short[kept], lengths[short[kept]] - size[kept], size[kept], used + sequence, ends - size[kept] - base))
    fill = np.bincount(sequence, size[kept], minlength=int(filled.sum())).astype(np.int64)

    # pour the held documents through the gaps, then into new sequences, then into powers of two
    pour = np.flatnonzero(held)
    total = int(size[pour].sum())
    gap = capacity - fill
    left = max(0, total - int(gap.sum()))
    tail = [1 << bit for bit in range(capacity.bit_length(), -1, -1) if (left % capacity) >> bit & 1]
    room = np.concatenate((gap, np.full(left // capacity, capacity), np.array(tail, np.int64))).astype(np.int64)
    taken = np.concatenate((fill, np.zeros(len(room) - len(fill), np.int64)))
    room_ends, doc_ends = np.cumsum(room), np.cumsum(size[pour])
    cuts = np.union1d(np.concatenate(([0], room_ends[room_ends < total])), doc_ends).astype(np.int64)
    at, length = cuts[:-1], np.diff(cuts)
    doc, into = np.searchsorted(doc_ends, at, "right"), np.searchsorted(room_ends, at, "right")
    from_start = lengths[short[pour]] - doc_ends
    pieces.append((short[pour[doc]], from_start[doc] + at, length, used + into,
                   taken[into] + at - (room_ends - room)[into]))
    return dict(zip(("document", "start", "length", "sequence", "offset"), map(np.concatenate, zip(*pieces))))


def _pack(batches: Iterable[pa.RecordBatch], tokenizer_file: str, end_id: int, capacity: int,
          with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Encode and pack the rows of one task; sequence ids start at the task's number times 2 ** 40."""
    next_sequence = TaskContext.get().partitionId() << 40
    for batch in batches:
        doc_ids = batch.column(0)
        for row, ids, edges in encoder(tokenizer_file).encode(batch.column(1), end_id):
            lengths = np.diff(edges)
            p = pack_lengths(lengths, capacity)
            begin = edges[p["document"]] + p["start"]
            raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
            checks = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + p["length"]).tolist())]
            columns = {
                "doc_id": doc_ids.take(pa.array(row + p["document"])), "start": p["start"], "length": p["length"],
                "ids_crc32": pa.array(checks, pa.int64()), "doc_tokens": lengths[p["document"]],
                "sequence_id": p["sequence"] + next_sequence, "offset": p["offset"]}
            if with_ids:
                order = np.repeat(begin - (np.cumsum(p["length"]) - p["length"]), p["length"]) + np.arange(len(ids))
                columns["input_ids"] = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(p["length"]))), pa.int32()),
                    pa.array(ids[order].astype(np.int32)))
            next_sequence += int(p["sequence"].max()) + 1
            yield pa.RecordBatch.from_pydict(columns)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2, capacity: int = 4096,
                   with_ids: bool = True) -> DataFrame:
    """Pack the texts of ``docs`` into sequences of at most ``capacity`` tokens.

    Each document is its token ids followed by ``end_id``; NULL and empty texts are
    ``end_id`` alone.  One row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's ids, ``ids_crc32`` of the piece's ids as little-endian 32-bit numbers,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and the ids themselves as
    ``input_ids`` (unless ``with_ids`` is false).  Rows with equal ids are packed like any
    others; extra columns are ignored; an empty table gives no rows.

    ``capacity`` must be a power of two.  Documents are packed in groups of some
    megabytes of text, so a task's memory does not depend on the size of its partition."""
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    tokenizer_file = tokenizer_file or default_tokenizer()
    schema = PIECES if with_ids else PIECES.rpartition(",")[0]
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack(batches, tokenizer_file, end_id, capacity, with_ids), schema)
