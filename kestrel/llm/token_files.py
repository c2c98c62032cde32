"""Token ids of a corpus in compact binary files with random access.

Ids are stored in blocks of a fixed size.  A block is transposed into byte
planes (all lowest bytes, all second bytes, ...), and each plane is compressed
with zstandard: planes of high bytes hold few values and shrink to almost
nothing.  A chunk index at the end of the file locates every plane, so any range
of ids is read by decompressing the blocks it touches.

File layout: planes of block 0, planes of block 1, ..., document ids (int64),
document lengths (int64) and NULL-id flags (each compressed), the chunk index
(JSON, compressed), its length as 8 bytes, and the eight bytes ``TOKPLANE``.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.encoding import default_tokenizer, encoder
from kestrel.llm.storage import open_folder, stored
from kestrel.session import new_run_dir

MAGIC = b"TOKPLANE"
BLOCK_IDS = 1 << 18


class TokenWriter:
    """Write one file; ``sink`` needs only ``write``."""

    def __init__(self, sink, block_ids: int = BLOCK_IDS):
        self.sink, self.block_ids, self.at = sink, block_ids, 0
        self.zstd = zstandard.ZstdCompressor(level=1)
        self.blocks: list[list[int]] = []
        self.waiting = np.empty(0, "<u4")
        self.doc_ids, self.lengths, self.nulls = [], [], []
        self.ids = 0

    def _put(self, raw: bytes) -> int:
        packed = self.zstd.compress(raw)
        self.sink.write(packed)
        self.at += len(packed)
        return len(packed)

    def _block(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4).T)
        self.blocks.append([self.at, *(self._put(plane.tobytes()) for plane in planes)])

    def append(self, doc_ids: pa.Array, ids: np.ndarray, edges: np.ndarray) -> None:
        """Add documents; document ``i`` has the ids ``ids[edges[i]:edges[i + 1]]``."""
        self.doc_ids.append(doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
        self.nulls.append(doc_ids.is_null().to_numpy(zero_copy_only=False))
        self.lengths.append(np.diff(edges).astype("<i8"))
        self.ids += len(ids)
        rows = np.concatenate((self.waiting, ids.astype("<u4", copy=False)))
        full = len(rows) // self.block_ids * self.block_ids
        for at in range(0, full, self.block_ids):
            self._block(rows[at:at + self.block_ids])
        self.waiting = rows[full:].copy()

    def close(self) -> None:
        if len(self.waiting):
            self._block(self.waiting)
        tables = [[self.at, self._put(np.concatenate(x or [np.empty(0, kind)]).astype(kind).tobytes())]
                  for x, kind in ((self.doc_ids, "<i8"), (self.lengths, "<i8"), (self.nulls, "?"))]
        index = {"block_ids": self.block_ids, "ids": self.ids, "blocks": self.blocks, "documents": tables}
        size = self._put(json.dumps(index).encode())
        self.sink.write(size.to_bytes(8, "little") + MAGIC)


class TokenReader:
    """Read one file; ``source`` needs ``seek`` and ``read``, ``size`` is its length in bytes."""

    def __init__(self, source, size: int):
        self.source, self.zstd = source, zstandard.ZstdDecompressor()
        source.seek(size - 16)
        trailer = source.read(16)
        if trailer[8:] != MAGIC:
            raise ValueError("not a token file, or a file cut short")
        length = int.from_bytes(trailer[:8], "little")
        self.index = json.loads(self._get(size - 16 - length, length))

    def _get(self, at: int, length: int) -> bytes:
        self.source.seek(at)
        return self.zstd.decompress(self.source.read(length))

    def documents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, lengths and NULL-id flags of the documents, in file order."""
        return tuple(np.frombuffer(self._get(*place), kind)
                     for place, kind in zip(self.index["documents"], ("<i8", "<i8", "?")))

    def block(self, number: int) -> np.ndarray:
        at, *sizes = self.index["blocks"][number]
        starts = at + np.cumsum([0, *sizes[:-1]])
        planes = [np.frombuffer(self._get(int(a), n), np.uint8) for a, n in zip(starts, sizes)]
        return np.stack(planes, axis=1).reshape(-1).view("<u4")

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop`` of this file."""
        n = self.index["block_ids"]
        first, last = start // n, max(start, stop - 1) // n
        ids = np.concatenate([self.block(i) for i in range(first, min(last + 1, len(self.index["blocks"])))]
                             or [np.empty(0, "<u4")])
        return ids[start - first * n:stop - first * n]


def _write(batches: Iterable[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write the rows of one task to a file of its own.  A task that is run again takes a
    new name; only files named in the returned rows belong to the corpus."""
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    name, writer, sink = f"tokens-{uuid.uuid4().hex}.bin", None, None
    for batch in batches:
        for row, ids, edges in encoder(tokenizer_file).encode(batch.column(1), end_id):
            if writer is None:
                sink = files.open_output_stream(f"{root}/{name}", compression=None)
                writer = TokenWriter(sink)
            writer.append(batch.column(0).slice(row, len(edges) - 1), ids, edges)
    if writer is not None:
        writer.close()
        sink.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          "file": [name], "ids": pa.array([writer.ids], pa.int64())})


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` in ascending ``doc_id`` order (NULL first) into files under ``folder``.

    Every document ends with ``end_id``; NULL and empty texts are that id alone.  Returns the
    list of files: ``file``, ``ids``, and ``start``, the number of ids in the files before it.
    Rows with equal ids stay next to each other; an empty table gives no file."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(lambda batches: _write(batches, folder, tokenizer_file, end_id),
                                      "part int, file string, ids long"), folder, "files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def _read(batches: Iterable[pa.RecordBatch], folder: str, with_ids: bool) -> Iterator[pa.RecordBatch]:
    files, root = open_folder(folder)
    for batch in batches:
        for name, file_start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            path = f"{root}/{name}"
            with files.open_input_file(path) as source:
                reader = TokenReader(source, source.size())
                doc_ids, lengths, nulls = reader.documents()
                ends = np.cumsum(lengths)
                first, carried = 0, np.empty(0, "<u4")
                for number in range(len(reader.index["blocks"])):
                    carried = np.concatenate((carried, reader.block(number)))
                    begin = ends[first] - lengths[first] if first < len(ends) else 0
                    stop = int(np.searchsorted(ends, begin + len(carried), "right"))
                    if stop == first:
                        continue
                    edges = np.concatenate(([0], ends[first:stop] - begin))
                    raw = memoryview(carried).cast("B")
                    columns = {
                        "doc_id": pa.array(doc_ids[first:stop], pa.int64(), mask=nulls[first:stop]),
                        "start": ends[first:stop] - lengths[first:stop] + file_start,
                        "n_tokens": lengths[first:stop],
                        "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in
                                               zip(edges[:-1].tolist(), edges[1:].tolist())], pa.int64())}
                    if with_ids:
                        columns["input_ids"] = pa.ListArray.from_arrays(
                            pa.array(edges, pa.int32()), pa.array(carried[:edges[-1]].astype(np.int32)))
                    yield pa.RecordBatch.from_pydict(columns)
                    carried, first = carried[edges[-1]:].copy(), stop


def read_token_files(files: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """Read documents back from the ``files`` that :func:`write_token_files` returned.

    One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    with the end id, ``ids_crc32`` of the ids as little-endian 32-bit numbers, and the ids as
    ``input_ids`` unless ``with_ids`` is false."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", input_ids array<int>" * with_ids
    return files.select("file", "start").repartition("file").mapInArrow(
        lambda batches: _read(batches, folder, with_ids), schema)


def token_file_round_trip(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to token files in a fresh shared folder and return what they hold."""
    folder = new_run_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder), folder, with_ids=False)
