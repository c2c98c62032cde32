"""Web archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so one record
can be read from its position alone.  Captures are sorted by URL key (host
reversed, ``com,example,www)/path``) and written in compressed blocks of some
thousand lines.  A sparse directory keeps the first key of each block.  A look-up
searches the directory by bisection, reads one block, and then the records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import open_folder, stored
from kestrel.session import new_run_dir

BLOCK_LINES = 3000
CAPTURES = "key string, page_id long, file string, offset long, length long"
BLOCKS = "first_key string, last_key string, file string, offset long, length long, lines int"
RECORDS = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
           "refers_to long, payload binary")
#: Page ids and capture times are kept as record ids and a fixed date: pages carry no crawl time.
_DATE = "1970-01-01T00:00:00Z"


def url_key(url: str | None) -> str:
    """``https://www.example.com/a?b`` as ``com,example,www)/a?b``; what has no host stays as it is."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname
    except ValueError:
        host = None
    if not host:
        return url or ""
    port = f":{parts.netloc.rpartition(':')[2]}" if parts.netloc.rpartition(":")[2].isdigit() else ""
    return (",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/")
            + (f"?{parts.query}" if parts.query else ""))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit of record ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {_DATE}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {json.dumps(url)[1:-1]}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def parse_record(member: bytes) -> dict:
    """The fields of :data:`RECORDS` from one gzip member.  A response's digest is computed from
    its payload; a revisit has no payload and repeats the digest and length it was written with."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(n) if (n := fields.get(name, "")[len("<urn:page:"):-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    url = fields.get("WARC-Target-URI")
    return {"page_id": page("WARC-Record-ID"), "url": None if url is None else json.loads(f'"{url}"'),
            "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else payload_digest(payload),
            "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
            "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload}


def _write_archive(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write one task's pages to an archive of its own; a task that is run again takes a new name."""
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    name, sink, at = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
    for batch in batches:
        sink = sink or files.open_output_stream(f"{root}/{name}", compression=None)
        rows = []
        for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
            member = record(page_id, url, html.encode(), refers_to)
            sink.write(member)
            rows.append({"key": url_key(url), "page_id": page_id, "file": name, "offset": at, "length": len(member)})
            at += len(member)
        yield from _rows(rows, CAPTURES)
    if sink:
        sink.close()


_TYPES = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _rows(rows: list[dict], fields: str) -> Iterator[pa.RecordBatch]:
    if rows:
        schema = pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, fields.split(","))])
        yield pa.RecordBatch.from_pylist(rows, schema)


def _write_blocks(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write sorted captures as compressed blocks of JSON lines; return a directory row per block."""
    files, root = open_folder(folder)
    name, sink, at, lines = f"captures-{uuid.uuid4().hex}.idx", None, 0, []

    def block() -> dict:
        nonlocal at, lines
        packed = zlib.compress("\n".join(map(json.dumps, lines)).encode())
        sink.write(packed)
        out = {"first_key": lines[0][0], "last_key": lines[-1][0], "file": name, "offset": at,
               "length": len(packed), "lines": len(lines)}
        at, lines = at + len(packed), []
        return out

    for batch in batches:
        sink = sink or files.open_output_stream(f"{root}/{name}", compression=None)
        for line in zip(*(column.to_pylist() for column in batch.columns)):
            lines.append(line)
            if len(lines) == BLOCK_LINES:
                yield from _rows([block()], BLOCKS)
    if lines:
        yield from _rows([block()], BLOCKS)
    if sink:
        sink.close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to archives under ``folder`` and index them.

    Of pages with equal html (NULL: empty), the one with the largest ``page_id`` is written
    whole, the others refer to it.  Rows that repeat both id and html are written alike; a NULL
    id is smaller than any.  Returns the block directory, one row per :data:`BLOCK_LINES`
    captures, in the order of keys.  An empty table gives none."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("_sha"))
    ids = stored(keyed.select("page_id", "_sha"), folder, "digests")
    keepers = stored(ids.groupBy("_sha").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("times"))
                     .filter("times > 1").drop("times"), folder, "repeated")
    revisits = (ids.join(keepers, "_sha").filter(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()
                .select(F.col("page_id").alias("_id"), F.col("_sha").alias("_same"), "refers_to"))
    linked = keyed.join(revisits, keyed["page_id"].eqNullSafe(F.col("_id")) & (keyed["_sha"] == F.col("_same")), "left")
    captures = stored(linked.select("page_id", "url", "html", "refers_to").mapInArrow(
        lambda batches: _write_archive(batches, folder), CAPTURES), folder, "written")
    order = ["key", "page_id", "file", "offset"]
    return stored(captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: _write_blocks(batches, folder), BLOCKS), folder, "directory")


def _read_ranges(files, root: str, ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    name, source = None, None
    for file, offset, length in ranges:
        if file != name:
            name, source = file, files.open_input_file(f"{root}/{file}")
        source.seek(offset)
        yield source.read(length)


def _captures_of(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = open_folder(folder)
    names = [field.split()[0] for field in CAPTURES.split(",")]
    for batch in batches:
        for packed in _read_ranges(files, root, zip(*(column.to_pylist() for column in batch.columns))):
            yield from _rows([dict(zip(names, json.loads(line))) for line in zlib.decompress(packed).split(b"\n")], CAPTURES)


def _records_of(batches: Iterable[pa.RecordBatch], folder: str, with_payload: bool) -> Iterator[pa.RecordBatch]:
    files, root = open_folder(folder)
    for batch in batches:
        ranges = list(zip(*(column.to_pylist() for column in batch.columns)))
        for at in range(0, len(ranges), 200):
            rows = [parse_record(member) for member in _read_ranges(files, root, ranges[at:at + 200])]
            yield from _rows(rows if with_payload else [row | {"payload": None} for row in rows], RECORDS)


def read_archives(directory: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record that the index names, with the fields of :data:`RECORDS`.

    Blocks are read by range, then each archive's records in the order of their positions."""
    captures = directory.select("file", "offset", "length").repartition("file", "offset").mapInArrow(
        lambda batches: _captures_of(batches, folder), CAPTURES)
    return (captures.select("file", "offset", "length").repartition("file").sortWithinPartitions("file", "offset")
            .mapInArrow(lambda batches: _records_of(batches, folder, with_payload), RECORDS))


def _look_up(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Bisect the sparse directory for each URL, read the blocks that may hold it, then its records."""
    files, root = open_folder(folder)
    blocks = pq.read_table(f"{root}/directory", filesystem=files).sort_by(
        [("first_key", "ascending"), ("last_key", "ascending")]).to_pydict()
    for batch in batches:
        for url in batch.column(0).to_pylist():
            key = url_key(url)
            places = range(bisect_left(blocks["last_key"], key), bisect_right(blocks["first_key"], key))
            found = []
            for packed in _read_ranges(files, root, ((blocks["file"][i], blocks["offset"][i], blocks["length"][i])
                                                     for i in places)):
                lines = [json.loads(line) for line in zlib.decompress(packed).split(b"\n")]
                keys = [line[0] for line in lines]
                found += [tuple(line[2:]) for line in lines[bisect_left(keys, key):bisect_right(keys, key)]]
            yield from _rows([row for member in _read_ranges(files, root, sorted(found))
                              if (row := parse_record(member))["url"] == url], RECORDS)


def look_up(urls: DataFrame, folder: str) -> DataFrame:
    """The records captured for the distinct, non-NULL values of column ``url``."""
    return urls.select("url").dropna().distinct().mapInArrow(lambda batches: _look_up(batches, folder), RECORDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in a fresh shared folder and return what the archives hold."""
    folder = new_run_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder, with_payload=False).drop("payload")
