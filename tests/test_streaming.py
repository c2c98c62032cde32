"""The event ingest gives the same table whether it runs once, stops and
resumes as files arrive, or replays a batch whose commit was lost."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from kestrel.streaming.events_ingest import read_ingested, read_quarantine, start_event_ingest
from tests.conftest import data_dir
from tests.duck import diff_rows, run_sql

DISTINCT_EVENTS = """
SELECT DISTINCT user_id, event_dt, event_name, details, CAST(event_dt AS DATE) AS event_day
FROM ab_events
WHERE user_id IS NOT NULL AND event_dt IS NOT NULL AND event_name IN
      ('registration', 'login', 'product_page', 'product_cart', 'purchase')
"""


def _split_input(folder):
    """Three event files cut from the odd-rows table; the third repeats rows
    of the first and adds a row with an unknown event name (made up for the
    test)."""
    table = pq.read_table(os.path.join(data_dir(), "odd", "ab_events.parquet"))
    n = table.num_rows
    parts = [table.slice(0, n // 2), table.slice(n // 2)]
    odd = pa.table({"user_id": ["made-up-user"], "event_dt": table.column("event_dt").slice(0, 1),
                    "event_name": ["checkout_typo"], "details": pa.array([None], pa.float64())})
    parts.append(pa.concat_tables([table.slice(0, 50), odd.cast(table.schema)]))
    all_rows = pa.concat_tables(parts)
    return parts, all_rows


def _write(folder, i, part):
    pq.write_table(part, os.path.join(folder, f"ab_events-{i}.parquet"))


def _expected(tmp_path, all_rows):
    ref_dir = tmp_path / "ref"
    ref_dir.mkdir()
    pq.write_table(all_rows, ref_dir / "ab_events.parquet")
    return run_sql(str(ref_dir), DISTINCT_EVENTS)


def _run(spark, source, table, checkpoint):
    start_event_ingest(spark, f"{source}/ab_events*.parquet", table, checkpoint,
                       files_per_trigger=1).awaitTermination()


def test_resume_and_replay_match_one_run(spark, tmp_path):
    parts, all_rows = _split_input(tmp_path)
    cols, want = _expected(tmp_path, all_rows)

    once_src = tmp_path / "once_src"
    once_src.mkdir()
    for i, part in enumerate(parts):
        _write(once_src, i, part)
    _run(spark, str(once_src), str(tmp_path / "once"), str(tmp_path / "once_ckpt"))
    once = read_ingested(spark, str(tmp_path / "once"))
    assert once.columns == cols
    assert diff_rows([tuple(r) for r in once.collect()], want) is None

    src = tmp_path / "src"
    src.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _write(src, 0, parts[0])
    _run(spark, str(src), table, ckpt)
    _write(src, 1, parts[1])
    _write(src, 2, parts[2])
    _run(spark, str(src), table, ckpt)
    resumed = [tuple(r) for r in read_ingested(spark, table).collect()]
    assert diff_rows(resumed, want) is None

    commits = sorted((tmp_path / "ckpt" / "commits").iterdir(), key=lambda p: int(p.name)
                     if p.name.isdigit() else -1)
    last = [p for p in commits if p.name.isdigit()][-1]
    last.unlink()
    checksum = last.parent / f".{last.name}.crc"
    if checksum.exists():
        checksum.unlink()
    _run(spark, str(src), table, ckpt)
    replayed = [tuple(r) for r in read_ingested(spark, table).collect()]
    assert diff_rows(replayed, want) is None

    reasons = {r.problem for r in read_quarantine(spark, table).collect()}
    assert "unknown event_name" in reasons
