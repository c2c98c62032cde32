"""Run SQL on DuckDB over a folder of Parquet tables and compare row sets."""

from __future__ import annotations

import math
import os

import duckdb


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, f"{round(v, 6):.6f}" if isinstance(v, float) else str(v)) for v in row)


def diff_rows(got, want, rel: float = 1e-6) -> str | None:
    """None when both row lists hold the same rows in any order (floats within
    ``rel``), otherwise a description of the first difference."""
    got = sorted([tuple(_norm(v) for v in r) for r in got], key=_sort_key)
    want = sorted([tuple(_norm(v) for v in r) for r in want], key=_sort_key)
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if x is None and y is None:
                continue
            if (x is None) != (y is None):
                return f"NULL differs: {a} vs {b}"
            if isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"value differs: {a} vs {b}"
            elif str(x) != str(y):
                return f"value differs: {a} vs {b}"
    return None
