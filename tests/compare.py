"""Compare a Spark DataFrame with the result of a DuckDB query, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("post_lines", "status_feed", "review_files", "saved_models", "stop_words", "lemma_dictionary")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", round(v, 3) if math.isfinite(v) else str(v)))
        else:
            out.append(("v", repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-8, abs_tol=1e-8)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, data_dir: str) -> None:
    """Assert the DataFrame and the SQL result hold the same rows (floats to 1e-8)."""
    cols = df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    ocols, orows = duck_rows(sql, data_dir)
    index = [ocols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in index) for r in orows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
