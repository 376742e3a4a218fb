"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "observations",
    "extract_lines",
    "extract_manifest",
    "codelist_docs",
    "feed_sources",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(v) if not isinstance(v, (int, float)) else v) for v in row)


def _close(a, b, rel: float, share_cols: set[int], idx: int) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        tol = rel * max(abs(a), abs(b), 1.0)
        if idx in share_cols:
            tol = max(tol, 0.0100001)
        return abs(a - b) <= tol
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, share_cols: tuple[str, ...] = (),
                     ordered: bool = False) -> int:
    """Compare a Spark DataFrame with reference SQL run by DuckDB; returns the row count."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} != {cols}"
    got = [tuple(normalize(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(normalize(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: {len(got)} != {len(exp)}"
    if not ordered:
        # Sort by the non-float columns, then by all columns, for a stable pairing.
        float_idx = {i for i, v in enumerate(exp[0]) if isinstance(v, float)} if exp else set()

        def sort_key(row):
            return tuple(_key([v for i, v in enumerate(row) if i not in float_idx])) + tuple(_key(row))

        got.sort(key=sort_key)
        exp.sort(key=sort_key)
    share_idx = {cols.index(c) for c in share_cols}
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, share_idx, i) for i, (a, b) in enumerate(zip(g, e))), f"{g} != {e}"
    return len(got)
