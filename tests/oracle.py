"""Compare a job's DataFrame with reference SQL run by DuckDB over the same input tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got_rows, want_rows) -> None:
    """Same multiset of rows; floats equal to a relative 1e-9."""
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want_rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"got {g} expected {w}"


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    """Same column names and the same multiset of rows as the reference SQL."""
    cols, expected = duck_query(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    assert_same_rows([tuple(r) for r in df.collect()], expected)
