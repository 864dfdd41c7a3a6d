"""Compare a Spark DataFrame with the rows a DuckDB query returns, as multisets."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=None):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v if digits is None else round(v, digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows, digits=None) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(df, con, sql: str, ordered: bool = False, digits: int | None = None) -> int:
    """Assert the DataFrame and the SQL give the same columns and the same rows.

    ``digits`` rounds doubles first, for values that depend on the order of a sum.
    """
    got = df.collect()
    cur = con.execute(sql)
    names = [d[0].lower() for d in cur.description]
    want = cur.fetchall()
    assert [c.lower() for c in df.columns] == names, (df.columns, names)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [
            tuple(_norm(v) for v in r) for r in want
        ]
    g, w = _rows(got, digits), _rows(want, digits)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
        )
    return len(got)
