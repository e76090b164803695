"""Run reference SQL in DuckDB over a table folder and compare with a Spark DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["titles", "viewers", "watch_events", "ratings", "list_changes", "log_lines", "commit_files"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    rel = con.sql(sql)
    cols = rel.columns
    rows = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    return cols, rows


def assert_same(df, root: str, sql: str, float_tol: float = 1e-9) -> int:
    """Assert that ``df`` and the SQL result have the same columns and the same multiset of rows."""
    cols, expected = rows_of_sql(root, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = rows_of_spark(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        if a != e:
            assert len(a) == len(e)
            for x, y in zip(a, e):
                if isinstance(x, float) and isinstance(y, float):
                    assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, e)
                else:
                    assert x == y, (a, e)
    return len(actual)
