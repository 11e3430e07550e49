"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = (
    "hr_extract", "position_events", "title_requests", "name_searches",
    "policy_events", "object_columns", "access_requests",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``odd``, ...) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, expected = sql_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    if ordered:
        assert got == expected
    else:
        if Counter(got) != Counter(expected):
            missing = list((Counter(expected) - Counter(got)).elements())[:5]
            extra = list((Counter(got) - Counter(expected)).elements())[:5]
            raise AssertionError(
                f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
            )
