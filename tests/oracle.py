"""Compare a Spark result with the rows a DuckDB query over the same files expects."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["staging_oltp", "ol_replies", "gb_replies", "gb_cache", "profit_ranges"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in duck(data_dir).execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark rows equal the expected rows (as multisets unless
    ``ordered``); returns the row count."""
    got = rows_of_spark(df)
    want = rows_of_sql(data_dir, sql)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row {g} != expected {w}"
    return len(got)
