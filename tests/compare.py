"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

FLOAT_PLACES = 6


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, float)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, FLOAT_PLACES)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _sort_part(v):
    if v is None:
        return (1, "", 0)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (0, "number", float(v))
    return (0, type(v).__name__, v)


def _key(row):
    return tuple(_sort_part(v) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert the Spark result and the SQL result hold the same rows; return the count."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"column counts differ: {g} vs {w}"
        assert all(_close(a, b) for a, b in zip(g, w)), f"rows differ:\n spark {g}\n sql   {w}"
    return len(got)
