"""Helpers that compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("movies", "ratings", "movie_lines", "rating_lines")


def duckdb_connection(base: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with the Parquet tables of ``base`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(normalize(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return normalized_rows(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> list[tuple]:
    return normalized_rows(con.execute(sql).fetchall())


def first_difference(a: list[tuple], b: list[tuple]) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return f"rows {len(a)} vs {len(b)}; only in spark: {only_a}; only in sql: {only_b}"
