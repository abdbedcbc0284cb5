"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDED_TABLES = [
    "market_snapshots", "candles", "sentiment_readings", "feed_responses",
    "run_logs", "request_logs", "watchlist",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: tuple) -> str:
    """Sort key with floats coarsened, so nearly equal floats line up."""
    return repr(tuple(float(f"{x:.5g}") if isinstance(x, float) else x for x in row))


def rows(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets; floats equal within a relative 1e-9."""
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def spark_rows(df) -> list[tuple]:
    return rows(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows(con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"{len(a)} vs {len(b)} rows\nspark only: {only_a}\nsql only: {only_b}"
