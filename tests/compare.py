"""Row-for-row comparison of a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "src_transactions",
    "stg_transactions",
    "src_currencies",
    "stg_currencies",
    "landing_lines",
    "run_requests",
)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every payments table of ``sf_dir`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def canon_rows(rows) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    return canon_rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return canon_rows(con.execute(sql).fetchall())


def assert_same(df: DataFrame, con, sql: str, float_tol: float = 1e-6) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)


def same_columns(df: DataFrame, schema) -> bool:
    """Same column names and types, in order (nullability ignored)."""
    return [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
