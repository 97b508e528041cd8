"""Extracting business days from the source replica.

The replica may be a Parquet copy or a database reached over JDBC. Either way the day
filter reaches the source: a half-open timestamp range that Parquet pushes to row-group
statistics, or a set of disjoint time slices that JDBC turns into one ``WHERE`` per task,
so a day is read in parallel and no row is read twice or skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paymart.functions.dates import as_date, within_days
from paymart.schemas import SRC_CURRENCIES, SRC_TRANSACTIONS, TX_COLUMNS


def read_parquet_replica(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The replica table stored as Parquet, with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def extract_days(source: DataFrame, time_column: str, first, last, columns=None) -> DataFrame:
    """Rows of ``source`` whose ``time_column`` falls on ``[first, last]``; NULL times are
    never read. Repeated source rows stay repeated."""
    rows = source.where(within_days(time_column, first, last))
    return rows.select(*columns) if columns else rows


def extract_transactions_day(source: DataFrame, day, last=None) -> DataFrame:
    """One business day (or a range) of transaction events with the nine business columns."""
    return extract_days(source, "transaction_dt", day, last or day, TX_COLUMNS)


def extract_currencies_day(source: DataFrame, day, last=None) -> DataFrame:
    """One business day (or a range) of rate updates, all four columns."""
    return extract_days(source, "date_update", day, last or day)


def time_slices(first, last, slices_per_day: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """Disjoint half-open ``[start, end)`` intervals covering ``[first, last]`` exactly."""
    a = dt.datetime.combine(as_date(first), dt.time())
    b = dt.datetime.combine(as_date(last) + dt.timedelta(days=1), dt.time())
    step = dt.timedelta(days=1) / slices_per_day
    out, t = [], a
    while t < b:
        out.append((t, min(t + step, b)))
        t = t + step
    return out


def slice_predicates(time_column: str, first, last, slices_per_day: int = 24) -> list[str]:
    """One SQL predicate per slice; together they select each row of the range exactly once."""
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    return [
        f"{time_column} >= TIMESTAMP '{s.strftime(fmt)}' AND {time_column} < TIMESTAMP '{e.strftime(fmt)}'"
        for s, e in time_slices(first, last, slices_per_day)
    ]


def extract_sliced(source: DataFrame, time_column: str, first, last, slices_per_day: int, columns=None) -> DataFrame:
    """``[first, last]`` of ``source`` as the union of disjoint half-open time slices, each a
    separate scan with its own pushed range; every row of the range is read exactly once."""
    from functools import reduce

    from pyspark.sql import functions as F

    parts = [
        source.where(
            (F.col(time_column) >= F.lit(s.isoformat(sep=" ")).cast("timestamp_ntz"))
            & (F.col(time_column) < F.lit(e.isoformat(sep=" ")).cast("timestamp_ntz"))
        )
        for s, e in time_slices(first, last, slices_per_day)
    ]
    rows = reduce(DataFrame.unionAll, parts)
    return rows.select(*columns) if columns else rows


def read_jdbc_days(
    spark: SparkSession,
    url: str,
    table: str,
    time_column: str,
    first,
    last,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
    slices_per_day: int = 24,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``[first, last]`` of a database table in parallel: one task per time slice, each
    fetching ``fetch_size`` rows per round trip, cast to the declared ``schema``."""
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
    df = spark.read.jdbc(url, table, predicates=slice_predicates(time_column, first, last, slices_per_day), properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_transactions(spark: SparkSession, url: str, first, last, table: str = "public.transactions", **kw) -> DataFrame:
    return read_jdbc_days(spark, url, table, "transaction_dt", first, last, SRC_TRANSACTIONS, **kw)


def read_jdbc_currencies(spark: SparkSession, url: str, first, last, table: str = "public.currencies", **kw) -> DataFrame:
    return read_jdbc_days(spark, url, table, "date_update", first, last, SRC_CURRENCIES, **kw)
