"""The daily jobs run end to end over the tables stored under ``base_dir``.

Each function builds a new warehouse in a fresh folder under the shared checkpoint folder,
loads the staged tables found under ``base_dir`` into it (only the days a run can touch,
when the function reports the mart), runs one job against the source tables found there,
and returns the resulting stored table read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.dates import as_date, business_day, date_range
from paymart.operators import constraints
from paymart.plans import refresh, staging
from paymart.plans.warehouse import Warehouse, seeded_warehouse
from paymart.schemas import MART_COLUMNS, RATE_COLUMNS, TX_COLUMNS
from paymart.session import new_work_dir
from paymart.sources.tables import read_table

log = logging.getLogger(__name__)

# Default business days of the staging jobs: the days after the staged history.
STAGE_FIRST, STAGE_LAST = "2025-10-06", "2025-10-12"
BACKFILL_FIRST, BACKFILL_LAST = "2025-09-29", "2025-10-12"
REFRESH_DAY = "2025-09-20"
LOGICAL_DATE = "2025-10-09"


def _sources(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "src_transactions"), read_table(spark, base_dir, "src_currencies")


def _run_days(first, last) -> list:
    """Days a staging run of ``[first, last]`` can touch: rounding to the second moves an
    event at most into the next day."""
    return date_range(first, as_date(last) + dt.timedelta(days=1))


def _with_other_days(given: DataFrame, stored, days: list, time_column: str, columns) -> DataFrame:
    """The whole staged table: given rows of every day not held in ``stored``, plus the
    stored rows of ``days`` (which the run may have rewritten)."""
    keep = given.where(~F.coalesce(F.col(time_column).cast("date").isin(days), F.lit(False)))
    return keep.select(*columns).unionByName(stored.read_days(days).select(*columns))


def stage_transactions(spark: SparkSession, base_dir: str, first=STAGE_FIRST, last=STAGE_LAST) -> DataFrame:
    """The staged transactions after staging ``[first, last]`` from the source replica; when
    the checks stop the run, the table as it was. The new store holds only the days the run
    can touch; the other days are the given staged rows."""
    days = _run_days(first, last)
    wh = seeded_warehouse(spark, base_dir, "stage-transactions", ("transactions",), days=days)
    src, _ = _sources(spark, base_dir)
    try:
        staging.stage_transactions(wh, src, first, last)
    except constraints.ConstraintViolation:
        log.warning("staging stopped; the staged table is unchanged")
    given = read_table(spark, base_dir, "stg_transactions")
    return _with_other_days(given, wh.transactions, days, "transaction_dt", TX_COLUMNS)


def stage_currencies(spark: SparkSession, base_dir: str, first=STAGE_FIRST, last=STAGE_LAST) -> DataFrame:
    """The staged rates after staging ``[first, last]`` from the source; unchanged when the
    checks stop the run. The new store holds only the days the run can touch."""
    days = _run_days(first, last)
    wh = seeded_warehouse(spark, base_dir, "stage-currencies", ("currencies",), days=days)
    _, src = _sources(spark, base_dir)
    try:
        staging.stage_currencies(wh, src, first, last)
    except constraints.ConstraintViolation:
        log.warning("staging stopped; the staged table is unchanged")
    given = read_table(spark, base_dir, "stg_currencies")
    return _with_other_days(given, wh.currencies, days, "date_update", RATE_COLUMNS)


def refresh_global_metrics(spark: SparkSession, base_dir: str, day=REFRESH_DAY) -> DataFrame:
    """The stored mart rows of ``day`` after restating that day from the staged tables
    under ``base_dir`` into a new mart."""
    wh = Warehouse(spark, new_work_dir(spark, "refresh"))
    tx, rates = read_table(spark, base_dir, "stg_transactions"), read_table(spark, base_dir, "stg_currencies")
    try:
        refresh.refresh_days(wh, [as_date(day)], strict=True, transactions=tx, rates=rates)
    except constraints.ConstraintViolation:
        log.warning("refresh of %s stopped; the mart is unchanged", day)
    return refresh.mart_rows(wh, day, day)


def backfill(spark: SparkSession, base_dir: str, first=BACKFILL_FIRST, last=BACKFILL_LAST) -> DataFrame:
    """The stored mart rows of ``[first, last]`` after staging and restating the range. The
    new warehouse holds only the staged days the run can touch (and every chargeback)."""
    wh = seeded_warehouse(spark, base_dir, "backfill", days=_run_days(first, last))
    src_tx, src_cur = _sources(spark, base_dir)
    refresh.backfill(wh, src_tx, src_cur, first, last)
    return refresh.mart_rows(wh, first, last)


def daily_run(spark: SparkSession, base_dir: str, logical_date=LOGICAL_DATE) -> DataFrame:
    """The stored mart rows of the business day after the scheduled run of ``logical_date``.
    The new warehouse holds only the staged days the run can touch (and every chargeback)."""
    day = business_day(logical_date)
    wh = seeded_warehouse(spark, base_dir, "daily-run", days=_run_days(day, day))
    src_tx, src_cur = _sources(spark, base_dir)
    try:
        refresh.daily_run(wh, src_tx, src_cur, logical_date)
    except constraints.ConstraintViolation:
        log.warning("daily run of %s stopped; the mart is unchanged", logical_date)
    return refresh.mart_rows(wh, day, day)


def warehouse_backfill(spark: SparkSession, base_dir: str, wh: Warehouse, first=BACKFILL_FIRST, last=BACKFILL_LAST, on_step=None):
    """Run the backfill job against an existing warehouse (used to resume a stopped run)."""
    src_tx, src_cur = _sources(spark, base_dir)
    return refresh.backfill(wh, src_tx, src_cur, first, last, on_step=on_step)


def partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged transactions stored partitioned by day (spread by operation, time-sorted
    within each file), read back with the ``day`` partition column."""
    wh = Warehouse(spark, new_work_dir(spark, "partitioned-write"))
    wh.transactions.write_all(wh.transactions.with_day(read_table(spark, base_dir, "stg_transactions")))
    return wh.transactions.read()


def delete_day(spark: SparkSession, base_dir: str, day=REFRESH_DAY) -> DataFrame:
    """The staged transactions stored by day with ``day`` then removed, read back."""
    wh = Warehouse(spark, new_work_dir(spark, "delete-day"))
    wh.transactions.write_all(wh.transactions.with_day(read_table(spark, base_dir, "stg_transactions")))
    wh.transactions.delete_day(day)
    return wh.transactions.rows().select(*TX_COLUMNS)


def insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new, empty mart table with two appended computations (2025-09-01..14, then
    2025-09-15..2025-10-05), read back with its declared types."""
    from paymart.operators import mart as mart_ops

    wh = Warehouse(spark, new_work_dir(spark, "insert-select"))
    wh.mart.create()
    tx, rates = read_table(spark, base_dir, "stg_transactions"), read_table(spark, base_dir, "stg_currencies")
    for first, last in (("2025-09-01", "2025-09-14"), ("2025-09-15", "2025-10-05")):
        wh.mart.append(wh.mart.with_day(mart_ops.global_metrics(tx, rates, first, last)))
    return wh.mart.rows().select(*MART_COLUMNS)
