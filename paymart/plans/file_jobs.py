"""Jobs around files: extracting days from the replica, writing and reading CSV chunks, and
staging from landed CSV records instead of the replica."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators import constraints
from paymart.plans.staging import FILES, conform_parsed, stage_batch
from paymart.plans.warehouse import seeded_warehouse
from paymart.schemas import CURRENCIES, RATE_COLUMNS, SRC_CURRENCIES, STG_TRANSACTIONS, TRANSACTIONS, TX_COLUMNS
from paymart.operators.storage import empty_frame
from paymart.session import new_work_dir
from paymart.sources import csv_files, extract, landing
from paymart.sources.tables import read_table

log = logging.getLogger(__name__)

EXPORT_TX_DAY = "2025-10-08"
EXPORT_RATE_DAY = "2025-09-15"


def extract_transactions_day(spark: SparkSession, base_dir: str, day=EXPORT_TX_DAY) -> DataFrame:
    """One business day of source transaction events, nine business columns, as stored."""
    return extract.extract_transactions_day(read_table(spark, base_dir, "src_transactions"), day)


def extract_currencies_day(spark: SparkSession, base_dir: str, day=EXPORT_RATE_DAY) -> DataFrame:
    """One business day of source rate updates, all four columns, as stored."""
    return extract.extract_currencies_day(read_table(spark, base_dir, "src_currencies"), day)


def csv_export_transactions(spark: SparkSession, base_dir: str, day=EXPORT_TX_DAY) -> DataFrame:
    """One day of source transactions written as CSV chunk files, then read back."""
    rows = extract_transactions_day(spark, base_dir, day)
    path = new_work_dir(spark, f"csv-transactions-{day}")
    if not csv_files.write_chunks(rows, path):
        return empty_frame(spark, STG_TRANSACTIONS)
    return csv_files.read_chunks(spark, path, STG_TRANSACTIONS)


def csv_export_currencies(spark: SparkSession, base_dir: str, day=EXPORT_RATE_DAY) -> DataFrame:
    """One day of source rates written as CSV chunk files, then read back."""
    rows = extract_currencies_day(spark, base_dir, day)
    path = new_work_dir(spark, f"csv-currencies-{day}")
    if not csv_files.write_chunks(rows, path):
        return empty_frame(spark, SRC_CURRENCIES)
    return csv_files.read_chunks(spark, path, SRC_CURRENCIES)


def csv_load_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed transaction records parsed into typed rows, malformed records left out."""
    return landing.parsed_rows(read_table(spark, base_dir, "landing_lines"), "transactions")


def csv_load_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rate records parsed into typed rows, malformed records left out."""
    return landing.parsed_rows(read_table(spark, base_dir, "landing_lines"), "currencies")


def csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed data record that does not parse, with table, day, file and raw text."""
    return landing.rejected_records(read_table(spark, base_dir, "landing_lines"))


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table and business day of landed files: records read, parsed, rejected, repeated."""
    return landing.load_report(read_table(spark, base_dir, "landing_lines"))


def landed_batch(lines: DataFrame, table: str) -> DataFrame:
    """Landed records of ``table``, parsed and conformed for staging."""
    return conform_parsed(landing.parse_records(lines, table).withColumnRenamed("line_text", "raw_record"), table)


def stage_transactions_from_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged transactions after staging every landed transaction file."""
    wh = seeded_warehouse(spark, base_dir, "stage-transactions-files", ("transactions",))
    lines = read_table(spark, base_dir, "landing_lines")
    batch = landed_batch(lines, "transactions")
    try:
        stage_batch(wh, wh.transactions, TRANSACTIONS, batch, F.col("business_day"), FILES)
    except constraints.ConstraintViolation:
        log.warning("staging from files stopped; the staged table is unchanged")
    return wh.transactions.rows().select(*TX_COLUMNS)


def stage_currencies_from_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged rates after staging every landed rate file."""
    wh = seeded_warehouse(spark, base_dir, "stage-currencies-files", ("currencies",))
    lines = read_table(spark, base_dir, "landing_lines")
    batch = landed_batch(lines, "currencies")
    try:
        stage_batch(wh, wh.currencies, CURRENCIES, batch, F.col("business_day"), FILES)
    except constraints.ConstraintViolation:
        log.warning("staging from files stopped; the staged table is unchanged")
    return wh.currencies.rows().select(*RATE_COLUMNS)


def extract_partitioned(spark: SparkSession, base_dir: str, day=EXPORT_TX_DAY, slices: int = 24) -> DataFrame:
    """One business day of source transactions read as ``slices`` disjoint time slices, each
    its own scan with a pushed range (the same plan shape as a sliced JDBC read)."""
    src = read_table(spark, base_dir, "src_transactions")
    return extract.extract_sliced(src, "transaction_dt", day, day, slices, TX_COLUMNS)
