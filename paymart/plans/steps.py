"""Single steps of the staging and mart jobs, each run on its own over the whole stored
tables, for auditing one rule at a time (which rows a filter keeps, what one measure of the
mart is, how rows are placed). The jobs compose the same operators."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.dates import (
    business_day_col,
    day_of,
    day_of_year as doy,
    format_day as fmt_day,
    parse_day as parse,
    partition_day as part_day,
    within_days,
)
from paymart.functions.money import default_rate, ratio_half_up, to_cents
from paymart.operators import mart
from paymart.operators.joins import join_spread
from paymart.plans.warehouse import Warehouse
from paymart.schemas import COUNTED_TYPES, DONE, TX_COLUMNS
from paymart.session import new_work_dir
from paymart.sources.tables import read_table

FILTER_DAY = "2025-09-20"
HASH_BUCKETS = 16


def _tx(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stg_transactions")


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged transactions read with their declared schema."""
    return _tx(spark, base_dir)


def table_create(spark: SparkSession, base_dir: str) -> DataFrame:
    """A staged transaction table created empty with its declared types, then filled from
    the given staged rows, read back."""
    wh = Warehouse(spark, new_work_dir(spark, "table-create"))
    wh.transactions.create()
    wh.transactions.append(wh.transactions.with_day(_tx(spark, base_dir)))
    return wh.transactions.rows()


def filter_day(spark: SparkSession, base_dir: str, day: str = FILTER_DAY) -> DataFrame:
    """Staged rows of one calendar day, as a range on the timestamp the scan can use."""
    return _tx(spark, base_dir).where(within_days("transaction_dt", day, day))


def filter_test_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows whose sending and receiving accounts are both real (above zero)."""
    return _tx(spark, base_dir).where((F.col("account_number_from") > 0) & (F.col("account_number_to") > 0))


def filter_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows of completed events (status exactly 'done')."""
    return _tx(spark, base_dir).where(F.col("status") == DONE)


def filter_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows of the transaction types the mart counts."""
    return _tx(spark, base_dir).where(F.col("transaction_type").isin(list(COUNTED_TYPES)))


def filter_usd_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rates quoted against the dollar, with their day."""
    return mart.dollar_rates(read_table(spark, base_dir, "stg_currencies"))


def project_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart's input rows under the mart's names: day, operation, currency_from, amount,
    usd_currency_div (1 without a rate) and account_make_transaction."""
    tx, rates = _tx(spark, base_dir), read_table(spark, base_dir, "stg_currencies")
    usd = mart.dollar_rates(rates).select("business_day", "currency_code", F.col("currency_with_div").alias("rate"))
    rows = join_spread(mart.counted_rows(tx), usd, ["business_day", "currency_code"], ["operation_id"])
    return rows.select(
        F.col("business_day").alias("transaction_day"),
        "operation_id",
        F.col("currency_code").alias("currency_from"),
        "amount",
        default_rate("rate").alias("usd_currency_div"),
        F.col("account_number_from").alias("account_make_transaction"),
    )


def _groups(spark: SparkSession, base_dir: str) -> DataFrame:
    tx, rates = _tx(spark, base_dir), read_table(spark, base_dir, "stg_currencies")
    counted = mart.counted_rows(tx).select("business_day", "operation_id", "account_number_from", "currency_code", "amount")
    return mart.with_usd(counted, rates)


def group_day_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart's groups: one per day and currency with counted rows, with its row count."""
    return _groups(spark, base_dir).groupBy("business_day", "currency_code").agg(F.count(F.lit(1)).alias("rows"))


def amount_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mart group: the exact signed dollar sum, rounded half up to cents once."""
    return _groups(spark, base_dir).groupBy("business_day", "currency_code").agg(to_cents(F.sum("usd_amount")).alias("amount_total"))


def cnt_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mart group: distinct operations (not rows)."""
    return _groups(spark, base_dir).groupBy("business_day", "currency_code").agg(
        F.count_distinct("operation_id").alias("cnt_transactions")
    )


def cnt_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mart group: distinct sending accounts."""
    return _groups(spark, base_dir).groupBy("business_day", "currency_code").agg(
        F.count_distinct("account_number_from").alias("cnt_accounts_make_transactions")
    )


def avg_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mart group: operations per sending account, half up to two decimals."""
    g = _groups(spark, base_dir).groupBy("business_day", "currency_code").agg(
        F.count_distinct("operation_id").alias("n"), F.count_distinct("account_number_from").alias("m")
    )
    return g.select("business_day", "currency_code", ratio_half_up("n", "m").alias("avg_transactions_per_account"))


def format_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staged day, its ``yyyy-MM-dd`` label and number of events."""
    return _tx(spark, base_dir).groupBy(fmt_day("transaction_dt").alias("day_text")).agg(F.count(F.lit(1)).alias("events"))


def parse_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day labels of the staged events parsed back to dates, with their event counts."""
    labels = format_day(spark, base_dir)
    return labels.select("day_text", parse("day_text").alias("business_day"), "events")


def partition_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source rows per landing partition day (1900-01-01 holds rows without a time)."""
    src = read_table(spark, base_dir, "src_transactions")
    return src.groupBy(part_day("transaction_dt").alias("partition_day")).agg(F.count(F.lit(1)).alias("rows"))


def day_of_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged events per day number within the year."""
    return _tx(spark, base_dir).groupBy(doy("transaction_dt").alias("day_of_year")).agg(F.count(F.lit(1)).alias("events"))


def business_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduler requests with the business day each one processes (logical date minus one)."""
    runs = read_table(spark, base_dir, "run_requests")
    return runs.select("request_id", "dag_id", "logical_date", business_day_col("logical_date").alias("business_day"))


def hash_distribute(spark: SparkSession, base_dir: str, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Staged rows spread into ``buckets`` tasks by a hash of the operation and its day, with
    the task each row landed in: all events of one operation and day land together."""
    tx = _tx(spark, base_dir)
    spread = tx.repartition(buckets, "operation_id", day_of("transaction_dt"))
    return spread.select(*TX_COLUMNS, F.spark_partition_id().alias("bucket"))
