"""The global_metrics mart and reports that break it down or roll it up.

All of them share the mart's row rules (completed operations between real accounts, six
counted types, no charged-back operation) and its dollar conversion (same-day rates
against the dollar, 1 when missing, each rate of a day counted once).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.money import convert_amount, default_rate, to_cents
from paymart.operators import mart
from paymart.operators.joins import join_spread
from paymart.schemas import TX_COLUMNS
from paymart.sources.tables import read_table

DayArg = str | dt.date | None


def _staged(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "stg_transactions"), read_table(spark, base_dir, "stg_currencies")


def global_metrics(spark: SparkSession, base_dir: str, first: DayArg = None, last: DayArg = None) -> DataFrame:
    """Per business day and currency: dollar total, distinct operations, distinct sending
    accounts and operations per account, over the staged tables, ordered by day and currency."""
    tx, rates = _staged(spark, base_dir)
    return mart.sort_metrics(mart.global_metrics(tx, rates, first, last))


def chargeback_operations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every operation with a 'chargeback' row on any date: when it was first charged back
    and how many chargeback rows it has. This is the set the mart excludes."""
    tx = read_table(spark, base_dir, "stg_transactions")
    return (
        tx.where(F.col("status") == "chargeback")
        .groupBy("operation_id")
        .agg(F.min("transaction_dt").alias("first_chargeback_dt"), F.count(F.lit(1)).alias("chargeback_rows"))
    )


def exclude_chargebacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows of operations never charged back, all nine columns unchanged."""
    tx = read_table(spark, base_dir, "stg_transactions")
    return mart.exclude_chargebacks(tx).select(*TX_COLUMNS)


def mart_input_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged rows the mart counts, with their business day, for audit."""
    tx = read_table(spark, base_dir, "stg_transactions")
    return mart.counted_rows(tx).select(*TX_COLUMNS, "business_day")


def join_daily_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each counted row paired with every same-day dollar rate of its currency; a row with no
    rate appears once with rate 1 and ``rate_found`` false."""
    tx, rates = _staged(spark, base_dir)
    counted = mart.counted_rows(tx).select(
        "business_day", "operation_id", "transaction_dt", "status", "account_number_from", "currency_code", "amount"
    )
    usd = mart.dollar_rates(rates).select("business_day", "currency_code", F.col("currency_with_div").alias("rate"), F.lit(True).alias("found"))
    joined = join_spread(counted, usd, ["business_day", "currency_code"], ["operation_id"])
    usd_rate = default_rate("rate")
    return joined.select(
        "operation_id",
        "transaction_dt",
        "status",
        "account_number_from",
        "currency_code",
        "amount",
        usd_rate.alias("usd_rate"),
        F.coalesce("found", F.lit(False)).alias("rate_found"),
        convert_amount("amount", usd_rate).cast("decimal(26,3)").alias("usd_amount"),
    )


def _counted_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    tx, rates = _staged(spark, base_dir)
    counted = mart.counted_rows(tx).select(
        "business_day", "operation_id", "account_number_from", "currency_code", "transaction_type", "amount"
    )
    return mart.with_usd(counted, rates)


def account_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sending account and business day: distinct counted operations, distinct currencies
    and the dollar value across currencies. A hot account is aggregated map-side first."""
    rows = _counted_usd(spark, base_dir)
    return rows.groupBy("account_number_from", "business_day").agg(
        F.count_distinct("operation_id").alias("operations"),
        F.count_distinct("currency_code").alias("currencies"),
        to_cents(F.sum("usd_amount")).alias("usd_total"),
    )


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-currency dollar total per business day with distinct operations, senders and currencies."""
    rows = _counted_usd(spark, base_dir)
    return rows.groupBy("business_day").agg(
        to_cents(F.sum("usd_amount")).alias("amount_total"),
        F.count_distinct("operation_id").alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_accounts"),
        F.count_distinct("currency_code").alias("currencies"),
    )


def type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart broken down by transaction type: dollar total and distinct operations per
    day, currency and type."""
    rows = _counted_usd(spark, base_dir)
    return rows.groupBy("business_day", "currency_code", "transaction_type").agg(
        to_cents(F.sum("usd_amount")).alias("amount_total"),
        F.count_distinct("operation_id").alias("cnt_transactions"),
    )


def monthly_global_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-level mart per currency: distinct counts over the whole month, not sums of days."""
    rows = _counted_usd(spark, base_dir).withColumn("month", F.trunc("business_day", "month"))
    return rows.groupBy("month", F.col("currency_code").alias("currency_from")).agg(
        to_cents(F.sum("usd_amount")).alias("amount_total"),
        F.count_distinct("operation_id").alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_accounts"),
        F.count_distinct("business_day").alias("active_days"),
    )
