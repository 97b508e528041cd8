"""Reports that follow operations through their status events, over the staged table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.functions.money import to_cents
from paymart.operators import mart
from paymart.operators.ranking import top_k_per_group
from paymart.schemas import CHARGEBACK, DONE, STATUSES
from paymart.sources.tables import read_table

# Order of statuses when two events of an operation fall in the same second, latest last.
STATUS_RANK = {"queued": 1, "in_progress": 2, "blocked": 3, "done": 4, "chargeback": 5}

BLOCKED_AS_OF = "2025-10-06 00:00:00"


def _status_rank() -> "F.Column":
    expr = F.lit(0)
    for status, rank in STATUS_RANK.items():
        expr = F.when(F.col("status") == status, F.lit(rank)).otherwise(expr)
    return expr


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stg_transactions")


def operation_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per operation: its latest event (latest time; in one second the furthest status, then
    the smallest status text), with that event's currency and amount, and the operation's
    number of events. One aggregation, combined map-side: the latest event comes first when
    events are compared by the time left until a fixed moment."""
    time_left = F.expr("timestampdiff(MICROSECOND, transaction_dt, TIMESTAMP_NTZ '1970-01-01 00:00:00')")
    without_time = F.lit(2**63 - 1)
    event = F.struct(
        F.coalesce(time_left, without_time).alias("time_left"),
        (-_status_rank()).alias("rank"),
        "status",
        "currency_code",
        "amount",
        "transaction_dt",
    )
    latest = _staged(spark, base_dir).groupBy("operation_id").agg(F.min(event).alias("r"), F.count(F.lit(1)).alias("events"))
    return latest.select("operation_id", "r.status", "r.transaction_dt", "r.currency_code", "r.amount", "events")


def operation_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per operation: first and last event time, the first time of each documented status,
    and how many events carry any other status text."""
    tx = _staged(spark, base_dir)
    firsts = [F.min(F.when(F.col("status") == s, F.col("transaction_dt"))).alias(f"{s}_at") for s in STATUSES]
    other = ~F.coalesce(F.col("status").isin(list(STATUSES)), F.lit(False))
    return tx.groupBy("operation_id").agg(
        F.min("transaction_dt").alias("first_seen"),
        F.max("transaction_dt").alias("last_seen"),
        *firsts,
        F.count_if(other).alias("other_statuses"),
    ).select(
        "operation_id", "first_seen", "last_seen", "queued_at", "in_progress_at", "done_at", "blocked_at",
        "chargeback_at", "other_statuses",
    )


def time_to_done(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of first queueing and transaction type: operations that reached 'done' at or
    after being queued, mean and largest seconds from queued to done."""
    tx = _staged(spark, base_dir)
    queued = tx.where(F.col("status") == "queued").groupBy("operation_id").agg(
        F.min("transaction_dt").alias("queued_at")
    )
    dones = tx.where(F.col("status") == DONE).select("operation_id", "transaction_dt", "transaction_type")
    after = dones.join(queued, "operation_id").where(F.col("transaction_dt") >= F.col("queued_at"))
    timed = after.groupBy("operation_id", "queued_at").agg(
        F.min(F.struct(F.col("transaction_dt").alias("t"), F.col("transaction_type").alias("ty"))).alias("_d")
    )
    secs = F.timestamp_diff("SECOND", F.col("queued_at"), F.col("_d.t"))
    return (
        timed.withColumn("secs", secs)
        .groupBy(F.col("queued_at").cast("date").alias("business_day"), F.col("_d.ty").alias("transaction_type"))
        .agg(
            F.count(F.lit(1)).alias("operations"),
            F.avg("secs").cast("double").alias("avg_seconds"),
            F.max("secs").cast("long").alias("max_seconds"),
        )
    )


def status_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and status as written: events, distinct operations and share of the day's events."""
    tx = _staged(spark, base_dir)
    per = tx.groupBy(F.col("transaction_dt").cast("date").alias("business_day"), "status").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("operation_id").alias("operations")
    )
    day_total = F.sum("events").over(Window.partitionBy("business_day"))
    return per.withColumn("share", (F.col("events") / day_total).cast("double"))


def chargeback_rate_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of first completion and currency: completed operations and the share of them
    charged back at any time."""
    tx = _staged(spark, base_dir)
    per_op = tx.groupBy("operation_id").agg(
        F.min(F.when(F.col("status") == DONE, F.struct("transaction_dt", "currency_code"))).alias("first_done"),
        F.max(F.col("status") == CHARGEBACK).alias("charged_back"),
    )
    done = per_op.where(F.col("first_done").isNotNull())
    return (
        done.groupBy(
            F.col("first_done.transaction_dt").cast("date").alias("business_day"),
            F.col("first_done.currency_code").alias("currency_code"),
        )
        .agg(F.count(F.lit(1)).alias("done_ops"), F.count_if(F.col("charged_back")).alias("charged_back_ops"))
        .withColumn("rate", (F.col("charged_back_ops") / F.col("done_ops")).cast("double"))
    )


def blocked_operations(spark: SparkSession, base_dir: str, as_of: str | dt.datetime = BLOCKED_AS_OF) -> DataFrame:
    """Operations blocked and never completed: when first blocked, that event's currency and
    amount, and whole hours blocked as of ``as_of``."""
    tx = _staged(spark, base_dir)
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    per_op = tx.groupBy("operation_id").agg(
        F.min(F.when(F.col("status") == "blocked", F.struct("transaction_dt", "amount", "currency_code"))).alias("b"),
        F.max(F.col("status") == DONE).alias("has_done"),
    )
    stuck = per_op.where(F.col("b").isNotNull() & ~F.col("has_done"))
    secs = F.timestamp_diff("SECOND", F.col("b.transaction_dt"), as_of_ts)
    return stuck.select(
        "operation_id",
        F.col("b.transaction_dt").alias("blocked_at"),
        F.col("b.currency_code").alias("currency_code"),
        F.col("b.amount").alias("amount"),
        F.floor(secs / 3600).cast("long").alias("hours_blocked"),
    )


def top_senders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per currency, the ``k`` sending accounts with the largest absolute dollar volume over
    all counted history (ties by account number)."""
    tx, rates = _staged(spark, base_dir), read_table(spark, base_dir, "stg_currencies")
    counted = mart.counted_rows(tx).where(F.col("currency_code").isNotNull()).select(
        "business_day", "operation_id", "account_number_from", "currency_code", "amount"
    )
    usd = mart.with_usd(counted, rates)
    per_acct = usd.groupBy("currency_code", "account_number_from").agg(
        to_cents(F.sum("usd_abs_amount")).alias("usd_volume"),
        F.count_distinct("operation_id").alias("operations"),
    )
    ranked = top_k_per_group(
        per_acct,
        ["currency_code"],
        [F.col("usd_volume").desc(), F.col("account_number_from").asc_nulls_last()],
        ["account_number_from"],
        k,
    )
    return ranked.select("currency_code", F.col("rank").cast("int").alias("rank"), "account_number_from", "usd_volume", "operations")


def new_accounts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and currency: active senders and senders counted for the first time in that
    currency (the first day of the table counts every sender as new)."""
    tx = _staged(spark, base_dir)
    triples = (
        mart.counted_rows(tx)
        .where(F.col("currency_code").isNotNull())
        .select("business_day", "currency_code", "account_number_from")
        .distinct()
    )
    first = Window.partitionBy("account_number_from", "currency_code")
    flagged = triples.withColumn("_first", F.min("business_day").over(first))
    return flagged.groupBy("business_day", "currency_code").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.count_if(F.col("_first") == F.col("business_day")).alias("new_accounts"),
    )
