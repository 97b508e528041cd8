"""Data-quality reports over the source, staged and scheduler tables: what the mart would
silently treat in a special way, what the source has that staging changed or missed, and
which days need to be run again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.functions.dates import round_to_second, within_days
from paymart.operators import mart
from paymart.operators.merge import flag_rows, non_null_key
from paymart.schemas import CHARGEBACK, STATUSES, TRANSACTION_TYPES, TRANSACTIONS, TX_COLUMNS
from paymart.sources.tables import read_table

EXTRACT_LAG_MINUTES = 30
RESTATE_FIRST, RESTATE_LAST = "2025-10-06", "2025-10-12"


def _rounded_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source events with a time, rounded half up to seconds, exact repeats once."""
    src = read_table(spark, base_dir, "src_transactions").where(F.col("transaction_dt").isNotNull())
    return src.withColumn("transaction_dt", round_to_second("transaction_dt")).select(*TX_COLUMNS).distinct()


def missing_rate_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currency-days with counted rows but no dollar rate that day (the mart uses rate 1),
    with the latest earlier day that had one."""
    tx, rates = read_table(spark, base_dir, "stg_transactions"), read_table(spark, base_dir, "stg_currencies")
    counted = mart.counted_rows(tx).where(F.col("currency_code").isNotNull())
    per_day = counted.groupBy("business_day", "currency_code").agg(
        F.count(F.lit(1)).alias("counted_rows"), F.sum("amount").alias("raw_amount")
    )
    rate_days = mart.dollar_rates(rates).select("business_day", "currency_code").distinct()
    # One row per currency and day, so that the last rate day can be carried forward in order.
    days = per_day.join(rate_days.withColumn("rate_day", F.col("business_day")), ["business_day", "currency_code"], "full")
    earlier = Window.partitionBy("currency_code").orderBy("business_day").rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.withColumn("prior_rate_day", F.last("rate_day", ignorenulls=True).over(earlier))
        .where(F.col("counted_rows").isNotNull() & F.col("rate_day").isNull())
        .select("business_day", "currency_code", "counted_rows", "raw_amount", "prior_rate_day")
    )


def multiple_rate_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currency-days with more than one dollar rate, where the mart counts amounts per rate."""
    rates = read_table(spark, base_dir, "stg_currencies")
    usd = mart.dollar_rates(rates)
    return (
        usd.groupBy("business_day", "currency_code")
        .agg(
            F.count(F.lit(1)).alias("rates"),
            F.min("currency_with_div").alias("min_rate"),
            F.max("currency_with_div").alias("max_rate"),
        )
        .where(F.col("rates") > 1)
    )


def rate_out_of_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per currency pair, source rates that are NULL or too large for the staged type."""
    src = read_table(spark, base_dir, "src_currencies")
    rate = F.col("currency_with_div")
    too_large = rate.isNotNull() & (F.round(rate, 3) >= 100)
    return (
        src.groupBy("currency_code", "currency_code_with")
        .agg(
            F.count_if(rate.isNull()).alias("null_rates"),
            F.count_if(too_large).alias("too_large"),
            F.max(F.when(too_large, rate)).alias("max_rate"),
        )
        .where((F.col("null_rates") > 0) | (F.col("too_large") > 0))
    )


def source_duplicates_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of the source, rows, distinct rows, surplus copies and the most copies of one row."""
    src = read_table(spark, base_dir, "src_transactions").where(F.col("transaction_dt").isNotNull())
    groups = src.groupBy(*TX_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        groups.groupBy(F.col("transaction_dt").cast("date").alias("business_day"))
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("copies").alias("max_copies"),
        )
        .withColumn("surplus", F.col("rows") - F.col("distinct_rows"))
        .select("business_day", "rows", "distinct_rows", "surplus", "max_copies")
    )


def merge_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged merge keys held by several rows, with their statuses, sorted and comma-joined."""
    tx = read_table(spark, base_dir, "stg_transactions")
    key = list(TRANSACTIONS.merge_key)
    return (
        tx.where(non_null_key(key))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"), F.array_join(F.array_sort(F.collect_set("status")), ",").alias("statuses"))
        .where(F.col("n") > 1)
    )


def late_arrivals(spark: SparkSession, base_dir: str, lag_minutes: int = EXTRACT_LAG_MINUTES) -> DataFrame:
    """Per day, source rows that reached the replica after that day's extract had run
    (midnight after the day plus ``lag_minutes``), and the longest such delay in hours."""
    src = read_table(spark, base_dir, "src_transactions").where(F.col("transaction_dt").isNotNull())
    day = F.col("transaction_dt").cast("date")
    extract_at = F.date_add(day, 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lag_minutes))
    delay_hours = F.timestamp_diff("MICROSECOND", extract_at, F.col("replicated_at")) / F.lit(3_600_000_000.0)
    late = F.col("replicated_at") > extract_at
    return src.groupBy(day.alias("business_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, delay_hours)).cast("double").alias("max_delay_hours"),
    )


def test_account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and kind of test or system account, staged rows the mart leaves out."""
    tx = read_table(spark, base_dir, "stg_transactions")
    frm, to = F.col("account_number_from"), F.col("account_number_to")
    kinds = [
        ("sender_system", frm == -1),
        ("sender_nonpositive", (frm <= 0) & (frm != -1)),
        ("sender_null", frm.isNull()),
        ("receiver_nonpositive", to <= 0),
        ("receiver_null", to.isNull()),
    ]
    tags = F.filter(F.array(*[F.when(c, F.lit(k)) for k, c in kinds]), lambda x: x.isNotNull())
    return (
        tx.withColumn("kind", F.explode(tags))
        .groupBy(F.col("transaction_dt").cast("date").alias("business_day"), "kind")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("operation_id").alias("operations"),
            F.sum("amount").alias("raw_amount"),
        )
    )


def amount_sign_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows whose amount sign disagrees with their type: incoming negative, outgoing positive."""
    tx = read_table(spark, base_dir, "stg_transactions")
    t = F.col("transaction_type")
    direction = F.when(t.endswith("_incoming"), "incoming").when(t.endswith("_outgoing"), "outgoing")
    bad = ((direction == "incoming") & (F.col("amount") < 0)) | ((direction == "outgoing") & (F.col("amount") > 0))
    return tx.withColumn("direction", direction).where(bad).select(
        "operation_id", "transaction_dt", "status", "transaction_type", "amount", "direction"
    )


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def status_text_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and type values outside the documented lists (NULL included), with counts and
    the documented value they normalise to, if any."""
    src = read_table(spark, base_dir, "src_transactions")
    pairs = src.select(
        F.explode(
            F.array(
                F.struct(F.lit("status").alias("column_name"), F.col("status").alias("value")),
                F.struct(F.lit("transaction_type").alias("column_name"), F.col("transaction_type").alias("value")),
            )
        ).alias("p")
    ).select("p.*")
    documented = F.when(F.col("column_name") == "status", F.array(*[F.lit(s) for s in STATUSES])).otherwise(
        F.array(*[F.lit(s) for s in TRANSACTION_TYPES])
    )
    norm = F.lower(_strip(F.col("value")))
    odd = pairs.where(F.col("value").isNull() | ~F.array_contains(documented, F.col("value")))
    return (
        odd.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", F.when(F.array_contains(documented, norm), norm))
    )


def stale_staged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows the source has since corrected: the source has their operation, accounts
    and second, but no source row equal to them in every column."""
    source = _rounded_source(spark, base_dir)
    staged = read_table(spark, base_dir, "stg_transactions")
    key = list(TRANSACTIONS.merge_key)
    keyed = source.where(non_null_key(key))
    versions = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("source_versions"))
    matched = staged.join(versions, key, "inner")
    flagged = flag_rows(matched, keyed, list(TX_COLUMNS), "_same")
    return flagged.where(~F.col("_same")).select(*key, "status", "amount", "source_versions")


def reconcile_source_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, source rows missing from staging, staged rows missing from the source,
    and matched pairs that differ in currency, country, type or amount."""
    key = ["operation_id", "account_number_from", "account_number_to", "transaction_dt", "status"]
    other = ["currency_code", "country", "transaction_type", "amount"]
    s = _rounded_source(spark, base_dir).select(*[F.col(c).alias(f"s_{c}") for c in TX_COLUMNS]).withColumn("s_in", F.lit(True))
    t = read_table(spark, base_dir, "stg_transactions").select(*[F.col(c).alias(f"t_{c}") for c in TX_COLUMNS]).withColumn("t_in", F.lit(True))
    cond = reduce(lambda a, b: a & b, [F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}")) for c in key])
    j = s.join(t, cond, "full_outer")
    both = F.col("s_in").isNotNull() & F.col("t_in").isNotNull()
    differs = reduce(lambda a, b: a | b, [~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}")) for c in other])
    day = F.coalesce(F.col("s_transaction_dt"), F.col("t_transaction_dt")).cast("date")
    return j.groupBy(day.alias("business_day")).agg(
        F.count_if(F.col("t_in").isNull()).alias("source_only"),
        F.count_if(F.col("s_in").isNull()).alias("staged_only"),
        F.count_if(both & differs).alias("changed"),
        F.count_if(both).alias("matched"),
    )


def days_to_restate(spark: SparkSession, base_dir: str, first=RESTATE_FIRST, last=RESTATE_LAST) -> DataFrame:
    """Mart days a staging batch of ``[first, last]`` makes stale: days holding batch rows,
    and earlier days of operations the batch charges back."""
    src = read_table(spark, base_dir, "src_transactions")
    batch = src.where(within_days("transaction_dt", first, last)).withColumn(
        "transaction_dt", round_to_second("transaction_dt")
    )
    batch_days = batch.select(F.col("transaction_dt").cast("date").alias("business_day")).distinct()
    charged = batch.where(F.col("status") == CHARGEBACK).select("operation_id").distinct()
    staged = read_table(spark, base_dir, "stg_transactions")
    cb_days = (
        staged.join(charged, "operation_id", "left_semi")
        .select(F.col("transaction_dt").cast("date").alias("business_day"))
        .distinct()
    )
    return (
        batch_days.withColumn("reason", F.lit("batch"))
        .unionByName(cb_days.join(batch_days, "business_day", "left_anti").withColumn("reason", F.lit("chargeback")))
    )


def pending_business_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job and logical date whose latest request did not succeed: the business day
    still to run, the latest state and the number of requests."""
    runs = read_table(spark, base_dir, "run_requests")
    per = runs.groupBy("dag_id", "logical_date").agg(
        F.max_by("state", F.struct("requested_at", "request_id")).alias("last_state"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return per.where(F.col("last_state") != "success").select(
        "dag_id", "logical_date", F.date_sub("logical_date", 1).alias("business_day"), "last_state", "attempts"
    )
