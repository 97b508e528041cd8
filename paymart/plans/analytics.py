"""Analytics over counted history: transfer clusters and fast approximate versions of the
mart's measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.dates import midnight
from paymart.functions.money import convert_amount, default_rate, ratio_half_up, to_cents
from paymart.operators import mart
from paymart.operators.joins import join_spread
from paymart.operators.graph import connected_components
from paymart.schemas import MART_COLUMNS
from paymart.sources.tables import read_table

# The aggregator account that sends on behalf of many customers; it would join every
# cluster into one, so it is left out of the transfer graph.
AGGREGATOR_ACCOUNT = 2000000000001

# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01
# Rank accuracy of approximate quantiles: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Heavy-hitter threshold, as a share of the day's counted operations.
HEAVY_SHARE = 0.0075


def transfer_graph_components(spark: SparkSession, base_dir: str, excluded: int = AGGREGATOR_ACCOUNT) -> DataFrame:
    """Clusters of accounts linked by counted transfers (either direction), each account
    with its cluster's smallest account number and size."""
    tx = read_table(spark, base_dir, "stg_transactions")
    edges = (
        mart.counted_rows(tx)
        .where((F.col("account_number_from") != excluded) & (F.col("account_number_to") != excluded))
        .select(F.col("account_number_from").alias("src"), F.col("account_number_to").alias("dst"))
        .distinct()
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("account_number"), F.col("component").alias("component_id"), "component_size"
    )


def approx_global_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart with exact dollar totals and sketch-estimated distinct counts: one
    aggregation pass with mergeable sketches instead of two exact distinct aggregations."""
    tx, rates = read_table(spark, base_dir, "stg_transactions"), read_table(spark, base_dir, "stg_currencies")
    counted = mart.counted_rows(tx).select("business_day", "operation_id", "account_number_from", "currency_code", "amount")
    agg = counted.groupBy("business_day", "currency_code").agg(
        mart.amount_sum(),
        F.approx_count_distinct("operation_id", SKETCH_RSD).alias("n_ops"),
        F.approx_count_distinct("account_number_from", SKETCH_RSD).alias("n_acc"),
    )
    return mart.usd_totals(agg, rates).select(
        midnight(F.col("business_day")).alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        to_cents("amount_exact").alias("amount_total"),
        F.col("n_ops").cast("long").alias("cnt_transactions"),
        F.col("n_acc").cast("long").alias("cnt_accounts_make_transactions"),
        ratio_half_up("n_ops", "n_acc").alias("avg_transactions_per_account"),
    ).select(*MART_COLUMNS)


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and currency: exact count and approximate quartiles and 99th percentile of
    counted dollar amounts (one value per counted row and same-day rate)."""
    tx, rates = read_table(spark, base_dir, "stg_transactions"), read_table(spark, base_dir, "stg_currencies")
    counted = mart.counted_rows(tx).where(F.col("currency_code").isNotNull())
    usd = mart.dollar_rates(rates).select("business_day", "currency_code", F.col("currency_with_div").alias("rate"))
    values = join_spread(counted, usd, ["business_day", "currency_code"], ["operation_id"]).select(
        "business_day", "currency_code", convert_amount("amount", default_rate("rate")).cast("double").alias("v")
    )
    q = F.percentile_approx("v", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return (
        values.groupBy("business_day", "currency_code")
        .agg(F.count("v").alias("n"), q.alias("q"))
        .select(
            "business_day", "currency_code", "n",
            F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), F.col("q")[3].alias("p99"),
        )
    )


def approx_top_senders(spark: SparkSession, base_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Per day, sending accounts holding at least ``share`` of the day's counted operations,
    with their operation counts.

    The counts must be within half a percent of the day's total, which on a small day
    leaves no room for a sketch's error, so they are exact. The rows are reduced once to
    distinct operations per account and day, and both counts are taken from that. The threshold sits between the must-report (1%) and must-not-report
    (0.5%) shares."""
    tx = read_table(spark, base_dir, "stg_transactions")
    counted = mart.counted_rows(tx).select("business_day", "account_number_from", "operation_id").distinct()
    per_acct = counted.groupBy("business_day", "account_number_from").agg(F.count(F.lit(1)).alias("est_operations"))
    per_day = counted.groupBy("business_day").agg(F.count_distinct("operation_id").alias("day_ops"))
    return (
        per_acct.join(per_day, "business_day")
        .where(F.col("est_operations") >= F.col("day_ops") * share)
        .select("business_day", "account_number_from", F.col("est_operations").cast("long").alias("est_operations"))
    )
