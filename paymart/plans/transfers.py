"""Reports that follow single transfers: both records of one transfer, and money passed on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.money import AMOUNT_TYPE
from paymart.operators import mart
from paymart.sources.tables import read_table

SUM_TYPE = "decimal(38,0)"
HOLDING_HOURS = 72


def two_sided_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers recorded both as outgoing and as incoming, which cancel out in the mart's signed
    total, and the amount moved when each transfer counts once.

    Records that could be partners agree in everything but their direction, so the number of
    pairs follows from two counts; records are never matched one by one."""
    counted = mart.counted_rows(read_table(spark, base_dir, "stg_transactions")).where("amount is not null")
    alike = ["business_day", "currency_code", "account_number_from", "account_number_to", "size"]
    records = counted.select(
        "*",
        F.abs(F.col("amount").cast(AMOUNT_TYPE)).alias("size"),
        F.col("transaction_type").endswith("_incoming").alias("is_incoming"),
    )
    records = records.select("operation_id", *alike, "is_incoming").distinct()
    sides = records.groupBy(*alike).agg(
        F.count_if("is_incoming").alias("incoming"), F.count_if(~F.col("is_incoming")).alias("outgoing")
    )
    paired = sides.withColumn("pairs", F.least("incoming", "outgoing"))
    moved = F.col("size") * (F.col("incoming") + F.col("outgoing") - F.col("pairs")).cast("decimal(15,0)")
    return paired.groupBy("business_day", "currency_code").agg(
        F.sum("incoming").alias("incoming"),
        F.sum("outgoing").alias("outgoing"),
        F.sum("pairs").alias("pairs"),
        F.sum(moved).cast(SUM_TYPE).alias("moved_amount"),
    )


def _reach(received: DataFrame, holding_seconds: int) -> DataFrame:
    """When accounts could pass on what they ``received``: per account and stretch of the holding
    time's length, the first receipt in the stretch (``since``) and the last one in the stretch
    before (``last_before``).

    A transfer in a stretch follows a receipt closely enough exactly if it is later than the
    first, or at most the holding time later than the second. So neither side of the join ever
    needs an account's single receipts."""
    stretch = F.floor(F.col("at") / holding_seconds)
    stretches = F.array(
        F.struct(stretch.alias("stretch"), F.col("at").alias("since"), F.lit(None).cast("long").alias("last_before")),
        F.struct((stretch + 1).alias("stretch"), F.lit(None).cast("long").alias("since"), F.col("at").alias("last_before")),
    )
    return (
        received.where("at is not null")
        .select(F.col("receiver").alias("sender"), F.inline(stretches))
        .groupBy("sender", "stretch")
        .agg(F.min("since").alias("since"), F.max("last_before").alias("last_before"))
    )


def trace_transfers(tx: DataFrame, holding_hours: int = HOLDING_HOURS) -> DataFrame:
    """Transfers through which charged-back money passed: ``operation_id``, ``sender``,
    ``receiver``, ``transaction_dt`` and ``hops`` since the charged-back transfer.

    Money is followed breadth first, so a transfer's first hop count is its smallest. The loop
    ends when no further transfer is reached; each step is checkpointed."""
    holding_seconds = holding_hours * 3600
    charged = mart.chargeback_operations(tx).withColumn("_charged", F.lit(True))
    transfers = (
        tx.where(mart.is_counted())
        .select(
            "operation_id",
            F.col("account_number_from").alias("sender"),
            F.col("account_number_to").alias("receiver"),
            "transaction_dt",
            F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', transaction_dt)").alias("at"),
        )
        .distinct()
        .join(charged, "operation_id", "left")
        .withColumn("reached", F.col("_charged").isNotNull())
        .drop("_charged")
        .checkpoint()
    )
    columns = ["operation_id", "sender", "receiver", "transaction_dt", "at"]
    steps, hops = [], 0
    while True:
        newly, waiting = transfers.where("reached").select(*columns), transfers.where("not reached").select(*columns)
        steps.append(newly.withColumn("hops", F.lit(hops)))
        if newly.isEmpty():
            break
        stretch = F.floor(F.col("at") / holding_seconds)
        in_time = (F.col("at") > F.col("since")) | (F.col("at") - F.col("last_before") <= holding_seconds)
        transfers = (
            waiting.withColumn("stretch", stretch)
            .join(_reach(newly, holding_seconds), ["sender", "stretch"], "left")
            .select(*columns, F.coalesce(in_time, F.lit(False)).alias("reached"))
            .checkpoint()
        )
        hops += 1
    return reduce(DataFrame.unionByName, steps).drop("at")


def trace_charged_back_money(spark: SparkSession, base_dir: str, holding_hours: int = HOLDING_HOURS) -> DataFrame:
    """Accounts that received charged-back money, directly or from an account that passed money
    on within the holding time, with the fewest hops it took."""
    traced = trace_transfers(read_table(spark, base_dir, "stg_transactions"), holding_hours)
    return traced.groupBy(F.col("receiver").alias("account_number")).agg(
        F.min("hops").alias("hops"),
        F.min("transaction_dt").alias("first_received_at"),
        F.count_distinct("operation_id").alias("operations"),
    )
