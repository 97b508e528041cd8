"""Reports on accounts over all counted transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.functions.money import AMOUNT_TYPE
from paymart.operators import mart
from paymart.sources.tables import read_table

SUM_TYPE = "decimal(38,0)"


def account_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account statement: per account, currency and business day, what was sent and received in
    minor units and the balance since the first day.

    Transfers are summed per account and day before anything is ordered, so the running
    balance only ever sees one row per day of an account, however busy it is."""
    counted = mart.counted_rows(read_table(spark, base_dir, "stg_transactions"))
    size = F.abs(F.coalesce(F.col("amount").cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE)))
    nothing = F.lit(0).cast(AMOUNT_TYPE)
    sides = F.array(
        F.struct(F.col("account_number_from").alias("account_number"), size.alias("sent"), nothing.alias("received")),
        F.struct(F.col("account_number_to").alias("account_number"), nothing.alias("sent"), size.alias("received")),
    )
    daily = (
        counted.select("currency_code", "business_day", F.inline(sides))
        .groupBy("account_number", "currency_code", "business_day")
        .agg(F.sum("sent").cast(SUM_TYPE).alias("sent"), F.sum("received").cast(SUM_TYPE).alias("received"))
    )
    so_far = Window.partitionBy("account_number", "currency_code").orderBy("business_day")
    balance = F.sum(F.col("received") - F.col("sent")).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("*", balance.cast(SUM_TYPE).alias("balance"))


def sender_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cohorts of sending accounts: how many of those that started in a week still send
    money in each later week. The table's first cohort holds every sender of its week, since
    earlier history is unknown."""
    counted = mart.counted_rows(read_table(spark, base_dir, "stg_transactions"))
    active = counted.select("account_number_from", F.trunc("business_day", "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("account_number_from"))
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    per_week = (
        active.withColumn("cohort_week", first)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    # Every account of a cohort is active in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_accounts"))).over(Window.partitionBy("cohort_week"))
    return per_week.withColumn("cohort_accounts", size).select(
        "cohort_week",
        "weeks_later",
        "cohort_accounts",
        "active_accounts",
        (F.col("active_accounts") / F.col("cohort_accounts")).alias("share"),
    )
