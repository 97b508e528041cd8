"""Replication lag per business day, from the stream of arrivals.

A streaming aggregation by the day of ``transaction_dt`` (no watermark, so no row is ever
dropped as late) keeps arrivals, the largest lag and arrivals more than a day late. Each
micro-batch rewrites the small per-day result table in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ONE_DAY_SECONDS = 86_400


def replication_lag(arrivals: DataFrame) -> DataFrame:
    """Per business day: arrivals, largest lag in seconds and arrivals over one day late."""
    timed = arrivals.where(F.col("transaction_dt").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("transaction_dt"), F.col("replicated_at")) / F.lit(1_000_000.0)
    return (
        timed.withColumn("lag", lag)
        .groupBy(F.col("transaction_dt").cast("date").alias("business_day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("lag").cast("double").alias("max_lag_seconds"),
            F.count_if(F.col("lag") > ONE_DAY_SECONDS).alias("over_one_day"),
        )
    )


def start_lag(arrivals: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Keep the per-day lag table at ``path`` current."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)

    writer = replication_lag(arrivals).writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
