"""Chargeback alerts: raised once per operation, when both a 'done' and a 'chargeback' event
of it have arrived, in either order.

Each micro-batch adds its done and chargeback events to a table in the checkpoint folder.
Chargebacks are few, so the operations that have one and no alert yet pick the events to
look at; the alert tells what was known when the second of the two arrived, wherever the
arrivals were cut into micro-batches. An operation that is in the alert table already raises
nothing more, also when a micro-batch is delivered again after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.run_files import exists
from paymart.schemas import CHARGEBACK, DONE

ALERT_SCHEMA = (
    "operation_id string, done_at timestamp_ntz, chargeback_at timestamp_ntz, alerted_at timestamp_ntz, "
    "currency_code bigint, amount bigint"
)
EVENT_SCHEMA = (
    "operation_id string, transaction_dt timestamp_ntz, replicated_at timestamp_ntz, currency_code bigint, "
    "amount bigint, status string"
)


def chargeback_alerts(events: DataFrame, alerted: DataFrame) -> DataFrame:
    """Alerts due after the arrival of ``events`` (all done and chargeback events so far) for
    operations that are not in ``alerted``."""
    is_done, is_charged = F.col("status") == DONE, F.col("status") == CHARGEBACK
    charged = events.where(is_charged).select("operation_id").distinct()
    open_operations = charged.join(alerted.select("operation_id"), "operation_id", "left_anti")
    # Of equal events only the first arrival matters.
    first_arrivals = (
        events.join(open_operations, "operation_id", "left_semi")
        .groupBy("operation_id", "status", "transaction_dt", "currency_code", "amount")
        .agg(F.min("replicated_at").alias("replicated_at"))
    )
    operation = Window.partitionBy("operation_id")
    done_from = F.min(F.when(is_done, F.col("replicated_at"))).over(operation)
    charged_from = F.min(F.when(is_charged, F.col("replicated_at"))).over(operation)
    known = (
        first_arrivals.withColumn("both", F.max(is_done).over(operation) & F.max(is_charged).over(operation))
        .withColumn("alerted_at", F.when(done_from.isNotNull() & charged_from.isNotNull(), F.greatest(done_from, charged_from)))
        .where(F.col("both") & (F.col("alerted_at").isNull() | (F.col("replicated_at") <= F.col("alerted_at"))))
    )
    # The earliest done event; those without a time or an amount come last.
    order = F.struct(
        F.col("transaction_dt").isNull().alias("timeless"),
        "transaction_dt",
        F.col("amount").isNull().alias("amountless"),
        "amount",
        "replicated_at",
        "currency_code",
    )
    return (
        known.groupBy("operation_id", "alerted_at")
        .agg(F.min(F.when(is_done, order)).alias("done"), F.min(F.when(is_charged, F.col("transaction_dt"))).alias("chargeback_at"))
        .select(
            "operation_id",
            F.col("done.transaction_dt").alias("done_at"),
            "chargeback_at",
            "alerted_at",
            "done.currency_code",
            "done.amount",
        )
    )


def start_alerts(arrivals: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append alerts from a stream of source transaction rows to a Parquet table at ``path``."""
    arrived = f"{checkpoint}/events"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            batch.where(F.col("status").isin(DONE, CHARGEBACK))
            .select("operation_id", "transaction_dt", "replicated_at", "currency_code", "amount", "status")
            .write.mode("overwrite")
            .partitionBy("status")
            .parquet(f"{arrived}/batch_id={batch_id}")
        )
        if not exists(spark, path):
            spark.createDataFrame([], ALERT_SCHEMA).write.parquet(path)
        alerted = spark.read.schema(ALERT_SCHEMA).parquet(path)
        events = spark.read.schema(EVENT_SCHEMA).parquet(arrived)
        chargeback_alerts(events, alerted).write.mode("append").parquet(path)

    writer = arrivals.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
