"""Continuous staging of source transaction events, and the mart kept current from it.

Per arrival, in ``replicated_at`` order: conform the row (rejects go to quarantine); ignore
it when an identical conformed row has arrived before; otherwise replace every staged row
with its merge key (a NULL in the key never matches) by it. Set-based form for one
micro-batch: drop rows already seen, keep the first arrival of each identical row, keep for
each merge key only the rows of its latest arrival, then upsert those rows into the days
they touch. Seen rows are stored by (day, batch) so that a replayed batch is a no-op.
"""

from __future__ import annotations

import hashlib
import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.functions.dates import partition_day
from paymart.operators import cleaning, merge
from paymart.operators.cleaning import REASON
from paymart.operators.run_files import RunFolder, exists
from paymart.operators.storage import DayTable, PartitionedTable, partition_values
from paymart.plans import refresh
from paymart.plans.warehouse import MERGED, Warehouse, chargeback_events
from paymart.schemas import DAY, STG_TRANSACTIONS, TRANSACTIONS, TX_COLUMNS

log = logging.getLogger(__name__)

SEEN_PARTITIONS = (T.StructField(DAY, T.DateType()), T.StructField("batch_id", T.LongType()))


def seen_table(wh: Warehouse) -> PartitionedTable:
    """Every distinct conformed row that has arrived, with its first arrival time."""
    schema = T.StructType(list(STG_TRANSACTIONS.fields) + [T.StructField("replicated_at", T.TimestampNTZType())])
    return PartitionedTable(wh.spark, f"{wh.root}/_stream_seen", schema, SEEN_PARTITIONS, sort_columns=("transaction_dt",))


def batch_folder(wh: Warehouse, stream: str, batch_id: int) -> RunFolder:
    """Where one micro-batch keeps what it is going to publish."""
    return RunFolder(wh.spark, wh.root, f"stream-{stream}-{batch_id}", run_id="")


def apply_arrivals(wh: Warehouse, arrivals: DataFrame, batch_id: int, stream: str = "arrivals") -> tuple[list, str | None]:
    """Apply one micro-batch of source rows to the staged table. Returns the touched days
    and a folder listing the operations whose chargeback status the batch may change (those that
    get their first or lose their last chargeback on a touched day).

    The new content is complete in the folder of the batch before anything is published. A
    batch that is delivered again publishes that copy again instead of being merged twice.
    ``stream`` tells the batches of different queries on one warehouse apart."""
    run = batch_folder(wh, stream, batch_id)
    if not exists(wh.spark, run.folder("ready/_SUCCESS")):
        _prepare_batch(wh, arrivals, batch_id, stream, run)
        wh.spark.range(1).write.mode("overwrite").parquet(run.folder("ready"))
    touched = sorted(partition_values(wh.spark, run.folder("first"), DAY))
    if not touched:
        return [], None
    target: DayTable = wh.transactions
    target.publish_days(run.folder(MERGED), touched)
    staged = wh.spark.read.schema(target.stored_schema).parquet(run.folder(MERGED))
    wh.reindex_chargebacks(staged, touched, run.folder("chargeback-index"))
    seen = seen_table(wh)
    first = wh.spark.read.schema(seen.stored_schema).parquet(run.folder("first"))
    seen.write_partitions(first.withColumn("batch_id", F.lit(batch_id).cast("long")), rebalance=False)
    return touched, run.folder("chargeback-operations")


def _prepare_batch(wh: Warehouse, arrivals: DataFrame, batch_id: int, stream: str, run: RunFolder) -> None:
    """Quarantine the batch's rejects and write to its folder: the rows seen for the first time
    (``first``), the new content of the days they touch and the operations whose chargeback
    status may change."""
    spark = wh.spark
    conformed = cleaning.conform_transactions(arrivals)
    landed = (
        conformed.withColumn("batch_day", F.col("transaction_dt").cast("date"))
        .withColumn(DAY, partition_day("transaction_dt"))
        .withColumn("row_kind", F.when(F.col(REASON).isNull(), "kept").otherwise("rejected"))
    )
    landed.write.mode("overwrite").partitionBy("row_kind", DAY).parquet(run.folder("batch"))
    batch = spark.read.schema(landed.schema).parquet(run.folder("batch"))
    wh.quarantine(
        f"stream-{stream}-{batch_id}",
        TRANSACTIONS.name,
        batch.where(F.col("row_kind") == "rejected").select(
            F.lit(None).cast("string").alias("source_file"),
            F.lit(None).cast("int").alias("line_no"),
            F.to_json(F.struct(*TX_COLUMNS, "replicated_at")).alias("raw_record"),
            F.col(REASON).alias("reason"),
            F.lit(None).cast("string").alias("detail"),
            F.coalesce(F.col("batch_day"), F.col(DAY)).alias("business_day"),
        ),
        [],
    )
    arrived = partition_values(spark, run.folder("batch/row_kind=kept"), DAY)
    kept = batch.where(F.col("row_kind") == "kept").select(*TX_COLUMNS, "replicated_at", DAY)
    earlier = seen_table(wh).read_partitions(arrived).where(F.col("batch_id") != batch_id)
    new = _first_arrivals(kept, earlier)
    in_time_order = new.sortWithinPartitions(DAY, "transaction_dt")
    in_time_order.write.mode("overwrite").partitionBy(DAY).parquet(run.folder("first"))
    touched = sorted(partition_values(spark, run.folder("first"), DAY))
    if not touched:
        return
    first = spark.read.schema(new.schema).parquet(run.folder("first"))
    merged = _merge_arrivals(wh.transactions.read_days(touched), first, len(touched))
    staged = wh.transactions.write_scratch(merged, run.folder(MERGED), rebalance=False)
    before = wh.chargebacks.read_days(touched).select("operation_id")
    after = chargeback_events(staged).select("operation_id")
    before.subtract(after).unionByName(after.subtract(before)).write.mode("overwrite").parquet(
        run.folder("chargeback-operations")
    )


def _first_arrivals(kept: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each distinct row of ``kept`` that is not in ``earlier`` (NULLs equal), with its first
    arrival time. One aggregation of both, so that rows are shuffled once."""
    rows = kept.withColumn("_earlier", F.lit(False)).unionByName(
        earlier.select(*kept.columns).withColumn("_earlier", F.lit(True))
    )
    return (
        rows.groupBy(*TX_COLUMNS, DAY)
        .agg(F.min("replicated_at").alias("replicated_at"), F.max("_earlier").alias("_earlier"))
        .where(~F.col("_earlier"))
        .drop("_earlier")
    )


def _merge_arrivals(current: DataFrame, first: DataFrame, n_days: int) -> DataFrame:
    """``current`` after upserting, for each merge key, the rows of its latest arrival. A merge
    key belongs to one day, so the rows are dealt by day, and each day over several tasks by
    operation; they are merged there and can be written without another shuffle."""
    key = list(TRANSACTIONS.merge_key)
    rows = current.select(*TX_COLUMNS, DAY).withColumn("replicated_at", F.lit(None).cast("timestamp_ntz"))
    rows = rows.withColumn("_new", F.lit(False)).unionByName(first.withColumn("_new", F.lit(True)))
    tasks = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.hash("operation_id"), F.lit(math.ceil(tasks / n_days)))
    same_key = Window.partitionBy(DAY, "_part", *key)
    is_latest = F.col("_latest").isNull() | (F.col("replicated_at") == F.col("_latest"))
    return (
        rows.withColumn("_part", part)
        .repartition(DAY, "_part")
        .withColumn("_latest", F.max("replicated_at").over(same_key))
        .withColumn("_replaced", F.max("_new").over(same_key))
        .where(~merge.non_null_key(key) | F.when(F.col("_new"), is_latest).otherwise(~F.col("_replaced")))
        .select(*TX_COLUMNS, DAY)
    )


def affected_mart_days(wh: Warehouse, touched: list, cb_ops: str | None) -> list:
    """Mart days to restate after a micro-batch: days with arrivals, plus every staged day
    of operations whose chargeback status it may have changed."""
    if not touched:
        return []
    charged = wh.spark.read.schema("operation_id string").parquet(cb_ops)
    staged = wh.transactions.read().select("operation_id", DAY)
    hits = staged.join(charged, "operation_id", "left_semi")
    days = hits.select(DAY).distinct().collect()
    return sorted(set(touched) | {r[DAY].isoformat() for r in days})


def start_staging(
    wh: Warehouse,
    arrivals: DataFrame,
    checkpoint: str,
    keep_mart: bool = False,
    available_now: bool = True,
):
    """Start the streaming staging query (and, with ``keep_mart``, the mart restatement)."""

    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    made: list[RunFolder] = []

    def on_batch(df: DataFrame, batch_id: int) -> None:
        folder = batch_folder(wh, stream, batch_id)
        is_new = not exists(wh.spark, folder.path)
        touched, cb_ops = apply_arrivals(wh, df, batch_id, stream)
        if keep_mart:
            days = affected_mart_days(wh, touched, cb_ops)
            refresh.refresh_days(wh, days, strict=False, enforce_rules=False)
        # A batch's copy is needed until the next one shows that it was committed.
        while made:
            earlier = made.pop()
            earlier.remove(earlier.path)
        if is_new:
            made.append(folder)

    writer = arrivals.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
