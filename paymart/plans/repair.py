"""Repairing staged transactions: days loaded earlier are brought back in line with the source.

Daily loads see a day once. Later the source may correct, add or delete rows of it. A repair
compares every loaded day with the source in one aggregation, replaces only the days that
differ, and restates the mart days that this changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.dates import as_date, day_of, partition_day, within_days
from paymart.operators import cleaning, constraints, mart
from paymart.operators.cleaning import REASON
from paymart.plans.refresh import refresh_days
from paymart.plans.staging import BATCH_DAY, reject_rows
from paymart.plans.warehouse import MERGED, Warehouse, seeded_warehouse
from paymart.schemas import CHARGEBACK, DAY, TRANSACTIONS, TX_COLUMNS
from paymart.sources.tables import read_table

LAST_LOADED = "2025-10-05"
# Name under which the reject table files what repairs reject.
REPAIR = "repair"
OUTCOME = "business_day date, rows_before long, added long, removed long, rows_after long, outcome string"


def _source_rows(wh: Warehouse, source: DataFrame, last, path: str) -> DataFrame:
    """The source's rows of all days up to ``last`` as staging would load them, written once to
    ``path``; the rejected ones are filed in the quarantine."""
    loaded = source.where(F.col("transaction_dt").isNull() | within_days("transaction_dt", None, last))
    conformed = cleaning.conform_transactions(
        loaded.select(*TX_COLUMNS, partition_day("transaction_dt").alias(BATCH_DAY)), required=TRANSACTIONS.not_null
    )
    conformed.withColumn("is_rejected", F.col(REASON).isNotNull()).write.partitionBy("is_rejected").parquet(path)
    written = wh.spark.read.schema(conformed.withColumn("is_rejected", F.lit(True)).schema).parquet(path)
    rejected = written.where("is_rejected")
    days = [row[0] for row in rejected.select(BATCH_DAY).distinct().collect()]
    wh.quarantine(REPAIR, TRANSACTIONS.name, reject_rows(rejected, list(TX_COLUMNS)), days)
    # Rounding may move an event of the last day into the next one, which isn't loaded yet.
    kept = written.where(~F.col("is_rejected")).select(*TX_COLUMNS).where(within_days("transaction_dt", None, last))
    return kept.distinct()


def repair_transactions(wh: Warehouse, source: DataFrame, last) -> DataFrame:
    """Make every staged day up to ``last`` hold exactly its source rows, and refresh the mart
    days concerned: those repaired, and earlier ones with operations whose chargeback came or
    went. Later days stay as they are.

    Returns one row per day: its staged rows before and after, the rows ``added`` and ``removed``
    and an ``outcome``. A day whose source rows repeat the table's key stays as it was
    (``failed``), and a day without differences isn't rewritten (``equal``)."""
    table, last = wh.transactions, as_date(last)
    wh.resume(table)
    with wh.run("repair") as run:
        new = _source_rows(wh, source, last, run.folder("source"))
        old = table.rows().where(within_days("transaction_dt", None, last))
        is_new = F.col("is_new")
        versions = new.withColumn("is_new", F.lit(1)).unionByName(old.withColumn("is_new", F.lit(0)))
        rows = versions.groupBy(*TX_COLUMNS).agg(F.sum("is_new").alias("after"), F.sum(1 - is_new).alias("before"))
        repeats = constraints.duplicate_keys(new, TRANSACTIONS.primary_key)
        failed = {row[0] for row in repeats.select(day_of("transaction_dt")).distinct().collect()}
        more = F.col("after") - F.col("before")
        per_day = rows.groupBy(day_of("transaction_dt").alias("business_day")).agg(
            F.sum("before").alias("before"),
            F.sum(F.greatest(more, F.lit(0))).alias("added"),
            F.sum(F.greatest(-more, F.lit(0))).alias("removed"),
        )
        report = []
        for day, before, added, removed in sorted(map(tuple, per_day.collect())):
            outcome = "failed" if day in failed else "repaired" if added or removed else "equal"
            if outcome == "failed":
                added = removed = 0
            report.append((day, before, added, removed, before + added - removed, outcome))
        repaired = [row[0] for row in report if row[-1] == "repaired"]
        if repaired:
            changed = rows.where((F.col("status") == CHARGEBACK) & (more != 0) & day_of("transaction_dt").isin(repaired))
            changed.select("operation_id").distinct().write.parquet(run.folder("charged"))
            table.write_scratch(table.with_day(new).where(F.col(DAY).isin(repaired)), run.folder(MERGED))
            wh.publish(table, run, repaired)
            refresh_days(wh, _mart_days(wh, run.folder("charged"), repaired), strict=False)
    return wh.spark.createDataFrame(report, OUTCOME)


def _mart_days(wh: Warehouse, charged: str, repaired: list) -> list:
    """The repaired days, and all days with payments of the operations stored in ``charged``."""
    operations = wh.spark.read.parquet(charged)
    payments = wh.transactions.read().where(mart.is_counted()).join(operations, "operation_id", "left_semi")
    return sorted({*repaired, *(row[0] for row in payments.select(DAY).distinct().collect())})


def repair_staged_transactions(spark: SparkSession, base_dir: str, last=LAST_LOADED) -> DataFrame:
    """What a repair of all staged days up to ``last`` changes, per day."""
    wh = seeded_warehouse(spark, base_dir, "repair")
    return repair_transactions(wh, read_table(spark, base_dir, "src_transactions"), last)
