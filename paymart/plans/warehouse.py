"""The stored tables the daily jobs maintain, under one root folder:

* ``transactions/day=.../``  staged transaction events, partitioned by event day;
* ``currencies/day=.../``    staged exchange rates, partitioned by update day;
* ``global_metrics/day=.../`` the mart, one partition per business day;
* ``chargeback_index/day=.../`` operation and time of every staged chargeback event, kept
  by staging so that a mart refresh reads it instead of scanning all staged history;
* ``rejected_data/load_name=.../table_name=.../business_day=.../`` quarantined input rows of
  all loads with a reason; a load replaces only what it rejected itself before;
* ``_scratch/``              intermediate copies of runs that are going on or were stopped;
* ``_publishing/``           notes of publishes that are going on (see ``operators.run_files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.functions.dates import as_date
from paymart.operators import run_files
from paymart.operators.run_files import PublishNote, RunFolder
from paymart.operators.storage import DayTable, PartitionedTable, partition_values
from paymart.schemas import CHARGEBACK, CHARGEBACK_EVENTS, CURRENCIES, MART, TRANSACTIONS
from paymart.session import new_work_dir
from paymart.sources.tables import read_table

# Folder of a run that holds the new content of the days it is about to publish.
MERGED = "merged"

REJECT_ROW = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw_record", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)
REJECT_PARTITIONS = (
    T.StructField("load_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("business_day", T.DateType()),
)


class Warehouse:
    """Staged tables, mart and quarantine of one deployment, rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.transactions = DayTable(spark, f"{self.root}/transactions", TRANSACTIONS)
        self.currencies = DayTable(spark, f"{self.root}/currencies", CURRENCIES)
        self.mart = DayTable(spark, f"{self.root}/global_metrics", MART)
        self.chargebacks = DayTable(spark, f"{self.root}/chargeback_index", CHARGEBACK_EVENTS)
        self.rejects = PartitionedTable(
            spark, f"{self.root}/rejected_data", REJECT_ROW, REJECT_PARTITIONS, sort_columns=("source_file", "line_no")
        )

    def run(self, label: str) -> RunFolder:
        """A folder for one run's intermediate tables, removed at the end of its ``with`` block."""
        return RunFolder(self.spark, self.root, label)

    def publish(self, target: DayTable, run: RunFolder, days, progress=lambda point: None) -> None:
        """Replace ``days`` of ``target`` with the copy the run wrote to its folder ``MERGED``,
        and the chargeback index with them. ``progress`` is called with ``noted``, ``replaced``
        and ``published``; a stop at any of these points is made good by :meth:`resume`."""
        days = [as_date(d) for d in days]
        note = PublishNote(run, target.spec.name)
        note.write([d.isoformat() for d in days])
        progress("noted")
        self._replace_days(target, run.folder(MERGED), days, run, progress)
        note.remove()
        progress("published")

    def _replace_days(self, target: DayTable, merged: str, days, run: RunFolder, progress=lambda point: None) -> None:
        target.publish_days(merged, days)
        progress("replaced")
        if target is self.transactions:
            staged = self.spark.read.schema(target.stored_schema).parquet(merged)
            self.reindex_chargebacks(staged, days, run.folder("chargeback-index"))

    def resume(self, target: DayTable) -> None:
        """Complete publishes of ``target`` that an earlier run left half-way when it stopped."""
        for note, stopped_run, days in run_files.unfinished(self.spark, self.root, target.spec.name):
            with self.run(f"{target.spec.name}-resume") as run:
                self._replace_days(target, f"{stopped_run}/{MERGED}", [as_date(d) for d in days], run)
            run_files.settle(self.spark, note)

    def quarantine(self, load_name: str, table_name: str, rejected: DataFrame, days) -> None:
        """File the rejects of one load of ``table_name`` over ``days``. What the same load
        rejected there before is replaced; rejects of other loads stay."""
        stored = f"{self.rejects.path}/load_name={load_name}/table_name={table_name}"
        before = partition_values(self.spark, stored, "business_day") & {as_date(d).isoformat() for d in days}
        self.rejects.write_partitions(
            rejected.select("*", F.lit(load_name).alias("load_name"), F.lit(table_name).alias("table_name"))
        )
        if before:
            now = {r[0].isoformat() for r in rejected.select("business_day").distinct().collect()}
            for day in sorted(before - now):
                self.rejects.clear((load_name, table_name, day))

    def seed(self, transactions: DataFrame | None, currencies: DataFrame | None, days=None) -> None:
        """Store existing staged tables in the day-partitioned layout (a one-time load);
        either may be omitted when a job does not need it. With ``days``, only the staged
        rows of those days are stored, while the chargeback index still covers every day;
        that is enough for runs that touch only those days and report the mart."""
        if transactions is not None:
            if days is None:
                self.transactions.write_all(self.transactions.with_day(transactions))
                self.rebuild_chargeback_index()
            else:
                rows = self.transactions.with_day(transactions)
                self.transactions.write_all(rows.where(F.col("day").isin(list(days))))
                self.chargebacks.write_all(chargeback_events(rows))
        if currencies is not None:
            rates = self.currencies.with_day(currencies)
            self.currencies.write_all(rates if days is None else rates.where(F.col("day").isin(list(days))))

    def rebuild_chargeback_index(self) -> None:
        """Recompute the chargeback index from the whole staged table. Each staged file holds
        one day, so the index is written file by file, without a shuffle."""
        self.chargebacks.write_all(chargeback_events(self.transactions.read()), rebalance=False)

    def reindex_chargebacks(self, staged_days: DataFrame, days, scratch: str) -> None:
        """Replace the index partitions of ``days`` with the chargebacks of ``staged_days``
        (the new day-partitioned content of those staged days, read from its files); a day
        left without any is emptied."""
        self.chargebacks.write_scratch(chargeback_events(staged_days), scratch, rebalance=False)
        self.chargebacks.publish_days(scratch, days)

    def chargeback_operations(self) -> DataFrame:
        """Operations with a chargeback event on any staged day."""
        return self.chargebacks.read().select("operation_id").distinct()

    def rejected(self) -> DataFrame:
        """The quarantine, with table name and business day as columns."""
        return self.rejects.read().select(
            "load_name", "table_name", "business_day", "source_file", "line_no", "raw_record", "reason", "detail"
        )


def chargeback_events(staged: DataFrame) -> DataFrame:
    """Chargeback events (status exactly 'chargeback') of staged rows carrying ``day``."""
    return staged.where(F.col("status") == CHARGEBACK).select("operation_id", "transaction_dt", "day")


def seeded_warehouse(
    spark: SparkSession,
    base_dir: str,
    label: str,
    tables: tuple[str, ...] = ("transactions", "currencies"),
    days=None,
) -> Warehouse:
    """A new warehouse in a fresh folder under the shared checkpoint folder, holding the
    staged tables (of ``tables``, and only ``days`` of them when given) found under
    ``base_dir``."""
    wh = Warehouse(spark, new_work_dir(spark, label))
    wh.seed(
        read_table(spark, base_dir, "stg_transactions") if "transactions" in tables else None,
        read_table(spark, base_dir, "stg_currencies") if "currencies" in tables else None,
        days=days,
    )
    return wh
