"""Reports over the load steps: what conforming, de-duplication and merging do to the
source batches, computed on the whole source and staged tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.dates import as_date, round_to_second, within_days
from paymart.operators import cleaning, constraints, merge
from paymart.operators import mart as mart_ops
from paymart.operators.mart import restrict_days
from paymart.schemas import RATE_COLUMNS, TRANSACTIONS, TX_COLUMNS
from paymart.sources.tables import read_table

DayArg = str | dt.date

# Business days whose batch the upsert report merges, by default.
UPSERT_FIRST, UPSERT_LAST = "2025-09-29", "2025-10-12"


def conformed_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every source transaction row conformed to the staged types (rejects flagged)."""
    return cleaning.conform_transactions(read_table(spark, base_dir, "src_transactions"))


def conform_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source transaction rows that the staged table can hold, conformed; repeats kept."""
    kept, _ = cleaning.split_rejects(conformed_transactions(spark, base_dir))
    return kept.select(*TX_COLUMNS)


def transaction_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source transaction rows the staged table cannot hold, with the reason."""
    _, rejected = cleaning.split_rejects(conformed_transactions(spark, base_dir))
    return rejected


def conform_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source rate rows conformed to whole seconds and three-decimal rates below 100."""
    conformed = cleaning.conform_currencies(read_table(spark, base_dir, "src_currencies"))
    kept, _ = cleaning.split_rejects(conformed)
    return kept.select(*RATE_COLUMNS)


def dedup_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conformed transaction batch with exact repeats collapsed to one row."""
    return cleaning.dedup_transactions(conform_transactions(spark, base_dir))


def dedup_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conformed rate batch with exact repeats collapsed; two rates for one key both stay."""
    return cleaning.dedup_currencies(conform_currencies(spark, base_dir))


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed transaction rows that occur more than once, with their number of copies."""
    return cleaning.duplicate_groups(conform_transactions(spark, base_dir))


def row_number_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every source row numbered within its set of identical rows, by arrival time."""
    src = read_table(spark, base_dir, "src_transactions")
    return cleaning.number_by_arrival(src)


def assign_load_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every source row with a unique 64-bit tie-breaking id."""
    return cleaning.assign_load_id(read_table(spark, base_dir, "src_transactions"))


def upsert_transactions(
    spark: SparkSession, base_dir: str, first: DayArg = UPSERT_FIRST, last: DayArg = UPSERT_LAST
) -> DataFrame:
    """The staged table after merging the de-duplicated batch of ``[first, last]`` (by rounded
    time) on the merge key: matched rows replaced, others inserted, nothing deleted.

    Rounding moves an event by half a second at most, so the source is read from the day before
    on. Equal keys have equal times, so staged rows of other days aren't joined at all."""
    day_before = as_date(first) - dt.timedelta(days=1)
    source = restrict_days(read_table(spark, base_dir, "src_transactions"), "transaction_dt", day_before, last)
    kept, _ = cleaning.split_rejects(cleaning.conform_transactions(source))
    batch = restrict_days(cleaning.dedup_transactions(kept.select(*TX_COLUMNS)), "transaction_dt", first, last)
    target = read_table(spark, base_dir, "stg_transactions")
    touched = within_days("transaction_dt", first, last)
    other_days = target.where(~F.coalesce(touched, F.lit(False)))
    return other_days.unionByName(merge.upsert_transactions(target.where(touched), batch))


def upsert_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged rate table after merging the whole de-duplicated rate batch on pair and time."""
    target = read_table(spark, base_dir, "stg_currencies")
    return merge.upsert_currencies(target, dedup_currencies(spark, base_dir))


def merge_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each de-duplicated batch row flagged as matching the staged table and as changed."""
    target = read_table(spark, base_dir, "stg_transactions")
    return merge.merge_match(dedup_transactions(spark, base_dir), target)


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key values of the merged staged table held by more than one row; a
    non-empty result stops the publish."""
    merged = upsert_transactions(spark, base_dir)
    return constraints.duplicate_keys(merged, TRANSACTIONS.primary_key)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of the staged table's required columns over the rounded source rows; a
    nonzero count stops the publish."""
    src = read_table(spark, base_dir, "src_transactions")
    rounded = src.withColumn("transaction_dt", round_to_second("transaction_dt"))
    return constraints.null_counts(rounded, TRANSACTIONS.not_null)


def mart_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the full mart computation that would break its key or not-null rules."""
    tx = read_table(spark, base_dir, "stg_transactions")
    rates = read_table(spark, base_dir, "stg_currencies")
    return constraints.mart_violations(mart_ops.global_metrics(tx, rates))
