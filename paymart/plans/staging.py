"""Daily staging of the source tables: conform, quarantine, de-duplicate, upsert, check, write.

One run handles any range of business days in one set-based job. The batch is written once
to the run's own folder (kept and rejected rows in separate partitions), so the source
is scanned once; only the days the kept rows fall on are read from the staged table,
merged and rewritten. Nothing is published before the merged days have passed the
primary-key and not-null checks.

A range can be staged as one run, which succeeds or fails as a whole, or with each day as a
run of its own (:func:`stage_days`), so that one bad day does not hold up the others.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.dates import as_date, date_range, partition_day
from paymart.operators import cleaning, constraints, day_runs, merge
from paymart.operators.cleaning import REASON
from paymart.operators.run_files import RunFolder
from paymart.operators.storage import DayTable, partition_values
from paymart.plans.warehouse import MERGED, Warehouse
from paymart.schemas import CURRENCIES, DAY, RATE_COLUMNS, TRANSACTIONS, TX_COLUMNS, TableSpec
from paymart.sources import csv_files, landing
from paymart.sources.extract import extract_days

log = logging.getLogger(__name__)

KIND = "row_kind"
BATCH_DAY = "batch_day"

# Names under which the reject table files the rejects of the two feeds.
REPLICA, FILES = "replica", "files"

Progress = Callable[[str], None]


@dataclass
class StageResult:
    """What a staging run did."""

    table: str
    touched_days: list[dt.date] = field(default_factory=list)
    failed_days: list[dt.date] = field(default_factory=list)
    published: bool = False
    error: str | None = None


def reject_rows(rejected: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Quarantine rows: the raw record as JSON when it came from a table, or as text when it
    came from a file; with its reason, and for malformed records what was wrong with them."""

    def given(name: str, spark_type: str) -> F.Column:
        return F.col(name) if name in rejected.columns else F.lit(None).cast(spark_type)

    raw = F.col("raw_record") if "raw_record" in rejected.columns else F.to_json(F.struct(*raw_columns))
    return rejected.select(
        given("source_file", "string").alias("source_file"),
        given("line_no", "int").alias("line_no"),
        raw.alias("raw_record"),
        F.col(REASON).alias("reason"),
        given(landing.PARSE_REASON, "string").alias("detail"),
        F.col(BATCH_DAY).alias("business_day"),
    )


def _no_progress(point: str) -> None:
    return None


@dataclass
class _Landed:
    """A batch written to the run's folder, and the days its kept rows fall on."""

    kept: DataFrame
    touched: list[dt.date]
    quarantined: Future | None


def _land(
    wh: Warehouse, run: RunFolder, spec: TableSpec, conformed: DataFrame, batch_day: F.Column, load_name: str, days
) -> _Landed:
    """Write the conformed batch once and start filing its rejects, which depend on nothing
    else, beside the merge."""
    path = run.folder("batch")
    extra = [c for c in ("source_file", "line_no", "raw_record", landing.PARSE_REASON) if c in conformed.columns]
    landed = (
        conformed.withColumn(BATCH_DAY, batch_day)
        .withColumn(DAY, partition_day(spec.time_column))
        .withColumn(KIND, F.when(F.col(REASON).isNull(), "kept").otherwise("rejected"))
        .select(*spec.columns, *extra, REASON, BATCH_DAY, KIND, DAY)
    )
    landed.write.partitionBy(KIND, DAY).parquet(path)
    # The schema is given because a range without source rows leaves no file to infer it from.
    batch = wh.spark.read.schema(landed.schema).parquet(path)
    if days is None:
        days = [r[0] for r in batch.select(BATCH_DAY).distinct().collect()]
    rejected = reject_rows(batch.where(F.col(KIND) == "rejected"), list(spec.columns))
    pool = ThreadPoolExecutor(max_workers=1)
    quarantined = pool.submit(wh.quarantine, load_name, spec.name, rejected, days)
    pool.shutdown(wait=False)
    touched = sorted(as_date(v) for v in partition_values(wh.spark, f"{path}/{KIND}=kept", DAY))
    return _Landed(batch.where(F.col(KIND) == "kept").select(*spec.columns, BATCH_DAY), touched, quarantined)


def stage_batch(
    wh: Warehouse,
    target: DayTable,
    spec: TableSpec,
    conformed: DataFrame,
    batch_day: F.Column,
    load_name: str,
    days=None,
    progress: Progress = _no_progress,
) -> StageResult:
    """Stage a conformed batch as one run (a ``reject_reason`` column marks rows to quarantine).

    ``batch_day`` is the business day a row was extracted for, used to file its rejects under
    ``load_name``; ``days`` are all business days of the load, found from the batch when not
    given. When the merged table would break its key, the staged table stays as it was and
    :class:`~paymart.operators.constraints.ConstraintViolation` is raised.

    ``progress`` is called with ``<table>:landed``, ``:checked`` (new days written and checked,
    nothing published yet), ``:noted``, ``:replaced`` and ``:published``."""
    wh.resume(target)
    result = StageResult(spec.name)
    with wh.run(spec.name) as run:
        landed = _land(wh, run, spec, conformed, batch_day, load_name, days)
        progress(f"{spec.name}:landed")
        try:
            result.touched_days = landed.touched
            if landed.touched:
                batch = cleaning.deduplicate(landed.kept, spec.columns)
                current = target.read_days(landed.touched).select(*spec.columns)
                merged = target.with_day(merge.upsert(current, batch, spec.merge_key))
                staged = target.write_scratch(merged, run.folder(MERGED))
                constraints.require_valid(staged, spec.primary_key, spec.not_null, f"staged {spec.name}")
                progress(f"{spec.name}:checked")
                wh.publish(target, run, landed.touched, lambda point: progress(f"{spec.name}:{point}"))
                result.published = True
        except constraints.ConstraintViolation as exc:
            log.error("staging %s stopped before publishing: %s", spec.name, exc)
            raise
        finally:
            landed.quarantined.result()
    return result


def stage_days(
    wh: Warehouse,
    target: DayTable,
    spec: TableSpec,
    conformed: DataFrame,
    batch_day: F.Column,
    load_name: str,
    days: list[dt.date],
    progress: Progress = _no_progress,
) -> StageResult:
    """Stage a conformed batch as if each of ``days`` had been staged by a run of its own, in
    day order, but in one job. Days whose run would have broken the table's key are left out
    and listed in ``failed_days``; the others are staged. Arguments as in :func:`stage_batch`."""
    wh.resume(target)
    result = StageResult(spec.name)
    with wh.run(spec.name) as run:
        landed = _land(wh, run, spec, conformed, batch_day, load_name, days)
        progress(f"{spec.name}:landed")
        try:
            if landed.touched:
                batch = day_runs.deduplicate_runs(landed.kept, spec, BATCH_DAY)
                current = target.read_days(landed.touched).select(*spec.columns)
                outcome = day_runs.check_runs(current, batch, spec, BATCH_DAY, days)
                result.failed_days, result.touched_days = outcome.failed, outcome.touched
            if result.failed_days:
                log.error("%s: days left as they were, their keys repeat: %s", spec.name, result.failed_days)
            if result.touched_days:
                current = target.read_days(result.touched_days).select(*spec.columns)
                good = batch.where(~F.col(BATCH_DAY).isin(result.failed_days))
                merged = day_runs.merge_runs(current, good, spec, BATCH_DAY)
                target.write_scratch(target.with_day(merged), run.folder(MERGED))
                progress(f"{spec.name}:checked")
                wh.publish(target, run, result.touched_days, lambda point: progress(f"{spec.name}:{point}"))
                result.published = True
        finally:
            landed.quarantined.result()
    return result


def stage_transactions(
    wh: Warehouse, source: DataFrame, first, last, progress: Progress = _no_progress, each_day_alone: bool = False
) -> StageResult:
    """Stage the source transaction events of business days ``[first, last]``, as one run or
    with each day as a run of its own."""
    batch = extract_days(source, "transaction_dt", first, last, TX_COLUMNS).withColumn("_raw_dt", F.col("transaction_dt"))
    conformed = cleaning.conform_transactions(batch, required=TRANSACTIONS.not_null)
    stage = stage_days if each_day_alone else stage_batch
    day = F.col("_raw_dt").cast("date")
    return stage(wh, wh.transactions, TRANSACTIONS, conformed, day, REPLICA, date_range(first, last), progress=progress)


def stage_currencies(
    wh: Warehouse, source: DataFrame, first, last, progress: Progress = _no_progress, each_day_alone: bool = False
) -> StageResult:
    """Stage the source rate updates of business days ``[first, last]``, as one run or with
    each day as a run of its own."""
    batch = extract_days(source, "date_update", first, last, RATE_COLUMNS).withColumn("_raw_dt", F.col("date_update"))
    conformed = cleaning.conform_currencies(batch)
    stage = stage_days if each_day_alone else stage_batch
    day = F.col("_raw_dt").cast("date")
    return stage(wh, wh.currencies, CURRENCIES, conformed, day, REPLICA, date_range(first, last), progress=progress)


def conform_parsed(parsed: DataFrame, table: str) -> DataFrame:
    """Conform parsed file records; records that did not parse are rejected as malformed."""
    if table == TRANSACTIONS.name:
        conformed = cleaning.conform_transactions(parsed, required=TRANSACTIONS.not_null)
    else:
        conformed = cleaning.conform_currencies(parsed)
    malformed = F.when(F.col(landing.PARSE_REASON).isNotNull(), F.lit("malformed"))
    return conformed.withColumn(REASON, F.coalesce(malformed, F.col(REASON)))


def stage_csv_files(wh: Warehouse, path: str, table: str, business_day, load_name: str = FILES) -> StageResult:
    """Stage CSV chunk files of ``table`` landed under ``path`` for ``business_day``: parse
    with the strict field rules (malformed records go to quarantine with the raw text),
    then conform, de-duplicate and upsert as for the replica. Loads of the same day keep
    their rejects apart when they are given different names."""
    target, spec = (wh.transactions, TRANSACTIONS) if table == TRANSACTIONS.name else (wh.currencies, CURRENCIES)
    day = as_date(business_day)
    with wh.run(f"{table}-files") as run:
        # Written once, so that later steps see the full parse.
        csv_files.load_chunks(wh.spark, path, table).write.parquet(run.folder("parsed"))
        parsed = wh.spark.read.parquet(run.folder("parsed"))
        return stage_batch(wh, target, spec, conform_parsed(parsed, table), F.lit(day), load_name, [day])
