"""Staging many days at once with the result of staging them one after another.

Each day's batch is a run of its own: it replaces and inserts rows, and is left out when the
table would then repeat its primary key. Runs of different days meet only at midnight: an
event of the last half second of a day is rounded to the first second of the next one. Such
rows are called carried. So for every stored or new row it is enough to know whether the
carried rows and the day's own rows hold its merge key; one aggregation then tells for each
day how it ends, whether the day before was staged or not. The days are settled in order
from these few flags, without a job for each day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.dates import day_of
from paymart.operators import merge
from paymart.schemas import TableSpec

CARRIED = "_carried"


@dataclass
class RunOutcome:
    """Days whose run fails, and days whose rows the other runs change."""

    failed: list[dt.date]
    touched: list[dt.date]


def _is_carried(spec: TableSpec, batch_day: str):
    return day_of(spec.time_column) != F.col(batch_day)


def _deal(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` dealt to tasks by the columns that the merge key and the primary key share, so
    that grouping by either key, or by whole rows, needs no further shuffle."""
    return rows.repartition(*[c for c in spec.merge_key if c in spec.primary_key])


def deduplicate_runs(batch: DataFrame, spec: TableSpec, batch_day: str) -> DataFrame:
    """One row of each set of equal rows within each day's batch."""
    return _deal(batch.select(*spec.columns, batch_day), spec).dropDuplicates([*spec.columns, batch_day])


def check_runs(current: DataFrame, batch: DataFrame, spec: TableSpec, batch_day: str, days: list[dt.date]) -> RunOutcome:
    """Which of ``days`` would fail when the rows of ``batch`` are merged into ``current`` day
    by day. ``batch`` has been through :func:`deduplicate_runs`."""
    key, primary = list(spec.merge_key), list(spec.primary_key)
    columns = list(dict.fromkeys([*key, *primary]))
    new = batch.select(*columns, _is_carried(spec, batch_day).alias(CARRIED))
    stored_rows = _deal(current.select(*columns), spec).withColumn(CARRIED, F.lit(None).cast("boolean"))
    same_key = Window.partitionBy(*key)
    flagged = (
        stored_rows.unionByName(new)
        .withColumn("_by_carried", merge.non_null_key(key) & F.bool_or(CARRIED).over(same_key))
        .withColumn("_by_own", merge.non_null_key(key) & F.bool_or(~F.col(CARRIED)).over(same_key))
    )
    stored, carried, own = F.col(CARRIED).isNull(), F.col(CARRIED), ~F.col(CARRIED)
    by_carried, by_own = F.coalesce("_by_carried", F.lit(False)), F.coalesce("_by_own", F.lit(False))

    def count(condition):
        return F.count_if(F.coalesce(condition, F.lit(False)))

    per_key = flagged.groupBy(*primary).agg(
        # Rows of the key after the run of the day before alone, of this day alone, of both.
        count((stored & ~by_carried) | carried).alias("_before"),
        count((stored & ~by_own) | own).alias("_alone"),
        count((stored & ~by_carried & ~by_own) | (carried & ~by_own) | own).alias("_both"),
        count(carried).alias("_carried_rows"),
        count(own).alias("_own_rows"),
    )
    per_day = per_key.groupBy(day_of(spec.time_column).alias("day")).agg(
        F.max("_before").alias("before"),
        F.max("_alone").alias("alone"),
        F.max("_both").alias("both"),
        F.max("_carried_rows").alias("carried"),
        F.max("_own_rows").alias("own"),
    )
    found = {r.day: r for r in per_day.collect()}
    failed, touched = [], set()
    previous_staged = False
    for day in sorted(days):
        today, tomorrow = found.get(day), found.get(day + dt.timedelta(days=1))
        repeats = today is not None and (today.both if previous_staged else today.alone) > 1
        repeats = repeats or (tomorrow is not None and tomorrow.carried > 0 and tomorrow.before > 1)
        previous_staged = not repeats
        if repeats:
            failed.append(day)
            continue
        if today is not None and today.own:
            touched.add(day)
        if tomorrow is not None and tomorrow.carried:
            touched.add(day + dt.timedelta(days=1))
    return RunOutcome(failed, sorted(touched))


def merge_runs(current: DataFrame, batch: DataFrame, spec: TableSpec, batch_day: str) -> DataFrame:
    """``current`` after merging the runs in ``batch`` in day order: where a carried row and a
    row of the day itself share a merge key, the later run's row stays."""
    run = F.when(_is_carried(spec, batch_day), 1).otherwise(2)
    rows = (
        _deal(current.select(*spec.columns), spec)
        .withColumn("_run", F.lit(0))
        .unionByName(batch.withColumn("_run", run).select(*spec.columns, "_run"))
    )
    last_run = F.max("_run").over(Window.partitionBy(*spec.merge_key))
    kept = rows.withColumn("_last_run", last_run).where(
        ~merge.non_null_key(spec.merge_key) | (F.col("_run") == F.col("_last_run"))
    )
    return kept.select(*spec.columns)
