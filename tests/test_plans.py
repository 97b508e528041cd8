"""Physical plans: filters reach the scan, day partitions are pruned, chargebacks are an
anti join, rates are broadcast, and no Python function runs on the mart path."""

from __future__ import annotations

import datetime as dt

from paymart.operators import mart
from paymart.plans import load_reports
from paymart.plans.warehouse import seeded_warehouse
from paymart.sources.extract import slice_predicates, time_slices


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refresh_plan_prunes_day_partitions(spark, sf_mid):
    wh = seeded_warehouse(spark, sf_mid, "t-plan")
    df = mart.global_metrics(wh.transactions.read(), wh.currencies.read(), "2025-09-20", "2025-09-21",
                             chargebacks=wh.chargeback_operations())
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "LeftAnti" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "chargeback_index" in plan


def test_jdbc_slices_are_disjoint_and_cover_the_range():
    slices = time_slices("2025-10-06", "2025-10-07", 24)
    assert slices[0][0] == dt.datetime(2025, 10, 6) and slices[-1][1] == dt.datetime(2025, 10, 8)
    assert all(a[1] == b[0] for a, b in zip(slices, slices[1:]))
    assert len(slices) == 48
    preds = slice_predicates("transaction_dt", "2025-10-06", "2025-10-06", 4)
    assert len(preds) == 4 and all(">=" in p and "<" in p for p in preds)


def test_reading_days_lists_only_their_folders(spark, sf_mid):
    wh = seeded_warehouse(spark, sf_mid, "t-days")
    days = [dt.date(2025, 9, 20), dt.date(2025, 9, 22)]
    df = wh.transactions.read_days(days)
    files = df.inputFiles()
    assert files and all("day=2025-09-20/" in f or "day=2025-09-22/" in f for f in files)
    assert {r.day for r in df.select("day").distinct().collect()} == set(days)
    assert wh.transactions.read_days([dt.date(1999, 1, 1)]).count() == 0


def test_upserting_reads_and_joins_only_the_batchs_days(spark, sf_mid):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        plan = _plan(load_reports.upsert_transactions(spark, sf_mid, "2025-10-01", "2025-10-03"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    bounds = ["GreaterThanOrEqual(transaction_dt,{}T00:00), LessThan(transaction_dt,2025-10-04T00:00)".format(day)
              for day in ("2025-10-01", "2025-09-30")]
    joined = plan[plan.index("LeftAnti"):]
    assert joined.count(bounds[0]) == 1 and joined.count(bounds[1]) >= 1
