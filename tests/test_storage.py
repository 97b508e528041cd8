"""Day-partitioned storage: untouched days keep their files, emptied days are cleared,
re-runs change nothing, and checks stop a publish."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paymart.operators import constraints
from paymart.plans import staging
from paymart.plans.warehouse import Warehouse, seeded_warehouse
from paymart.session import new_work_dir
from paymart.sources.tables import read_table


def _files(root):
    out = {}
    for d, _, fs in os.walk(root.removeprefix("file:")):
        for f in fs:
            if f.endswith(".parquet"):
                p = os.path.join(d, f)
                out[p] = os.stat(p).st_mtime_ns
    return out


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_delete_day_leaves_other_days_untouched(spark, sf_mid):
    wh = Warehouse(spark, new_work_dir(spark, "t-delete"))
    stg = read_table(spark, sf_mid, "stg_transactions")
    wh.transactions.write_all(wh.transactions.with_day(stg))
    before = {p: m for p, m in _files(wh.transactions.path).items() if "day=2025-09-20" not in p}
    wh.transactions.delete_day("2025-09-20")
    after = {p: m for p, m in _files(wh.transactions.path).items() if "day=2025-09-20" not in p}
    assert before == after
    assert wh.transactions.read().where(F.col("day") == F.lit(dt.date(2025, 9, 20))).count() == 0


def test_sorted_by_time_within_files(spark, sf_mid):
    wh = Warehouse(spark, new_work_dir(spark, "t-sorted"))
    wh.transactions.write_all(wh.transactions.with_day(read_table(spark, sf_mid, "stg_transactions")))
    for path in list(_files(wh.transactions.path))[:20]:
        times = [r.transaction_dt for r in spark.read.parquet(path).select("transaction_dt").collect()]
        assert times == sorted(times)


def test_staging_twice_changes_nothing(spark, sf_mid):
    wh = seeded_warehouse(spark, sf_mid, "t-twice")
    src = read_table(spark, sf_mid, "src_currencies")
    staging.stage_currencies(wh, src, "2025-10-06", "2025-10-12")
    once = spark.createDataFrame(wh.currencies.read().collect(), wh.currencies.stored_schema)
    staging.stage_currencies(wh, src, "2025-10-06", "2025-10-12")
    assert _same(once, wh.currencies.read())


def test_failed_check_publishes_nothing(spark, tmp_path):
    wh = Warehouse(spark, new_work_dir(spark, "t-fail"))
    rows = [("a", 1, 2, 430, "x", "done", "sbp_incoming", 5, dt.datetime(2022, 10, 1, 10))]
    from paymart.schemas import STG_TRANSACTIONS, SRC_TRANSACTIONS

    wh.transactions.write_all(wh.transactions.with_day(spark.createDataFrame(rows, STG_TRANSACTIONS)))
    before = _files(wh.transactions.path)
    # Same key and status, other accounts: the merge inserts it and the key repeats.
    src = spark.createDataFrame(
        [("a", 1, 3, 430, "x", "done", "sbp_incoming", 5, dt.datetime(2022, 10, 1, 10), dt.datetime(2022, 10, 1, 10))],
        SRC_TRANSACTIONS,
    )
    with pytest.raises(constraints.ConstraintViolation):
        staging.stage_transactions(wh, src, "2022-10-01", "2022-10-01")
    assert _files(wh.transactions.path) == before


def test_chargeback_index_follows_staging(spark, sf_mid):
    wh = seeded_warehouse(spark, sf_mid, "t-index")
    src = read_table(spark, sf_mid, "src_transactions")
    staging.stage_transactions(wh, src, "2025-10-06", "2025-10-12")
    expected = wh.transactions.read().where(F.col("status") == "chargeback").select("operation_id", "transaction_dt", "day")
    assert _same(wh.chargebacks.read(), expected)
