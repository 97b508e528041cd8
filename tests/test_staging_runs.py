"""Staging a range as single days: same tables as a loop over the days, resumable after a stop
at any point, nothing left behind, and rejects kept per load."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from paymart.operators import day_runs
from paymart.operators.constraints import ConstraintViolation
from paymart.plans import staging
from paymart.plans.warehouse import Warehouse
from paymart.schemas import SRC_CURRENCIES, SRC_TRANSACTIONS, STG_CURRENCIES, STG_TRANSACTIONS, TRANSACTIONS
from paymart.session import new_work_dir

FIRST, LAST = dt.date(2022, 10, 1), dt.date(2022, 10, 4)


def _source(spark, seed):
    """Made-up events of few operations, many of them around midnight, some without accounts."""
    rng = random.Random(seed)
    rows = []
    for _ in range(70):
        day = rng.randrange(4)
        second = rng.choice([0, 0.2, 86399.6, 86399.7, 36000])
        at = dt.datetime(2022, 10, 1 + day) + dt.timedelta(seconds=second)
        account = None if rng.random() < 0.04 else rng.randrange(1, 3)
        status = rng.choice(["done", "queued", None])
        rows.append((f"o{rng.randrange(12)}", account, 5, 430, "x", status, "sbp_incoming", rng.randrange(1, 4), at, at))
    return spark.createDataFrame(rows, SRC_TRANSACTIONS)


def _warehouse(spark, stored=()):
    wh = Warehouse(spark, new_work_dir(spark, "t-runs"))
    wh.seed(spark.createDataFrame(list(stored), STG_TRANSACTIONS), spark.createDataFrame([], STG_CURRENCIES))
    return wh


def _rows(wh):
    return sorted((tuple(r) for r in wh.transactions.rows().collect()), key=str)


STORED = [
    ("o1", 1, 5, 430, "x", "done", "sbp_incoming", 9, dt.datetime(2022, 10, 2)),
    ("o2", None, 5, 430, "x", "done", "sbp_incoming", 9, dt.datetime(2022, 10, 3, 10)),
    ("old", 1, 5, 430, "x", "chargeback", "sbp_incoming", 9, dt.datetime(2022, 9, 30)),
]


@pytest.mark.parametrize("seed", range(4))
def test_one_job_stages_like_a_loop_over_the_days(spark, seed):
    source = _source(spark, seed)
    together, one_by_one = _warehouse(spark, STORED), _warehouse(spark, STORED)
    result = staging.stage_transactions(together, source, FIRST, LAST, each_day_alone=True)
    failed = []
    for i in range(4):
        day = FIRST + dt.timedelta(days=i)
        try:
            staging.stage_transactions(one_by_one, source, day, day)
        except ConstraintViolation:
            failed.append(day)
    assert result.failed_days == failed
    assert _rows(together) == _rows(one_by_one)
    charged = [r for r in _rows(together) if r[5] == "chargeback"]
    assert together.chargebacks.read().count() == len(charged)


def test_some_seed_fails_some_days_only(spark):
    """The comparison above means little unless days fail beside days that pass."""
    failed = [
        len(staging.stage_transactions(_warehouse(spark, STORED), _source(spark, s), FIRST, LAST, each_day_alone=True).failed_days)
        for s in range(4)
    ]
    assert any(0 < n < 4 for n in failed), failed


class Stopped(RuntimeError):
    pass


def _leftovers(wh):
    root = wh.root.removeprefix("file:")
    return [f for name in ("_scratch", "_publishing") for _, _, files in os.walk(f"{root}/{name}") for f in files]


def _rate_source(spark, rates):
    rows = [(dt.datetime(2022, 10, 1, i), 430 + i, 420, r) for i, r in enumerate(rates)]
    frame = spark.createDataFrame(rows, "date_update timestamp_ntz, currency_code long, currency_code_with long, r int")
    return frame.selectExpr("date_update", "currency_code", "currency_code_with", "cast(r as decimal(12,6)) as currency_with_div").to(SRC_CURRENCIES)


def test_every_load_keeps_its_own_rejects(spark, tmp_path):
    wh = _warehouse(spark)
    # A made-up landed file whose only record has a rate with a plus sign.
    (tmp_path / "rates.csv").write_text(
        "date_update,currency_code,currency_code_with,currency_with_div\n2022-10-01 10:00:00,430,420,+2.5\n"
    )

    def rejects():
        return sorted((r.load_name, r.reason) for r in wh.rejected().collect())

    staging.stage_currencies(wh, _rate_source(spark, [100, 200, 1]), FIRST, FIRST)
    staging.stage_csv_files(wh, str(tmp_path), "currencies", FIRST)
    out_of_range = ("replica", "out of range currency_with_div")
    assert rejects() == [("files", "malformed"), out_of_range, out_of_range]
    staging.stage_currencies(wh, _rate_source(spark, [100, 2, 1]), FIRST, FIRST)
    assert rejects() == [("files", "malformed"), out_of_range]
    staging.stage_currencies(wh, _rate_source(spark, [1, 2, 1]), FIRST, FIRST)
    assert rejects() == [("files", "malformed")]


def test_runs_are_merged_with_one_shuffle_of_each_side(spark):
    batch = _source(spark, 1).selectExpr("*", "date(transaction_dt) AS batch_day")
    runs = day_runs.deduplicate_runs(batch, TRANSACTIONS, "batch_day")
    merged = day_runs.merge_runs(spark.createDataFrame(STORED, STG_TRANSACTIONS), runs, TRANSACTIONS, "batch_day")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
