"""Edge cases of staging and refresh, run through the jobs on small made-up inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paymart.operators.constraints import ConstraintViolation
from paymart.plans import staging
from paymart.plans.warehouse import Warehouse
from paymart.schemas import SRC_CURRENCIES, SRC_TRANSACTIONS, STG_CURRENCIES, STG_TRANSACTIONS
from paymart.session import new_work_dir

DAY = dt.date(2022, 10, 1)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _src(spark, rows):
    # Made-up source events: (operation, from, to, currency, status, type, amount, time).
    full = [(o, f, t, c, "x", s, ty, a, _ts(ts), _ts(ts)) for o, f, t, c, s, ty, a, ts in rows]
    return spark.createDataFrame(full, SRC_TRANSACTIONS)


def _empty_wh(spark):
    wh = Warehouse(spark, new_work_dir(spark, "t-edge"))
    wh.seed(spark.createDataFrame([], STG_TRANSACTIONS), spark.createDataFrame([], STG_CURRENCIES))
    return wh


def _rows(wh):
    return sorted((r.operation_id, r.status, r.amount) for r in wh.transactions.rows().collect())


def test_two_statuses_in_one_second_load_once_and_reload_the_same(spark):
    wh = _empty_wh(spark)
    src = _src(spark, [
        ("a", 1, 2, 430, "queued", "sbp_incoming", 5, "2022-10-01 10:00:00"),
        ("a", 1, 2, 430, "done", "sbp_incoming", 5, "2022-10-01 10:00:00.200"),
    ])
    staging.stage_transactions(wh, src, DAY, DAY)
    first = _rows(wh)
    staging.stage_transactions(wh, src, DAY, DAY)
    assert first == _rows(wh) == [("a", "done", 5), ("a", "queued", 5)]


def test_status_corrected_by_a_later_load(spark):
    wh = _empty_wh(spark)
    staging.stage_transactions(wh, _src(spark, [("a", 1, 2, 430, "queued", "sbp_incoming", 5, "2022-10-01 10:00:00")]), DAY, DAY)
    staging.stage_transactions(wh, _src(spark, [("a", 1, 2, 430, "done", "sbp_incoming", 7, "2022-10-01 10:00:00")]), DAY, DAY)
    assert _rows(wh) == [("a", "done", 7)]


def test_null_account_reloaded_breaks_the_key_and_changes_nothing(spark):
    wh = _empty_wh(spark)
    src = _src(spark, [("l", None, 9, 430, "done", "sbp_incoming", 600, "2022-10-01 16:00:00")])
    staging.stage_transactions(wh, src, DAY, DAY)
    before = _rows(wh)
    with pytest.raises(ConstraintViolation):
        staging.stage_transactions(wh, src, DAY, DAY)
    assert _rows(wh) == before == [("l", "done", 600)]


def test_rejects_are_quarantined_with_reasons(spark):
    wh = _empty_wh(spark)
    src = _src(spark, [
        ("a" * 61, 1, 2, 430, "done", "sbp_incoming", 5, "2022-10-01 10:00:00"),
        ("b", 1, 2, 430, "done", "sbp_incoming", 5, "2022-10-01 11:00:00"),
    ])
    staging.stage_transactions(wh, src, DAY, DAY)
    rej = wh.rejected().collect()
    assert len(rej) == 1 and "operation_id" in rej[0].reason and rej[0].table_name == "transactions"
    assert _rows(wh) == [("b", "done", 5)]


def test_rate_out_of_range_rejected_and_extra_digits_rounded(spark):
    wh = _empty_wh(spark)
    t = _ts("2022-10-01 00:00:00")
    src = spark.createDataFrame([(t, 430, 420, Decimal("100.0")), (t, 431, 420, Decimal("0.9255"))], SRC_CURRENCIES)
    staging.stage_currencies(wh, src, DAY, DAY)
    assert [(r.currency_code, r.currency_with_div) for r in wh.currencies.rows().collect()] == [(431, Decimal("0.926"))]
    assert [r.table_name for r in wh.rejected().collect()] == ["currencies"]


def test_rounding_over_midnight_stages_under_the_next_day(spark):
    wh = _empty_wh(spark)
    staging.stage_transactions(wh, _src(spark, [("a", 1, 2, 430, "done", "sbp_incoming", 5, "2022-10-01 23:59:59.600")]), DAY, DAY)
    days = [r.day for r in wh.transactions.read().collect()]
    assert days == [dt.date(2022, 10, 2)]


def test_stage_from_csv_files_quarantines_malformed_records(spark, tmp_path):
    import os

    wh = _empty_wh(spark)
    path = str(tmp_path / "landed")
    os.makedirs(path)
    # A made-up landed file: one good record, one with a bad amount.
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt\n")
        fh.write("a,1,2,430,x,done,sbp_incoming,5,2022-10-01 10:00:00.400\n")
        fh.write("b,1,2,430,x,done,sbp_incoming,n/a,2022-10-01 11:00:00\n")
    staging.stage_csv_files(wh, path, "transactions", DAY)
    assert _rows(wh) == [("a", "done", 5)]
    rej = wh.rejected().collect()
    assert len(rej) == 1 and rej[0].raw_record.startswith("b,")
    assert rej[0].reason == "malformed" and "amount" in rej[0].detail
