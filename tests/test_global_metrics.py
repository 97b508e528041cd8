"""The flagship mart against its reference SQL and a hand-computed case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paymart.operators import mart
from paymart.plans import mart_reports
from paymart.schemas import STG_CURRENCIES, STG_TRANSACTIONS, GLOBAL_METRICS
from paymart.sqltext import sql_text
from tests.compare import assert_same, duck, same_columns


def test_matches_reference_sql(spark, sf_mid):
    df = mart_reports.global_metrics(spark, sf_mid)
    assert same_columns(df, GLOBAL_METRICS)
    assert_same(df, duck(sf_mid), sql_text("global_metrics"))


def _ts(s):
    return dt.datetime.fromisoformat(s)


# A small staged history built for this test: accounts, codes and amounts are made up.
HAND_TX = [
    ("a", 1, 2, 420, "x", "queued", "transfer_incoming", 1000, "2022-10-01 09:00:00"),
    ("a", 1, 2, 420, "x", "done", "transfer_incoming", 1000, "2022-10-01 09:00:05"),
    ("b", 1, 3, 420, "x", "done", "sbp_outgoing", -300, "2022-10-01 10:00:00"),
    ("c", 2, 3, 420, "x", "done", "c2a_incoming", 50, "2022-10-01 23:59:59"),
    ("d", 4, 5, 430, "x", "done", "sbp_incoming", 1001, "2022-10-01 00:00:00"),
    ("d", 4, 5, 430, "x", "done", "sbp_incoming", 200, "2022-10-01 00:00:10"),
    ("e", 6, 7, 430, "x", "done", "transfer_incoming", 9000, "2022-10-01 12:00:00"),
    ("e", 6, 7, 430, "x", "chargeback", "transfer_incoming", 9000, "2022-10-03 08:00:00"),
    ("f", -1, 7, 430, "x", "done", "transfer_incoming", 700, "2022-10-01 13:00:00"),
    ("g", 8, 0, 430, "x", "done", "transfer_incoming", 700, "2022-10-01 13:10:00"),
    ("h", 8, 9, 430, "x", "done", "authorisation", 10, "2022-10-01 14:00:00"),
    ("i", 8, 9, 430, "x", "done", "c2b_partner_outgoing", -400, "2022-10-01 14:10:00"),
    ("j", 8, 9, 450, "x", "done", "c2b_partner_incoming", 500, "2022-10-01 15:00:00"),
    ("k", 8, 9, 430, "x", "done", "transfer_outgoing", -100, "2022-10-02 00:00:00"),
    ("l", None, 9, 430, "x", "done", "sbp_incoming", 600, "2022-10-01 16:00:00"),
]

HAND_RATES = [
    ("2022-10-01 00:00:00", 430, 420, "0.925"),
    ("2022-10-01 00:00:00", 430, 450, "1.700"),
    ("2022-10-01 00:00:00", 420, 430, "1.081"),
    ("2022-10-02 00:00:00", 430, 420, "0.900"),
    ("2022-09-30 00:00:00", 450, 420, "0.050"),
]


def _frames(spark, tx=HAND_TX, rates=HAND_RATES):
    t = spark.createDataFrame([r[:8] + (_ts(r[8]),) for r in tx], STG_TRANSACTIONS)
    c = spark.createDataFrame([(_ts(r[0]), r[1], r[2], Decimal(r[3])) for r in rates], STG_CURRENCIES)
    return t, c


def _rows(df):
    return sorted(
        (r.date_update.date().isoformat(), r.currency_from, str(r.amount_total), r.cnt_transactions,
         r.cnt_accounts_make_transactions, str(r.avg_transactions_per_account))
        for r in df.collect()
    )


def test_hand_computed_case(spark):
    t, c = _frames(spark)
    got = _rows(mart.global_metrics(t, c, "2022-10-01", "2022-10-03"))
    assert got == [
        ("2022-10-01", 420, "750.00", 3, 2, "1.50"),
        ("2022-10-01", 430, "1110.93", 1, 1, "1.00"),
        ("2022-10-01", 450, "500.00", 1, 1, "1.00"),
        ("2022-10-02", 430, "-90.00", 1, 1, "1.00"),
    ]


def test_two_rates_in_a_day_add_twice(spark):
    t, c = _frames(spark, rates=HAND_RATES + [("2022-10-01 12:00:00", 430, 420, "1.000")])
    got = {(r[0], r[1]): r for r in _rows(mart.global_metrics(t, c))}
    assert got[("2022-10-01", 430)][2:] == ("2311.93", 1, 1, "1.00")


def test_chargeback_not_loaded_yet(spark):
    t, c = _frames(spark, tx=[r for r in HAND_TX if r[5] != "chargeback"])
    got = {(r[0], r[1]): r for r in _rows(mart.global_metrics(t, c))}
    assert got[("2022-10-01", 430)][2:] == ("9435.93", 2, 2, "1.00")


def test_ratio_rounds_half_up(spark):
    # 201 operations from 200 accounts: 1.005 rounds up to 1.01.
    rows = [(f"op{i}", 1 + (i % 200), 5, 430, "x", "done", "sbp_incoming", 1, "2022-10-01 10:00:00") for i in range(201)]
    t, c = _frames(spark, tx=rows, rates=[])
    (got,) = _rows(mart.global_metrics(t, c))
    assert got[3:] == (201, 200, "1.01")


def test_day_filter_keeps_chargebacks_from_all_days(spark):
    t, c = _frames(spark)
    got = _rows(mart.global_metrics(t, c, "2022-10-01", "2022-10-01"))
    assert ("2022-10-01", 430, "1110.93", 1, 1, "1.00") in got
    assert all(r[0] == "2022-10-01" for r in got)


def test_plan_prunes_and_broadcasts(spark, sf_mid):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        df = mart_reports.global_metrics(spark, sf_mid, "2025-09-10", "2025-09-12")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(transaction_dt,2025-09-10T00:00)" in plan
    assert "LessThan(transaction_dt,2025-09-13T00:00)" in plan
    # Rates are joined above the aggregation of the counted rows.
    assert plan.index("LeftOuter") < plan.index("Expand") < plan.index("LeftAnti")
    assert "LeftAnti" in plan
    assert "BroadcastHashJoin" in plan or "broadcast" in plan.lower()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert df.where(F.col("date_update") < F.lit("2025-09-10").cast("timestamp_ntz")).count() == 0


def test_rows_come_in_day_and_currency_order(spark):
    tx = [(f"op{i}", 1, 5, 400 + i % 7, "x", "done", "sbp_incoming", 1, f"2022-10-0{1 + i % 5} 10:00:00") for i in range(35)]
    t, c = _frames(spark, tx=tx, rates=[])
    found = [(r.date_update, r.currency_from) for r in mart.sort_metrics(mart.global_metrics(t, c).repartition(7)).collect()]
    assert len(found) == 35 and found == sorted(found)
