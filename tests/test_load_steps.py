"""Invariants and edge cases of the load steps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymart.operators import cleaning, constraints, merge
from paymart.plans import load_reports
from paymart.schemas import SRC_CURRENCIES, SRC_TRANSACTIONS, STG_TRANSACTIONS, TX_COLUMNS
from paymart.sources.tables import read_table


def _tx(spark, rows, schema=SRC_TRANSACTIONS):
    return spark.createDataFrame(rows, schema)


def _row(op="o1", frm=1, to=2, cur=430, status="done", ts="2022-10-01 10:00:00", amount=5, rep=None, country="x"):
    t = dt.datetime.fromisoformat(ts) if ts else None
    r = dt.datetime.fromisoformat(rep) if rep else t
    return (op, frm, to, cur, country, status, "sbp_incoming", amount, t, r)


def test_load_ids_are_unique_and_rows_unchanged(spark, sf_mid):
    df = load_reports.assign_load_id(spark, sf_mid)
    src = read_table(spark, sf_mid, "src_transactions")
    assert df.select("load_id").distinct().count() == df.count() == src.count()
    assert df.where(F.col("load_id").isNull()).count() == 0
    assert df.drop("load_id").exceptAll(src).count() == 0


def test_rounding_half_up_moves_to_next_day(spark):
    rows = [_row(ts="2022-10-01 23:59:59.600"), _row(op="o2", ts="2022-10-01 10:00:00.499999")]
    out = {r.operation_id: r.transaction_dt for r in cleaning.conform_transactions(_tx(spark, rows)).collect()}
    assert out["o1"] == dt.datetime(2022, 10, 2, 0, 0, 0)
    assert out["o2"] == dt.datetime(2022, 10, 1, 10, 0, 0)


def test_sub_second_copies_collapse(spark):
    rows = [_row(ts="2022-10-01 10:00:00.100"), _row(ts="2022-10-01 10:00:00.300")]
    kept, _ = cleaning.split_rejects(cleaning.conform_transactions(_tx(spark, rows)))
    assert cleaning.dedup_transactions(kept).count() == 1


def test_rejects_carry_reasons(spark):
    rows = [
        _row(op=None),
        _row(op="x" * 61),
        _row(country="é" * 30),  # 30 characters, 60 bytes: kept
        _row(country="y" * 31),
        _row(ts=None),
    ]
    conformed = cleaning.conform_transactions(_tx(spark, rows))
    kept, rejected = cleaning.split_rejects(conformed)
    assert kept.count() == 1
    reasons = sorted(r.reject_reason for r in rejected.collect())
    assert len(reasons) == 4 and all(reasons)


def test_rate_conform_rounds_and_rejects(spark):
    t = dt.datetime(2022, 10, 1)
    rows = [(t, 430, 420, Decimal("100.000000")), (t, 431, 420, Decimal("0.925500")), (t, 432, 420, None), (t, None, 420, Decimal("1"))]
    kept, rejected = cleaning.split_rejects(cleaning.conform_currencies(spark.createDataFrame(rows, SRC_CURRENCIES)))
    got = {r.currency_code: r.currency_with_div for r in kept.collect()}
    assert got == {431: Decimal("0.926"), 432: None}
    assert rejected.count() == 2


def test_upsert_replaces_on_merge_key_and_never_deletes(spark):
    target = _tx(spark, [_row(status="queued")[:9], _row(op="keep")[:9], _row(op="n", frm=None, status="queued")[:9]], STG_TRANSACTIONS)
    batch = _tx(spark, [_row(status="done")[:9], _row(op="n", frm=None, status="queued")[:9]], STG_TRANSACTIONS)
    out = merge.upsert_transactions(target, batch)
    rows = sorted((r.operation_id, r.status) for r in out.collect())
    # the status is corrected, the untouched row stays, and a NULL key never matches
    assert rows == [("keep", "done"), ("n", "queued"), ("n", "queued"), ("o1", "done")]
    assert constraints.duplicate_keys(out, ("operation_id", "transaction_dt", "status")).count() == 1


def test_upsert_is_idempotent(spark, sf_mid):
    once = load_reports.upsert_transactions(spark, sf_mid)
    batch = load_reports.dedup_transactions(spark, sf_mid).where(
        (F.col("transaction_dt") >= F.lit("2025-09-29").cast("timestamp_ntz"))
        & (F.col("transaction_dt") < F.lit("2025-10-13").cast("timestamp_ntz"))
    )
    twice = merge.upsert_transactions(once, batch)
    assert once.exceptAll(twice).count() == 0
    # Only batch rows with a NULL in the merge key can be added again, and each such
    # addition repeats a primary key, so the check before publishing stops the re-run.
    added = twice.exceptAll(once)
    assert added.where("account_number_from IS NOT NULL AND account_number_to IS NOT NULL").count() == 0
    dups = constraints.duplicate_keys(twice, ("operation_id", "transaction_dt", "status"))
    assert (added.count() == 0) == (dups.count() == 0)


def test_mart_violations(spark):
    rows = [
        (dt.datetime(2022, 10, 1), None, Decimal("1.00"), 1, 1, Decimal("1.00")),
        (dt.datetime(2022, 10, 1), 430, None, 1, 1, Decimal("1.00")),
        (dt.datetime(2022, 10, 1), 430, Decimal("2.00"), 1, 1, Decimal("1.00")),
        (dt.datetime(2022, 10, 2), 430, Decimal("2.00"), 1, 1, Decimal("1.00")),
    ]
    from paymart.schemas import GLOBAL_METRICS

    got = sorted(
        (r.rule, r.currency_from, r.n)
        for r in constraints.mart_violations(spark.createDataFrame(rows, GLOBAL_METRICS)).collect()
    )
    assert got == [("duplicate_key", 430, 2), ("not_null_amount_total", 430, 1), ("not_null_currency_from", None, 1)]


def test_row_numbers_start_once_per_group(spark, sf_mid):
    df = load_reports.row_number_by_arrival(spark, sf_mid)
    groups = df.select(*TX_COLUMNS).distinct().count()
    assert df.where("rnum = 1").count() == groups


def test_hot_group_of_copies_is_numbered_across_tasks(spark):
    # Made-up rows: 3,000 copies of one event arriving a second apart, plus a few others.
    base = dt.datetime(2022, 10, 1, 10)
    rows = [_row(rep=(base + dt.timedelta(seconds=i)).isoformat(sep=" ")) for i in range(3000)]
    rows += [_row(op=f"x{i}", rep=(base + dt.timedelta(seconds=i)).isoformat(sep=" ")) for i in range(50)]
    df = _tx(spark, rows).repartition(8)
    out = cleaning.number_by_arrival(df)
    hot = sorted((r.replicated_at, r.rnum) for r in out.where(F.col("operation_id") == "o1").collect())
    assert [n for _, n in hot] == list(range(1, 3001))
    assert out.where(F.col("operation_id") != "o1").where("rnum != 1").count() == 0


@pytest.mark.parametrize("setting", ["spark.sql.exchange.reuse", "spark.sql.adaptive.coalescePartitions.enabled"])
def test_every_copy_is_numbered_however_the_plan_is_run(spark, setting):
    # Made-up rows: 3,000 copies of one event arriving over 50 hours, with a further column.
    base = dt.datetime(2022, 10, 1, 10)
    rows = [_row(rep=(base + dt.timedelta(minutes=i)).isoformat(sep=" ")) for i in range(3000)]
    df = _tx(spark, rows).repartition(8).withColumn("batch", F.minute("replicated_at"))
    df = df.unionByName(df.limit(1).withColumn("replicated_at", F.lit(None).cast("timestamp_ntz")))
    before = spark.conf.get(setting, "true")
    spark.conf.set(setting, "false")
    try:
        found = cleaning.number_by_arrival(df).orderBy(F.col("replicated_at").asc_nulls_last()).collect()
    finally:
        spark.conf.set(setting, before)
    assert [r.rnum for r in found] == list(range(1, 3002))
