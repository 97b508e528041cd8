"""Following money, settling of mart days and repairs, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from paymart.operators import mart
from paymart.plans import transfers
from paymart.schemas import SRC_TRANSACTIONS, STG_TRANSACTIONS


def _staged(spark, rows):
    # Made-up events: (operation, from, to, status, time).
    full = [(o, a, b, 430, "x", s, "sbp_incoming", 5, dt.datetime.fromisoformat(t)) for o, a, b, s, t in rows]
    return spark.createDataFrame(full, STG_TRANSACTIONS)


def _source(spark, rows):
    full = [(*r, r[-1]) for r in map(tuple, _staged(spark, rows).collect())]
    return spark.createDataFrame(full, SRC_TRANSACTIONS)


def _hops(spark, rows, **options):
    traced = transfers.trace_transfers(_staged(spark, rows), **options).collect()
    assert len({r.operation_id for r in traced}) == len(traced)
    return {r.operation_id: r.hops for r in traced}


CHAIN = [
    ("bad", 1, 2, "done", "2025-09-01 10:00:00"),
    ("bad", 1, 2, "chargeback", "2025-09-20 10:00:00"),
    ("same second", 2, 9, "done", "2025-09-01 10:00:00"),
    ("at the limit", 2, 3, "done", "2025-09-04 10:00:00"),
    ("too late", 2, 4, "done", "2025-09-04 10:00:01"),
    ("onward", 3, 5, "done", "2025-09-05 00:00:00"),
    ("back", 5, 2, "done", "2025-09-05 01:00:00"),
    ("again", 2, 4, "done", "2025-09-05 02:00:00"),
    ("unrelated", 7, 8, "done", "2025-09-02 00:00:00"),
]


def test_money_is_followed_to_the_end_within_the_holding_time(spark):
    assert _hops(spark, CHAIN) == {"bad": 0, "at the limit": 1, "onward": 2, "back": 3, "again": 4}


def test_a_longer_holding_time_only_adds_transfers_and_shortens_ways(spark):
    short, long = _hops(spark, CHAIN), _hops(spark, CHAIN, holding_hours=100)
    assert all(long[o] <= hops for o, hops in short.items())
    assert long["again"] == long["too late"] == 1


def test_nothing_is_traced_without_chargebacks(spark):
    assert _hops(spark, CHAIN[2:]) == {}
    assert _hops(spark, []) == {}


SOURCE = [
    ("kept", 1, 2, "done", "2025-09-01 10:00:00"),
    ("late", 1, 2, "done", "2025-09-02 10:00:00"),
    ("null account", None, 2, "queued", "2025-09-02 11:00:00"),
    ("early", 3, 4, "done", "2025-09-01 12:00:00"),
    ("early", 3, 4, "chargeback", "2025-09-03 12:00:00"),
    ("twice", 5, 6, "done", "2025-09-04 12:00:00"),
    ("twice", 5, 7, "done", "2025-09-04 12:00:00"),
    ("next day", 5, 6, "done", "2025-09-05 23:59:59.700"),
    (None, 5, 6, "done", "2025-09-03 12:00:00"),
]
STAGED = [
    ("kept", 1, 2, "done", "2025-09-01 10:00:00"),
    ("early", 3, 4, "done", "2025-09-01 12:00:00"),
    ("deleted", 1, 2, "done", "2025-09-02 09:00:00"),
    ("null account", None, 2, "queued", "2025-09-02 11:00:00"),
    ("stays", 1, 2, "done", "2025-09-04 09:00:00"),
    ("later", 1, 2, "done", "2025-09-06 09:00:00"),
]
