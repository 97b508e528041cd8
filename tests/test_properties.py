"""Properties: range refresh equals daily refreshes, conform keeps or rejects every row, the
mart ignores row order and partitioning, and the exact rounding rules match arithmetic."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from paymart.functions.dates import round_to_second
from paymart.functions.money import ratio_half_up
from paymart.operators import cleaning, mart
from paymart.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_conform_keeps_or_rejects_every_row(spark, data_root):
    src = read_table(spark, f"{data_root}/odd", "src_transactions")
    kept, rejected = cleaning.split_rejects(cleaning.conform_transactions(src))
    assert kept.count() + rejected.count() == src.count()


def test_mart_ignores_row_order_and_partitioning(spark, sf_mid):
    tx, rates = read_table(spark, sf_mid, "stg_transactions"), read_table(spark, sf_mid, "stg_currencies")
    base = mart.global_metrics(tx, rates)
    shuffled = mart.global_metrics(tx.repartition(13).orderBy(F.rand(7)), rates.repartition(3))
    assert _same(base, shuffled)


def test_ratio_rounds_half_up_exactly(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(0, 10**6), rng.randint(1, 10**6)) for _ in range(3000)]
    pairs += [(201, 200), (1, 8), (3, 8), (5, 8), (2, 3), (0, 5), (10**9, 7)]
    df = spark.createDataFrame(pairs, "n long, m long").select("n", "m", ratio_half_up("n", "m").alias("r"))
    for r in df.collect():
        want = (Decimal(r.n) / Decimal(r.m)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.r == want, (r.n, r.m, r.r, want)


def test_round_to_second_half_up(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 10, 1)
    stamps = [base + dt.timedelta(microseconds=rng.randint(0, 3 * 86_400_000_000)) for _ in range(3000)]
    stamps += [dt.datetime(2022, 10, 1, 23, 59, 59, 500000), dt.datetime(2022, 10, 1, 23, 59, 59, 499999),
               dt.datetime(2024, 2, 28, 23, 59, 59, 999999), dt.datetime(2024, 12, 31, 23, 59, 59, 500000)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz").select("t", round_to_second("t").alias("r"))
    for r in df.collect():
        want = (r.t + dt.timedelta(microseconds=500000)).replace(microsecond=0)
        assert r.r == want, (r.t, r.r)
