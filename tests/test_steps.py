"""Single-step queries whose values are engine-specific: check their invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from paymart.plans import steps
from paymart.schemas import TX_COLUMNS
from paymart.sources.tables import read_table


def test_hash_distribute_keeps_keys_together(spark, sf_mid):
    df = steps.hash_distribute(spark, sf_mid)
    per_key = df.groupBy("operation_id", F.col("transaction_dt").cast("date")).agg(F.count_distinct("bucket").alias("b"))
    assert per_key.where("b > 1").count() == 0
    assert df.select("bucket").distinct().count() > 1
    stg = read_table(spark, sf_mid, "stg_transactions")
    assert df.select(*TX_COLUMNS).exceptAll(stg).count() == 0 and stg.exceptAll(df.select(*TX_COLUMNS)).count() == 0
