"""Arrival-order semantics of streaming staging, applied batch by batch on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paymart.plans.warehouse import Warehouse
from paymart.schemas import SRC_TRANSACTIONS, STG_TRANSACTIONS
from paymart.session import new_work_dir
from paymart.streaming.alerts import ALERT_SCHEMA, chargeback_alerts, start_alerts
from paymart.streaming.sources import arrival_stream
from paymart.streaming.staging import _merge_arrivals, apply_arrivals


def _arr(spark, rows):
    # Made-up arrivals: (operation, status, amount, event time, arrival time).
    return spark.createDataFrame(
        [(o, 1, 2, 430, "x", s, "sbp_incoming", a, dt.datetime.fromisoformat(t), dt.datetime.fromisoformat(r)) for o, s, a, t, r in rows],
        SRC_TRANSACTIONS,
    )


def _wh(spark):
    wh = Warehouse(spark, new_work_dir(spark, "t-stream"))
    wh.seed(spark.createDataFrame([], STG_TRANSACTIONS), None)
    return wh


def _state(wh):
    return sorted((r.operation_id, r.status, r.amount) for r in wh.transactions.rows().collect())


def test_latest_arrival_per_key_wins_and_repeats_are_ignored(spark):
    wh = _wh(spark)
    t = "2022-10-01 10:00:00"
    # In one batch: A, then B with the same key, then a repeat of A: B stays.
    apply_arrivals(wh, _arr(spark, [("a", "queued", 5, t, "2022-10-01 10:00:01"), ("a", "done", 5, t, "2022-10-01 10:00:02"),
                                     ("a", "queued", 5, t, "2022-10-01 10:00:03")]), 0)
    assert _state(wh) == [("a", "done", 5)]
    # A later batch repeating A changes nothing; a new version replaces B.
    apply_arrivals(wh, _arr(spark, [("a", "queued", 5, t, "2022-10-01 11:00:00")]), 1)
    assert _state(wh) == [("a", "done", 5)]
    apply_arrivals(wh, _arr(spark, [("a", "done", 9, t, "2022-10-01 12:00:00")]), 2)
    assert _state(wh) == [("a", "done", 9)]


def test_replayed_batch_changes_nothing(spark):
    wh = _wh(spark)
    batch = _arr(spark, [("a", "done", 5, "2022-10-01 10:00:00", "2022-10-01 10:00:01")])
    apply_arrivals(wh, batch, 0)
    once = _state(wh)
    apply_arrivals(wh, batch, 0)
    assert _state(wh) == once == [("a", "done", 5)]


def test_events_without_a_time_raise_one_alert(spark):
    root, t = new_work_dir(spark, "t-alerts"), "2022-10-01 10:00:00"
    arrivals = [("a", "done", 5, t, "2022-10-01 10:00:01"), ("b", "done", 6, t, "2022-10-01 10:00:01")]
    charged = [("a", "chargeback", 5, t, "2022-10-02 10:00:00"), ("a", "chargeback", 5, t, "2022-10-03 10:00:00")]
    for batch in (arrivals, charged):
        timeless = _arr(spark, batch).withColumn("transaction_dt", F.lit(None).cast("timestamp_ntz"))
        timeless.coalesce(1).write.mode("append").parquet(f"{root}/in")
        start_alerts(arrival_stream(spark, f"{root}/in"), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    found = spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/out").collect()
    assert [tuple(r) for r in found] == [("a", None, None, dt.datetime(2022, 10, 2, 10), 430, 5)]


def test_alerts_tell_what_was_known_and_need_no_python_tasks(spark):
    early, late = "2022-10-01 09:00:00", "2022-10-01 10:00:00"
    # The last done event of "a" arrives after the alert; "b" has been alerted; "c" has no chargeback.
    events = _arr(spark, [("a", "done", 5, late, "2022-10-01 10:00:01"), ("a", "done", 5, late, "2022-10-01 10:00:02"),
                          ("a", "chargeback", 5, late, "2022-10-02 10:00:00"), ("a", "done", 7, early, "2022-10-03 10:00:00"),
                          ("b", "done", 5, late, "2022-10-01 10:00:01"), ("b", "chargeback", 5, late, "2022-10-02 10:00:00"),
                          ("c", "done", 5, late, "2022-10-01 10:00:01")])
    alerts = chargeback_alerts(events, spark.createDataFrame([("b",)], "operation_id string"))
    at = dt.datetime(2022, 10, 1, 10)
    assert [tuple(r) for r in alerts.collect()] == [("a", at, at, dt.datetime(2022, 10, 2, 10), 430, 5)]
    plan = alerts._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan


def test_a_batch_is_merged_with_one_shuffle(spark):
    t = "2022-10-01 10:00:00"
    day = F.col("transaction_dt").cast("date")
    stored = _arr(spark, [("a", "queued", 5, t, t), ("b", "queued", 5, t, t)]).drop("replicated_at").withColumn("day", day)
    no_key = F.when(F.col("operation_id") != "n", F.col("account_number_to"))
    stored = stored.unionByName(stored.where("operation_id = 'b'").withColumn("operation_id", F.lit("n")))
    first = _arr(spark, [("a", "done", 6, t, "2022-10-01 10:00:01"), ("a", "done", 7, t, "2022-10-01 10:00:02"),
                         ("n", "done", 6, t, "2022-10-01 10:00:01")]).withColumn("day", day)
    merged = _merge_arrivals(stored.withColumn("account_number_to", no_key), first.withColumn("account_number_to", no_key), 1)
    found = sorted((r.operation_id, r.status, r.amount) for r in merged.collect())
    assert found == [("a", "done", 7), ("b", "queued", 5), ("n", "done", 6), ("n", "queued", 5)]
    assert _shuffles(merged) == 1


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    return plan.count("Exchange hashpartitioning")
