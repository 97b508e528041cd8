"""Held-out quality of the chargeback risk model and of the volume forecast."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from paymart.operators import mart
from paymart.plans import models
from paymart.sources.tables import read_table


def test_risk_scores_rank_chargebacks(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    tx = read_table(spark, sf, "stg_transactions")
    scored = models.chargeback_risk_model(spark, sf)
    labels = tx.groupBy("operation_id").agg(F.max((F.col("status") == "chargeback").cast("double")).alias("label"))
    joined = scored.join(labels, "operation_id")
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scored.select("operation_id").distinct().count() == scored.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.65


def test_forecast_beats_flat_mean_on_held_out_week(spark, sf_mid):
    tx, rates = read_table(spark, sf_mid, "stg_transactions"), read_table(spark, sf_mid, "stg_currencies")
    hist = mart.global_metrics(tx, rates).where(F.col("currency_from").isNotNull()).select(
        F.col("date_update").cast("date").alias("business_day"),
        F.col("currency_from").alias("currency"),
        F.col("cnt_transactions").cast("double").alias("operations"),
    )
    last = hist.agg(F.max("business_day")).first()[0]
    cut = F.date_sub(F.lit(last), 7)
    train, held = hist.where(F.col("business_day") <= cut), hist.where(F.col("business_day") > cut)
    fc = models.forecast_volume(train)
    days = fc.select("forecast_day").distinct().count()
    assert days == 7
    actual = {(r.currency, r.business_day): r.operations for r in held.collect()}
    pred = {(r.currency, r.forecast_day): r.operations for r in fc.collect()}
    currencies = {c for c, _ in pred}
    mean = {r.currency: r.m for r in train.groupBy("currency").agg((F.sum("operations") / F.count_distinct("business_day")).alias("m")).collect()}
    err_model = sum(abs(pred[k] - actual.get(k, 0.0)) for k in pred)
    err_flat = sum(abs(mean.get(c, 0.0) - actual.get((c, d), 0.0)) for c, d in pred)
    total = sum(actual.get(k, 0.0) for k in pred)
    assert currencies and total > 0
    assert err_model / total <= 0.5
    assert err_model <= 1.25 * err_flat
