"""Learned and forecast measures over counted history.

* ``chargeback_risk_model`` learns, from completed operations before a cut-off day, which
  ones were later charged back, and scores operations completed in the following days.
  Features are built per operation with one aggregation by ``operation_id`` and the model
  is a Spark ML pipeline (indexers, one-hot encoding, logistic regression), so training
  and scoring are distributed.
* ``daily_volume_forecast`` forecasts each currency's counted operations for the week after
  the mart history ends, from a recent level and day-of-week factors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.dates import as_date
from paymart.operators import mart
from paymart.schemas import CHARGEBACK, DONE
from paymart.sources.tables import read_table

TRAIN_BEFORE = "2025-09-18"
SCORE_FIRST, SCORE_LAST = "2025-09-18", "2025-09-21"
CATEGORICAL = ("transaction_type", "country_key", "currency_key")
NUMERIC = (
    "log_amount", "negative_amount", "events", "statuses", "has_blocked", "seconds_to_done",
    "done_hour", "done_weekday", "sender_system", "sender_aggregator", "receiver_nonpositive",
)
AGGREGATOR_ACCOUNT = 2000000000001

FORECAST_DAYS = 7
LEVEL_DAYS = 14


def operation_features(tx: DataFrame) -> DataFrame:
    """One row per operation with a 'done' event: features from its own non-chargeback
    events, ``label`` (1 when it has a chargeback event) and ``done_at``."""
    own = F.col("status") != CHARGEBACK
    first_done = F.min(F.when(F.col("status") == DONE, F.struct(
        F.col("transaction_dt").alias("t"), F.col("amount").alias("amount"),
        F.col("transaction_type").alias("ty"), F.col("country").alias("country"),
        F.col("currency_code").alias("cur"), F.col("account_number_from").alias("frm"),
        F.col("account_number_to").alias("to"),
    )))
    per_op = tx.groupBy("operation_id").agg(
        first_done.alias("d"),
        F.max((F.col("status") == CHARGEBACK).cast("int")).alias("label"),
        F.count_if(own).alias("events"),
        F.count_distinct(F.when(own, F.col("status"))).alias("statuses"),
        F.max((F.col("status") == "blocked").cast("int")).alias("has_blocked"),
        F.min(F.when(own, F.col("transaction_dt"))).alias("first_seen"),
    ).where(F.col("d").isNotNull())
    amount = F.coalesce(F.col("d.amount"), F.lit(0)).cast("double")
    return per_op.select(
        "operation_id",
        F.col("label").cast("double").alias("label"),
        F.col("d.t").alias("done_at"),
        F.coalesce(F.col("d.ty"), F.lit("unknown")).alias("transaction_type"),
        F.coalesce(F.lower(F.trim(F.col("d.country"))), F.lit("unknown")).alias("country_key"),
        F.coalesce(F.col("d.cur").cast("string"), F.lit("unknown")).alias("currency_key"),
        F.log1p(F.abs(amount)).alias("log_amount"),
        (amount < 0).cast("double").alias("negative_amount"),
        F.col("events").cast("double").alias("events"),
        F.col("statuses").cast("double").alias("statuses"),
        F.col("has_blocked").cast("double").alias("has_blocked"),
        F.coalesce(F.timestamp_diff("SECOND", F.col("first_seen"), F.col("d.t")), F.lit(0)).cast("double").alias("seconds_to_done"),
        F.hour(F.col("d.t")).cast("double").alias("done_hour"),
        F.dayofweek(F.col("d.t")).cast("double").alias("done_weekday"),
        F.coalesce(F.col("d.frm") <= 0, F.lit(True)).cast("double").alias("sender_system"),
        F.coalesce(F.col("d.frm") == AGGREGATOR_ACCOUNT, F.lit(False)).cast("double").alias("sender_aggregator"),
        F.coalesce(F.col("d.to") <= 0, F.lit(True)).cast("double").alias("receiver_nonpositive"),
    )


def risk_pipeline() -> Pipeline:
    """Indexers and one-hot encoders for categories, scaled numbers, logistic regression."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    num = VectorAssembler(inputCols=list(NUMERIC), outputCol="num_raw", handleInvalid="keep")
    scale = StandardScaler(inputCol="num_raw", outputCol="num", withMean=True, withStd=True)
    feats = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["num"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*idx, ohe, num, scale, feats, lr])


def score_chargeback_risk(tx: DataFrame, train_before, score_first, score_last) -> DataFrame:
    """Train on operations first completed before ``train_before``; score those first
    completed within ``[score_first, score_last]``."""
    feats = operation_features(tx)
    cut = F.lit(as_date(train_before)).cast("timestamp_ntz")
    lo = F.lit(as_date(score_first)).cast("timestamp_ntz")
    hi = F.lit(as_date(score_last) + dt.timedelta(days=1)).cast("timestamp_ntz")
    train = feats.where(F.col("done_at") < cut)
    to_score = feats.where((F.col("done_at") >= lo) & (F.col("done_at") < hi))
    model = risk_pipeline().fit(train)
    scored = model.transform(to_score)
    return scored.select("operation_id", vector_to_array("probability")[1].alias("score"))


def chargeback_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chargeback risk scores in [0, 1] for operations completed on the last days."""
    tx = read_table(spark, base_dir, "stg_transactions")
    return score_chargeback_risk(tx, TRAIN_BEFORE, SCORE_FIRST, SCORE_LAST)


def forecast_volume(history: DataFrame, horizon: int = FORECAST_DAYS, level_days: int = LEVEL_DAYS) -> DataFrame:
    """Per currency, forecast daily operations for ``horizon`` days after the history ends.

    ``history`` has (business_day, currency, operations); a missing day counts as zero. The
    forecast is the mean of the last ``level_days`` days times the currency's day-of-week
    factor (its mean on that weekday over the whole history divided by its overall daily
    mean). Only a handful of scalars (the history's first and last day) reach the driver."""
    bounds = history.agg(F.min("business_day").alias("a"), F.max("business_day").alias("b")).first()
    if bounds.a is None:
        return history.sparkSession.createDataFrame([], "currency bigint, forecast_day date, operations double")
    first, last = bounds.a, bounds.b
    all_days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    per_weekday_days = {w: sum(1 for d in all_days if d.isoweekday() == w) for w in range(1, 8)}
    level_start = last - dt.timedelta(days=level_days - 1)
    n_level = len([d for d in all_days if d >= level_start])
    weekday = F.dayofweek("business_day")
    wd_days = F.create_map(*[x for w, n in per_weekday_days.items() for x in (F.lit(w % 7 + 1), F.lit(n))])
    stats = history.groupBy("currency").agg(
        (F.sum("operations") / F.lit(len(all_days))).alias("daily_mean"),
        (F.sum(F.when(F.col("business_day") >= F.lit(level_start), F.col("operations")).otherwise(0)) / F.lit(n_level)).alias("level"),
    )
    by_wd = history.groupBy("currency", weekday.alias("wd")).agg(F.sum("operations").alias("wd_sum"))
    factors = by_wd.withColumn("wd_mean", F.col("wd_sum") / wd_days[F.col("wd")]).join(stats, "currency").select(
        "currency", "wd", "level", F.when(F.col("daily_mean") > 0, F.col("wd_mean") / F.col("daily_mean")).otherwise(1.0).alias("factor")
    )
    days = F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=horizon)))
    # Every currency gets every future day; a weekday it never had activity on gets factor 0.
    grid = stats.select("currency", "level", F.explode(days).alias("forecast_day")).withColumn(
        "wd", F.dayofweek("forecast_day")
    )
    return grid.join(factors.select("currency", "wd", "factor"), ["currency", "wd"], "left").select(
        "currency", "forecast_day", (F.col("level") * F.coalesce(F.col("factor"), F.lit(0.0))).alias("operations")
    )


def daily_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next week's counted operations per currency, forecast from the mart history."""
    tx, rates = read_table(spark, base_dir, "stg_transactions"), read_table(spark, base_dir, "stg_currencies")
    m = mart.global_metrics(tx, rates).where(F.col("currency_from").isNotNull())
    history = m.select(
        F.col("date_update").cast("date").alias("business_day"),
        F.col("currency_from").alias("currency"),
        F.col("cnt_transactions").cast("double").alias("operations"),
    )
    return forecast_volume(history).select(
        F.col("currency").alias("currency_from"), "forecast_day", F.col("operations").alias("cnt_transactions_forecast")
    )
