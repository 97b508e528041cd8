"""Checks of rates and currency codes against what the rest of the data implies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.dates import day_of
from paymart.functions.text import normalized
from paymart.schemas import DOLLAR_CODE
from paymart.sources.tables import read_table


def implied_dollar_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's dollar rate of a currency beside the median of the rates implied by two steps
    through another currency, to spot wrong rates and to fill in missing ones.

    A pair's rate on a day is that of its latest update with a rate above 0."""
    rates = read_table(spark, base_dir, "src_currencies").where(F.col("currency_with_div") > 0)
    latest = (
        rates.groupBy(day_of("date_update").alias("business_day"), "currency_code", "currency_code_with")
        .agg(F.max(F.struct("date_update", "currency_with_div")).alias("last"))
        .select("business_day", "currency_code", "currency_code_with", F.col("last.currency_with_div").alias("rate"))
    )
    others = latest.where(F.col("currency_code") != DOLLAR_CODE)
    direct = others.where(F.col("currency_code_with") == DOLLAR_CODE)
    second = direct.select("business_day", F.col("currency_code").alias("currency_code_with"), F.col("rate").alias("onward"))
    implied = (
        others.where(F.col("currency_code") != F.col("currency_code_with"))
        .join(second, ["business_day", "currency_code_with"])
        .groupBy("business_day", "currency_code")
        .agg(
            F.count(F.lit(1)).alias("paths"),
            F.median((F.col("rate") * F.col("onward")).cast("double")).alias("implied_rate"),
        )
    )
    return implied.join(
        direct.select("business_day", "currency_code", F.col("rate").alias("direct_rate")),
        ["business_day", "currency_code"],
        "left",
    ).select(
        "business_day",
        "currency_code",
        "direct_rate",
        "paths",
        "implied_rate",
        (F.col("direct_rate").cast("double") / F.col("implied_rate")).alias("ratio"),
    )


def country_currency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currencies in which a country's operations are unusual: all but the one with the most
    distinct operations (the smallest code among equals), with their share of the country's
    operations. Case and outer spaces of country names don't matter."""
    tx = read_table(spark, base_dir, "stg_transactions")
    named = tx.select(normalized("country").alias("country"), "currency_code", "operation_id")
    named = named.where((F.col("country") != "") & F.col("currency_code").isNotNull())
    # One row for each country and operation first: both counts and the usual currency follow
    # from sums over it, and no country's rows have to meet in one task.
    currencies = named.groupBy("country", "operation_id").agg(F.collect_set("currency_code").alias("codes"))
    per_currency = currencies.select("country", F.explode("codes").alias("currency_code")).groupBy(
        "country", "currency_code"
    ).agg(F.count(F.lit(1)).alias("operations"))
    totals = currencies.groupBy("country").agg(F.count(F.lit(1)).alias("all_operations"))
    usual = per_currency.groupBy("country").agg(
        F.max(F.struct("operations", (-F.col("currency_code")).alias("_smallest"))).alias("top")
    )
    return (
        per_currency.join(usual.select("country", (-F.col("top._smallest")).alias("usual_currency")), "country")
        .where(F.col("currency_code") != F.col("usual_currency"))
        .join(totals, "country")
        .select(
            "country",
            "currency_code",
            "usual_currency",
            "operations",
            (F.col("operations") / F.col("all_operations")).alias("share"),
        )
    )
