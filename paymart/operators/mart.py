"""The global_metrics mart and the building blocks every mart-derived report shares.

Plan shape (one day or any range): the staged facts are scanned twice with column pruning,
once for chargeback operation ids over all history and once for the counted rows of the
requested days (partition- or range-pruned). The counted rows are anti-joined with the
chargebacks (a shuffle on ``operation_id``, or a broadcast when adaptive execution measures
the chargeback side as small), then aggregated by (day, currency) with partial aggregation
before the shuffle. Rates are joined last, to one row per day and currency.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.dates import as_date, day_of, midnight, within_days
from paymart.functions.money import AMOUNT_TYPE, convert_amount, default_rate, ratio_half_up, to_cents
from paymart.operators.joins import join_spread
from paymart.schemas import CHARGEBACK, COUNTED_TYPES, DAY, DOLLAR_CODE, DONE, MART_COLUMNS

DayArg = str | dt.date | None


def restrict_days(df: DataFrame, time_column: str, first: DayArg, last: DayArg) -> DataFrame:
    """Rows whose day is within ``[first, last]``; uses the ``day`` partition column when the
    table has one (partition pruning), else a pushed range on the timestamp."""
    if first is None and last is None:
        return df.where(F.col(time_column).isNotNull())
    if DAY in df.columns:
        cond = F.col(time_column).isNotNull()
        if first is not None:
            cond = cond & (F.col(DAY) >= F.lit(as_date(first)))
        if last is not None:
            cond = cond & (F.col(DAY) <= F.lit(as_date(last)))
        return df.where(cond)
    return df.where(within_days(time_column, first, last))


def with_day(df: DataFrame, time_column: str = "transaction_dt", name: str = "business_day") -> DataFrame:
    """Add the calendar day of ``time_column`` (re-using a stored ``day`` partition column)."""
    if DAY in df.columns and name != DAY:
        return df.withColumn(name, F.col(DAY))
    return df.withColumn(name, day_of(time_column))


def chargeback_operations(tx: DataFrame) -> DataFrame:
    """Distinct ``operation_id`` of every row with status exactly 'chargeback', any date."""
    return tx.where(F.col("status") == CHARGEBACK).select("operation_id").distinct()


def exclude_chargebacks(tx: DataFrame, chargebacks: DataFrame | None = None) -> DataFrame:
    """Rows of operations never charged back (all rows of a charged-back operation go)."""
    cb = chargeback_operations(tx) if chargebacks is None else chargebacks
    return tx.join(cb, "operation_id", "left_anti")


def is_counted(types: tuple[str, ...] = COUNTED_TYPES) -> Column:
    """The row filter of the mart: completed, real accounts on both sides, a counted type."""
    return (
        (F.col("status") == DONE)
        & (F.col("account_number_from") > 0)
        & (F.col("account_number_to") > 0)
        & F.col("transaction_type").isin(list(types))
    )


def counted_rows(
    tx: DataFrame,
    first: DayArg = None,
    last: DayArg = None,
    types: tuple[str, ...] = COUNTED_TYPES,
    chargebacks: DataFrame | None = None,
) -> DataFrame:
    """Staged rows the mart counts, with ``business_day``. Chargebacks come from all of
    ``tx`` (never only from the requested days) unless a maintained set of charged-back
    operations is given."""
    cb = chargeback_operations(tx) if chargebacks is None else chargebacks
    rows = restrict_days(tx, "transaction_dt", first, last).where(is_counted(types))
    return with_day(rows.join(cb, "operation_id", "left_anti"))


def dollar_rates(rates: DataFrame, first: DayArg = None, last: DayArg = None, quote: int = DOLLAR_CODE) -> DataFrame:
    """Rate rows quoted against the dollar, one per update, with their ``business_day``."""
    r = restrict_days(rates, "date_update", first, last).where(F.col("currency_code_with") == quote)
    return with_day(r, "date_update").select(
        "business_day", "currency_code", "date_update", "currency_with_div"
    )


def rate_multipliers(rates: DataFrame, first: DayArg = None, last: DayArg = None, quote: int = DOLLAR_CODE) -> DataFrame:
    """One row per (business_day, currency_code) with a dollar rate: the sum of its rates
    (a NULL rate counts as 1) and of their absolute values, and how many there are.

    Joining each counted row with every rate of its day adds ``amount * rate`` once per
    rate; summing the rates first gives the same exact total with a key-unique join."""
    return (
        dollar_rates(rates, first, last, quote)
        .groupBy("business_day", "currency_code")
        .agg(
            F.sum(default_rate("currency_with_div")).alias("rate_sum"),
            F.sum(F.abs(default_rate("currency_with_div"))).alias("abs_rate_sum"),
            F.count(F.lit(1)).alias("rates"),
        )
    )


def with_usd(counted: DataFrame, rates: DataFrame, first: DayArg = None, last: DayArg = None) -> DataFrame:
    """Counted rows with ``usd_amount`` (amount times the sum of that day's dollar rates, or
    times 1 without a rate) and ``usd_abs_amount`` (the sum of the absolute products)."""
    mult = rate_multipliers(rates, first, last)
    joined = join_spread(counted, mult, ["business_day", "currency_code"], ["operation_id"])
    return joined.withColumn(
        "usd_amount", convert_amount("amount", F.coalesce("rate_sum", default_rate(F.lit(None))))
    ).withColumn(
        "usd_abs_amount",
        convert_amount(F.abs(F.col("amount")), F.coalesce("abs_rate_sum", default_rate(F.lit(None)))),
    )


def usd_totals(totals: DataFrame, rates: DataFrame, first: DayArg = None, last: DayArg = None) -> DataFrame:
    """``totals`` per (business_day, currency_code, ...) with ``amount_exact``, their
    ``amount_sum`` in dollars. Multiplying a sum by the day's multiplier is exact and equals
    the sum of the converted amounts."""
    joined = totals.join(rate_multipliers(rates, first, last), ["business_day", "currency_code"], "left")
    return joined.withColumn("amount_exact", F.col("amount_sum") * F.coalesce("rate_sum", default_rate(F.lit(None))))


def amount_sum() -> Column:
    """Exact sum of the amounts of a group, in minor units."""
    return F.sum(F.col("amount").cast(AMOUNT_TYPE)).alias("amount_sum")


def aggregate_metrics(counted: DataFrame, rates: DataFrame, first: DayArg = None, last: DayArg = None) -> DataFrame:
    """Group counted rows into the mart's six columns."""
    agg = counted.groupBy("business_day", "currency_code").agg(
        amount_sum(),
        F.count_distinct("operation_id").alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_accounts_make_transactions"),
    )
    return usd_totals(agg, rates, first, last).select(
        midnight(F.col("business_day")).alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        to_cents("amount_exact").alias("amount_total"),
        F.col("cnt_transactions").cast("long").alias("cnt_transactions"),
        F.col("cnt_accounts_make_transactions").cast("long").alias("cnt_accounts_make_transactions"),
        ratio_half_up("cnt_transactions", "cnt_accounts_make_transactions").alias(
            "avg_transactions_per_account"
        ),
    )


def global_metrics(
    tx: DataFrame, rates: DataFrame, first: DayArg = None, last: DayArg = None, chargebacks: DataFrame | None = None
) -> DataFrame:
    """The mart for every day in ``[first, last]`` (all days when both are ``None``)."""
    counted = counted_rows(tx, first, last, chargebacks=chargebacks).select(
        "business_day", "operation_id", "account_number_from", "currency_code", "amount"
    )
    return aggregate_metrics(counted, rates, first, last).select(*MART_COLUMNS)


def sort_metrics(mart: DataFrame) -> DataFrame:
    """The mart's presentation order: by day, then currency."""
    return mart.orderBy("date_update", "currency_from")
