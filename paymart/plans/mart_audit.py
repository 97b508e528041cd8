"""Reports that explain the mart's figures: what it leaves out, and why a restated day changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.functions.dates import day_of, midnight
from paymart.functions.money import ONE_RATE, RATE_TYPE, to_cents
from paymart.operators import cleaning, mart, merge
from paymart.operators.joins import join_spread
from paymart.schemas import CHARGEBACK, COUNTED_TYPES, DOLLAR_CODE, DONE, TX_COLUMNS
from paymart.sources.tables import read_table

GROUP = ["business_day", "currency_code"]


def mart_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged row under the first of the mart's rules that leaves it out, or as counted,
    summed up per business day and currency."""
    tx, rates = read_table(spark, base_dir, "stg_transactions"), read_table(spark, base_dir, "stg_currencies")
    charged = mart.chargeback_operations(tx).withColumn("_charged", F.lit(True))

    def holds(rule):
        return F.coalesce(rule, F.lit(False))

    outcome = (
        F.when(~holds(F.col("status") == DONE), "status")
        .when(~holds((F.col("account_number_from") > 0) & (F.col("account_number_to") > 0)), "account")
        .when(~holds(F.col("transaction_type").isin(list(COUNTED_TYPES))), "type")
        .when(F.col("_charged").isNotNull(), "chargeback")
        .otherwise("counted")
    )
    sums = (
        tx.join(charged, "operation_id", "left")
        .groupBy(day_of("transaction_dt").alias("business_day"), "currency_code", outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("operation_id").alias("operations"), mart.amount_sum())
    )
    return mart.usd_totals(sums, rates).select(
        *GROUP, "outcome", "rows", "operations", F.round("amount_exact", 2).cast("decimal(38,2)").alias("usd_total")
    )


def restated_transactions(staged: DataFrame, source: DataFrame) -> DataFrame:
    """The staged table after merging everything the source holds by now."""
    kept, _ = cleaning.split_rejects(cleaning.conform_transactions(source))
    return merge.upsert_transactions(staged, cleaning.dedup_transactions(kept))


def explain_restatement(old_tx: DataFrame, new_tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Mart rows that differ between two states of the staged transactions, with the operations
    that came in, were charged back or dropped out otherwise.

    Both states are reduced to one row per day, currency, operation and sender and compared in
    one aggregation; a day without rows in the old mart is a first load and is left out."""
    columns = [*GROUP, "operation_id", "account_number_from", "amount"]
    old = mart.counted_rows(old_tx).select(*columns, F.lit(True).alias("is_old"))
    new = mart.counted_rows(new_tx).select(*columns, F.lit(False).alias("is_old"))
    rows = old.unionByName(new)
    was, now = F.col("is_old"), ~F.col("is_old")
    figures = rows.groupBy(*GROUP).agg(
        F.sum(F.when(was, F.col("amount").cast("decimal(20,0)"))).alias("old_sum"),
        F.sum(F.when(now, F.col("amount").cast("decimal(20,0)"))).alias("new_sum"),
        F.count_distinct(F.when(was, F.col("operation_id"))).alias("old_cnt_transactions"),
        F.count_distinct(F.when(now, F.col("operation_id"))).alias("new_cnt_transactions"),
        F.count_distinct(F.when(was, F.col("account_number_from"))).alias("old_cnt_accounts"),
        F.count_distinct(F.when(now, F.col("account_number_from"))).alias("new_cnt_accounts"),
    )
    moved = (
        rows.groupBy(*GROUP, "operation_id")
        .agg(F.bool_or(was).alias("was_counted"), F.bool_or(now).alias("is_counted"))
        .where("was_counted != is_counted")
    )
    charged = mart.chargeback_operations(new_tx).withColumn("_charged", F.lit(True))
    causes = (
        moved.join(charged, "operation_id", "left")
        .groupBy(*GROUP)
        .agg(
            F.count_if("is_counted").alias("added_operations"),
            F.count_if(F.expr("was_counted and _charged is not null")).alias("charged_back_operations"),
            F.count_if(F.expr("was_counted and _charged is null")).alias("dropped_operations"),
        )
    )
    c = causes.select(*[F.col(x).alias(f"_{x}") for x in GROUP], *causes.columns[2:])
    same_group = (F.col("_business_day") == F.col("business_day")) & F.col("_currency_code").eqNullSafe(F.col("currency_code"))
    known_days = figures.where("old_cnt_transactions > 0").select("business_day").distinct()
    joined = figures.join(known_days, "business_day", "left_semi").join(c, same_group, "left")
    priced = joined.join(mart.rate_multipliers(rates), GROUP, "left")
    in_usd = {
        side: to_cents(F.col(f"{side}_sum") * F.coalesce("rate_sum", F.lit(1).cast("decimal(5,3)"))) for side in ("old", "new")
    }
    names = ["amount_total", "cnt_transactions", "cnt_accounts"]
    sides = priced.withColumns({f"{s}_amount_total": in_usd[s] for s in in_usd}).withColumns(
        # A mart without the row has no figures, rather than zeros.
        {f"{s}_{n}": F.when(F.col(f"{s}_cnt_transactions") > 0, F.col(f"{s}_{n}")) for s in in_usd for n in names}
    )
    differs = ~F.lit(True)
    for n in names:
        differs = differs | ~F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}"))
    return sides.where(differs).select(
        midnight(F.col("business_day")).alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        *[f"{s}_{n}" for n in names for s in ("old", "new")],
        *[F.coalesce(n, F.lit(0)).alias(n) for n in causes.columns[2:]],
    )


def mart_restatement_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the mart changes when everything that has reached the source since, late rows and
    chargebacks above all, is merged into the staged transactions."""
    staged = read_table(spark, base_dir, "stg_transactions")
    # The merged table is read several times below, so it is computed once.
    merged = restated_transactions(staged, read_table(spark, base_dir, "src_transactions"))
    used = ["operation_id", "account_number_from", "account_number_to", "currency_code", "status", "transaction_type", "amount"]
    merged = merged.select(*used, "transaction_dt").checkpoint()
    return explain_restatement(staged, merged, read_table(spark, base_dir, "stg_currencies"))


def mart_day_settling(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a day's number of counted operations grows with late rows and shrinks with
    chargebacks, by days after the business day; tells how many days a nightly run must restate.

    Each operation is first reduced to the dates on which it starts and stops counting, then to
    one row per day and date, and only those few rows are ordered."""
    source = read_table(spark, base_dir, "src_transactions").where("operation_id is not null and replicated_at is not null")
    arrived = day_of(F.min("replicated_at"))
    starts = (
        source.where(mart.is_counted() & F.col("transaction_dt").isNotNull())
        .groupBy("operation_id", day_of("transaction_dt").alias("business_day"))
        .agg(arrived.alias("started"))
    )
    stops = source.where(F.col("status") == CHARGEBACK).groupBy("operation_id").agg(arrived.alias("stopped"))
    counting = starts.join(stops, "operation_id", "left").where("stopped is null or stopped > started")
    changes = F.array(
        F.struct(F.col("started").alias("at"), F.lit(1).alias("added"), F.lit(0).alias("removed")),
        F.struct(F.col("stopped").alias("at"), F.lit(0).alias("added"), F.lit(1).alias("removed")),
    )
    per_date = (
        counting.select("business_day", F.inline(changes))
        .where("at is not null")
        .groupBy("business_day", "at")
        .agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    )
    day = Window.partitionBy("business_day")
    net = F.sum(F.col("added") - F.col("removed"))
    settled = per_date.select(
        "*",
        net.over(day.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)).alias("operations"),
        net.over(day).alias("final"),
    )
    return settled.select(
        "business_day",
        F.datediff("at", "business_day").alias("days_later"),
        "added",
        "removed",
        "operations",
        F.when(F.col("final") > 0, F.col("operations") / F.col("final")).alias("share"),
    )


def conversion_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart's dollar totals beside totals at the rate in force when each payment was made,
    which differ where a day's rate is missing, doubled or newer than the payment.

    A payment only needs the rates of its own day. Payments before the first of these are summed
    up apart, and the rate carried over from earlier days is applied to that sum."""
    tx, rates = read_table(spark, base_dir, "stg_transactions"), read_table(spark, base_dir, "stg_currencies")
    updates = (
        mart.dollar_rates(rates)
        .where("currency_with_div is not null")
        .groupBy(*GROUP, "date_update")
        .agg(F.max("currency_with_div").alias("rate"))
        .groupBy(*GROUP)
        .agg(F.sort_array(F.collect_list(F.struct("date_update", "rate")), asc=False).alias("updates"))
    )
    known = F.filter("updates", lambda u: u["date_update"] <= F.col("transaction_dt"))
    own_rate = F.when(F.col("currency_code") == DOLLAR_CODE, F.lit(ONE_RATE).cast(RATE_TYPE)).otherwise(F.get(known, F.lit(0))["rate"])
    sums = (
        join_spread(mart.counted_rows(tx), updates, GROUP, ["operation_id"])
        .groupBy(*GROUP, own_rate.alias("own_rate"))
        .agg(mart.amount_sum(), F.count(F.lit(1)).alias("rows"))
    )
    # The last rate of each earlier day with updates, carried on to the days with payments.
    closing = updates.select(*GROUP, F.get("updates", F.lit(0))["rate"].alias("closing_rate"))
    earlier = Window.partitionBy("currency_code").orderBy(F.unix_date("business_day")).rangeBetween(Window.unboundedPreceding, -1)
    carried = F.last("closing_rate", ignorenulls=True).over(earlier)
    days = sums.withColumn("closing_rate", F.lit(None).cast(RATE_TYPE)).unionByName(closing, allowMissingColumns=True)
    rate = F.coalesce("own_rate", "carried_rate")
    totals = (
        days.withColumn("carried_rate", carried)
        .where("rows is not null")
        .groupBy(*GROUP)
        .agg(
            F.sum("amount_sum").cast("decimal(30,0)").alias("amount_sum"),
            F.coalesce(F.sum(F.col("amount_sum") * rate), F.lit(0)).alias("in_force"),
            F.sum(F.when(rate.isNull(), F.col("rows")).otherwise(0)).alias("unpriced_rows"),
        )
    )
    money = "decimal(38,2)"
    priced = mart.usd_totals(totals, rates).select(
        "*", to_cents("amount_exact").cast(money).alias("mart_total"), F.round("in_force", 2).cast(money).alias("in_force_total")
    )
    return priced.select(
        *GROUP,
        "mart_total",
        "in_force_total",
        (F.coalesce("mart_total", F.lit(0)) - F.col("in_force_total")).cast(money).alias("difference"),
        F.coalesce("rates", F.lit(0)).alias("day_rates"),
        "unpriced_rows",
    )
