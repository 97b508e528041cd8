"""Conforming a landed batch to the staged types, and de-duplicating it.

Rows are never silently dropped: ``conform_*`` add a ``reject_reason`` column (NULL for
rows that pass) so that callers can send the rejected side to quarantine, and
``split_rejects`` separates the two sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.dates import round_to_second
from paymart.functions.money import to_rate
from paymart.functions.text import too_long
from paymart.schemas import RATE_COLUMNS, TRANSACTIONS, TX_COLUMNS, TableSpec

REASON = "reject_reason"


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """Text of the first failed check, or NULL when every check passes."""
    return F.coalesce(*[F.when(cond, F.lit(text)) for cond, text in checks])


def conform_transactions(
    batch: DataFrame, spec: TableSpec = TRANSACTIONS, required: tuple[str, ...] = ("operation_id", "transaction_dt")
) -> DataFrame:
    """Round ``transaction_dt`` half up to whole seconds and flag rows that lack a ``required``
    column or hold text longer than its limit in characters. A row with several faults is
    flagged for the first faulty column in table order. Text is kept as written. Other
    columns pass through unchanged."""
    checks = []
    for c in spec.columns:
        if c in required:
            checks.append((F.col(c).isNull(), f"null {c}"))
        if c in spec.max_lengths:
            checks.append((too_long(c, spec.max_lengths[c]), f"too long {c}"))
    return batch.withColumn("transaction_dt", round_to_second("transaction_dt")).withColumn(
        REASON, _first_reason(*checks)
    )


def conform_currencies(batch: DataFrame) -> DataFrame:
    """Round ``date_update`` half up to seconds and the rate half up to three decimals; flag
    rows with a missing key column or a rate that ``decimal(5,3)`` cannot hold. A NULL rate
    is kept as NULL."""
    rate = F.round(F.col("currency_with_div"), 3)
    checks = [
        (F.col("date_update").isNull(), "null date_update"),
        (F.col("currency_code").isNull(), "null currency_code"),
        (F.col("currency_code_with").isNull(), "null currency_code_with"),
        (
            rate.isNotNull() & ((rate >= 100) | (rate < F.lit(-99.999).cast("decimal(6,3)"))),
            "out of range currency_with_div",
        ),
    ]
    return (
        batch.withColumn(REASON, _first_reason(*checks))
        .withColumn("date_update", round_to_second("date_update"))
        .withColumn("currency_with_div", to_rate("currency_with_div"))
    )


def split_rejects(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows without the reason column, rejected rows with it)."""
    kept = conformed.where(F.col(REASON).isNull()).drop(REASON)
    return kept, conformed.where(F.col(REASON).isNotNull())


def deduplicate(batch: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row of each set of rows equal in ``columns`` (NULLs equal). Copies are identical
    in those columns, so which one survives cannot be observed."""
    return batch.select(*columns).dropDuplicates(list(columns))


def dedup_transactions(batch: DataFrame) -> DataFrame:
    return deduplicate(batch, TX_COLUMNS)


def dedup_currencies(batch: DataFrame) -> DataFrame:
    return deduplicate(batch, RATE_COLUMNS)


def duplicate_groups(batch: DataFrame, columns: tuple[str, ...] = TX_COLUMNS) -> DataFrame:
    """Each set of two or more rows equal in ``columns``, with its number of ``copies``;
    de-duplication removes ``copies - 1`` rows of it."""
    return (
        batch.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def number_by_arrival(batch: DataFrame, columns: tuple[str, ...] = TX_COLUMNS, order: str = "replicated_at") -> DataFrame:
    """Number identical rows 1, 2, ... in arrival order (``rnum`` 1 is the first arrival).

    A set of copies may be a large share of all rows, so it is not numbered in one task:
    every hour of arrivals is numbered on its own and offset by the number of that set's
    rows in earlier hours (a small table of counts per set and hour). Rows without an
    arrival time come last."""
    keyed = batch.withColumn("_g", F.xxhash64(*columns)).withColumn("_hour", F.date_trunc("hour", order))
    group = ["_g", *columns]
    within = Window.partitionBy(*group, "_hour").orderBy(F.col(order).asc_nulls_last())
    local = keyed.withColumn("_local", F.row_number().over(within))
    counts = keyed.groupBy(*group, "_hour").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(F.col("_hour").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = local.join(offsets, (local["_g"] == offsets["_g"]) & null_safe_equal(local, offsets, [*columns, "_hour"]))
    return joined.select(
        *[local[c] for c in batch.columns], (local["_local"] + offsets["_off"]).cast("int").alias("rnum")
    )


def assign_load_id(batch: DataFrame) -> DataFrame:
    """A unique 64-bit ``load_id`` per row, for tie-breaking only (values are not meaningful)."""
    return batch.withColumn("load_id", F.monotonically_increasing_id())


def null_safe_equal(left: DataFrame | None, right: DataFrame | None, columns) -> Column:
    """Conjunction of ``left[c] <=> right[c]`` (or of plain columns when frames are None)."""
    conds = [
        (left[c] if left is not None else F.col(c)).eqNullSafe(right[c] if right is not None else F.col(c))
        for c in columns
    ]
    return reduce(lambda a, b: a & b, conds)
