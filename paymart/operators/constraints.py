"""Key and not-null checks run on a computed table before it is published.

Parquet enforces neither a primary key nor NOT NULL, so every write path computes these
checks on its staged copy and raises :class:`ConstraintViolation` before publishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """A computed table breaks its primary key or a NOT NULL rule; nothing was published."""


def duplicate_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Every key value held by two or more rows, with its row count ``n``."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def null_counts(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per column with the number of NULLs in it, computed in a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, nulls)")


def require_unique(df: DataFrame, key: tuple[str, ...], what: str) -> None:
    """Raise when ``key`` repeats in ``df`` (shows at most a few offending keys)."""
    sample = duplicate_keys(df, key).limit(5).collect()
    if sample:
        raise ConstraintViolation(f"{what}: key {key} repeats, e.g. {[tuple(r) for r in sample]}")


def require_not_null(df: DataFrame, columns: tuple[str, ...], what: str) -> None:
    """Raise when any of ``columns`` holds NULL in ``df``."""
    bad = [(r.column_name, r.nulls) for r in null_counts(df, columns).collect() if r.nulls]
    if bad:
        raise ConstraintViolation(f"{what}: NULL in required columns {bad}")


def require_valid(df: DataFrame, key: tuple[str, ...], not_null: tuple[str, ...], what: str) -> None:
    """Check the primary key and NOT NULL columns of ``df`` in one pass (one shuffle on the
    key, with the NULL counts carried through it); raise with examples on failure."""
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in not_null]
    )
    totals = per_key.agg(
        F.count_if(F.col("_rows") > 1).alias("_dup_keys"), *[F.sum(f"_null_{c}").alias(c) for c in not_null]
    ).first()
    nulls = {c: totals[c] for c in not_null if totals[c]}
    if nulls:
        raise ConstraintViolation(f"{what}: NULL in required columns {nulls}")
    if totals["_dup_keys"]:
        require_unique(df, key, what)


def mart_violations(mart: DataFrame) -> DataFrame:
    """Rows of a mart computation that break its rules: NULL currency, NULL total, or a
    repeated (date_update, currency_from). A row breaking two rules appears once per rule."""
    groups = mart.groupBy("date_update", "currency_from").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount_total").isNull()).alias("null_totals"),
    )
    null_currency = groups.where(F.col("currency_from").isNull()).select(
        F.lit("not_null_currency_from").alias("rule"), "date_update", "currency_from", F.col("rows").alias("n")
    )
    null_total = groups.where(F.col("null_totals") > 0).select(
        F.lit("not_null_amount_total").alias("rule"), "date_update", "currency_from", F.col("null_totals").alias("n")
    )
    dup = groups.where(F.col("rows") > 1).select(
        F.lit("duplicate_key").alias("rule"), "date_update", "currency_from", F.col("rows").alias("n")
    )
    return null_currency.unionByName(null_total).unionByName(dup)
