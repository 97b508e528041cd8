"""Upserts on a composite merge key, as a left-anti join plus a union.

A target row is replaced when some batch row has the same merge key, compared with plain
equality, so a NULL in any key column never matches and such rows are simply inserted.
Both merge keys contain the event time, so a match always falls on the same day: callers
restrict the target to the days a batch touches (partition pruning) before merging.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.schemas import CURRENCIES, TRANSACTIONS, TableSpec


def non_null_key(columns) -> "F.Column":
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def upsert(target: DataFrame, batch: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Target rows whose key matches no batch row, plus every batch row."""
    batch_keys = batch.select(*key).where(non_null_key(key)).distinct()
    kept = target.join(batch_keys, list(key), "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def upsert_transactions(target: DataFrame, batch: DataFrame, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    return upsert(target, batch, spec.merge_key)


def upsert_currencies(target: DataFrame, batch: DataFrame, spec: TableSpec = CURRENCIES) -> DataFrame:
    return upsert(target, batch, spec.merge_key)


def flag_rows(rows: DataFrame, other: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``rows`` with boolean ``name``: some row of ``other`` equals it in ``columns`` (NULLs
    equal). ``other`` is de-duplicated on ``columns`` first, so the join adds no rows."""
    keys = other.select(*columns).dropDuplicates(columns).select(
        *[F.col(c).alias(f"_o_{c}") for c in columns], F.lit(True).alias(name)
    )
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in columns])
    return rows.join(keys, cond, "left").select(*rows.columns, F.coalesce(F.col(name), F.lit(False)).alias(name))


def merge_match(batch: DataFrame, target: DataFrame, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """Each batch row with ``matched`` (the target has a row with its merge key) and
    ``changed`` (matched, but no such target row equals it in every column). Both flags
    come from joins with de-duplicated target keys and rows, so a key held by many rows
    never gathers them in one place."""
    key = list(spec.merge_key)
    keys = target.select(*key).where(non_null_key(key)).distinct().withColumn("matched", F.lit(True))
    with_key = batch.join(keys, key, "left").select(
        *batch.columns, F.coalesce(F.col("matched"), F.lit(False)).alias("matched")
    )
    flagged = flag_rows(with_key, target.where(non_null_key(key)), list(spec.columns), "_same")
    return flagged.select(*spec.columns, "matched", (F.col("matched") & ~F.col("_same")).alias("changed"))
