"""Top-k per group that stays distributed when one group is very large.

A plain window over ``partitionBy(group)`` sorts each whole group in one task, so a group
holding a third of the rows becomes one huge task. Here each group is first split into
``buckets`` salted sub-groups by a hash of a row key; each sub-group keeps its own top k,
and the final ranking runs over at most ``buckets * k`` candidates per group. The result is
exact: every member of a group's top k is in the top k of its own sub-group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    salt_key: list[str],
    k: int,
    rank_name: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order`` (which must be a total order)."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_key), F.lit(buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(rank_name, F.row_number().over(final))
        .where(F.col(rank_name) <= k)
        .drop("_salt", "_r")
    )
