"""Joins of large tables with small ones on keys that a few values dominate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 64


def join_spread(rows: DataFrame, small: DataFrame, keys: list[str], spread_by: list[str], parts: int = PARTS) -> DataFrame:
    """Left join of ``rows`` with ``small`` on ``keys``. The rows of one key are dealt over
    ``parts`` tasks by a hash of ``spread_by``, and every row of ``small`` is repeated for each
    part, so a key that holds most of the rows doesn't land in one task. Spark still
    broadcasts ``small`` instead when it measures it as small enough."""
    part = F.pmod(F.xxhash64(*spread_by), F.lit(parts)).cast("int")
    repeated = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", part).join(repeated, [*keys, "_part"], "left").drop("_part")
