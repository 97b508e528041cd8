"""Streaming sources of source transaction rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart.schemas import SRC_TRANSACTIONS


def arrival_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Source rows from Parquet files landing in ``folder``, oldest file first, with the
    declared source schema. Rows of a later micro-batch must have arrived after those of
    earlier ones: files land in arrival order, each holding rows that arrived after those of
    earlier files, or ``files_per_trigger`` is None, and a micro-batch takes all new files."""
    reader = spark.readStream.schema(SRC_TRANSACTIONS).option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
