"""Session settings the jobs rely on, and the shared folder for intermediate tables.

The jobs never pick a machine-local temporary folder: intermediate tables and lineage
cuts go under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects; applied only where the session has no value of its own.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Rows handed to Python at once. Texts and what is computed from them are held there for
    # every task of an executor, on top of its own memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a local folder."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: the jobs need a shared folder for "
            "intermediate tables"
        )
    return str(path).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder, for one run's own tables."""
    return f"{shared_dir(spark)}/paymart/{label}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution settings the plans are designed for, if not set."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
