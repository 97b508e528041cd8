"""Turns raw documents into packed training sequences, stage by stage.

Every stage works on what the one before it kept, written as Parquet, so that a stage that
fails can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart.llm import decontaminate, near_duplicates, ngram_quality, packing, toxicity
from paymart.llm.tokens import default_vocabulary
from paymart.session import apply_recommended_conf, new_work_dir
from paymart.sources.tables import table_path


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``verdicts``; documents without an id stay."""
    return docs.join(verdicts.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    apply_recommended_conf(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return _without(docs, toxicity.judge(docs, labels).where("predicted = 1"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the trusted text of their language."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return _without(docs, ngram_quality.judge(docs, labels).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontaminate.clean_documents(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents, packed into sequences."""
    return packing.pack(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents and returns the packed pieces."""
    folder = new_work_dir(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
