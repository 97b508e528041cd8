"""Every stage of the corpus pipeline on its own input. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

CHANCE = random.Random(3)
VOCABULARY = ["".join(CHANCE.choices("aeioulnrst", k=CHANCE.randint(2, 8))) for _ in range(800)]


def prose(n: int) -> str:
    return " ".join(CHANCE.choices(VOCABULARY, k=n))


def test_stages_keep_clean_documents_and_remove_the_others(spark, tmp_path):
    item, copied = prose(40), prose(120)
    clean = {i: prose(CHANCE.randint(60, 150)) for i in range(300)}
    toxic = {1000 + i: f"{prose(30)} you vile scum {prose(20)} you scum, vile !!! {prose(9)}" for i in range(150)}
    noise = {2000: "%% 77 || ## 0x9 ;; " * 60}
    copies = {3000: copied, 3001: f"{copied} end", 3002: copied}
    leaks = {4000: f"{prose(40)} {item} {prose(40)}"}
    texts = clean | toxic | noise | copies | leaks
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    labels = [(i, int(i < 300), int(1000 <= i < 2000)) for i in texts if i < 2000]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    gone = {"toxicity": set(toxic), "quality": set(noise), "near_duplicates": {3001, 3002}, "decontamination": set(leaks)}
    left = docs
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, left, str(tmp_path)).checkpoint()
        ids = {r.doc_id for r in found.select("doc_id").collect()}
        before = {r.doc_id for r in left.select("doc_id").collect()}
        assert before - ids == gone.get(name, set()), name
        if name != "packing":
            assert found.columns == docs.columns
            left = found
    assert found.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
