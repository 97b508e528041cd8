"""Toxicity scores: boosted trees over dense text features, with isotonic calibration.

A bounded sample of labelled documents teaches a lexicon (words and word beginnings that occur
almost only in toxic texts), the trees and the calibration. Every document is then scored in
one scan. Only its text is looked at, never its id, language or source.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.sources.tables import table_path

# Most labelled documents used for training, chosen by a hash of their id.
TRAINING_ROWS = 16_000
# A term belongs to the lexicon when it occurs in this many toxic documents at least, and
# these are this share of all documents that have it.
MIN_TOXIC_DOCUMENTS = 4
MIN_TOXIC_SHARE = 0.8
LEXICON_SIZE = 20_000
PREFIX_LENGTHS = (4, 5, 6)
REJECTED_FROM = 0.7

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre vos "
    "tú ti tus tuyo usted ustedes vosotros".split()
)
NEAR_WORDS = 5
WORD = re.compile(r"[^\W\d_]+")
CAPITAL = re.compile(r"[A-ZÀ-ÖØ-ÞА-Я]")
# Letters joined by digits or signs that stand for letters, as in "id1ot" or "st*pid".
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")
FEATURES = (
    "words",
    "lexicon_density",
    "lexicon_hits",
    "distinct_hits",
    "prefix_density",
    "prefix_hits",
    "near_second_person",
    "second_person_density",
    "capitals",
    "exclamations",
    "punctuation",
    "obfuscation",
)


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _terms(words: set[str]) -> set[str]:
    """Whole words, and word beginnings marked by a trailing hyphen."""
    return words | {word[:n] + "-" for word in words for n in PREFIX_LENGTHS if len(word) > n}


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update(_terms(set(_words(text))))
    toxic = [(term, n, counts[0][term]) for term, n in counts[1].items()]
    clean = [(term, 0, n) for term, n in counts[0].items() if term not in counts[1]]
    for part in (toxic, clean):
        columns = [list(c) for c in zip(*part, strict=True)] or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            ["term", "toxic", "clean"],
        )


def learn_lexicon(training: DataFrame) -> frozenset[str]:
    """Terms of toxic texts, at most ``LEXICON_SIZE``, from rows of ``text`` and ``toxic``.

    Copies of a text count once, so a text that is copied often teaches no wrong terms."""
    counts = (
        training.dropDuplicates(["text"])
        .mapInArrow(_term_batches, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= MIN_TOXIC_DOCUMENTS)
        .where(F.col("toxic") >= MIN_TOXIC_SHARE * (F.col("toxic") + F.col("clean")))
    )
    return frozenset(row["term"] for row in counts.orderBy(F.desc("toxic"), "term").limit(LEXICON_SIZE).collect())


@cache
def _beginnings(lexicon: frozenset[str]) -> frozenset[str]:
    """The shortest beginnings of words that the lexicon's prefixes allow."""
    return frozenset(term[: PREFIX_LENGTHS[0]] for term in lexicon if term.endswith("-"))


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The dense features of one text, in the order of ``FEATURES``."""
    text = text or ""
    beginnings = _beginnings(lexicon)
    words = _words(text)
    n = max(1, len(words))
    hits = [i for i, word in enumerate(words) if word in lexicon]
    likely = [word for word in set(words) if word[: PREFIX_LENGTHS[0]] in beginnings]
    prefixes = sum(any(word[:k] + "-" in lexicon for k in PREFIX_LENGTHS) for word in likely)
    second = [i for i, word in enumerate(words) if word in SECOND_PERSON]
    near = sum(any(words[j] in SECOND_PERSON for j in range(max(0, i - NEAR_WORDS), min(len(words), i + NEAR_WORDS + 1))) for i in hits)
    length = max(1, len(text))
    return [
        float(len(words)),
        len(hits) / n,
        float(len(hits)),
        float(len({words[i] for i in hits})),
        prefixes / n,
        float(prefixes),
        near / max(1, len(hits)),
        len(second) / n,
        len(CAPITAL.findall(text)) / length,
        (text.count("!") + text.count("?")) / length,
        sum(map(text.count, ".,;:-'\"()")) / length,
        len(OBFUSCATED.findall(text)) / n,
    ]


def _feature_rows(lexicon: frozenset[str], keep: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(text.as_py(), lexicon) for text in batch["text"]]
            columns = [pa.array(column, pa.float64()) for column in zip(*values, strict=True)]
            if columns:
                yield pa.RecordBatch.from_arrays([batch[keep], *columns], [keep, *FEATURES])

    return rows


def _with_features(texts: DataFrame, lexicon: frozenset[str], keep: str) -> DataFrame:
    """``keep`` (an integer column) with the vector of features of ``text``."""
    schema = ", ".join(f"{name} double" for name in FEATURES)
    rows = texts.select(F.col(keep).cast("long").alias(keep), "text").mapInArrow(
        _feature_rows(lexicon, keep), f"{keep} long, {schema}"
    )
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def training_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``rows`` labelled documents.

    A document with several labels is toxic when one says so. The chosen ids are few enough
    to be sent to every task, so the documents are read in place."""
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("long"))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) for every row of ``docs``.

    ``labels`` (``doc_id``, ``toxic``) teach the model. Null texts count as empty and get the
    score that empty texts get; repeated rows get equal scores, and other columns are ignored.
    When the labels hold fewer than two kinds of documents, every score is their toxic share,
    or 0 without any label."""
    training = training_texts(docs, labels).checkpoint()
    share = training.agg(F.avg("toxic")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return docs.select("doc_id", F.lit(float(share)).alias("score"))
    lexicon = learn_lexicon(training)
    rows = _with_features(training.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(4)) * 2 + F.col("toxic")), lexicon, "fold")
    rows = rows.select("features", F.pmod("fold", F.lit(2)).cast("double").alias("toxic"), (F.col("fold") >= 6).alias("check"))
    rows = rows.checkpoint()
    fitted = rows.where("not check")
    if fitted.select("toxic").distinct().count() < 2:
        fitted = rows
    trees = GBTClassifier(
        labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1, minInstancesPerNode=5, subsamplingRate=1.0
    ).fit(fitted)

    def margin(scored: DataFrame) -> Column:
        return F.get(vector_to_array(scored["rawPrediction"]), F.lit(1)).alias("margin")

    known = trees.transform(rows)
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(
        known.select("toxic", margin(known))
    )
    scored = trees.transform(_with_features(docs, lexicon, "doc_id"))
    return calibration.transform(scored.select("doc_id", margin(scored))).select(
        "doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score")
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept for testing; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score`` with ``held_out`` and ``predicted`` (1 from a score of 0.7); held-out labels
    are never used."""
    scores = score(docs, labels.where(~held_out(F.col("doc_id"))))
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every stored document, learnt from the stored labels."""
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    return judge(documents, spark.read.parquet(table_path(base_dir, "labels")))
