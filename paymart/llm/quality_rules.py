"""Heuristic quality rules, applied as a short-circuit cascade.

Every rule is a cheap test that a document can fail. Before the main pass each rule is run
over a bounded sample to learn what it costs and how much it rejects; the main pass then
tests the rules in order of rejections per cost and stops at the first that fails. The
order changes only how soon a document is rejected, never whether it is.

All of it is built-in column functions: one scan, no shuffle and no Python workers.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.sources.tables import table_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3
# How often a rule is timed on the sample, and the least cost in seconds told from none.
TIMINGS = 4
LEAST_COST = 0.001


@dataclass(frozen=True)
class Rule:
    """A test that rejects a document when ``fails`` is true."""

    name: str
    fails: Column


def default_rules() -> list[Rule]:
    """Rules on top of the base ones, with limits that ordinary prose stays far from."""
    return [
        Rule("symbols", 10 * F.col("n_symbols") > F.col("n_words")),
        Rule("duplicate_lines", 10 * F.col("n_dup_lines") > 3 * F.size("lines")),
        Rule("word_length", ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words"))),
        Rule("shouting", 3 * F.regexp_count("text", F.lit(r"\p{Lu}{4,}")) > F.col("n_words")),
    ]


def _window_starts(windows: Column, mask: Column) -> Column:
    """Sorted start positions of the 3-word windows that occur twice or more.

    ``windows`` holds, in ascending order, each window's hash with its position in the low
    bits covered by ``mask``; equal windows are therefore neighbours."""
    repeats = F.filter(
        windows,
        lambda x, i: (F.get(windows, i + 1) <= x.bitwiseOR(mask))
        | (F.get(windows, i - 1) >= x.bitwiseAND(F.bitwise_not(mask))),
    )
    return F.sort_array(F.transform(repeats, lambda x: x.bitwiseAND(mask)))


def with_text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with ``lines`` and the measures ``word_chars``, ``n_words``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` of its ``text``.

    Windows are compared by hash: with n words, the hash keeps 64 - log2(n) bits, so two
    different windows are mistaken for each other with a probability below n**3 / 2**64."""
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumns(
        {
            "words": F.array_remove(F.split(text, WHITE_SPACE), ""),
            "lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_WHITE_SPACE)),
        }
    )
    size = F.size("words")
    counted = split.withColumns(
        {
            "n_words": size.cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "mask": F.coalesce(F.pow(F.lit(2.0), F.ceil(F.log2(size + 1))).cast("long") - 1, F.lit(0)),
        }
    )
    def after(i: Column) -> Column:
        return F.get("words", i)

    hashed = counted.withColumn("high", F.bitwise_not("mask")).withColumn(
        "windows",
        F.sort_array(
            F.transform(
                F.when(size >= WINDOW, F.slice("words", F.lit(1), size - WINDOW + 1)).otherwise(F.array().cast("array<string>")),
                lambda word, i: F.xxhash64(word, after(i + 1), after(i + 2))
                .bitwiseAND(F.col("high"))
                .bitwiseOR(i.cast("long")),
            )
        ),
    )
    repeats = hashed.withColumn("repeats", _window_starts(F.col("windows"), F.col("mask")))
    gaps = F.transform(
        "repeats", lambda x, i: F.least(F.coalesce(F.get("repeats", i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))
    )
    return repeats.withColumn(
        "n_repeat_words", F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x)
    ).drop("words", "mask", "high", "windows", "repeats")


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _seconds(sample: DataFrame, condition: Column) -> tuple[float, int]:
    """Shortest of a few times that filtering the sample took, and how many rows passed."""
    times = []
    for _ in range(TIMINGS):
        began = time.perf_counter()
        passed = sample.where(condition).count()
        times.append(time.perf_counter() - began)
    return min(times), passed


def order_rules(measured: DataFrame, rules: list[Rule], sample_rows: int = 1000) -> list[Rule]:
    """``rules`` by rejections per cost over the first ``sample_rows`` rows, best first.

    A rule costs the time its filter takes beyond a filter on a column that is there anyway, so
    that starting a job isn't counted."""
    sample = measured.limit(sample_rows).persist()
    sample.count()
    try:
        start, _ = _seconds(sample, F.col("n_words") >= 0)
        worth = {}
        for rule in rules:
            took, rejected = _seconds(sample, rule.fails)
            worth[rule.name] = rejected / max(took - start, LEAST_COST)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judge(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = 1000) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its measures and the verdict.

    ``kept`` is false when a base rule or any of ``rules`` fails; ``rejected_by`` names the
    rule that failed first, null for kept documents. A null text counts as empty and is
    rejected for its length, repeated rows are judged alike, an empty table gives an empty
    result, and other columns of ``docs`` are ignored."""
    measured = with_text_measures(docs.select("doc_id", "text"))
    cascade = F.when(base_failed(), F.lit("base"))
    for rule in order_rules(measured, default_rules() if rules is None else rules, sample_rows):
        cascade = cascade.when(rule.fails, F.lit(rule.name))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        cascade.alias("rejected_by"),
    ).withColumn("kept", F.col("rejected_by").isNull())


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict of the quality rules on every stored document."""
    return judge(spark.read.parquet(table_path(base_dir, "documents")))
