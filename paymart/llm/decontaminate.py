"""Finds documents that contain passages of benchmark items, by spaced-seed hashing.

A spaced seed hashes only chosen positions of a short run of words, so a copied passage is
still found when some of its words were replaced. Seeds of the documents are joined with
seeds of the benchmark; around each hit the two texts are compared word by word, and the
hit counts only when enough words agree.

With the two masks below a passage of 16 words or more is always hit when up to two words
of any 16 in a row were replaced, and in 99% of cases with three.

The benchmark side is broadcast in blocks of bounded size, so documents are never shuffled
and a benchmark of any size works; only found overlaps are grouped. Everything is built-in
column functions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.sources.tables import table_path

# Word positions each seed looks at, counted from its first word.
MASKS = ((0, 1, 2, 5, 7, 8), (0, 1, 3, 7, 8, 9))
SPAN = 10
# Words compared around a hit, and the share of them that must agree.
STRETCH = 16
MIN_AGREEMENT = 0.75
# Most benchmark words broadcast at once: at two seeds a word, about 100 MB.
BLOCK_WORDS = 500_000


def _word_ids(text: str) -> Column:
    """Hashes of the lower-cased words of a text column; null texts have none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seeds(texts: DataFrame, *keep: str) -> DataFrame:
    """One row per mask and word position: ``keep``, ``at`` (the position) and ``seed``."""
    last = F.size("ids") - SPAN
    starts = texts.select(*keep, "ids", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    hashes = [
        F.xxhash64(F.lit(number), *(F.get("ids", F.col("at") + offset) for offset in mask))
        for number, mask in enumerate(MASKS)
    ]
    return starts.select(*keep, "ids", "at", F.explode(F.array(*hashes)).alias("seed"))


def _compared(item_at: Column, item_words: Column) -> tuple[Column, Column]:
    """First item word and number of words of the stretch to compare around a seed."""
    length = F.least(F.lit(STRETCH), item_words)
    first = F.greatest(F.lit(0), F.least(item_at - (STRETCH - SPAN) // 2, item_words - length))
    return first, length


def overlaps(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``last_word`` (where the shared
    stretches lie in the document, words from 0) and ``agreement`` (the largest share of
    equal words in a stretch). Items under 10 words are too short to tell a copy from a
    common phrase and are ignored, as are null texts. Repeated documents or items with one
    id give one row, rows with a null id are kept under null, and other columns are ignored.
    An empty table on either side gives an empty result."""
    items = benchmark.select("item_id", _word_ids("text").alias("ids")).where(F.size("ids") >= SPAN)
    words = items.agg(F.sum(F.size("ids"))).first()[0] or 0
    blocks = max(1, ceil(words / block_words))
    texts = docs.select("doc_id", _word_ids("text").alias("ids"))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("ids"), F.lit(blocks)) == block)
        hits = _verified_hits(texts, part)
        found = hits if found is None else found.unionAll(hits)
    return found.groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.max("agreement").alias("agreement"),
    )


def _verified_hits(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Hits of the items' seeds in the texts around which enough words agree.

    The comparison is written out word by word, not as a function over arrays, so that it
    is compiled into the join's stage: the document's words are then looked at in place and
    never copied for each of its seeds."""
    first, length = _compared(F.col("at"), F.size("ids"))
    stretches = _seeds(items, "item_id").select(
        "seed",
        "item_id",
        (first - F.col("at")).alias("shift"),
        length.alias("length"),
        F.slice("ids", first + 1, length).alias("stretch"),
    )
    hits = _seeds(texts, "doc_id").join(F.broadcast(stretches), "seed")
    begin = F.col("at") + F.col("shift")
    equal = sum(
        F.when(F.get("ids", begin + i) == F.get("stretch", F.lit(i)), 1).otherwise(0) for i in range(STRETCH)
    )
    found = hits.select(
        "doc_id",
        "item_id",
        F.greatest(begin, F.lit(0)).alias("first_word"),
        (F.least(begin + F.col("length"), F.size("ids")) - 1).alias("last_word"),
        (equal / F.col("length")).alias("agreement"),
    )
    return found.where(F.col("agreement") >= MIN_AGREEMENT)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that share a passage with a benchmark item.

    Rows that repeat the id of such a document go with it. Rows without an id are judged by
    their own text. Null texts share nothing, and all columns are kept."""
    known, unknown = docs.where("doc_id is not null"), docs.where("doc_id is null")
    found = overlaps(known, benchmark).select("doc_id").distinct()
    nameless = unknown.select("text").distinct().select(F.xxhash64("text", F.lit(1)).alias("doc_id"), "text")
    leaked = nameless.join(overlaps(nameless, benchmark).select("doc_id").distinct(), "doc_id").select("text")
    clean = known.join(found, "doc_id", "left_anti"), unknown.join(leaked, "text", "left_anti")
    return clean[0].select(docs.columns).unionAll(clean[1].select(docs.columns))


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every stored document."""
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    return overlaps(documents, spark.read.parquet(table_path(base_dir, "benchmark")))
