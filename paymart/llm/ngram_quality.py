"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters, with n-grams of up to
five. Its counts come from all trusted text, and its tables grow with that text.

The logarithm of an interpolated probability is a sum with one term for each n-gram that ends
at the character, and one for each that ends just before it and serves as context. So every
n-gram has fixed weights, and the table of weights can be cut into shards of a limited number of
rows: documents are joined with one shard after another and add up what they find.

Text that is unlike the trusted text of its language, such as tables, symbol noise and
shouting, has a high perplexity and is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.shingles import mix, slices
from paymart.sources.tables import table_path

ORDER = 5
# An n-gram is one number with so many bits for each character, the last one lowest. Characters
# have values from 1, so the number also tells the length; rare ones beyond the range share values.
BITS = 12
CHARACTERS = (1 << BITS) - 1
# Most n-grams that are sent to all tasks at a time; each further shard is another pass over the texts.
SHARD_ROWS = 1 << 22
COUNT_BYTES = 1 << 21
# Characters at the average perplexity that are added to each text, so that the perplexity of
# a few words is no extreme.
PRIOR_CHARACTERS = 200
# A text is rejected when its log perplexity is more than this many times as far above the
# median of its language's trusted texts as their 95% quantile is.
# The distance is at least MIN_MARGIN, since a few texts show too little of their spread.
SPREAD = 3.0
MIN_MARGIN = 0.15
# One in so many trusted texts is kept out of the model and used for the quantiles, so that
# these are as high as those of other good texts that the model has not seen.
HELD_OUT = 5
# Languages with fewer such texts are held against the quantiles of all of them.
MIN_TRUSTED = 30


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest n-gram that ends at each character of the joined texts, and the first
    character and end of each text among them.

    Every text is preceded by spaces, so none sees the one before it."""
    gap = " " * ORDER
    joined = gap + gap.join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    values = (codes % CHARACTERS + 1).astype(np.uint64)
    grams = np.zeros(len(values) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        grams = (grams << np.uint64(BITS)) | values[k : k + len(grams)]
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths + ORDER) - ORDER + 1
    return grams, ends - lengths, ends


def _texts(batch: pa.RecordBatch, most: int) -> Iterator[tuple[int, list[str]]]:
    for first, end, _, _ in slices(batch["text"], most):
        yield first, [t or "" for t in batch["text"].slice(first, end - first).to_pylist()]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in _texts(batch, COUNT_BYTES):
            grams, starts, ends = _grams(texts)
            border = np.zeros(len(grams) + 1, np.int8)
            np.add.at(border, starts, 1)
            np.add.at(border, ends, -1)
            seen, counts = np.unique(grams[np.cumsum(border[:-1]) > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int64)), pa.array(counts)], ["gram", "count"])


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """The three discounts of modified Kneser-Ney, for n-grams seen once, twice and more."""
    n = counts.agg(*(F.count(F.when(F.col("count") == k, 1)) for k in range(1, 5))).first()
    if not all(n):
        return 0.5, 0.75, 0.9
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(k, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))


def _levels(counts: DataFrame, order: int) -> list[DataFrame]:
    """For n-grams of 0 to ``order`` characters: ``gram``, ``count``, ``p`` (the logarithm of the
    last character's probability after the others), its weight ``own`` and its context's ``spared``.

    The counts are joined with the totals of their contexts and with the next lower level,
    which counts the different characters seen before each n-gram."""
    if not order:
        uniform = F.lit(-float(np.log(CHARACTERS)))
        columns = {"gram": F.lit(0).cast("long"), "count": F.lit(0).cast("long"), "p": uniform, "own": uniform, "spared": F.lit(0.0)}
        return [counts.sparkSession.range(1).select(*(c.alias(name) for name, c in columns.items()))]
    below = (1 << (BITS * (order - 1))) - 1
    suffix, context = F.col("gram").bitwiseAND(F.lit(below)), F.shiftright("gram", BITS)
    lower = _levels(counts.groupBy(suffix.alias("gram")).agg(F.count("*").alias("count")).checkpoint(), order - 1)
    once, twice, more = _discounts(counts)
    discount = F.when(F.col("count") == 1, once).when(F.col("count") == 2, twice).otherwise(more)
    contexts = counts.groupBy(context.alias("context")).agg(
        F.sum("count").alias("total"), F.log(F.sum(discount) / F.sum("count")).alias("spared")
    )
    backed_off = F.col("spared") + F.col("lower")
    p = F.log((F.col("count") - discount) / F.col("total") + F.exp(backed_off))
    level = (
        counts.select("gram", "count", suffix.alias("suffix"), context.alias("context"))
        .join(contexts, "context")
        .join(lower[-1].select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix")
        .select("gram", "count", p.alias("p"), (p - backed_off).alias("own"), "spared")
    )
    return [*lower, level.checkpoint()]


def train(trusted: DataFrame) -> tuple[DataFrame, float]:
    """The model of all rows of ``trusted`` (column ``text``), and its average logarithm there.

    The model has a row for each n-gram: ``gram``, its weight at the character it ends with
    (``own``), and its weight as context of the next character (``after``)."""
    counts = (
        trusted.select("text")
        .mapInArrow(_count_batches, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .checkpoint()
    )
    levels = _levels(counts, ORDER)
    average = levels[-1].agg(F.sum(F.col("count") * F.col("p")) / F.sum("count")).first()[0]
    weights = levels[0].select("gram", "own", F.lit(0.0).alias("after"))
    for level in levels[1:]:
        contexts = level.groupBy(F.shiftright("gram", BITS).alias("gram")).agg(F.first("spared").alias("after"))
        weights = weights.unionByName(level.select("gram", "own", F.lit(0.0).alias("after")))
        weights = weights.unionByName(contexts.select("gram", F.lit(0.0).alias("own"), "after"))
    model = weights.groupBy("gram").agg(F.sum("own").alias("own"), F.sum("after").alias("after"))
    return model.checkpoint(), -float(np.log(CHARACTERS)) if average is None else average


class Shard(NamedTuple):
    """A hash table of n-grams; free places hold zeros.

    The weights of the longest n-grams include those of the shorter ones they end with."""

    grams: np.ndarray
    own: np.ndarray
    after: np.ndarray


def _places(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Where each n-gram stands in the table, or the free place that shows its absence."""
    at = (mix(grams) & np.uint64(len(table) - 1)).astype(np.int64)
    held = table[at]
    rest = np.flatnonzero((held != grams) & (held != 0))
    while len(rest):
        at[rest] = (at[rest] + 1) & (len(table) - 1)
        held = table[at[rest]]
        rest = rest[(held != grams[rest]) & (held != 0)]
    return at


def _add_shorter(shard: Shard, grams: np.ndarray, own: np.ndarray, after: np.ndarray, at: np.ndarray) -> None:
    """Adds the weights of the shorter n-grams that ``grams`` end with to ``own[at]`` and ``after[at]``."""
    for order in range(1, ORDER):
        found = _places(shard.grams, grams & np.uint64((1 << (BITS * order)) - 1))
        own[at] += shard.own[found]
        after[at] += shard.after[found]


def _shard(model: DataFrame) -> Shard:
    rows = model.select("gram", F.col("own").cast("float"), F.col("after").cast("float")).toArrow()
    grams = rows["gram"].to_numpy().astype(np.uint64)
    size = 1 << (2 * len(grams) + 1).bit_length()
    table, own, after = np.zeros(size, np.uint64), np.zeros(size, np.float32), np.zeros(size, np.float32)
    rest = np.arange(len(grams))
    while len(rest):
        at = _places(table, grams[rest])
        table[at] = grams[rest]
        rest = rest[table[at] != grams[rest]]
    at = _places(table, grams)
    own[at], after[at] = rows["own"].to_numpy(), rows["after"].to_numpy()
    shard = Shard(table, own, after)
    longest = grams >> np.uint64(BITS * (ORDER - 1)) > 0
    _add_shorter(shard, grams[longest], own, after, at[longest])
    return shard


def _scorer(shard: Shard, columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    shared = SparkSession.active().sparkContext.broadcast(shard)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = shared.value
        for batch in batches:
            for first, texts in _texts(batch, 1 << 20):
                grams, starts, ends = _grams(texts)
                at = _places(shard.grams, grams)
                logs, contexts = (np.concatenate([[0.0], weights[at]]) for weights in (shard.own, shard.after))
                unseen = np.flatnonzero(shard.grams[at] == 0)
                _add_shorter(shard, grams[unseen], logs, contexts, unseen + 1)
                logs, contexts = np.cumsum(logs), np.cumsum(contexts)
                sums = logs[ends] - logs[starts] + contexts[ends - 1] - contexts[starts - 1]
                rows = batch.slice(first, len(texts))
                rows = rows.set_column(rows.schema.get_field_index("total"), "total", pa.array(rows["total"].to_numpy() + sums))
                yield rows.select(columns)

    return score


def log_probabilities(texts: DataFrame, model: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``characters`` and ``total``, the logarithm of the text's probability."""
    base = model.where("gram = 0").select(F.col("own") + F.col("after")).first()[0]
    characters = F.coalesce(F.char_length("text"), F.lit(0))
    rows = texts.select("doc_id", "lang", "text", characters.alias("characters"), (characters * F.lit(base)).alias("total"))
    grams = model.where("gram != 0")
    shards = -(-grams.count() // SHARD_ROWS)
    for k in range(shards):
        shard = _shard(grams.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == k))
        columns = ["doc_id", "lang", "characters", "total"] + (["text"] if k + 1 < shards else [])
        rows = rows.mapInArrow(_scorer(shard, columns), rows.select(columns).schema).checkpoint()
    return rows.select("doc_id", "lang", "characters", "total")


def _limits(scores: DataFrame, *by: str) -> DataFrame:
    """The highest accepted loss, from quantiles of trusted scores."""
    quantile = F.percentile_approx("loss", F.array(F.lit(0.5), F.lit(0.95)), 10_000)
    median, high = F.get("q", F.lit(0)), F.get("q", F.lit(1))
    margin = F.greatest(SPREAD * (high - median), F.lit(MIN_MARGIN))
    return scores.groupBy(*by).agg(quantile.alias("q"), F.count("*").alias("n")).select(
        *by, "n", (median + margin).alias("limit")
    )


def _trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents that every label calls good."""
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return good.where("quality = 1").select("doc_id")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang``, ``perplexity`` per character, the
    ``limit`` for its language, and ``kept`` (whether the perplexity is within it).

    ``labels`` (``doc_id``, ``quality``) name the trusted documents. Null texts count as empty;
    empty and very short texts have about the average perplexity and are kept. Documents with
    null or rare languages are held against all trusted text. Without trusted documents
    everything is kept. Repeated rows are judged alike, and other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    trusted = _trusted_ids(labels)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    # The same kind of join at every size: the ids grow with the corpus, so they are not broadcast.
    model, average = train(texts.join(trusted.where(~held_out).hint("shuffle_hash"), "doc_id", "left_semi"))
    prior = F.lit(PRIOR_CHARACTERS * average)
    loss = -(F.col("total") + prior) / (F.col("characters") + PRIOR_CHARACTERS)
    scores = log_probabilities(texts, model).select("doc_id", "lang", loss.alias("loss"))
    known = scores.join(trusted.where(held_out), "doc_id", "left_semi")
    overall = _limits(known).first()
    by_language = _limits(known, "lang").where(F.col("n") >= MIN_TRUSTED).select("lang", "limit")
    limit: Column = F.coalesce("limit", F.lit(overall["limit"] if overall["n"] else float("inf")))
    return scores.join(by_language, "lang", "left").select(
        "doc_id",
        "lang",
        F.exp("loss").alias("perplexity"),
        F.exp(limit).alias("limit"),
        (F.col("loss") <= limit).alias("kept"),
    )


def document_perplexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity and verdict of every stored document, with the stored quality labels."""
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    return judge(documents, spark.read.parquet(table_path(base_dir, "labels")))
