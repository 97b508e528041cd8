"""Ranked lexical search: the best documents for each of many query texts, exactly.

The corpus is read once to count terms: for every document its length and how often it holds
each query term. Those postings are much smaller than the texts and are written down. Then every
task ranks its own documents, batch by batch, for all queries. It takes a query's terms one at
a time, the rarest first, and adds their scores to accumulators. As soon as the terms that are
left cannot lift a new document to the score of the k-th best so far, no accumulator is created
any more; those that exist are completed exactly. The best documents of all tasks are merged at
the end: a document among the best of all is also among the best of its task.

Queries are handled in blocks with a bounded number of terms, so what is sent to the tasks does
not grow with the number of queries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paymart.llm import shingles
from paymart.sources.tables import table_path

BEST = 20
# Distinct terms, over all its queries, of one block; a longer query is a block of its own.
BLOCK_TERMS = 1 << 20

_IN_TERM = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"


def _spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in ``data``, and how many terms precede each text. Terms are runs of
    ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    data = _LOWER[data]
    begin, end, first = shingles.word_spans(_IN_TERM[data], starts)
    return shingles.word_hashes(data, begin, end), first


def term_hashes(text: str) -> np.ndarray:
    """The terms of one text, as hashes."""
    data = np.frombuffer(text.encode(), np.uint8)
    return _spans(data, np.array([0, len(data)]))[0]


@dataclass
class Query:
    """A query's terms, as places in the block's vocabulary, and their repeats."""

    number: int
    terms: np.ndarray
    repeats: np.ndarray


def _postings(vocabulary: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, starts in shingles.slices(batch["text"]):
                hashes, before = _spans(data, starts)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hits = np.flatnonzero(vocabulary[place] == hashes)
                owner = np.searchsorted(before, hits, "right") - 1
                pairs, counts = np.unique(owner * len(vocabulary) + place[hits], return_counts=True)
                offsets = np.searchsorted(pairs, np.arange(end - first + 1) * len(vocabulary))
                offsets = pa.array(offsets, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, end - first),
                        pa.array(np.diff(before), pa.int64()),
                        pa.ListArray.from_arrays(offsets, pa.array(pairs % len(vocabulary), pa.int32())),
                        pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )

    return count


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by ascending id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def rank_batch(
    query: Query, weights: np.ndarray, postings: tuple, ids: np.ndarray, k: int, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the ``k`` best documents of a batch that reach ``least``.

    ``postings`` holds, sorted by term, the places of documents and their scores for a weight of
    1, where each term starts, and each term's highest such score."""
    places, shares, starts, highest = postings
    factor = weights[query.terms] * query.repeats
    order = np.argsort(-weights[query.terms], kind="stable")
    terms, factor = query.terms[order], factor[order]
    # What the terms from each one on can add to a document at most.
    bounds = np.cumsum((factor * highest[terms])[::-1])[::-1]
    scores, created, open_to_new = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool), True
    for term, weight, bound in zip(terms, factor, bounds, strict=True):
        docs = places[starts[term] : starts[term + 1]]
        if not len(docs):
            continue
        added = weight * shares[starts[term] : starts[term + 1]]
        if open_to_new:
            if len(ids) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            open_to_new = bound >= least
        if open_to_new:
            created[docs] = True
        else:
            known = created[docs]
            docs, added = docs[known], added[known]
        scores[docs] += added
    found = np.flatnonzero(created & (scores > 0))
    found = found[_best(ids[found], scores[found], k)]
    return ids[found], scores[found]


def _rank(queries: list[Query], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Callable:
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q.number: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in queries}
        for batch in batches:
            ids, n = batch["doc_id"].to_numpy(), batch["n"].to_numpy()
            m = 100 - 25 + (25 * n * n_docs) // n_terms
            terms, counts = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            owner = np.repeat(np.arange(len(ids)), batch["terms"].value_lengths().to_numpy())
            order = np.argsort(terms, kind="stable")
            terms, counts, owner = terms[order], counts[order], owner[order]
            shares = (1_000_000_000 * counts) // (1000 * counts + 12 * m[owner])
            starts = np.searchsorted(terms, np.arange(len(weights) + 1))
            highest = np.zeros(len(weights), np.int64)
            np.maximum.at(highest, terms, shares)
            for q in queries:
                old_ids, old_scores = best[q.number]
                least = int(old_scores[-1]) if len(old_scores) == k else 0
                new_ids, new_scores = rank_batch(q, weights, (owner, shares, starts, highest), ids, k, least)
                both = np.concatenate([old_ids, new_ids]), np.concatenate([old_scores, new_scores])
                top = _best(*both, k)
                best[q.number] = both[0][top], both[1][top]
        sizes = [len(ids) for ids, _ in best.values()]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array(list(best), np.int64), sizes)),
                pa.array(np.concatenate([ids for ids, _ in best.values()])),
                pa.array(np.concatenate([scores for _, scores in best.values()])),
            ],
            ["query", "doc_id", "score"],
        )

    return rank


def _blocks(numbered: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """The queries' terms in blocks of bounded size."""
    block, size = [], 0
    for row in numbered.toLocalIterator():
        terms = Counter(term_hashes(row.text or "").tolist())
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        if terms:
            block.append((row.query, terms))
            size += len(terms)
    if block:
        yield block


def _search_block(texts: DataFrame, block: list[tuple[int, Counter]], k: int) -> DataFrame:
    vocabulary = np.unique(np.concatenate([np.fromiter(terms, np.uint64, len(terms)) for _, terms in block]))
    queries = []
    for number, terms in block:
        hashes, repeats = np.fromiter(terms, np.uint64, len(terms)), np.fromiter(terms.values(), np.int64, len(terms))
        queries.append(Query(number, np.searchsorted(vocabulary, hashes), repeats))
    postings = texts.mapInArrow(_postings(vocabulary), POSTINGS).where("n > 0").checkpoint()
    n_docs, n_terms = postings.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    # One row per query term of the block at most.
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    return postings.mapInArrow(_rank(queries, weights, n_docs, n_terms or 1, k), "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every row of ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores are ranked by doc_id.
    Scores grow with the rarity of the shared terms and their number in the document, and fall
    with its length. Null or blank texts have no terms, and items without terms no result.
    Documents without doc_id are left out; rows that repeat one are ranked each on its own.
    Equal rows of ``items`` count once. Other columns are ignored, and empty tables give an
    empty result."""
    numbered = (
        items.select("item_id", "text")
        .distinct()
        .select(F.monotonically_increasing_id().alias("query"), "item_id", "text")
        .checkpoint()
    )
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [_search_block(texts, block, k) for block in _blocks(numbered)]
    if not found:
        return numbered.where("false").selectExpr("item_id", "0 as rank", "0L as doc_id", "0L as score")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (
        reduce(DataFrame.unionAll, found)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .join(numbered.select("query", "item_id"), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def benchmark_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents most like each stored benchmark item."""
    docs, items = (spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "benchmark"))
    return search(docs, items)
