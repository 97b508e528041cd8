"""Packs documents into training sequences with a grouping genetic algorithm.

Documents become pieces of at most a sequence's length. Pieces are dealt at random into shards
of bounded size. In each shard a few islands evolve solutions: a crossover takes whole
well-filled sequences of one parent over into the other, drops the sequences that now hold
pieces twice, and puts the displaced pieces where they fit best. Between epochs each island's
best solution moves on to the next island. An island stops early once no sequence can be saved.

What is left over in the emptiest sequence of every shard is packed again together, until one
shard holds it all, so the number of part-filled sequences does not grow with the corpus.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paymart.llm.tokens import default_vocabulary, encoder
from paymart.session import new_work_dir
from paymart.sources.tables import table_path

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 8192
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 6
# Room for the sequences of one shard in the numbering of all sequences.
SHARD_STRIDE = 1 << 20
# Pieces handed to Spark together, at most 16 MB of ids.
PIECES_AT_ONCE = 2048

Bins = list[list[int]]


def _cut(tokens: int, most: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document; only the first may be short."""
    first = tokens % most or most
    return [(0, first), *((start, most) for start in range(first, tokens, most))]


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids"]
    )


def _piece_batches(vocabulary: str, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(vocabulary).ids
        rows = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = ids_of(text.as_py() or "") + bytes(4)
                for number, (start, length) in enumerate(_cut(len(ids) // 4, most)):
                    rows.append((doc_id, number, start, length, ids[4 * start : 4 * (start + length)]))
                    if len(rows) == PIECES_AT_ONCE:
                        yield _piece_batch(rows)
                        rows = []
        yield _piece_batch(rows)

    return pieces


def _best_fit(bins: Bins, room: list[int], items: list[int], lengths: list[int]) -> None:
    """Puts each item, longest first, into the fullest bin that still takes it."""
    open_bins = sorted((free, place) for place, free in enumerate(room) if free)
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        at = bisect_left(open_bins, (length, -1))
        if at < len(open_bins):
            free, place = open_bins.pop(at)
            bins[place].append(item)
        else:
            free, place = SEQUENCE_TOKENS, len(bins)
            bins.append([item])
            room.append(free)
        room[place] = free - length
        if room[place]:
            entry = (room[place], place)
            open_bins.insert(bisect_left(open_bins, entry), entry)


def _room(bins: Bins, lengths: list[int]) -> list[int]:
    return [SEQUENCE_TOKENS - sum(map(lengths.__getitem__, items)) for items in bins]


def _crossed(mother: Bins, father: Bins, lengths: list[int], chance: random.Random) -> Bins:
    """The mother's solution with well-filled bins of the father's."""
    free = _room(father, lengths)
    order = sorted(range(len(father)), key=lambda place: free[place] + chance.random() * 8)
    injected = [father[place] for place in order[: max(1, int(len(order) * chance.uniform(0.3, 0.7)))]]
    taken = {item for items in injected for item in items}
    kept, displaced = [], []
    for items in mother:
        if taken.isdisjoint(items):
            kept.append(items)
        else:
            displaced += [item for item in items if item not in taken]
    free = _room(kept, lengths)
    emptied = sorted(range(len(kept)), key=free.__getitem__)[-max(1, len(kept) // 20) :] if kept else []
    for place in sorted(emptied, reverse=True):
        displaced += kept.pop(place)
    child = [list(items) for items in injected + kept]
    _best_fit(child, _room(child, lengths), displaced, lengths)
    return child


def _fitness(bins: Bins, lengths: list[int]) -> float:
    """Few bins first, then bins that are either full or nearly empty."""
    return -len(bins) + sum((1 - free / SEQUENCE_TOKENS) ** 2 for free in _room(bins, lengths)) / max(1, len(bins))


def evolve(lengths: list[int], elites: list[Bins], seed: int) -> Bins:
    """The best packing of pieces with ``lengths`` that an island finds from ``elites``."""
    chance = random.Random(seed)
    least = -(-sum(lengths) // SEQUENCE_TOKENS)
    population = list(elites)
    while len(population) < POPULATION:
        first = chance.sample(range(len(lengths)), len(lengths) // 10 * min(1, len(population)))
        bins: Bins = []
        _best_fit(bins, [], first, lengths)
        chosen = set(first)
        _best_fit(bins, _room(bins, lengths), [i for i in range(len(lengths)) if i not in chosen], lengths)
        population.append(bins)
    for _ in range(GENERATIONS):
        population.sort(key=lambda bins: -_fitness(bins, lengths))
        best = population[: max(2, POPULATION // 2)]
        children = [_crossed(*chance.sample(best, 2), lengths, chance) for _ in range(POPULATION - len(best))]
        population = best + children
        if min(map(len, population)) <= least:
            break
    return max(population, key=lambda bins: _fitness(bins, lengths))


def _solution(bins: Bins, n: int) -> np.ndarray:
    places = np.zeros(n, np.int32)
    for place, items in enumerate(bins):
        places[items] = place
    return places


def _bins(solution: np.ndarray) -> Bins:
    order = np.argsort(solution, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(solution[order])) + 1)]


def _evolve_frames(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for shard, island, lengths, elites in frame.itertuples(index=False):
            lengths = list(map(int, lengths))
            bins = evolve(lengths, [_bins(np.asarray(x)) for x in elites], int(shard) * 31 + int(island))
            rows.append((shard, island, lengths, _solution(bins, len(lengths)), _fitness(bins, lengths)))
        yield pd.DataFrame(rows, columns=["shard", "island", "lengths", "solution", "fitness"])


def _sequences(lengths: DataFrame, shards: int, first_id: int) -> DataFrame:
    """``key``, ``length``, ``shard`` and ``sequence_id`` of every piece, packed shard by shard."""
    dealt = lengths.select("key", "length", F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
    schema = "shard long, island int, lengths array<int>, solution array<int>, fitness double"
    islands = (
        dealt.groupBy("shard")
        .agg(F.sort_array(F.collect_list(F.col("length").cast("int"))).alias("lengths"))
        .select("shard", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"), "lengths")
        .withColumn("elites", F.array().cast("array<array<int>>"))
    )
    for epoch in range(EPOCHS):
        if epoch:
            moved = solved.withColumn("island", ((F.col("island") + 1) % ISLANDS).cast("int"))
            islands = (
                solved.unionByName(moved)
                .groupBy("shard", "island")
                .agg(F.first("lengths").alias("lengths"), F.collect_list("solution").alias("elites"))
            )
        solved = islands.repartition("shard", "island").mapInPandas(_evolve_frames, schema).checkpoint()
    best = solved.groupBy("shard").agg(F.max(F.struct("fitness", "island", "solution")).alias("best"))
    place = Window.partitionBy("shard").orderBy("length", "key")
    numbered = dealt.withColumn("place", F.row_number().over(place)).join(best, "shard")
    sequence = F.lit(first_id) + F.col("shard") * SHARD_STRIDE + F.get("best.solution", F.col("place") - 1)
    return numbered.select("key", "length", "shard", sequence.alias("sequence_id"))


def _placed(lengths: DataFrame) -> DataFrame:
    """``key``, ``sequence_id`` and ``offset`` of every piece (``key``, ``length``)."""
    done, first_id = [], 0
    while (shards := lengths.count() // SHARD_PIECES + 1) > 1:
        packed = _sequences(lengths, shards, first_id).checkpoint()
        fill = packed.groupBy("shard", "sequence_id").agg(F.sum("length").alias("fill"))
        emptiest = fill.groupBy("shard").agg(F.min(F.struct("fill", "sequence_id")).alias("least")).select("least.sequence_id")
        done.append(packed.join(emptiest, "sequence_id", "left_anti").select(packed.columns))
        lengths = packed.join(emptiest, "sequence_id", "left_semi").select("key", "length")
        first_id += shards * SHARD_STRIDE
    done.append(_sequences(lengths, 1, first_id))
    before = Window.partitionBy("sequence_id").orderBy("length", "key").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0))
    return reduce(DataFrame.unionByName, done).select("key", "sequence_id", offset.alias("offset"))


def pack(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every row of ``docs`` (``doc_id``, ``text``) with its place in a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (the piece's token ids, four
    bytes each, little-endian), ``sequence_id`` and ``offset``. A document's ids are those of its
    text and a closing 0, so null and empty texts are one id long. Repeated rows are packed each
    for itself, null ids are carried along, other columns are ignored, and an empty table gives an
    empty result. The pieces are written below ``spark.checkpoint.dir``; the search for a good
    packing reads only their lengths."""
    spark = docs.sparkSession
    folder = f"{new_work_dir(spark, 'packing')}/pieces"
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_piece_batches(vocabulary, most), "doc_id long, piece int, start long, length long, ids binary")
        .withColumn("key", F.monotonically_increasing_id())
        .write.option("compression", "zstd")
        .parquet(folder)
    )
    pieces = spark.read.parquet(folder)
    return pieces.join(_placed(pieces.select("key", "length")), "key").drop("key")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored documents, packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack(spark.read.parquet(table_path(base_dir, "documents")), default_vocabulary())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
