"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

1. Every text becomes the set of its 5-word shingles and a sketch of 128 coordinates
   (``shingles.sketches``). Equal sets are collapsed to one representative first, so a
   passage copied a million times costs one row from here on.
2. The sketch is cut into 32 bands of 4 coordinates. Representatives that share a band are
   candidates: a pair with similarity 0.75 shares none with a probability of 5 in a million.
   With the sketches that agree too little to be compared, 6 in a million are overlooked.
3. In a few turns, each representative is compared with the most similar of the randomly drawn
   leaders of its bands that are not yet in its group. That links nearly all members of even a
   huge group with a few comparisons each.
4. What is left are members of a band that are still in different groups. They are compared in
   blocks of bounded size, each pair in the first band it shares, and only links are returned.
   Bands of two hold a single pair, which the last turn before has always compared.

A link counts only after the full shingle sets were compared. No step gathers a whole group,
and no step lists all pairs of one. All joins are merge joins, since every table here grows with
the documents, and small ones would pile up in the driver's memory as broadcasts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType
from pyspark.sql.window import Window

from paymart.llm import shingles
from paymart.llm.components import components
from paymart.sources.tables import table_path

SIMILARITY_PERCENT = 75
# Sketches of a pair with similarity 0.75 agree in under 55% of their coordinates once in two
# million times (binomial), far less often than such a pair shares no band.
MIN_AGREEMENT = 0.55
LEADERS = 2
LEADER_TURNS = 2
BLOCK = 1024
BLOCK_ROWS_AT_ONCE = 8192


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, starts in shingles.slices(batch["text"]):
            sets = shingles.shingle_sets(data, starts)
            bands = shingles.sketches(sets).view(np.int64)
            keys = [shingles.mix(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(first, end - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(k.sum()) for k in keys], pa.uint64()).view(pa.int64()),
                    pa.array([int(np.bitwise_xor.reduce(k)) for k in keys], pa.uint64()).view(pa.int64()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sets) + 1) * bands.shape[1], pa.int32()), pa.array(bands.ravel())
                    ),
                ],
                ["doc_id", "n_shingles", "sum_key", "xor_key", "bands"],
            )


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal coordinates, row by row."""
    return (a.view(np.uint16) == b.view(np.uint16)).mean(axis=-1)


@F.pandas_udf(DoubleType())
def _sketch_agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=float)
    return pd.Series(_agreement(np.stack(a.to_numpy()), np.stack(b.to_numpy())))


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, starts in shingles.slices(batch["text"]):
            sets = [s.tobytes() for s in shingles.shingle_sets(data, starts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, end - first), pa.array(sets, pa.binary())], ["id", "shingles"]
            )


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two shingle sets reach the similarity, in whole numbers."""

    def test(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= SIMILARITY_PERCENT * (len(x) + len(y) - both)

    return pd.Series([test(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)


def _shingle_sets(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``id`` and the full shingle set of every document that shares a band with another."""
    ids = members.select(F.col("id").alias("doc_id")).distinct().hint("merge")
    return texts.join(ids, "doc_id", "left_semi").mapInArrow(_set_batches, "id long, shingles binary").checkpoint()


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar."""
    sets = sets.hint("merge")
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    return both.where(_similar("left", "right")).select("a", "b")


def _members(nodes: DataFrame) -> DataFrame:
    """Nodes of every band shared by two or more: ``bucket``, ``band``, ``id`` and ``size``."""
    entries = nodes.select("id", F.posexplode("bands").alias("band", "key")).select(
        "id", "band", F.xxhash64("band", "key").alias("bucket")
    )
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return entries.join(sizes.hint("merge"), "bucket")


def _labelled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with the component they are in so far."""
    return members.join(groups.withColumnRenamed("node", "id").hint("merge"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _agreeing(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose sketches agree enough for similar sets, with their agreement."""
    nodes = nodes.hint("merge")
    left = pairs.join(nodes.select(F.col("id").alias("a"), "bands"), "a")
    both = left.join(nodes.select(F.col("id").alias("b"), F.col("bands").alias("other")), "b")
    scored = both.select(*pairs.columns, _sketch_agreement("bands", "other").alias("agreement"))
    return scored.where(F.col("agreement") >= MIN_AGREEMENT)


def _leader_pairs(members: DataFrame, nodes: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """Each node with the leaders outside its group that its sketch agrees with most.

    A band's leader is the least id after an exclusive or with a hash of the band and the
    turn: a random choice that needs no second look at the members. The last turn also returns
    every such pair of a band of two, which no later step compares."""
    labelled = _labelled(members, groups)
    mask = F.xxhash64("bucket", F.lit(turn))
    leaders = (
        labelled.groupBy("bucket")
        .agg(F.min(F.struct(F.col("id").bitwiseXOR(mask).alias("mixed"), "component")).alias("least"))
        .select(
            "bucket", F.col("least.mixed").bitwiseXOR(mask).alias("leader"), F.col("least.component").alias("its_component")
        )
    )
    outside = labelled.join(leaders.hint("merge"), "bucket").where("component != its_component")
    tried = outside.groupBy(F.col("id").alias("a"), F.col("leader").alias("b")).agg(F.min("size").alias("size"))
    alone = (F.col("size") == 2) & F.lit(turn == LEADER_TURNS - 1)
    best = Window.partitionBy("a").orderBy(F.desc("agreement"), "b")
    return (
        _agreeing(tried, nodes)
        .withColumn("place", F.row_number().over(best))
        .where((F.col("place") <= LEADERS) | alone)
        .select("a", "b")
    )


def _links_of(ask: pd.Series, offers: pd.DataFrame, offered: np.ndarray) -> np.ndarray:
    """Places of ``offers`` that are linked with ``ask``, one for each other group."""
    same = offered == ask["bands"]
    near = same.any(axis=1) & (offers["component"].to_numpy() != ask["component"])
    near &= same.argmax(axis=1) == ask["band"]
    near[near] = _agreement(offered[near], ask["bands"][None, :]) >= MIN_AGREEMENT
    places = np.flatnonzero(near)
    if not len(places):
        return places
    own = np.frombuffer(ask["shingles"], np.uint64)
    sets = [np.frombuffer(x, np.uint64) for x in offers["shingles"].iloc[places]]
    sizes = np.array([len(x) for x in sets])
    joined = np.concatenate(sets)
    found = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
    both = np.add.reduceat(found, np.concatenate([[0], np.cumsum(sizes)[:-1]]), dtype=np.int64)
    places = places[100 * both >= SIMILARITY_PERCENT * (sizes + len(own) - both)]
    return places[np.unique(offers["component"].to_numpy()[places], return_index=True)[1]]


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between different groups in each block of ``rows``."""
    found = [np.zeros((0, 2), np.int64)]
    for _, block in rows.groupby(["bucket", "across", "down"], sort=False):
        offers = block[~block["asks"]]
        offered = np.stack(offers["bands"].to_numpy()) if len(offers) else None
        for _, ask in block[block["asks"]].iterrows() if len(offers) else ():
            ids = offers["id"].to_numpy()[_links_of(ask, offers, offered)]
            found.append(np.stack([np.full(len(ids), ask["id"]), ids], axis=1))
    pairs = np.concatenate(found)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def _remaining_links(members: DataFrame, nodes: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links within a band of three or more between nodes that are in different groups so far.

    In each band, all nodes outside its largest group are held against all its nodes. Both
    sides are dealt into blocks of bounded size, so a band of any size fits."""
    labelled = _labelled(members.where("size > 2"), groups)
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").alias("own"), F.max("size").alias("size"))
    mixed = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("own", "component")).alias("main"), F.max("size").alias("size"))
        .where(F.col("main.own") < F.col("size"))
        .select(
            "bucket",
            "size",
            F.col("main.component").alias("main"),
            (F.col("size") - F.col("main.own")).alias("outside"),
        )
        .withColumns({"n_down": F.ceil(F.col("size") / BLOCK), "n_across": F.ceil(F.col("outside") / BLOCK)})
        .checkpoint()
    )
    rows = mixed.agg(F.sum(F.expr("size * n_across + outside * n_down"))).first()[0] or 0
    members = (
        labelled.drop("size")
        .join(mixed.drop("size", "outside").hint("merge"), "bucket")
        .join(nodes.select("id", "bands").hint("merge"), "id")
        .join(sets.hint("merge"), "id")
    )

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).alias(count[2:])

    def everywhere(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).alias(count[2:])

    kept = ["bucket", "band", "id", "component", "bands", "shingles"]
    asks = members.where("component != main").select(*kept, F.lit(True).alias("asks"), dealt("n_across"), everywhere("n_down"))
    offers = members.select(*kept, F.lit(False).alias("asks"), everywhere("n_across"), dealt("n_down"))
    cell = F.pmod(F.xxhash64("bucket", "across", "down"), F.lit(rows // BLOCK_ROWS_AT_ONCE + 1))
    return asks.unionByName(offers).groupBy(cell.alias("cell")).applyInPandas(_compare_blocks, "a long, b long")


def _edges(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by similar texts, one row per row of ``docs``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least doc_id that can be reached
    over links) and ``kept`` (whether that is the document itself). Two documents are linked
    when their sets of 5-word shingles have a similarity of 0.75 or more. Null or blank texts
    have no shingles and link with nothing. Rows that repeat a doc_id count as one document
    with several texts; rows without doc_id are never linked, keep a null component and are
    kept. Other columns are ignored, and an empty table gives an empty result."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = texts.mapInArrow(
        _sketch_batches, "doc_id long, n_shingles long, sum_key long, xor_key long, bands array<long>"
    ).checkpoint()
    key = ["n_shingles", "sum_key", "xor_key"]
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    copies = filled.groupBy(*key).agg(F.min("doc_id").alias("id"))
    nodes = (
        filled.join(copies.withColumnRenamed("id", "doc_id").hint("merge"), [*key, "doc_id"], "left_semi")
        .select(F.col("doc_id").alias("id"), "bands")
        .dropDuplicates(["id"])
        .checkpoint()
    )
    members = _members(nodes).checkpoint()
    sets = _shingle_sets(members, texts)
    groups = filled.join(copies.hint("merge"), key).select(F.col("doc_id").alias("node"), F.col("id").alias("component"))
    links = groups.where(F.lit(False))
    for turn in range(LEADER_TURNS):
        found = _verified(_leader_pairs(members, nodes, links, turn), sets)
        links = components(_edges(links).unionAll(found))
    rest = _remaining_links(members, nodes, sets, links)
    groups = components(_edges(links).unionAll(rest).unionAll(_edges(groups)))
    return (
        sketched.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the least doc_id.

    Of rows that repeat a doc_id one stays. Rows without doc_id all stay."""
    rows = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id")
    odd = rows.agg(F.count("*").alias("n"), F.min("kept").alias("kept")).where("n > 1 or not kept").checkpoint()
    single = docs.join(odd.hint("merge"), "doc_id", "left_anti")
    repeated = docs.join(odd.where("kept").hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.select(docs.columns).unionAll(repeated.select(docs.columns))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))
