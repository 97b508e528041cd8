"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in at most two bits.

Two fingerprints within two bits of each other have one in the middle that is at most one bit
away from both. So every distinct fingerprint is sent to itself and to its 64 neighbours, and
meets there with all that are close. As each visitor of a place differs from it in one bit or
none, all of them together fit into 64 bits and a flag: places are combined before and after
the shuffle into a single number, and no place ever holds a list. All visitors of one place
are within two bits of each other, so each is linked with the least of them, and the links are
verified and reduced to groups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.components import components
from paymart.operators.joins import join_spread
from paymart.sources.tables import table_path

WORDS = 3
SEED = 42
RADIUS = 2
SHINGLES_AT_ONCE = 1 << 18

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the hashes of all
    3-word shingles, repeats included. Words are runs without ASCII white space, A-Z in lower
    case. With fewer words the whole sequence is hashed; without any the fingerprint is 0."""
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(WORDS, len(words))
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True))
    set_in = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[at : at + SHINGLES_AT_ONCE]], ">u8")
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(spans)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py()) for t in batch["text"]], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])


def close_pairs(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``bits`` within the radius."""
    flips = F.expr("transform(sequence(0, 63), i -> shiftleft(1L, i))")
    visits = fingerprints.select("bits", F.explode(F.concat(F.array(F.lit(0).cast("long")), flips)).alias("flip"))
    places = (
        visits.groupBy(F.col("bits").bitwiseXOR(F.col("flip")).alias("place"))
        .agg(F.bit_or("flip").alias("flips"), F.max((F.col("flip") == 0).cast("int")).alias("itself"))
        .where(F.bit_count("flips") + F.col("itself") > 1)
    )
    visitors = F.expr(
        "concat(if(itself = 1, array(place), array()),"
        " transform(filter(sequence(0, 63), i -> getbit(flips, i) = 1), i -> place ^ shiftleft(1L, i)))"
    )
    found = places.select(visitors.alias("visitors")).select(
        F.array_min("visitors").alias("a"), F.explode("visitors").alias("b")
    )
    within = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS
    return found.where("a != b").distinct().where(within)


def _texts_of_one_document(known: DataFrame) -> DataFrame:
    """Links between the fingerprints of rows that repeat a doc_id with another text."""
    several = known.groupBy("doc_id").agg(F.min("bits").alias("a"), F.max("bits").alias("most")).where("a != most")
    return known.join(several, "doc_id").select("a", F.col("bits").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by close fingerprints, one row per row of ``docs``.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the least
    doc_id that can be reached over links, the document's own included. Null and blank texts
    have fingerprint 0 and are linked like any other. Rows that repeat a doc_id count as one
    document with several texts; rows without doc_id are linked with nothing and keep a null
    component. Other columns are ignored, and an empty table gives an empty result."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = texts.mapInArrow(_fingerprints, "doc_id long, bits long").checkpoint()
    known = marked.where("doc_id is not null")
    # From here on a text that is copied any number of times is a single row.
    distinct = known.groupBy("bits").agg(F.min("doc_id").alias("id"), F.max("doc_id").alias("last")).checkpoint()
    ids = distinct.select("bits", "id")
    links = (
        close_pairs(ids)
        .unionAll(_texts_of_one_document(known))
        .join(ids.toDF("a", "a_id"), "a")
        .join(ids.toDF("b", "b_id"), "b")
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    )
    groups = components(links)
    shared = (
        distinct.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .where("component is not null or id != last")
        .select("bits", F.coalesce("component", "id").alias("component"))
    )
    return join_spread(marked, shared, ["bits"], ["doc_id"]).select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all stored documents."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))
