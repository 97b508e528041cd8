"""How text filters interact: what each one removes in every order in which they can run.

Each document is reduced to the set of filters that it fails, as bits of a mask. From then on
only the number of documents in each cell (part of the corpus and mask) matters. A recursive
query extends the empty prefix by every filter not yet used, carries the bits applied so far
past each mask, and so knows for every step of every order what happens to a cell there. There
are 32 masks and 325 prefixes, whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paymart.sources.tables import table_path

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SPACES = r"[\x20\x09-\x0D]+"

STEPS_SQL = """
WITH RECURSIVE steps (prefix, step, applied, mask, fails, failed_before) AS (
    SELECT CAST('' AS STRING), 0, 0, CAST(id AS INT), FALSE, FALSE FROM range({masks})
    UNION ALL
    SELECT concat(prefix, substring({filters}, place + 1, 1)), step + 1, applied | shiftleft(1, place), mask,
           (mask & shiftleft(1, place)) != 0, (mask & applied) != 0
    FROM steps LATERAL VIEW explode(sequence(0, {last})) filters AS place
    WHERE (applied & shiftleft(1, place)) = 0
)
SELECT prefix, step, mask,
       NOT fails AND NOT failed_before AS kept,
       fails AND NOT failed_before AS removed,
       fails AND failed_before AS redundant,
       fails AND bit_count(mask) = 1 AS unique_fails
FROM steps WHERE step > 0
"""

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, as bits 0 to 3."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failures = [
        n < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * n,
        100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.length(text).cast("long"),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and ``mask`` of failed filters: ``n``, and how many of them are
    labelled ``good`` or ``toxic``."""
    text = F.coalesce("text", F.lit(""))
    marked = docs.select(
        F.col("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        failed_filters(text).alias("mask"),
    ).checkpoint()
    # The last filter fails copies of a text under a smaller id. Joining on id and digest
    # spreads even a text that is copied all over the corpus.
    firsts = marked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    judged = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    is_copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (
        marked.join(firsts, ["digest", "doc_id"], "left")
        .join(judged, "doc_id", "left")
        .groupBy("part", (F.col("mask") + F.when(is_copy, 1 << 4).otherwise(0)).alias("mask"))
        .agg(
            F.count("*").alias("n"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each part of the corpus.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. Returns ``part`` (the source; empty when null), ``filter_order``, ``step`` and
    counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its
    filter but removed earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, the filter's removals over all orders.

    Filters: A under 50 words, B under 65% distinct words, C over 5% capitals, D any of
    ``#$%&*|``, E same text as a smaller doc_id. Null texts are empty. Rows without doc_id are
    counted but are never copies; a row that repeats a doc_id with the same text isn't a copy
    either. Several labels of a document count as good or toxic if one of them is. Other columns
    are ignored, and an empty table gives an empty result."""
    spark = docs.sparkSession
    steps = spark.sql(STEPS_SQL.format(masks=1 << len(FILTERS), filters=f"'{FILTERS}'", last=len(FILTERS) - 1)).cache()
    orders = steps.where(F.col("step") == len(FILTERS)).select(F.col("prefix").alias("filter_order")).distinct()
    every_step = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    every_step = every_step.withColumn("prefix", F.expr("left(filter_order, step)"))

    def total(of: str, where: str) -> Column:
        return F.sum(F.when(F.col(where), F.col(of)).otherwise(0)).alias(where)

    # Both sides that are broadcast have a fixed number of rows: 10,400 and 600.
    per_prefix = (
        mask_cells(docs, labels)
        .join(F.broadcast(steps.drop("step")), "mask")
        .groupBy("part", "prefix")
        .agg(
            *[total("n", c) for c in ("kept", "removed", "redundant", "unique_fails")],
            total("good", "removed").alias("good_lost"),
            total("toxic", "removed").alias("toxic_lost"),
        )
    )
    letter = F.expr("right(prefix, 1)")
    return per_prefix.join(F.broadcast(every_step), "prefix").select(
        "part",
        "filter_order",
        "step",
        *COUNTS,
        F.sum("removed").over(Window.partitionBy("part", letter)).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The filter audit of all stored documents by source."""
    docs, labels = (spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "labels"))
    return audit(docs, labels)
