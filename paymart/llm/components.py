"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most edges that a task shortens at once.
RUN_EDGES = 500_000


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links the neighbours of each node to the least node around it.

    ``edges`` go from a larger node ``a`` to a smaller node ``b``. The large star re-links
    the neighbours above a node, the small star those below it and the node itself. Both are
    merge joins: the driver would hold a broadcast table for every join of every turn."""
    around = edges
    if larger:
        back = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        around = edges.select(F.inline(F.array(F.struct("a", "b"), back)))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = around.join(least.hint("merge"), "a")
    if larger:
        moved = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links every node of a task's edges to the least node that these edges lead to.

    Edges are taken in runs of bounded length, each on its own."""
    run: list[tuple[int, int]] = []

    def stars() -> pa.RecordBatch:
        above: dict[int, int] = {}

        def least(node: int) -> int:
            while (up := above.get(node, node)) != node:
                above[node] = node = above.get(up, up)
            return node

        for a, b in run:
            a, b = least(a), least(b)
            above[max(a, b)] = min(a, b)
        nodes = [node for node in above if least(node) != node]
        run.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([least(node) for node in nodes], pa.int64())], ["a", "b"]
        )

    for batch in batches:
        run += zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True)
        if len(run) >= RUN_EDGES:
            yield stars()
    yield stars()


def _written(state: DataFrame) -> tuple[DataFrame, tuple]:
    """The written table and a fingerprint of its rows."""
    state = state.checkpoint()
    return state, tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node with an edge.

    ``edges`` has two integer columns ``a`` and ``b``; direction, repeats, loops and nulls do
    not matter. Nodes that are the least of their component have no row. Each task first
    shortens its own edges; then each turn shrinks the distance to the least node by a constant
    factor and is written to the checkpoint folder. No group of edges is ever gathered whole."""
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state, now = _written(links.distinct().mapInArrow(_local_stars, "a long, b long").distinct())
    before = None
    while now != before and now[0]:
        before = now
        state, now = _written(_star(_star(state, larger=True), larger=False))
    return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
