"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts labelled with itself; each
round a node takes the smallest label among itself and its neighbours, then the label of
its label (which is never larger). Labels only decrease and stop changing when each node
carries the smallest node of its component. There is no round limit: the loop ends when a
round changes nothing. Each round's labels are checkpointed to the shared checkpoint
folder, which keeps the plan short however many rounds the graph needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; component is the smallest node id."""
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    und = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(
        F.col("a") != F.col("b")
    ).distinct().checkpoint()
    nodes = both.select(F.col("a").alias("node")).unionByName(both.select(F.col("b").alias("node"))).distinct()
    labels = nodes.withColumn("label", F.col("node")).checkpoint()
    while True:
        offers = und.join(labels.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(
            F.min("label").alias("offer")
        )
        stepped = labels.join(offers, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
        )
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = stepped.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
