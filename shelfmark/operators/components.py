"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.store import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (src, dst) with the lowest node that it
    reaches: returns (node, label).

    Each round, a node takes the lowest grandparent label among its neighbours,
    passes it to its own parent, and jumps to its grandparent, so long chains
    shrink by half or more per round. Rounds go on until none changes a label.
    All steps are joins and partial aggregations; the labels of each round are
    written to the shared folder, which keeps the plan one round long.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.filter("src <> dst").distinct(), "edges")
    labels = both.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.first("src")).alias("label"))
    labels = cut_lineage(labels, "labels")
    while True:
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        known = labels.join(parents, "label").select("node", "label", "grand")
        best = both.join(known.select(F.col("node").alias("dst"), "grand"), "dst").groupBy(
            F.col("src").alias("node")).agg(F.min("grand").alias("best"))
        met = known.join(best, "node")
        own = met.select("node", F.least("label", "grand", "best").alias("offer"),
                         F.col("label").alias("old"))
        to_parent = met.select(F.col("label").alias("node"), F.col("best").alias("offer"),
                               F.lit(None).cast(own.schema["old"].dataType).alias("old"))
        new = cut_lineage(own.unionByName(to_parent).groupBy("node").agg(
            F.min("offer").alias("label"), F.max("old").alias("old")), "labels")
        labels = new.select("node", "label")
        if new.filter("label <> old").isEmpty():
            return labels
