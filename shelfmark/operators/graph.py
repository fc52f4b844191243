"""Artist alias groups: connected components of the graph that tracks
draw between folder artists and tag artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.components import connected_components

# The catch-all compilation folder; its tracks tie unrelated artists.
COMPILATION_FOLDER = "Various Artists"


def alias_edges(tracks: DataFrame, compilation: str = COMPILATION_FOLDER) -> DataFrame:
    """Undirected edges (src, dst), src < dst, between a folder artist and
    a differing tag artist."""
    pairs = tracks.filter(
        (F.col("artist") != compilation) & F.col("tagartist").isNotNull()
        & (F.col("tagartist") != F.col("artist"))
    ).select(F.least("artist", "tagartist").alias("src"),
             F.greatest("artist", "tagartist").alias("dst"))
    return pairs.distinct()


def artist_alias_groups(tracks: DataFrame) -> DataFrame:
    """Names in components of two or more, with the component's lowest
    name and its size."""
    labels = connected_components(alias_edges(tracks))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").filter(F.col("group_size") >= 2).select(
        F.col("node").alias("name"), F.col("label").alias("group_name"), "group_size")
