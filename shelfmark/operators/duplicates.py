"""Recordings that the library holds more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_GAP_S = 2  # seconds between two copies' durations
_EDGES = r"^\s+|\s+$"


def duplicate_tracks(tracks: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Tracks whose tag artist, title and duration say that they are copies.

    Artists and titles are trimmed and lower-cased. Sorted by duration, a gap of more than
    ``max_gap_s`` ends a group. ``keep`` marks the largest file, ties to the lowest path.
    Tracks are first combined by duration, so the window that finds the gaps sees each
    duration once, however many tracks share a title.
    """
    named = tracks.select(
        "path", "album_path", "filesize", "duration_s",
        F.lower(F.regexp_replace("tagartist", _EDGES, "")).alias("who"),
        F.lower(F.regexp_replace("tagname", _EDGES, "")).alias("what"),
    ).filter("who <> '' and what <> '' and duration_s is not null")
    by_duration = named.groupBy("who", "what", "duration_s").agg(
        F.min("path").alias("lowest"), F.count("*").alias("n"),
        F.min(F.struct(F.col("filesize").isNull(), -F.col("filesize"), "path")).alias("best"))
    name = Window.partitionBy("who", "what")
    in_order = name.orderBy("duration_s")
    opens = F.col("duration_s") - F.lag("duration_s").over(in_order) > max_gap_s
    runs = by_duration.withColumn("opens", F.coalesce(opens, F.lit(False)).cast("int")).withColumn(
        "run", F.sum("opens").over(in_order))
    run = Window.partitionBy("who", "what", "run")
    groups = runs.select(
        "who", "what", "duration_s", F.min("lowest").over(run).alias("group_path"),
        F.sum("n").over(run).alias("n_copies"), F.min("best").over(run)["path"].alias("kept"),
    ).filter("n_copies > 1")
    return named.join(groups, ["who", "what", "duration_s"]).select(
        "path", "album_path", "group_path", "n_copies", (F.col("path") == F.col("kept")).alias("keep"))
