"""What the library lacks, and what its catalogue leaves out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRACK_NUMBER = r"^([0-9]{1,3})(?:/([0-9]{1,3}))?\z"
# Audio file extensions of every format, in any case; the catalogue takes only some.
ALL_AUDIO_EXTS = (".mp3", ".ogg", ".m4a", ".flac", ".wav", ".wma", ".aac", ".opus", ".aiff", ".ape")


def incomplete_albums(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Albums that lack track numbers for which no unnumbered file can stand.

    A track number may name the album's total, as in '3/12'. Numbers are compared over
    all discs of an album. At most 999 numbers are collected for an album.
    """
    number = F.regexp_extract("tracknum", TRACK_NUMBER, 1).try_cast("int")
    total = F.regexp_extract("tracknum", TRACK_NUMBER, 2)
    numbered = tracks.select("album_path", number.alias("number"), total.try_cast("int").alias("total"))
    found = numbered.filter("number > 0").groupBy("album_path").agg(
        F.max(F.greatest("number", "total")).cast("long").alias("expected"),
        F.collect_set("number").alias("found"), F.count("*").alias("n_numbered"))
    missing = F.array_except(F.sequence(F.lit(1), F.col("expected").cast("int")), "found")
    of_album = albums.select(F.col("path").alias("album_path"), "artist", F.col("album_name").alias("album"), "tracks")
    return found.join(of_album, "album_path").select(
        "album_path", "artist", "album", "expected", F.array_join(missing, ",").alias("missing"),
        F.size(missing).cast("long").alias("n_missing"), (F.col("tracks") - F.col("n_numbered")).alias("unnumbered"),
    ).filter("n_missing > unnumbered")


def uncatalogued_audio(classified: DataFrame, folders: DataFrame, albums: DataFrame,
                       read_state: DataFrame) -> DataFrame:
    """Audio files of any format that are not in the tracks table, with the first reason that holds:
    'format', 'folder_name' (below an album folder off the naming pattern), 'place' (not directly
    inside an album), 'never_read' or 'failed'."""
    audio = classified.filter(~F.col("is_dir") & F.lower("ext").isin(*ALL_AUDIO_EXTS)).select(
        "path", "parent", "size_bytes", "kind", folder_at(2).alias("folder"))
    odd = folders.filter(~F.col("parsed")).select(F.col("path").alias("folder"), F.lit(True).alias("unparsed"))
    placed = albums.select(F.col("path").alias("parent"), F.lit(True).alias("in_album"))
    reads = read_state.select("path", "failed")
    reason = (F.when(F.col("kind") != "audio", "format").when(F.col("unparsed"), "folder_name")
              .when(F.col("in_album").isNull(), "place").when(F.col("failed").isNull(), "never_read")
              .when(F.col("failed"), "failed"))
    return audio.join(odd, "folder", "left").join(placed, "parent", "left").join(reads, "path", "left").select(
        "path", reason.alias("reason"), "size_bytes").filter("reason is not null")


def folder_at(depth: int) -> Column:
    """The folder at ``depth`` that holds a listing row; NULL for rows that lie no deeper."""
    up = F.col("depth") - depth
    parts = F.split("path", "/")
    return F.when(up > 0, F.array_join(F.slice(parts, 1, F.size(parts) - up), "/"))
