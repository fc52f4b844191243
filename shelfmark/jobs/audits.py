"""Audit jobs: findings where tags disagree with the folder layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.library import Library
from shelfmark.operators import audits


def album_tag_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unwaived albums whose album tag differs from the folder's name."""
    lib = Library.load(spark, tables_dir)
    return audits.album_tag_mismatch(lib.tracks, lib.exceptions)


def artist_mismatch_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unwaived albums whose tag artist or album artist differs."""
    lib = Library.load(spark, tables_dir)
    return audits.artist_mismatch(lib.tracks, lib.exceptions, "any")


def artist_mismatch_both(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unwaived albums with a track where both artist tags differ."""
    lib = Library.load(spark, tables_dir)
    return audits.artist_mismatch(lib.tracks, lib.exceptions, "both")


def artist_mismatch_no_albumartist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unwaived albums whose tag artist differs and album artist is missing."""
    lib = Library.load(spark, tables_dir)
    return audits.artist_mismatch(lib.tracks, lib.exceptions, "no_albumartist")


def album_tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tag artists and album artists per album."""
    return audits.album_tag_variants(Library.load(spark, tables_dir).tracks)


def mixed_disc_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unwaived albums with more than one disc number value."""
    lib = Library.load(spark, tables_dir)
    return audits.mixed_disc_albums(lib.tracks, lib.exceptions)


def disc_tracklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered track lists of mixed-disc albums."""
    lib = Library.load(spark, tables_dir)
    mixed = audits.mixed_disc_albums(lib.tracks, lib.exceptions)
    return audits.disc_tracklist(lib.tracks, mixed)


def long_year_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks whose date tag is longer than four characters."""
    lib = Library.load(spark, tables_dir)
    return audits.long_year_tracks(lib.tracks, lib.albums)


def year_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums whose long dates disagree with the folder year."""
    lib = Library.load(spark, tables_dir)
    return audits.year_conflicts(audits.long_year_tracks(lib.tracks, lib.albums))


def embedded_picture_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums with tracks that embed a picture."""
    lib = Library.load(spark, tables_dir)
    return audits.embedded_picture_albums(lib.tracks, lib.albums)


def artist_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of artist names tied together by tracks."""
    from shelfmark.operators import graph

    return graph.artist_alias_groups(Library.load(spark, tables_dir).tracks)
