"""Profile and statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs.output import save
from shelfmark.library import Library
from shelfmark.operators import freshness, stats

# Cut-off of the incremental-scan example: entries changed after it.
CHANGED_SINCE = "2026-06-01 00:00:00"


def mp4_tag_key_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many MP4 files without a comment flag carry each raw key."""
    lib = Library.load(spark, tables_dir)
    return stats.mp4_tag_key_frequency(lib.tracks, lib.reads)


def profile_mp4_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per album, the union of raw MP4 keys among tracks without comments. Written together
    with the key report: how many files carry each key."""
    lib = Library.load(spark, tables_dir)
    save(stats.mp4_tag_key_frequency(lib.tracks, lib.reads), tables_dir, "profile_mp4_tags", "key_occurrences",
         ("entries", "raw_tags"))
    profile = stats.profile_mp4_tags(lib.tracks, lib.reads)
    return save(profile, tables_dir, "profile_mp4_tags", "album_keys", ("entries", "raw_tags"))


def year_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks by tag year and albums by folder year."""
    lib = Library.load(spark, tables_dir)
    return stats.year_distribution(lib.tracks, lib.albums)


def format_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histograms of size, size per minute and duration per format."""
    return stats.format_distribution(Library.load(spark, tables_dir).tracks)


def approx_distinct_tag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct first values of each tag key."""
    return stats.approx_distinct_tag_values(Library.load(spark, tables_dir).reads)


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration quantiles per format."""
    return stats.approx_duration_quantiles(Library.load(spark, tables_dir).tracks)


def changed_albums_since(spark: SparkSession, tables_dir: str,
                         since: str = CHANGED_SINCE) -> DataFrame:
    """Albums with anything modified after ``since``."""
    lib = Library.load(spark, tables_dir)
    return freshness.changed_albums_since(lib.albums, lib.entries, since)


def tag_read_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose tags need reading again, written as a list for the reader."""
    lib = Library.load(spark, tables_dir)
    gaps = freshness.tag_read_gaps(lib.classified, lib.read_state)
    return save(gaps, tables_dir, "tag_read_gaps", "reread_list", ("entries", "raw_tags"))
