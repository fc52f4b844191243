"""Catalogue jobs: the tables a library scan produces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.jobs.output import save
from shelfmark.library import Library
from shelfmark.operators import audits, catalog, waivers


def current_tag_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current read per file from the tag-read log, stored as a table."""
    state = catalog.current_tag_state(Library.load(spark, tables_dir).raw_tags)
    return save(state, tables_dir, "current_tag_state", "current_reads", ("raw_tags",))


def classify_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing entry labelled audio, image, hidden image, subfolder
    or other, with its extension and stem."""
    return Library.load(spark, tables_dir).classified.select("path", "ext", "stem", "kind")


def parse_album_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album folder names split into album name, year and format."""
    return Library.load(spark, tables_dir).album_folders.select(
        "path", "artist", "parsed", "album_name", "year", "format")


def build_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The albums table."""
    return Library.load(spark, tables_dir).albums


def build_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracks table."""
    return Library.load(spark, tables_dir).tracks


def build_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The artists table."""
    return Library.load(spark, tables_dir).artists


def scan_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums holding unreadable audio files."""
    return Library.load(spark, tables_dir).errors


def tracks_albums_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks joined to albums by artist and album name."""
    lib = Library.load(spark, tables_dir)
    return audits.tracks_albums_by_name(lib.tracks, lib.albums)


def repeated_album_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists holding several album folders with one album name."""
    return audits.repeated_album_names(Library.load(spark, tables_dir).albums)


def prune_waivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The waiver ledger without waivers of albums that no longer exist."""
    lib = Library.load(spark, tables_dir)
    return waivers.prune_waivers(lib.exceptions, lib.albums)


def waiver_hygiene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies, type spelling and album existence of each waiver."""
    lib = Library.load(spark, tables_dir)
    return waivers.waiver_hygiene(lib.exceptions, lib.albums)
