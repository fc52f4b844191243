"""The library: input tables plus the catalogue derived from them.

``Library`` wires the operators together. Each derived table is a lazy
DataFrame built once per Library object, so a job that uses the tracks
table several times shares one plan (and Spark reuses its exchanges).
``materialize`` writes the core tables to the shared checkpoint folder,
cutting lineage for long multi-step jobs and making them survive the loss
of executors.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import audits, catalog, decisions, lookups
from shelfmark.sources.tables import read_input


# Derived tables of the listing and the tag reads; the second group also needs
# waivers, decisions and lookups.
CATALOG_TABLES = ("classified", "album_keys", "tracks", "albums")
PLAN_TABLES = (*CATALOG_TABLES, "routed", "verdicts")
# Jobs that edit tags also need the whole reads, which are large.
ALL_TABLES = ("reads", *PLAN_TABLES)


class Library:
    """Input tables of one media library and its derived catalogue."""

    def __init__(self, spark: SparkSession, inputs: dict[str, DataFrame]):
        self.spark = spark
        self.inputs = dict(inputs)
        self._materialized: set[str] = set()

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str,
             names: tuple[str, ...] = ("entries", "raw_tags", "exceptions",
                                       "decisions", "responses",
                                       "release_pages", "cover_images")) -> "Library":
        """Lazily read the input tables of ``tables_dir``."""
        lib = cls(spark, {})
        lib.tables_dir = tables_dir
        lib._names = names
        return lib

    def table(self, name: str) -> DataFrame:
        if name not in self.inputs:
            self.inputs[name] = read_input(self.spark, self.tables_dir, name)
        return self.inputs[name]

    # raw inputs
    @property
    def entries(self) -> DataFrame:
        return self.table("entries")

    @property
    def raw_tags(self) -> DataFrame:
        return self.table("raw_tags")

    @property
    def exceptions(self) -> DataFrame:
        return self.table("exceptions")

    @property
    def decisions(self) -> DataFrame:
        return self.table("decisions")

    @property
    def responses(self) -> DataFrame:
        return self.table("responses")

    @property
    def release_pages(self) -> DataFrame:
        return self.table("release_pages")

    @property
    def cover_images(self) -> DataFrame:
        return self.table("cover_images")

    # derived catalogue
    @cached_property
    def reads(self) -> DataFrame:
        """Current read of each file, with its tag payload."""
        return catalog.current_reads(self.raw_tags)

    @cached_property
    def read_state(self) -> DataFrame:
        """Current read of each file without its tags."""
        return catalog.current_reads(self.raw_tags, payload=())

    @cached_property
    def pictures(self) -> DataFrame:
        """Embedded pictures of the current reads."""
        written = "reads" in self._materialized
        return catalog.current_pictures(self.raw_tags, self.reads if written else self.read_state)

    @cached_property
    def classified(self) -> DataFrame:
        return catalog.classify_entries(self.entries)

    @cached_property
    def album_folders(self) -> DataFrame:
        return catalog.parse_album_folders(self.entries)

    @cached_property
    def album_keys(self) -> DataFrame:
        """Albums and sub-albums with their parsed parts (no contents)."""
        return catalog.album_list(self.classified, self.album_folders)

    @cached_property
    def tracks(self) -> DataFrame:
        written = "reads" in self._materialized
        reads = self.reads if written else catalog.track_reads(self.raw_tags)
        return catalog.build_tracks(self.classified, self.album_keys, reads)

    @cached_property
    def albums(self) -> DataFrame:
        contents = catalog.album_contents(self.classified, self.album_keys)
        return catalog.build_albums(self.album_keys, contents, self.tracks)

    @cached_property
    def artists(self) -> DataFrame:
        return catalog.build_artists(self.entries, self.classified, self.albums,
                                     self.tracks)

    @cached_property
    def errors(self) -> DataFrame:
        return catalog.scan_errors(self.classified, self.album_keys, self.read_state)

    # audits and their derived findings
    @cached_property
    def album_mismatch(self) -> DataFrame:
        return audits.album_tag_mismatch(self.tracks, self.exceptions)

    @cached_property
    def artist_any(self) -> DataFrame:
        return audits.artist_mismatch(self.tracks, self.exceptions, "any")

    @cached_property
    def artist_no_albumartist(self) -> DataFrame:
        return audits.artist_mismatch(self.tracks, self.exceptions, "no_albumartist")

    @cached_property
    def mixed_discs(self) -> DataFrame:
        return audits.mixed_disc_albums(self.tracks, self.exceptions)

    @cached_property
    def tracklist(self) -> DataFrame:
        return audits.disc_tracklist(self.tracks, self.mixed_discs)

    @cached_property
    def findings(self) -> DataFrame:
        return decisions.findings(self.artist_no_albumartist, self.artist_any,
                                  self.album_mismatch, self.mixed_discs)

    @cached_property
    def routed(self) -> DataFrame:
        return decisions.route_decisions(self.findings, self.decisions)

    @cached_property
    def long_years(self) -> DataFrame:
        return audits.long_year_tracks(self.tracks, self.albums)

    @cached_property
    def year_conflicts(self) -> DataFrame:
        return audits.year_conflicts(self.long_years)

    @cached_property
    def release_dates(self) -> DataFrame:
        return lookups.release_dates(self.year_conflicts, self.responses, self.release_pages)

    @cached_property
    def verdicts(self) -> DataFrame:
        return lookups.year_verdicts(self.release_dates)

    @cached_property
    def embedded(self) -> DataFrame:
        return audits.embedded_picture_albums(self.tracks, self.albums)

    @cached_property
    def variants(self) -> DataFrame:
        return audits.album_tag_variants(self.tracks)

    def materialize(self, names: tuple[str, ...] = CATALOG_TABLES, keys: dict[str, str] | None = None) -> "Library":
        """Write derived tables once to the shared folder and read them back,
        those named in ``keys`` in buckets by that column.

        Later steps read the checkpointed files instead of recomputing the
        joins, and a lost executor costs a re-read rather than a rebuild.
        """
        from shelfmark.sources.store import bucketed, cut_lineage

        keys = keys or {}
        for name in names:
            if name in self._materialized:
                continue
            df = getattr(self, name)
            self.__dict__[name] = bucketed([df], keys[name], name) if name in keys else cut_lineage(df, name)
            self._materialized.add(name)
        return self
