"""Streaming jobs over a folder of input tables.

State and checkpoints live under ``<spark.checkpoint.dir>/shelfmark-streams``
in a folder per job and streamed table, so a rerun resumes (and, with nothing
new, returns the same state), a stopped run restarts cleanly, and files added to
the table are all that the next run reads. Other tables are fixed for a stream:
when one of them changes, the stream starts anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shelfmark.library import ALL_TABLES, Library
from shelfmark.session import shared_dir
from shelfmark.sources import store
from shelfmark.sources.tables import table_path
from shelfmark.streaming import jobs


def _state(spark: SparkSession, job: str, tables_dir: str, streamed: str,
           fixed: tuple[str, ...] = ()) -> str:
    """The state folder of a stream over ``streamed``. A table that is a single
    file cannot grow by new files, so there a changed file is a new stream."""
    source = table_path(tables_dir, streamed)
    inputs = [table_path(tables_dir, n) for n in fixed]
    if not store.is_dir(spark, source):
        inputs.append(source)
    of_source = hashlib.sha1(source.encode()).hexdigest()[:16]
    return (f"{shared_dir(spark)}/shelfmark-streams/{job}/"
            f"{of_source}-{store.input_fingerprint(spark, inputs)}")


def stream_current_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current read per file, kept by a stream over the tag-read log."""
    return jobs.stream_current_tags(
        spark, table_path(tables_dir, "raw_tags"),
        _state(spark, "stream_current_tags", tables_dir, "raw_tags"))


def stream_read_errors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly read and failure counts, kept by a stream over the log."""
    return jobs.stream_read_errors_hourly(
        spark, table_path(tables_dir, "raw_tags"),
        _state(spark, "stream_read_errors_hourly", tables_dir, "raw_tags"))


def stream_album_tag_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The album tag audit, kept current by a stream over the log."""
    lib = Library.load(spark, tables_dir).materialize(("classified", "album_keys"))
    return jobs.stream_album_tag_mismatch(
        spark, lib, table_path(tables_dir, "raw_tags"),
        _state(spark, "stream_album_tag_mismatch", tables_dir,
               "raw_tags", ("entries", "exceptions")))


def stream_route_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision routing, kept current by a stream over the answers."""
    lib = Library.load(spark, tables_dir).materialize(ALL_TABLES)
    lib.__dict__["findings"] = store.cut_lineage(lib.findings, "findings")
    return jobs.stream_route_decisions(
        spark, lib, table_path(tables_dir, "decisions"),
        _state(spark, "stream_route_decisions", tables_dir,
               "decisions", ("entries", "raw_tags", "exceptions")))


def stream_failing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that stay unreadable for a week, kept by a stream over the log."""
    return jobs.stream_failing_files(
        spark, table_path(tables_dir, "raw_tags"), _state(spark, "stream_failing_files", tables_dir, "raw_tags"))
