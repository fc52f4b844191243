"""Album-lookup jobs: requests, release dates and year verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.library import Library
from shelfmark.operators import lookups


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lookup URL per distinct artist and album needing a lookup."""
    lib = Library.load(spark, tables_dir)
    return lookups.lookup_requests(lib.year_conflicts, lib.albums)


def release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year conflicts with the release date found on their album page."""
    return Library.load(spark, tables_dir).release_dates


def year_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which side each year conflict's lookup confirms."""
    return Library.load(spark, tables_dir).verdicts
