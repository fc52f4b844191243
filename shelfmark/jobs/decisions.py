"""Jobs over reviewer decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.jobs.output import input_version, save
from shelfmark.library import Library
from shelfmark.operators import decisions, waivers
from shelfmark.sources import reports, store

INPUTS = ("entries", "raw_tags", "exceptions", "decisions")


def route_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings paired with their ordered, marked reviewer actions."""
    return Library.load(spark, tables_dir).routed


def flagged_for_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows for flagged findings, also written as a CSV report."""
    lib = Library.load(spark, tables_dir).materialize(("tracks", "albums", "routed"))
    rows = save(decisions.flagged_for_review(lib.routed, lib.albums, lib.variants),
                tables_dir, "flagged_for_review", "rows", INPUTS)
    store.write_once(spark, store.job_output_dir(spark, "flagged_for_review"), "report",
                     input_version(spark, tables_dir, INPUTS),
                     lambda path: reports.write_review_report(_as_text(rows), path))
    return rows


def _as_text(df: DataFrame) -> DataFrame:
    """Columns that CSV cannot hold, as JSON."""
    return df.select(*[F.to_json(f.name).alias(f.name)
                       if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
                       else F.col(f.name) for f in df.schema.fields])


def record_waivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The waiver ledger with reviewers' 'except' answers upserted, written as
    its new version."""
    lib = Library.load(spark, tables_dir).materialize(("tracks", "albums", "routed"))
    ledger = waivers.record_waivers(lib.exceptions, lib.routed, lib.albums)
    return save(ledger, tables_dir, "record_waivers", "exceptions", INPUTS)
