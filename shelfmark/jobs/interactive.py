"""The four interactive audits as whole jobs: findings, reviewer answers,
and everything the answers plan (tag edits, renames, waivers, review rows).

Each job writes its plans under its output folder and returns one row per
finding saying what was decided and planned for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import parent_of
from shelfmark.library import PLAN_TABLES, Library
from shelfmark.operators import decisions, suggest, waivers
from shelfmark.plans import discs, names
from shelfmark.sources import reports, store
from shelfmark.sources.tables import table_path

INPUTS = ("entries", "raw_tags", "exceptions", "decisions")


def _run(spark: SparkSession, tables_dir: str, audit: str) -> DataFrame:
    lib = Library.load(spark, tables_dir).materialize(PLAN_TABLES)
    routed = lib.routed.filter(F.col("audit") == audit)
    if audit == "disc_number":
        edits = [discs.plan_disc_all(routed, lib.tracks),
                 discs.plan_disc_selected(routed, lib.tracklist)]
        renames = []
    else:
        edits = [names.plan_set_tags(routed, lib.tracks),
                 names.plan_delete_albumartist(routed, lib.tracks)]
        renames = [names.plan_album_rename(routed, lib.tracks, lib.album_keys)
                   if audit == "album_tag" else
                   names.plan_artist_rename(routed, lib.tracks, lib.album_keys)]
    tag_edits = reduce(DataFrame.unionByName, edits)
    ledger = waivers.record_waivers(lib.exceptions, routed, lib.albums)
    review = decisions.flagged_for_review(routed, lib.albums, lib.variants)

    out = store.job_output_dir(spark, f"audit_{audit}")
    version = store.input_fingerprint(spark, [table_path(tables_dir, n) for n in INPUTS])
    store.write_version(tag_edits, out, "tag_edits", version)
    if renames:
        store.write_version(renames[0], out, "file_ops", version)
    store.write_version(ledger.drop("new"), out, "exceptions", version)
    store.write_once(spark, out, "review", version,
                     lambda p: reports.write_review_report(review, p, "csv"))
    if audit == "disc_number":
        store.write_version(lib.tracklist, out, "tracklists", version)

    per_album_edits = tag_edits.groupBy(parent_of(F.col("path")).alias("album_path")).agg(
        F.count("*").alias("n_tag_edits"))
    applied = routed.groupBy("album_path").agg(
        F.count_if(F.col("status") == "apply").alias("n_applied"),
        F.count_if(F.col("status") == "invalid").alias("n_invalid"),
        F.count_if(F.col("status") == "cancelled").alias("n_cancelled"),
        F.bool_or(F.col("status") == "pending").alias("pending"),
        F.bool_or((F.col("status") == "apply") & (F.col("action") == "flag")).alias("flagged"),
        F.bool_or((F.col("status") == "apply") & (F.col("action") == "except")).alias("waived"))
    result = applied.join(per_album_edits, "album_path", "left")
    if renames:
        src_of = lib.album_keys.select(
            F.col("path").alias("album_path"),
            (F.col("artist_path") if audit != "album_tag" else F.col("folder_path")).alias("src"))
        renamed = src_of.join(renames[0].select("src", "dst"), "src").select(
            "album_path", F.col("dst").alias("rename_to"))
        result = result.join(renamed, "album_path", "left")
    else:
        result = result.withColumn("rename_to", F.lit(None).cast("string"))
    suggestion = suggest.suggest_review_actions(lib.routed, lib.tracks).filter(
        F.col("audit") == audit).select("album_path", "suggested_action")
    return result.join(suggestion, "album_path", "left").select(
        F.lit(audit).alias("audit"), "album_path", "pending", "n_applied", "n_invalid",
        "n_cancelled", F.coalesce("n_tag_edits", F.lit(0)).alias("n_tag_edits"), "rename_to",
        "waived", "flagged", "suggested_action")


def audit_artist_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The artist tag audit, answered and planned."""
    return _run(spark, tables_dir, "artist_tag")


def audit_artist_no_albumartist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The missing-album-artist audit, answered and planned."""
    return _run(spark, tables_dir, "artist_no_albumartist")


def audit_album_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The album tag audit, answered and planned."""
    return _run(spark, tables_dir, "album_tag")


def audit_disc_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The disc-number audit, with track lists, answered and planned."""
    return _run(spark, tables_dir, "disc_number")


def suggest_review_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested actions for findings still waiting for an answer."""
    lib = Library.load(spark, tables_dir).materialize(PLAN_TABLES)
    return suggest.suggest_review_actions(lib.routed, lib.tracks)
