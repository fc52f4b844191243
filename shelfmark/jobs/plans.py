"""Plan jobs: tag edits and file operations, automatic or from answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.jobs.output import input_version, save
from shelfmark.library import Library
from shelfmark.plans import discs, frames, images, names, years
from shelfmark.sources import reports, store


def _lib(spark: SparkSession, tables_dir: str) -> Library:
    return Library.load(spark, tables_dir)


def plan_year_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim long dates that agree with the folder year."""
    return years.plan_year_trim(_lib(spark, tables_dir).long_years)


def fill_missing_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill empty dates from the folder year; the edits are written."""
    lib = _lib(spark, tables_dir).materialize(("tracks",))
    edits = years.fill_missing_years(lib.tracks, lib.albums)
    return save(edits, tables_dir, "fill_missing_years", "tag_edits", ("entries", "raw_tags"))


def plan_year_retag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set the folder year on albums whose lookup confirms it."""
    lib = _lib(spark, tables_dir)
    return years.plan_year_retag(lib.verdicts, lib.tracks)


def plan_year_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename album folders whose lookup confirms the tag year."""
    lib = _lib(spark, tables_dir)
    return years.plan_year_rename(lib.verdicts, lib.album_keys)


def replace_various_albumartist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace placeholder album artists with the folder artist."""
    return names.replace_various_albumartist(_lib(spark, tables_dir).tracks)


def plan_set_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag edits from answers that set artist, album artist or album."""
    lib = _lib(spark, tables_dir).materialize(("album_keys", "tracks", "routed"))
    return names.plan_set_tags(lib.routed, lib.tracks)


def plan_delete_albumartist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album-artist deletions from answers."""
    lib = _lib(spark, tables_dir).materialize(("album_keys", "tracks", "routed"))
    return names.plan_delete_albumartist(lib.routed, lib.tracks)


def plan_artist_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist folder renames from answers."""
    lib = _lib(spark, tables_dir).materialize(("album_keys", "tracks", "routed"))
    return names.plan_artist_rename(lib.routed, lib.tracks, lib.album_keys)


def plan_album_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album folder renames from answers."""
    lib = _lib(spark, tables_dir).materialize(("album_keys", "tracks", "routed"))
    return names.plan_album_rename(lib.routed, lib.tracks, lib.album_keys)


def plan_disc_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disc edits from answers that set a whole album."""
    lib = _lib(spark, tables_dir).materialize(("album_keys", "tracks", "routed"))
    return discs.plan_disc_all(lib.routed, lib.tracks)


def plan_disc_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disc edits from answers that select track positions."""
    lib = _lib(spark, tables_dir).materialize(("album_keys", "tracks", "routed"))
    return discs.plan_disc_selected(lib.routed, lib.tracklist)


def plan_extract_picture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder images saved from embedded pictures. The plan is written with the
    bytes; the rows returned describe them by length and SHA-256."""
    lib = _lib(spark, tables_dir)
    plan = images.plan_extract_picture(lib.embedded, lib.tracks, lib.pictures)
    return save(plan, tables_dir, "plan_extract_picture", "file_ops",
                ("entries", "raw_tags")).drop("data")


def plan_strip_pictures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedded-picture deletions in albums with a folder image."""
    lib = _lib(spark, tables_dir)
    return images.plan_strip_pictures(lib.embedded, lib.tracks)


def clean_hidden_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the largest image of albums holding hidden images."""
    lib = _lib(spark, tables_dir)
    return images.clean_hidden_images(lib.albums, lib.classified)


def rename_single_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename lone visible images to a cover name players recognise."""
    lib = _lib(spark, tables_dir)
    return images.rename_single_cover(lib.albums, lib.classified)


def plan_drop_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete private ID3 frames from every current read carrying them."""
    return frames.plan_drop_frames(_lib(spark, tables_dir).reads)


def fetch_missing_covers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cover files planned from lookups, or failures with a search link. The
    plan is written with the images' bytes, the failures as a CSV report."""
    lib = _lib(spark, tables_dir)
    inputs = ("entries", "raw_tags", "responses", "cover_images")
    plan = save(images.fetch_missing_covers(lib.albums, lib.responses, lib.cover_images),
                tables_dir, "fetch_missing_covers", "covers", inputs)
    failures = plan.filter(F.col("outcome") == "failed").drop("data")
    store.write_once(spark, store.job_output_dir(spark, "fetch_missing_covers"), "failures",
                     input_version(spark, tables_dir, inputs),
                     lambda path: reports.write_review_report(failures, path))
    return plan.drop("data")


def tag_edit_plans(lib: Library) -> list[tuple[str, DataFrame]]:
    """Every tag-edit plan, in the order edits are applied (the last one
    for a (path, tag) wins)."""
    return [
        ("plan_year_trim", years.plan_year_trim(lib.long_years)),
        ("plan_year_retag", years.plan_year_retag(lib.verdicts, lib.tracks)),
        ("fill_missing_years", years.fill_missing_years(lib.tracks, lib.albums)),
        ("replace_various_albumartist", names.replace_various_albumartist(lib.tracks)),
        ("plan_set_tags", names.plan_set_tags(lib.routed, lib.tracks)),
        ("plan_delete_albumartist", names.plan_delete_albumartist(lib.routed, lib.tracks)),
        ("plan_disc_all", discs.plan_disc_all(lib.routed, lib.tracks)),
        ("plan_disc_selected", discs.plan_disc_selected(lib.routed, lib.tracklist)),
        ("plan_strip_pictures", images.plan_strip_pictures(lib.embedded, lib.tracks)),
        ("plan_drop_frames", frames.plan_drop_frames(lib.reads)),
    ]


def all_tag_edits(lib: Library) -> DataFrame:
    """The union of every tag-edit plan with its position in the order."""
    out = None
    for i, (_, df) in enumerate(tag_edit_plans(lib)):
        df = df.withColumn("plan_order", F.lit(i))
        out = df if out is None else out.unionByName(df)
    return out
