"""Whole jobs: building and storing the catalogue, applying plans,
dashboards, and the multi-step repair jobs.

Jobs that write do so under ``<spark.checkpoint.dir>/shelfmark-output``,
one folder per job, each table as a version named after a fingerprint of
the inputs. A rerun on the same inputs, or a restart after a stop, finds
the committed versions and writes nothing twice; nothing is overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark import schemas
from shelfmark.jobs.output import ALL_INPUTS, input_version
from shelfmark.jobs.plans import all_tag_edits
from shelfmark.library import ALL_TABLES, PLAN_TABLES, Library
from shelfmark.operators import apply, audits, catalog, health, waivers
from shelfmark.plans import frames, images, names, years
from shelfmark.sources import listing as listing_io
from shelfmark.sources import reports, store

# Cut-off of the incremental tracks refresh: reads after it are new.
RESCAN_SINCE = "2026-12-01 00:00:00"


def _version(spark: SparkSession, tables_dir: str, inputs=ALL_INPUTS) -> str:
    return input_version(spark, tables_dir, inputs)


def _out(spark: SparkSession, job: str) -> str:
    return store.job_output_dir(spark, job)


# ---- plans applied ---------------------------------------------------------

def file_ops(lib: Library) -> DataFrame:
    """Every file-operation plan, with the bytes of created files."""
    parts = [
        images.plan_extract_picture(lib.embedded, lib.tracks, lib.pictures).select(
            "op", "src", "dst", "data", "rule"),
        images.fetch_missing_covers(lib.albums, lib.responses, lib.cover_images).filter(
            F.col("outcome") == "planned").select(
            F.lit("create").alias("op"), F.lit(None).cast("string").alias("src"), "dst", "data",
            F.lit("fetch_cover").alias("rule")),
        images.clean_hidden_images(lib.albums, lib.classified).withColumn(
            "data", F.lit(None).cast("binary")),
        images.rename_single_cover(lib.albums, lib.classified).withColumn(
            "data", F.lit(None).cast("binary")),
        years.plan_year_rename(lib.verdicts, lib.album_keys).withColumn(
            "data", F.lit(None).cast("binary")),
        names.plan_album_rename(lib.routed, lib.tracks, lib.album_keys).withColumn(
            "data", F.lit(None).cast("binary")),
        names.plan_artist_rename(lib.routed, lib.tracks, lib.album_keys).withColumn(
            "data", F.lit(None).cast("binary")),
    ]
    cols = ["op", "src", "dst", "data", "rule"]
    return reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])


def apply_tag_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edited file's tags and frames after all tag-edit plans."""
    lib = Library.load(spark, tables_dir).materialize(ALL_TABLES)
    return apply.apply_tag_edits(lib.reads, all_tag_edits(lib)).select(
        "path", "tags", "frames", "n_edits")


def plan_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files where plans disagree on a tag's outcome."""
    return apply.plan_conflicts(all_tag_edits(Library.load(spark, tables_dir).materialize(ALL_TABLES)))


def apply_file_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing after all file-operation plans; rejected operations
    are written, with their reason, to the job's output folder."""
    lib = Library.load(spark, tables_dir).materialize(PLAN_TABLES)
    listing, rejected = apply.apply_file_ops(lib.entries, file_ops(lib))
    store.write_version(rejected, _out(spark, "apply_file_ops"), "rejected",
                        _version(spark, tables_dir))
    return listing


# ---- dashboards ------------------------------------------------------------

def _audit_album_sets(lib: Library) -> dict[str, DataFrame]:
    """album_path rows of every audit, one per row the audit returns."""
    return {
        "long_year_tracks": lib.long_years.select("album_path"),
        "year_conflicts": lib.year_conflicts.select("album_path"),
        "fill_missing_years": health.album_of_path(
            years.fill_missing_years(lib.tracks, lib.albums)),
        "artist_mismatch_any": lib.artist_any.select("album_path"),
        "artist_mismatch_both": audits.artist_mismatch(
            lib.tracks, lib.exceptions, "both").select("album_path"),
        "artist_mismatch_no_albumartist": lib.artist_no_albumartist.select("album_path"),
        "album_tag_mismatch": lib.album_mismatch.select("album_path"),
        "replace_various_albumartist": health.album_of_path(
            names.replace_various_albumartist(lib.tracks)),
        "mixed_disc_albums": lib.mixed_discs.select("album_path"),
        "fetch_missing_covers": images.fetch_missing_covers(
            lib.albums, lib.responses, lib.cover_images).select("album_path"),
        "embedded_picture_albums": lib.embedded.select("album_path"),
        "clean_hidden_images": health.album_of_path(
            images.clean_hidden_images(lib.albums, lib.classified), "src"),
        "rename_single_cover": health.album_of_path(
            images.rename_single_cover(lib.albums, lib.classified), "src"),
    }


def audit_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows found and albums affected by every audit of the library."""
    lib = Library.load(spark, tables_dir).materialize()
    return health.audit_backlog(spark, _audit_album_sets(lib))


def album_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per album with a flag for each kind of problem."""
    lib = Library.load(spark, tables_dir).materialize()
    sets = {
        "long_dates": lib.long_years.select("album_path"),
        "year_conflict": lib.year_conflicts.select("album_path"),
        "missing_dates": health.album_of_path(years.fill_missing_years(lib.tracks, lib.albums)),
        "artist_mismatch": lib.artist_any.select("album_path"),
        "album_mismatch": lib.album_mismatch.select("album_path"),
        "mixed_discs": lib.mixed_discs.select("album_path"),
        "placeholder_albumartist": health.album_of_path(
            names.replace_various_albumartist(lib.tracks)),
        "missing_cover": lib.albums.filter(F.col("images").isNull()).select(
            F.col("path").alias("album_path")),
        "embedded_pictures": lib.embedded.select("album_path"),
        "hidden_images": lib.albums.filter(F.col("hidden").isNotNull()).select(
            F.col("path").alias("album_path")),
        "read_errors": lib.errors.select("album_path"),
    }
    return health.album_health(lib.albums, lib.exceptions, sets)


# ---- the catalogue scan ------------------------------------------------------

def build_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the catalogue: artists, albums, tracks and errors,
    plus the pruned waiver ledger as a new version. Returns one row of
    totals, counted from the stored tables.

    Restart-safe: each table is one committed version named after the
    inputs' fingerprint; a restarted run skips tables already committed
    and rewrites none.
    """
    out = out_dir or _out(spark, "build_catalog")
    version = _version(spark, tables_dir, ("entries", "raw_tags", "exceptions"))
    lib = Library.load(spark, tables_dir).materialize()
    written = {}
    tables = {
        "tracks": (lib.tracks, schemas.TRACKS),
        "albums": (lib.albums, schemas.ALBUMS),
        "artists": (lib.artists, schemas.ARTISTS),
        "errors": (lib.errors, schemas.ERRORS),
        "exceptions": (waivers.prune_waivers(lib.exceptions, lib.albums), schemas.EXCEPTIONS),
    }
    for name, (df, schema) in tables.items():
        path = store.write_version(df.select(*schema.fieldNames()), out, name, version)
        written[name] = spark.read.schema(schema).parquet(path)
    counts = [
        written["artists"].agg(F.count("*").alias("artists")),
        written["albums"].agg(F.count("*").alias("albums"),
                              F.count("tracks").alias("albums_with_audio")),
        written["tracks"].agg(F.count("*").alias("tracks")),
        written["errors"].agg(F.count("*").alias("errors")),
    ]
    # Each side is one global aggregate row, so these joins pair single rows.
    row = reduce(lambda a, b: a.crossJoin(b), counts)
    return row.select(*[F.col(c).cast("long") for c in
                        ("artists", "albums", "albums_with_audio", "tracks", "errors")])


def rescan_albums(spark: SparkSession, tables_dir: str, since: str = RESCAN_SINCE,
                  out_dir: str | None = None) -> DataFrame:
    """Refresh the tracks table incrementally.

    The stored table holds tracks built from reads up to ``since``. Albums
    with a file read after ``since`` are rebuilt from the whole log and
    written as a separate refresh layer; every other album's rows stay in
    the stored table, untouched. The result (stored rows of untouched
    albums plus the refresh layer) equals a full rebuild.

    The stored table is named after the listing and the reads it was built
    from. Newer reads leave it as it is; a read that arrives late, from
    before ``since``, makes a new one.
    """
    out = out_dir or _out(spark, "rescan_albums")
    version = _version(spark, tables_dir, ("entries", "raw_tags"))
    lib = Library.load(spark, tables_dir).materialize(("classified", "album_keys"))
    cutoff = F.lit(since).cast("timestamp_ntz")
    old_log = lib.raw_tags.filter(F.col("read_at") <= cutoff)
    seen = old_log.agg(F.count("*").alias("reads"), F.sum(
        F.xxhash64("path", "read_id").cast("decimal(20,0)")).alias("ids")).first()
    old_tracks = catalog.build_tracks(lib.classified, lib.album_keys, catalog.track_reads(old_log))
    base_path = store.write_version(
        old_tracks, out, "tracks_base",
        f"{_version(spark, tables_dir, ('entries',))}-{seen.reads}-{seen.ids or 0}")
    stored = spark.read.schema(schemas.TRACKS).parquet(base_path)
    touched_files = lib.raw_tags.filter(F.col("read_at") > cutoff).select("path").distinct()
    refreshed = lib.classified.filter(F.col("kind") == "audio").join(
        touched_files, "path", "left_semi").select(
        F.col("parent").alias("album_path")).distinct().join(
        lib.album_keys.select(F.col("path").alias("album_path")), "album_path", "left_semi")
    fresh = lib.tracks.join(refreshed, "album_path", "left_semi")
    layer_path = store.write_version(fresh, out, "tracks_refresh", version)
    layer = spark.read.schema(schemas.TRACKS).parquet(layer_path)
    kept = stored.join(refreshed, "album_path", "left_anti").withColumn(
        "refreshed", F.lit(False))
    return kept.unionByName(layer.withColumn("refreshed", F.lit(True)))


def load_listing(spark: SparkSession, tables_dir: str,
                 root: str = listing_io.DEFAULT_ROOT) -> DataFrame:
    """Validate the listing: write the valid rows and a quarantine of the
    invalid ones with their reason; return path, valid, reason."""
    lib = Library.load(spark, tables_dir)
    checked = listing_io.validate_listing(lib.entries, root)
    out = _out(spark, "load_listing")
    version = _version(spark, tables_dir, ("entries",))
    store.write_version(checked.filter("valid").select(*schemas.ENTRIES.fieldNames()),
                        out, "validated", version)
    store.write_version(checked.filter(~F.col("valid")), out, "quarantine", version)
    return checked.select("path", "valid", "reason")


# ---- the year jobs -------------------------------------------------------------

def repair_long_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim dates that agree with the folder year, collect the albums that
    disagree with their looked-up release date, write the trim edits and
    the year review report, and return the totals."""
    lib = Library.load(spark, tables_dir).materialize(("tracks", "albums", "long_years"))
    out = _out(spark, "repair_long_years")
    version = _version(spark, tables_dir)
    trims = years.plan_year_trim(lib.long_years)
    trims_path = store.write_version(trims, out, "tag_edits", version)
    store.write_once(spark, out, "year_review", version,
                     lambda p: reports.write_review_report(lib.release_dates, p))
    t = spark.read.parquet(trims_path)
    parts = [
        lib.long_years.agg(F.count("*").alias("long_tracks")),
        t.agg(F.count("*").alias("trimmed")),
        years.year_trim_skipped(lib.long_years).agg(F.count("*").alias("skipped")),
        lib.year_conflicts.agg(F.count("*").alias("conflict_albums")),
        lib.release_dates.agg(
            F.count_if(F.col("release_date") == "<>").alias("failed_lookups"),
            F.count_if(F.col("release_date").isNull()).alias("no_date")),
    ]
    row = reduce(lambda a, b: a.crossJoin(b), parts)
    return row.select(*[F.col(c).cast("long") for c in (
        "long_tracks", "trimmed", "skipped", "conflict_albums", "failed_lookups", "no_date")])


def read_year_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the year verdicts as a review report, then read it back as a
    reviewer's edited copy would be read."""
    lib = Library.load(spark, tables_dir).materialize(("verdicts",))
    out = _out(spark, "read_year_review")
    version = _version(spark, tables_dir)
    path = store.write_once(spark, out, "report", version,
                            lambda p: reports.write_review_report(lib.verdicts, p))
    return reports.read_year_review(spark, path)


def repair_year_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the verdicts, retag albums whose folder year the lookup
    confirms and rename folders whose tag year it confirms; record the
    rest as failures. Returns one row per album: its action and outcome."""
    lib = Library.load(spark, tables_dir).materialize(("album_keys", "tracks", "verdicts"))
    retag, rename, outcomes = _year_repairs(lib)
    out = _out(spark, "repair_year_mismatch")
    version = _version(spark, tables_dir)
    store.write_version(retag, out, "tag_edits", version)
    store.write_version(rename, out, "file_ops", version)
    return outcomes


def _year_repairs(lib: Library) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tag edits and folder renames that the verdicts lead to, and each album's outcome."""
    retag = years.plan_year_retag(lib.verdicts, lib.tracks)
    rename = years.plan_year_rename(lib.verdicts, lib.album_keys)
    _, rejected = apply.apply_file_ops(lib.entries, rename.withColumn("data", F.lit(None).cast("binary")))
    edits = retag.groupBy(F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1).alias("album_path")
                          ).agg(F.count("*").alias("n_edits"))
    editable = lib.tracks.filter(F.col("ext").isin(*years.EDITABLE_FORMATS)).select(
        "album_path", F.lit(True).alias("editable")).distinct()
    rej = rejected.select(F.col("src").alias("folder_path"), F.lit(True).alias("rejected"))
    v = lib.verdicts.join(lib.album_keys.select(F.col("path").alias("album_path"),
                                                "folder_path"), "album_path")
    v = v.join(edits, "album_path", "left").join(rej, "folder_path", "left").join(
        editable, "album_path", "left")
    outcome = (F.when(F.col("result") == "Folder",
                      F.when(F.col("n_edits") > 0, "fixed").when(
                          F.col("editable"), "already fine").otherwise("skipped"))
               .when(F.col("result") == "Tag",
                     F.when(F.col("rejected"), "failed").otherwise("renamed"))
               .otherwise("failed"))
    return retag, rename, v.select(
        "album_path", "artist", "album", "year", "lookup_year", "result",
        F.coalesce("n_edits", F.lit(0)).alias("n_edits"), outcome.alias("outcome"))


# ---- review reports and summaries --------------------------------------------

def write_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the missing-cover failures as CSV and as HTML rows with the
    search URLs as links; return the rows written."""
    lib = Library.load(spark, tables_dir).materialize(("albums",))
    failures = images.fetch_missing_covers(lib.albums, lib.responses, lib.cover_images).filter(
        F.col("outcome") == "failed").select("album_path", "artist", "album", "search_url")
    out = _out(spark, "write_review_report")
    version = _version(spark, tables_dir)
    for fmt in ("csv", "html"):
        store.write_once(spark, out, fmt, version,
                         lambda p, fmt=fmt: reports.write_review_report(
                             failures, p, fmt, link_columns=("search_url",)))
    return failures


def fix_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of outcomes per fix rule."""
    lib = Library.load(spark, tables_dir).materialize(("classified", "album_keys", "tracks", "albums", "verdicts"))
    long_years = lib.long_years
    # Whether a cover was fetched shows in its first byte; the rest need not be shuffled.
    covers = lib.cover_images.withColumn("data", F.substring("data", 1, 1))
    rows = [
        years.plan_year_trim(long_years).select(F.lit("year_trim").alias("rule"),
                                                F.lit("fixed").alias("outcome")),
        years.year_trim_skipped(long_years).select(F.lit("year_trim").alias("rule"),
                                                   F.lit("skipped").alias("outcome")),
        long_years.filter(F.substring("tagyear", 1, 4) != F.col("year")).select(
            F.lit("year_trim").alias("rule"), F.lit("mismatched").alias("outcome")),
        years.fill_missing_years(lib.tracks, lib.albums).select(
            F.lit("year_fill").alias("rule"), F.lit("fixed").alias("outcome")),
        names.replace_various_albumartist(lib.tracks).select(
            F.lit("albumartist_from_folder").alias("rule"), F.lit("fixed").alias("outcome")),
        images.clean_hidden_images(lib.albums, lib.classified).select(
            F.col("rule"), F.when(F.col("op") == "delete", "deleted")
            .when(F.col("op") == "unhide", "unhidden").otherwise("renamed").alias("outcome")),
        images.rename_single_cover(lib.albums, lib.classified).select(
            "rule", F.lit("renamed").alias("outcome")),
        lib.albums.filter(F.col("images") == 1).join(
            images.rename_single_cover(lib.albums, lib.classified).select(
                F.regexp_extract("src", r"(?s)^(.*)/[^/]*$", 1).alias("path")),
            "path", "left_anti").select(F.lit("cover_rename").alias("rule"),
                                        F.lit("already fine").alias("outcome")),
        images.fetch_missing_covers(lib.albums, lib.responses, covers).select(
            F.lit("fetch_cover").alias("rule"),
            F.when(F.col("outcome") == "planned", "fixed").otherwise("failed").alias("outcome")),
        _year_repairs(lib)[2].select(F.lit("year_lookup").alias("rule"), "outcome"),
    ]
    counts = reduce(DataFrame.unionByName, rows).groupBy("rule", "outcome").agg(
        F.count("*").alias("n"))
    from pyspark.sql import Window
    total = F.sum("n").over(Window.partitionBy("rule"))
    return counts.select("rule", "outcome", "n",
                         F.round(F.try_divide(F.col("n") * 100.0, total), 2).alias("pct"))


def strip_embedded_pictures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save folder images from embedded pictures where the folder has
    none, then strip embedded pictures where it has one. Writes both plans
    and returns per album the action taken and the rows planned."""
    lib = Library.load(spark, tables_dir).materialize(("album_keys", "tracks", "albums"))
    extract = images.plan_extract_picture(lib.embedded, lib.tracks, lib.pictures)
    strip = images.plan_strip_pictures(lib.embedded, lib.tracks)
    out = _out(spark, "strip_embedded_pictures")
    version = _version(spark, tables_dir, ("entries", "raw_tags"))
    # Counted from the written plans: planning again would shuffle the pictures again.
    extracted = spark.read.schema(schemas.FILE_OPS).parquet(store.write_version(
        extract.select("op", "src", "dst", "data", "rule"), out, "file_ops", version))
    stripped = spark.read.schema(strip.schema).parquet(store.write_version(strip, out, "tag_edits", version))
    a = extracted.select(F.regexp_extract("dst", r"(?s)^(.*)/[^/]*$", 1).alias("album_path"),
                       F.lit("extract_picture").alias("action"), F.lit(1).alias("n"))
    b = stripped.select(F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1).alias("album_path"),
                     F.lit("strip_picture").alias("action"), F.lit(1).alias("n"))
    return a.unionByName(b).groupBy("album_path", "action").agg(F.sum("n").alias("n_rows"))
