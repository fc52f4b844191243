"""Streaming jobs over the tag-read log and the reviewer answers.

Each job reads its source as a file stream with the declared schema,
keeps its checkpoint under ``state_dir`` and writes every micro-batch
through a ``BatchLog``; the returned DataFrame is the state after all
available rows were processed. Restarting with the same ``state_dir``
resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark import schemas
from shelfmark.functions import first_value, parent_of
from shelfmark.library import Library
from shelfmark.operators import decisions as routing
from shelfmark.operators.waivers import exclude_waived
from shelfmark.sources import store
from shelfmark.streaming.sink import BATCH, BatchLog, latest_by_key, run_available


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or a single
    Parquet file (streamed from its folder, filtered by name)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if store.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


CURRENT_SCHEMA = "path string, read_id bigint, read_at timestamp_ntz, n_reads bigint, " \
                 "failed boolean, had_failure boolean"


def stream_current_tags(spark: SparkSession, raw_tags_path: str, state_dir: str,
                        max_files: int | None = None) -> DataFrame:
    """Keep one current read per file as reads stream in.

    A streaming aggregation per path keeps the greatest (read_at, read_id)
    and the set of read ids seen (so a repeated delivery counts once); each
    micro-batch's changed paths are upserted into the current-read table.
    Late rows with an older read_at never replace a newer read.
    """
    src = _source(spark, raw_tags_path, schemas.RAW_TAGS, max_files)
    failed = F.col("error").isNotNull()
    agg = src.groupBy("path").agg(
        F.max(F.struct("read_at", "read_id", failed.alias("failed"))).alias("cur"),
        F.collect_set("read_id").alias("ids"),
        F.max(failed).alias("had_failure"),
    ).select("path", F.col("cur.read_id").alias("read_id"), F.col("cur.read_at").alias("read_at"),
             F.size("ids").cast("long").alias("n_reads"), F.col("cur.failed").alias("failed"),
             "had_failure")
    log = BatchLog(spark, f"{state_dir}/tables")
    run_available(agg, f"{state_dir}/checkpoint",
                  lambda df, bid: log.write(df, bid, "current"), output_mode="update")
    state = log.read("current", spark.createDataFrame([], CURRENT_SCHEMA).schema)
    return latest_by_key(state, ["path"]).drop(BATCH)


HOURLY_READS = "hour timestamp_ntz, read_id bigint, path string, failed boolean, day date"
HOURLY = "window_start timestamp_ntz, reads bigint, failed bigint, files bigint"


def stream_read_errors_hourly(spark: SparkSession, raw_tags_path: str, state_dir: str,
                              max_files: int | None = None) -> DataFrame:
    """Hourly counts of reads, failed reads and files, revised as late
    rows arrive. Each micro-batch appends its reads to a log partitioned
    by day, then recounts the hours it touched from their days alone."""
    src = _source(spark, raw_tags_path, schemas.RAW_TAGS, max_files).select(
        F.date_trunc("hour", "read_at").cast("timestamp_ntz").alias("hour"), "read_id", "path",
        F.col("error").isNotNull().alias("failed"), F.to_date("read_at").alias("day"))
    log = BatchLog(spark, f"{state_dir}/tables")
    reads_schema = spark.createDataFrame([], HOURLY_READS).schema

    def handle(df: DataFrame, bid: int) -> None:
        log.write(df, bid, "reads", partition_by=["day"])
        days = [row.day for row in df.select("day").distinct().collect()]   # bounded by the calendar
        touched = df.select("hour").distinct()
        rows = log.read("reads", reads_schema).filter(F.col("day").isin(days)).join(
            touched, "hour", "left_semi")
        hourly = rows.groupBy("hour").agg(
            F.count_distinct("read_id").alias("reads"),
            F.count_distinct(F.when(F.col("failed"), F.col("read_id"))).alias("failed"),
            F.count_distinct("path").alias("files"),
        ).withColumnRenamed("hour", "window_start")
        log.write(hourly, bid, "hourly")

    run_available(src, f"{state_dir}/checkpoint", handle)
    hourly = log.read("hourly", spark.createDataFrame([], HOURLY).schema)
    return latest_by_key(hourly, ["window_start"]).drop(BATCH)


FINDING = "album_path string, artist string, album string, tagalbum string, present boolean"


def stream_album_tag_mismatch(spark: SparkSession, lib: Library, raw_tags_path: str,
                              state_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the album tag audit current as reads stream in.

    The current read per file is kept by a streaming aggregation. Each
    micro-batch recomputes the findings of the albums whose files it
    touched and replaces those albums' rows, so a reread that fixes the
    last disagreeing track retracts the finding. The listing, album list
    and waivers are fixed for the run.
    """
    src = _source(spark, raw_tags_path, schemas.RAW_TAGS, max_files)
    cur = src.groupBy("path").agg(F.max(F.struct(
        "read_at", "read_id", F.col("error").isNull().alias("ok"),
        first_value(F.col("tags"), "album").alias("tagalbum"))).alias("c")).select(
        "path", "c.read_at", "c.read_id", "c.ok", "c.tagalbum")
    cur_schema = spark.createDataFrame(
        [], "path string, read_at timestamp_ntz, read_id bigint, ok boolean, tagalbum string").schema
    audio = lib.classified.filter(F.col("kind") == "audio").select(
        "path", F.col("parent").alias("album_path"))
    albums = lib.album_keys.select(F.col("path").alias("album_path"), "artist",
                                   F.col("album_name").alias("album"))
    log = BatchLog(spark, f"{state_dir}/tables")
    finding_schema = spark.createDataFrame([], FINDING).schema

    def handle(df: DataFrame, bid: int) -> None:
        log.write(df, bid, "current")
        affected = df.select(parent_of(F.col("path")).alias("album_path")).distinct().join(
            albums.select("album_path"), "album_path", "left_semi")
        state = latest_by_key(log.read("current", cur_schema), ["path"])
        files = audio.join(affected, "album_path", "left_semi").join(state, "path").filter("ok")
        tracks = files.join(albums, "album_path")
        found = tracks.filter(F.col("tagalbum").isNotNull() & (F.col("tagalbum") != F.col("album"))
                              ).select("album_path", "artist", "album", "tagalbum").distinct()
        found = exclude_waived(found, lib.exceptions, "Album").withColumn("present", F.lit(True))
        cleared = affected.join(found.select("album_path"), "album_path", "left_anti").join(
            albums, "album_path").select("album_path", "artist", "album",
                                         F.lit(None).cast("string").alias("tagalbum"),
                                         F.lit(False).alias("present"))
        log.write(found.unionByName(cleared), bid, "findings")

    run_available(cur, f"{state_dir}/checkpoint", handle, output_mode="update")
    findings = latest_by_key(log.read("findings", finding_schema), ["album_path"])
    return findings.filter("present").select("album_path", "artist", "album", "tagalbum")


def stream_route_decisions(spark: SparkSession, lib: Library, decisions_path: str,
                           state_dir: str, max_files: int | None = None) -> DataFrame:
    """Route reviewer answers to the (fixed) findings as they arrive.

    Each micro-batch appends its answers to a log, then re-routes only the
    findings it touched, over all their answers so far; order follows
    decided_at, seq and decision_id, not arrival. Findings no answer has
    touched stay pending.
    """
    src = _source(spark, decisions_path, schemas.DECISIONS, max_files)
    found = lib.findings
    log = BatchLog(spark, f"{state_dir}/tables")
    routed_schema = lib.routed.schema

    def handle(df: DataFrame, bid: int) -> None:
        log.write(df.dropDuplicates(["decision_id"]), bid, "answers")
        touched = df.select("audit", "album_path").distinct().join(
            found, ["audit", "album_path"], "left_semi")
        answers = log.read("answers", schemas.DECISIONS).drop(BATCH).join(
            touched, ["audit", "album_path"], "left_semi")
        log.write(routing.route_decisions(touched, answers), bid, "routed")

    run_available(src, f"{state_dir}/checkpoint", handle)
    routed = latest_by_key(log.read("routed", routed_schema), ["audit", "album_path"]).drop(BATCH)
    pending = routing.route_decisions(
        found.join(routed.select("audit", "album_path"), ["audit", "album_path"], "left_anti"),
        spark.createDataFrame([], schemas.DECISIONS))
    return routed.unionByName(pending)


FAILURE = "path string, failing_since timestamp_ntz, n_failures bigint, error string, cleared_at timestamp_ntz"
REPORTED_AFTER = "168 hours"


def failure_series(reads: DataFrame) -> DataFrame:
    """Unbroken series of failed reads of each file, with the working read that ended them.

    Reads are ordered by time and read_id. The working reads before a failure number its
    series; the one that clears it belongs to the same number.
    """
    order = F.struct("read_at", "read_id")
    worked = F.col("error").isNull()
    in_order = Window.partitionBy("path").orderBy("read_at", "read_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = reads.dropDuplicates(["path", "read_id"]).withColumn(
        "series", F.coalesce(F.sum(worked.cast("int")).over(in_order), F.lit(0)))
    return numbered.groupBy("path", "series").agg(
        F.min(F.when(~worked, F.col("read_at"))).alias("failing_since"), F.count("error").alias("n_failures"),
        F.max_by("error", F.when(~worked, order)).alias("error"), F.max(F.when(worked, F.col("read_at"))).alias("cleared_at"),
    ).filter("n_failures > 0").drop("series")


def stream_failing_files(spark: SparkSession, raw_tags_path: str, state_dir: str,
                         max_files: int | None = None) -> DataFrame:
    """Files that stayed unreadable for a week or longer, one row per such failure.

    A micro-batch works out anew the failures of the files it touched, over all of their reads, so a
    late read may add, change, split or withdraw one. The clock is the latest read of any file: each
    batch also looks for open failures whose week is over by now, and writes every failure to the
    table ``reports`` once, whether or not its file was read again.
    """
    src = _source(spark, raw_tags_path, schemas.RAW_TAGS, max_files).select("path", "read_id", "read_at", "error")
    log = BatchLog(spark, f"{state_dir}/tables")
    reads_schema = src.schema
    failure_schema = spark.createDataFrame([], FAILURE).schema
    clock_schema = spark.createDataFrame([], "newest timestamp_ntz").schema

    def due() -> DataFrame:
        failures = latest_by_key(log.read("failures", failure_schema), ["path"]).drop(BATCH).filter("n_failures > 0")
        now = log.read("clock", clock_schema).agg(F.max("newest").alias("now"))  # one row
        return failures.crossJoin(now).filter(
            F.coalesce("cleared_at", "now") >= F.col("failing_since") + F.expr(f"INTERVAL {REPORTED_AFTER}")).drop("now")

    def handle(df: DataFrame, bid: int) -> None:
        log.write(df, bid, "reads")
        log.write(df.agg(F.max("read_at").alias("newest")), bid, "clock")
        touched = df.select("path").distinct()
        series = failure_series(log.read("reads", reads_schema).join(touched, "path", "left_semi"))
        # Files without failures have a row too: it withdraws what was known of them.
        log.write(touched.join(series, "path", "left").fillna(0, ["n_failures"]), bid, "failures")
        told = log.read("reports", failure_schema).select("path", "failing_since")
        log.write(due().join(told, ["path", "failing_since"], "left_anti"), bid, "reports")

    run_available(src, f"{state_dir}/checkpoint", handle)
    return due()
