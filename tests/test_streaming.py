"""Streaming jobs reach the batch result, in any batch split, and resume
after a stop without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfmark import schemas
from shelfmark.library import Library
from shelfmark.operators import catalog
from shelfmark.sources.tables import read_input
from shelfmark.streaming import jobs
from tests.compare import assert_same, spark_rows
from tests.conftest import tables_dir


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in stored order, delivered twice for
    some rows, so a file stream sees several micro-batches."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    step = n // parts + 1
    paths = []
    for k in range(parts):
        chunk = ordered.filter((F.col("_i") >= k * step) & (F.col("_i") < (k + 1) * step))
        path = os.path.join(folder, f"part-{k:03d}")
        chunk.drop("_i").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(src_paths, live, upto):
    """Make the first ``upto`` parts visible in the stream's source folder."""
    os.makedirs(live, exist_ok=True)
    for p in src_paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(live, f"{os.path.basename(p)}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_current_tags_stream_restarts_to_batch_state(spark, scratch_dir):
    d = tables_dir("sf0.001")
    raw = read_input(spark, d, "raw_tags")
    parts = _split(spark, raw.unionByName(raw.limit(50)), os.path.join(scratch_dir, "parts"), 4)
    live = os.path.join(scratch_dir, "live")
    state = os.path.join(scratch_dir, "state")
    _stage(parts, live, 2)
    jobs.stream_current_tags(spark, live, state, max_files=1)
    _stage(parts, live, 4)
    got = jobs.stream_current_tags(spark, live, state, max_files=1)
    want = catalog.current_tag_state(raw)
    assert_same(spark_rows(got), spark_rows(want))


def test_hourly_counts_stream(spark, scratch_dir):
    d = tables_dir("sf0.001")
    raw = read_input(spark, d, "raw_tags")
    parts = _split(spark, raw, os.path.join(scratch_dir, "parts"), 3)
    live = os.path.join(scratch_dir, "live")
    _stage(parts, live, 3)
    got = jobs.stream_read_errors_hourly(spark, live, os.path.join(scratch_dir, "state"), 1)
    want = raw.groupBy(F.date_trunc("hour", "read_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count_distinct("read_id").alias("reads"),
        F.count_distinct(F.when(F.col("error").isNotNull(), F.col("read_id"))).alias("failed"),
        F.count_distinct("path").alias("files"))
    assert_same(spark_rows(got), spark_rows(want))


def test_album_tag_audit_stream_matches_batch(spark, scratch_dir):
    d = tables_dir("sf0.001")
    lib = Library.load(spark, d)
    raw = lib.raw_tags
    parts = _split(spark, raw, os.path.join(scratch_dir, "parts"), 3)
    live = os.path.join(scratch_dir, "live")
    _stage(parts, live, 3)
    got = jobs.stream_album_tag_mismatch(spark, lib, live, os.path.join(scratch_dir, "state"), 1)
    want = lib.album_mismatch
    assert_same(spark_rows(got), spark_rows(want))


def test_route_decisions_stream_matches_batch(spark, scratch_dir):
    d = tables_dir("sf0.001")
    lib = Library.load(spark, d)
    parts = _split(spark, lib.decisions, os.path.join(scratch_dir, "parts"), 3)
    live = os.path.join(scratch_dir, "live")
    _stage(parts, live, 3)
    got = jobs.stream_route_decisions(spark, lib, live, os.path.join(scratch_dir, "state"), 1)
    assert_same(spark_rows(got), spark_rows(lib.routed))


def test_failing_files_are_reported_once_their_week_is_over(spark, scratch_dir):
    day = dt.datetime(2026, 1, 1)
    batches = [
        [("a", 1, 0, "bad"), ("b", 2, 0, "bad"), ("c", 3, 1, "bad"), ("d", 4, 0, "bad"), ("e", 5, 0, None)],
        [("e", 6, 8, None), ("b", 7, 5, None), ("a", 1, 0, "bad")],          # a's week is over, without a read of it
        [("a", 8, 9, "worse"), ("c", 9, 20, None), ("d", 10, 3, None)],      # a late read clears d after three days
    ]
    live = os.path.join(scratch_dir, "live")
    state = os.path.join(scratch_dir, "state")
    seen = []
    for n, batch in enumerate(batches):
        rows = [(p, i, day + dt.timedelta(days=d), None, None, None, None, e) for p, i, d, e in batch]
        spark.createDataFrame(rows, schemas.RAW_TAGS).coalesce(1).write.mode("append").parquet(live)
        got = jobs.stream_failing_files(spark, live, state, 1)               # every run restarts from the checkpoint
        seen.append({(r.path, (r.failing_since - day).days, r.n_failures, r.error, r.cleared_at and (r.cleared_at - day).days)
                     for r in got.collect()})
    assert seen == [set(), {("a", 0, 1, "bad", None), ("c", 1, 1, "bad", None), ("d", 0, 1, "bad", None)},
                    {("a", 0, 2, "worse", None), ("c", 1, 1, "bad", 20)}]
    told = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(state, "tables", "reports"))
    assert sorted((r.path, r.batch_id) for r in told.collect()) == [("a", 1), ("c", 1), ("d", 1)]


def test_failing_files_do_not_depend_on_the_order_of_arrival(spark, scratch_dir):
    raw = read_input(spark, tables_dir("sf0.01"), "raw_tags")
    live = os.path.join(scratch_dir, "live")
    raw.unionByName(raw.limit(500)).repartition(4, F.rand(3)).write.parquet(live)
    got = jobs.stream_failing_files(spark, live, os.path.join(scratch_dir, "state"), 1)
    newest = raw.agg(F.max("read_at")).first()[0]
    want = jobs.failure_series(raw).filter(
        F.coalesce("cleared_at", F.lit(newest)) >= F.col("failing_since") + F.expr("INTERVAL 7 DAYS"))
    assert_same(spark_rows(got), spark_rows(want))
