"""New reads refresh the albums they touch and leave the stored tables alone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfmark.jobs import catalog, repairs, streams
from shelfmark.sources.tables import read_input
from tests.compare import assert_same, spark_rows
from tests.conftest import tables_dir


def _library(spark, folder):
    """A listing, the first half of its tag reads, and the reads still to come."""
    given = tables_dir("sf0.001")
    reads = read_input(spark, given, "raw_tags")
    times = sorted(row.read_at for row in reads.select("read_at").collect())
    since = times[len(times) // 2]
    early = F.col("read_at") <= F.lit(since)
    read_input(spark, given, "entries").write.parquet(f"{folder}/entries.parquet")
    reads.filter(early).write.parquet(f"{folder}/raw_tags.parquet")
    return str(since), reads.filter(~early)


def test_new_reads_do_not_rewrite_the_stored_tracks(spark, scratch_dir):
    library, out = os.path.join(scratch_dir, "library"), os.path.join(scratch_dir, "out")
    since, later = _library(spark, library)
    before = repairs.rescan_albums(spark, library, since, out)
    assert before.filter("refreshed").isEmpty()
    stored = os.listdir(f"{out}/tracks_base")
    later.write.mode("append").parquet(f"{library}/raw_tags.parquet")
    after = repairs.rescan_albums(spark, library, since, out)
    assert os.listdir(f"{out}/tracks_base") == stored
    assert not after.filter("refreshed").isEmpty()
    rebuilt = catalog.build_tracks(spark, library)
    assert_same(spark_rows(after.select(rebuilt.columns)), spark_rows(rebuilt))


def test_a_stream_goes_on_when_its_table_grows(spark, scratch_dir):
    library = os.path.join(scratch_dir, "library")
    _, later = _library(spark, library)
    streams.stream_read_errors_hourly(spark, library)
    state = streams._state(spark, "stream_read_errors_hourly", library, "raw_tags")
    batches = os.listdir(f"{state}/tables/reads")
    later.write.mode("append").parquet(f"{library}/raw_tags.parquet")
    hourly = streams.stream_read_errors_hourly(spark, library)
    assert len(os.listdir(f"{state}/tables/reads")) == len(batches) + 1
    reads = read_input(spark, library, "raw_tags")
    assert hourly.agg(F.sum("reads")).first()[0] == reads.select("read_id").distinct().count()
