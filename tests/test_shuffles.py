"""Large columns cross the network once at most while the catalogue is built."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark import schemas
from shelfmark.jobs import repairs
from shelfmark.operators import catalog
from shelfmark.plans import images
from tests.conftest import tables_dir


@pytest.fixture()
def no_broadcasts(spark):
    """Joins are planned as for tables that are too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _shuffles(df, kind: str) -> int:
    """Shuffles in the plan of ``df`` that carry a column of type ``kind``."""
    todo, found = [df._jdf.queryExecution().executedPlan().initialPlan()], 0
    while todo:
        node = todo.pop()
        found += node.nodeName() == "Exchange" and kind in node.schema().catalogString()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_tags_of_current_reads_are_shuffled_once(spark, no_broadcasts):
    log = spark.createDataFrame([], schemas.RAW_TAGS)
    assert _shuffles(catalog.current_reads(log), "map<") == 1


def test_pictures_of_current_reads_are_shuffled_once(spark, no_broadcasts):
    log = spark.createDataFrame([], schemas.RAW_TAGS)
    reads = spark.createDataFrame([], "path string, read_id long, error string")
    assert _shuffles(catalog.current_pictures(log, reads), "binary") == 1


def test_tracks_shuffle_only_the_tags_that_they_show(spark, no_broadcasts):
    classified = catalog.classify_entries(spark.createDataFrame([], schemas.ENTRIES))
    albums = spark.createDataFrame([], "path string, artist string, album_name string")
    reads = spark.createDataFrame(
        [], "path string, tags map<string,array<string>>, frames array<string>, duration_s long, error string")
    assert _shuffles(catalog.build_tracks(classified, albums, reads), "map<") == 0
    assert _shuffles(catalog.build_tracks(classified, albums, catalog.track_reads(
        spark.createDataFrame([], schemas.RAW_TAGS))), "map<") == 0


def test_stripped_pictures_are_counted_from_the_written_plans(spark):
    counted = repairs.strip_embedded_pictures(spark, tables_dir("sf0.001"))
    assert counted.count() > 0
    assert all("/strip_embedded_pictures/" in name for name in counted.inputFiles())


def test_the_summary_of_fixes_carries_no_whole_covers(spark, monkeypatch):
    given, fetch = [], images.fetch_missing_covers
    monkeypatch.setattr(images, "fetch_missing_covers", lambda *tables: (given.append(tables[2]), fetch(*tables))[1])
    repairs.fix_outcome_summary(spark, tables_dir("sf0.001"))
    assert given[0].agg(F.max(F.length("data"))).first()[0] == 1
