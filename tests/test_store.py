"""Written steps of a job: read back, and gone once discarded."""

from __future__ import annotations

from shelfmark.session import joins_within_buckets
from shelfmark.sources import store


def test_only_written_steps_are_discarded(spark, scratch_dir):
    step = store.cut_lineage(spark.range(3), "numbers")
    folder = store._steps[step]
    assert step.count() == 3 and store.committed(spark, folder)
    spark.range(2).write.parquet(f"{scratch_dir}/given")
    given = spark.read.parquet(f"{scratch_dir}/given")
    store.discard(step, given)
    assert not store.exists(spark, folder)
    assert given.count() == 2


def test_a_union_of_steps_is_discarded_whole(spark):
    steps = [store.cut_lineage(spark.range(n), "numbers", compression="zstd") for n in (2, 3)]
    folders = [store._steps[step] for step in steps]
    union = store.union_steps(steps)
    assert union.count() == 5
    store.discard(union)
    assert not any(store.exists(spark, folder) for folder in folders)


def test_tables_in_buckets_are_joined_without_a_shuffle(spark):
    files = spark.createDataFrame([("a", "a/1", 1), ("a", "a/2", 2), ("b", "b/1", 3)], "folder string, path string, n long")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        left, right = store.bucketed([files.filter("n < 3"), files.filter("n = 3")], "folder"), store.bucketed([files], "folder")
        with joins_within_buckets(spark):
            joined = left.join(right.withColumnRenamed("n", "m"), ["folder", "path"])
            assert sorted((row.n, row.m) for row in joined.collect()) == [(1, 1), (2, 2), (3, 3)]
            assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    names = [store._names[table] for table in (left, right)]
    store.discard(left, right)
    assert not any(spark.catalog.tableExists(name) for name in names)
