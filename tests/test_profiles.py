"""Approximate profiles stay within their stated error of exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shelfmark.jobs import stats
from shelfmark.library import Library
from tests.conftest import tables_dir


def test_distinct_tag_values_within_five_percent(spark):
    d = tables_dir("sf0.01")
    got = {r.key: (r.n_files, r.distinct_values)
           for r in stats.approx_distinct_tag_values(spark, d).collect()}
    reads = Library.load(spark, d).reads.filter(F.col("error").isNull())
    pairs = reads.select(F.explode("tags").alias("key", "values"))
    exact = pairs.groupBy("key").agg(
        F.count("*").alias("n"),
        F.count_distinct(F.try_element_at("values", F.lit(1))).alias("d")).collect()
    assert {r.key for r in exact} == set(got)
    for r in exact:
        n_files, approx = got[r.key]
        assert n_files == r.n
        assert abs(approx - r.d) <= 0.05 * r.d + 1e-9


def test_duration_quantiles_within_one_percent_of_rank(spark):
    d = tables_dir("sf0.01")
    tracks = Library.load(spark, d).tracks.filter(F.col("duration_s").isNotNull())
    values = {}
    for r in tracks.select("ext", "duration_s").collect():
        values.setdefault(r.ext, []).append(r.duration_s)
    for r in stats.approx_duration_quantiles(spark, d).collect():
        xs = sorted(values[r.ext])
        n = len(xs)
        assert r.n_tracks == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= v <= xs[hi - 1]
