"""Edge cases of plans, reports and groups, on small rows made for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfmark.operators.components import connected_components
from shelfmark.operators.lookups import release_dates
from shelfmark.sources import reports


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(
        F.format_string("n%04d", F.col("id") + 1).alias("src"), F.format_string("n%04d", "id").alias("dst"))
    labels = connected_components(edges.unionByName(
        spark.createDataFrame([("x", "y")], "src string, dst string")))
    assert {tuple(r) for r in labels.groupBy("label").count().collect()} == {("n0000", 301), ("x", 2)}


def test_year_review_survives_blanks_quotes_and_line_breaks(spark, scratch_dir):
    row = ("/m/A /B", ' "The" A', "line\nbreak ", "1999", "2000", "1999", "Folder")
    df = spark.createDataFrame([row], reports.YEAR_REVIEW_SCHEMA)
    path = reports.write_review_report(df, os.path.join(scratch_dir, "review"))
    assert [tuple(r) for r in reports.read_year_review(spark, path).collect()] == [
        (*row[:5], 1999, "Folder")]


def test_html_report_begins_with_its_header(spark, scratch_dir):
    path = reports.write_review_report(spark.range(50).select(F.col("id").cast("string")),
                                       os.path.join(scratch_dir, "rows"), "html")
    lines = [r[0] for r in spark.read.text(path).collect()]
    first = sorted(f for f in os.listdir(path) if f.startswith("part-"))[0]
    with open(os.path.join(path, first)) as file:
        assert file.readline() == "<tr><th>id</th></tr>\n"
    assert len(lines) == 51


def test_release_date_is_plain_trimmed_text(spark):
    conflicts = spark.createDataFrame([("p", "A", "B", "1999", "2000")],
                                      "album_path string, artist string, album string, year string, tagged string")
    responses = spark.createDataFrame(
        [("A", "B", dt.datetime(2024, 1, 1), '{"album": {"url": "u"}}')],
        "artist string, album string, fetched_at timestamp_ntz, json string")
    pages = spark.createDataFrame([("u", '<dt class="catalogue-metadata-heading">Release Date</dt>\n<dd>\n\t15 '
                                         'March&nbsp;<b>1999</b>\n </dd>')], "url string, html string")
    assert release_dates(conflicts, responses, pages).first()["release_date"] == "15 March 1999"


def test_release_date_headings_may_have_more_classes_and_single_quotes(spark):
    headings = {
        '<dt class="wide catalogue-metadata-heading first">': "1999",
        "<dt id='d' class = 'catalogue-metadata-heading'>": "1999",
        '<dt class="catalogue-metadata-heading-2">': None,
        '<dt data-class="catalogue-metadata-heading">': None,
    }
    names = [(f"album {i}", h) for i, h in enumerate(headings)]
    conflicts = spark.createDataFrame([(n, "a", n, "1999", "1998-01-01") for n, _ in names],
                                      "album_path string, artist string, album string, year string, tagged string")
    responses = spark.createDataFrame(
        [("a", n, '{"album": {"url": "%s"}}' % n, dt.datetime(2024, 1, 1)) for n, _ in names],
        "artist string, album string, json string, fetched_at timestamp_ntz")
    pages = spark.createDataFrame([(n, h + "Release Date</dt><dd>1999</dd>") for n, h in names],
                                  "url string, html string")
    found = {r["album"]: r["release_date"] for r in release_dates(conflicts, responses, pages).collect()}
    assert found == {n: headings[h] for n, h in names}
