"""Web pages and embeddings against brute force, on rows made for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import embedding_duplicates, url_filter, web_archives

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]


def test_urls_take_their_longest_rule(spark):
    urls = [None, "no scheme", "http://", "http://A.NET", "http://a.net/", "https://example.net/en/x?y#z",
            "https://example.net/en?/", "http://www.Example.com/de/1", "http://badexample.com/de/1",
            "http://example.com#/de/", "http://a.net:80/"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for r in url_filter.judge_urls(pages, rules).collect():
        host, path = url_filter.split_url(urls[r["page_id"]])
        fits = [(h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)
    assert url_filter.judge_urls(pages, rules.limit(0)).filter("verdict <> 'allow'").isEmpty()


def test_a_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) as key")
    cascade = url_filter.build_cascade(universe.filter("key like '%7'"), universe)
    keys = [f"k{i}" for i in range(20_000)]
    assert cascade.listed(keys).tolist() == [k.endswith("7") for k in keys]
    assert len(cascade.levels) > 2


def test_archives_give_back_every_page(spark):
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 40
    pages = [(5, "http://b.com/1", long), (3, "http://a.com/1", long), (9, None, long), (1, "http://a.com/2", "short"),
             (2, "http://a.com/2", "short"), (7, "http://c.com/\n", None), (8, "http://c.com/", ""),
             (None, "http://d.com/", "x" * 300), (11, "http://e.com/", "y" * (1 << 24))]
    rows = web_archives.archive_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r["page_id"]: r for r in rows}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        data, r = (html or "").encode(), found[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert r["refers_to"] == (3 if page_id in (5, 9) else None)
        assert r["record_type"] == ("revisit" if page_id in (5, 9) else "response")
    order = [(r["url_key"], r["captured_at"]) for r in rows]
    assert order == sorted(order)


def test_loser_tree_merges_runs():
    rng = random.Random(3)
    for k in (0, 1, 2, 3, 7):
        runs = [sorted(rng.choices(range(20), k=rng.randint(0, 9))) for _ in range(k)]
        rest = [iter(run) for run in runs]
        merged = [next(rest[r]) for r in web_archives.merge_runs([iter(run) for run in runs])]
        assert merged == list(heapq.merge(*runs))


def test_captures_of_a_url_are_ordered_by_time_across_archives(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 2_000)
    rng = random.Random(5)
    pages = [(i, f"http://{rng.choice('abc')}.com/", rng.randbytes(200).hex(), rng.randrange(50) * 86_400)
             for i in range(300)] + [(300, "http://a.com/", "x", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, seconds long").repartition(3)
    found = web_archives.archive_pages(table, F.timestamp_seconds("seconds")).collect()
    assert [r["page_id"] for r in found] == [
        p[0] for p in sorted(pages, key=lambda p: (p[1], p[3] or 0, p[0]))]
    assert len({r["file"] for r in found}) > 20
    assert web_archives.archive_pages(table.limit(0)).isEmpty()


def test_an_archive_cut_short_is_an_error():
    record = web_archives.member(web_archives._record(1, "http://a.com/", web_archives.FIRST_DATE, b"abc", "0", None))
    assert [r[4] for r in web_archives.read_records(record * 3)] == [b"abc"] * 3
    with pytest.raises(ValueError):
        list(web_archives.read_records(record * 2 + record[:-9]))


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 8))
    vectors = [*base, *(base[:30] + rng.normal(scale=0.2, size=(30, 8))), base[0], base[0] * 2]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf"), *[1.0] * 7], [None, *[1.0] * 7], [1.0, 2.0]]
    rows += [(1000 + i, v, "x") for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in embedding_duplicates.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, rep string")).collect()}
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(unit))
    for _ in unit:
        label = np.array([label[row].min() for row in near])
    for i in range(len(unit)):
        assert (found[i]["n_links"], found[i]["component_id"]) == (near[i].sum() - 1, label[i])
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))


def test_pairs_of_vector_blocks_are_compared_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_BYTES", 640)
    monkeypatch.setattr(embedding_duplicates, "TILE_ROWS", 4)
    vectors = np.random.default_rng(5).normal(size=(200, 3))
    classes = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)],
                                    "node long, copies long, v array<double>")
    links = embedding_duplicates._join_cells(classes, 0.9)
    assert "Exchange" not in links._jdf.queryExecution().executedPlan().toString()
    found = {r["node"]: r["n"] for r in links.groupBy("node").agg(F.sum("links").alias("n")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(1) - 1
    assert found == {i: n for i, n in enumerate(expected) if n}
