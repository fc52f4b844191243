"""Stages of the corpus pipeline on documents whose ids are shared or missing."""

from __future__ import annotations

import random

import corpus_pipeline
from shelfmark.llm import packing
from shelfmark.llm.queries import word_vocabulary


def _prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilnorstu", k=rng.randint(1, 9))) for _ in range(n))


def _left(spark, stage, rows):
    docs = spark.createDataFrame([(*row, "en", "a") for row in rows],
                                 "doc_id long, text string, lang string, source string")
    return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, "").collect()), key=str)


def test_texts_that_share_an_id_are_judged_each_on_its_own(spark):
    a, b, c, d = map(_prose, range(4))
    rows = [(1, a), (1, b), (1, a), (2, a), (None, c), (None, d), (None, c)]
    assert _left(spark, corpus_pipeline.drop_near_duplicates, rows) == sorted(
        [(1, a), (1, b), (None, c), (None, d)], key=str)
    rows = [(1, a), (1, "too short"), (None, b), (None, "short too"), (3, c)]
    assert _left(spark, corpus_pipeline.quality_rules, rows) == sorted([(1, a), (None, b), (3, c)], key=str)


CLASHES = "doc_id long, text string, lang string, source string, n_chars int, document string, key string, " \
          "copies string, left string, id string, hash string, kept string, sequence_id_ string"


def test_every_stage_keeps_whole_rows(spark, tmp_path):
    passage = _prose(50, 40)
    texts = [_prose(i) for i in range(60)]
    texts[:4] = [_prose(60) + " é" + passage + "é \ufffd", "\ufffd é" + passage + "ü " + _prose(61), None, ""]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), *"12345678") for i, t in enumerate(texts)]
    rows += [rows[5], rows[6], (None, None, None, None, None, *[None] * 8)]
    docs = spark.createDataFrame(rows, CLASHES)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.schema.names == docs.schema.names, name
        assert {tuple(r)[5:] for r in left.collect()} <= {tuple("12345678"), (None,) * 8}, name
    cut = {r["doc_id"]: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert cut[0]["text"] == _prose(60) + " é \ufffd" or cut[0]["text"] == _prose(60) + " \ufffd"
    assert cut[1]["text"].startswith("\ufffd ") and passage not in cut[1]["text"]
    assert cut[0]["n_chars"] == len(cut[0]["text"]) and cut[10]["text"] == texts[10]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} <= set(range(60)) and len(packed) > 30
    assert all(r["offset"] + r["length"] <= 2048 for r in packed)


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], CLASHES)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_one_worker_tokenizes_and_packs(spark, monkeypatch):
    rows = [(i, _prose(i, 300 + i)) for i in range(40)] + [(None, _prose(50)), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3, "doc_id")
    written = []
    store = packing.cut_lineage
    monkeypatch.setattr(packing, "cut_lineage", lambda df, label: (written.append(df), store(df, label))[1])
    got = corpus_pipeline.pack_sequences(spark, docs, "")
    assert written[0]._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1
    apart = packing.pack(packing.tokenize(docs, word_vocabulary()))
    assert got.schema == apart.schema and got.count() > 40
    assert sorted(got.collect(), key=str) == sorted(apart.collect(), key=str)
