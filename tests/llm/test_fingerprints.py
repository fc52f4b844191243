"""Fingerprints against the similarity that they estimate."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from shelfmark.llm.fingerprints import as_hex, fingerprint, likeness, weighted_samples


def _similarity(a: Counter, b: Counter) -> float:
    keys = set(a) | set(b)
    return sum(min(a[k], b[k]) for k in keys) / sum(max(a[k], b[k]) for k in keys)


def test_samples_agree_as_often_as_the_weights_overlap():
    rng = np.random.default_rng(5)
    for most in (1, 40):  # weights of one alone, and mixed ones
        terms = rng.integers(0, 1 << 63, 90, dtype=np.uint64)
        a, b = (rng.integers(1, most + 1, 60) for _ in range(2))
        wanted = _similarity(Counter(dict(zip(terms[:60].tolist(), a.tolist()))),
                             Counter(dict(zip(terms[30:].tolist(), b.tolist()))))
        found = weighted_samples(np.r_[terms[:60], terms[30:]], np.r_[a, b], np.array([0, 60]), 1024)
        assert abs((found[0] == found[1]).mean() - wanted) < 0.06


def test_texts_and_their_fingerprints(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abdeilnorst", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(words), " ".join(words).upper(), " ".join(reversed(words)), " ".join(words[:300] + ["new"] * 100),
             None, "", " \n\t", "one", "ONE \n", "long " * 200_000]
    docs = spark.createDataFrame([(i, t, "kept", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, fingerprint int").repartition(3)
    found = docs.withColumn("fingerprint", fingerprint("text"))
    prints = {r["doc_id"]: tuple(r["fingerprint"]) for r in found.collect()}
    assert prints[0] == prints[1] == prints[2] and prints[4] == prints[5] == prints[6] and prints[7] == prints[8]
    assert len({prints[i] for i in (0, 3, 4, 7, 9)}) == 5 and not any(prints[4]) and all(prints[9])
    pairs = found.alias("a").crossJoin(found.alias("b"))
    like = {(r[0], r[1]): r[2] for r in pairs.select(
        "a.doc_id", "b.doc_id", likeness("a.fingerprint", "b.fingerprint")).collect()}
    assert like[0, 1] == like[4, 6] == 1 and like[0, 4] == 0
    assert abs(like[0, 3] - _similarity(Counter(words), Counter(words[:300] + ["new"] * 100))) < 0.2
    assert len(found.select(as_hex("fingerprint").alias("x")).first()["x"]) == 4 * 64
    assert docs.limit(0).select(fingerprint("text")).count() == 0
