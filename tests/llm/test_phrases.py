"""Mined phrases against counts of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from shelfmark.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def _expected(rows, least, top):
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {key: a for key, a in f.items() if a >= least and len(key[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and f[lang, p[i:j]] == a}
    by_lang = defaultdict(list)
    for (lang, p), a in found.items():
        if (lang, p) not in inside:
            score, cut = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            by_lang[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:cut]], f[lang, p[cut:]]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, n[lang], -score) for lang, of_lang in by_lang.items()
                  for i, (score, a, p, left, right) in enumerate(sorted(of_lang)[:top]))


def test_phrases_match_all_runs_of_words(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2000)  # several stretches of texts in a batch
    rng = random.Random(4)
    vocabulary = ["New", "york", "city", "of", "the", "é́", "a\x0bb", "x\tY", "don't", "İ", "\x85", "state."]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))), rng.choice(["en", "fr", None, "und"]), "x", 0)
            for i in range(150)]
    rows += [(200, None, "en", None, None), (201, "", None, "x", 0), (202, " .,\n", "en", "x", 0), (None, "new york", "en", "x", 0),
             (203, "la la " * 5000, "fr", "x", 0), (204, "only here", "de", "x", 0), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least, top in ((2, 10 ** 6), (9, 7)):
        found = phrases.collocations(docs, least=least, top=top).collect()
        assert sorted(map(tuple, found)) == _expected(rows, least, top)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000_000
    runs = spark.createDataFrame([("en", "a b", 2, big - 1), ("en", "a", 1, big), ("en", "b", 1, big + 7)],
                                 "lang string, phrase string, n_words int, f long")
    sizes = spark.createDataFrame([("en", 10 * big + 3)], "lang string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (runs, sizes))
    row, = phrases.collocations(runs).collect()
    assert row["score"] == 1000 * (big - 1) * (10 * big + 3) // (big * (big + 7))


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
