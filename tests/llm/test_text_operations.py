"""Text operations against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import (language_id, mixing, near_duplicates, packing, quality, repeated_passages,
                           token_counts)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilnorstuéß", k=rng.randint(1, 9))) for _ in range(n))


def _texts() -> list[str | None]:
    base = _prose(1, 120)
    near = base.split(" ")
    near[60] = "changed"
    shared = _prose(2, 60)
    return [base, " ".join(near), base.upper(), None, "", " \n\t ", "one two", "One  two", "one two three",
            shared + " end", "start " + shared, _prose(3, 30) + shared + _prose(4, 30), "ab" * 400,
            _prose(5, 3000), "same line\n" * 20, "\x1c é́ don't'. <|endoftext|> ¡Œuf! 12٣", base, base,
            "one paragraph\n\n\n\nanother one\n \t\n \t\nthe last"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", None)[i % 3], "clash") for i, t in enumerate(_texts())]
    rows += [(None, "a row without an id", "en", "a", "clash"), rows[0]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _shingles(text: str | None, k: int) -> set[tuple[str, ...]]:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("k", [4, 5])
def test_near_duplicates_match_all_pairs(docs, k):
    sets = [_shingles(t, k) for t in _texts()]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = near_duplicates.near_duplicates(docs, k=k).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r["doc_id"] is None:
            assert r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]])
            assert r["kept"] == (r["doc_id"] == group[r["doc_id"]])


def test_rare_shingles_lose_no_linked_pair(spark):
    """Sets of one template with more or less of their own, on both sides of the limit."""
    rng = random.Random(6)
    sets = []
    for i in range(90):
        common = set(range(rng.choice((40, 80, 81))))
        sets.append(sorted(common - set(rng.sample(range(40), rng.randint(0, 6)))
                           | {1000 * i + j for j in range(100, 100 + rng.randint(0, 20))}))
    words = near_duplicates.PARITY_BITS // 64
    table = spark.createDataFrame([(i, s, len(s), [0] * words, i) for i, s in enumerate(sets)],
                                  "doc_id long, shingles array<long>, n_shingles long, parity array<long>, label long")
    members = table.select(F.col("doc_id").alias("rep"), "n_shingles", "parity", "label")
    found = {tuple(sorted(p)) for p in near_duplicates._pairs_by_rare_shingles(
        members, table.select("doc_id", "shingles"), 80).distinct().collect()}
    linked = {(i, j) for j, b in enumerate(map(set, sets)) for i, a in enumerate(map(set, sets[:j]))
              if 100 * len(a & b) >= 80 * len(a | b)}
    assert linked and linked <= found
    assert len(found) < 90 * 89 // 2


def _without_repeats(texts: list[str | None]) -> list[tuple[int, int, int, bytes]]:
    data, n = [(t or "").encode() for t in texts], repeated_passages.LENGTH
    seen = Counter(b[i:i + n] for b in data for i in range(len(b) - n + 1))
    out = []
    for b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - n + 1):
            if seen[b[i:i + n]] > 1:
                gone[i:i + n] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        out.append((len(b), int(gone.sum()), spans, bytes(np.frombuffer(b, np.uint8)[~gone])))
    return out


def test_repeated_passages_match_all_windows(docs):
    given = [(r["doc_id"], r["text"]) for r in docs.collect()]
    expected = sorted(((i is None, i), *row) for (i, _), row in zip(given, _without_repeats([t for _, t in given])))
    left = repeated_passages.remove_repeated_passages(docs).collect()
    found = sorted(((r["document"]["doc_id"] is None, r["document"]["doc_id"]), r["n_bytes"], r["n_removed"],
                    r["n_spans"], bytes(r["kept"] or b"")) for r in left)
    assert found == expected
    assert {r["document"]["kept"] for r in left} == {"clash"}


def test_packing_keeps_every_token_and_wastes_little(spark, docs):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = packing.pack(packing.tokenize(docs, vocabulary, capacity=256), capacity=256).collect()
    texts = _texts()
    for i, text in enumerate(texts[1:], 1):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r["length"] == 256 for r in own[:-1])
    by_sequence: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert ends[:-1] == [offset for offset, _ in sorted(places)] and ends[-1] <= 256
    # Packing in parts needs no more sequences than one pass over all pieces.
    at_once = packing.best_fit(sorted((r["length"] for r in rows), reverse=True), 256)[2]
    assert len(by_sequence) <= len(at_once)


def test_ids_of_words_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words, rng = packing.WordIds(tokenizer), random.Random(6)
    letters = ["GAZİ", ".", "İ", "a", "É", "'", "s", "1", "½", "ß", ",", "!", '"', "é", "\u0301", "\u0338", "=", "中",
               "\u0307", "\x85", "\xa0", "\u212a", " ", "\n", "\t", "ﬁ", "ᾳ", "Σ", "\u0958", "…", "<|endoftext|>"]
    texts = ["GAZİ.", "\u0958.", *("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(5000))]
    for text in texts:
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_reaches_its_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), F.col("id").cast("int") % 7 + 1).alias("text"),
        F.when(F.col("id") % 5 < 3, "a").when(F.col("id") % 5 == 3, "b").alias("source"))
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs).collect()))
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        source = "a" if r["doc_id"] % 5 < 3 else "b" if r["doc_id"] % 5 == 3 else None
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
        assert r["taken"] <= 2 * r["size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 4 and target[source] <= 2 * sizes[source]


def test_quality_counts_match_a_plain_count(docs):
    for r in quality.judge_documents(docs.filter("doc_id is not null")).collect():
        text = _texts()[r["doc_id"]] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(triples)
        repeated = {i + j for i, t in enumerate(triples) if seen[t] > 1 for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"], r["n_symbols"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
            len(re.findall(r"[#*$%&|<>]", text)))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_quality_keeps_clean_and_rejects_junk(spark, tables):
    docs, labels = tables("documents"), tables("labels")
    judged = quality.judge_documents(docs).filter("not base_failed").join(labels, "doc_id")
    share = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.99 and share[0] < 0.1


def _histograms(text: str, listed: list[str]) -> tuple[list[float], list[float]]:
    """Shares of the character classes and of the word bins, counted one by one."""
    classes = [0] * 6
    for c in text:
        kind = (3 + (c in "#*$%&|<>")) if not (c.isalpha() or c in "0123456789 \t\n\x0b\x0c\r") else (
            5 if c.isspace() else 2 if c.isdigit() else 1 if c.isupper() else 0)
        classes[kind] += 1
    words = WORDS.findall(text)
    bins = [0] * (len(listed) + 2)
    for w in words:
        if w.lower() in listed and w in (w.lower(), w.capitalize()):
            bins[listed.index(w.lower())] += 1
        else:
            bins[-1 - (w[0].isascii() and not w[0].isalnum())] += 1
    return [n / len(text) for n in classes], [n / len(words) for n in bins]


def _distance(p: list[float], q: list[float]) -> float:
    return math.sqrt(max(0.0, sum(x * math.log2(2 * x / (x + y)) for a in ((p, q), (q, p))
                                  for x, y in zip(*a) if x > 0) / 2))


def test_quality_verdicts_match_a_plain_calculation(tables):
    docs = tables("documents")
    rows, listed = {r["doc_id"]: r for r in docs.collect()}, quality.common_words(docs)
    judged = {r["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    whole = {i: _histograms(rows[i]["text"], listed) for i, r in judged.items() if not r["base_failed"]}
    texts: dict[str, dict[str, int]] = {}
    for i in whole:
        if rows[i]["lang"]:
            texts.setdefault(rows[i]["lang"], {})[rows[i]["text"]] = i
    references = [[np.mean([whole[i][part] for i in of_lang.values()], axis=0).tolist() for part in (0, 1)]
                  for of_lang in texts.values() if len(of_lang) >= quality.MIN_TEXTS]
    assert len(references) > 1
    for i, (characters, words) in whole.items():
        nearest = min(max(_distance(characters, c) / quality.MAX_CHARACTER_DISTANCE,
                          _distance(words, w) / quality.MAX_WORD_DISTANCE) for c, w in references)
        assert judged[i]["distance"] == pytest.approx(nearest, abs=1e-4)
        assert judged[i]["kept"] == (nearest <= 1) or abs(nearest - 1) < 1e-4


def test_one_text_does_not_make_a_reference(spark, tables):
    docs = tables("documents").select("doc_id", "text", "lang")
    junk = [(-1 - i, " ".join(f"#{k * 7919 + i} $$ %%{k} <<" for k in range(200)), lang)  # made up for the test
            for i, lang in enumerate(["xx", "en"])]
    judged = quality.judge_documents(docs.unionByName(spark.createDataFrame(junk, docs.schema)))
    assert [r["kept"] for r in judged.filter("doc_id < 0 and not base_failed").collect()] == [False, False]


def test_copies_of_a_junk_text_do_not_cost_clean_documents(spark, tables):
    docs = tables("documents").select("doc_id", "text", "lang")
    clean = tables("labels").filter("quality = 1").select("doc_id")
    junk = "$$$ 100% FREE >>> CLICK #1 <<< WIN 500 " + " ".join(  # made up for the test
        f"#{i} ${i * 37 % 1000} >> A{i * 61 % 997}" for i in range(400))
    copies = spark.range(docs.count() // 2).select(
        (-1 - F.col("id")).alias("doc_id"), F.lit(junk).alias("text"), F.lit("en").alias("lang"))

    def kept(judged):
        return {r["doc_id"] for r in judged.filter("kept").join(clean, "doc_id").collect()}

    judged = quality.judge_documents(docs.unionByName(copies))
    assert kept(judged) == kept(quality.judge_documents(docs))
    assert judged.filter("doc_id < 0 and (base_failed or kept)").count() == 0


def test_token_counts_are_those_of_the_best_path():
    pieces = {"▁": -9.0, "a": -3.0, "b": -3.5, "▁a": -2.0, "ab": -2.5, "▁ab": -6.0, "ba": -4.0}
    counter = token_counts.UnigramCounter(pieces)

    def best(word: str) -> tuple[float, int]:
        if not word:
            return 0.0, 0
        cuts = [(pieces[word[:n]] + best(word[n:])[0], 1 + best(word[n:])[1])
                for n in range(1, len(word) + 1) if word[:n] in pieces]
        if word[0] not in pieces:
            rest = best(word[1:])
            cuts.append((counter.unknown + rest[0], len(word[0].encode()) + rest[1]))
        return max(cuts)

    words = ["▁ab", "▁abab", "▁aba", "▁é", "▁abéb", "▁", "ba"]
    counter.learn(words)
    assert all(counter[w] == best(w)[1] for w in words)
    assert token_counts.pre_tokens("a  b ") == ["▁a", "▁▁b", "▁"] and token_counts.pre_tokens("") == []


def test_languages_of_held_out_documents(tables):
    docs = tables("documents").filter("lang is not null")
    test = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.predict(docs, language_id.fit(docs.filter(~test))).join(docs.filter(test), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_copies_do_not_change_the_language_model(spark):
    texts = spark.createDataFrame([("en", _prose(20 + i, 40)) for i in range(5)], "lang string, text string")
    once, often = (language_id.fit(texts.crossJoin(spark.range(n))) for n in (1, 2000))
    assert often.languages == once.languages == ["en"] * language_id.CENTROIDS
    assert np.allclose(often.centroids, once.centroids)


def test_texts_in_an_unknown_language_are_not_accepted(spark, tables):
    docs = tables("documents").filter("lang is not null").select("doc_id", "text", "lang")
    test = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(docs.filter(~test & (F.col("lang") != "es")))
    rng = random.Random(7)
    greek = [(-n, " ".join("".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω", k=rng.randint(2, 9))) for _ in range(n)),
              "el") for n in (60, 200, 1000, 5000)]  # made up for the test
    tried = docs.filter(test | (F.col("lang") == "es")).unionByName(spark.createDataFrame(greek, docs.schema))
    share = {r["lang"]: r["share"] for r in language_id.predict(tried, model).join(tried, "doc_id").groupBy(
        "lang").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert share["el"] == 0 and share["es"] < 0.15
    assert min(share[known] for known in ("en", "de", "fr")) > 0.9


def test_texts_without_letters_have_no_language(docs):
    found = {r["doc_id"]: r for r in language_id.predict(docs, language_id.fit(docs)).collect()}
    assert {found[i]["lang_pred"] for i in (3, 4, 5)} == {"und"} and found[0]["lang_pred"] != "und"
    assert language_id.fit(docs.limit(0)).languages == []


@pytest.mark.parametrize("operation", [
    near_duplicates.near_duplicates, repeated_passages.remove_repeated_passages, mixing.mix_sources,
    quality.judge_documents])
def test_an_empty_table_gives_an_empty_result(spark, operation):
    assert operation(spark.createDataFrame([], SCHEMA)).count() == 0


def test_divergence_is_a_distance(spark):
    row = spark.range(1).select(
        quality.jensen_shannon(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1.0))).alias("far"),
        quality.jensen_shannon(F.array(F.lit(0.5), F.lit(0.5)), F.array(F.lit(0.5), F.lit(0.5))).alias("near")).first()
    assert math.isclose(row["far"], 1.0) and row["near"] == 0.0
