"""Quality rules: how far a document's histograms lie from its language's.

A document is described by two histograms: its characters by class, and its
common words, which are those that the most documents of each language hold. A
language's reference is the average over the distinct texts of the whole corpus
that pass the base rules, so neither copies nor long texts weigh more than
others; a language with too few such texts has none. A document is rejected when it is far, by Jensen-Shannon
distance, from every language's reference, or when it fails the base rules (too
short, or mostly repeated word triples). Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.words import SEPARATOR, word_array
from shelfmark.sources.store import cut_lineage

SYMBOLS = r"[^#*$%&|<>]+"
CHARACTER_CLASSES = ("n_letters", "n_capitals", "n_digits", "n_marks", "n_symbols", "n_spaces")

MIN_WORDS = 50                 # shorter documents fail the base rules: their histograms say too little
MAX_REPEAT_PERCENT = 50        # share of words inside repeated triples
MAX_CHARACTER_DISTANCE = 0.30  # Jensen-Shannon distance, 0 to 1
MAX_WORD_DISTANCE = 0.45
WORDS_PER_LANGUAGE = 12        # common words; two more bins hold words that begin with a mark, and all others
LONGEST_COMMON = 5             # letters: common words are short, and most of a vocabulary is not
MIN_TEXTS = 20                 # distinct texts that a language's reference needs
SHARE_UNITS = 10 ** 8          # whole units of a share, whose sums do not depend on their order


def _left(text: Column, all_but: str) -> Column:
    return F.length(F.regexp_replace(text, all_but, "")).cast("long")


def _begins_with_mark(word: Column) -> Column:
    """An ASCII mark is what lies between the digits and letters."""
    return ((word < "0") | ((word >= "{") & (word < "\x7f")) | ((word >= ":") & (word < "A"))
            | ((word >= "[") & (word < "a")))


def _repeated_positions() -> Column:
    """Positions of the word triples that occur twice or more: sorted by hash,
    equal triples are neighbours. Texts without any are told by a hash set."""
    ordered = F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct("triples")) < F.size("triples"), ordered)


def common_words(docs: DataFrame, per_language: int = WORDS_PER_LANGUAGE) -> list[str]:
    """The short words, in small letters, that the most documents of each language hold."""
    words = docs.filter("lang is not null").select(
        "lang", F.explode(F.array_distinct(word_array(F.lower("text")))).alias("word")).filter(
        F.length("word") <= LONGEST_COMMON).groupBy("lang", "word").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    listed = words.filter(F.col("n") >= MIN_TEXTS).withColumn("place", place).filter(F.col("place") <= per_language)
    return sorted(r["word"] for r in listed.select("word").distinct().collect())  # a dozen for each language


def text_counts(docs: DataFrame, listed: list[str]) -> DataFrame:
    """Counts of every whole text, one row for each row of ``docs``.

    Returns doc_id, lang, text_hash, n_words, word_chars, the character classes,
    n_dup_lines, n_repeat_words and ``word_bins`` (occurrences of each ``listed``
    word, of other words that begin with a mark, and of all others). A NULL text counts as empty.
    """
    either_case = sorted({*listed, *(w.capitalize() for w in listed)})
    text = F.col("text")
    words = (docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("words", word_array(text))
             # What is left without small letters is short, and holds all other classes.
             .withColumn("rest", F.regexp_replace(text, r"[\p{L}&&[^\p{Lu}]]+", ""))
             .withColumn("lines", F.filter(F.split(text, "\n"),
                                           lambda x: F.trim(x, F.lit(" \t\x0b\x0c\r")) != "")))
    triples = words.select(
        "doc_id", "lang", F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.length("text").cast("long").alias("n_chars"),
        F.length("rest").cast("long").alias("n_rest"),
        _left(F.col("rest"), SYMBOLS).alias("n_symbols"),
        _left(F.col("rest"), r"[^\p{Lu}]+").alias("n_capitals"),
        _left(F.col("rest"), r"[^0-9]+").alias("n_digits"),
        _left(F.col("rest"), r"[^\x20\x09-\x0D]+").alias("n_spaces"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(F.filter("words", lambda w: w.isin(*either_case)), F.lower).alias("common"),
        F.size(F.filter("words", lambda w: _begins_with_mark(w) & ~w.isin(*either_case))).cast("long")
        .alias("n_mark_words"),
        F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                    lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
        .alias("triples"))
    twice = triples.withColumn("ordered", _repeated_positions()).withColumn(
        "twice", F.transform(
            F.filter("ordered", lambda t, i: (t["h"] == F.get("ordered", i + 1)["h"])
                     | ((i > 0) & (t["h"] == F.get("ordered", F.greatest(i - 1, F.lit(0)))["h"]))),
            lambda t: t["i"]))
    covered = F.array_distinct(F.concat("twice", F.transform("twice", lambda i: i + 1),
                                        F.transform("twice", lambda i: i + 2)))
    hits = [(F.size("common") - F.size(F.array_remove("common", w))).cast("long") for w in listed]
    return twice.select(
        "doc_id", "lang", "text_hash", "n_words", (F.col("n_chars") - F.col("n_spaces")).alias("word_chars"),
        (F.col("n_chars") - F.col("n_rest")).alias("n_letters"),
        "n_capitals", "n_digits", "n_symbols", "n_spaces",
        (F.col("n_rest") - F.col("n_capitals") - F.col("n_digits") - F.col("n_symbols")
         - F.col("n_spaces")).alias("n_marks"),
        "n_dup_lines",
        F.when(F.col("twice").isNull(), 0).otherwise(F.size(covered)).cast("long")
        .alias("n_repeat_words"),
        F.array(*hits, F.col("n_mark_words"),
                F.col("n_words") - F.size("common") - F.col("n_mark_words")).alias("word_bins"))


def _shares(counts: Column, total: Column) -> Column:
    """``total`` is worked out again for every count, so it must be plain arithmetic."""
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(F.lit(0.0)))


def _character_shares() -> Column:
    return _shares(F.array(*CHARACTER_CLASSES), reduce(add, map(F.col, CHARACTER_CLASSES)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of shares."""
    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    divergence = F.aggregate(F.zip_with(p, q, lambda x, y: term(x, y) + term(y, x)),
                             F.lit(0.0), lambda a, x: a + x) / 2
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def language_references(counts: DataFrame, n_bins: int) -> DataFrame:
    """One row per language: shares of the character classes and of the ``n_bins``
    word bins, averaged over the distinct texts that carry the language and pass
    the base rules. Languages with fewer than ``MIN_TEXTS`` of them are left out."""
    def units(count: Column, total: Column) -> Column:
        return F.round(count * SHARE_UNITS / total).cast("long")

    texts = counts.filter(F.col("lang").isNotNull() & ~_base_failed()).dropDuplicates(["lang", "text_hash"])
    characters = reduce(add, map(F.col, CHARACTER_CLASSES))
    sums = texts.groupBy("lang").agg(
        F.count("*").alias("n_texts"),
        *[F.sum(units(F.col(c), characters)).alias(c) for c in CHARACTER_CLASSES],
        *[F.sum(units(F.get("word_bins", F.lit(i)), F.col("n_words"))).alias(f"w{i}") for i in range(n_bins)]
    ).filter(F.col("n_texts") >= MIN_TEXTS)
    bins = [F.col(f"w{i}") for i in range(n_bins)]
    return sums.select("lang", _character_shares().alias("characters"),
                       _shares(F.array(*bins), reduce(add, bins)).alias("words"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document, one row per row of ``docs``.

    A document passes when it meets the base rules and lies within both
    distances of at least one language's reference, whatever its own label. Texts of a
    language too rare for a reference are thus held against the others. NULL and empty
    texts have no words, so they fail; repeated rows are judged alike; in a corpus
    without any reference only the base rules apply.
    """
    listed = common_words(docs)
    counts = cut_lineage(text_counts(docs, listed), "text-counts")
    references = language_references(counts, len(listed) + 2).collect()  # one short row per language
    judged = counts.withColumn("characters", _character_shares()).withColumn(
        "words", _shares(F.col("word_bins"), F.col("n_words")))   # every word is in one bin
    near = []
    for ref in references:
        of_characters = jensen_shannon(F.col("characters"), F.lit(ref["characters"]))
        of_words = jensen_shannon(F.col("words"), F.lit(ref["words"]))
        near.append(F.struct(
            F.greatest(of_characters / MAX_CHARACTER_DISTANCE, of_words / MAX_WORD_DISTANCE)
            .alias("distance"), F.lit(ref["lang"]).alias("lang"),
            of_characters.alias("characters"), of_words.alias("words")))
    nearest = reduce(F.least, near[1:], near[0]) if near else F.struct(
        F.lit(0.0).alias("distance"), F.lit(None).cast("string").alias("lang"),
        F.lit(0.0).alias("characters"), F.lit(0.0).alias("words"))
    base_failed = _base_failed()
    return judged.withColumn("nearest", nearest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("nearest.distance") <= 1)).alias("kept"),
        F.col("nearest.distance").alias("distance"), F.col("nearest.lang").alias("nearest_lang"),
        F.col("nearest.characters").alias("character_distance"),
        F.col("nearest.words").alias("word_distance"))
