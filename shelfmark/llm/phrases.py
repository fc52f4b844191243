"""Phrases whose words occur together far more often than apart.

The corpus is a weighted de Bruijn graph: an edge is a run of five words, and it
joins the runs of four words at its two ends. Only edges are counted in the
texts. The count of a shorter run is the flow out of its node, plus the pieces
that end with it. A phrase whose flow goes on into a single longer phrase lies
on a path without branches, and only the whole path is kept.

A phrase is as rare as its rarest pair of words at least, so texts are first
broken at pairs that are too rare. The sets of common words and pairs travel to
the tasks as bitmaps: a false hit costs a row, and never changes a count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.rolling import PrefixHashes, mixed, row_blocks, text_bytes
from shelfmark.sources.store import cut_lineage

LONGEST = 5
LEAST = 100          # occurrences of a phrase
TOP = 2000           # phrases returned for each language
NO_LANGUAGE = "und"
BLOCK_BYTES = 1 << 23
MOST_BITS = 28       # a bitmap has at most 2**28 bits, or 32 MB

_MARKS = np.zeros(256, bool)   # between pieces
_MARKS[[*b".,;:!?", 10, 11, 12, 13]] = True
_GAPS = _MARKS.copy()          # between words
_GAPS[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_WEIGHTS = np.random.default_rng(17).integers(1, 1 << 63, LONGEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words:
    """All words of some rows: where each lies, its piece, its row, and a hash of it and its language."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = _LOWER[data]
        edge = np.diff(_GAPS[self.data].astype(np.int8), prepend=np.int8(1))
        self.starts, self.ends = np.flatnonzero(edge < 0), np.flatnonzero(edge > 0)  # every row ends with a gap
        self.piece = np.cumsum(_MARKS[self.data])[self.starts]
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(self.starts, offsets)))
        self.hashes = mixed(PrefixHashes(self.data).of(self.starts, self.ends) ^ languages[self.row])

    def texts(self, first: np.ndarray, n_words: np.ndarray) -> pa.Array:
        """Runs of words from ``first`` on, with one space between two words."""
        of_run = np.cumsum(n_words)
        word = np.arange(of_run[-1] if len(of_run) else 0) + np.repeat(first - of_run + n_words, n_words)
        lengths = self.ends[word] - self.starts[word] + 1  # with the gap after the word
        until = np.cumsum(lengths)
        at = np.arange(until[-1] if len(until) else 0) + np.repeat(self.starts[word] - until + lengths, lengths)
        out = self.data[at]
        out[until - 1] = ord(" ")
        run_ends = until[of_run - 1]
        out = np.delete(out, run_ends - 1)
        offsets = np.r_[0, run_ends - np.arange(1, len(run_ends) + 1)].astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(out)])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each word with the next one, and whether both are in one piece."""
        together = np.zeros(len(self.hashes), bool)
        together[:-1] = self.piece[1:] == self.piece[:-1]
        after = np.append(self.hashes[1:], np.uint64(0))[:len(self.hashes)]
        return mixed(self.hashes * _WEIGHTS[0] + after * _WEIGHTS[1]), together


class CommonKeys:
    """A bitmap of 64-bit hashes by their highest bits."""

    def __init__(self, keys: DataFrame, n_keys: int):
        self.n_bits = min(max((16 * n_keys).bit_length(), 16), MOST_BITS)
        place = F.shiftrightunsigned("key", 64 - self.n_bits)
        found = keys.select(place.alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).toArrow()
        self.words = np.zeros(1 << (self.n_bits - 6), np.int64)
        self.words[found.column("word").to_numpy()] = found.column("bits").to_numpy()

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes >> np.uint64(64 - self.n_bits)).astype(np.int64)
        return (self.words[at >> 6] >> (at & 63)) & 1 == 1


def _counted(docs: DataFrame, count: Callable[[Words], tuple], schema: str) -> DataFrame:
    """Rows (n, and what ``count`` finds) of every stretch of texts. ``count`` returns keys, the words
    at which they begin, and a function that makes columns of the chosen words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ended = pc.binary_join_element_wise(batch.column("text"), "", "\n")
            data, offsets = text_bytes(ended)
            langs = batch.column("lang").dictionary_encode()
            codes = np.array([xxhash.xxh64_intdigest(x) for x in langs.dictionary.to_pylist()], np.uint64)
            of_row = langs.indices.to_numpy()
            for first, last in row_blocks(offsets, BLOCK_BYTES):
                lo, hi = offsets[first], offsets[last]
                words = Words(data[lo:hi], offsets[first:last + 1] - lo, codes[of_row[first:last]])
                keys, begins, columns = count(words)
                found, at, n = np.unique(keys, return_index=True, return_counts=True)
                if len(found):
                    where = begins[at]
                    lang = langs.dictionary.take(pa.array(of_row[first + words.row[where]]))
                    yield pa.RecordBatch.from_pydict({"n": n, **columns(found, where, lang, at)})

    return docs.select(F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")).mapInArrow(run, schema)


def _words(docs: DataFrame) -> DataFrame:
    """Every word of each language: lang, phrase, key, f."""
    def count(words: Words):
        return words.hashes, np.arange(len(words.hashes)), lambda found, where, lang, at: {
            "lang": lang, "phrase": words.texts(where, np.ones(len(where), np.int64)).cast(pa.string()),
            "key": found.view(np.int64)}

    return _counted(docs, count, "n long, lang string, phrase string, key long").groupBy(
        "lang", "phrase", "key").agg(F.sum("n").alias("f"))


def _common_pairs(docs: DataFrame, common: CommonKeys, least: int) -> DataFrame:
    def count(words: Words):
        pairs, together = words.pairs()
        known = common.has(words.hashes)
        at = np.flatnonzero(together & known & np.append(known[1:], False)[:len(known)])
        return pairs[at], at, lambda found, where, lang, at: {"key": found.view(np.int64)}

    return _counted(docs, count, "n long, key long").groupBy("key").agg(F.sum("n").alias("f")).filter(
        F.col("f") >= least).select("key")


def _edges(docs: DataFrame, common: CommonKeys, longest: int) -> DataFrame:
    """Runs of ``longest`` words and their number. A shorter run stands for a place where its piece
    ends, or where no common pair follows."""
    def count(words: Words):
        pairs, together = words.pairs()
        on = together & common.has(pairs)
        n_words, keys, open_ = np.ones(len(on), np.int64), words.hashes * _WEIGHTS[0], on.copy()
        for k in range(1, longest):
            reached = np.flatnonzero(open_)
            n_words[reached] += 1
            keys[reached] += words.hashes[reached + k] * _WEIGHTS[k]
            open_[:] = False
            reached = reached[reached + k < len(on)]
            open_[reached] = on[reached + k]
        at = np.flatnonzero(on)
        return keys[at], at, lambda found, where, lang, _: {
            "lang": lang, "phrase": words.texts(where, n_words[where]).cast(pa.string()),
            "n_words": n_words[where].astype(np.int32)}

    return _counted(docs, count, "n long, lang string, phrase string, n_words int").groupBy(
        "lang", "phrase", "n_words").agg(F.sum("n").alias("f"))


def _first_words(phrase: Column | str, n: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), 1, n), " ")


def _last_words(phrase: Column | str, n: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), -n, n), " ")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Runs of one to ``longest`` words that occur ``least`` times or more (lang, phrase, n_words, f),
    and the number of words of each language (lang, n)."""
    words = cut_lineage(_words(docs), "words")
    common = words.filter(F.col("f") >= least)
    pairs = cut_lineage(_common_pairs(docs, CommonKeys(common, common.count()), least), "common-pairs")
    edges = cut_lineage(_edges(docs, CommonKeys(pairs, pairs.count()), longest), "edges")
    flow = edges.filter(F.col("n_words") == longest)
    levels = [flow]
    for k in range(longest - 1, 1, -1):
        through = flow.select("lang", _first_words("phrase", k).alias("phrase"), F.lit(k).alias("n_words"), "f")
        ending = edges.filter(F.col("n_words") == k)
        flow = through.unionByName(ending).groupBy("lang", "phrase", "n_words").agg(F.sum("f").alias("f"))
        levels.append(flow)
    runs = reduce(DataFrame.unionByName, [*levels, common.select("lang", "phrase", F.lit(1).alias("n_words"), "f")])
    return cut_lineage(runs.filter(F.col("f") >= least), "runs"), words.groupBy("lang").agg(F.sum("f").alias("n"))


def _on_paths(runs: DataFrame) -> DataFrame:
    """Runs all of whose flow goes on into one longer run."""
    n = F.col("n_words") - 1
    parts = F.explode(F.array(_first_words("phrase", n), _last_words("phrase", n)))
    return runs.filter("n_words > 2").select("lang", parts.alias("phrase"), "f").distinct()


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are what lies between spaces and tabs, with A-Z lower-cased; a phrase never crosses a mark
    of ``.,;:!?`` or the end of a line. ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n``
    all words of the language; the score is 1000 * a * n / (l * r), rounded down, at the cut that gives
    the least. Phrases inside a longer one that is as frequent are left out. NULL texts are empty, and
    documents without a language form one of their own, ``und``. Repeated rows count each.
    """
    runs, sizes = phrase_counts(docs, longest, least)
    found = runs.filter("n_words > 1").join(_on_paths(runs), ["lang", "phrase", "f"], "left_anti")
    cuts = found.select("lang", "phrase", F.col("f").alias("a"), "n_words", F.explode(
        F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", _first_words("phrase", F.col("cut"))).withColumn(
        "right", _last_words("phrase", F.col("n_words") - F.col("cut")))
    part = runs.select("lang", "phrase", "f")
    cuts = cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(
        part.toDF("lang", "right", "r"), ["lang", "right"]).join(sizes, "lang")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}  # products may pass 64 bits
    cuts = cuts.withColumn("above", 1000 * exact["a"] * exact["n"]).withColumn("below", exact["l"] * exact["r"])
    best = cuts.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    ranked = best.select("*", "best.score").withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "score")
