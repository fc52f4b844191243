"""Language identification by nearest centroid.

Texts are vectors of hashed character n-grams, weighted by TF-IDF and scaled to
length one. Every language has several centroids, found by clustering a bounded
sample of labelled texts. A text takes the language of the centroid with the
highest cosine. It is marked as not accepted when that cosine is well below those
of nearly all of the language's own texts with as many distinct n-grams, as long
texts share many hashed n-grams with any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.rolling import FOLDED_CODES, row_blocks, text_bytes

DIMENSIONS = 4096
SAMPLE = 400            # labelled texts per language that the centroids are fitted on
CENTROIDS = 4           # per language
LIMIT_GROUP = 50        # texts of similar length that a limit is taken from
LIMIT_QUANTILE = 0.02   # of the cosines in a group
LIMIT_MARGIN = 0.8      # the limit lies this much below, as other languages lie far lower
UNKNOWN = "und"


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed counts of the grams of 1 to 4 bytes of every row; A-Z count as a-z."""
    n = len(offsets) - 1
    row = np.repeat(np.arange(n, dtype=np.int64) * DIMENSIONS, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))  # bytes to the row's end
    codes, total = FOLDED_CODES[data], np.zeros(n * DIMENSIONS)
    gram = np.zeros(len(data), np.uint64)
    for size in range(1, 5):
        gram = gram[:len(data) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1:]
        mixed = (gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        inside = left[:len(gram)] >= size
        at = row[:len(gram)] + (mixed >> np.uint64(52)).astype(np.int64)
        total += np.bincount(at[inside], minlength=n * DIMENSIONS)
    return total.reshape(n, DIMENSIONS)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def cluster(points: np.ndarray, k: int) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, from spread-out starts."""
    centroids = points[:1]
    while len(centroids) < min(k, len(points)):
        nearest = (points @ centroids.T).max(1)
        centroids = np.vstack([centroids, points[nearest.argmin()]])
    for _ in range(10):
        own = (points @ centroids.T).argmax(1)
        sums = np.stack([points[own == c].sum(0) if (own == c).any() else centroids[c]
                         for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def left_out_cosines(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Cosine of every point with its nearest centroid, had the point itself not
    been part of that centroid."""
    cosines = points @ centroids.T
    own = cosines.argmax(1)
    others = np.stack([points[own == c].sum(0) for c in range(len(centroids))])[own] - points
    cosines[np.arange(len(points)), own] = (others * points).sum(1) / np.maximum(
        np.linalg.norm(others, axis=1), 1e-12)
    return cosines.max(1)


def least_cosines(grams: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Limits for 0 to ``DIMENSIONS`` distinct grams, from texts of one language.

    Cosines grow about with the root of the number of grams, so a low quantile of
    their ratio is taken from groups of similar texts and interpolated. For more
    grams than any text has, the limit stays as it is.
    """
    groups = np.array_split(np.argsort(grams, kind="stable"), max(1, len(grams) // LIMIT_GROUP))
    ratios = [np.quantile(cosines[g] / np.sqrt(grams[g]), LIMIT_QUANTILE) for g in groups]
    n = np.minimum(np.arange(DIMENSIONS + 1), grams.max())
    return np.interp(n, [np.median(grams[g]) for g in groups], ratios) * np.sqrt(n) * LIMIT_MARGIN


class Model:
    """``languages`` and ``limits`` (a row of ``least_cosines``) belong to the centroids."""

    def __init__(self, idf: np.ndarray, centroids: np.ndarray, languages: list[str], limits: np.ndarray):
        self.idf, self.centroids, self.languages, self.limits = idf, centroids, languages, limits


def fit(docs: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> Model:
    """Fits on about ``sample`` distinct texts of each language, chosen by text hash
    from all rows with text and lang; copies count once. Only their n-gram counts
    reach the driver."""
    labelled = docs.filter("lang is not null and length(text) > 0").select(
        "lang", "text", F.xxhash64("text").alias("hash"))
    sizes = labelled.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    share = F.lit(float(sample)) / F.col("n") * 2.0 ** 32
    chosen = labelled.join(F.broadcast(sizes), "lang").filter(  # one short row per language
        F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF)) < share).dropDuplicates(["lang", "hash"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for lo, hi in row_blocks(offsets):
                found = gram_counts(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                rows = np.arange(0, found.size + 1, DIMENSIONS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(lo, hi - lo),
                     pa.ListArray.from_arrays(rows, found.astype(np.float32).ravel())], names=["lang", "grams"])

    table = chosen.mapInArrow(count, "lang string, grams array<float>").toArrow()
    if not len(table):
        return Model(np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS)), [], np.zeros((0, DIMENSIONS + 1)))
    counts = table.column("grams").combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    lang = np.array(table.column("lang").to_pylist(), dtype=object)
    order = np.lexsort((counts @ np.arange(1, DIMENSIONS + 1), lang))  # the same model in every run
    counts, lang = counts[order], lang[order]
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1
    points, grams = vectors(counts, idf), (counts > 0).sum(1)
    fitted, languages, limits = [], [], []
    for name in sorted(set(lang)):
        own = lang == name
        found = cluster(points[own], centroids)
        fitted.append(found)
        languages += [name] * len(found)
        limits += [least_cosines(grams[own], left_out_cosines(points[own], found))] * len(found)
    return Model(idf, np.vstack(fitted), languages, np.stack(limits))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score (cosine, 0 to 1) and accepted for every row.

    Whole texts are read. A NULL text or one without a letter is ``und`` with
    score 0 and not accepted, and so is every text when the model has no language.
    Repeated rows are predicted alike.
    """
    languages = np.array([*model.languages, UNKNOWN], dtype=object)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            for lo, hi in row_blocks(offsets):
                counts = gram_counts(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                best, score = np.full(hi - lo, len(model.languages)), np.zeros(hi - lo)
                accepted = np.zeros(hi - lo, bool)
                if model.languages:
                    cosines = vectors(counts, model.idf) @ model.centroids.T
                    known = letters[lo:hi]
                    best[known] = cosines.argmax(1)[known]
                    score[known] = np.clip(cosines.max(1)[known], 0, 1)
                    accepted[known] = score[known] >= model.limits[best[known], (counts[known] > 0).sum(1)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(lo, hi - lo), pa.array(languages[best], pa.string()),
                    pa.array(score), pa.array(accepted)],
                    names=["doc_id", "lang_pred", "score", "accepted"])

    letters: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", letters.alias("letters")).mapInArrow(
        classify, "doc_id long, lang_pred string, score double, accepted boolean")
