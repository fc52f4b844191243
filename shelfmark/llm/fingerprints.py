"""Document fingerprints by consistent weighted sampling.

A document is the set of its words, each weighted by how often it occurs. For
every coordinate, a word draws two Gamma(2, 1) numbers and one uniform number
from its hash alone; its weight decides on which step of the word's own ladder
it lands, and the word with the least value is sampled with its step. Two
documents sample the same pair with a probability equal to their generalised
Jaccard similarity: the sum of the lesser weights over that of the greater.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.llm.rolling import mixed, row_blocks, text_bytes
from shelfmark.llm.shingles import word_hashes

COORDINATES = 64  # the likeness of two fingerprints has a standard error of at most 1/16
SEEDS = np.random.default_rng(13).integers(0, 1 << 63, 1024, dtype=np.uint64)


def _gamma_quantiles(n: int) -> np.ndarray:
    """``n`` equally likely values of the Gamma(2, 1) distribution, ascending."""
    wanted, low, high = (np.arange(n) + 0.5) / n, np.zeros(n), np.full(n, 64.0)
    for _ in range(60):
        x = (low + high) / 2
        under = 1 - (1 + x) * np.exp(-x) < wanted
        low, high = np.where(under, x, low), np.where(under, high, x)
    return x


# A number is drawn by 16 bits of a hash.
GAMMA = _gamma_quantiles(1 << 16).astype(np.float32)
LOG_GAMMA = np.log(GAMMA)


def weighted_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of every row as hashes, how often each occurs, and where each row's begin."""
    words, of_row = word_hashes(data, offsets)
    for a, b in zip(of_row[:-1].tolist(), of_row[1:].tolist()):
        words[a:b].sort()
    new = np.ones(len(words) + 1, bool)
    new[1:-1] = words[1:] != words[:-1]
    new[of_row] = True
    at = np.flatnonzero(new)
    return words[at[:-1]], np.diff(at), np.searchsorted(at, of_row)


def weighted_samples(terms: np.ndarray, weights: np.ndarray, begins: np.ndarray, n: int) -> np.ndarray:
    """``n`` samples, as 16-bit hashes from 1 on, of every set of weighted terms.

    ``begins`` holds where each set begins; sets must not be empty."""
    log_weights = np.log(weights, dtype=np.float32)
    sizes = np.diff(np.r_[begins, len(terms)])
    terms = mixed(terms)
    out = np.empty((len(begins), n), np.uint16)
    for k in range(n):
        bits = (terms ^ SEEDS[k]) * np.uint64(0x9E3779B97F4A7C15)
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0xD6E8FEB86659FD93)
        pieces = bits.view(np.uint16).reshape(-1, 4)
        rate, cost = GAMMA[pieces[:, 1]], LOG_GAMMA[pieces[:, 2]]
        shift = pieces[:, 3] * np.float32(2.0 ** -16)
        step = np.floor(log_weights / rate + shift)
        value = cost - rate * (step - shift + 1)
        least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, begins), sizes))
        chosen = least[np.searchsorted(least, begins)]
        steps = step[chosen].astype(np.int64).view(np.uint64)
        out[:, k] = mixed(bits[chosen] + steps) % np.uint64(65535) + np.uint64(1)
    return out


def _of_texts(texts: pa.Array, coordinates: int) -> pa.Array:
    data, offsets = text_bytes(texts)
    found = np.zeros((len(texts), coordinates), np.uint16)
    for first, last in row_blocks(offsets):
        lo, hi = offsets[first], offsets[last]
        terms, counts, begins = weighted_words(data[lo:hi], offsets[first:last + 1] - lo)
        full = np.diff(begins) > 0
        if full.any():
            found[first:last][full] = weighted_samples(terms, counts, begins[:-1][full], coordinates)
    ends = np.arange(0, found.size + 1, coordinates, dtype=np.int32)
    return pa.ListArray.from_arrays(ends, found.ravel().view(np.int16))


def fingerprint(text: Column | str, coordinates: int = COORDINATES) -> Column:
    """Fingerprint of a text column, as an array of numbers.

    Equal texts have equal fingerprints, and A-Z counts as a-z. NULL texts and texts without words
    have zeros alone, which are like each other and like no other fingerprint.
    """
    def of_texts(texts: pa.Array) -> pa.Array:
        return _of_texts(texts, coordinates)

    return F.arrow_udf(of_texts, "array<short>")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal coordinates of two fingerprints: an estimate of their documents' similarity."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / F.size(a)


def as_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as text: four hexadecimal digits for each coordinate."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("int").bitwiseAND(0xFFFF)), 4, "0")), ""))
