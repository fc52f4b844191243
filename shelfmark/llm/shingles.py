"""Sets of word shingles of a text, as 64-bit hashes.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A
text of fewer than ``k`` words has its whole word sequence as one shingle; a
text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfmark.llm.rolling import FOLDED_CODES, PrefixHashes, mixed, row_blocks, text_bytes

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words begin."""
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    ends = ~space
    ends[:-1] &= space[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = ~space[edges]          # words never run on into the next row
    ends[edges - 1] = ~space[edges - 1]
    starts = np.flatnonzero(begins)
    words = PrefixHashes(data, FOLDED_CODES).of(starts, np.flatnonzero(ends) + 1)
    return words, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ranges of rows: the first row, all rows' distinct shingles (sorted
    within a row) end to end, and where each row's begin."""
    data, offsets = text_bytes(column)
    for first, last in row_blocks(offsets):
        lo, hi = offsets[first], offsets[last]
        words, of_row = word_hashes(data[lo:hi], offsets[first:last + 1] - lo)
        padded = np.r_[words, np.zeros(k, np.uint64)]
        whole = np.zeros(len(words), np.uint64)
        for j in range(k):
            whole += padded[j:j + len(words)] * _WEIGHTS[j]
        sets = []
        for a, b in zip(of_row[:-1].tolist(), of_row[1:].tolist()):
            if b - a >= k:
                found = whole[a:b - k + 1]
            elif b > a:
                found = np.array([(words[a:b] * _WEIGHTS[:b - a]).sum() + np.uint64(b - a)])
            else:
                found = words[:0]
            found = np.sort(mixed(found))
            if len(found) > 1:
                found = found[np.r_[True, found[1:] != found[:-1]]]
            sets.append(found)
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        yield first, np.concatenate(sets), np.r_[0, np.cumsum(sizes)]
