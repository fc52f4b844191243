"""Packing documents into training sequences.

Every partition packs its own pieces by best fit, longest first, and lets go
of the nearly full sequences. The others become items themselves: groups of
partitions are merged, tree-like, and their half-empty sequences are packed
again by best fit, until one group is left or merging no longer helps.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.sources.store import cut_lineage

CAPACITY = 2048
NEARLY_FULL = 0.998       # share of the capacity at which a sequence is let go
ROWS_PER_GROUP = 200_000  # pieces that one task repacks in the merging rounds
KEPT_WORDS = 1_000_000    # words whose ids a task remembers

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType())])


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of blank-separated words.

    The vocabulary never joins characters across white space, so a text's ids
    are the ids of its words in a row; each new word is tokenized once.
    """

    MARKS = '.,;:!?)"'
    LATIN = "\u0250"  # characters below it are composed, and have small letters of their own
    # The vocabulary spells bytes as characters: blanks and controls are moved behind the others.
    BYTES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids,
                        dtype="<u4").tobytes()

    def of_letters(self, word: str) -> bytes:
        """Ids of a word of small Latin letters. Only the merges of the vocabulary are left to do."""
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.BYTES)
        ids = [token.id for token in self.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        latin = word.isascii() or max(word) < self.LATIN
        small = word.lower() if latin else word
        stem = small.rstrip(self.MARKS)
        if small != word:
            ids = self[small]
        elif stem != word and stem and normalize("NFC", stem[-1].lower())[-1].isalnum():
            # Letters and marks never share a token. Some letters, as a dotted capital I, end with a mark themselves.
            ids = self[stem] + self[word[len(stem):]]
        elif latin and word.isalpha():
            ids = self.of_letters(word)
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if "<|" in text:  # may spell a special token, which spans words
            return self.encode(text)
        if len(self) > KEPT_WORDS:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _tokenize_partition(tokenizer_file: str, capacity: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        words = WordIds(Tokenizer.from_file(tokenizer_file))
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                part = batch.iloc[at:at + 500]
                for doc_id, text in zip(part["doc_id"].tolist(), part["text"].tolist()):
                    ids = words.of_text(text or "") + end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[start:start + 4 * capacity]
                        rows.append((doc_id, k, start // 4, len(cut) // 4, cut))
                out = pd.DataFrame(rows, columns=PIECES.names)
                out["doc_id"] = out["doc_id"].astype("Int64")
                yield out

    return pieces


def tokenize(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
             end_id: int = 0) -> DataFrame:
    """Token ids of every whole text followed by ``end_id``, cut into pieces of
    at most ``capacity``: doc_id, piece, start, length, ids (binary, unsigned
    32-bit little-endian). NULL and empty texts have the end id alone."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _tokenize_partition(tokenizer_file, capacity, end_id), PIECES)


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Best fit of ``sizes``, which descend: each item's bin and offset, and
    each bin's fill. ``rooms`` has a bit for every free space that a bin has,
    so the tightest bin is found without a search."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins, offsets, fill = 0, [], [], []
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, k = capacity, len(fill)
            fill.append(0)
        bins.append(k)
        offsets.append(fill[k])
        fill[k] += size
        if room > size:
            by_room[room - size].append(k)
            rooms |= 1 << (room - size)
    return bins, offsets, fill


def _pack_partition(capacity: int, level: int):
    """Packs one partition: its items are pieces, or bins of earlier rounds."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        # The same rows in any order give the same result, so a task can be repeated.
        order = [c for c in ("sequence_id", "doc_id", "piece", "start", "length", "offset") if c in rows]
        rows = rows.sort_values(order, kind="stable", ignore_index=True)
        if level:
            item, ids = pd.factorize(rows["sequence_id"])
            sizes = np.bincount(item, weights=rows["length"], minlength=len(ids)).astype(np.int64)
        else:
            item, sizes = np.arange(len(rows)), rows["length"].to_numpy(np.int64)
        longest = np.argsort(-sizes, kind="stable")
        bins, offsets, fill = best_fit(sizes[longest].tolist(), capacity)
        of_item, at_item = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        of_item[longest], at_item[longest] = bins, offsets
        base = (level << 56) + (TaskContext.get().partitionId() << 32)
        rows["sequence_id"] = base + of_item[item]
        rows["offset"] = at_item[item] + (rows["offset"] if level else 0)
        rows["fill"] = np.asarray(fill, np.int64)[of_item[item]]
        yield rows

    return pack


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place rows with a ``length`` of 1 to ``capacity`` in as few sequences as
    can be: adds sequence_id and offset, and keeps all other columns.

    Every piece is placed once; equal and repeated rows are separate pieces; an
    empty table gives an empty one.
    """
    return _merge(pieces.mapInPandas(_pack_partition(capacity, 0), _placed(pieces.schema)), capacity)


def tokenize_and_pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """``pack`` of what ``tokenize`` returns. One Python worker a task does both, so
    that an executor holds half as many, and the ids are handed over only once."""
    tokenized, packed = _tokenize_partition(tokenizer_file, capacity, end_id), _pack_partition(capacity, 0)
    return _merge(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        lambda batches: packed(tokenized(batches)), _placed(PIECES)), capacity)


def _placed(pieces: T.StructType) -> T.StructType:
    return T.StructType([*pieces.fields, T.StructField("sequence_id", T.LongType()),
                         T.StructField("offset", T.LongType()), T.StructField("fill", T.LongType())])


def _merge(placed: DataFrame, capacity: int) -> DataFrame:
    """Packs the half-empty sequences of all partitions again, until merging no longer helps."""
    schema, columns = placed.schema, placed.columns[:-3]
    full = int(capacity * NEARLY_FULL)
    placed = cut_lineage(placed, "packed")
    done, left = [placed.filter(F.col("fill") >= full)], placed.filter(F.col("fill") < full)
    n_bins, n_rows = left.agg(F.count_distinct("sequence_id"), F.count("*")).first()
    level = 0
    while n_rows:
        level += 1
        groups = -(-n_rows // ROWS_PER_GROUP)
        placed = cut_lineage(left.repartition(groups, "sequence_id").mapInPandas(
            _pack_partition(capacity, level), schema), "packed")
        left = placed.filter(F.col("fill") < full)
        before = n_bins
        n_bins, n_rows = left.agg(F.count_distinct("sequence_id"), F.count("*")).first()
        if groups == 1 or n_bins > 0.99 * before:
            done.append(placed)
            break
        done.append(placed.filter(F.col("fill") >= full))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select(*columns, "sequence_id", "offset")
