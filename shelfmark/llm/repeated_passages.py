"""Removing passages that stand in more than one place of a corpus.

Suffixes are kept only at offsets that the text itself chooses: in every
passage of ``length`` bytes, the q-gram with the least hash is its anchor, so
equal passages have their anchors at the same place. The suffixes at anchors
start in buckets of equal q-grams. A bucket with one member leaves. The others
are refined by the identifiers of the bytes at later and earlier offsets: first
all passages of an anchor at once, then blocks of 16 of them, then single ones.
Identifiers are rolling hashes, so each level reuses the sums of the one before.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.llm.rolling import PrefixHashes, mixed, row_blocks, text_bytes
from shelfmark.sources.store import cut_lineage, discard

LENGTH = 200     # bytes of a passage
GRAM = 64        # bytes of an anchor
BLOCK = 16       # passages refined together
WINDOWS = LENGTH - GRAM + 1

# A run of passage starts that share an anchor, in one long: first start,
# number of further starts, distance of the anchor; then block and copied flag.
_RUN = "anchors_of long, gram long, whole long, run long"


def _pack(first: np.ndarray, more: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return (first << 20 | more << 10 | (anchor - first)) << 5


def _unpack(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    run = run >> 5
    first = run >> 20
    return first, first + (run >> 10 & 1023), first + (run & 1023)


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For all passages of some rows: the row, first and last start of every run
    with one anchor, the anchor, and the hashes of the q-gram and the whole run."""
    sums = PrefixHashes(data)
    grams = mixed(sums.windows(GRAM))
    none = np.zeros(0, np.int64)
    if len(grams) < WINDOWS:
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    # The position breaks ties, so the first of equal q-grams is the anchor.
    least = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size < WINDOWS:
        step = min(size, WINDOWS - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = np.zeros(len(anchor) + 1, np.int64)   # starts whose passage ends in their own row
    full = np.diff(offsets) >= LENGTH
    np.add.at(valid, offsets[:-1][full], 1)
    np.add.at(valid, offsets[1:][full] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(valid[:-1]))
    if not len(starts):
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    of = anchor[starts]
    new = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (np.diff(starts) > 1)])
    first, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
    whole = mixed(sums.of(first, last + LENGTH) + (last - first).astype(np.uint64))
    row = np.searchsorted(offsets, first, side="right") - 1
    return row, first, last, of[new], grams[of[new]], whole


def _anchors(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            for lo, hi in row_blocks(offsets):
                inner = offsets[lo:hi + 1] - offsets[lo]
                row, first, last, anchor, gram, whole = anchor_runs(data[offsets[lo]:offsets[hi]], inner)
                begin = inner[row]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[lo:hi][row]), pa.array(gram.view(np.int64)),
                    pa.array(whole.view(np.int64)),
                    pa.array(_pack(first - begin, last - first, anchor - begin))],
                    names=["anchors_of", "gram", "whole", "run"])

    return docs.filter(F.octet_length("text") >= LENGTH).select("text_key", "text").mapInArrow(find, _RUN)


def block_hashes(sums: PrefixHashes, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs split in blocks, and the hash of the bytes that all passages of a
    block share. Blocks are counted from the anchor, as in every equal passage."""
    first, last, anchor = _unpack(runs)
    low, high = (anchor - last) // BLOCK, (anchor - first) // BLOCK
    n = high - low + 1
    block = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
    start = np.repeat(anchor, n) - BLOCK * block
    return np.repeat(runs, n) | block << 1, mixed(sums.of(start, start + LENGTH - BLOCK + 1))


def passage_hashes(sums: PrefixHashes, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The single passages of blocks: start with the copied flag, and hash."""
    first, last, anchor = _unpack(runs)
    near = anchor - BLOCK * (runs >> 1 & 15)
    low, high = np.maximum(first, near - BLOCK + 1), np.minimum(last, near)
    n = high - low + 1
    start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
    return start << 1 | np.repeat(runs & 1, n), mixed(sums.of(start, start + LENGTH))


def _hashed(docs: DataFrame, asked: DataFrame, hashes) -> DataFrame:
    """Applies ``hashes`` to the texts that ``asked`` (text_key, run) names."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            runs = batch.column("runs")
            for i, key in enumerate(batch.column("text_key").to_pylist()):
                spot, found = hashes(PrefixHashes(data[offsets[i]:offsets[i + 1]]),
                                     runs[i].values.to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(spot), key)), pa.array(spot),
                    pa.array(found.view(np.int64))], names=["text_key", "spot", "hash"])

    lists = asked.groupBy("text_key", "holder").agg(F.collect_list("run").alias("runs"))
    return docs.select("text_key", F.col("row_key").alias("holder"), "text").join(
        lists.hint("shuffle_hash"), ["text_key", "holder"]).select(
        "text_key", "text", "runs").mapInArrow(compute, "text_key long, spot long, hash long")


def _shared(rows: DataFrame, column: str, weight: Column) -> tuple[DataFrame, DataFrame]:
    """The rows whose value of ``column`` stands in two places or more, and the
    written table of these values. Values are counted by partial aggregation and
    written before the join, so that Spark can split the rows of a frequent one."""
    values = cut_lineage(rows.groupBy(column).agg(F.sum(weight).alias("places")).filter(
        "places > 1").select(column), f"shared-{column}")
    _free(rows.sparkSession)
    return rows.join(values, column), values


def _free(spark: SparkSession) -> None:
    """Lets Spark drop the shuffle files of finished steps, which it does once
    the driver has collected its garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def repeated_starts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(text_key, starts) of texts that stand once: first and last start, in
    turn, of their passages that also start elsewhere."""
    spark = docs.sparkSession
    # Anchors are computed twice rather than stored: most are unique and leave at once.
    rows, grams = _shared(_anchors(docs), "gram", F.lit(1))
    runs = cut_lineage(rows, "shared-anchors")
    discard(grams)
    _free(spark)
    copies = cut_lineage(runs.groupBy("whole").agg(
        F.count("*").alias("places"), F.min(F.struct("anchors_of", "run")).alias("one")).filter(
        "places > 1").select("whole", "one"), "equal-runs")
    marked = cut_lineage(runs.join(copies, "whole", "left").select(
        F.col("anchors_of").alias("text_key"), "gram", "run", F.col("one").isNotNull().alias("copied"),
        (F.col("one").isNull() | ((F.col("one.anchors_of") == F.col("anchors_of"))
                                  & (F.col("one.run") == F.col("run")))).alias("asked")), "runs")
    discard(runs, copies)
    _free(spark)
    # Runs that are repeated as a whole are settled; one of each stays to be compared with.
    open_grams = cut_lineage(marked.filter("not copied").select("gram").distinct(), "open-grams")
    asked = marked.filter("asked").join(open_grams, "gram", "left_semi").select(
        "text_key", (F.col("run") + F.col("copied").cast("long")).alias("run")).distinct()
    holders = texts.select("text_key", "holder")
    weight = F.col("spot") % 2 + 1
    blocks = cut_lineage(_hashed(docs, asked.join(holders, "text_key"), block_hashes), "blocks")
    discard(open_grams)
    _free(spark)
    rows, block_values = _shared(blocks, "hash", weight)
    shared = rows.select("text_key", F.col("spot").alias("run"))
    singles = cut_lineage(_hashed(docs, shared.join(holders, "text_key"), passage_hashes), "passages")
    discard(blocks, block_values)
    _free(spark)
    rows, passage_values = _shared(singles, "hash", weight)
    start = F.shiftright("spot", 1)
    single = rows.filter("spot % 2 = 0").select("text_key", start.alias("first"), start.alias("last"))
    first = F.shiftright("run", 25)
    settled = marked.filter("copied").select(
        "text_key", first.alias("first"),
        (first + F.shiftright("run", 15).bitwiseAND(F.lit(1023))).alias("last"))
    once = texts.filter("copies = 1").select("text_key")
    starts = cut_lineage(settled.unionByName(single).join(once, "text_key").groupBy("text_key").agg(
        F.flatten(F.collect_list(F.array("first", "last"))).alias("starts")), "starts")
    discard(marked, singles, passage_values)
    _free(spark)
    return starts


KEPT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                     T.StructField("n_spans", T.LongType())])


@F.pandas_udf(KEPT)
def _cut(text: pd.Series, starts: pd.Series) -> pd.DataFrame:
    """What is left of a text without the passages at ``starts`` (first, last, ...)."""
    rows = []
    for value, ranges in zip(text, starts):
        data = (value or "").encode()
        if ranges is None:
            rows.append((data, 0, 0))
            continue
        ranges = np.asarray(ranges, np.int64).reshape(-1, 2)
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, ranges[:, 0], 1)
        np.add.at(edge, ranges[:, 1] + LENGTH, -1)
        gone = np.cumsum(edge[:-1]) > 0
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        rows.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), spans))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes every byte that a passage of ``LENGTH`` bytes covers which also
    starts anywhere else, in the same or another document.

    Returns one row per row of ``docs``: document (the row as given), n_bytes,
    n_removed, n_spans (maximal removed runs) and kept (the remaining bytes, as
    binary). Texts are
    UTF-8 bytes as given, so a cut may fall inside a character. All copies of a
    passage go. NULL and empty texts have no bytes, shorter texts stay whole, and
    of repeated rows of ``LENGTH`` bytes or more nothing is left.
    """
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"), "text",
        F.xxhash64("text").alias("text_key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("row_key"))
    texts = keyed.groupBy("text_key").agg(F.min("row_key").alias("holder"), F.count("*").alias("copies"))
    texts = cut_lineage(texts, "texts")
    starts = repeated_starts(keyed, texts)
    known = texts.select("text_key", F.col("holder").alias("row_key"), "copies").filter("copies = 1").join(
        starts, "text_key", "left")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    gone = F.col("copies").isNull() & (n_bytes >= LENGTH)   # not a text that stands once
    cut = keyed.join(known.hint("shuffle_hash"), ["text_key", "row_key"], "left").withColumns({
        "cut": _cut(F.when(~gone, F.col("text")), "starts"), "n_bytes": n_bytes})
    document = F.struct(*[F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns])
    return cut.select(
        document.alias("document"), "n_bytes",
        F.when(gone, n_bytes).otherwise(F.col("cut.n_removed")).alias("n_removed"),
        F.when(gone, 1).otherwise(F.col("cut.n_spans")).cast("long").alias("n_spans"),
        F.col("cut.kept").alias("kept"))
