"""Near-duplicate documents by circulant MinHash.

Two permutations give all signature coordinates: the first scatters the
shingles, and the second, shifted circularly by one more place for each
coordinate, orders them; the coordinate is the least of that order. Bands of
coordinates propose pairs, and full shingle sets confirm them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.key_filter import KeyFilter
from shelfmark.llm.rolling import mixed
from shelfmark.llm.shingles import shingle_sets
from shelfmark.operators.components import connected_components
from shelfmark.sources.store import cut_lineage

BANDS = 22
ROWS = 5            # coordinates per band
PARITY_BITS = 512
PAIRED_BUCKET = 200  # up to this many members are compared pair by pair


def circulant_signature(shingles: np.ndarray, begins: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash coordinates for every set; sets must not be empty."""
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)  # first permutation: mixed hashes
    out = np.empty((len(begins), n), np.uint32)
    work, high = np.empty_like(scattered), np.empty_like(scattered)
    for k in range(n):
        np.add(scattered, np.uint32(k), out=work)               # circular shift
        np.multiply(work, np.uint32(0x9E3779B1), out=work)      # second permutation
        np.right_shift(work, np.uint32(15), out=high)
        np.bitwise_xor(work, high, out=work)
        np.multiply(work, np.uint32(0x85EBCA77), out=work)
        out[:, k] = np.minimum.reduceat(work, begins)
    return out


def parities(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For every set, whether an odd number of shingles falls on each of
    ``PARITY_BITS`` bits, as 64-bit words. Two sets differ in at least as many
    shingles as their parities differ in bits."""
    n = len(begins) - 1
    bit = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    row = np.repeat(np.arange(n) * PARITY_BITS, np.diff(begins))
    odd = np.bincount(row + bit, minlength=n * PARITY_BITS) & 1
    return np.packbits(odd.astype(bool).reshape(n, PARITY_BITS), axis=1).view(np.int64)


SKETCH = "doc_id long, n_shingles long, set_id long, bands array<long>, parity array<long>"


def sketches(docs: DataFrame, k: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, n_shingles, set_id (a hash of the whole set), band hashes and
    parity words of every document. Documents without words have no set and no bands."""
    weights = np.random.default_rng(11).integers(1, 1 << 63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    words = PARITY_BITS // 64
    tags = np.arange(bands, dtype=np.uint64) << np.uint64(40)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, shingles, begins in shingle_sets(batch.column("text"), k):
                sizes = np.diff(begins)
                full = sizes > 0
                keys = np.zeros((len(sizes), bands), np.uint64)
                set_ids = np.zeros(len(sizes), np.uint64)
                if full.any():
                    at = begins[:-1][full]
                    signature = circulant_signature(shingles, at, bands * rows).astype(np.uint64)
                    keys[full] = mixed((signature.reshape(-1, bands, rows) * weights).sum(2) + tags)
                    set_ids[full] = np.add.reduceat(mixed(shingles + np.uint64(1)), at)
                lengths = np.where(full, bands, 0)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, len(sizes)), pa.array(sizes.astype(np.int64)),
                    pa.array(set_ids.view(np.int64), mask=~full),
                    pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)].astype(np.int32),
                                             keys[full].ravel().view(np.int64)),
                    pa.ListArray.from_arrays(
                        np.arange(0, (len(sizes) + 1) * words, words, dtype=np.int32),
                        parities(shingles, begins).ravel())],
                    names=["doc_id", "n_shingles", "set_id", "bands", "parity"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCH)


def _sets(docs: DataFrame, k: int, wanted: DataFrame) -> DataFrame:
    """Full shingle sets (doc_id, shingles) of the ``wanted`` documents."""
    may_want = KeyFilter.build(wanted, "doc_id")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_want.test(batch.column("doc_id"))))
            for first, shingles, begins in shingle_sets(batch.column("text"), k):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(begins) - 1),
                    pa.ListArray.from_arrays(begins.astype(np.int32), shingles.view(np.int64))],
                    names=["doc_id", "shingles"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        full, "doc_id long, shingles array<long>")
    return cut_lineage(found.join(wanted, "doc_id", "left_semi"), "shingle-sets")


def _may_link(x: str, y: str, percent: int) -> Column:
    """False for pairs that differ in too many shingles to be linked."""
    apart = reduce(add, [F.bit_count(F.get(f"{x}.parity", F.lit(i)).bitwiseXOR(
        F.get(f"{y}.parity", F.lit(i)))) for i in range(PARITY_BITS // 64)])
    return (100 + percent) * apart <= (100 - percent) * (
        F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full sets overlap by ``percent`` or more."""
    left = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("a"))
    right = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("b"))
    return pairs.join(left, "src").join(right, "dst").withColumn(
        "both", F.size(F.array_intersect("a", "b"))).filter(
        100 * F.col("both") >= percent * (F.size("a") + F.size("b") - F.col("both"))).select(
        "src", "dst")


def _pairs_by_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``members`` (rep, n_shingles, parity, label) with different labels
    that may be linked, without comparing all pairs.

    With shingles in order from rare to common, two linked sets share one among the
    first of both: in the larger set up to the part that may be missing from the
    other, in the smaller one up to half of what may differ in both. Documents made
    from one template share only common shingles, which come later.
    """
    each = sets.withColumnRenamed("doc_id", "rep").join(members.select("rep"), "rep", "left_semi").select(
        "rep", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = cut_lineage(each.groupBy("shingle").agg(F.count("*").alias("documents")), "shingle-counts")
    place = F.row_number().over(Window.partitionBy("rep").orderBy("documents", "shingle"))
    first = each.join(counts, "shingle").withColumn("place", place).filter(
        F.expr(f"place <= n - ({percent} * n + 99) div 100 + 1")).select(
        "rep", "shingle", F.expr(f"place <= n - ({2 * percent} * n + {99 + percent}) div {100 + percent} + 1")
        .alias("early"))
    first = cut_lineage(first.join(members, "rep"), "rare-shingles")
    small, large = first.filter("early").alias("x"), first.alias("y")
    return small.join(large, "shingle").filter(
        (F.struct("x.n_shingles", "x.rep") < F.struct("y.n_shingles", "y.rep"))
        & (F.col("x.label") != F.col("y.label")) & _may_link("x", "y", percent)).select(
        F.col("x.rep").alias("src"), F.col("y.rep").alias("dst"))


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` or more.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included) and kept (doc_id is
    component_id). Documents with equal sets are one class and are compared
    once. In a band's bucket, all members are first compared with the smallest,
    then those pairs that are not yet connected; in large buckets only pairs that
    share a rare shingle, which all linked ones do. Parity words rule out pairs
    that cannot be similar enough; the others are confirmed on full sets. NULL
    and empty texts have no shingles and stay alone; rows without doc_id are
    kept with a NULL group; repeated rows fall into one group.
    """
    found = cut_lineage(sketches(docs, k), "sketches")
    # Tables of frequent keys are written before they are joined: Spark can
    # then split the rows of a key that many documents share.
    equal = cut_lineage(found.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("size")).filter("size > 1").drop("size"), "equal-sets")
    found = found.join(equal, "set_id", "left").withColumn("rep", F.coalesce("rep", "doc_id"))
    heads = found.filter("set_id is not null and doc_id = rep").dropDuplicates(["set_id"])
    entries = heads.select("rep", "n_shingles", "parity", F.explode("bands").alias("band"))
    buckets = cut_lineage(entries.groupBy("band").agg(
        F.min_by(F.struct("rep", "n_shingles", "parity"), "rep").alias("hub"),
        F.count("*").alias("size")).filter("size > 1"), "bucket-hubs")
    entries = cut_lineage(entries.join(buckets, "band"), "buckets")

    stars = entries.alias("x").filter(
        (F.col("rep") != F.col("hub.rep")) & _may_link("x", "hub", percent))
    stars = cut_lineage(stars.select(F.col("rep").alias("src"), F.col("hub.rep").alias("dst"))
                        .distinct(), "star-pairs")
    sets = _sets(docs, k, entries.select(F.col("rep").alias("doc_id")).distinct())
    links = cut_lineage(_linked(stars, sets, percent), "links")
    groups = connected_components(links)

    # What a bucket's smallest member has not connected may still be linked to others.
    labelled = entries.filter("rep <> hub.rep").drop("hub").join(
        groups.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "label", F.coalesce("label", "rep"))
    spread = cut_lineage(labelled.groupBy("band").agg(
        F.min("label").alias("low"), F.max("label").alias("high"),
        F.count("*").alias("members")).filter("low < high"), "open-bands")
    labelled = cut_lineage(labelled.join(spread, "band"), "open-buckets")
    paired = labelled.filter(F.col("members") <= PAIRED_BUCKET)
    apart = paired.alias("x").join(paired.alias("y"), "band").filter(
        (F.col("x.rep") < F.col("y.rep")) & (F.col("x.label") != F.col("y.label"))
        & _may_link("x", "y", percent))
    crowded = cut_lineage(labelled.filter(F.col("members") > PAIRED_BUCKET).select(
        "rep", "n_shingles", "parity", "label").dropDuplicates(["rep"]), "crowded")
    pairs = cut_lineage(apart.select(F.col("x.rep").alias("src"), F.col("y.rep").alias("dst")).unionByName(
        _pairs_by_rare_shingles(crowded, sets, percent)).distinct(), "open-pairs")
    groups = connected_components(cut_lineage(
        links.unionByName(_linked(pairs, sets, percent)), "all-links"))

    return found.join(groups.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component_id", F.coalesce("label", "rep")).select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
