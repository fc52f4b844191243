"""Mixing sources to target weights by hash thresholds.

Words are summed by source and hash bucket; the bucket where a source's
running sum crosses its target is split into finer buckets, and only that
one, until the threshold is a single hash value. A document is then taken or
left by comparing its hash with its source's threshold: no document is
sorted, and the choice is the same in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.words import word_count
from shelfmark.sources.store import cut_lineage

TICKET_BITS = 60
LEVEL_BITS = 12    # buckets per level: 4,096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   max_repeats: int) -> DataFrame:
    """Words each source gives to the mix: (source_key, source_size, target).

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    ``share`` times all words. A target stops at ``max_repeats`` times its
    source; what is left over is shared again by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    totals = sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = cut_lineage(totals.select(
        "source_key", "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight")), "sources")
    limit = F.col("source_size").cast("double") * max_repeats
    level = 0.0  # words per unit of weight; rises as sources reach their limit
    while True:
        full = F.lit(level) * F.col("weight") >= limit
        row = sources.agg(F.sum("source_size").alias("all"),
                          F.sum(F.when(full, limit)).alias("given"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row["open"]:
            break
        raised = (share * row["all"] - (row["given"] or 0.0)) / row["open"]
        if raised <= level:
            break
        level = raised
    return sources.select("source_key", "source_size",
                          F.least(F.lit(level) * F.col("weight"), limit).alias("target"))


def _bucket(shift: int) -> Column:
    return F.shiftright("ticket", shift)


def hash_thresholds(sizes: DataFrame, needs: DataFrame) -> DataFrame:
    """Per source, the ticket below which its documents add up to ``need``
    words, to within half of one document: (source_key, threshold)."""
    edge = needs.select("source_key", F.col("need").cast("double"), F.lit(0).cast("long").alias("prefix"))
    for shift in range(TICKET_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = sizes.join(edge, "source_key").filter(
            _bucket(shift + LEVEL_BITS) == F.col("prefix"))
        sums = inside.groupBy("source_key", _bucket(shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("need").alias("need"))
        up_to = Window.partitionBy("source_key").orderBy("bucket")  # at most 4,096 buckets
        crossing = sums.withColumn("before", F.sum("words").over(up_to) - F.col("words")).filter(
            (F.col("before") <= F.col("need")) & (F.col("before") + F.col("words") > F.col("need")))
        edge = cut_lineage(crossing.select(
            "source_key", (F.col("need") - F.col("before")).alias("need"),
            F.col("bucket").alias("prefix"), "words"), "mix-edges")
    # The last bucket is one ticket: take it when that lands nearer to the target.
    nearer = (2 * F.col("need") > F.col("words")).cast("long")
    return edge.select("source_key", (F.col("prefix") + nearer).alias("threshold"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_repeats: int = 2) -> DataFrame:
    """How often the mix takes each document, one row per row of ``docs``.

    Returns doc_id, size (words; NULL and empty texts have 0), source_size,
    target, copies and taken (size times copies). Every document is taken as
    often as its source's target holds the whole source; the rest of the
    target is filled with the documents below the source's hash threshold.
    Repeated rows share one hash, so they are taken alike. A NULL source is a
    source of its own; an empty table gives an empty mix.
    """
    sizes = cut_lineage(docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - TICKET_BITS).alias("ticket")),
        "document-sizes")
    targets = source_targets(sizes, weights, share, max_repeats)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = cut_lineage(targets.withColumn("whole", whole).withColumn(
        "need", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")
    thresholds = hash_thresholds(sizes, targets.filter("need > 0"))
    plan = targets.join(thresholds, "source_key", "left").drop("need")
    copies = F.col("whole") + F.when(F.col("ticket") < F.col("threshold"), 1).otherwise(0)
    return sizes.join(plan, "source_key").withColumn("copies", copies.cast("int")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")
