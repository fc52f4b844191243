"""Near-duplicate embeddings by an exact metric range join.

Angles between vectors obey the triangle inequality. Every vector belongs to
the cell of its nearest pivot, and is compared with those other cells in which,
by that inequality, a vector within the range may lie. Cells are stored once, in
blocks of bounded size, and tasks read pairs of blocks: the work may grow with
the square of the vectors, what is shuffled and written only with their number.
Where vectors have no clusters, distances exclude little and most cells are
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.components import connected_components
from shelfmark.sources.store import cut_lineage

PIVOTS = 16
BLOCK_BYTES = 4 << 20
TILE_ROWS = 2_048
SLACK = 1e-4   # single-precision cosines this near to the bound are computed again


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)      # no overflow in the norm
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ pivots.T, -1, 1))


def tile_links(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors whose cosine is ``least`` or more."""
    rough = left.astype(np.float32) @ right.astype(np.float32).T
    i, j = np.nonzero(rough >= least - SLACK)
    near = rough[i, j] < least + SLACK
    exact = np.ones(len(i), bool)
    for at in np.array_split(np.flatnonzero(near), max(1, near.sum() // 50_000)):
        exact[at] = np.einsum("ij,ij->i", left[i[at]], right[j[at]]) >= least
    return i[exact], j[exact]


def _lowest(i: np.ndarray, j: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Lowest label that each node reaches over the links (i, j)."""
    while True:
        new = labels.copy()
        np.minimum.at(new, i, labels[j])
        np.minimum.at(new, j, new[i])
        if (new == labels).all():
            return labels
        labels = new


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Links between all rows of ``vectors`` (vec_id, embedding).

    Returns one row per row: vec_id, n_links (other rows with a cosine of
    ``least_cosine`` or more, in double precision), component_id (the smallest
    vec_id reachable over links) and kept (vec_id is component_id). Equal vectors
    are compared once and counted each. Vectors that are NULL, empty or zero, or
    hold NULL or non-finite values, link with nothing, nor do vectors of
    different lengths. A row without vec_id links, but names no component.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    usable = F.coalesce(F.size("v") > 0, F.lit(False)) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(
        "v", lambda x: x != 0)
    # 128 bits stand for a vector wherever rows only have to find their equals.
    rows = cut_lineage(rows.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
        "key", F.struct(F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b"))), "vectors")
    classes = cut_lineage(rows.filter("usable").groupBy("key").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.any_value("v").alias("v")).withColumn(
        "node", F.coalesce("rep", -F.abs(F.col("key.a") % (1 << 62)) - 1)), "distinct-vectors")

    parts = []
    for size in [r["n"] for r in classes.select(F.size("v").alias("n")).distinct().collect()]:
        parts.append(_join_cells(classes.filter(F.size("v") == size), least_cosine))
    found = rows.sparkSession.createDataFrame([], "node long, links long, peer long")
    for part in parts:
        found = found.unionByName(part)
    found = cut_lineage(found.groupBy("node", "peer").agg(F.sum("links").alias("links")), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("src"), F.col("peer").alias("dst")))
    names = classes.select("node", "rep").join(groups, "node").groupBy("label").agg(
        F.min("rep").alias("lowest"))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = classes.join(totals, "node", "left").join(
        groups.join(names, "label").select("node", "lowest"), "node", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("lowest", "rep").alias("component_id"))
    linked = rows.filter("usable").join(labelled, "key").select("vec_id", "n_links", "component_id")
    alone = rows.filter("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _join_cells(classes: DataFrame, least: float) -> DataFrame:
    """(node, links, peer) of distinct vectors of one length: how many rows each
    links with in a tile, and the lowest node that it reaches there."""
    reach = float(np.arccos(least)) + 1e-6
    chosen = classes.orderBy(F.xxhash64("v")).limit(PIVOTS).select("v").toPandas()
    pivots = _unit(chosen["v"])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                angles = _angles(_unit(batch["v"]), pivots)
                yield pd.DataFrame({"cell": angles.argmin(1), "angle": angles.min(1)})

    cells = classes.select("v").mapInPandas(nearest, "cell int, angle double").groupBy("cell").agg(
        F.max("angle").alias("radius"), F.count("*").alias("n")).toPandas()  # a row per pivot
    radius, blocks = np.full(len(pivots), -np.inf), np.zeros(len(pivots), np.int64)
    block_rows = max(TILE_ROWS // 8, BLOCK_BYTES // (8 * pivots.shape[1]))
    radius[cells["cell"]], blocks[cells["cell"]] = cells["radius"], -(-cells["n"] // block_rows)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = _unit(batch["v"])
                cell = _angles(unit, pivots).argmin(1)
                block = pd.util.hash_array(batch["node"].to_numpy(np.int64)) % blocks[cell].astype(np.uint64)
                yield pd.DataFrame({"cell": cell, "block": block.astype(np.int64), "node": batch["node"],
                                    "copies": batch["copies"], "v": [row.tobytes() for row in unit]})

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"cell": rows["cell"][:1], "block": rows["block"][:1],
                             "nodes": [rows["node"].to_numpy(np.int64).tobytes()],
                             "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
                             "vectors": [b"".join(rows["v"])]})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                yield from _join_blocks(pair, pivots, radius, reach, least)

    packed = cut_lineage(classes.select("node", "copies", "v").mapInPandas(
        place, "cell int, block int, node long, copies long, v binary").groupBy("cell", "block").applyInPandas(
        pack, "cell int, block int, nodes binary, copies binary, vectors binary"), "vector-blocks")
    x, y = (packed.select(*[F.col(c).alias(f"{side}_{c}") for c in packed.columns]) for side in "xy")
    # This join reads both sides where they are stored, and shuffles neither.
    pairs = x.join(y.hint("shuffle_replicate_nl"),
                   F.struct("x_cell", "x_block") <= F.struct("y_cell", "y_block"))
    return pairs.mapInPandas(join, "node long, links long, peer long")


def _join_blocks(pair, pivots: np.ndarray, radius: np.ndarray, reach: float,
                 least: float) -> Iterator[pd.DataFrame]:
    """Links between the vectors of a block and those of the same or a later one, in tiles."""
    width = pivots.shape[1]
    (left, left_nodes, left_copies), (right, right_nodes, right_copies) = (
        (np.frombuffer(vectors).reshape(-1, width), np.frombuffer(nodes, np.int64), np.frombuffer(copies, np.int64))
        for vectors, nodes, copies in ((pair.x_vectors, pair.x_nodes, pair.x_copies),
                                       (pair.y_vectors, pair.y_nodes, pair.y_copies)))
    same = (pair.x_cell, pair.x_block) == (pair.y_cell, pair.y_block)
    if pair.x_cell != pair.y_cell:
        angles = _angles(left, pivots)
        away = angles[:, pair.y_cell]
        may = (away <= radius[pair.y_cell] + reach) & (away <= angles.min(1) + 2 * reach)
        left, left_nodes, left_copies = left[may], left_nodes[may], left_copies[may]
    for at in range(0, len(left), TILE_ROWS):
        a = slice(at, at + TILE_ROWS)
        for other in range(at if same else 0, len(right), TILE_ROWS):
            b = slice(other, other + TILE_ROWS)
            i, j = tile_links(left[a], right[b], least)
            if same and at == other:
                i, j = i[i != j], j[i != j]
                nodes = left_nodes[a]
                links = np.bincount(i, weights=left_copies[a][j], minlength=len(nodes))
            else:
                nodes = np.r_[left_nodes[a], right_nodes[b]]
                links = np.r_[np.bincount(i, weights=right_copies[b][j], minlength=len(left_nodes[a])),
                              np.bincount(j, weights=left_copies[a][i], minlength=len(right_nodes[b]))]
                j = j + len(left_nodes[a])
            some = links > 0
            if some.any():
                yield pd.DataFrame({"node": nodes[some], "links": links[some].astype(np.int64),
                                    "peer": _lowest(i, j, nodes)[some]})
