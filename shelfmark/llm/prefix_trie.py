"""A trie of conversations: what their common beginnings are, and what sharing them saves.

Conversations are sorted by their turns and dealt into shards. A shard writes
its trie as balanced parentheses, a pair for each node, in depth-first order.
The excess of opened over closed ones is kept in blocks with their minima, so
the close of a node is found without walking its subtree; between the two lie
all of its descendants, and cumulative sums give their leaves and savings.
Only the paths to a shard's first and last conversation can go on in other
shards: these spines are merged, and everything else is complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.rolling import mixed
from shelfmark.sources.store import cut_lineage

TURNS_PER_SHARD = 500_000
IDS_PER_PIECE = 10_000    # conversation ids that one row of a shared node's members holds
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
# ``node`` is set for spine nodes, ``parent_node`` where the parent is one. Rows with
# ``ends`` hold ids of conversations that end at a spine node, and nothing else.
SHARD = f"{NODE}, node long, parent_node long, n_bytes long, ends string"


class ExcessBlocks:
    """Excess of opened over closed parentheses, in blocks under a tree of minima."""

    SIZE = 64

    def __init__(self, excess: np.ndarray):
        n = 1 << max(0, (-(-len(excess) // self.SIZE) - 1).bit_length())
        self.excess = np.full(n * self.SIZE, np.iinfo(np.int32).max, np.int32)
        self.excess[:len(excess)] = excess
        self.minima = [self.excess.reshape(n, self.SIZE).min(axis=1)]
        while len(self.minima[-1]) > 1:
            self.minima.append(self.minima[-1].reshape(-1, 2).min(axis=1))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where each parenthesis opened at ``opens`` is closed."""
        close, left = np.empty(len(opens), np.int64), np.arange(len(opens))
        for step in range(1, self.SIZE):  # inside its own block
            at = opens[left] + step
            inside = at % self.SIZE >= step
            hit = inside & (self.excess[at * inside] < self.excess[opens[left]])
            close[left[hit]] = at[hit]
            left = left[~hit]
            if not inside[~hit].any():
                break
        below = self.excess[opens[left]] - 1
        block, level = opens[left] // self.SIZE + 1, np.full(len(left), -1)
        for k, minima in enumerate(self.minima):  # up to the first stretch that falls low enough
            search = level < 0
            test = search & ((block % 2 == 1) | (len(minima) == 1))
            hit = test & (minima[np.where(test, block, 0)] <= below)
            level[hit] = k
            block = np.where(search & ~hit, (block + test) // 2, block)
        for k in range(len(self.minima) - 1, 0, -1):  # and down to its first block
            down = level >= k
            first = np.where(down, 2 * block, 0)
            block = np.where(down, first + (self.minima[k - 1][first] > below), block)
        rows = self.excess.reshape(-1, self.SIZE)
        for a in range(0, len(left), 100_000):
            part = slice(a, a + 100_000)
            close[left[part]] = block[part] * self.SIZE + (rows[block[part]] <= below[part, None]).argmax(axis=1)
        return close


def _spine_ids(keys: np.ndarray) -> np.ndarray:
    """A number for every beginning of one conversation; the empty one has 0."""
    ids = [np.zeros(1, np.uint64)]
    for key in keys.astype(np.int64).view(np.uint64):
        ids.append(mixed(ids[-1] * np.uint64(0x9E3779B97F4A7C15) + key + np.uint64(1)))
    return np.concatenate(ids).view(np.int64)


def shard_nodes(ids: np.ndarray, lengths: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> Iterator[pd.DataFrame]:
    """Nodes of the trie of one shard: ``ids`` and ``lengths`` of its conversations in
    order of their turns, and all turns' ``keys`` and ``sizes`` end to end."""
    n = len(ids)
    begins = np.r_[0, np.cumsum(lengths)]
    owner, depth = np.repeat(np.arange(n), lengths), np.arange(len(keys)) - np.repeat(begins[:-1], lengths)
    before = np.maximum(owner - 1, 0)
    same = (owner > 0) & (depth < lengths[before])
    same[same] = keys[same] == keys[(begins[before] + depth)[same]]
    # Turns that a conversation shares with the one before it: all up to the first other one.
    other = np.flatnonzero(~same)
    shared = np.minimum(np.r_[other, len(keys)][np.searchsorted(other, begins[:-1])], begins[1:]) - begins[:-1]

    closes, opens = np.r_[0, lengths[:-1] - shared[1:]], lengths - shared
    runs = np.r_[1, np.stack([closes, opens], 1).ravel(), lengths[-1] + 1]
    steps = np.repeat(np.r_[1, np.tile([-1, 1], n), -1].astype(np.int32), runs)
    at_conv = np.repeat(np.r_[0, np.repeat(np.arange(n), 2), n], runs)
    excess = np.cumsum(steps, dtype=np.int32)
    opened = np.flatnonzero(steps > 0)
    closed = ExcessBlocks(excess).find_close(opened)

    rank = np.cumsum(steps > 0)                    # opened parentheses up to each place
    first, last = np.arange(len(opened)), rank[closed]  # a node's subtree is first to last
    depth = excess[opened].astype(np.int64) - 1
    by_depth = np.argsort(depth, kind="stable")
    order = depth * len(opened) + first
    parent = by_depth[np.maximum(np.searchsorted(order[by_depth], order - len(opened)) - 1, 0)]
    from_conv, to_conv = at_conv[opened], at_conv[closed]
    n_convs = to_conv - from_conv
    smallest = np.minimum.reduceat(np.r_[ids, ids[-1]], np.stack([from_conv, to_conv], 1).ravel())[::2]
    new_turn = np.arange(len(keys)) >= np.repeat(begins[:-1] + shared, lengths)
    n_bytes = np.r_[0, sizes[new_turn]]

    spine = (from_conv == 0) | (to_conv == n)
    node = np.zeros(len(opened), np.int64)
    for conv, on_path in ((0, from_conv == 0), (n - 1, to_conv == n)):
        node[on_path] = _spine_ids(keys[begins[conv]:begins[conv + 1]])

    def below(values: np.ndarray) -> np.ndarray:
        """Sums over each subtree, spine nodes left out: they are not complete yet."""
        total = np.r_[0, np.cumsum(np.where(spine, 0, values))]
        return total[last] - total[first]

    ends_at = np.cumsum(opens)                     # node where each conversation ends
    end_begins = np.flatnonzero(np.r_[True, ends_at[1:] != ends_at[:-1]])
    digests = np.full(len(opened), NO_ENDS, object)
    shared_ends = []
    for k, a, b in zip(ends_at[end_begins].tolist(), end_begins.tolist(), np.r_[end_begins[1:], n].tolist()):
        if spine[k]:
            shared_ends += [(int(node[k]), int(ids[i]), ",".join(map(str, ids[i:min(b, i + IDS_PER_PIECE)].tolist())))
                            for i in range(a, b, IDS_PER_PIECE)]
        else:
            digests[k] = hashlib.sha256(",".join(map(str, ids[a:b].tolist())).encode()).hexdigest()
    leaf = steps[opened + 1] < 0
    children = np.bincount(parent[1:][~spine[1:]], minlength=len(opened))
    at_spine = spine[parent]
    yield pd.DataFrame({
        "conv_id": smallest, "depth": depth,
        "parent_conv_id": pd.array(np.where(at_spine, 0, smallest[parent]), "Int64"), "n_convs": n_convs,
        "n_children": children, "n_leaves": below(leaf), "saved_tokens": below((n_convs - 1) * n_bytes),
        "ends_sha256": digests, "node": pd.arrays.IntegerArray(node, ~spine),
        "parent_node": pd.arrays.IntegerArray(node[parent], ~at_spine | (depth == 0)), "n_bytes": n_bytes, "ends": None})
    if shared_ends:
        rows = pd.DataFrame(shared_ends, columns=["node", "conv_id", "ends"])
        yield rows.reindex(columns=[c.split()[0] for c in SHARD.split(", ")])


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    keys, sizes = (rows.column(c).combine_chunks() for c in ("keys", "sizes"))
    lengths = keys.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in SHARD.split(", ")])
    for frame in shard_nodes(rows.column("conv_id").to_numpy(), lengths, keys.flatten().to_numpy(),
                             sizes.flatten().to_numpy()):
        yield from pa.Table.from_pandas(frame, schema, preserve_index=False).to_batches(100_000)


def _end_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each spine node. Its pieces pass one by one, in order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, done = None, None, []
        for batch in batches:
            for key, ends in zip(batch.column("node").to_pylist(), batch.column("ends")):
                if key != node:
                    if sha:
                        done.append((node, sha.hexdigest()))
                    node, sha = key, hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(ends.as_py().encode())
        if sha:
            done.append((node, sha.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int64()),
                                          pa.array([d for _, d in done], pa.string())], ["node", "digest"])

    return pieces.select("node", "conv_id", "ends").repartition("node").sortWithinPartitions(
        "node", "conv_id").mapInArrow(digest, "node long, digest string")


def _merge_spines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds to every spine node what the spine nodes below it hold, deepest first."""
    rows = pd.concat(list(batches), ignore_index=True)
    if rows.empty:
        return
    place = pd.Series(rows.index, index=rows["node"])
    depth = rows["depth"].to_numpy()
    parent = place.reindex(rows["parent_node"]).to_numpy()
    children = rows["n_children"].to_numpy() + np.bincount(parent[depth > 0], minlength=len(rows))
    leaves = rows["n_leaves"].to_numpy(np.int64)
    saved = rows["saved_tokens"].to_numpy(np.int64)
    own = np.stack([children == 0, (rows["n_convs"] - 1) * rows["n_bytes"]], 1).astype(np.int64)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        if depth[level[0]]:
            np.add.at(own, parent[level], own[level])
    yield pd.DataFrame({
        "conv_id": rows["conv_id"], "depth": depth,
        "parent_conv_id": pd.arrays.IntegerArray(rows["conv_id"].to_numpy(np.int64)[parent], depth == 0),
        "n_convs": rows["n_convs"],
        "n_children": children, "n_leaves": leaves + own[:, 0], "saved_tokens": saved + own[:, 1],
        "ends_sha256": rows["digest"].fillna(NO_ENDS), "node": rows["node"]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``
    (conv_id, turn, role, text), the empty one included.

    Returns conv_id (the smallest that begins so), depth (turns), parent_conv_id (that of the
    beginning without the last turn; NULL for the empty one), n_convs, n_children, n_leaves,
    saved_tokens and ends_sha256. What a shared turn saves is counted in UTF-8 bytes of its text.
    ``conversations`` may list further conv_ids, which have no turns.

    Turns are ordered by ``turn``, NULL first, and ties by their content; NULL roles and texts
    count as empty. Repeated rows are turns of their own. Rows without conv_id belong to no
    conversation and are left out. No conversations give an empty table.
    """
    text = F.coalesce("text", F.lit(""))
    coded = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct(
        "turn", F.xxhash64(F.coalesce("role", F.lit("")), text).alias("key"),
        F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        coded = coded.unionByName(conversations.filter("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(coded.schema["t"].dataType).alias("t")))
    ordered = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.col("t.key").alias("keys"), F.col("t.size").alias("sizes"))
    ordered = cut_lineage(ordered, "conversations")
    n_turns = ordered.agg(F.sum(F.size("keys") + 1)).first()[0] or 0
    shards = ordered.repartitionByRange(n_turns // TURNS_PER_SHARD + 1, "keys", "conv_id").sortWithinPartitions(
        "keys", "conv_id")
    nodes = cut_lineage(shards.mapInArrow(_shard, SHARD), "shard-nodes")

    parts = nodes.filter("node is not null and ends is null").groupBy("node").agg(
        F.coalesce(F.max("parent_node"), F.lit(0)).alias("parent_node"), F.min("conv_id").alias("conv_id"),
        *[F.max(c).alias(c) for c in ("depth", "n_bytes")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    spines = parts.join(_end_digests(nodes.filter("ends is not null")), "node", "left")
    # A few paths for each shard: they fit one task.
    spines = cut_lineage(spines.coalesce(1).mapInPandas(_merge_spines, f"{NODE}, node long"), "spines")

    columns = [c.split()[0] for c in NODE.split(", ")]
    complete = nodes.filter("node is null")
    hung = complete.filter("parent_node is not null").drop("parent_conv_id").join(
        spines.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id")), "parent_node")
    return complete.filter("parent_node is null").select(columns).unionByName(hung.select(columns)).unionByName(
        spines.select(columns))
