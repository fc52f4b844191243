"""The prefix trie against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from shelfmark.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _nodes(rows, more=()):
    turns = {c: [] for c in more}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members: dict[tuple, list[int]] = {}
    for c, ts in convs.items():
        for d in range(len(ts) + 1):
            members.setdefault(tuple(ts[:d]), []).append(c)
    out = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(map(str, sorted(c for c in own if len(convs[c]) == len(path))))
        out.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own),
                    sum(1 for p in below if len(p) == len(path) + 1), sum(1 for p in below if p not in inner),
                    sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("turns_per_shard", [6, 10 ** 6])
def test_all_beginnings_and_what_they_save(spark, monkeypatch, turns_per_shard):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", turns_per_shard)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 3)
    rng = random.Random(2)
    # Invented chat turns: many conversations begin alike, and one is repeated by a third of them.
    rows = [(c, t, "user", text, "clash") for c in range(60)
            for t, text in enumerate(["hi", "é"] if c % 3 == 0 else rng.choices(["hi", "é", "no", ""], k=rng.randint(1, 6)))]
    rows += [(70, None, None, None, None), (70, 2, "user", "last", "x"), (70, 2, "user", "last", "x"),
             (None, 1, "user", "of no conversation", "x"), (71, 0, "user", "long " * 50_000, "x")]
    rows += [(72, t, "user", f"turn {t}", "x") for t in range(150)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    more = spark.createDataFrame([(80,), (81,), (1,), (None,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns, more).collect()), key=str) == _nodes(rows, (80, 81))
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns).collect()), key=str) == _nodes(rows)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_closing_parentheses_are_found_near_and_far():
    rng = random.Random(1)
    steps, depth = [1], 1
    while depth:
        steps.append(1 if rng.random() < (0.6 if len(steps) < 5000 else 0.4) else -1)
        depth += steps[-1]
    stack, wanted = [], {}
    for i, s in enumerate(steps):
        if s > 0:
            stack.append(i)
        else:
            wanted[stack.pop()] = i
    opens = np.flatnonzero(np.array(steps) > 0)
    found = prefix_trie.ExcessBlocks(np.cumsum(steps)).find_close(opens)
    assert dict(zip(opens.tolist(), found.tolist())) == wanted
