"""Allow and block rules for URLs, kept in Bloom filter cascades.

Level 0 of a cascade encodes the listed keys. Over the complete set of keys
that the corpus can ask for, level 1 encodes the false positives of level 0,
level 2 the listed keys that level 1 lets pass, and so on until a level has no
false positives. A key is then looked up without a join, and the answer is
exact for every key of the corpus.

A rule is a host and a path prefix. It fits its host and all subdomains when
the URL's path starts with its own; the longest fitting rule decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.store import cut_lineage

KEYS_PER_CASCADE = 5_000_000  # bounds what is sent to each task to some 15 MB
DEFAULT_VERDICT = "allow"     # for URLs that no rule fits
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host_end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[host_end:]
    path_end = min((i for i in map(path.find, "?#") if i >= 0), default=len(path))
    return rest[:host_end].translate(_LOWER), path[:path_end]


def url_keys(host: str, path: str, lengths: list[int]) -> list[str]:
    """All rules that could fit, longest first: suffixes of the host at label
    bounds, each with the path prefixes of the ``lengths`` that rules have."""
    labels = host.split(".") if host else []
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    keys = [h + path[:n] for h in hosts for n in lengths if len(path) >= n]
    return sorted(keys, key=len, reverse=True)


def _bits(keys: list[str], level: int, size: int, n_hashes: int) -> np.ndarray:
    """Bit positions of every key at one level, a row for each."""
    h = np.array([xxhash.xxh64_intdigest(k, seed=level) for k in keys], np.uint64).reshape(-1, 1)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return ((h + step * np.arange(n_hashes, dtype=np.uint64)) % np.uint64(size)).astype(np.int64)


class Cascade:
    """Bloom filters of alternating levels; even levels hold listed keys."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, int, int]] = []

    def passing(self, keys: list[str], level: int) -> np.ndarray:
        words, size, n_hashes = self.levels[level]
        at = _bits(keys, level, size, n_hashes)
        return ((words[at >> 3] >> (at & 7)) & 1).all(axis=1)

    def listed(self, keys: list[str]) -> np.ndarray:
        """True for listed keys. The first level that stops a key decides."""
        answer = np.full(len(keys), len(self.levels) % 2 == 1)
        open_ = np.arange(len(keys))
        for level in range(len(self.levels)):
            if not len(open_):
                break
            passed = self.passing([keys[i] for i in open_], level)
            answer[open_[~passed]] = level % 2 == 1
            open_ = open_[passed]
        return answer

    def add_level(self, keys: DataFrame, n_keys: int, rate: float) -> None:
        """Encodes ``keys`` (a string column ``key``) at a false-positive rate.
        Tasks find the bits; equal bytes are merged before they reach the driver."""
        n_hashes = max(1, round(-np.log2(rate)))
        size, level = int(max(64, 1.5 * n_hashes * n_keys)), len(self.levels)

        def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                at = _bits(batch["key"].tolist(), level, size, n_hashes).ravel()
                yield pd.DataFrame({"at": at >> 3, "bits": 1 << (at & 7)})

        found = keys.mapInPandas(bits, "at long, bits long").groupBy("at").agg(
            F.bit_or("bits").alias("bits")).toArrow()
        words = np.zeros(size // 8 + 1, np.uint8)
        words[found.column("at").to_numpy()] = found.column("bits").to_numpy()
        self.levels.append((words, size, n_hashes))

    def of_passing(self, keys: DataFrame) -> DataFrame:
        """The keys that the last level lets pass."""
        def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[self.passing(batch["key"].tolist(), len(self.levels) - 1)]

        return keys.mapInPandas(keep, "key string")


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells ``listed`` from all other keys of ``universe``."""
    cascade, n_listed, n_all = Cascade(), listed.count(), universe.count()
    others, n_others = universe, n_all
    keys, n_keys = listed, n_listed
    rate = min(0.5, max(2.0 ** -20, n_listed / (n_all + 1)))  # as many false positives as keys
    while n_keys:
        cascade.add_level(keys, n_keys, rate)
        passed = cascade.of_passing(others)
        if len(cascade.levels) == 1:
            passed = passed.join(listed, "key", "left_anti")
        passed = cut_lineage(passed, "false-positives")
        others, keys, n_keys, rate = keys, passed, passed.count(), 0.5
    return cascade


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (allow or block). URLs that no rule
    fits get ``DEFAULT_VERDICT`` and a NULL rule; a NULL URL or one without
    ``://`` has an empty host and path. Repeated rows are judged alike, and an
    empty list of rules allows everything.
    """
    rules = cut_lineage(rules.select(
        F.concat(F.lower("host"), "path").alias("key"), F.length("path").alias("length"),
        "verdict").dropDuplicates(["key"]), "rules")
    lengths = [r["length"] for r in rules.select("length").distinct().collect()]

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = {k for url in batch["url"].tolist() for k in url_keys(*split_url(url), lengths)}
            yield pd.DataFrame({"key": sorted(keys)}, dtype=object)

    urls = pages.select("page_id", "url")
    universe = cut_lineage(urls.select("url").mapInPandas(ask, "key string").distinct(), "url-keys")

    def match(cascade: Cascade, verdict: str):
        """Puts in a rule where it is longer than the one found so far."""
        def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                parts = [split_url(url) for url in batch["url"].tolist()]
                keys = [url_keys(*p, lengths) for p in parts]
                asked = sorted({k for row in keys for k in row})
                hits = {k for k, yes in zip(asked, cascade.listed(asked)) if yes}
                rule, verdicts = batch["rule"].tolist(), batch["verdict"].tolist()
                for i, row in enumerate(keys):
                    best = next((k for k in row if k in hits), None)
                    if best is not None and len(best) > len(rule[i] or ""):
                        rule[i], verdicts[i] = best, verdict
                batch["host"], batch["path"] = [p[0] for p in parts], [p[1] for p in parts]
                batch["rule"], batch["verdict"] = rule, verdicts
                yield batch

        return fit

    none = F.lit(None).cast("string")
    judged = urls.withColumns({"host": none, "path": none, "rule": none, "verdict": F.lit(DEFAULT_VERDICT)})
    for verdict in ("block", "allow"):
        listed = rules.filter(F.col("verdict") == verdict).select("key")
        parts = max(1, -(-listed.count() // KEYS_PER_CASCADE))
        for part in range(parts):
            own = F.pmod(F.xxhash64("key"), F.lit(parts)) == part
            cascade = build_cascade(listed.filter(own), universe)
            judged = judged.mapInPandas(match(cascade, verdict), judged.schema)
    return judged.select("page_id", "host", "path", "rule", "verdict")
