"""WARC archives of web pages, and the index of captures over them.

Records are gzip members in files that Spark's text writer puts on any file
system. Every archive is read back once and leaves a run of index entries, sorted
by URL key and time, in a written table. Ranges of keys then merge their share of
all runs with a loser tree, so that together they hold every URL's captures in
global order.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import shared_dir
from shelfmark.sources.store import cut_lineage, new_version_id

SMALLEST_SHARED = 100     # payloads below this many bytes are always stored
ARCHIVE_BYTES = 32 << 20  # a file ends with the record that reaches this size
RANGE_ENTRIES = 500_000   # index entries that one task merges, about
FIRST_DATE = "1970-01-01T00:00:00Z"
SLICE = 1 << 14
_END = b"\r\n"


def member(data: bytes) -> bytes:
    """``data`` as gzip members whose last byte is zero. That byte is the top of
    the last member's size, so the last member holds less than 16 MB."""
    parts, most = [], (1 << 24) - 1
    for at in range(0, len(data), most):
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        parts.append(packer.compress(data[at:at + most]) + packer.flush())
    return b"".join(parts)


def _record(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str,
            refers_to: int | None) -> bytes:
    """A response record with the payload, or a revisit that names its original."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + payload if refers_to is None else http
    head = [f"WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + 2 * _END + block + 2 * _END


def write_archives(pages: DataFrame, path: str, captured: Column | None = None) -> None:
    """Writes a record for every row of ``pages`` (page_id, url, html).

    ``captured`` is the time of a row's capture, a timestamp; rows without one
    are dated 1970.

    Of equal payloads of ``SMALLEST_SHARED`` bytes or more, the page with the
    smallest page_id is stored and the others are revisits. Rows that repeat
    that page are stored again. A NULL html is an empty payload.
    """
    date = F.date_format(F.lit(None).cast("timestamp") if captured is None else captured,
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"),
                         F.coalesce(date, F.lit(FIRST_DATE)).alias("date"),
                         F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    shared = pages.filter(F.octet_length("html") >= SMALLEST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first")
    linked = pages.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first")))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        written = 0
        for batch in batches:
            ids, refers = batch["page_id"].astype("Int64"), batch["refers_to"].astype("Int64")
            # The writer's line separator, a zero byte, ends each member.
            found = [member(_record(None if i is pd.NA else i, url, date, html.encode(), digest,
                                    None if r is pd.NA else r))[:-1]
                     for i, url, date, html, digest, r in zip(
                         ids, batch["url"], batch["date"], batch["html"], batch["digest"], refers)]
            before = written + np.cumsum([0, *map(len, found)])
            written = before[-1]
            yield pd.DataFrame({"record": found, "archive": before[:-1] // ARCHIVE_BYTES})

    linked.select("page_id", "url", "date", "html", "digest", "refers_to").mapInPandas(
        records, "record binary, archive long").select(
        F.col("record").cast("string"), "archive").write.partitionBy("archive").option("lineSep", "\0").text(path)


def url_key(url: str | None) -> str:
    """Sort key of a URL: the host's labels from the top level down, then the rest."""
    _, _, rest = (url or "").partition("://")
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def _unpack(content: memoryview, at: int) -> tuple[bytes, int]:
    """The gzip member at ``at``, and where the next one begins. What follows a
    member is copied by the unpacker, so it gets the archive in small slices."""
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        if at == len(content):
            raise ValueError("the archive ends within a record")
        piece = content[at:at + SLICE]
        parts.append(unpacker.decompress(piece))
        at += len(piece)
    return b"".join(parts), at - len(unpacker.unused_data)


def read_records(content: bytes) -> Iterator[tuple[int, int, dict[str, str], int, bytes]]:
    """Offset, length, WARC fields, payload size and payload of every record."""
    at, view = 0, memoryview(content)
    while at < len(view):
        start, data, wanted = at, bytearray(), None
        while wanted is None or len(data) < wanted:
            more, at = _unpack(view, at)
            data += more
            if wanted is None and (end := data.find(2 * _END)) >= 0:
                fields = _fields(data[:end])
                wanted = end + 4 + int(fields["Content-Length"]) + 4
        http, _, payload = bytes(data[end + 4:-4]).partition(2 * _END)
        yield start, at - start, fields, int(_fields(http)["Content-Length"]), payload


INDEX = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, file string, offset long, length long")
RUNS = INDEX + ", place long"   # an entry's place in its run
ORDER = ["url_key", "captured_at", "page_id", "offset"]


def _page(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """One sorted run of index entries for every archive file, as a written table."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = []
                for offset, length, fields, size, payload in read_records(content):
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append((
                        url_key(fields.get("WARC-Target-URI")), fields["WARC-Date"],
                        _page(fields["WARC-Record-ID"]), size if revisit else len(payload),
                        fields["WARC-Payload-Digest"].split(":")[1] if revisit
                        else hashlib.sha256(payload).hexdigest(),
                        fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), name, offset, length))
                run = pd.DataFrame(rows, columns=[f.split()[0] for f in INDEX.split(", ")])
                for column in ("page_id", "refers_to"):
                    run[column] = run[column].astype("Int64")
                yield run.sort_values(ORDER, na_position="first").assign(place=np.arange(len(run)))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return cut_lineage(files.select("path", "content").mapInPandas(entries, RUNS), "capture-runs")


def merge_runs(runs: list[Iterator[Any]]) -> Iterator[int]:
    """Merges sorted runs of keys with a loser tree: yields the run that each next
    key comes from. Only one key of every run is held.

    Inner nodes keep the loser of their match, so that replacing the winner
    replays one path from leaf to root.
    """
    k = len(runs)
    heads = [next(run, None) for run in runs]
    losers = [0] * k

    def before(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:     # a run that has ended always loses
            return heads[a] is not None
        return (heads[a], a) < (heads[b], b)

    def play(node: int) -> int:
        if node >= k:
            return node - k
        left, right = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (left, right) if before(left, right) else (right, left)
        return winner

    winner = play(1) if k else 0
    while k and heads[winner] is not None:
        yield winner
        heads[winner] = next(runs[winner], None)
        node = (winner + k) // 2
        while node:
            if before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _keys(entries: pa.Table) -> Iterator[tuple[str, str, int, int]]:
    """Sort keys of a run, decoded a few at a time; no page_id comes first."""
    for batch in entries.select(ORDER).to_batches(max_chunksize=256):
        url, time, page, offset = (c.to_pylist() for c in batch.columns)
        yield from zip(url, time, (-1 << 63 if p is None else p for p in page), offset)


def capture_histories(runs: DataFrame) -> DataFrame:
    """All captures in order of URL key and time, merged from sorted ``runs``.

    Each range of keys is merged by one task, and there are as many ranges as keep
    a task's share small; a URL with very many captures is split by time and page.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if len(b)]
        if not found:
            return
        entries = pa.Table.from_batches(found).combine_chunks()
        run = entries.column("file").combine_chunks().dictionary_encode().indices.to_numpy()
        # A shuffle delivers a run in pieces; their places join them up again.
        entries = entries.take(np.lexsort((entries.column("place").to_numpy(), run)))
        begins = np.r_[0, np.cumsum(np.bincount(run))]
        order = merge_runs([_keys(entries.slice(a, b - a)) for a, b in zip(begins[:-1], begins[1:])])
        entries, at = entries.drop_columns(["place"]), begins[:-1].tolist()
        while came := list(islice(order, 10_000)):
            rows = np.empty(len(came), np.int64)
            for i, r in enumerate(came):
                rows[i] = at[r]
                at[r] += 1
            yield from entries.take(rows).combine_chunks().to_batches()

    ranges = -(-runs.count() // RANGE_ENTRIES)
    usual = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(*[ranges] * (ranges > usual), *[F.col(c) for c in ORDER]).mapInArrow(merge, INDEX)


def archive_pages(pages: DataFrame, captured: Column | None = None) -> DataFrame:
    """Writes archives of ``pages`` under the shared folder, reads them back and
    returns their capture histories (see ``INDEX``), a row per page row."""
    spark = pages.sparkSession
    path = f"{shared_dir(spark)}/web-archives/{new_version_id()}"
    write_archives(pages, path, captured)
    return capture_histories(index_archives(spark, path))
