"""Distributed tag extraction around a caller-supplied reader.

A reader is a function ``reader(path) -> dict`` returning ``tags`` (name to
list of values), ``frames`` (raw keys), ``pictures`` (list of dicts with
key, mime, data) and ``duration_s``. Any exception it raises becomes a row
with ``error`` set, so one bad file never fails the job.
"""

from __future__ import annotations

import base64
import importlib.util
import os
import zlib
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark import schemas
from shelfmark.operators.catalog import classify_entries

Reader = Callable[[str], dict]

PICTURE_BYTES = 32 << 20  # a worker hands its rows over once their pictures hold this much


def stat_only_reader(path: str) -> dict:
    """Reads no tags; fails unless the file exists. The fallback when no
    tag library is installed."""
    os.stat(path)
    raise RuntimeError("no tag reader installed")


MP4_IMAGE_TYPES = {13: "image/jpeg", 14: "image/png"}


def embedded_pictures(key: str, value) -> list[dict]:
    """Pictures under one raw key: ID3 frames (APIC), MP4 covers (covr) or Vorbis picture blocks."""
    if key.startswith("APIC"):
        return [{"key": key, "mime": value.mime, "data": bytes(value.data)}]
    if key == "covr":
        return [{"key": key, "mime": MP4_IMAGE_TYPES.get(getattr(cover, "imageformat", None)), "data": bytes(cover)}
                for cover in value]
    if key.upper() == "METADATA_BLOCK_PICTURE":
        return [{"key": key, **_picture_block(base64.b64decode(block))} for block in value]
    return []


def _picture_block(block: bytes) -> dict:
    """A picture block: its type, then media type, description and data, each after its length
    (32-bit, big-endian), with four numbers about the image before the data."""
    def part(at: int) -> tuple[bytes, int]:
        size = int.from_bytes(block[at:at + 4], "big")
        return block[at + 4:at + 4 + size], at + 4 + size

    mime, at = part(4)
    _, at = part(at)
    return {"mime": mime.decode("ascii"), "data": part(at + 16)[0]}


def mutagen_reader(path: str) -> dict:
    """Read tags with mutagen when it is installed."""
    import mutagen  # optional dependency

    audio = mutagen.File(path, easy=False)
    if audio is None:
        raise ValueError("unrecognised audio format")
    frames = [str(k) for k in (audio.tags.keys() if audio.tags else [])]
    easy = mutagen.File(path, easy=True)
    tags = {}
    if easy is not None and easy.tags:
        tags = {str(k): [str(v) for v in vs] for k, vs in easy.tags.items()}
    pictures = [picture for key in frames for picture in embedded_pictures(key, audio.tags[key])]
    length = getattr(getattr(audio, "info", None), "length", None)
    return {"tags": tags, "frames": frames, "pictures": pictures,
            "duration_s": int(length) if length is not None else None}


def default_reader() -> Reader:
    """mutagen when installed, else the stat-only fallback."""
    if importlib.util.find_spec("mutagen") is not None:
        return mutagen_reader
    return stat_only_reader


def _read_batches(reader: Reader):
    columns = [f.name for f in schemas.RAW_TAGS.fields]

    def run(batches):
        for pdf in batches:
            rows, held = [], 0
            for path in pdf["path"]:
                now = datetime.now(timezone.utc).replace(tzinfo=None)
                # Milliseconds in the high bits, a hash of the path below:
                # unique per file and read time, and it fits a signed long.
                read_id = (int(now.timestamp() * 1000) << 20) | (
                    zlib.crc32(path.encode()) & 0xFFFFF)
                row = {"path": path, "read_id": read_id, "read_at": now, "tags": None,
                       "frames": None, "pictures": None, "duration_s": None, "error": None}
                try:
                    got = reader(path)
                    row.update(tags=got.get("tags") or {}, frames=got.get("frames") or [],
                               pictures=got.get("pictures") or [],
                               duration_s=got.get("duration_s"))
                except Exception as exc:  # a failed read is data, not a job failure
                    row["error"] = f"{type(exc).__name__}: {exc}"
                rows.append(row)
                held += sum(len(p["data"] or b"") for p in row["pictures"] or [])
                if held >= PICTURE_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)
    return run


def extract_tags(entries: DataFrame, reader: Reader | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Read the tags of every audio file of the listing on executors.

    Files are spread by a hash of their path over ``partitions`` tasks, so
    a huge artist or album folder is read by many tasks. Each reads its files
    in the order of their paths, as similar rows in a row are stored smaller.
    Output has the tag-read log's schema, one row per file.
    """
    reader = reader or default_reader()
    spark = entries.sparkSession
    partitions = partitions or spark.sparkContext.defaultParallelism
    audio = classify_entries(entries).filter(F.col("kind") == "audio").select("path")
    return audio.repartition(partitions, "path").sortWithinPartitions("path").mapInPandas(
        _read_batches(reader), schemas.RAW_TAGS)
