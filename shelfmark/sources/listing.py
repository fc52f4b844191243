"""The library listing: scanning a folder tree on executors, and
validating a listing before it is trusted."""

from __future__ import annotations

import os
import stat as statmod
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark import schemas
from shelfmark.functions import last_segment, parent_of
from shelfmark.sources.store import cut_lineage, union_steps

# Root folder of the music library in listings produced by the scanner.
DEFAULT_ROOT = "/mnt/library/music"
_FILE_ATTRIBUTE_HIDDEN = 0x2


def _row(path: str, parent: str, name: str, depth: int) -> dict | None:
    """Listing row of a file or folder; None when it vanished since its folder was listed.
    Any other error fails the task: a folder taken for a file would lose all below it."""
    try:
        st = os.lstat(path)
    except FileNotFoundError:
        return None
    is_dir = statmod.S_ISDIR(st.st_mode)
    attrs = getattr(st, "st_file_attributes", 0)
    hidden = name.startswith(".") or bool(attrs & _FILE_ATTRIBUTE_HIDDEN)
    modified = datetime.fromtimestamp(st.st_mtime, tz=timezone.utc).replace(tzinfo=None)
    return {"path": path, "parent": parent, "name": name, "depth": depth,
            "is_dir": is_dir, "size_bytes": None if is_dir else int(st.st_size),
            "modified": modified, "is_hidden": hidden}


def _list_children(batches):
    """mapInPandas body: list the direct children of each folder."""
    for pdf in batches:
        out = []
        for folder, depth in zip(pdf["path"], pdf["depth"]):
            # A folder that cannot be listed fails the task, which Spark retries:
            # leaving it out would lose everything below it.
            for name in sorted(os.listdir(folder)):
                out.append(_row(f"{folder}/{name}", folder, name, int(depth) + 1))
        yield pd.DataFrame([row for row in out if row], columns=[f.name for f in schemas.ENTRIES.fields])


def scan_library(spark: SparkSession, root: str, max_depth: int = 4,
                 partitions: int | None = None) -> DataFrame:
    """List every file and folder below ``root`` down to ``max_depth``.

    Each level is listed on executors: the folders of the previous level
    are spread over ``partitions`` tasks and listed in parallel, then
    written to the shared folder, so a lost executor costs one level's
    retry and no level is listed twice. Executors must see the same file
    system (a cluster mount). Unlike ``binaryFile``, zero-byte files, names
    starting with '.' or '_', and folders are all listed.
    """
    root = root.rstrip("/")
    partitions = partitions or spark.sparkContext.defaultParallelism
    frontier = spark.createDataFrame([(root, 0)], "path string, depth int")
    levels = []
    for _ in range(max_depth):
        level = cut_lineage(frontier.repartition(partitions).mapInPandas(
            _list_children, schemas.ENTRIES), "listed-level")
        levels.append(level)
        frontier = level.filter(F.col("is_dir")).select("path", "depth")
    return union_steps(levels)


def validate_listing(entries: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Mark each entry valid, or give the first rule it breaks: 'root',
    'parent', 'name', 'depth', 'size' or 'orphan'. Text compares byte for
    byte. Columns: the entry's columns plus valid and reason."""
    root = root.rstrip("/")
    prefix = root + "/"
    folders = entries.filter(F.col("is_dir")).select(
        F.col("path").alias("parent"), F.lit(True).alias("parent_listed")).distinct()
    e = entries.join(folders, "parent", "left")
    rel = F.expr(f"substr(path, {len(prefix) + 1})")
    n_segments = F.size(F.split(rel, "/"))
    reason = (
        F.when(~F.coalesce(F.col("path").startswith(prefix), F.lit(False)), "root")
        .when(~F.coalesce(F.col("parent") == parent_of(F.col("path")), F.lit(False)), "parent")
        .when(~F.coalesce(F.col("name") == last_segment(F.col("path")), F.lit(False)), "name")
        .when(~F.coalesce(F.col("depth") == n_segments, F.lit(False)), "depth")
        .when(F.col("is_dir") & F.col("size_bytes").isNotNull(), "size")
        .when(~F.col("is_dir") & (F.col("size_bytes") < 0), "size")
        .when(~((F.col("parent") == F.lit(root)) | F.col("parent_listed").isNotNull()), "orphan")
    )
    return e.withColumn("reason", reason).withColumn(
        "valid", F.col("reason").isNull()).drop("parent_listed")
