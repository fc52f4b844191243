"""Versioned Parquet tables on a shared file system.

A table is a folder of versions. A version is written once, by one Spark
job, and counts only after Spark has written its ``_SUCCESS`` marker, so a
job stopped part way leaves nothing a reader would see. No version is ever
overwritten or deleted: a retry of an interrupted version writes a new
attempt folder next to the unfinished one.

Steps of a job are written under names of their own, and may be discarded
once later steps have been written.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Folders that cut_lineage made in this process, by the table that reads them.
_steps: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# The names under which bucketed stored them.
_names: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# The tables that union_steps joined, by their union.
_unions: WeakKeyDictionary[DataFrame, list[DataFrame]] = WeakKeyDictionary()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()
    )


def new_version_id() -> str:
    """A version name that sorts after every earlier one."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, base: str, name: str,
                  version: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``version`` of table ``base/name`` (Parquet).

    Idempotent per version: when that version is already committed the
    write is skipped, which is how a restarted job avoids writing rows twice.
    Returns the folder of the committed version.
    """
    def write(path: str) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    return write_once(df.sparkSession, base, name, version or new_version_id(), write)


def write_once(spark: SparkSession, base: str, name: str, version: str, write) -> str:
    """Run ``write(path)`` unless version ``version`` of ``base/name`` is
    already committed. An unfinished earlier attempt is left in place and
    a new attempt folder is used. Returns the committed folder."""
    target = f"{base.rstrip('/')}/{name}/version={version}"
    if committed(spark, target):
        return target
    for attempt in _attempts(spark, base, name, version):
        if committed(spark, attempt):
            return attempt
    if exists(spark, target):
        target = f"{target}.attempt-{uuid.uuid4().hex[:8]}"
    write(target)
    return target


def _attempts(spark: SparkSession, base: str, name: str, version: str) -> list[str]:
    root = f"{base.rstrip('/')}/{name}"
    prefix = f"version={version}.attempt-"
    return [f"{root}/{d}" for d in list_dirs(spark, root) if d.startswith(prefix)]


def latest_version(spark: SparkSession, base: str, name: str) -> str | None:
    """Folder of the newest committed version of ``base/name``, if any."""
    root = f"{base.rstrip('/')}/{name}"
    done = [d for d in list_dirs(spark, root)
            if d.startswith("version=") and committed(spark, f"{root}/{d}")]
    if not done:
        return None
    return f"{root}/{max(done, key=lambda d: d.split('.attempt-')[0])}"


def read_latest(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame | None:
    path = latest_version(spark, base, name)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short id that changes whenever one of the input files changes
    (names, sizes and modification times, listed recursively). Jobs use
    it as the version of what they write, so a rerun on the same inputs
    finds its earlier output instead of writing it again."""
    import hashlib

    h = hashlib.sha1()
    for path in sorted(paths):
        fs, jpath = _fs(spark, path)
        if not fs.exists(jpath):
            h.update(f"{path}|missing".encode())
            continue
        it = fs.listFiles(jpath, True)
        items = []
        while it.hasNext():
            st = it.next()
            items.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for item in sorted(items):
            h.update(item.encode())
    return h.hexdigest()[:16]


def job_output_dir(spark: SparkSession, job: str) -> str:
    """Where a job writes its tables: a folder per job under the shared
    checkpoint folder."""
    from shelfmark.session import shared_dir

    return f"{shared_dir(spark)}/shelfmark-output/{job}"


def cut_lineage(df: DataFrame, label: str = "stage", compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps read the written files instead of recomputing the plan, and
    a lost executor costs a re-read rather than a rebuild. Unlike
    ``Dataset.checkpoint``, the plan runs only once. ``compression`` is the
    Parquet codec; by default the session's.
    """
    from shelfmark.session import shared_dir

    spark = df.sparkSession
    path = f"{shared_dir(spark)}/shelfmark-stages/{label}-{new_version_id()}"
    df.write.mode("errorifexists").parquet(path, compression=compression)
    table = spark.read.schema(df.schema).parquet(path)
    _steps[table] = path
    return table


def bucketed(parts: list[DataFrame], key: str, label: str = "stage") -> DataFrame:
    """Like ``cut_lineage``, but with the rows of all ``parts`` dealt into buckets
    by ``key``: joins and groupings on it read them where they are, without a
    shuffle. A part that already lies so is written as it lies."""
    from shelfmark.session import shared_dir

    spark = parts[0].sparkSession
    step = f"{label}-{new_version_id()}"
    path, name = f"{shared_dir(spark)}/shelfmark-stages/{step}", step.replace("-", "_")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = reduce(DataFrame.unionByName, [part.repartition(n, key) for part in parts])
    dealt.write.format("parquet").bucketBy(n, key).option("path", path).option(
        "compression", "zstd").saveAsTable(name)
    table = spark.table(name)
    _steps[table] = path
    _names[table] = name
    return table


def union_steps(tables: list[DataFrame]) -> DataFrame:
    """The rows of all ``tables``. To discard it is to discard all of them."""
    table = reduce(DataFrame.unionByName, tables)
    _unions[table] = tables
    return table


def discard(*tables: DataFrame) -> None:
    """Delete what ``cut_lineage`` or ``bucketed`` wrote for ``tables``, once nothing reads it
    any more. Other tables have no folder on record and stay as they are."""
    for table in tables:
        discard(*_unions.pop(table, []))
        path = _steps.pop(table, None)
        name = _names.pop(table, None)
        if name is not None:
            table.sparkSession.sql(f"DROP TABLE {name}")
        if path is not None:
            fs, jpath = _fs(table.sparkSession, path)
            fs.delete(jpath, True)
