"""Exactly-once sinks for micro-batch streams.

``BatchLog`` keeps what each micro-batch produced as one committed folder
per batch id. A batch replayed after a restart finds its folder already
committed and writes nothing, so together with the stream's checkpoint
no row is lost or written twice. Readers take, per key, the rows of the
latest batch that wrote that key: an upsert table without a table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.sources import store

BATCH = "batch_id"


class BatchLog:
    """A folder of per-batch outputs, ``<base>/<name>/version=<batch>``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, name: str,
              partition_by: list[str] | None = None) -> str:
        rows = df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        return store.write_version(rows, self.base, name, f"{int(batch_id):012d}",
                                   partition_by=partition_by)

    def committed_paths(self, name: str) -> list[str]:
        root = f"{self.base}/{name}"
        done = {}
        for d in store.list_dirs(self.spark, root):
            if not d.startswith("version="):
                continue
            if store.committed(self.spark, f"{root}/{d}"):
                done.setdefault(d.split(".attempt-")[0], f"{root}/{d}")
        return [done[k] for k in sorted(done)]

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Every committed batch's rows (with ``batch_id``)."""
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
        paths = self.committed_paths(name)
        if not paths:
            return self.spark.createDataFrame([], full)
        # The base path lets batches be partitioned; their version is not a column of the log.
        return self.spark.read.schema(full).option("basePath", f"{self.base}/{name}").parquet(
            *paths).select(*full.fieldNames())


def latest_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows written by the latest batch for each key (a group may hold
    several rows; all of that batch's rows for the key are kept)."""
    last = df.groupBy(*keys).agg(F.max(BATCH).alias("_last"))
    return df.join(last, keys).filter(F.col(BATCH) == F.col("_last")).drop("_last")


def run_available(stream: DataFrame, checkpoint: str, handler,
                  output_mode: str = "append") -> None:
    """Run a stream over everything available now, then stop.

    ``handler(df, batch_id)`` writes each micro-batch, normally through a
    ``BatchLog``; the checkpoint records which batches are done.
    """
    q = (stream.writeStream
         .outputMode(output_mode)
         .foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()

