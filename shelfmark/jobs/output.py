"""Where jobs keep what they write: a folder per job under the shared folder,
each table as one version named after a fingerprint of the job's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources import store
from shelfmark.sources.tables import table_path

ALL_INPUTS = ("entries", "raw_tags", "exceptions", "decisions", "responses",
              "release_pages", "cover_images")


def input_version(spark: SparkSession, tables_dir: str, inputs: tuple[str, ...] = ALL_INPUTS) -> str:
    return store.input_fingerprint(spark, [table_path(tables_dir, n) for n in inputs])


def save(df: DataFrame, tables_dir: str, job: str, name: str,
         inputs: tuple[str, ...] = ALL_INPUTS) -> DataFrame:
    """Write ``df`` once for the present inputs and return it as written."""
    spark = df.sparkSession
    path = store.write_version(df, store.job_output_dir(spark, job), name,
                               input_version(spark, tables_dir, inputs))
    return spark.read.schema(df.schema).parquet(path)
