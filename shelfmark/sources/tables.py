"""Reading the raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; nothing is inferred."""
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))
