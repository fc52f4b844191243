"""Runnable jobs. Each takes ``(spark, tables_dir)``, where ``tables_dir``
holds the library's input tables as Parquet, and returns a DataFrame."""
