from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tables(spark):
    """Reads a table of the small test data by name."""
    return lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))
