"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the sf0.001, sf0.01, sf0.1 and odd data sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from shopfloor.sources import RAW_SCHEMAS, table_path


#: Python workers import the library from here, wherever the tests are started.
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test data sets")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="shopfloor-tests-")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("shopfloor-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table under ``base_dir``."""
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')"
        )
    return con
