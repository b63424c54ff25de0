"""Shared fixtures: a local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from clientele.sources.schemas import SCHEMAS
from clientele.sources.tables import table_path


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("clientele-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    """A fresh folder for the outputs of one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_for(root: str):
    """A DuckDB connection with each input table under ``root`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con
