"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clientele.sources.schemas import schema_of


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``root/name.parquet`` (a file or a folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema.

    The scan is lazy; column pruning and filter pushdown reach the Parquet reader
    through Catalyst, so analyses select only what they use.
    """
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, root).purchases``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def table_files(root: str, name: str) -> str:
    """A glob of the file(s) of table ``name`` under ``root``, usable as a stream source."""
    return os.path.join(root, f"{name}.parquet*")
