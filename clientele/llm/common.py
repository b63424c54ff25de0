"""Helpers that the corpus operators share."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clientele.session import checkpointed
from clientele.sources.tables import table_path

#: Words of a text: everything between ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str) -> str:
    """``text`` with A to Z in lower case and all other characters as they are."""
    return text.encode().lower().decode()


def read_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with the columns its files have."""
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored in the cluster's shared checkpoint folder.

    Later steps reread the stored rows, also after executors were lost.
    """
    return checkpointed(df)


def spread(df: DataFrame, column: Column | str = None) -> DataFrame:
    """``df`` dealt evenly over twice the session's cores at least, for steps heavy on CPU."""
    n = max(2 * df.sparkSession.sparkContext.defaultParallelism, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n) if column is None else df.repartition(n, F.col(column) if isinstance(column, str) else column)


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def widened(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` with the columns that ``more`` declares, as in SQL, after its own."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])
