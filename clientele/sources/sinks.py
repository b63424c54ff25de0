"""Writing results as plain Parquet tables that any reader can open.

* :func:`replace_table` -- a table that a rerun replaces.  New rows are written beside the
  old ones, whose files then move to the folder ``_earlier``, which Parquet readers skip.
  Nothing is removed: earlier rows stay there until their owner clears them.
* :func:`write_new_table` -- a table that must not exist yet.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_EARLIER = "_earlier"


def replace_table(df: DataFrame, path: str) -> None:
    """Make ``df`` the rows of the table at ``path``.

    Fails, before writing, if the folder holds files that this function did not put there.
    A run that stops while writing leaves the earlier rows in place.
    """
    spark = df.sparkSession
    to = spark._jvm.org.apache.hadoop.fs.Path
    fs = to(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def seen(folder: str) -> list[str]:
        names = [s.getPath().getName() for s in fs.listStatus(to(folder))] if fs.exists(to(folder)) else []
        return [n for n in names if not n.startswith(("_", "."))]

    earlier, run = os.path.join(path, _EARLIER), uuid.uuid4().hex[:12]
    if seen(path) and not fs.exists(to(earlier)):
        raise FileExistsError(f"{path} holds other files")
    written = os.path.join(path, f"_new-{run}")
    df.write.mode("errorifexists").parquet(written)
    fs.mkdirs(to(os.path.join(earlier, run)))
    for source, target in ((path, os.path.join(earlier, run)), (written, path)):
        for name in seen(source):
            if not fs.rename(to(os.path.join(source, name)), to(os.path.join(target, name))):
                raise OSError(f"could not move {name} from {source}")


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The table at ``path``, as any Parquet reader sees it."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def write_new_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as Parquet; raise if a table already exists there."""
    df.write.mode("errorifexists").parquet(path)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table written by :func:`write_new_table`."""
    return read_current(spark, path, schema)
