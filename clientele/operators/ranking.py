"""Rows at a given rank within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_METHODS = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}


def nth_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1, method: str = "rank"
) -> DataFrame:
    """Rows of ``df`` whose ``method`` ('rank', 'dense_rank' or 'row_number') within
    ``keys`` by ``order`` equals ``n``.

    A filter on a rank lets Spark insert a per-group limit before the shuffle
    (``WindowGroupLimit``), so only candidate rows are exchanged.  Pass rows already
    aggregated to the grain being ranked: the window orders each group in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rk", _METHODS[method]().over(w)).where(F.col("_rk") == n).drop("_rk")
