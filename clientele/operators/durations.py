"""Lengths of finished intervals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An interval whose end is this date is still open.
OPEN_END = _dt.date(9999, 12, 31)


def closed_durations(
    df: DataFrame,
    start: str = "start_date",
    end: str = "end_date",
    open_end=OPEN_END,
    out: str = "duration",
) -> DataFrame:
    """Rows of ``df`` whose interval is finished, with ``out`` = end - start in days.

    An interval is finished when its end is non-null and differs from ``open_end``.
    Negative lengths (a reversed interval) are kept as they are.  The filter is on
    plain columns, so it reaches the Parquet scan.
    """
    if not isinstance(open_end, _dt.date):
        open_end = _dt.date.fromisoformat(str(open_end))
    return df.where(F.col(end).isNotNull() & (F.col(end) != F.lit(open_end))).withColumn(
        out, F.datediff(F.col(end), F.col(start))
    )
