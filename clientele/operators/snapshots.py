"""Each entity's state on a date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def state_as_of(events: DataFrame, key: str, at: str, as_of) -> DataFrame:
    """The rows of each ``key`` dated on its latest ``at`` on or before ``as_of``.

    All rows of that date are kept (same-day changes and copies).  The date filter is
    on the plain column, so it reaches the scan; pass events collapsed to distinct
    rows (with a multiplicity) when they may be heavily repeated.
    """
    if not isinstance(as_of, _dt.date):
        as_of = _dt.date.fromisoformat(str(as_of))
    dated = events.where(F.col(at) <= F.lit(as_of))
    latest = F.max(at).over(Window.partitionBy(key))
    return dated.withColumn("_latest", latest).where(F.col(at) == F.col("_latest")).drop("_latest")
