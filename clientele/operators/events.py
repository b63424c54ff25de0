"""Ordered event histories per entity.

Event tables such as plan changes have no key: the same event may be stored several
times.  Ordering an entity's raw rows in one window would put every copy of a heavily
repeated event into one task, so these operators first collapse exact copies into one
row with a multiplicity, then order the (much smaller) distinct events.  The
multiplicity keeps results exact: a run of ``n`` copies contributes ``n - 1`` steps
from the event to itself, and only its last copy is followed by the next distinct event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def collapse_copies(df: DataFrame, cols: Sequence[str], out: str = "copies") -> DataFrame:
    """One row per distinct combination of ``cols`` with ``out`` = how many rows had it."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))


def next_in_order(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    cols: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Attach, for each row, the given columns of the following row of the same ``key``.

    ``order`` must make the order total (distinct events), so the result is
    deterministic.  The last row of an entity gets NULLs.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.select("*", *[F.lead(c).over(w).alias(prefix + c) for c in cols])


def state_changes(
    df: DataFrame,
    key: str,
    at: str,
    state: Column,
    out: str = "delta",
) -> DataFrame:
    """Changes of a 0/1 ``state`` per entity, as +1/-1 deltas dated when they happen.

    ``df`` holds one row per (key, at) with the entity's state from that date on.  The
    running sum of the deltas up to a date is the entity's state on that date, so
    summing deltas per period and accumulating them counts entities in the state at
    each period end without materialising a row per entity and period.
    """
    w = Window.partitionBy(key).orderBy(F.col(at))
    s = state.cast("int")
    return (
        df.select(key, at, s.alias("_s"))
        .withColumn(out, F.col("_s") - F.coalesce(F.lag("_s").over(w), F.lit(0)))
        .where(F.col(out) != 0)
        .select(key, at, out)
    )
