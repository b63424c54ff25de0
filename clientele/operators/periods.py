"""Calendar periods: gap filling and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_STEP = {"month": "1 month", "year": "1 year", "day": "1 day"}


def fill_periods(
    df: DataFrame,
    key: str,
    period: str,
    values: Sequence[str],
    unit: str = "month",
    carried: Sequence[str] = (),
) -> DataFrame:
    """One row per ``key`` and every period from its first to its last, idle ones included.

    ``df`` holds at most one row per (key, period), period being the first day of a
    calendar ``unit``.  Each row is repeated up to the key's next one; in the periods added,
    the ``values`` are 0 and the ``carried`` columns, such as balances, keep what the row had.
    The output stays partitioned by ``key``, so a window on ``key`` needs no further shuffle.
    """
    step = F.expr(f"INTERVAL {_STEP[unit]}")
    following = F.lead(period).over(Window.partitionBy(key).orderBy(period))
    until = F.coalesce((following - step).cast("date"), F.col(period))
    each = df.select(key, F.col(period).alias("_own"), *values, *carried, until.alias("_until"))
    each = each.select("*", F.explode(F.sequence("_own", "_until", step)).alias(period))
    own = F.col(period) == F.col("_own")
    return each.select(key, period, *[F.coalesce(F.when(own, F.col(v)), F.lit(0)).alias(v) for v in values], *carried)


def running_total(df: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including this one."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def running_balance(
    df: DataFrame,
    key: str,
    at: str,
    amount,
    unit: str = "month",
    fill_gaps: bool = True,
    out: str = "closing_balance",
) -> DataFrame:
    """Net ``amount`` per key and calendar ``unit`` (first day as ``period``),
    accumulated into ``out``; with ``fill_gaps`` idle periods between a key's first
    and last carry the balance forward.

    The nets are a partial aggregate per (key, period), so a key with very many rows
    is one row per period before the per-key window.
    """
    amt = F.col(amount) if isinstance(amount, str) else amount
    nets = df.groupBy(key, F.trunc(F.col(at), unit).alias("period")).agg(F.sum(amt).cast("long").alias("net"))
    balances = running_total(nets, key, "period", "net", out)
    return fill_periods(balances, key, "period", ["net"], unit, carried=[out]) if fill_gaps else balances
