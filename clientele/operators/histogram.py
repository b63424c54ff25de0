"""Labelled bucket counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.numeric import int_div


def histogram(
    df: DataFrame,
    value: str,
    lo: int,
    hi: int,
    buckets: int,
    width: int,
    weight: str | None = None,
    label: str = "range",
    count: str = "count",
    unit: str = "",
) -> DataFrame:
    """Counts of whole-number ``value`` over ``buckets`` equal buckets of [lo, hi).

    Bucket b is 0 below ``lo``, ``buckets + 1`` from ``hi`` up, else
    ``floor((v - lo) * buckets / (hi - lo)) + 1`` (as ``width_bucket``), computed in
    whole numbers.  Labels read ``(b-1)*width+1 - b*width`` followed by ``unit``, so the
    under- and overflow buckets get the labels of their neighbours' positions.  Each
    row counts ``weight`` (default 1); rows with a NULL value form a label of their
    own with count 0.  Empty buckets are absent.
    """
    v = F.col(value)
    b = (
        F.when(v < lo, F.lit(0))
        .when(v >= hi, F.lit(buckets + 1))
        .otherwise(int_div((v - F.lit(lo)) * F.lit(buckets), F.lit(hi - lo)) + F.lit(1))
    )
    text = F.concat_ws(
        "",
        ((F.col("_b") - 1) * width + 1).cast("string"),
        F.lit("-"),
        (F.col("_b") * width).cast("string"),
        F.lit(unit),
    )
    w = F.col(weight) if weight else F.lit(1)
    return (
        df.withColumn("_b", b)
        .groupBy(text.alias(label))
        .agg(F.coalesce(F.sum(F.when(v.isNotNull(), w)), F.lit(0)).cast("long").alias(count))
    )
