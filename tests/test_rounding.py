"""Exact half-away-from-zero rounding of shares and means."""

from __future__ import annotations

from pyspark.sql import functions as F

from clientele.functions.numeric import exact_mean, exact_pct


def test_exact_percentages(spark):
    df = spark.createDataFrame(
        [(23, 80), (1, 16), (-1, 16), (2, 3), (0, 5), (5, 0), (None, 4)], "n long, d long"
    )
    got = [r[0] for r in df.select(exact_pct(F.col("n"), F.col("d"))).collect()]
    # 23/80 is 28.75 exactly and must not come out as 28.7 from a binary double.
    assert got == [28.8, 6.3, -6.3, 66.7, 0.0, None, None]


def test_whole_percentage_and_means(spark):
    df = spark.createDataFrame([(1, 9, 41, 4), (1, 2, -41, 4)], "n long, d long, s long, c long")
    got = df.select(exact_pct(F.col("n"), F.col("d"), scale=0), exact_mean(F.col("s"), F.col("c"))).collect()
    assert [tuple(r) for r in got] == [(11.0, 10.3), (50.0, -10.3)]
