"""Empty inputs, no churn at all, same-day plan changes and dense ids."""

from __future__ import annotations

from clientele.operators.indexing import dense_index


def test_dense_index_is_dense_and_unique(spark):
    df = spark.createDataFrame([(f"k{i % 97}",) for i in range(500)] + [(None,)], "k string")
    ids = dense_index(df, "k", "i", buckets=8).collect()
    assert len(ids) == 97
    assert sorted(r["i"] for r in ids) == list(range(97))
