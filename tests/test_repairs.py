"""Reruns and late rows of stored jobs, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from clientele.plans import ingest, models
from clientele.streaming import jobs

PLANS = [(0, "trial", None), (1, "basic monthly", None), (4, "churn", None)]


def _changes(spark, rows):
    return spark.createDataFrame(
        [(c, p, dt.date.fromisoformat(d), dt.datetime.fromisoformat(t)) for c, p, d, t in rows],
        "customer_id long, plan_id long, start_date date, loaded_at timestamp_ntz",
    )


def test_current_plans_take_rows_that_join_an_applied_month(spark, scratch):
    plans = spark.createDataFrame(PLANS, "plan_id long, plan_name string, price decimal(10,2)")
    first = [(1, 0, "2020-01-02", "2020-01-03"), (3, 1, "2020-01-05", "2020-01-20")]
    more = [(1, 1, "2020-01-09", "2020-01-10"), (2, 0, "2020-01-11", "2020-01-25")]
    landing, out, progress = (os.path.join(scratch, name) for name in ("landing", "plans", "progress"))
    for rows in (first, more):  # the second run starts where the first one ended
        _changes(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        got = jobs.stream_current_plans(spark, landing, plans, out, progress)
    assert {r["customer_id"]: r["plan_name"] for r in got.collect()} == {1: "basic monthly", 2: "trial", 3: "basic monthly"}


def test_forecast_is_for_the_month_after_the_ledger(spark):
    rows = [(c, dt.date(2020, m, 5), "deposit", 100) for c in (1, 2) for m in range(1, 7) if c == 1 or m < 3]
    ledger = spark.createDataFrame(rows, "customer_id long, txn_date date, txn_type string, txn_amount long")
    got = models.spend_forecast(ledger).collect()
    assert {(r["customer_id"], r["month"]) for r in got} == {(1, dt.date(2020, 7, 1)), (2, dt.date(2020, 7, 1))}


def test_types_are_trimmed_and_checked_in_order(spark):
    made_up = [("\xa0Deposit ", 5), ("\u200bdeposit", 5), (None, None), ("purchase", None), ("fee", 0), ("withdrawal", 0)]
    rows = spark.createDataFrame(made_up, "txn_type string, txn_amount long")
    valid, bad = ingest.check_transactions(rows)
    assert [tuple(r) for r in valid.collect()] == [("deposit", 5)]
    assert [r["reason"] for r in bad.collect()] == ["bad type", "bad type", "bad amount", "bad type", "bad amount"]
