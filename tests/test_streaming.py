"""Incremental jobs: several micro-batches, a restart after a stop, and a replayed batch
give the same result as the batch analysis over all rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clientele.plans import ledger
from clientele.streaming import jobs
from tests.fixtures import d, frame, ledger_tables, subscription_tables, ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))


def land(df, folder, parts):
    """Write ``df`` as ``parts`` files in load order, one arrival batch each."""
    ordered = df.orderBy("loaded_at").collect()
    size = -(-len(ordered) // parts)
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"batch={i:03d}"))


def test_closing_balance_stream_with_late_rows(spark, scratch):
    _, _, tx = ledger_tables(spark)
    # A late deposit for January, loaded after April's rows.
    late = frame(spark, "customer_transactions", [(1, d("2020-01-30"), "deposit", 7, ts("2020-05-01T00:00:00"))])
    tx = tx.unionByName(late)
    src = os.path.join(scratch, "landing")
    land(tx, src, 4)
    got = jobs.stream_closing_balance(spark, src, os.path.join(scratch, "t"), os.path.join(scratch, "c"), max_files_per_trigger=1)
    want = ledger.monthly_nets(tx)
    from pyspark.sql.window import Window

    w = Window.partitionBy("customer_id").orderBy("month")
    want = want.withColumn("closing_balance", F.sum("net").over(w))
    assert rows(got) == rows(want.select("customer_id", "month", "net", "closing_balance"))


def test_monthly_active_stream_drops_rows_after_the_allowance(spark, scratch):
    rows_in = [
        (1, "2020-01-02", "deposit", 5, "2020-01-02T00:00:00"),
        (1, "2020-01-03", "deposit", 5, "2020-01-03T00:00:00"),
        (1, "2020-01-04", "purchase", 5, "2020-02-15T23:59:59"),
        (2, "2020-01-02", "deposit", 5, "2020-01-02T00:00:00"),
        (2, "2020-01-03", "deposit", 5, "2020-01-03T00:00:00"),
        # Loaded at 00:00 on 16 February: too late for January.
        (2, "2020-01-04", "withdrawal", 5, "2020-02-16T00:00:00"),
        (3, "2020-02-02", "deposit", 5, "2020-02-02T00:00:00"),
        (3, "2020-02-03", "deposit", 5, "2020-02-03T00:00:00"),
        (3, "2020-02-04", "withdrawal", 5, "2020-04-01T00:00:00"),
    ]
    tx = frame(spark, "customer_transactions", [(c, d(a), t, v, ts(l)) for c, a, t, v, l in rows_in])
    src = os.path.join(scratch, "landing")
    land(tx, src, 3)
    got = jobs.stream_monthly_active(spark, src, os.path.join(scratch, "t"), os.path.join(scratch, "c"), max_files_per_trigger=1)
    assert rows(got) == [(d("2020-01-01"), 1)]


def test_churn_events_revised_by_late_rows(spark, scratch):
    s, p = subscription_tables(spark, {
        1: [(0, "2020-01-01"), (4, "2020-02-01")],
        2: [(0, "2020-01-01"), (2, "2020-01-08"), (4, "2020-03-01"), (4, "2020-03-01")],
    })
    late = frame(spark, "subscriptions", [(1, 1, d("2020-01-08"), ts("2021-06-01T00:00:00"))])
    src = os.path.join(scratch, "landing")
    land(s.unionByName(late), src, 3)
    got = jobs.stream_churn_events(spark, src, p, os.path.join(scratch, "t"), os.path.join(scratch, "c"), max_files_per_trigger=1)
    assert rows(got) == [(1, d("2020-02-01"), 1), (2, d("2020-03-01"), 2)]


def test_current_plans_do_not_depend_on_batches(spark, scratch):
    s, p = subscription_tables(spark, {
        1: [(0, "2020-01-01"), (1, "2020-01-08")],
        2: [(0, "2020-01-01"), (7, "2020-05-01"), (2, None)],
    })
    # An older row loaded late must not replace the stored later one.
    late = frame(spark, "subscriptions", [(1, 0, d("2019-12-01"), ts("2021-01-01T00:00:00"))])
    src = os.path.join(scratch, "landing")
    land(s.unionByName(late), src, 3)
    want = [(1, 1, "basic monthly", d("2020-01-08")), (2, 0, "trial", d("2020-01-01"))]
    for files in (1, None):
        out, ckpt = os.path.join(scratch, f"t{files}"), os.path.join(scratch, f"c{files}")
        assert rows(jobs.stream_current_plans(spark, src, p, out, ckpt, files)) == want
    # Running again with nothing new changes nothing.
    assert rows(jobs.stream_current_plans(spark, src, p, out, ckpt)) == want


def test_monthly_active_stream_holds_open_months_back(spark, scratch):
    """The late row of April is dropped but tells that January and February are over."""
    rows_in = [(c, f"2020-{m:02d}-{day:02d}", t, 5, f"2020-{m:02d}-{day:02d}T09:00:00") for c in (1, 2) for m in (1, 2, 4) for day, t in ((1, "deposit"), (2, "deposit"), (3, "purchase"))]
    tx = frame(spark, "customer_transactions", [(c, d(a), t, v, ts(l)) for c, a, t, v, l in [*rows_in, (1, "2020-01-09", "deposit", 5, "2020-04-04T00:00:00")]])
    src = os.path.join(scratch, "landing")
    land(tx, src, 2)
    got = jobs.stream_monthly_active(spark, src, os.path.join(scratch, "t"), os.path.join(scratch, "c"), flush=False, max_files_per_trigger=1)
    assert rows(got) == [(d("2020-01-01"), 2), (d("2020-02-01"), 2)]


def test_nothing_arrived_gives_an_empty_result(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    assert jobs.stream_closing_balance(spark, src, os.path.join(scratch, "t"), os.path.join(scratch, "c")).count() == 0
