"""Stored jobs, ingestion and approximate analyses over the regular and odd folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clientele.plans import billing, ingest, ledger
from clientele.sources.sinks import read_current, replace_table
from clientele.sources.tables import Tables


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_ingest_transactions_accounts_for_every_row(spark, root, scratch):
    clean = ingest.ingest_transactions(spark, root, scratch)
    bad = read_current(spark, os.path.join(scratch, "customer_transactions_quarantine"))
    total = Tables(spark, root).customer_transactions.count()
    assert clean.count() + bad.count() == total
    assert {r[0] for r in clean.select("txn_type").distinct().collect()} <= {"deposit", "purchase", "withdrawal"}
    assert {r[0] for r in bad.select("reason").distinct().collect()} <= {"bad type", "bad amount"}


def test_ingest_purchases_and_nodes(spark, root, scratch):
    t = Tables(spark, root)
    clean = ingest.ingest_purchases(spark, root, scratch)
    bad = read_current(spark, os.path.join(scratch, "purchases_quarantine"))
    assert clean.count() + bad.count() == t.purchases.count()
    nodes_clean = ingest.ingest_customer_nodes(spark, root, scratch)
    assert nodes_clean.count() == nodes_clean.distinct().count()
    assert nodes_clean.where(F.col("end_date") < F.col("start_date")).count() == 0


def test_ingest_subscriptions_keeps_each_change_once(spark, root, scratch):
    clean = ingest.ingest_subscriptions(spark, root, scratch)
    assert clean.count() == clean.select("customer_id", "plan_id", "start_date").distinct().count()
    assert clean.where(F.col("start_date").isNull()).count() == 0


def test_stored_jobs_rerun_without_doubling(spark, root, scratch):
    out = os.path.join(scratch, "statement")
    first = sorted(map(tuple, ledger.store_customer_statement(spark, root, out).collect()))
    ledger.store_customer_statement(spark, root, out)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == first  # as any reader sees it


def test_replacing_refuses_foreign_files(spark, scratch):
    spark.range(3).write.parquet(os.path.join(scratch, "other"))
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), os.path.join(scratch, "other"))


def test_payments_table_must_be_new(spark, root, scratch):
    out = os.path.join(scratch, "payments")
    stored = billing.store_payments(spark, root, out)
    assert stored.count() > 0
    with pytest.raises(Exception):
        billing.store_payments(spark, root, out)
