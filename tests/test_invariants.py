"""Invariants that tie analyses together, on the regular and odd folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clientele.functions.ledger import signed_amount
from clientele.plans import billing, ledger
from clientele.sources.tables import Tables


@pytest.fixture(params=["sf0.01", "odd"])
def t(request, spark, data_root):
    return Tables(spark, os.path.join(data_root, request.param))


def test_last_month_end_balance_is_the_signed_total(t):
    tx = t.customer_transactions
    last = ledger.closing_balance_calendar(tx).groupBy("customer_id").agg(F.max_by("closing_balance", "month").alias("b"))
    total = tx.groupBy("customer_id").agg(F.sum(signed_amount()).alias("s"))
    assert last.join(total, "customer_id", "full_outer").where(~F.col("b").eqNullSafe(F.col("s"))).count() == 0


def test_statement_balances_match_calendar_balances(t):
    tx = t.customer_transactions
    st = ledger.customer_statement(tx).select("customer_id", "month", "closing_balance")
    cal = ledger.closing_balance_calendar(tx)
    assert st.exceptAll(cal).count() == 0 and cal.exceptAll(st).count() == 0


def test_payments_until_churn_are_a_subset(t):
    full = billing.payments(t.subscriptions, t.plans).select("customer_id", "plan_id", "start_date")
    stopped = billing.payments(t.subscriptions, t.plans, stop_at_churn=True).select("customer_id", "plan_id", "start_date")
    assert stopped.exceptAll(full).count() == 0
