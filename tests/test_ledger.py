"""Allocation and ledger analyses on small hand-made tables with worked-out results."""

from __future__ import annotations

import pytest

from clientele.functions.dates import month_name_lower
from clientele.plans import ledger
from tests.fixtures import d, ledger_tables


@pytest.fixture(scope="module")
def t(spark):
    return ledger_tables(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def pad(m):
    return m.ljust(9)


def test_txn_summary_and_deposits(t):
    _, _, tx = t
    assert rows(ledger.txn_summary(tx)) == [("deposit", 5, 400), ("purchase", 4, 65), ("withdrawal", 2, 80)]
    assert rows(ledger.avg_deposits(tx)) == [("deposit", 2.5, 200.0)]


def test_monthly_active(t):
    _, _, tx = t
    assert rows(ledger.monthly_active(tx)) == [(pad("january"), 2)]
    assert rows(ledger.monthly_active_calendar(tx)) == [(d("2020-01-01"), 1)]


def test_closing_balance_by_month_name(t):
    _, _, tx = t
    assert rows(ledger.closing_balance(tx)) == [
        (1, pad("april"), 40), (1, pad("february"), 20), (1, pad("january"), 140),
        (2, pad("january"), 140), (3, pad("march"), -25),
    ]


def test_closing_balance_calendar_fills_idle_months(t):
    _, _, tx = t
    got = rows(ledger.closing_balance_calendar(tx))
    assert len(got) == 18
    assert [b for c, _, b in got if c == 1] == [120, 100, 100, 140]
    assert [b for c, _, b in got if c == 2] == [200] * 12 + [140]
    # The last month's balance is the signed sum of all of the customer's rows.
    assert [b for c, _, b in got if c == 3] == [-25]


def test_growth_share_and_negative_balances(t):
    _, _, tx = t
    assert rows(ledger.balance_growth_share(tx)) == [(1, 3, 33.3)]
    assert rows(ledger.negative_balances(tx)) == [(3, d("2020-03-01"), -25, 1)]


def test_statement_totals(t):
    _, _, tx = t
    st = {(r["customer_id"], r["month"]): r for r in ledger.customer_statement(tx).collect()}
    jan = st[(1, d("2020-01-01"))]
    assert (jan["deposits"], jan["purchases"], jan["withdrawals"], jan["net"], jan["closing_balance"]) == (150, 30, 0, 120, 120)
    assert st[(1, d("2020-03-01"))]["closing_balance"] == 100


def test_month_name_is_padded(spark):
    df = spark.createDataFrame([(d("2020-05-03"),), (d("2020-09-30"),)], "x date")
    assert [r[0] for r in df.select(month_name_lower(df.x)).collect()] == ["may      ", "september"]
