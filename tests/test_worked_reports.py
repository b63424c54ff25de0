"""Reports on small tables, with every expected row worked out by hand.

Card ids, accounts, dates and amounts are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from clientele.plans import billing, ledger
from tests.fixtures import d, frame, ledger_tables, subscription_tables, ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def same(df, expected):
    assert rows(df) == sorted(expected, key=str)


def test_monthly_flow(spark):
    _, _, transactions = ledger_tables(spark)
    same(
        ledger.monthly_net_flow(transactions),
        [
            (d("2020-01-01"), 360, 40, 0, 320, 2),
            (d("2020-02-01"), 0, 0, 20, -20, 1),
            (d("2020-03-01"), 0, 25, 0, -25, 1),
            (d("2020-04-01"), 40, 0, 0, 40, 1),
            (d("2021-01-01"), 0, 0, 60, -60, 1),
        ],
    )


def test_daily_balances(spark):
    at = ts("2020-01-05T08:00:00")
    entries = [
        (1, "2020-01-05", "deposit", 100), (1, "2020-01-05", "purchase", 30), (1, "2020-01-09", "withdrawal", 90),
        (9, "2020-01-05", "deposit", None), (9, "2020-01-05", "refund", 7),
    ]
    transactions = frame(spark, "customer_transactions", [(c, d(day), kind, n, at) for c, day, kind, n in entries])
    same(ledger.daily_running_balance(transactions), [(1, d("2020-01-05"), 70, 70), (1, d("2020-01-09"), -90, -20), (9, d("2020-01-05"), 0, 0)])


def test_idle_accounts(spark):
    _, _, transactions = ledger_tables(spark)
    idle = [(1, d("2020-04-01"), 9, 140), (3, d("2020-03-01"), 10, -25)]
    same(ledger.dormant_accounts(transactions), idle)
    same(ledger.dormant_accounts(transactions, months=10), idle[1:])


def test_revenue_of_trial_cohorts(spark):
    subs, plans = subscription_tables(spark, {
        5: [(0, "2020-11-03"), (2, "2020-11-10")],
        6: [(0, "2020-11-20"), (1, "2020-11-27")],
        7: [(1, "2020-12-05")],  # never had a trial
    })
    november = d("2020-11-01")
    same(billing.cohort_revenue(subs, plans), [(november, november, 2, Decimal("35.00")), (november, d("2020-12-01"), 2, Decimal("35.00"))])


def test_average_balance_counts_idle_days(spark):
    # 100 from 30 January, nothing in February, then -40 on 11 March: 10 days at 100, 21 at 60.
    entries = [(1, "2021-01-30", "deposit", 100), (1, "2021-03-11", "purchase", 40)]
    at = ts("2021-04-01T08:00:00")
    transactions = frame(spark, "customer_transactions", [(c, d(day), kind, n, at) for c, day, kind, n in entries])
    expected = [(1, d("2021-01-01"), 2, 100.0, 100), (1, d("2021-02-01"), 28, 100.0, 100), (1, d("2021-03-01"), 31, 2260 / 31, 60)]
    same(ledger.average_daily_balance(transactions), expected)


def test_late_rows_restate_months(spark):
    # January is reported on 16 February at midnight: a row loaded just then is late.
    entries = [
        ("2021-01-05", 100, "2021-01-05T08:00:00"), ("2021-01-06", 7, "2021-02-15T23:59:59"),
        ("2021-01-07", 20, "2021-02-16T00:00:00"), ("2021-02-02", 1, "2021-02-02T08:00:00"),
    ]
    transactions = frame(spark, "customer_transactions", [(1, d(day), "deposit", n, ts(at)) for day, n, at in entries])
    same(ledger.restated_balances(transactions), [(1, d("2021-01-01"), 107, 127, 1)])


def test_percentiles_lie_between_neighbours(spark):
    at = ts("2021-04-01T08:00:00")
    deposits = {1: 10, 2: 5000, 3: 20, 4: 20}
    transactions = frame(spark, "customer_transactions", [(c, d("2021-01-05"), "deposit", n, at) for c, n in deposits.items()])
    same(ledger.balance_percentiles(transactions), [(d("2021-01-01"), 4, 20.0, 2012.0, 4253.0)])
