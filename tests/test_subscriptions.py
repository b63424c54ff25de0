"""Subscription and billing analyses on small hand-made journeys with worked-out results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from clientele.plans import billing
from tests.fixtures import d, subscription_tables


@pytest.fixture(scope="module")
def t(spark):
    return subscription_tables(spark)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))


def _pay(df):
    return [(r["customer_id"], r["plan_id"], r["start_date"], r["amount"], r["payment_order"]) for r in df.collect()]


def test_payments(t):
    s, p = t
    pays = _pay(billing.payments(s, p))
    assert len(pays) == 40
    assert sum(a for *_, a, _ in pays) == Decimal("920.00")
    c1 = sorted(x[2] for x in pays if x[0] == 1)
    assert c1[:3] == [d("2020-01-31"), d("2020-02-29"), d("2020-03-29")] and len(c1) == 12
    assert sorted((x[2], x[3]) for x in pays if x[0] == 11) == [(d("2020-06-08"), Decimal("10.00")), (d("2020-07-01"), Decimal("230.00"))]
    assert not [x for x in pays if x[0] in (2, 3)]
    assert sorted(x[4] for x in pays if x[0] == 18) == [1, 2, 3]


def test_payments_until_churn(t):
    s, p = t
    pays = _pay(billing.payments(s, p, stop_at_churn=True))
    assert len(pays) == 38
    assert sum(a for *_, a, _ in pays) == Decimal("870.00")
    full = {(c, pl, dt) for c, pl, dt, _, _ in _pay(billing.payments(s, p))}
    assert {(c, pl, dt) for c, pl, dt, _, _ in pays} <= full


def test_repeated_and_same_day_rows_are_billed(spark):
    s, p = subscription_tables(spark, {
        5: [(1, "2020-11-10"), (1, "2020-11-10"), (2, "2020-12-01")],
        6: [(1, "2020-12-05"), (2, "2020-12-05")],
    })
    pays = sorted(_pay(billing.payments(s, p)))
    assert pays == [
        (5, 1, d("2020-11-10"), Decimal("10.00"), 1),
        (5, 1, d("2020-11-10"), Decimal("10.00"), 1),
        (5, 2, d("2020-12-01"), Decimal("15.00"), 3),
        (6, 1, d("2020-12-05"), Decimal("10.00"), 1),
        (6, 2, d("2020-12-05"), Decimal("15.00"), 1),
    ]


def test_monthly_revenue(t):
    s, p = t
    rev = {(r["month"], r["plan_name"]): (r["payments"], r["revenue"]) for r in billing.monthly_revenue(s, p).collect()}
    assert rev[(d("2020-07-01"), "pro annual")] == (1, Decimal("230.00"))
    assert sum(v[1] for v in rev.values()) == Decimal("920.00")
