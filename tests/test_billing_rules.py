"""The billing job against a direct, row-by-row reading of its rules on random journeys."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from clientele.plans import billing
from tests.fixtures import PLANS, frame

PRICE = {p: price for p, _, price in PLANS}
NAME = {p: name for p, name, _ in PLANS}


def _next_month(d: dt.date) -> dt.date:
    y, m = (d.year + 1, 1) if d.month == 12 else (d.year, d.month + 1)
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def brute_force(rows, year=2020, stop_at_churn=False):
    """Payments by walking each customer's rows one by one."""
    out = []
    for c in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == c and r[2] and r[2].year == year and r[1] in PRICE), key=lambda r: (r[2], r[1]))
        mine = [r for r in mine if NAME[r[1]] != "trial" and (stop_at_churn or NAME[r[1]] != "churn")]
        pays = []
        for i, (_, p, start) in enumerate(mine):
            if NAME[p] == "churn":
                continue
            end = mine[i + 1][2] if i + 1 < len(mine) else dt.date(year, 12, 31)
            d = start
            pays.append((p, d))
            while NAME[p] != "pro annual":
                d = _next_month(d)
                if d >= end:
                    break
                pays.append((p, d))
        pays.sort(key=lambda x: (x[1], x[0]))
        for j, (p, d) in enumerate(pays):
            amount = PRICE[p]
            if j and p in (2, 3) and pays[j - 1][0] == 1:
                amount = amount - PRICE[1]
            order = 1 + sum(1 for _, e in pays if e < d)
            out.append((c, p, d, amount, order))
    return sorted(out)


day = st.dates(min_value=dt.date(2019, 11, 1), max_value=dt.date(2021, 1, 31))
journey_row = st.tuples(st.integers(1, 4), st.sampled_from([0, 1, 2, 3, 4, 7]), day)


@settings(max_examples=15, deadline=None)
@given(st.lists(journey_row, min_size=1, max_size=25), st.booleans())
def test_payments_follow_the_rules(spark, rows, stop):
    # Made-up journeys: random plans and dates, with repeats, same-day changes and
    # unknown plans.
    df = frame(spark, "subscriptions", [(c, p, d, dt.datetime(2021, 6, 1)) for c, p, d in rows])
    got = sorted(
        (r["customer_id"], r["plan_id"], r["start_date"], r["amount"], r["payment_order"])
        for r in billing.payments(df, frame(spark, "plans", PLANS), stop_at_churn=stop).collect()
    )
    want = [(c, p, d, Decimal(a).quantize(Decimal("0.01")), o) for c, p, d, a, o in brute_force(rows, stop_at_churn=stop)]
    assert got == want
