"""Small input tables built in the tests, with expected results worked out by hand.

Card ids, dates and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clientele.sources.schemas import schema_of


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frame(spark, table: str, rows):
    return spark.createDataFrame(rows, schema_of(table))


def loyalty_tables(spark):
    menu = frame(spark, "menu", [(1, "sushi", 8), (2, "soup", 5), (3, "rice", 3)])
    members = frame(spark, "members", [("A", d("2021-01-10")), ("B", d("2021-01-28")), ("D", d("2021-01-05"))])
    sales = {
        "A": ["01-02:2", "01-02:3", "01-09:1", "01-10:2", "01-12:1", "01-16:3", "01-17:2"],
        "B": ["01-20:3", "01-31:2", "02-01:3", "02-01:2"],
        "C": ["01-03:1", "01-03:1", "01-04:9"],
    }
    rows = []
    for cust, items in sales.items():
        for i, it in enumerate(items):
            day, pid = it.split(":")
            rows.append((cust, d(f"2021-{day}"), int(pid), ts(f"2021-{day}T12:00:{i:02d}")))
    return frame(spark, "purchases", rows), menu, members


def ledger_tables(spark):
    regions = frame(spark, "regions", [(1, "north"), (2, "south"), (3, "west")])
    open_end = d("9999-12-31")
    nodes = frame(spark, "customer_nodes", [
        (1, 1, 1, d("2020-01-01"), d("2020-01-11")),
        (1, 1, 1, d("2020-01-12"), d("2020-01-16")),
        (1, 1, 2, d("2020-01-17"), open_end),
        (2, 1, 2, d("2020-01-01"), d("2020-01-21")),
        (2, 1, 3, d("2020-01-22"), open_end),
        (3, 2, 1, d("2020-02-01"), d("2020-02-08")),
        (3, 2, 3, d("2020-02-09"), open_end),
    ])
    txns = [
        (1, "2020-01-05", "deposit", 100), (1, "2020-01-20", "deposit", 50), (1, "2020-01-25", "purchase", 30),
        (1, "2020-02-10", "withdrawal", 20), (1, "2020-04-01", "deposit", 40),
        (2, "2020-01-03", "deposit", 200), (2, "2020-01-04", "deposit", 10), (2, "2020-01-06", "purchase", 5),
        (2, "2020-01-07", "purchase", 5), (2, "2021-01-15", "withdrawal", 60),
        (3, "2020-03-01", "purchase", 25),
    ]
    transactions = frame(
        spark, "customer_transactions",
        [(c, d(day), t, a, ts(f"{day}T08:00:00")) for c, day, t, a in txns],
    )
    return nodes, regions, transactions


PLANS = [
    (0, "trial", Decimal("0.00")),
    (1, "basic monthly", Decimal("10.00")),
    (2, "pro monthly", Decimal("25.00")),
    (3, "pro annual", Decimal("240.00")),
    (4, "churn", None),
]

JOURNEYS = {
    1: [(0, "2020-01-24"), (1, "2020-01-31")],
    2: [(0, "2020-03-01"), (4, "2020-03-08")],
    3: [(0, "2020-12-28"), (2, "2021-01-04")],
    11: [(0, "2020-06-01"), (1, "2020-06-08"), (3, "2020-07-01")],
    13: [(0, "2020-08-01"), (2, "2020-08-08"), (1, "2020-10-08")],
    15: [(0, "2020-09-01"), (2, "2020-09-08"), (4, "2020-10-20")],
    16: [(0, "2020-01-07"), (2, "2020-01-14"), (3, "2021-01-01")],
    18: [(0, "2020-10-24"), (1, "2020-10-31")],
    19: [(0, "2020-11-01"), (2, "2020-11-08"), (1, "2021-02-08")],
}


def subscription_tables(spark, journeys=None):
    journeys = journeys or JOURNEYS
    rows = [
        (c, p, d(day) if day else None, ts(f"{day or '2020-06-30'}T09:00:00"))
        for c, js in journeys.items()
        for p, day in js
    ]
    return frame(spark, "subscriptions", rows), frame(spark, "plans", PLANS)
