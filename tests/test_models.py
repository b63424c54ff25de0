"""Learned models, checked by held-out accuracy on made-up data with known structure."""

from __future__ import annotations

import datetime as dt

from clientele.plans import models
from tests.fixtures import d, frame, subscription_tables, ts


def _ledger(spark, customers):
    rows = []
    for cid, (dep, pur, months) in customers.items():
        for m in range(months):
            day = dt.date(2020, 1 + m % 12, 5) if m < 12 else dt.date(2021, 1 + m % 12, 5)
            rows.append((cid, day, "deposit", dep, dt.datetime.combine(day, dt.time(9))))
            rows.append((cid, day + dt.timedelta(days=3), "purchase", pur, dt.datetime.combine(day, dt.time(10))))
    return frame(spark, "customer_transactions", rows)


def test_segments_separate_distinct_behaviours(spark):
    # Made-up accounts: ten large steady savers and ten small spenders.
    big = {i: (10000, 100, 12) for i in range(1, 11)}
    small = {i: (50, 45, 12) for i in range(11, 21)}
    seg = {r["customer_id"]: r["segment"] for r in models.customer_segments(_ledger(spark, {**big, **small}), k=2).collect()}
    assert len(seg) == 20
    assert len({seg[i] for i in big}) == 1 and len({seg[i] for i in small}) == 1
    assert seg[1] != seg[11]


def test_forecast_follows_steady_series(spark):
    customers = {i: (100 * i, 10 * i, 18) for i in range(1, 9)}
    got = {r["customer_id"]: r for r in models.spend_forecast(_ledger(spark, customers)).collect()}
    assert set(got) == set(customers)
    for i, (dep, pur, _) in customers.items():
        assert abs(got[i]["deposits"] - dep) <= 0.05 * dep
        assert abs(got[i]["purchases"] - pur) <= 0.05 * pur + 1
        assert got[i]["withdrawals"] <= 1.0


def test_next_items_hold_out(spark):
    # Made-up cards in two groups with disjoint tastes; each card's last purchase is held out.
    menu = frame(spark, "menu", [(p, f"item{p}", 5) for p in range(1, 9)])
    rows, held = [], {}
    for c in range(40):
        taste = [1, 2, 3, 4] if c % 2 == 0 else [5, 6, 7, 8]
        bought = [taste[(c + j) % 4] for j in range(6)]
        for j, p in enumerate(bought[:-1]):
            rows.append((f"C{c:03d}", d("2021-01-01") + dt.timedelta(days=j), p, ts("2021-02-01T00:00:00")))
        held[f"C{c:03d}"] = (bought[-1], set(taste))
    recs = models.next_item_model(frame(spark, "purchases", rows), menu, k=4).collect()
    by_card = {}
    for r in recs:
        by_card.setdefault(r["customer_id"], []).append(r["product_id"])
    hits = sum(1 for c, (p, _) in held.items() if p in by_card.get(c, []))
    in_taste = sum(1 for r in recs if r["product_id"] in held[r["customer_id"]][1])
    assert hits / len(held) >= 0.9
    assert in_taste / len(recs) >= 0.9


def test_churn_scores_rank_held_out_churners(spark):
    # Made-up journeys: basic subscribers churn two months in, pro subscribers stay.
    journeys = {}
    for c in range(60):
        start = dt.date(2020, 12, 1) + dt.timedelta(days=2 * c)
        plan = 1 if c % 2 == 0 else 2
        js = [(0, start.isoformat()), (plan, (start + dt.timedelta(days=7)).isoformat())]
        if plan == 1:
            js.append((4, (start + dt.timedelta(days=60)).isoformat()))
        journeys[c + 1] = js
    # Held out: basic subscribers who joined after the training cutoff.
    for i in range(3):
        journeys[1000 + i] = [(0, "2021-05-13"), (1, "2021-05-20")]
    s, p = subscription_tables(spark, journeys)
    scores = models.churn_model(s, p, horizon_months=3, as_of="2021-06-30").collect()
    basic = [r["churn_score"] for r in scores if r["plan_id"] == 1]
    pro = [r["churn_score"] for r in scores if r["plan_id"] == 2]
    assert len(basic) == 3 and len(pro) == 30
    assert min(basic) > max(pro)


def test_models_of_empty_tables_are_empty(spark):
    ledger, bought, menu = (frame(spark, t, []) for t in ("customer_transactions", "purchases", "menu"))
    assert models.customer_segments(ledger).count() == 0
    assert models.spend_forecast(ledger).count() == 0
    assert models.next_item_model(bought, menu).count() == 0
    assert models.churn_model(frame(spark, "subscriptions", [])).count() == 0
