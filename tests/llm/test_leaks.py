"""How many reworded benchmark items are found, and that clean texts stay; all rows are made up."""

from __future__ import annotations

import random

import pytest

from clientele.llm import leaks

COMMON = "the of and to in is that it was for on are as with".split()


def _words(rng, n):
    """Prose-like: half of the words are among the most frequent."""
    return [rng.choice(COMMON) if rng.random() < 0.5 else f"w{int(5000 ** rng.random())}" for _ in range(n)]


@pytest.mark.parametrize("at_once", [1 << 24, 200])
def test_recall_of_reworded_items(spark, monkeypatch, at_once):
    monkeypatch.setattr(leaks, "COSINES_AT_ONCE", at_once)
    rng = random.Random(8)
    items = [_words(rng, 30) for _ in range(60)]
    rows, planted = [_words(rng, 200) for _ in range(200)], {}
    for i, item in enumerate(items):
        for share in (0.1, 0.2):
            planted[len(rows), i] = share
            changed = [f"other{rng.randint(0, 900)}" if rng.random() < share else w for w in item]
            rows.append([*_words(rng, rng.randint(0, 90)), *changed, *_words(rng, 60)])
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(items)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, "doc_id", "text", benchmark, "item_id", "text").collect()}
    assert found <= planted.keys()
    for share in (0.1, 0.2):
        wanted = {p for p, s in planted.items() if s == share}
        assert len(found & wanted) >= 0.9 * len(wanted)
