"""Order fingerprints against a plain reading of their rule; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from clientele.llm import ordered
from clientele.llm.ordered import ELEMENTS, FACTOR, ODD, PICKED, _mixed


def _plain(text: str) -> str:
    """One text at a time, with every round worked out in full."""
    found, seen, values = ordered.kmers([text]), Counter(), []
    for key in found.tolist():
        values.append(key + seen[key] * int(ODD) & (1 << 64) - 1)
        seen[key] += 1
    values = _mixed(np.array(values, np.uint64))
    best: dict[int, list] = {e: [] for e in range(ELEMENTS)}
    for turn in range(2 * ELEMENTS):
        hashed = _mixed(values + np.uint64(turn) * FACTOR)
        for at in np.argsort(hashed & np.uint64((1 << 58) - 1)).tolist():
            e = int(hashed[at]) >> 58 if turn < ELEMENTS else turn - ELEMENTS
            if len(best[e]) < PICKED and at not in best[e]:
                best[e].append(at)
            if turn >= ELEMENTS and all(len(b) >= min(PICKED, len(values)) for b in best.values()):
                break
    digits = ""
    for places in best.values():
        element = np.zeros(1, np.uint64)
        for at in sorted((places * PICKED)[:PICKED]):
            element = _mixed(element * FACTOR + found[at : at + 1])
        digits += f"{int(element[0]) >> 48:04x}"
    return digits


def test_fingerprints_follow_the_rule_at_every_length():
    rng = random.Random(5)
    texts = ["".join(rng.choice("abc é\U0001f600") for _ in range(n)) for n in (1, 2, 3, 7, 8, 9, 40, 200, 900, 3000)]
    texts += ["aaaaaaaaaa" * 40, "ab" * 700]
    together = ordered.fingerprints(texts)
    assert together == [_plain(t) for t in texts]
    assert together == [ordered.fingerprints([t])[0] for t in texts]


def test_likeness_falls_with_edits_and_with_moves(spark):
    rng = random.Random(6)
    words = [f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{i}" for i in range(400)]
    text, other = " ".join(words), " ".join(f"x{i}y" for i in range(400))
    edited = " ".join(["new"] + words[:390])
    moved = " ".join(words[200:] + words[:200])
    rows = spark.createDataFrame([(text, t, "x") for t in (text, edited, moved, other, "", None)], "text string, more string, one string")
    marked = ordered.add_fingerprints(rows, one="text", two="more")
    got = [r[0] for r in marked.select(ordered.likeness(F.col("one"), F.col("two"))).collect()]
    assert got[0] == 1 and got[1] > 0.8 and 0.3 < got[2] < 0.75  # all k-mers are there, half of the pairs in another order
    assert got[3:] == [0, 0, 0]
    assert marked.columns == ["text", "more", "one", "two"]


def test_an_empty_table_has_no_fingerprints(spark):
    assert ordered.add_fingerprints(spark.createDataFrame([], "text string"), fingerprint="text").count() == 0
