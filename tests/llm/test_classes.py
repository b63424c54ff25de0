"""The class model against brute force, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.llm import classes

SYLLABLES = {"a": "ka to mi re su no".split(), "b": "bru gel fop dax wim zor".split(), "c": "ië où çe ñu ßa øy".split()}


def _texts(n, seed=5):
    """Texts in three made-up languages that share no word."""
    rng = random.Random(seed)
    vocabulary = {k: ["".join(rng.choices(v, k=3)) for _ in range(120)] for k, v in SYLLABLES.items()}
    return [" ".join(vocabulary["abc"[i % 3]][int(rng.paretovariate(0.6)) % 120] for _ in range(rng.randint(1, 60))) for i in range(n)]


def _scores(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    held_out = F.col("doc_id") % 5 == 0
    return {r["doc_id"]: r for r in classes.score_texts(docs, "doc_id", "text", held_out).collect()}


def test_moves_end_where_no_single_move_is_better():
    rng = np.random.default_rng(2)
    words, size = 12, 4  # three classes, and one for all rarer words
    pairs = rng.poisson(3, (words + 1, words + 1)) * (rng.random((words + 1, words + 1)) < 0.6)
    label = np.append(np.arange(words) % (size - 1), size - 1)

    def table_of(label):
        member = np.eye(size)[label]
        return member.T @ pairs @ member

    left, right = np.nonzero(pairs)
    n, ahead = pairs[left, right], np.ones(len(left), bool)
    rows = np.concatenate([left, right]), np.concatenate([right, left]), np.concatenate([ahead, ~ahead]), np.concatenate([n, n])
    own = rows[0] < words
    table, before = table_of(label), classes.likelihood(table_of(label))
    for _ in range(20):
        classes.move_words(*(r[own] for r in rows), label, table)
    assert np.allclose(table, table_of(label))
    best = classes.likelihood(table)
    assert best > before
    for word in range(words):
        for other in range(size - 1):
            changed = label.copy()
            changed[word] = other
            assert classes.likelihood(table_of(changed)) <= best + 1e-6


@pytest.mark.parametrize("moved", [1e-5, 5e-3])
def test_scores_are_the_same_wherever_words_are_held(spark, monkeypatch, moved):
    texts = [*_texts(150), None, "", "new words only", "x " * 500]
    monkeypatch.setattr(classes, "MOVED_SHARE", moved)
    held = _scores(spark, texts)
    monkeypatch.setattr(classes, "HELD_SHARE", 1.0)
    joined = _scores(spark, texts)
    for key, row in held.items():
        assert tuple(row)[:5] == tuple(joined[key])[:5]
        assert (row["base_score"], row["score"]) == pytest.approx((joined[key]["base_score"], joined[key]["score"]))


def test_probabilities_of_all_words_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(classes, "MOVED_SHARE", 5e-3)
    texts = _texts(150)
    model, rest = classes.fit_classes(spark.createDataFrame([(t.encode(),) for t in texts], "text binary"))
    assert rest.count() == 0 and len(model.index) == model.distinct
    every = (10.0 ** model.step)[:, model.label] * model.counts
    assert every.sum(1) == pytest.approx(np.ones(classes.CLASSES + 1))


@pytest.mark.parametrize("moved", [1e-5, 2e-3])
def test_held_out_texts_are_likelier_than_by_frequency(spark, monkeypatch, moved):
    monkeypatch.setattr(classes, "MOVED_SHARE", moved)
    rows = [r for r in _scores(spark, _texts(900)).values() if r["held_out"]]
    tokens = sum(r["n_tokens"] for r in rows)
    perplexity, by_frequency = (10 ** (-sum(r[c] for r in rows) / tokens) for c in ("score", "base_score"))
    assert perplexity < 0.6 * by_frequency


def test_texts_without_any_training_row(spark):
    docs = spark.createDataFrame([(0, "some words"), (5, None)], "doc_id bigint, text string")
    rows = classes.score_texts(docs, "doc_id", "text", F.lit(True)).collect()
    assert [(r["n_known"], r["train_tokens"], r["score"]) for r in rows] == [(0, 0, 0.0)] * 2
    assert classes.score_texts(docs.limit(0), "doc_id", "text", F.lit(False)).count() == 0
