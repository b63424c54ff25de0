"""Spelling groups against a comparison of all pairs of words; all rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from clientele.llm import spelling


def _near(a: str, b: str) -> bool:
    """Whether one letter put in, left out or replaced turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: sorted((-counts[v], v) for v in counts if _near(w, v)) for w in counts}
    forms = {w: v[0][1] if v and -v[0][0] >= 10 * counts[w] else None for w, v in near.items()}
    found = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        found[w] = (forms[w], root, n, len(near[w]), counts.get(forms[w]))
    return found


def _words(rng: random.Random) -> list[str]:
    words = ["".join(rng.choice("abcdeéÉ×tT") for _ in range(rng.randint(6, 11))) for _ in range(60)]
    for word in words[:40]:
        for _ in range(6):
            i, letter = rng.randrange(len(word)), rng.choice("abetü")
            words.append(rng.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]]))
    return words


@pytest.mark.parametrize("shard", [20_000, 4])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard)
    rng = random.Random(3)
    words = _words(rng)
    texts = [" ".join(w for w in rng.choices(words, [3.0 ** (i % 7) for i in range(len(words))], k=80)) for _ in range(120)]
    # a chain of slips, a word of equal counts on both sides, and odd texts
    texts += ["governments " * 200 + "goverments " * 20 + "govermets govermets", "aaaaaaab " * 30 + "aaaaaaac " * 30 + "aaaaaaaa aaaaaaaa", None, "", "short 12345678", "x" * 3000 + " " + "x" * 3000 + " " + "x" * 2999 + " " + "x" * 2999]
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.group_spellings(rows, "text").collect()}
    assert got == _expected(texts)
    assert got["govermets"][1] == "governments" and got["aaaaaaaa"][0] == "aaaaaaab"


def test_an_empty_table_has_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "text string"), "text").count() == 0


def test_counts_of_common_letters_may_pass_four():
    """Counts are compared up to four; words with more of one letter are still found."""
    names = ["aaaaaaaa", "aaaaaaab", "aaaaaabb"]
    counts = spelling.letter_counts(spelling.letter_matrix(names))
    counts = counts[np.lexsort(counts.T[::-1])]
    pairs = {(int(a), int(b)) for x, y in spelling.search_trie(counts, counts, np.ones(3, np.int8)) for a, b in zip(x, y)}
    assert {(0, 1), (1, 0), (1, 2), (2, 1)} <= pairs
