"""Corpus operators against brute force, round trips and held-out texts; all rows are made up."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from clientele.llm import classes, embeddings, language, leaks, lines, pages, pieces, repeats, sharding, simhash
from clientele.llm.components import components

WORDS = {
    "en": "the of and that with river stone house walking under bright morning people thing".split(),
    "de": "der und nicht schön über straße haus wasser gehen morgen leute größe durch immer".split(),
    "fr": "le les des être où déjà maison rivière très leçon hôtel après garçon toujours".split(),
}


def _text(rng, n, lang="en"):
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randint(0, 30)) * (rng.random() < 0.5) for _ in range(n))


def _docs(spark, texts, more="x"):
    """Documents with ids from 0, and a column whose name clashes with what operators add."""
    return spark.createDataFrame([(i, t, more) for i, t in enumerate(texts)], "doc_id bigint, text string, score string")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    own = [_text(rng, rng.randint(1, 120)) for _ in range(60)]
    copied = [own[3], own[3], own[5] + " tail", own[7][:-1], f"{own[1]}\n{own[2]}\n{own[4]}"]
    return [*own, *copied, None, "", " ", "\n", "-" * 300, "é€日本 ▁x", "word " * 3000]


def test_shards_hold_equal_bytes(spark, texts):
    rows = _docs(spark, texts * 5).withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 8).withColumn("slot", F.lit("clash"))
    got = sharding.assign_shards(rows, "doc_id", "size", 4).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts) * 5))
    held = Counter()
    for s in range(4):
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got)))
        held[s] = sum(r["size"] for r in got if r["shard"] == s)
    assert max(abs(b - sum(held.values()) / 4) for b in held.values()) <= max(r["size"] for r in got)


def test_shards_split_one_key_of_repeated_rows(spark):
    rows = spark.range(4000).select(F.lit(1).alias("k"), F.lit(10).alias("size"))
    got = {r["shard"]: r["count"] for r in sharding.assign_shards(rows, "k", "size", 4).groupBy("shard").count().collect()}
    assert len(got) == 4 and max(got.values()) - min(got.values()) <= 2
    assert sharding.assign_shards(rows.limit(0), "k", "size", 4).count() == 0
    assert sharding.assign_shards(rows.withColumn("_range", F.lit("x")), "k", "size", 4).where("_range = 'x'").count() == 4000


def test_pieces_equal_the_library(spark, texts):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = pieces.encode_texts(_docs(spark, texts), "text", model).withColumn("ids", pieces.token_array()).collect()
    for r in found:
        expected = library.encode(r["text"] or "")
        assert r["ids"] == expected and r["n_tokens"] == len(expected) and r["decoded"] == library.decode(expected)
    own = pieces.Pieces(model)
    assert own.agenda("▁unbelievably") == library.encode("unbelievably")
    assert own.decode(library.encode("a b")) == "a b"
    chunks = sorted({c for t in texts if t for c in own.chunks(t) if 0 < len(c) < 40})
    own.learn(chunks)  # compares the agendas with the library before it keeps what that gives
    assert len(chunks) > 100 and own.differing == 0


def test_pieces_of_more_chunks_than_are_remembered(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    own = pieces.Pieces(pieces.read_model())
    for part in (["one two three four five six"], ["one"], ["one seven", "eight nine"]):
        assert [ids for ids, _ in own.encode(part)] == [",".join(map(str, own.library.encode(t))) for t in part]


def test_simhash_groups_equal_brute_force(spark, texts):
    got = simhash.simhash_groups(_docs(spark, texts), "doc_id", "text").collect()
    value = {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in got}
    root = {i: i for i in value}
    for _ in value:
        for a in value:
            for b in value:
                if (value[a] ^ value[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    assert {r["doc_id"]: r["component_id"] for r in got} == root
    assert value[len(texts) - 7] == 0  # the null text


@pytest.mark.parametrize("distance", [1, 3, 7])
def test_close_fingerprints_always_meet(spark, distance):
    rng = random.Random(distance)
    pairs = [(x, x ^ sum(1 << b for b in rng.sample(range(64), distance))) for x in (rng.getrandbits(64) for _ in range(40))]
    signed = [v - (1 << 64) if v >> 63 else v for p in pairs for v in p]
    links = {frozenset(r) for r in simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), distance).collect()}
    assert all(frozenset(signed[i : i + 2]) in links for i in range(0, len(signed), 2))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 50)], "a bigint, b bigint")
    assert dict(map(tuple, components(links).collect())) == {**{i: 0 for i in range(1, 31)}, 50: 40}


def test_repeats_equal_brute_force(spark, texts):
    rows = [*texts, "ab" * 60, "ba" * 60, texts[9] * 2]
    seen: dict[bytes, int] = {}
    for r in sorted(repeats.drop_repeats(_docs(spark, rows), "doc_id", "text").collect(), key=lambda r: r["doc_id"]):
        data = (r["text"] or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        for w in windows:
            seen.setdefault(w, 0)
        spans = sum(j - 1 not in gone for j in gone)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(data), len(gone), spans)
        assert bytes(r["kept"]) == bytes(b for j, b in enumerate(data) if j not in gone)


def test_repeats_of_a_passage_that_a_text_holds_often(spark):
    rows = ["ab" * 25, "ab" * 60, "abc" * 17, "abc" * 50]
    got = repeats.drop_repeats(_docs(spark, rows), "doc_id", "text").collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {0: 0, 1: 120, 2: 0, 3: 150}


def test_short_common_phrases_bring_no_texts_together():
    """Texts that share half a window at most have no gram in common, so their bytes need no comparison."""
    rng = random.Random(3)
    noise = lambda: bytes(rng.choices(range(97, 123), k=60))
    phrases = [bytes(rng.choices(range(97, 123), k=25)) for _ in range(50)]
    grams = [{g for p in phrases for g in repeats.Hashed(noise() + p + noise()).segments(50)[2].tolist()} for _ in range(2)]
    assert not grams[0] & grams[1]


def test_shared_lines_go_from_the_later_document(spark):
    rng = random.Random(8)
    a, b, c, d = (_text(rng, 15) for _ in range(4))
    rows = [f"{a}\n{b}\n{c}", f"{d}\n\n{b}\n{c}", f"{a}\n{b}\n{c}", "short\nline", "short\nline too", None, ""]
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in lines.drop_shared_lines(_docs(spark, rows), "doc_id", "text").collect()}
    assert got == {0: (rows[0], 0), 1: (f"{d}\n", 2), 2: ("", 3), 3: (rows[3], 0), 4: (rows[4], 0), 5: (None, 0), 6: ("", 0)}


def test_shared_lines_of_two_sources(spark):
    common, long = "two words", "a passage of twelve words that only the first source has in it"
    passage = f"six words that stand before it\n{common}\nsix more words that stand after"
    rows = [f"{common}\nand others", f"{long}\n{long} too\n{long} again", f"own start\n{passage}", f"{long}\n{long} too\n{long} again\nbetween\n{passage}"]
    got = {r["doc_id"]: r["text"] for r in lines.drop_shared_lines(_docs(spark, rows), "doc_id", "text").collect()}
    assert got == {0: rows[0], 1: rows[1], 2: rows[2], 3: "between"}


def _without_common_blocks(texts):
    """Deletes every run of lines with ten words or more that stands in an earlier text, by comparing all places."""
    cut = [[" ".join(x.split()) for x in (t or "").split("\n") if x.split()] for t in texts]
    kept = []
    for i, own in enumerate(cut):
        gone = set()
        for other in cut[:i]:
            for a in range(len(own)):
                for b in range(len(other)):
                    n = 0
                    while a + n < len(own) and b + n < len(other) and own[a + n] == other[b + n]:
                        n += 1
                    if len(" ".join(own[a : a + n]).split()) >= 10:
                        gone |= set(range(a, a + n))
        kept.append([x for j, x in enumerate(own) if j not in gone])
    return kept


def test_shared_lines_equal_a_comparison_of_all_places(spark):
    rng = random.Random(12)
    pool = [_text(rng, n) for n in (1, 2, 3, 4, 5, 6, 12, 12) for _ in range(2)]
    rows = ["\n".join(rng.choices([*pool, ""], k=rng.randint(1, 14))) for _ in range(60)]
    rows += [f"{rows[5]}\n{rows[3]}", "\n".join(rows[9].split("\n")[::-1]), rows[-1], None]
    got = {r["doc_id"]: [" ".join(x.split()) for x in (r["text"] or "").split("\n") if x.split()] for r in lines.drop_shared_lines(_docs(spark, rows), "doc_id", "text").collect()}
    assert got == dict(enumerate(_without_common_blocks(rows)))


def test_copies_of_lines_from_several_documents_go(spark):
    """No line of the copies has its first place in the text they copy; a repeat before a passage does not save it."""
    a, b, c = ("one two three four five six", "seven eight nine ten eleven", "again a line of six words")
    rows = [f"{a}\nend", f"{b}\nend", f"{a}\n{b}", f"{a}\n{b}", f"{c}\nx\n{a}\n{c}\n{b}", f"{a}\n{c}\n{b}"]
    got = {r["doc_id"]: r["text"] for r in lines.drop_shared_lines(_docs(spark, rows), "doc_id", "text").collect()}
    assert (got[2], got[3], got[5]) == (rows[2], "", "")


def test_class_scores(spark, texts):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    got = classes.score_texts(_docs(spark, texts), "doc_id", "text", held_out).collect()
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if zlib.crc32(str(i).encode()) % 10 for w in t)
    total = sum(counts.values())
    for r in got:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)


def test_close_vectors(spark):
    rng = np.random.default_rng(2)
    far = rng.standard_normal((60, 32))
    rows = [*far, *(far[:20] + rng.standard_normal((20, 32)) * 0.1), far[0], far[0]]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32]
    data = [(i, None if v is None else [x if x is None else float(x) for x in v]) for i, v in enumerate([*rows, *odd])]
    got = {r["vec_id"]: r for r in embeddings.close_vectors(spark.createDataFrame(data, "vec_id bigint, v array<double>"), "vec_id", "v").collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    root = np.arange(len(rows))
    for _ in rows:  # the smallest id spreads along the links
        root = np.where(unit @ unit.T >= 0.9, root, len(rows)).min(1)
    assert (np.array([got[i]["component_id"] for i in range(len(rows))]) == root).mean() >= 0.98
    assert all(got[i]["kept"] and not got[i]["n_links"] for i in range(len(rows), len(data)))


def test_strangers_met_do_not_follow_the_number_of_vectors():
    """Tails begin further out for more vectors, and the lines needed grow with their root only."""
    few, many = (embeddings.lines_needed(0.9, 0.99, n) for n in (10_000, 1_000_000))
    assert few[1] < many[1] and 5 < many[0] / few[0] < 20
    for n, (lines, tail, _) in ((10_000, few), (1_000_000, many)):
        assert n * (2 * lines * embeddings._beyond(tail) ** 2) ** 2 / 2 <= embeddings.STRANGERS


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, _text(rng, 40, lang), lang) for i in range(240) for lang in [("en", "de", "fr")[i % 3]]]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 %% 3", "de"), (902, "", None)], "doc_id bigint, text string, lang string")
    net = language.fit_languages(docs.where("doc_id < 150"), "text", "lang")
    got = language.label_languages(docs.where("doc_id >= 150"), "text", net).collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in got if r["doc_id"] < 900]) >= 0.95
    assert {(r["lang_pred"], r["score"]) for r in got if r["doc_id"] >= 900} == {("und", 0.0)}
    assert language.fit_languages(docs.limit(0), "text", "lang") is None
    digits = spark.createDataFrame([("½ ²",), ("12 ٣",), ("",)], "text string")
    assert {r["lang_pred"] for r in language.label_languages(digits, "text", net).collect()} == {"und"}


def test_texts_stay_when_no_language_is_known(spark):
    rows = _docs(spark, ["Some text", "été", "12 -", "", None]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, rows, "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 1} and kept.columns == rows.columns


def test_leaks_also_when_reworded(spark):
    rng = random.Random(3)
    items = [" ".join(f"term{rng.randint(0, 900)}" for _ in range(30)) for _ in range(12)]
    reworded = " ".join(w if i % 6 else "other" for i, w in enumerate(items[2].split()))
    rows = [_text(rng, 200), f"{_text(rng, 90)} {items[1]} {_text(rng, 50)}", f"{_text(rng, 20)} {reworded}", None, "", *(_text(rng, 100) for _ in range(30))]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, " ")], "item_id bigint, text string")
    found = leaks.find_leaks(_docs(spark, rows), "doc_id", "text", benchmark, "item_id", "text").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 2)}
    assert leaks.drop_leaks(_docs(spark, rows), "doc_id", "text", benchmark.limit(0), "item_id", "text").count() == len(rows)


def test_leaks_that_many_documents_hold(spark):
    rng = random.Random(6)
    items = [" ".join(f"term{rng.randint(0, 900)}" for _ in range(30)) for _ in range(3)]
    rows = [f"{_text(rng, 100)} {items[1]} {_text(rng, 60)}" if i % 3 == 0 else _text(rng, 190) for i in range(240)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    found = leaks.find_leaks(_docs(spark, rows), "doc_id", "text", benchmark, "item_id", "text").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 1) for i in range(0, 240, 3)}


def test_leaks_with_marks_around_words(spark):
    rng = random.Random(7)
    items = ['which answer holds: (b)', 'they "all" [said] (it) "was" end."', "one -- two wait..."]
    rows = [*(f"{_text(rng, 40)} {t} {_text(rng, 40)}" for t in items), *(_text(rng, 80) for _ in range(20))]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    found = leaks.find_leaks(_docs(spark, rows), "doc_id", "text", benchmark, "item_id", "text").collect()
    assert {(r["doc_id"], r["item_id"], r["covered"]) for r in found} == {(i, i, 1.0) for i in range(3)}


def test_main_text_of_pages(spark):
    long = "This paragraph has more than enough words to be read as content of the page, as its author meant it to be."
    page = (
        f"<html><body><header><a href='/'>Site</a></header><nav><ul><li><a href=x>One</a></ul></nav><article><h1>Tea &amp; milk</h1><p>{long}<p>Short."
        f"<div class='ad'>Buy!</div><p>{long}</article><section id=comments><p>{long}</section><footer>c</footer><script>var a='</p>';</script>"
    )
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>"), (5, "<" * 50)], "page_id bigint, html string")
    got = {r["page_id"]: r["text"] for r in pages.extract_pages(rows, "html").collect()}
    assert got[1] == f"Tea & milk {long} Short. {long}" and got[2] == got[3] == got[4] == ""


def test_untidy_markup_keeps_the_whole_article(spark):
    """Made-up pages with stray quotes, formulas and boilerplate names inside the article."""
    long = "This paragraph has more than enough words to be read as content of the page, as its author meant it to be."
    cases = {
        f"<article><p>{long}<p title=don't>It's one.<p>Isn't it?</article><nav><a href=x>Home</a></nav>": f"{long} It's one. Isn't it?",
        f"<article><p class=\"a\"\">{long}</p><p>Next one.</p></article>": f"{long} Next one.",
        f"<article><p>{long}<p>So <math><mi>x</mi> = 2</math> holds.</article>": f"{long} So x = 2 holds.",
        f"<article><div class='entry-header'><h1>A title</h1></div><p>{long}<p>We <span class='share'>share</span> this.</article>": f"A title {long} We share this.",
        f"<div class=nav><a href=1>One</a></div><div><h2>No article element here</h2><p>{long}</p><p>{long}</p></div><div class=comments><p>{long}</p></div>": f"No article element here {long} {long}",
        f"<article><p>{long}<aside>See also</aside><div class='comments'><p>{long}</p></div></article>": long,
    }
    rows = spark.createDataFrame([(h, "x", "y") for h in cases], "html string, _markup string, text string")
    got = pages.extract_pages(rows, "html")
    assert [r["text"] for r in got.collect()] == [*cases.values()] and got.columns == ["_markup", "text"]
    assert pages.extract_pages(rows.limit(0), "html").count() == 0


def test_minimum_cut_is_least():
    rng = random.Random(1)
    for _ in range(40):
        n = 6
        source, sink = ([rng.randint(0, 9) for _ in range(n)] for _ in range(2))
        ties = [(i, i + 1, rng.randint(0, 6)) for i in range(n - 1)]

        def cost(kept):
            return sum(sink[i] if kept[i] else source[i] for i in range(n)) + sum(c for a, b, c in ties if kept[a] != kept[b])

        assert cost(pages.minimum_cut(source, sink, ties)) == min(cost([m >> i & 1 for i in range(n)]) for m in range(1 << n))
