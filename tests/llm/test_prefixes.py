"""The prefix trie against a plain count of all prefixes; all conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from clientele.llm import prefixes


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saves = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saves[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saves[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("batch", [3, 10_000])
def test_nodes_equal_a_count_of_all_prefixes(spark, batch):
    rng = random.Random(1)
    said = [(r, t) for r in ("user", "") for t in ("", "yes", "tell me more", "a b", "tell me  more")]
    convs = {c: [rng.choice(said[: rng.choice([2, 10])]) for _ in range(rng.randint(1, 6))] for c in range(300)}
    convs |= {c: convs[7] for c in range(5_000, 30_000, 200)}  # one conversation many times, over several ranges of ids
    convs |= {400: [said[1]] * 300, 401: [said[1]] * 299, 402: [], 403: []}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], "conv_id bigint, turn int, role string, text string, node string").repartition(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = [tuple(r) for r in prefixes.prefix_nodes(turns, spark.createDataFrame([(c,) for c in convs], "conv_id bigint")).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == len(set(got)) and set(got) == _expected(convs)


def test_without_conversations_there_is_no_node(spark):
    assert prefixes.prefix_nodes(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0


def test_double_array_holds_its_paths_only():
    rng = random.Random(2)
    paths = sorted({tuple(rng.randint(0, 6) for _ in range(rng.randint(0, 5))) for _ in range(200)})
    base, check = prefixes.pack([list(p) for p in paths])
    nodes = {p[:d] for p in paths for d in range(len(p) + 1)}
    for path in [*nodes, *((*p, 6) for p in nodes), *((*p, 9) for p in nodes)]:
        assert (len(prefixes.follow(base, check, list(path))) == len(path) + 1) == (path in nodes)
    assert sum(c >= 0 for c in check) == len(nodes)
