"""The trie of conversation prefixes: which openings are shared, and what sharing them saves.

Equal conversations are counted first.  The different ones, as sequences of turn keys, are
dealt out in order, so a shard holds the conversations between two prefixes.  Each shard packs
its sequences into a double-array trie: a step from node s by turn c leads to BASE[s] + c if
CHECK there names s.  Following every sequence once gives the aggregates of all nodes.  Only
nodes near the root lie in several shards; their parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import read_rows, saved

#: Conversation ids that are joined into one string at a time, by their range.
IDS_AT_ONCE = 4096
NODES = "node string, parent string, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, path_id string"


def pack(paths: list[list[int]]) -> tuple[list[int], list[int]]:
    """BASE and CHECK of the trie that holds ``paths``: different, in order, of numbers from 0.

    Node 0 is the root.  A free place has CHECK -1.
    """
    base, check, free = [0], [0], 1
    stack = [(0, 0, len(paths), 0)]
    while stack:
        node, low, high, depth = stack.pop()
        low += low < high and len(paths[low]) == depth  # the path that ends here comes first
        starts = [i for i in range(low, high) if i == low or paths[i][depth] != paths[i - 1][depth]]
        if not starts:
            continue
        turns = [paths[i][depth] for i in starts]
        while free < len(check) and check[free] >= 0:
            free += 1
        at = free
        while any(at + t - turns[0] < len(check) and check[at + t - turns[0]] >= 0 for t in turns):
            at += 1
        base[node] = at - turns[0]
        more = base[node] + turns[-1] + 1 - len(check)
        base += [0] * more
        check += [-1] * more
        for turn, start, end in zip(turns, starts, [*starts[1:], high]):
            check[base[node] + turn] = node
            stack.append((base[node] + turn, start, end, depth + 1))
    return base, check


def follow(base: list[int], check: list[int], path: list[int]) -> list[int]:
    """The nodes from the root along ``path``, as far as the trie has them."""
    nodes = [0]
    for turn in path:
        to = base[nodes[-1]] + turn
        if not 0 < to < len(check) or check[to] != nodes[-1]:
            break
        nodes.append(to)
    return nodes


def common_start(a: list, b: list | None) -> int:
    """Turns that both begin with; -1 if there is no b."""
    if b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def shard_nodes(rows: list[dict], after: list[str] | None) -> pa.RecordBatch:
    """The nodes of a run of different sequences in order, with their aggregates.

    after: the sequence that follows the run.  What is counted once for a node, however many
    sequences pass it, is counted with the last of them.
    """
    dense = {key: i for i, key in enumerate(sorted({key for r in rows for key in r["path"]}))}
    paths = [[dense[key] for key in r["path"]] for r in rows]
    base, check = pack(paths)
    found: dict[int, list] = {}
    for i, (row, path) in enumerate(zip(rows, paths)):
        shared = common_start(path, paths[i + 1]) if i + 1 < len(rows) else common_start(row["path"], after)
        nodes, saved_tokens, is_leaf = follow(base, check, path), 0, shared < len(path)
        for depth, node in enumerate(nodes):
            if node not in found:
                above = found[nodes[depth - 1]][0] if depth else None
                key = hashlib.md5((above + row["path"][depth - 1]).encode()).hexdigest() if depth else ""
                found[node] = [key, above, depth, row["conv_id"], 0, 0, 0, 0, None]
        for depth in range(len(nodes) - 1, -1, -1):
            part = found[nodes[depth]]
            if depth:
                saved_tokens += row["words"][depth - 1] * (row["n_convs"] - (depth > shared))
            part[3] = min(part[3], row["conv_id"])
            part[4] += row["n_convs"]
            part[5] += depth < len(path) and depth + 1 > shared
            part[6] += is_leaf
            part[7] += saved_tokens
        found[nodes[-1]][8] = row["path_id"]
    names = [c.split()[0] for c in NODES.split(", ")]
    kinds = [pa.string(), pa.string(), *[pa.int64()] * 6, pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found.values()), kinds)], names=names)


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of every ``path_id``, joined by commas.

    Ranges of ids are joined in parallel; the hash then reads their strings one by one.
    """
    parts = ends.groupBy("path_id", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part")).agg(F.concat_ws(",", F.array_sort(F.collect_list("conv_id"))).alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, done = None, None, []
        for batch in batches:
            for path_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if path_id == key:
                    state.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = path_id, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["end", "ends_sha256"])
                done = []
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], names=["end", "ends_sha256"])

    ordered = parts.repartition("path_id").sortWithinPartitions("path_id", "part").select("path_id", "ids")
    return ordered.mapInArrow(digest, "end string, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different opening of the conversations, from the empty one on.

    turns: ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; other columns are left
    aside.  Turns follow each other by ``turn``, null first; turns with the same number by
    the digest of what they say.  Null roles and texts count as empty, and turns without a
    conv_id belong to nothing.  conversations: ``conv_id`` of all conversations, to count
    those that have no turn.  Without any conversation there is no row.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id`` that of the
    opening one turn shorter.  ``n_convs`` begin so, ``n_children`` openings are one turn
    longer, ``n_leaves`` in the subtree have none longer.  ``saved_tokens`` adds up, over the
    subtree, the words of each last turn times the conversations that repeat it.
    ``ends_sha256`` is the hash of the ascending ids, joined by commas, that end here.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("key"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("step"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.lit(None).cast(said.schema["step"].dataType).alias("step")))
    whole = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    whole = saved(whole.select("conv_id", F.col("steps.key").alias("path"), F.col("steps.words").alias("words"), F.md5(F.concat_ws(",", "steps.key")).alias("path_id")))

    paths = whole.groupBy("path_id").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("path").alias("path"), F.first("words").alias("words"))
    ordered = saved(paths.repartitionByRange("path").sortWithinPartitions("path").withColumn("shard", F.spark_partition_id()))
    firsts = sorted((r["shard"], r["path"]) for r in ordered.groupBy("shard").agg(F.min("path").alias("path")).collect())  # one for each shard
    after = {shard: path for (shard, _), (_, path) in zip(firsts, firsts[1:])}

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            if rows := batch.to_pylist():
                if held:
                    yield shard_nodes(held, rows[0]["path"])
                held = rows
        if held:
            yield shard_nodes(held, after.get(held[0]["shard"]))

    parts = ordered.mapInArrow(tries, NODES)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = saved(parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.max("path_id").alias("path_id")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ended = nodes.withColumn("end", F.coalesce("path_id", "node")).join(_hashed_ids(whole.select("path_id", "conv_id")), "end", "left")
    return ended.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def run_prefix_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """All openings of the stored conversations."""
    return prefix_nodes(read_rows(spark, folder, "conversations"))
