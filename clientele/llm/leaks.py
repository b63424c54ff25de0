"""Finding benchmark items in training documents, also when they were reworded.

Documents are cut into overlapping passages.  Passages and items become vectors of the
items' terms, weighted by how rare a term is among all passages, and are projected
on the leading directions of a randomised singular value decomposition that all passages
take part in.  An item and a passage that point the same way there are compared word by
word: the longest common subsequence must cover most of the item, and enough of its
closing words, where the answer stands.  Rare words must be among those shared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import read_rows
from clientele.session import job_dir

#: Words of a block; a passage is two neighbouring blocks.
BLOCK = 32
#: Directions of the latent space.
DIRECTIONS = 128
#: Least cosine of a candidate; least shares of an item's words, and of its answer, in order.
COSINE, COVERED, ANSWERED = 0.2, 0.6, 0.5
#: Least share of the weight of an item's words: frequent words alone, found in any text, do not make a leak.
WEIGHED = 0.6
#: Share of an item's words that count as its answer.
ANSWER = 0.25
#: Bytes of benchmark text that tasks can hold; a larger benchmark is refused.
BENCHMARK_BYTES = 64 << 20
#: What a task holds in memory at once.
DOCS_AT_ONCE, WORDS_AT_ONCE, PASSAGES_AT_ONCE, COSINES_AT_ONCE = 256, 1 << 16, 1 << 13, 1 << 24
#: Marks that do not count at either end of a word, unless it has nothing else.
EDGES = bytes(b for b in range(128) if not re.match(rb"\w", bytes([b])))
MARKS_ONLY = -2


@dataclass
class Items:
    """Benchmark items as words, and what the search knows of their terms."""

    ids: list[int]
    words: list[list[int]]
    terms: dict[bytes, int]  # words without the marks around them
    n: int
    weight: np.ndarray | None = None  # inverse block frequency, above 0 for every term
    latent: np.ndarray | None = None  # terms x directions, weighted
    vectors: np.ndarray | None = None  # items x directions, of length 1


def read_items(benchmark: DataFrame, key: str, text: str) -> Items:
    """The items with a text; the others can't be found."""
    rows = benchmark.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null and trim(text) <> ''")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; search it in parts of {BENCHMARK_BYTES}")
    terms: dict[bytes, int] = {}
    ids, words = [], []
    for row in sorted(rows.collect(), key=lambda r: (r["id"], r["text"])):
        own = [w.strip(EDGES) or w for w in row["text"].encode().lower().split()]
        if own:
            ids.append(row["id"])
            words.append([terms.setdefault(w, len(terms)) for w in own])
    return Items(ids, words, terms, len(terms))


def number_words(docs: DataFrame, key: str, text: str, items: Items) -> DataFrame:
    """(``key``, ``terms``): the number of every word's term, -1 for words of no item.

    Texts are cut into words once; the rows are stored in the shared folder for all later passes.
    """
    terms = items.terms | {b"": MARKS_ONLY}

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(i, DOCS_AT_ONCE)
                cut = [t.lower().split() if t else () for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, cut)])
                words = [*chain.from_iterable(cut)]
                found = np.fromiter(map(terms.get, map(bytes.strip, words, repeat(EDGES)), repeat(-1)), np.int32, len(words))
                for at in np.flatnonzero(found == MARKS_ONLY).tolist():
                    found[at] = terms.get(words[at], -1)
                rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))
                yield pa.RecordBatch.from_arrays([part.column(0), rows], names=[key, "terms"])

    rows = docs.select(key, F.col(text).cast("binary").alias("text"))
    path = job_dir(docs.sparkSession, "leaks")
    rows.mapInArrow(numbered, f"`{key}` {docs.schema[key].dataType.simpleString()}, terms array<int>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, terms of all words, block of every word, and where each text starts; a few texts at a time."""
    for batch in batches:
        for i in range(0, batch.num_rows, DOCS_AT_ONCE):
            part = batch.slice(i, DOCS_AT_ONCE)
            sizes = part.column(1).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            first = np.cumsum(-(-sizes // BLOCK) + 1)  # a gap between texts
            first = np.concatenate([[0], first[:-1]])
            block = np.repeat(first, sizes) + (np.arange(sizes.sum()) - np.repeat(starts, sizes)) // BLOCK
            yield part.column(0), part.column(1).flatten().to_numpy(), block, starts


def _sums(values: np.ndarray, rows: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of equal ``owner``, the sum of ``values`` at its ``rows``; and the runs' owners.

    Runs are cut into pieces of a block's length.  The pieces' first rows are added up side
    by side, then their second rows, and so on; the sums of a long run's pieces likewise.
    """
    at = np.nonzero(np.diff(owner, prepend=-1))[0]
    sizes = np.diff(at, append=len(rows))
    pieces = -(-sizes // BLOCK)
    start = np.repeat(at, pieces) + BLOCK * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    length = np.minimum(BLOCK, np.repeat(at + sizes, pieces) - start)
    out = np.empty((len(start), values.shape[1]), values.dtype)
    step = WORDS_AT_ONCE // BLOCK
    for i in range(0, len(start), step):
        order = i + np.argsort(-length[i : i + step], kind="stable")
        first, longer = start[order], np.cumsum(np.bincount(length[order])[::-1])[::-1]
        part = values.take(rows[first], axis=0)
        for j in range(1, len(longer) - 1):
            part[: longer[j + 1]] += values.take(rows[first[: longer[j + 1]] + j], axis=0)
        out[order] = part
    if len(start) > len(at):
        out = _sums(out, np.arange(len(out)), np.repeat(np.arange(len(at)), pieces))[0]
    return out, owner[at]


def fit_latent(texts: DataFrame, items: Items) -> None:
    """Weigh the items' terms and span the latent space by all blocks of ``texts``, words as numbers."""
    texts = texts.select(F.lit(0), "terms")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(items.n + 1, np.int64)
        for _, terms, block, _ in _texts(batches):
            counts[-1] += np.count_nonzero(np.diff(block, prepend=-1))
            held = terms >= 0
            counts[:-1] += np.bincount(np.unique(block[held] * items.n + terms[held]) % items.n, minlength=items.n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(items.n + 1)), pa.array(counts)], names=["term", "n"])

    found = texts.mapInArrow(frequencies, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(items.n + 1)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    blocks = max(1.0, counts[-1])
    items.weight = np.log((blocks + 1) / (counts[:-1] + 0.5)).astype(np.float32)

    width = min(DIRECTIONS, items.n)
    start = np.random.default_rng(3).standard_normal((items.n, width)).astype(np.float32)
    weighted = start * items.weight[:, None]

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((items.n, width))
        for _, terms, block, _ in _texts(batches):
            held = terms >= 0
            terms, block = terms[held], block[held]
            if len(terms):
                sums, owner = _sums(weighted, terms, block)
                order = np.argsort(terms, kind="stable")
                back, term = _sums(sums, np.searchsorted(owner, block[order]), terms[order])
                out[term] += back * items.weight[term][:, None]
        used = np.nonzero(out.any(axis=1))[0]
        rows = pa.ListArray.from_arrays(pa.array(np.arange(0, len(used) * width + 1, width), pa.int32()), pa.array(out[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), rows], names=["term", "row"])

    sums = [F.sum(F.get("row", F.lit(i))).alias(f"c{i}") for i in range(width)]
    found = texts.mapInArrow(multiplied, "term bigint, row array<double>").groupBy("term").agg(*sums).toArrow()
    image = np.zeros((items.n, width))  # the passages' term products, applied to random directions
    image[found["term"].to_numpy()] = np.stack([found[f"c{i}"].to_numpy() for i in range(width)], axis=1) if width else 0
    core = start.T.astype(float) @ image
    values, axes = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-9 * max(values.max(initial=0), 1e-300)
    directions = np.linalg.svd(image @ (axes[:, good] / np.sqrt(values[good])), full_matrices=False)[0] if good.any() else np.zeros((items.n, 1))
    items.latent = (directions * items.weight[:, None]).astype(np.float32)
    vectors = np.array([items.latent[w].sum(axis=0) for w in items.words]).reshape(len(items.words), -1)
    items.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``item``."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item):
        masks[w] = masks.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    open_ = full
    for w in text:
        if m := masks.get(w):
            hit = open_ & m
            open_ = ((open_ + hit) | (open_ - hit)) & full
    return len(item) - open_.bit_count()


def telling_words(items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Terms, in order, and items: a text that holds an item has one of the item's terms here.

    These are an item's rarest words: one more than may be missing, or as many as have
    more weight than may be missing, whichever are fewer.
    """
    pairs = []
    for i, words in enumerate(items.words):
        rarest = sorted(set(words), key=lambda w: (-items.weight[w], w))
        weight = np.cumsum(items.weight[rarest], dtype=float)
        heavy = int(np.searchsorted(weight, (1 - WEIGHED) * weight[-1] + 1e-6, "right")) + 1
        pairs += [(w, i) for w in rarest[: min(heavy, int((1 - COVERED) * len(words) + 1e-9) + 1)]]
    term, item = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
    return term, item


def candidates(items: Items, terms: np.ndarray, block: np.ndarray, telling: tuple[np.ndarray, np.ndarray], reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks, in order, and the items that these or the passages starting there resemble.

    Left out are items without any of their ``telling`` words within ``reach`` blocks around.
    """
    held = terms >= 0
    if not held.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    terms, block = terms[held], block[held]
    sums, owner = _sums(items.latent, terms, block)
    low, high = np.searchsorted(telling[0], terms), np.searchsorted(telling[0], terms, "right")
    times, span = high - low, int(block[-1]) + 1
    item = telling[1][np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
    told = np.append(np.unique(item * span + np.repeat(block, times)), np.iinfo(np.int64).max)
    paired = np.nonzero(np.diff(owner) == 1)[0]
    found = []
    step = max(1, min(PASSAGES_AT_ONCE, COSINES_AT_ONCE // len(items.ids)))
    for rows, nexts in ((np.arange(len(owner)), None), (paired, paired + 1)):
        for i in range(0, len(rows), step):
            at = rows[i : i + step]
            vectors = sums[at] if nexts is None else sums[at] + sums[nexts[i : i + step]]
            vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
            row, item = np.nonzero(vectors @ items.vectors.T >= COSINE)
            place = owner[at[row]]
            near = told[np.searchsorted(told, item * span + place - reach[item])] <= item * span + place + 1 + reach[item]
            found.append(place[near] * len(items.ids) + item[near])
    return np.divmod(np.unique(np.concatenate(found)), len(items.ids))


def find_leaks(docs: DataFrame, key: str, text: str, benchmark: DataFrame, item_key: str, item_text: str) -> DataFrame:
    """``key``, ``item_id`` and ``covered`` for every benchmark item that a document holds.

    covered: the share of the item's words that the passage has in the same order.  Null
    and empty texts hold nothing, and a benchmark without texts is found nowhere.  Items of
    more than about 500 words resemble no single passage; give them in parts.
    """
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, item_id bigint, covered double"
    items = read_items(benchmark, item_key, item_text)
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    texts = number_words(docs, key, text, items)
    fit_latent(texts, items)
    items.terms = {}  # the search needs numbers only

    distinct = [frozenset(w) for w in items.words]
    needed = [len(own) - (1 - COVERED) * len(w) for own, w in zip(distinct, items.words)]
    weight = items.weight.tolist()
    weighed = [WEIGHED * sum(weight[w] for w in own) for own in distinct]
    reach = np.array([max(2, -(-len(w) // BLOCK)) for w in items.words])
    telling = telling_words(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, terms, block, starts in _texts(batches):
            place, item = candidates(items, terms, block, telling, reach)
            word = np.searchsorted(block, place)
            doc = np.searchsorted(starts, word, "right") - 1
            low = np.maximum(starts[doc], word - BLOCK * reach[item])
            high = np.minimum(np.append(starts, len(terms))[doc + 1], word + 2 * BLOCK + BLOCK * reach[item])
            best: dict[tuple[int, int], float] = {}
            last, near, seen = None, [], set()
            for i, d, *around in zip(item.tolist(), doc.tolist(), low.tolist(), high.tolist()):
                if around != last:
                    last, near = around, terms[around[0] : around[1]].tolist()
                    seen = set(near)
                shared = distinct[i] & seen
                if len(shared) < needed[i] or sum(map(weight.__getitem__, shared)) < weighed[i] - 1e-9:
                    continue  # too many of its words are missing, in whatever order
                words = items.words[i]
                covered = common_words(words, near) / len(words)
                answer = words[-max(1, round(ANSWER * len(words))) :]
                if covered >= COVERED and common_words(answer, near) >= ANSWERED * len(answer):
                    best[d, i] = max(covered, best.get((d, i), 0))
            at = sorted(best)
            columns = [keys.take(pa.array([d for d, _ in at], pa.int64())), pa.array([items.ids[i] for _, i in at], pa.int64()), pa.array([best[x] for x in at], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "item_id", "covered"])

    return texts.mapInArrow(search, schema)


def drop_leaks(docs: DataFrame, key: str, text: str, benchmark: DataFrame, item_key: str, item_text: str) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(find_leaks(docs, key, text, benchmark, item_key, item_text).select(key).distinct(), key, "left_anti")


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_rows(spark, folder, "documents"), "doc_id", "text", read_rows(spark, folder, "benchmark"), "item_id", "text")
