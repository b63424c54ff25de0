"""Grouping the spellings of a word: each rare word with the common word it is a slip of.

Every word is a path in a trie whose levels count its letters, group by group.  A word one
letter away has one letter too many in some group, one too few in some group, or both, and
no other difference.  So a depth-first search that may spend one surplus and one deficit
reaches all such words, and only the words at its leaves are compared letter by letter.

The top of the trie deals the words out: words with the same length and first counts form a
shard, and each word also visits the shards within its budget.  The deeper the top, the
smaller the shards; it is made as deep as the vocabulary needs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.common import lower_ascii, saved

#: Letters that have a group of their own, common ones first, so that the top of the trie divides well.
SINGLE = "etaoinsrhldcumfpgwybvkxjqz"
#: All groups: those, and six for all other letters, by code point.
GROUPS = len(SINGLE) + 6
#: Words a shard may hold before the top of the trie is made deeper.
SHARD_WORDS = 20_000
#: Words below which a branch of the trie is not divided further.
LEAF_WORDS = 48
#: Different words counted in memory before they are passed on.
HELD_WORDS = 400_000
#: Maximal runs of Latin letters, as a pattern with its least length.
LETTERS = "[A-Za-zÀ-ÿ]{%d,}"


def count_words(docs: DataFrame, text: str, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(``word``, ``n``): runs of Latin letters, A to Z in lower case, and how often they occur."""
    pattern = re.compile(LETTERS % least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        packed = lambda: pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                held.update(pattern.findall(lower_ascii(value.as_py() or "")))
                if len(held) > HELD_WORDS:
                    yield packed()
                    held.clear()
        yield packed()

    counted = docs.select(text).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_matrix(words: list[str]) -> np.ndarray:
    """Code points of each word in a row, with zeros after the shorter ones."""
    table = np.array(words, dtype=np.str_).view(np.uint32).reshape(len(words), -1)
    return table.astype(np.uint8) if table.max(initial=0) <= 0xFF else table


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How many letters of each group every word has."""
    group = np.arange(0x110000 if letters.size and letters.max() > 0xFF else 0x100) % (GROUPS - len(SINGLE)) + len(SINGLE)
    group[[ord(c) for c in SINGLE]] = np.arange(len(SINGLE))
    counts = np.zeros((len(letters), GROUPS), np.int16)
    for column in letters.T:
        there = np.flatnonzero(column)
        counts[there, group[column[there]]] += 1
    return counts


def unary(counts: np.ndarray) -> np.ndarray:
    """Each count as that many ones among four bits, in two rows of 64-bit numbers; higher ones as four."""
    bits = ((1 << np.minimum(counts, 4).astype(np.uint64)) - 1).reshape(len(counts), 2, -1)
    return np.bitwise_or.reduce(bits << np.arange(0, 64, 4, dtype=np.uint64), 2).T.copy()


def one_letter_apart(letters: np.ndarray, sizes: np.ndarray, short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether one letter put in or replaced turns each word of ``short`` into that of ``long``.

    short, long: rows of ``letters``; a word of long is as long as its partner or one letter longer.
    """
    near, same = np.zeros(len(short), bool), sizes[short] == sizes[long]
    near[same] = np.count_nonzero(letters[short[same]] != letters[long[same]], axis=1) == 1
    a, b = letters[short[~same]], letters[long[~same]]
    ahead = np.logical_and.accumulate(a[:, :-1] == b[:, :-1], axis=1)
    behind = np.logical_and.accumulate((a[:, :-1] == b[:, 1:])[:, ::-1], axis=1)
    near[~same] = np.count_nonzero(ahead, axis=1) + np.count_nonzero(behind, axis=1) >= letters.shape[1] - 1
    return near


def search_trie(stored: np.ndarray, asked: np.ndarray, deficit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (stored word, asked word) whose letter counts differ by the budget at most.

    stored: counts in ascending order of rows; asked: the counts of searching words;
    deficit: letters of its own that each of them may miss in a stored word.  A surplus of
    one is allowed to all.  Each branch is entered once, with all words that can reach it.
    """
    kept, sought = unary(stored), unary(asked)
    stack = [(0, len(stored), 0, np.arange(len(asked)), np.ones(len(asked), np.int8), deficit.astype(np.int8))]
    while stack:
        low, high, level, who, more, less = stack.pop()
        if not len(who):
            continue
        if high - low <= LEAF_WORDS or level == GROUPS:
            step = max(1, LEAF_WORDS * 10_000 // (high - low))
            for i in range(0, len(who), step):
                part = who[i : i + step]
                surplus = sum(np.bitwise_count(k[low:high, None] & ~s[part]) for k, s in zip(kept, sought))
                owed = sum(np.bitwise_count(~k[low:high, None] & s[part]) for k, s in zip(kept, sought))
                word, by = np.nonzero((surplus <= 1) & (owed <= deficit[part]))
                yield word + low, part[by]
            continue
        ends = [low, *(np.flatnonzero(np.diff(stored[low:high, level])) + low + 1), high]
        for start, end in zip(ends, ends[1:]):
            gap = stored[start, level] - asked[who, level]
            left, owed = more - np.maximum(gap, 0), less - np.maximum(-gap, 0)
            go = (left >= 0) & (owed >= 0)
            stack.append((start, end, level + 1, who[go], left[go], owed[go]))


def _reached(counts: np.ndarray, length: int, depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and first counts of all shards that may hold a word one letter away, for each word.

    Only longer words and those of the same length are sought; each pair is found once.
    """
    plus, none = np.eye(depth, dtype=np.int16), np.zeros((1, depth), np.int16)
    for gap in (*none, *plus):
        yield length + 1, counts + gap
    moved = (plus[:, None] - plus[None]).reshape(-1, depth)[~np.eye(depth, dtype=bool).ravel()]
    for gap in (*none, *plus, *-plus, *moved):
        yield length, counts + gap


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``n_near``, ``best``) for words that have others one letter away.

    words: (``word``, ``n``), each word once.  best: the commonest of its near words, as
    (minus its count, word); of equal counts the word that comes first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.char.str_len(names := np.array(batch.column(0).to_pylist(), dtype=object).astype(np.str_)) if batch.num_rows else np.zeros(0, int)
            vectors = [None] * batch.num_rows
            for length in np.unique(lengths):  # one very long word does not widen the others
                rows = np.flatnonzero(lengths == length)
                for row, vector in zip(rows, letter_counts(letter_matrix(names[rows].tolist()))):
                    vectors[row] = vector.astype(">i2").tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths, pa.int32()), pa.array(vectors, pa.binary())], names=["word", "n", "length", "counts"])

    counted = saved(words.select("word", "n").mapInArrow(count, "word string, n bigint, length int, counts binary"))
    top = lambda depth: F.substring("counts", 1, 2 * depth)
    depth = 2
    while depth < GROUPS // 2 and (counted.groupBy("length", top(depth)).count().agg(F.max("count")).first()[0] or 0) > SHARD_WORDS:
        depth += 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n, length, counts = batch.columns
            length, first = length.to_numpy(), np.array([c[: 2 * depth] for c in counts.to_pylist()], dtype=f"S{2 * depth}")
            own = np.frombuffer(first.tobytes(), ">i2").reshape(-1, depth).astype(np.int16)
            for i, (size, shard) in enumerate([(length, own), *_reached(own, length, depth)]):
                rows = np.flatnonzero((shard >= 0).all(1) & (shard.sum(1) <= size))
                keys = [k.tobytes() for k in shard[rows].astype(">i2")]
                yield pa.RecordBatch.from_arrays([pa.array(size[rows], pa.int32()), pa.array(keys, pa.binary()), word.take(pa.array(rows)), n.take(pa.array(rows)), pa.array(np.full(len(rows), i == 0))], names=["length", "shard", "word", "n", "stored"])

    def compare(table: pa.Table) -> pa.Table:
        stored, length = table.column("stored").to_numpy(), table.column("length")[0].as_py()
        names, n = np.array(table.column("word").to_pylist(), dtype=object), table.column("n").to_numpy()
        found = []
        if stored.any() and not stored.all():
            letters, sizes = letter_matrix(names.tolist()), np.array([len(w) for w in names])
            counts, here, asking = letter_counts(letters), np.flatnonzero(stored), np.flatnonzero(~stored)
            here = here[np.lexsort(counts[here].T[::-1])]
            for word, by in search_trie(counts[here], counts[asking], sizes[asking] == length):
                word, by = here[word], asking[by]
                keep = one_letter_apart(letters, sizes, by, word)
                word, by = word[keep], by[keep]
                twice = (sizes[word] == sizes[by]) & (names[word] < names[by])  # the other of the two asks as well
                found += [(word[~twice], by[~twice])]
        if not found:
            return pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()), "less": pa.array([], pa.int64()), "near": pa.array([], pa.string())})
        a, b = (np.concatenate(x) for x in zip(*found))
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        rank = np.empty(len(names), int)
        rank[np.argsort(names, kind="stable")] = np.arange(len(names))
        order = np.lexsort([rank[b], -n[b], a])
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        return pa.table({"word": pa.array(names[a[first]], pa.string()), "n_near": pa.array(np.diff(first, append=len(a)), pa.int64()), "less": pa.array(-n[b[first]], pa.int64()), "near": pa.array(names[b[first]], pa.string())})

    visits = counted.mapInArrow(visit, "length int, shard binary, word string, n bigint, stored boolean")
    found = visits.groupBy("length", "shard").applyInArrow(compare, "word string, n_near bigint, less bigint, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``) from (``word``, ``form``): the word at the end of each chain of forms."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:  # every pass doubles the steps taken
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, text: str, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the texts with the form it is a slip of, and the last form of that chain.

    Words are runs of at least ``least_letters`` Latin letters that occur ``least_count``
    times or more.  Two words are near if one letter put in, left out or replaced turns one
    into the other.  A word's ``form`` is its commonest near word (the first in code-point
    order of several), if that is at least ``ratio`` times as common, else null; ``root`` is
    reached by following forms, or the word itself.  ``n``, ``n_near`` and ``form_n`` hold
    the word's count, its near words and the form's count.  Null and empty texts have no
    words, repeated rows count again, and an empty table gives no rows.
    """
    words = saved(count_words(docs, text, least_letters, least_count))
    near = words.join(near_words(words), "word", "left")
    is_slip = -F.col("best.less") >= ratio * F.col("n")
    known = saved(near.select("word", F.when(is_slip, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_slip, -F.col("best.less")).alias("form_n")))
    roots = last_forms(known.where("form is not null").select("word", "form"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
