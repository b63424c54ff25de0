"""Scoring texts with a class-based bigram model.

Every word of the training texts has one class.  Exchange clustering moves frequent words,
those that make up a stated share of all words, between classes as long as the likelihood
of the word pairs rises.  The words are spread over the tasks; each task moves its own words one by
one against its own copy of the class table, and the tables are made anew after each
sweep.  All rarer words then go to the class that makes their places in the texts most likely.

A word's probability is that of its class after the class before it, times that of the
word in its class.  Rarer words count as one class when they come before a word.

Counts cover all training texts, and the number of words grows with them.  Only words above a
share of the whole travel to the tasks, so never more than one over that share; all
others stay in a table and are joined to the words of the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import read_rows, saved

#: Least share of all training words for a word that is moved between classes, and for one that tasks hold.
MOVED_SHARE, HELD_SHARE = 1e-5, 1e-6
CLASSES = 40
SWEEPS = 6
#: A sweep that raises the likelihood by a smaller part than this is the last.
LEAST_GAIN = 1e-3
ADDED = 0.1
#: Distinct words, or words in a row, that a task counts before it hands them on.
COUNTED = 400_000
CODED = 1 << 22
#: Stands for the end of a text; no word has white space in it.
END = b"\n"


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or b"").lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the one binary column of ``texts``, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def handed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
                seen[END] += 1
                if len(seen) > COUNTED:
                    yield handed_on()
        yield handed_on()

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, index: dict[bytes, int]) -> DataFrame:
    """``left``, ``right`` and ``n``: how often a word follows another; a text begins after an end.

    Words are given by their number in ``index``, all others by the number after the last.
    """
    other = len(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def handed_on() -> pa.RecordBatch:
            pair, n = np.unique(np.concatenate(held or [np.empty(0, np.int64)]), return_counts=True)
            held.clear()
            left, right = np.divmod(pair, other + 1)
            return pa.RecordBatch.from_arrays([pa.array(left, pa.int32()), pa.array(right, pa.int32()), pa.array(n, pa.int64())], names=["left", "right", "n"])

        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                at = np.fromiter(map(index.get, words, repeat(other)), np.int64, len(words))
                held.append(np.append(index[END], at) * (other + 1) + np.append(at, index[END]))
                size += len(at) + 1
                if size > CODED:
                    yield handed_on()
                    size = 0
        yield handed_on()

    return texts.mapInArrow(count, "left int, right int, n bigint").groupBy("left", "right").agg(F.sum("n").alias("n"))


def xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(table: np.ndarray) -> float:
    """What the log likelihood of all pairs owes to the classes, given how often each class follows each."""
    return float(xlogx(table).sum() - xlogx(table.sum(0)).sum() - xlogx(table.sum(1)).sum())


def move_words(word: np.ndarray, other: np.ndarray, after: np.ndarray, n: np.ndarray, label: np.ndarray, table: np.ndarray) -> None:
    """Move each of ``word`` to the class that raises the likelihood most; changes ``label`` and ``table``.

    A row says that ``other`` stands n times after the word or, where ``after`` is false,
    before it.  The last class takes no part.
    """
    size = len(table)
    order = np.argsort(word, kind="stable")
    word, other, after, n = word[order], other[order], after[order], n[order].astype(float)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(word)]):
        u = int(word[low])
        old, near, times, follows = label[u], other[low:high], n[low:high], after[low:high]
        own = near == u
        twice = times[own & follows].sum()  # the word beside itself
        times = np.where(own, 0, times)
        sides = np.bincount(label[near] + size * follows, times, 2 * size)
        before, behind = sides[:size], sides[size:]
        table[old] -= behind
        table[:, old] -= before
        table[old, old] -= twice
        rows, columns, inside = table.sum(1), table.sum(0), np.diag(table)
        now = xlogx(table)
        gain = (xlogx(table + behind) - now).sum(1) + (xlogx(table + before[:, None]) - now).sum(0)
        gain += xlogx(inside + behind + before + twice) + xlogx(inside) - xlogx(inside + behind) - xlogx(inside + before)
        gain -= xlogx(rows + behind.sum() + twice) - xlogx(rows) + xlogx(columns + before.sum() + twice) - xlogx(columns)
        new = int(np.argmax(gain[:-1]))
        new = new if gain[new] > gain[old] + 1e-9 else old
        table[new] += behind
        table[:, new] += before
        table[new, new] += twice
        label[u] = new


def class_table(pairs: DataFrame, label: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(classes * classes)
        for batch in batches:
            left, right, n = (c.to_numpy() for c in batch.columns)
            seen += np.bincount(label[left] * classes + label[right], n, classes * classes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], names=["cell", "n"])

    found = pairs.mapInArrow(count, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(classes * classes)
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(classes, classes)


def exchange(pairs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each of so many words, numbered by frequency, and how often each class follows each.

    The number after the last word stands for all rarer words; these have the last class.
    """
    label = np.append(np.arange(words) % CLASSES, CLASSES)
    table = class_table(pairs, label, CLASSES + 1)
    behind = pairs.select(F.col("left").alias("word"), F.col("right").alias("other"), F.lit(True).alias("after"), "n")
    before = pairs.select(F.col("right").alias("word"), F.col("left").alias("other"), F.lit(False).alias("after"), "n")
    sides = saved(behind.union(before).where(F.col("word") < words).repartition("word"))
    for _ in range(SWEEPS):

        def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if held := [b for b in batches if b.num_rows]:
                own_label, own_table = label.copy(), table.copy()
                columns = [c.to_numpy() for c in pa.Table.from_batches(held).columns]
                move_words(*columns, own_label, own_table)
                own = np.unique(columns[0])
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(own_label[own], pa.int32())], names=["word", "label"])

        moved = sides.mapInArrow(sweep, "word int, label int").toArrow()
        new = label.copy()
        new[moved["word"].to_numpy()] = moved["label"].to_numpy()
        new_table = class_table(pairs, new, CLASSES + 1)
        gain = likelihood(new_table) - likelihood(table)
        if gain <= 0:  # moves that were good alone were bad together
            break
        label, table = new, new_table
        if gain < LEAST_GAIN * abs(likelihood(table)):
            break
    return label, table


def after_class(table: np.ndarray) -> np.ndarray:
    """Smoothed probability of each class but the last after each class; next to none for empty classes."""
    steps = table[:, :-1]
    share = steps.sum(0) / max(steps.sum(), 1)
    return np.maximum((steps + 5 * share) / (steps.sum(1, keepdims=True) + 5), 1e-300)


def place_words(texts: DataFrame, index: dict[bytes, int], label: np.ndarray, table: np.ndarray) -> DataFrame:
    """``word``, ``n``, ``label`` and ``uses`` (times after each class) of all words that ``index`` lacks."""
    other = len(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def handed_on() -> pa.RecordBatch:
            word, before = zip(*seen) if seen else ((), ())
            out = pa.RecordBatch.from_arrays([pa.array(word, pa.binary()), pa.array(before, pa.int32()), pa.array(seen.values(), pa.int64())], names=["word", "before", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                at = np.fromiter(map(index.get, words, repeat(other)), np.int64, len(words))
                rare = np.flatnonzero(at == other)
                before = label[np.append(index[END], at)[rare]]
                seen.update(zip(map(words.__getitem__, rare.tolist()), before.tolist()))
                if len(seen) > COUNTED:
                    yield handed_on()
        yield handed_on()

    fit = np.log(after_class(table)) - np.log(table[:, :-1].sum(0) + ADDED)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = batch.column(2)
            if batch.num_rows:
                flat, starts = uses.flatten(), uses.offsets.to_numpy()[:-1] - uses.offsets[0].as_py()
                scores = np.add.reduceat(fit[flat.field(0).to_numpy()] * flat.field(1).to_numpy()[:, None], starts)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores.argmax(1), pa.int32())], names=["word", "n", "uses", "label"])

    counted = texts.mapInArrow(count, "word binary, before int, n bigint").groupBy("word", "before").agg(F.sum("n").alias("n"))
    words = counted.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("before", "n")).alias("uses"))
    return words.mapInArrow(place, "word binary, n bigint, uses array<struct<before: int, n: bigint>>, label int")


@dataclass
class ClassModel:
    """What a task needs to score texts; the words that it does not hold are in a table."""

    index: dict[bytes, int]  # words that tasks hold
    counts: np.ndarray  # of these words
    label: np.ndarray  # class of each
    before: np.ndarray  # its class when it stands before another word; one more for words not held
    step: np.ndarray  # log10 probability of a class after a class, over the count of its words
    total: int
    distinct: int


def fit_classes(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of the one binary column of ``texts``, and the words that tasks do not hold."""
    vocabulary = saved(count_words(texts))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = vocabulary.where((F.col("n") >= total * MOVED_SHARE) | (F.col("word") == F.lit(END))).toArrow()
    moved = dict(sorted(zip(top["word"].to_pylist(), top["n"].to_pylist()), key=lambda w: (-w[1], w[0]))) or {END: 0}
    index = {w: i for i, w in enumerate(moved)}
    label, table = exchange(saved(count_pairs(texts, index)), len(index))

    placed = saved(place_words(texts, index, label, table))
    uses = placed.select("label", F.explode("uses").alias("u")).groupBy("u.before", "label").agg(F.sum("u.n").alias("n")).collect()
    for row in uses:
        table[row["before"], row["label"]] += row["n"]
    held = placed.where(F.col("n") >= total * HELD_SHARE).select("word", "n", "label").toArrow()
    words = [*moved, *held["word"].to_pylist()]
    counts = np.append([*moved.values()], held["n"].to_numpy())
    step = np.log10(after_class(table)) - np.log10(np.maximum(table[:, :-1].sum(0), 1))
    before = np.append(label[:-1], np.full(len(words) - len(moved) + 1, CLASSES))
    model = ClassModel({w: i for i, w in enumerate(words)}, counts, np.append(label[:-1], held["label"].to_numpy()), before, step, total, distinct)
    return model, placed.where(F.col("n") < total * HELD_SHARE).select("word", "n", "label")


def score_texts(docs: DataFrame, key: str, text: str, held_out: Column) -> DataFrame:
    """``key``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from the rows that are not held out and scores all.  Each text's
    tokens are its words and one end.  n_known counts those seen in training and
    train_tokens all of the training text.  base_score is the text's log10 probability by
    word frequencies alone, score that by classes; both give a word that training has not seen the
    same probability.  Null and empty texts have only an end.
    """
    rows = docs.select(F.col(key).alias("key"), held_out.alias("held_out"), F.col(text).cast("binary").alias("text"))
    model, rare = fit_classes(rows.where(~F.col("held_out")).select("text"))
    floor = float(np.log10(model.total + ADDED * (model.distinct + 1)))
    unseen = float(np.log10(ADDED)) - floor
    seen = float(np.log10(max(model.total + ADDED * model.distinct, ADDED))) - floor  # what is left for all other words
    kind = docs.schema[key].dataType.simpleString()
    other = pa.list_(pa.struct([("word", pa.binary()), ("before", pa.int32()), ("times", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_count = np.log10(model.counts + ADDED) - floor
        in_class = np.log10(np.maximum(model.counts, 1)) + seen
        end, size = model.index[END], len(model.counts)
        for batch in batches:
            out = []
            for t in batch.column(2):
                words = [*words_of(t.as_py()), END]
                at = np.fromiter(map(model.index.get, words, repeat(size)), np.int64, len(words))
                before = model.before[np.append(end, at[:-1])]
                known, rest = at < size, np.flatnonzero(at == size)
                at = at[known]
                path = model.step[before[known], model.label[at]] + in_class[at] if model.total else np.zeros(len(at))
                others = Counter(zip(map(words.__getitem__, rest.tolist()), before[rest].tolist()))
                out.append((len(words), int((model.counts[at] > 0).sum()), by_count[at].sum(), path.sum(), [(w, b, n) for (w, b), n in others.items()]))
            if out:
                columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64(), pa.float64(), other))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["key", "held_out", "n_tokens", "n_known", "base", "path", "others"])

    schema = f"key {kind}, held_out boolean, n_tokens bigint, n_known bigint, base double, path double, others array<struct<word: binary, before: int, times: int>>"
    scored = saved(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    words = scored.select("row", F.explode("others").alias("o")).select("row", "o.word", "o.before", "o.times")
    step = F.get(F.lit(model.step.ravel().tolist()), F.col("before") * CLASSES + F.col("label"))
    joined = words.join(rare, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + ADDED) - floor)).alias("by_count"),
        F.sum(F.col("times") * F.coalesce(step + F.log10("n") + seen, F.lit(unseen))).alias("by_class"),
    )
    return scored.drop("others").join(joined, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("by_count", F.lit(0.0))).alias("base_score"), (F.col("path") + F.coalesce("by_class", F.lit(0.0))).alias("score"),
    )


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(read_rows(spark, folder, "documents"), "doc_id", "text", held_out)
