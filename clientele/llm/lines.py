"""Removing blocks of lines that a later document shares with an earlier one.

A block is a run of lines, blank ones aside, with enough words; the shortest ones that start or
end at each line stand for all longer ones.  They are rarer than single lines, so documents
with a block in common do overlap.  Each document meets the first holder of every block it
has, however many hold it, so it has no more partners than lines.  The two are aligned as in a
patience diff: their common blocks are dealt out into chains that rise in both documents, and
the lines of all chains are deleted from the later one.  Moved blocks only start a new chain.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import free_name, read_rows, saved, sliced, widened

#: Words that a block of shared lines must hold to be deleted.
LEAST_WORDS = 10


def blocks(text: str, least_words: int) -> list[tuple[int, int, int]]:
    """First line, number of lines and key of the shortest blocks that start or end at each line."""
    lines = [parts for parts in (line.split() for line in text.split("\n")) if parts]
    keys = [xxhash.xxh3_64_digest(" ".join(parts)) for parts in lines]
    words = [0, *accumulate(map(len, lines))]
    found = {(i, bisect_left(words, words[i] + least_words)) for i in range(len(lines))}
    start = 0
    for end in range(1, len(words)):
        while words[end] - words[start + 1] >= least_words:
            start += 1
        if words[end] - words[start] >= least_words:
            found.add((start, end))
    return [(i, end - i, xxhash.xxh3_64_intdigest(b"".join(keys[i:end])) - (1 << 63)) for i, end in sorted(found) if end < len(words)]


def _cut_into_blocks(least_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = [(doc, version, *block) for doc, version, text in zip(*(c.to_pylist() for c in batch.columns)) for block in blocks(text or "", least_words)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()))], names=["doc", "version", "start", "lines", "block"])

    return cut


def rising_chains(values: list[int]) -> list[list[int]]:
    """Indexes of ``values`` dealt out into the fewest rising chains (patience sorting)."""
    chains: list[list[int]] = []
    tops: list[int] = []  # negative last values, in ascending order
    for i, value in enumerate(values):
        at = bisect_left(tops, -value + 1)  # the chain with the largest last value below this one
        if at == len(chains):
            chains.append([])
            tops.append(0)
        chains[at].append(i)
        tops[at] = -value
    return chains


def common_lines(matches: list[tuple[int, int, int]]) -> list[int]:
    """Lines of the later document in common blocks, given as (start, start in the earlier one, lines)."""
    matches = sorted(matches)
    gone: set[int] = set()
    for chain in rising_chains([at for _, at, _ in matches]):
        for i in chain:
            gone.update(range(matches[i][0], matches[i][0] + matches[i][2]))
    return sorted(gone)


def shared_lines(docs: DataFrame, key: str, text: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc``, ``version`` (a hash of its text) and ``gone``: places, among lines that are not blank, to delete."""
    rows = docs.select(F.col(key).cast("bigint").alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text")).where("doc is not null")
    found = saved(rows.mapInArrow(_cut_into_blocks(least_words), "doc bigint, version bigint, start int, lines int, block bigint"))
    holders = found.groupBy("block").agg(F.min(F.struct("doc", "start")).alias("first"), F.max("doc").alias("last")).where("last > first.doc")
    repeats = found.join(holders, "block").where("doc > first.doc")
    pairs = repeats.groupBy("doc", "version", F.col("first.doc").alias("source")).agg(F.collect_list(F.struct("start", F.col("first.start").alias("at"), "lines")).alias("matches"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            gone = [common_lines([(m["start"], m["at"], m["lines"]) for m in matches]) for matches in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(gone, pa.list_(pa.int32()))], names=["doc", "version", "gone"])

    aligned = pairs.select("doc", "version", "matches").mapInArrow(align, "doc bigint, version bigint, gone array<int>")
    return aligned.groupBy("doc", "version").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone"))


def drop_shared_lines(docs: DataFrame, key: str, text: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the lines they share with earlier documents, and ``lines_removed``.

    key: an integer id; a document is earlier if its id is smaller.  A block of shared
    lines is deleted if it has ``least_words`` words or more; all other lines stay as they
    are, blank ones too.  A text that loses all its lines becomes empty.  Null texts stay
    null, rows without an id stay as they are, and rows with the same id are not compared
    with each other.  A column named ``lines_removed`` is replaced; all others are kept.
    """
    docs = docs.drop("lines_removed")
    doc, version, gone = (free_name(docs, name) for name in ("_doc", "_version", "_gone"))
    found = shared_lines(docs, key, text, least_words).toDF(doc, version, gone)
    joined = docs.join(found, (docs[key].cast("bigint") == F.col(doc)) & (F.xxhash64(docs[text]) == F.col(version)), "left").drop(doc, version)
    schema = widened(docs, "lines_removed int")
    at, n = docs.columns.index(text), len(docs.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts, counts = batch.column(at).to_pylist(), []
            for i, places in enumerate(batch.column(n).to_pylist()):
                counts.append(len(places or ()))
                if places:
                    drop, kept, place = set(places), [], -1
                    for line in texts[i].split("\n"):
                        place += bool(line.split())
                        if not line.split() or place not in drop:
                            kept.append(line)
                    texts[i] = "\n".join(kept) if any(map(str.strip, kept)) else ""
            columns = [*batch.columns[:n], pa.array(counts, pa.int32())]
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(cut, schema)


def run_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the lines that earlier documents hold removed."""
    docs = read_rows(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, "doc_id", "text").select("doc_id", "lines_removed", F.length("text").alias("chars_kept"), "text")
