"""Removing byte strings that an earlier document holds already.

Every window of ``LENGTH`` bytes belongs to one gram in it.  The place of the window's least
``STEM`` bytes by hash, modulo the number of grams in a window, is the place of its gram.  So
equal windows of different documents meet at that gram's hash, whatever surrounds them.  Grams
are long, over half a window, so that few are shared by chance however many texts there are.
Neighbouring windows of one gram form a segment.  Equal segments are settled as a whole, by
the smallest document id; for these, only hashes are exchanged.

Where the segments of one gram differ, as at the ends of a long match, the text around the gram
follows.  A run-length index of these texts is built: the windows in the order of what follows
their first byte, as in a Burrows-Wheeler transform, with one entry for each run of the same
byte before the same text, and the smallest document of the run as its sample.  The segments
are then streamed through the index from right to left, and each window is marked whose run
has a smaller document.

Whole texts are exchanged once, compressed, to meet what was found in them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from clientele.llm.common import free_name, read_rows, sliced, widened

LENGTH, STEM = 50, 5
FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64, for texts of up to 2**bits bytes."""
    inverse = pow(FACTOR, -1, 1 << 64)
    return tuple(np.insert(np.cumprod(np.full(1 << bits, f, np.uint64), dtype=np.uint64), 0, np.uint64(1)) for f in (FACTOR, inverse))


BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


class Hashed:
    """Hashes of any part of a text, from sums over its start."""

    def __init__(self, text: bytes):
        data = BYTES[np.frombuffer(text, np.uint8)]
        powers, self.inverse = _powers(max(17, len(text).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers[: len(data)])])

    def parts(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return (found ^ found >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)

    def segments(self, length: int) -> tuple[np.ndarray, ...]:
        """First window, number of windows, gram hash and content hash of every segment."""
        n, grams = len(self.sums) - 1, (length - STEM + 2) // 2  # grams in a window
        at = np.arange(max(0, n - STEM + 1))
        least = self.parts(at, at + STEM)
        width, size = length - STEM + 1, 1
        while size < width:  # the leftmost least stem of ever wider windows
            shift = min(size, width - size)
            left = least[:-shift] <= least[shift:]
            least, at = np.where(left, least[:-shift], least[shift:]), np.where(left, at[:-shift], at[shift:])
            size += shift
        window = np.arange(len(at))
        at = window + (at - window) % grams
        start = np.flatnonzero(np.diff(at, prepend=-1))
        windows = np.diff(start, append=len(at))
        content = self.parts(start, start + windows + length - 1) + (at[start] - start).astype(np.uint64)
        return start, windows, self.parts(at[start], at[start] + length - grams + 1), content


def _bytes_of(values: np.ndarray, width: int) -> bytes:
    """The ``width`` low bytes of unsigned numbers, all lowest bytes first."""
    return values.view(np.uint8).reshape(len(values), -1)[:, :width].T.tobytes()


def _numbers_of(data: bytes, width: int) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return wide.view(np.int64).ravel()


#: Bytes kept of a segment's gram hash (its bucket tells more of it), content hash, start, number of windows and document.
WIDTHS = (4, 5, 4, 1, 8)
SEGMENTS = "bucket int, segments binary"
#: Parts of a bucket whose texts are compared one after another.
PARTS = 16


def _packed(columns: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row per bucket of the gram hash, the first column, with the segments that fall in it."""
    bucket = ((columns[0] >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    columns = [c[order] for c in columns]
    found, first = np.unique(bucket[order], return_index=True)
    rows = [b"".join(_bytes_of(c[low:high], w) for c, w in zip(columns, WIDTHS)) for low, high in zip(first, [*first[1:], len(order)])]
    return pa.RecordBatch.from_arrays([pa.array(found), pa.array(rows, pa.binary())], names=["bucket", "segments"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """gram with its bucket, content, start, windows and doc of all segments of a partition."""
    parts = []
    for batch in batches:
        for bucket, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            data, at, columns = data.as_py(), 0, []
            n = len(data) // sum(WIDTHS)
            for width in WIDTHS:
                columns.append(_numbers_of(data[at : at + width * n], width))
                at += width * n
            columns[0] |= bucket << 40
            parts.append([*columns[:2], *(c.astype(np.int32) for c in columns[2:4]), columns[4]])
    return [np.concatenate(c) for c in zip(*parts)]


def _first_holders(keys: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by keys and document, the smallest document of each row's keys, and where keys begin."""
    order = np.lexsort([docs, *reversed(keys)])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[order][1:] != k[order][:-1]
    return order, docs[order][np.flatnonzero(new)][np.cumsum(new) - 1], new


def _marks(doc: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))], names=["doc", "start", "windows"])


class RunIndex:
    """Which windows of ``length`` bytes some texts hold, and the smallest document of each.

    Windows stand in the order of the bytes after their first one.  Equal first bytes before
    the same text make a run; only runs are kept, each with its smallest document and the
    place of the window's own start, from which the next window to the left is found.
    """

    def __init__(self, texts: list[bytes], docs: np.ndarray, length: int):
        self.rest = length - 1
        sizes = np.array([len(t) for t in texts]) - self.rest + 1  # starts of what may follow a first byte
        data = np.frombuffer(b"".join(texts), np.uint8)
        first = np.cumsum(sizes + self.rest - 1) - sizes - self.rest + 1
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        follows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, self.rest)[at]).view(f"S{self.rest}").ravel()
        self.texts, place = np.unique(follows, return_inverse=True)
        last = np.cumsum(sizes) - 1
        left = np.delete(np.arange(len(at)), last)  # starts of whole windows
        runs = place[left + 1] << 8 | data[at[left]]
        order = np.lexsort([np.repeat(docs, sizes - 1), runs])
        begins = np.flatnonzero(np.diff(runs[order], prepend=-1))
        self.runs, self.smallest, self.own = runs[order][begins], np.repeat(docs, sizes - 1)[order][begins], place[left][order][begins]
        self.texts = self.texts[ends := np.unique(place[last])]  # texts are entered at their ends only
        self.ends = ends

    def stream(self, texts: list[bytes]) -> np.ndarray:
        """The smallest document of every window, a row for each text, from its last window to its first.

        Only texts that the index holds can be streamed.  Rows of shorter texts end in the largest number.
        """
        found = np.full((len(texts), max(map(len, texts)) - self.rest), np.iinfo(np.int64).max)
        sizes = np.array([len(t) for t in texts]) - self.rest
        who = np.arange(len(texts))
        place = self.ends[np.searchsorted(self.texts, np.array([t[-self.rest :] for t in texts], f"S{self.rest}"))]
        data, end = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes + self.rest)
        for step in range(found.shape[1]):
            who, place = who[go := sizes[who] > step], place[go]
            run = np.searchsorted(self.runs, place << 8 | data[end[who] - self.rest - 1 - step])
            found[who, step], place = self.smallest[run], self.own[run]
        return found


def compressed(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the column ``text`` compressed, for an exchange of whole texts."""
    at, schema = docs.columns.index(text), StructType([StructField(f.name, BinaryType()) if f.name == text else f for f in docs.schema.fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            packed = pa.array([zlib.compress(t.as_buffer(), 1) if t.is_valid else None for t in batch.column(at)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], packed, *batch.columns[at + 1 :]], names=schema.names)

    return docs.mapInArrow(pack, schema)


def repeated_windows(docs: DataFrame, packed: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of windows (``doc``, ``start``, ``windows``) that a smaller document holds as well.

    docs: an integer id and a text.  packed: the same rows, :func:`compressed`.
    """
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.sparkSession.sparkContext.defaultParallelism)
    key, text = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2000):
            found = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if doc is not None and value.is_valid and len(data := value.as_py().encode()) >= length:
                    start, windows, gram, content = Hashed(data).segments(length)
                    found.append((gram, content, start, windows, np.full(len(start), doc, np.int64)))
            if found:
                yield _packed([np.concatenate(c) for c in zip(*found)], buckets)

    def settled(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        """gram, doc, start and windows of segments, whether all go, and whether their windows are open."""
        if not (columns := _gathered(batches)):
            return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, bool),) * 2
        gram, content, start, windows, doc = columns
        order, first, new = _first_holders([gram, content], doc)
        gram, doc, start, windows = gram[order], doc[order], start[order], windows[order]
        kinds = np.flatnonzero(new)
        same = gram[kinds][1:] == gram[kinds][:-1]
        differs = np.append(same, False) | np.insert(same, 0, False)
        return gram, doc, start, windows, doc > first, (doc == first) & differs[np.cumsum(new) - 1]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, doc, start, windows, gone, _ = settled(batches)
        yield _marks(doc[gone], start[gone], windows[gone])

    def mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, doc, start, windows, _, open_ = settled(batches)
        yield pa.RecordBatch.from_arrays([pa.array(c[open_]) for c in (doc, start, windows, (gram >> 40) * PARTS + gram % PARTS)], names=["doc", "start", "windows", "bucket"])

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts of open segments."""
        for batch in sliced(batches):
            rows = []
            for doc, value, parts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if parts.is_valid:
                    data = zlib.decompress(value.as_py())
                    rows += [(p["bucket"], doc, p["start"], data[p["start"] : p["start"] + p["windows"] + length - 1]) for p in parts.as_py()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["bucket", "doc", "start", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("bucket", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("piece", pa.binary())]))
        buckets = table.column("bucket").to_numpy()
        order = np.argsort(buckets, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            if len(rows):
                yield from compare_part(table.take(rows))

    def compare_part(table: pa.Table) -> Iterator[pa.RecordBatch]:
        doc, start, pieces = table.column("doc").to_numpy(), table.column("start").to_numpy(), table.column("piece").to_pylist()
        holders: dict[bytes, int] = {}
        for piece, holder in zip(pieces, doc.tolist()):
            holders[piece] = min(holder, holders.get(piece, holder))
        index = RunIndex(list(holders), np.array(list(holders.values())), length)
        for i in range(0, len(pieces), 100_000):
            part = slice(i, i + 100_000)
            row, step = np.nonzero(index.stream(pieces[part]) < doc[part, None])
            new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(step, prepend=-1) != 1))
            size, row = np.diff(new, append=len(row)), row[new]
            last = start[part][row] + np.array([len(p) for p in pieces[part]])[row] - length - step[new]  # steps go left
            yield _marks(doc[part][row], last - size + 1, size)

    runs = "doc bigint, start int, windows int"
    segments = docs.mapInArrow(cut, SEGMENTS).repartitionById(buckets, "bucket")
    parts = segments.mapInArrow(mixed, "doc bigint, start int, windows int, bucket bigint").groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "bucket")).alias("parts"))
    texts = packed.join(parts, F.col(key) == F.col("doc"), "left").select(key, text, "parts")  # joined as the result is, so that texts are exchanged once
    pieces = texts.mapInArrow(around, "bucket bigint, doc bigint, start bigint, piece binary").repartitionById(buckets, F.col("bucket").cast("int"))
    return segments.mapInArrow(whole, runs).unionByName(pieces.mapInArrow(compare, runs))


def drop_repeats(docs: DataFrame, key: str, text: str, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) for each text.

    Every byte goes that lies in a string of ``length`` bytes which also starts in a document
    with a smaller ``key``, an integer id; overlaps count, and matches never cross documents.
    What stays is joined.  Null and empty texts have no bytes; rows without an id stay whole.
    Columns of those four names are replaced; all others are kept.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    doc, gone = free_name(docs, "_doc"), free_name(docs, "_gone")
    packed = compressed(docs, text)
    marks = repeated_windows(docs.select(key, text), packed.select(key, text), length).groupBy(F.col("doc").alias(doc)).agg(F.collect_list(F.col("start") * F.lit(length).cast("long") + F.col("windows") - 1).alias(gone))  # small to exchange
    joined = packed.join(marks, F.col(key) == F.col(doc), "left").drop(doc)
    schema, at, n = widened(docs, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"), docs.columns.index(text), len(docs.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            out, texts = [], [zlib.decompress(t.as_py()) if t.is_valid else None for t in batch.column(at)]
            for whole, parts in zip(texts, batch.column(n)):
                data = whole or b""
                if not parts.is_valid:
                    out.append((len(data), 0, 0, data))
                    continue
                start, more = np.divmod(parts.values.to_numpy(), length)
                cover = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + more + length, minlength=len(data) + 1)
                covered = np.cumsum(cover)[: len(data)] > 0
                kept = np.frombuffer(data, np.uint8)[~covered].tobytes()
                out.append((len(data), int(covered.sum()), int((np.diff(covered.astype(np.int8), prepend=0) == 1).sum()), kept))
            if out:
                more = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1 : n], *more], names=schema.names)

    return joined.mapInArrow(cut, schema)


def run_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat 50 bytes or more of an earlier one, and what stays."""
    found = drop_repeats(read_rows(spark, folder, "documents").select("doc_id", "text"), "doc_id", "text")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
