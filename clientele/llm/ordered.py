"""Fingerprints that follow the order of a text: Order MinHash.

The k-mers of a text are numbered by their occurrence, so that repeats count.  For each
element of the fingerprint, hashing picks the few least of them; these k-mers, put back in text
order, are hashed together.  Two texts agree on an element if they share those k-mers
in the same order, which becomes less likely with every edit between them, moves included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import read_rows, sliced, widened

#: Code points of a k-mer, a power of two; k-mers that make one element of a fingerprint.
K, PICKED = 8, 2
#: Elements of a fingerprint, as a power of two.
BITS = 6
ELEMENTS = 1 << BITS
#: Hex digits of one element.
DIGITS = 4
FACTOR, ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Stands before the start of a text, K - 1 times.
EDGE = "\U0010ffff" * (K - 1)
#: Hashes made at a time over several rounds for short texts; code points worked on side by side.
AT_ONCE, CHARS_AT_ONCE = 1024, 100_000
#: K-mers looked at for each element of a long text, where PICKED are needed.
SOUGHT = 12


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * ODD
    return x ^ x >> np.uint64(29)


def kmers(texts: list[str]) -> np.ndarray:
    """A hash of the K code points that end at each place of each text, with a mark before its start."""
    sizes = np.array([len(t) for t in texts])
    codes = np.frombuffer("".join(EDGE + t for t in texts).encode("utf-32-le"), np.uint32)
    found, size, factor = codes.astype(np.uint64), 1, int(FACTOR)
    while size < K:
        found = found[:-size] * np.uint64(factor) + found[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    return _mixed(found[np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)) * (K - 1), sizes)])


def occurrences(found: np.ndarray) -> np.ndarray:
    """How many equal values stand before each value."""
    ordered = np.sort(found)
    repeated, number = np.zeros(1 << 16, bool), np.zeros(len(found), np.uint64)
    repeated[(ordered[1:][ordered[1:] == ordered[:-1]] & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(repeated[(found & np.uint64(0xFFFF)).astype(np.int64)])  # few values are repeated
    order = maybe[np.argsort(found[maybe], kind="stable")]
    start = np.flatnonzero(np.diff(found[order], prepend=~found[order[:1]]))
    number[order] = np.arange(len(order)) - np.repeat(start, np.diff(start, append=len(order)))
    return number


def least_places(values: np.ndarray) -> np.ndarray:
    """For each element the places of its PICKED least values; a single one counts twice.

    Instead of hashing every k-mer with every function, each round hashes it once, for an
    element that the hash names; values of later rounds are larger.  Rounds go on until all
    elements have their k-mers, the last ones in turn for every element.  Long texts need one.
    """
    n, picked, done = len(values), min(PICKED, len(values)), 0
    keys, places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    while True:
        rounds = np.arange(done, min(2 * ELEMENTS, done + max(1, AT_ONCE // n)), dtype=np.uint64)[:, None]
        done += len(rounds)
        hashed = _mixed(values + rounds * FACTOR)
        element = np.where(rounds < ELEMENTS, hashed >> np.uint64(64 - BITS), rounds - np.uint64(ELEMENTS))
        key = element << np.uint64(64 - BITS) | rounds << np.uint64(63 - 2 * BITS) | hashed << np.uint64(BITS) >> np.uint64(2 * BITS + 1)
        keys, places = np.concatenate([keys, key.ravel()]), np.concatenate([places, np.tile(np.arange(n), len(rounds))])
        order = np.argsort(keys)
        element, at = (keys[order] >> np.uint64(64 - BITS)).astype(np.int64), places[order]
        if done > 1:  # a k-mer counts once for an element
            first = np.sort(np.unique(element * n + at, return_index=True)[1])
            element, at = element[first], at[first]
        start = np.searchsorted(element, np.arange(ELEMENTS + 1))
        if done == 2 * ELEMENTS or np.diff(start).min() >= picked:
            return at[start[:-1, None] + np.arange(PICKED) % picked]


def _fingerprints(texts: list[str]) -> list[str]:
    """Fingerprints of texts that are not empty, worked out side by side."""
    sizes = np.array([len(t) for t in texts])
    found, ends = kmers(texts), np.cumsum(sizes)
    values = _mixed(found + occurrences(found ^ np.repeat(_mixed(np.arange(len(texts), dtype=np.uint64)), sizes)) * ODD)
    # The first round of least_places, for all texts at once and for small values only.
    hashed = _mixed(values)
    most = np.minimum(SOUGHT * ELEMENTS / sizes, 1) * float((1 << 64) - (1 << 12))
    small = np.flatnonzero(hashed << np.uint64(BITS) <= np.repeat(most.astype(np.uint64), sizes))
    row = np.searchsorted(ends, small, "right") << BITS | (hashed[small] >> np.uint64(64 - BITS)).astype(np.int64)
    order = np.lexsort([hashed[small], row])
    start = np.searchsorted(row[order], np.arange(len(texts) * ELEMENTS + 1))
    places = small[order[np.minimum(start[:-1, None] + np.arange(PICKED), len(order) - 1)]] if len(order) else np.zeros((len(texts) * ELEMENTS, PICKED), np.int64)
    for i in np.flatnonzero((np.diff(start) < PICKED).reshape(-1, ELEMENTS).any(1)):
        places[i * ELEMENTS : (i + 1) * ELEMENTS] = least_places(values[ends[i] - sizes[i] : ends[i]]) + ends[i] - sizes[i]
    element = np.zeros(len(places), np.uint64)
    for at in np.sort(places, axis=1).T:  # back in text order
        element = _mixed(element * FACTOR + found[at])
    digits = (element >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()
    return [digits[i : i + DIGITS * ELEMENTS] for i in range(0, len(digits), DIGITS * ELEMENTS)]


def fingerprints(texts: list[str | None]) -> list[str]:
    """ELEMENTS numbers in hex digits for each text; only zeros for a null or empty one."""
    found, group, size = ["0" * (DIGITS * ELEMENTS)] * len(texts), [], 0
    for i, text in enumerate([*texts, None]):
        if group and (i == len(texts) or size + len(text or "") > CHARS_AT_ONCE):
            for j, digits in zip(group, _fingerprints([texts[j] for j in group])):
                found[j] = digits
            group, size = [], 0
        if text:
            group.append(i)
            size += len(text)
    return found


def likeness(a: Column, b: Column) -> Column:
    """The share of elements, 0 to 1, on which two fingerprints agree; null if one is null."""
    same = F.aggregate(F.sequence(F.lit(0), F.lit(ELEMENTS - 1)), F.lit(0), lambda n, i: n + (F.substr(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substr(b, i * DIGITS + 1, F.lit(DIGITS))).cast("int"))
    return same / F.lit(float(ELEMENTS))


def add_fingerprints(docs: DataFrame, **texts: str) -> DataFrame:
    """``docs`` with a fingerprint column for each text column, as in ``fingerprint="text"``.

    Equal texts have equal fingerprints; a null text counts as empty.  Rows keep their order
    and partitions.  Columns with the new names are replaced.
    """
    docs = docs.drop(*(name for name in texts if name not in texts.values()))
    schema, at = widened(docs, ", ".join(f"`{name}` string" for name in texts)), [docs.columns.index(c) for c in texts.values()]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            more = [pa.array(fingerprints(batch.column(i).to_pylist()), pa.string()) for i in at]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=schema.names)

    return docs.mapInArrow(add, schema)


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all stored documents."""
    docs = read_rows(spark, folder, "documents").select("doc_id", "text")
    return add_fingerprints(docs, fingerprint="text").drop("text")
