"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

The fingerprint's bits are cut into blocks of 2^r - 1 bits, so many that two fingerprints
within the threshold differ by one bit at most in some block.  The anchors of a block are
the words of the Hamming code of its length: a perfect covering code, in which every
value lies within one bit (the covering radius) of exactly one anchor, its own.  Every
fingerprint is copied to all anchors within the radius plus that one bit.  So two
fingerprints within the threshold meet at the own anchor of each, and only fingerprints
that share an anchor are compared, in all their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import read_rows, saved, spread
from clientele.llm.components import components

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once, to bound memory on very long texts.
COUNTED = 1 << 16
#: Fingerprints of one anchor that a task compares with each other at once.
BLOCK = 2048


def simhash(text: bytes, words: int) -> int:
    """Fingerprint of a UTF-8 text from shingles of so many words; 0 without words.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    found = text.lower().split()  # bytes: ASCII letters and white space only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    n = max(1, len(found) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = sum(np.unpackbits(hashes[i : i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for i in range(0, n, COUNTED))
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str, text: str, words: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a signed integer) of every row."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.fromiter((simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], names=["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(make, f"key {kind}, fingerprint bigint")


def _flipped(x: Column, syndrome: Column, length: int, blocks: int, block: int) -> Column:
    """The anchors of block value ``x``; place 0 stands for flipping no bit."""
    bits = F.lit([0, *(1 << k for k in range(length))])
    places = F.filter(F.sequence(F.lit(0), F.lit(length)), lambda i: i <= i.bitwiseXOR(syndrome))
    places = F.when(syndrome == 0, F.array(F.lit(0))).otherwise(places)

    def anchor(i: Column) -> Column:
        found = x.bitwiseXOR(F.get(bits, i)).bitwiseXOR(F.get(bits, i.bitwiseXOR(syndrome)))
        return F.struct((found * blocks + block).alias("anchor"), (i == 0).alias("own"))

    return F.transform(places, anchor)


def anchors(fingerprint: Column, distance: int) -> Column:
    """All (anchor, own) within reach of a fingerprint, over all blocks, as an array.

    The syndrome of a value x is the exclusive or of the places (from 1) of its set bits.
    It is 0 for code words; else flipping the bit at that place gives x's own anchor, and
    flipping any two bits whose places' exclusive or is the syndrome gives the others.
    """
    r = next(r for r in (6, 5, 4) if distance < 2 * (BITS >> r))
    length, blocks = (1 << r) - 1, BITS >> r
    out = []
    for b in range(blocks):
        x = F.shiftrightunsigned(fingerprint, b * length).bitwiseAND(F.lit((1 << length) - 1))
        places = [sum(1 << (i - 1) for i in range(1, length + 1) if i >> k & 1) for k in range(r)]
        syndrome = sum((F.bit_count(x.bitwiseAND(F.lit(m))) % 2 * (1 << k) for k, m in enumerate(places)), F.lit(0))

        out.append(_flipped(x, syndrome, length, blocks, b))
    return F.concat(*out)


def spanning_links(own: np.ndarray, near: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all of ``own`` and ``near`` within the distance, without most spare ones.

    What is linked already gets no further link, so there are no more links than values,
    however many pairs are close.
    """
    close = np.bitwise_count((own[:, None] ^ near[None, :]).view(np.uint64)) <= distance
    group, links = np.arange(len(near)), []
    for x, row in zip(own.tolist(), close):
        found, first = np.unique(group[row], return_index=True)
        links += [(x, y) for y in near[row][first].tolist() if y != x]
        if len(found) > 1:
            group[np.isin(group, found)] = found[0]
    return links


def close_fingerprints(values: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct ``fingerprint`` values within ``distance`` bits.

    An anchor with many fingerprints is compared in tiles of bounded size, spread over tasks.
    """
    copies = spread(values.select("fingerprint")).select("fingerprint", F.explode(anchors(F.col("fingerprint"), distance)).alias("at"))
    met = copies.groupBy("at.anchor").agg(F.collect_list(F.when(F.col("at.own"), F.col("fingerprint"))).alias("own"), F.collect_list("fingerprint").alias("near"))
    met = met.where((F.size("own") > 0) & (F.size("near") > 1))
    for side in ("own", "near"):
        starts = F.sequence(F.lit(0), F.floor((F.size(side) - 1) / BLOCK).cast("int"))
        met = met.withColumn("tile", F.explode(starts)).withColumn(side, F.slice(side, F.col("tile") * BLOCK + 1, F.lit(BLOCK)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = {}
            for own, near in zip(batch.column(0), batch.column(1)):
                links |= dict.fromkeys(spanning_links(own.values.to_numpy(), near.values.to_numpy(), distance))
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return spread(met.select("own", "near")).mapInArrow(compare, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, key: str, text: str, words: int = 3, distance: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    key: integer ids.  component_id is the smallest id that links reach, where documents
    are linked if their fingerprints differ in ``distance`` bits (7 at most) or fewer.  A
    text with fewer words than a shingle is one shingle; null, empty and blank texts have
    fingerprint 0 and are linked like any other.  Rows without an id get a fingerprint, and
    the group's id, but never give a group theirs unless no other row can.
    """
    found = saved(fingerprints(docs, key, text, words))
    classes = saved(found.groupBy("fingerprint").agg(F.min("key").alias("first")))
    known = classes.where("first is not null")
    links = close_fingerprints(known, distance)
    for side in ("a", "b"):
        links = links.join(known.select(F.col("fingerprint").alias(side), F.col("first").alias(f"{side}_first")), side)
    roots = components(links.select("a_first", "b_first"))
    grouped = classes.join(roots, F.col("first") == F.col("node"), "left").select("fingerprint", F.coalesce("root", "first").alias("component_id"))
    return found.join(grouped, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (as 16 hexadecimal digits) and near-duplicate group of every document."""
    groups = simhash_groups(read_rows(spark, folder, "documents"), "doc_id", "text")
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
