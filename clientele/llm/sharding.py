"""Shards of nearly equal bytes, cut at sampled splitters of a sort key.

Records are ordered by a key and cut into shards that hold equal shares of all bytes.
No task ever sorts or sums everything: a sample of keys, drawn in proportion to size,
gives splitters that cut the key space into ranges of about equal bytes.  Ranges that
turn out overfull are subdivided by splitters of their own.  Exact totals per range give
each range its place on the line of all bytes, and a running sum inside the range gives
each record its own place, hence its shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm.common import free_name, read_rows, saved

#: Bytes that a record takes besides its text.
RECORD_BYTES = 8
#: Keys drawn per range; more make ranges more even.
DRAWS_PER_RANGE = 24
#: A range with more than this many times the mean share of bytes or rows is subdivided.
OVERFULL = 3.0
#: Rows that a range may hold on average before more ranges are made.
ROWS_PER_RANGE = 500_000
#: Rounds of subdividing; each cuts every overfull range into pieces of about the mean.
MOST_CUTS = 4


def _table(rows: list[tuple]) -> Column:
    """An array of structs of integers as one literal."""
    return F.expr("array(" + ", ".join(f"struct({', '.join(f"bigint('{x}')" for x in row)})" for row in rows) + ")")


def _range_of(order: Column, splitters: list[tuple]) -> Column:
    """Number of ``splitters`` (sorted) at or below ``order``, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = _table(splitters)
    widths = F.lit([1 << b for b in reversed(range(len(splitters).bit_length()))])

    def step(low: Column, width: Column) -> Column:
        return F.when((low + width <= len(splitters)) & (F.get(bounds, low + width - 1) <= order), low + width).otherwise(low)

    return F.aggregate(widths, F.lit(0), step)


def _drawn(rows: DataFrame, order: str, size: str, at: Column, totals: dict[int, int], parts: dict[int, int]) -> list[tuple]:
    """Splitters that cut each range of ``parts`` into that many pieces of about equal bytes.

    A row is drawn with a chance in proportion to its size; quantiles of the drawn keys
    are then quantiles of the bytes.  totals: the bytes of each range.
    """
    rate = F.expr("map(" + ", ".join(f"{r}, {DRAWS_PER_RANGE * n / totals[r]!r}D" for r, n in parts.items()) + ")")[F.col("_range")]
    dice = F.pmod(F.xxhash64(F.lit("draw"), F.col(order)), F.lit(1 << 40)) / float(1 << 40)
    picked = rows.select(order, size, at.alias("_range")).where(F.col("_range").isin(list(parts))).where(dice < rate * F.col(size))
    keys: dict[int, list[tuple]] = {}
    for row in picked.groupBy("_range").agg(F.sort_array(F.collect_list(order)).alias("keys")).toLocalIterator():
        keys[row["_range"]] = [tuple(k) for k in row["keys"]]
    return [k[len(k) * i // parts[r]] for r, k in keys.items() for i in range(1, parts[r])]


def assign_shards(records: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """``records`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    key: an integer column; shards hold consecutive keys.  size: a column of positive
    bytes.  Every shard's bytes differ from an equal share by the size of one record at
    most.  Null keys come first.  Equal keys are ordered by a hash of the whole record,
    and exact repeats at random, so a key that a third of all records share is split like
    any other.  An empty table gives an empty result.  Columns named ``shard`` or ``slot``
    are replaced; all others are kept.
    """
    records = records.drop("shard", "slot")
    order, span = free_name(records, "_order"), free_name(records, "_range")
    columns = [F.col(f"`{c}`") for c, kind in records.dtypes if not kind.startswith("map")]
    place = F.struct(F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63))), F.xxhash64(*columns), (F.rand(7) * (1 << 40)).cast("bigint"))
    rows = saved(records.withColumn(order, place))
    count, total = rows.agg(F.count("*"), F.sum(size)).first()
    if not count:
        return records.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("bigint")})

    wanted = max(8 * shards, math.ceil(count / ROWS_PER_RANGE))
    splitters = sorted({*_drawn(rows, order, size, F.lit(0), {0: total}, {0: wanted})})
    for _ in range(MOST_CUTS):
        at = _range_of(F.col(order), splitters)
        ranges = {r["at"]: r for r in rows.groupBy(at.alias("at")).agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).collect()}
        fill = {r: max(x["bytes"] / total, x["rows"] / count) * wanted for r, x in ranges.items() if x["rows"] > 1}
        if not (over := {r: math.ceil(x) for r, x in fill.items() if x > OVERFULL}):
            break
        more = {*splitters, *_drawn(rows, order, size, at, {r: ranges[r]["bytes"] for r in over}, over)}
        if len(more) == len(splitters):
            break
        splitters = sorted(more)
    at = _range_of(F.col(order), splitters)
    ranges = {r["at"]: r for r in rows.groupBy(at.alias("at")).agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).collect()}

    starts, bytes_before, rows_before = [], 0, 0
    for r in range(len(splitters) + 1):
        starts.append((bytes_before, rows_before))
        if r in ranges:
            bytes_before, rows_before = bytes_before + ranges[r]["bytes"], rows_before + ranges[r]["rows"]
    start = F.get(_table(starts), F.col(span))
    inside = Window.partitionBy(span).orderBy(order)
    before = F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(size)
    middle = start["col1"] + before + F.col(size) / 2
    placed = (
        rows.withColumn(span, at)
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int"))
        .withColumn("slot", start["col2"] + F.row_number().over(inside) - 1)
    )
    first = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("slot").alias("first")).collect()}
    firsts = F.get(_table([(first.get(s, 0),) for s in range(shards)]), F.col("shard"))["col1"]
    return placed.withColumn("slot", F.col("slot") - firsts).drop(order, span)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Store assigned records as one folder per shard, in slot order across its files."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def run_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with a checksum of each text."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    documents = read_rows(spark, folder, "documents").select(
        "doc_id", (F.length(text) + RECORD_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(documents, "doc_id", "size", 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
