"""Near-duplicate embeddings by counting collisions in one-dimensional projections.

Every vector is projected on many random directions.  Vectors that are close fall close
together on every line, but in the crowded middle so does everybody else; so a window centred
at a vector's value is searched only where the line is thinly filled, in its tails.  Pairs that
share two windows are compared by their cosine.  To count to two without listing all who share
one, vectors meet at pairs of lines, in whose tails they both lie.

The number of lines is set from the expected collisions of a pair that is just close enough, so
that such a pair is found with the recall asked for.  The more vectors, the further out the
tails begin: strangers then meet a vector about equally often, however many there are, and the
lines needed grow with the root of their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import read_rows, saved, spread
from clientele.llm.components import components

#: Strangers that a vector may be compared with, on average.
STRANGERS = 8
#: Lines at most, so that two of them fit in a key.
MOST_LINES = 1 << 20
SEED = 11


def _beyond(x: float) -> float:
    """The share of a normal distribution above ``x``."""
    return math.erfc(x / math.sqrt(2)) / 2


def lines_needed(cosine: float, recall: float, vectors: int) -> tuple[int, float, float]:
    """Projections, where their tails begin, and half the width of a window, for pairs at ``cosine`` to be found.

    The window holds 99.9 % of such pairs' differences.  The chance to collide in a tail is
    integrated over the normal distribution of both values; collisions are then Poisson.
    """
    expected = 2.0
    while 1 - math.exp(-expected) * (1 + expected) < recall:
        expected += 0.1
    half, tail, found = 3.3 * math.sqrt(2 * (1 - cosine)), 2.0, None
    while True:
        steps = (tail + 0.0025 + 0.005 * i for i in range(800))
        chance = sum(math.exp(-x * x / 2) / math.sqrt(2 * math.pi) * 0.005 * _beyond((tail - cosine * x) / math.sqrt(1 - cosine * cosine)) for x in steps)
        lines = math.ceil(expected / (2 * chance * 0.999))
        if lines > MOST_LINES:
            return found
        found = lines, tail, half
        if vectors * (lines * 2 * _beyond(tail) ** 2) ** 2 / 2 <= STRANGERS:
            return found
        tail += 0.05


def _meetings(classes: DataFrame, lines: int, tail: float) -> DataFrame:
    """``id``, ``place`` (two lines in whose tails the vector lies) and its values ``a`` and ``b`` there."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                if size not in directions:
                    directions[size] = np.random.default_rng(SEED).standard_normal((size, lines), np.float32)
                rows = np.nonzero(sizes == size)[0]
                for part in np.array_split(rows, -(-len(rows) // 512)):
                    unit = np.array(batch.column(1).take(pa.array(part)).flatten().to_numpy(), np.float32).reshape(len(part), size)
                    values = unit @ directions[size]
                    row, line = np.nonzero(np.abs(values) >= tail)
                    at = values[row, line]
                    more = np.searchsorted(row, row, "right") - np.arange(len(row)) - 1  # later lines of the same vector
                    first = np.repeat(np.arange(len(row)), more)
                    second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(more) - more, more)
                    side = line * 2 + (at > 0)
                    place = (int(size) << 42) + (side[first] << 21) + side[second]  # vectors of other lengths never meet
                    yield pa.RecordBatch.from_arrays([pa.array(ids[part][row[first]]), pa.array(place), pa.array(at[first]), pa.array(at[second])], names=["id", "place", "a", "b"])

    return spread(classes.select("id", "unit")).mapInArrow(project, "id bigint, place bigint, a float, b float")


def close_vectors(vectors: DataFrame, key: str, vector: str, cosine: float = 0.9, recall: float = 0.99) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    key: integer ids.  Two vectors are linked if they have the same length and their cosine
    in double precision is at least ``cosine``.  Copies are compared once and counted each.
    component_id is the smallest id that links reach, and kept tells if it is the row's own.
    Vectors that are null, empty, zero, or hold null or non-finite values link with nothing.
    """
    numbers = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(key).alias("id"), numbers.alias("v")).withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))
    usable = F.coalesce((F.col("norm") > 0) & (F.col("norm") < float("inf")) & ~F.isnan("norm"), F.lit(False))
    rows = rows.withColumn("unit", F.when(usable, F.transform("v", lambda x: x / F.col("norm")))).select("id", "unit")
    classes = saved(rows.where("unit is not null").groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")))

    lines, tail, half = lines_needed(cosine, recall, classes.count())
    here = saved(_meetings(classes, lines, tail))
    there = here.select(F.col("id").alias("other"), "place", F.col("a").alias("other_a"), F.col("b").alias("other_b"))
    in_window = (F.abs(F.col("a") - F.col("other_a")) <= half) & (F.abs(F.col("b") - F.col("other_b")) <= half)
    candidates = here.join(there, "place").where((F.col("id") < F.col("other")) & in_window).select("id", "other").distinct()

    theirs = classes.select(F.col("id").alias("other"), F.col("unit").alias("other_unit"), F.col("copies").alias("other_copies"))
    dot = F.aggregate(F.zip_with("unit", "other_unit", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    links = saved(candidates.join(classes, "id").join(theirs, "other").where(dot >= cosine).select("id", "other", "copies", "other_copies"))
    sides = F.explode(F.array(F.struct("id", F.col("other_copies").alias("n")), F.struct(F.col("other").alias("id"), F.col("copies").alias("n"))))
    counts = links.select(sides.alias("s")).groupBy("s.id").agg(F.sum("s.n").alias("near"))
    roots = components(links.select("id", "other")).withColumnRenamed("node", "id")
    grouped = classes.join(counts, "id", "left").join(roots, "id", "left").select(
        "unit", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id")
    )
    out = rows.join(grouped, "unit", "left").select("id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def run_close_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9 or more."""
    return close_vectors(read_rows(spark, folder, "embeddings"), "vec_id", "embedding")
