"""Dense integer ids for arbitrary keys, assigned without a driver-side dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def dense_index(df: DataFrame, key: str, out: str = "idx", buckets: int = 4096) -> DataFrame:
    """One row per distinct ``key`` with ``out`` = a dense id in 0 .. n-1.

    Keys are hashed into ``buckets``; each key's position within its bucket comes from
    a window per bucket, and each bucket's offset from a running total over the
    ``buckets`` per-bucket counts (a fixed number of rows).  Unlike a label
    dictionary, nothing proportional to the number of keys is held in one place.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(key), F.lit(buckets))
    )
    pos = keys.withColumn("_i", F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1)
    sizes = keys.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_o")
    )
    return pos.join(F.broadcast(offsets), "_b").select(
        key, (F.coalesce(F.col("_o"), F.lit(0)) + F.col("_i")).cast("int").alias(out)
    )
