"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` that is not the least of its component.

    links: two columns of integers, in any order and with repeats.  In each pass every node
    passes the least neighbour it knows to its larger neighbours, then to its smaller ones,
    until all hang on the least node of their component.  The number of links never grows,
    and it takes about as many passes as the logarithm of the longest chain.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = saved(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct())
    state = None
    while True:
        sides = F.explode(F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("other")), F.struct(F.col("low").alias("node"), F.col("high").alias("other"))))
        both = links.select(sides.alias("s")).select("s.*")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        up = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        ends = F.explode(F.array("high", "low"))
        links = saved(up.join(least, "high").select(ends.alias("high"), F.col("least").alias("low")).where("high > low").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
