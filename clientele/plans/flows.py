"""Money in the ledger: where it was held, entries delivered twice, and unusual amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.dates import month_start
from clientele.functions.ledger import LEDGER_TYPES, signed_amount
from clientele.sources.sinks import read_current, replace_table
from clientele.sources.tables import Tables


def _dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` before it is grouped by them.

    Where most groups have one row, grouping each file part first saves no exchange, and
    holds nearly all rows of that part in memory: many, as Parquet files are dense.
    """
    spark = df.sparkSession
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism), *keys)


def flow_by_node_region(transactions: DataFrame, customer_nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Money in and out per calendar month and the region and node that held the account that day.

    ``level`` tells what a row adds up: a node, a region or the whole month.  An account's
    entries of one day are summed first, so a busy account meets its allocations once a day.
    Of several allocations on a day the latest start counts, then the smallest region and
    node; entries without one form the group with null ids.
    """
    amount = lambda kind: F.coalesce(F.sum(F.when(F.col("txn_type") == kind, F.col("txn_amount"))), F.lit(0)).cast("long")
    kinds = {"deposits": "deposit", "purchases": "purchase", "withdrawals": "withdrawal"}
    days = _dealt(transactions.select("customer_id", "txn_date", "txn_type", "txn_amount"), "customer_id", "txn_date").groupBy("customer_id", "txn_date").agg(*[amount(kind).alias(name) for name, kind in kinds.items()])
    held = customer_nodes.select(F.col("customer_id").alias("holder"), "start_date", "end_date", "region_id", "node_id")
    on_that_day = (F.col("holder") == F.col("customer_id")) & (F.col("start_date") <= F.col("txn_date")) & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("txn_date")))
    place = F.max(F.when(F.col("holder").isNotNull(), F.struct("start_date", (-F.col("region_id")).alias("region"), (-F.col("node_id")).alias("node"))))
    placed = _dealt(days, "customer_id").join(held, on_that_day, "left").groupBy("customer_id", "txn_date", *kinds).agg(place.alias("place"))
    accounts = placed.groupBy(
        "customer_id", month_start(F.col("txn_date")).alias("month"), (-F.col("place.region")).alias("region_id"), (-F.col("place.node")).alias("node_id")
    ).agg(*[F.sum(name).alias(name) for name in kinds])
    levels = [["month", "region_id", "node_id"], ["month", "region_id"], ["month"]]
    totals = accounts.groupingSets(levels, "month", "region_id", "node_id").agg(
        F.element_at(F.array(F.lit("node"), F.lit("region"), F.lit("month")), F.grouping("region_id") + F.grouping("node_id") + F.lit(1)).alias("level"),
        *[F.sum(name).alias(name) for name in kinds],
        F.count_distinct("customer_id").alias("customers"),
    )
    return totals.join(regions.select("region_id", "region_name"), "region_id", "left").select(
        "month", "level", "region_id", "region_name", F.col("node_id").cast("int"), *kinds,
        (F.col("deposits") - F.col("purchases") - F.col("withdrawals")).alias("net"), "customers",
    )


def store_flow_by_node_region(spark: SparkSession, root: str, path: str) -> DataFrame:
    """The money-by-region job: read the three tables, store the result at ``path``, read it back."""
    t = Tables(spark, root)
    replace_table(flow_by_node_region(t.customer_transactions, t.customer_nodes, t.regions), path)
    return read_current(spark, path)


def repeated_entries(transactions: DataFrame) -> DataFrame:
    """Entries stored more than once, equal in all but their load time.

    ``balance_effect`` is what the copies after the first add to the account's balance.
    """
    entry = ["customer_id", "txn_date", "txn_type", "txn_amount"]
    copies = _dealt(transactions.select(*entry, "loaded_at"), *entry).groupBy(*entry).agg(
        F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")
    )
    return copies.where("copies > 1").withColumn("balance_effect", (F.col("copies") - 1) * signed_amount())


def unusual_amounts(transactions: DataFrame, factor: int = 10, k: int = 4000) -> DataFrame:
    """Entries whose amount lies more than ``factor`` interquartile ranges outside their type's quartiles.

    The quartiles come from sketches of ``k`` kept values a level, which tasks fill on their own
    and merge; their rank error is below 0.1%.
    """
    counted = transactions.where(F.col("txn_type").isin(*LEDGER_TYPES) & F.col("txn_amount").isNotNull())
    sketches = counted.groupBy("txn_type").agg(F.kll_sketch_agg_bigint("txn_amount", k).alias("s"))
    quartile = lambda rank: F.kll_sketch_get_quantile_bigint("s", F.lit(rank))
    ranges = sketches.select("txn_type", quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    reach = F.lit(factor) * (F.col("q3") - F.col("q1"))
    outside = (F.col("txn_amount") > F.col("q3") + reach) | (F.col("txn_amount") < F.col("q1") - reach)
    return counted.join(F.broadcast(ranges), "txn_type").where(outside).select(*transactions.columns, "q1", "q3")  # one row a type


def run_repeated_entries(spark: SparkSession, root: str) -> DataFrame:
    return repeated_entries(Tables(spark, root).customer_transactions)


def run_unusual_amounts(spark: SparkSession, root: str) -> DataFrame:
    return unusual_amounts(Tables(spark, root).customer_transactions)
