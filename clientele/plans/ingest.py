"""Ingestion: read raw rows with their declared schema, validate, quarantine, store.

Each job splits its input into valid rows (written as the clean table) and
invalid rows (written, as stored, with a ``reason`` column to a quarantine table).  The
reason is the first failed check in a fixed order.  Dimension lookups (menu, regions,
plans) are small joins done map-side.  A rerun
replaces both tables, so a job stopped midway and started again leaves each row once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.sources.sinks import read_current, replace_table
from clientele.sources.tables import Tables

# Characters with Unicode's White_Space property.  U+00A0 (no-break space) has it,
# U+200B (zero-width space) has not.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def normalise_type(c: Column) -> Column:
    """Trim Unicode white space at both ends and lower-case."""
    return F.lower(F.btrim(c, F.lit(WHITE_SPACE)))


def _split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def _flag(dim: DataFrame, key: str) -> DataFrame:
    return dim.select(key, F.lit(True).alias("_known")).distinct()


def check_transactions(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) ledger rows; valid rows carry the normalised type."""
    t = normalise_type(F.col("txn_type"))
    reason = F.when(
        t.isNull() | ~t.isin("deposit", "purchase", "withdrawal"), F.lit("bad type")
    ).when(F.col("txn_amount").isNull() | (F.col("txn_amount") <= 0), F.lit("bad amount"))
    valid, bad = _split(transactions, reason)
    return valid.withColumn("txn_type", normalise_type(F.col("txn_type"))), bad


NORMALISED_TRANSACTIONS_SQL = r"""
WITH n AS (
  SELECT *, LOWER(REGEXP_REPLACE(txn_type, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS t
  FROM customer_transactions
)
SELECT customer_id, txn_date, t AS txn_type, txn_amount, loaded_at FROM n
WHERE t IN ('deposit', 'purchase', 'withdrawal') AND txn_amount > 0
"""


def check_purchases(purchases: DataFrame, menu: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) purchase rows: the product must be known to the menu."""
    j = purchases.join(_flag(menu, "product_id"), "product_id", "left")
    reason = F.when(F.col("product_id").isNull(), F.lit("null product")).when(
        F.col("_known").isNull(), F.lit("unknown product")
    )
    valid, bad = _split(j, reason)
    cols = ["customer_id", "order_date", "product_id", "loaded_at"]
    return valid.select(*cols), bad.select(*cols, "reason")


VALID_PURCHASES_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, p.loaded_at
FROM purchases p JOIN menu m ON p.product_id = m.product_id
"""


def check_customer_nodes(customer_nodes: DataFrame, regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid, quarantined) allocation rows."""
    j = customer_nodes.join(_flag(regions, "region_id"), "region_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown region"))
        .when(F.col("end_date").isNull(), F.lit("no end"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("end before start"))
    )
    valid, bad = _split(j, reason)
    cols = ["customer_id", "region_id", "node_id", "start_date", "end_date"]
    return valid.select(*cols).distinct(), bad.select(*cols, "reason")


VALID_CUSTOMER_NODES_SQL = """
SELECT DISTINCT c.customer_id, c.region_id, c.node_id, c.start_date, c.end_date
FROM customer_nodes c JOIN regions r ON c.region_id = r.region_id
WHERE c.end_date IS NOT NULL AND c.end_date >= c.start_date
"""


def check_subscriptions(subs: DataFrame, plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per valid change, quarantined) plan rows; copies keep the earliest load."""
    j = subs.join(_flag(plans, "plan_id"), "plan_id", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown plan")).when(
        F.col("start_date").isNull(), F.lit("no date")
    )
    valid, bad = _split(j, reason)
    once = valid.groupBy("customer_id", "plan_id", "start_date").agg(F.min("loaded_at").alias("loaded_at"))
    return once, bad.select("customer_id", "plan_id", "start_date", "loaded_at", "reason")


VALID_SUBSCRIPTIONS_SQL = """
SELECT s.customer_id, s.plan_id, s.start_date, MIN(s.loaded_at) AS loaded_at
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE s.start_date IS NOT NULL
GROUP BY s.customer_id, s.plan_id, s.start_date
"""


def _store(spark: SparkSession, raw: DataFrame, check: Callable[..., tuple[DataFrame, DataFrame]], dims: Sequence[DataFrame], out: str, name: str) -> DataFrame:
    """Check the raw rows and write both outputs; the input is scanned once and kept meanwhile."""
    clean, raw = os.path.join(out, name), raw.persist()
    try:
        valid, bad = check(raw, *dims)
        replace_table(bad, os.path.join(out, f"{name}_quarantine"))
        replace_table(valid, clean)
    finally:
        raw.unpersist()
    return read_current(spark, clean)


def ingest_transactions(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Validate the ledger under ``root``; store clean and quarantined rows under ``out``."""
    return _store(spark, Tables(spark, root).customer_transactions, check_transactions, [], out, "customer_transactions")


def ingest_purchases(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Validate purchases against the menu; store clean and quarantined rows under ``out``."""
    t = Tables(spark, root)
    return _store(spark, t.purchases, check_purchases, [t.menu], out, "purchases")


def ingest_customer_nodes(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Validate allocations; store distinct clean rows and quarantined rows under ``out``."""
    t = Tables(spark, root)
    return _store(spark, t.customer_nodes, check_customer_nodes, [t.regions], out, "customer_nodes")


def ingest_subscriptions(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Validate plan changes; store each valid change once and quarantined rows under ``out``."""
    t = Tables(spark, root)
    return _store(spark, t.subscriptions, check_subscriptions, [t.plans], out, "subscriptions")


def check_members(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per repaired card id, quarantined records without an id).

    Ids keyed by hand lose white space at both ends and get capital letters, as on cards.
    The earliest join date counts; ``records`` tells how many records an id had.
    """
    repaired = F.translate(F.btrim("customer_id", F.lit(WHITE_SPACE)), ascii_lowercase, ascii_uppercase)
    no_id = F.when(F.coalesce(repaired, F.lit("")) == "", F.lit("no id"))
    valid, bad = _split(members, no_id)
    once = valid.groupBy(repaired.alias("customer_id")).agg(F.min("join_date").alias("join_date"), F.count(F.lit(1)).alias("records"))
    return once, bad


REPAIRED_MEMBERS_SQL = r"""
WITH n AS (
  SELECT UPPER(REGEXP_REPLACE(customer_id, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS customer_id, join_date FROM members
)
SELECT customer_id, MIN(join_date) AS join_date, COUNT(*) AS records FROM n WHERE customer_id <> '' GROUP BY customer_id
"""


def ingest_members(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Repair card ids of members; store each member once and quarantined records under ``out``."""
    return _store(spark, Tables(spark, root).members, check_members, [], out, "members")
