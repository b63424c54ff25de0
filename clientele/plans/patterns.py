"""Patterns in what customers buy: baskets, sequences over time, and mistyped card ids."""

from __future__ import annotations

import math
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.plans.ingest import WHITE_SPACE
from clientele.session import checkpointed
from clientele.sources.tables import Tables


def _named_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct (card, day, product name); purchases without a card or a known product are left out."""
    known = purchases.where(F.col("customer_id").isNotNull()).join(menu.select("product_id", "product_name"), "product_id")
    return known.select("customer_id", "order_date", "product_name").distinct()


def _support(share: float, total: int) -> float:
    """A share that only counts from the least whole number on can reach, whatever is rounded on the way."""
    least = max(1, math.ceil(Fraction(str(share)) * total))
    return (least - 0.5) / total


def frequent_baskets(purchases: DataFrame, menu: DataFrame, min_share: float = 0.0001) -> DataFrame:
    """Sets of two or more product names that stand in at least ``min_share`` of all baskets.

    A basket is what one card bought on one day.  The sets are found with a frequent-pattern
    tree, whose branches are dealt out by product, so no pairs are made from baskets.
    ``lift`` is the set's share divided by the product of its names' own shares.
    """
    baskets = checkpointed(_named_purchases(purchases, menu).groupBy("customer_id", "order_date").agg(F.collect_list("product_name").alias("items")).select("items"))
    if not (total := baskets.count()):
        return purchases.sparkSession.createDataFrame([], "products array<string>, baskets bigint, lift double")
    found = checkpointed(FPGrowth(itemsCol="items", minSupport=_support(min_share, total)).fit(baskets).freqItemsets)
    shares = found.where(F.size("items") == 1).select(F.col("items")[0].alias("name"), (F.col("freq") / F.lit(total)).alias("share"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("products"), F.col("freq").alias("baskets"))
    each = sets.select("products", "baskets", F.explode("products").alias("name")).join(shares, "name")
    return each.groupBy("products", "baskets").agg(F.product("share").alias("expected")).select(
        "products", "baskets", (F.col("baskets") / F.lit(total) / F.col("expected")).alias("lift")
    )


def purchase_sequences(purchases: DataFrame, menu: DataFrame, min_share: float = 0.3) -> DataFrame:
    """Product names that at least ``min_share`` of all cards bought one after another, on different days.

    Other purchases may lie between.  Sequences of two or more names are found by growing
    frequent beginnings and looking only at what their followers bought later.
    """
    days = _named_purchases(purchases, menu).groupBy("customer_id", "order_date").agg(F.collect_list("product_name").alias("names"))
    histories = days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("order_date", "names"))).alias("days"))
    sequences = checkpointed(histories.select(F.col("days.names").alias("sequence")))
    if not (total := sequences.count()):
        return purchases.sparkSession.createDataFrame([], "products array<string>, customers bigint")
    longest = sequences.agg(F.max(F.size("sequence"))).first()[0]
    found = PrefixSpan(minSupport=_support(min_share, total), maxPatternLength=longest * 2).findFrequentSequentialPatterns(sequences)
    one_a_day = found.where((F.size("sequence") > 1) & F.forall("sequence", lambda names: F.size(names) == 1))
    return one_a_day.select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers"))


def _card(c: Column | str) -> Column:
    """A card id without white space around it and with capital letters."""
    return F.translate(F.btrim(c, F.lit(WHITE_SPACE)), ascii_lowercase, ascii_uppercase)


def _one_left_out(c: str) -> Column:
    """An id and all that remains of it without one character."""
    without = F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.concat(F.substr(F.col(c), F.lit(1), i - 1), F.substr(F.col(c), i + 1)))
    return F.explode(F.array_distinct(F.concat(F.array(c), without)))


def card_id_matches(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Cards that no member has, with the members whose id is one typing error away.

    Two ids that differ by one character agree once that character is left out, so only ids
    that share such a remainder are compared.  ``items`` and ``member_items`` count the
    purchase rows of both.
    """
    items = purchases.groupBy(_card("customer_id").alias("card_id")).agg(F.count(F.lit(1)).alias("items")).where("card_id <> ''")
    known = members.select(_card("customer_id").alias("member_id")).where("member_id <> ''").distinct()
    unclaimed = items.join(known, F.col("card_id") == F.col("member_id"), "left_anti")
    near = unclaimed.select("card_id", "items", _one_left_out("card_id").alias("rest")).join(known.select("member_id", _one_left_out("member_id").alias("rest")), "rest")
    pairs = near.where(F.levenshtein("card_id", "member_id") == 1).select("card_id", "member_id", "items").distinct()
    bought = items.select(F.col("card_id").alias("member_id"), F.col("items").alias("member_items"))
    return pairs.join(bought, "member_id", "left").select("card_id", "member_id", "items", F.coalesce("member_items", F.lit(0)).alias("member_items"))


def run_frequent_baskets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return frequent_baskets(t.purchases, t.menu)


def run_purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchase_sequences(t.purchases, t.menu)


def run_card_id_matches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return card_id_matches(t.purchases, t.members)
