"""How long subscribers stay, and which ways their plans take."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clientele.sources.tables import Tables


def survival_curve(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Share of subscribers still subscribed after each number of days at which someone churned.

    Subscribers who have not churned count as at risk for as long as they were observed, up
    to the table's latest date.  Those whose first plan is churn are left out; what follows
    the first churn does not matter.
    """
    dated = subs.where(F.col("start_date").isNotNull())
    marked = dated.join(plans.select("plan_id", (F.col("plan_name") == "churn").alias("is_churn")), "plan_id", "left")
    each = marked.groupBy("customer_id").agg(
        F.min(F.struct("start_date", "plan_id", "is_churn")).alias("first"), F.min(F.when(F.col("is_churn"), F.col("start_date"))).alias("churn_date")
    ).where("NOT coalesce(first.is_churn, false)")
    length = F.datediff(F.coalesce("churn_date", F.lit(dated.agg(F.max("start_date")).first()[0]).cast("date")), F.col("first.start_date"))
    # At most one row for each number of days is left for the two windows.
    lengths = each.groupBy(length.alias("days")).agg(F.count(F.lit(1)).alias("subscribers"), F.count("churn_date").alias("churned"))
    longer, shorter = (Window.orderBy(o).rowsBetween(Window.unboundedPreceding, 0) for o in (F.desc("days"), F.asc("days")))
    at_risk = lengths.withColumn("at_risk", F.sum("subscribers").over(longer)).where("churned > 0")
    return at_risk.select("days", "at_risk", "churned", F.product(1 - F.col("churned") / F.col("at_risk")).over(shorter).alias("survival"))


def journey_pattern(subs: DataFrame, plan_ids: Sequence[int] = (1, 2, 4), limits: Sequence[int] = (365, 180)) -> DataFrame:
    """Subscribers whose plan changes match ``plan_ids`` in order, with at most ``limits`` days from step to step.

    Other changes may lie between.  Of a subscriber's matches the one that ends first counts,
    and of these the one that begins last.  Each step keeps one row for every subscriber and
    day: the latest beginning that leads there.
    """
    dated = subs.where(F.col("start_date").isNotNull()).select("customer_id", "plan_id", F.col("start_date").alias("day")).distinct()
    step = lambda plan: dated.where(F.col("plan_id") == plan).select("customer_id", "day")
    reached = step(plan_ids[0]).withColumn("begin", F.col("day"))
    for plan, limit in zip(plan_ids[1:], limits, strict=True):
        before = reached.select(F.col("customer_id").alias("who"), F.col("day").alias("previous"), "begin")
        in_time = (F.col("who") == F.col("customer_id")) & (F.col("previous") < F.col("day")) & (F.date_add("previous", limit) >= F.col("day"))
        reached = step(plan).join(before, in_time).groupBy("customer_id", "day").agg(F.max("begin").alias("begin"))
    first = reached.groupBy("customer_id").agg(F.min(F.struct("day", "begin")).alias("match"))
    return first.select("customer_id", F.col("match.begin").alias("start_date"), F.col("match.day").alias("end_date"))


def run_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return survival_curve(t.subscriptions, t.plans)


def run_journey_pattern(spark: SparkSession, root: str) -> DataFrame:
    return journey_pattern(Tables(spark, root).subscriptions)
