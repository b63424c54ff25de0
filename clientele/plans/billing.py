"""Recurring billing of a subscription year.

Rules, in order:

1. Keep the year's rows whose plan is known and is neither 'trial' nor 'churn'; a plan
   begun in an earlier year is never billed.
2. Order a customer's kept rows by start date, then plan id.  A segment runs from a
   row's date to the next kept row's date, else to 31 December.  (With
   ``stop_at_churn`` the year's churn rows also end segments, so churn ends billing.)
3. A segment pays its plan's price on its start date and, unless the plan is
   'pro annual', again one month after its previous payment while that date is
   strictly before the segment's end.  The day number of a shortened month sticks:
   31 Jan, 29 Feb, 29 Mar.
4. A plan 2 or 3 payment whose preceding payment (by date, then plan id) is plan 1 is
   reduced by that plan-1 payment.
5. ``start_date`` is the payment date; ``payment_order`` is its rank by date within the
   customer, same-day payments sharing it.

Plan shape: the table is scanned with the year's date range pushed into the Parquet
filter; ``plans`` (five rows) is joined map-side.  Exact copies of a row are collapsed
into one event with a multiplicity before the per-customer window, and payments are
likewise grouped per (customer, date, plan) before ranking, so neither window ever
holds more than one row per distinct event.  Monthly due dates are generated with
array functions (no recursion, no loop), so the whole job is one DAG of built-in
operators.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clientele.operators.events import collapse_copies
from clientele.operators.schedules import monthly_schedule
from clientele.sources.sinks import read_back, write_new_table
from clientele.sources.tables import Tables

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("plan_id", T.LongType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("payment_order", T.LongType()),
])

_CREDITED_PLANS = (2, 3)
_CREDITING_PLAN = 1


def payments(subs: DataFrame, plans: DataFrame, year: int = 2020, stop_at_churn: bool = False) -> DataFrame:
    """Every payment of ``year`` (see the module rules)."""
    lo, hi = _dt.date(year, 1, 1), _dt.date(year, 12, 31)
    in_year = subs.where((F.col("start_date") >= F.lit(lo)) & (F.col("start_date") <= F.lit(hi)))
    named = in_year.join(plans.select("plan_id", "plan_name", "price"), "plan_id", "inner")
    enders = ["trial", "churn"]
    keep = ~F.col("plan_name").isin(*enders)
    if stop_at_churn:
        named = named.where(keep | (F.col("plan_name") == "churn"))
    else:
        named = named.where(keep)

    events = collapse_copies(named, ["customer_id", "start_date", "plan_id", "plan_name", "price"])
    w = Window.partitionBy("customer_id").orderBy("start_date", "plan_id")
    seg = events.withColumn("seg_end", F.coalesce(F.lead("start_date").over(w), F.lit(hi))).where(keep)

    # Earlier copies of an event end on the next copy, the same day: one payment each.
    due = F.concat(
        F.array_repeat(F.col("start_date"), (F.col("copies") - 1).cast("int")),
        monthly_schedule(F.col("start_date"), F.col("seg_end"), F.col("plan_name") != "pro annual"),
    )
    paid = seg.select("customer_id", "plan_id", "plan_name", "price", F.explode(due).alias("pay_date"))

    grouped = paid.groupBy("customer_id", "pay_date", "plan_id", "plan_name", "price").agg(
        F.count(F.lit(1)).alias("m")
    )
    by_pay = Window.partitionBy("customer_id").orderBy("pay_date", "plan_id")
    upto_day = (
        Window.partitionBy("customer_id").orderBy("pay_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_day = Window.partitionBy("customer_id", "pay_date")
    ranked = grouped.select(
        "*",
        F.lag("plan_id").over(by_pay).alias("prev_plan"),
        F.lag("price").over(by_pay).alias("prev_price"),
        (F.sum("m").over(upto_day) - F.sum("m").over(same_day) + F.lit(1)).alias("payment_order"),
    )
    credited = F.col("plan_id").isin(*_CREDITED_PLANS) & (F.col("prev_plan") == _CREDITING_PLAN)
    first_amount = F.when(credited, F.col("price") - F.col("prev_price")).otherwise(F.col("price"))
    # Only the first copy of a same-day, same-plan group follows another plan; the
    # others follow a copy of their own plan and pay the full price.
    amounts = F.concat(
        F.array(first_amount.cast("decimal(10,2)")),
        F.array_repeat(F.col("price").cast("decimal(10,2)"), (F.col("m") - 1).cast("int")),
    )
    return ranked.select(
        "customer_id",
        "plan_id",
        "plan_name",
        F.col("pay_date").alias("start_date"),
        F.explode(amounts).alias("amount"),
        F.col("payment_order").cast("long").alias("payment_order"),
    )


def monthly_revenue(subs: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    """Payments and revenue per calendar month of payment and plan name."""
    p = payments(subs, plans, year)
    return p.groupBy(F.trunc("start_date", "month").alias("month"), "plan_name").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
    )


def run_payments_until_churn(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payments(t.subscriptions, t.plans, stop_at_churn=True)


def run_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_revenue(t.subscriptions, t.plans)


def store_payments(spark: SparkSession, root: str, out: str, year: int = 2020) -> DataFrame:
    """The billing job: compute the year's payments from the tables under ``root``,
    write them as a new table at ``out`` (failing if one exists) and return the
    stored table read back."""
    t = Tables(spark, root)
    write_new_table(payments(t.subscriptions, t.plans, year), out)
    return read_back(spark, out, PAYMENTS_SCHEMA)


def cohort_revenue(subs: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    """The year's billing revenue per trial cohort (month of the subscriber's first
    trial) and calendar month of payment; subscribers without a dated trial are left
    out."""
    cohorts = (
        subs.where((F.col("plan_id") == 0) & F.col("start_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.trunc(F.min("start_date"), "month").alias("cohort_month"))
    )
    p = payments(subs, plans, year).join(cohorts, "customer_id")
    return p.groupBy("cohort_month", F.trunc("start_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("revenue")
    )


def run_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort_revenue(t.subscriptions, t.plans)
