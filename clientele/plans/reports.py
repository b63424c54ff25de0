"""Case reports: run every analysis of a business with its default parameters and
store each result as its own table in one output folder.

A rerun replaces each table, so a report stopped midway and started again leaves the same
tables, none doubled.  The returned DataFrame lists each analysis with the number of rows
stored.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from clientele.plans import billing, ledger, loyalty, nodes
from clientele.plans import subscriptions as subs
from clientele.sources.sinks import read_current, replace_table
from clientele.sources.tables import Tables


def _store(spark: SparkSession, out: str, name: str, build: Callable[[], DataFrame]) -> tuple[str, int]:
    """Write one analysis and count the rows of the stored table (a footer-level scan)."""
    path = os.path.join(out, name)
    replace_table(build(), path)
    return name, read_current(spark, path).count()


def _run(spark: SparkSession, out: str, analyses: dict[str, Callable[[], DataFrame]], parallel: int = 4) -> DataFrame:
    """Store every analysis; independent analyses are submitted from ``parallel``
    threads so that their (often small) jobs share the cluster instead of queueing."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        counts = list(pool.map(lambda kv: _store(spark, out, *kv), analyses.items()))
    return spark.createDataFrame(counts, "analysis string, row_count long")


def loyalty_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Every purchase and loyalty analysis, stored under ``out``."""
    t = Tables(spark, root)
    p, m, mb = t.purchases, t.menu, t.members
    return _run(spark, out, {
        "loyalty_total_spend": lambda: loyalty.total_spend(p, m),
        "loyalty_visit_count": lambda: loyalty.visit_count(p),
        "loyalty_visit_days": lambda: loyalty.visit_days(p),
        "loyalty_first_items": lambda: loyalty.first_items(p, m),
        "loyalty_top_item": lambda: loyalty.top_item(p, m),
        "loyalty_favourite_items": lambda: loyalty.favourite_items(p, m),
        "loyalty_first_after_join": lambda: loyalty.first_after_join(mb, p, m),
        "loyalty_last_before_join": lambda: loyalty.last_before_join(mb, p, m),
        "loyalty_pre_join_spend": lambda: loyalty.pre_join_spend(p, m, mb),
        "loyalty_points": lambda: loyalty.points(p, m),
        "loyalty_promo_points": lambda: loyalty.promo_points(p, m, mb),
    })


def ledger_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Every allocation and ledger analysis, stored under ``out``."""
    t = Tables(spark, root)
    cn, r, tx = t.customer_nodes, t.regions, t.customer_transactions
    return _run(spark, out, {
        "nodes_unique_nodes": lambda: nodes.unique_nodes(cn),
        "nodes_rows_per_region": lambda: nodes.rows_per_region(cn, r),
        "nodes_customers_per_region": lambda: nodes.customers_per_region(cn, r),
        "nodes_avg_reallocation_days": lambda: nodes.avg_reallocation_days(cn),
        "nodes_reallocation_percentiles": lambda: nodes.reallocation_percentiles(cn, r),
        "ledger_txn_summary": lambda: ledger.txn_summary(tx),
        "ledger_avg_deposits": lambda: ledger.avg_deposits(tx),
        "ledger_monthly_active": lambda: ledger.monthly_active(tx),
        "ledger_closing_balance": lambda: ledger.closing_balance(tx),
    })


def subscriptions_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Every subscription analysis, including the year's payments, stored under ``out``."""
    t = Tables(spark, root)
    s, pl = t.subscriptions, t.plans
    return _run(spark, out, {
        "subs_journeys": lambda: subs.journeys(s, pl),
        "subs_customer_count": lambda: subs.customer_count(s),
        "subs_trials_by_month": lambda: subs.trials_by_month(s),
        "subs_events_after_year": lambda: subs.events_after_year(s, pl),
        "subs_churn_rate": lambda: subs.churn_rate(s, pl),
        "subs_post_trial_churn": lambda: subs.post_trial_churn(s, pl),
        "subs_post_trial_plans": lambda: subs.post_trial_plans(s, pl),
        "subs_plan_snapshot": lambda: subs.plan_snapshot(s, pl),
        "subs_annual_upgrades": lambda: subs.annual_upgrades(s),
        "subs_avg_days_to_annual": lambda: subs.avg_days_to_annual(s),
        "subs_days_to_annual_buckets": lambda: subs.days_to_annual_buckets(s),
        "subs_downgrades": lambda: subs.downgrades(s),
        "subs_payments": lambda: billing.payments(s, pl),
    })


def _counts_sql(parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS analysis, COUNT(*) AS row_count FROM ({sql.strip()}) q" for name, sql in parts.items()
    )


# Row counts the ledger report stores, stated from the SQL of its analyses.
LEDGER_REPORT_SQL = _counts_sql({
    "nodes_unique_nodes": nodes.UNIQUE_NODES_SQL,
    "nodes_rows_per_region": nodes.ROWS_PER_REGION_SQL,
    "nodes_customers_per_region": nodes.CUSTOMERS_PER_REGION_SQL,
    "nodes_avg_reallocation_days": nodes.AVG_REALLOCATION_DAYS_SQL,
    "nodes_reallocation_percentiles": nodes.REALLOCATION_PERCENTILES_SQL,
    "ledger_txn_summary": ledger.TXN_SUMMARY_SQL,
    "ledger_avg_deposits": ledger.AVG_DEPOSITS_SQL,
    "ledger_monthly_active": ledger.MONTHLY_ACTIVE_SQL,
    "ledger_closing_balance": ledger.CLOSING_BALANCE_SQL,
})
