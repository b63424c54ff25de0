"""Runners over a data folder for the jobs that store their results.

Each takes ``(spark, root)``, where ``root`` holds the input tables, writes below a new
folder of the cluster's shared folder (``spark.checkpoint.dir``, see
:func:`clientele.session.job_dir`) and returns the stored result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clientele.plans import billing, flows, ingest, ledger, loyalty, nodes, reports, subscriptions
from clientele.session import job_dir
from clientele.sources.tables import Tables, table_files
from clientele.streaming import jobs


def run_payments(spark: SparkSession, root: str) -> DataFrame:
    return billing.store_payments(spark, root, os.path.join(job_dir(spark, "payments"), "payments"))


def run_customer_statement(spark: SparkSession, root: str) -> DataFrame:
    return ledger.store_customer_statement(spark, root, os.path.join(job_dir(spark, "statement"), "statement"))


def run_region_summary(spark: SparkSession, root: str) -> DataFrame:
    return nodes.store_region_summary(spark, root, os.path.join(job_dir(spark, "region_summary"), "summary"))


def run_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.store_customer_profile(spark, root, os.path.join(job_dir(spark, "profile"), "profile"))


def run_restated_balances(spark: SparkSession, root: str) -> DataFrame:
    return ledger.store_restated_balances(spark, root, os.path.join(job_dir(spark, "restated"), "balances"))


def run_flow_by_node_region(spark: SparkSession, root: str) -> DataFrame:
    return flows.store_flow_by_node_region(spark, root, os.path.join(job_dir(spark, "flow"), "flow"))


def run_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.store_monthly_sales(spark, root, os.path.join(job_dir(spark, "sales"), "sales"))


def run_recurring_revenue(spark: SparkSession, root: str) -> DataFrame:
    return subscriptions.store_recurring_revenue(spark, root, os.path.join(job_dir(spark, "revenue"), "revenue"))


def run_ingest_members(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_members(spark, root, job_dir(spark, "ingest_members"))


def run_ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_transactions(spark, root, job_dir(spark, "ingest_transactions"))


def run_ingest_purchases(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_purchases(spark, root, job_dir(spark, "ingest_purchases"))


def run_ingest_customer_nodes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_customer_nodes(spark, root, job_dir(spark, "ingest_customer_nodes"))


def run_ingest_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_subscriptions(spark, root, job_dir(spark, "ingest_subscriptions"))


def run_loyalty_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.loyalty_report(spark, root, job_dir(spark, "loyalty_report"))


def run_ledger_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.ledger_report(spark, root, job_dir(spark, "ledger_report"))


def run_subscriptions_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.subscriptions_report(spark, root, job_dir(spark, "subscriptions_report"))


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = job_dir(spark, job)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def run_stream_points(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_points")
    return jobs.stream_points(spark, table_files(root, "purchases"), Tables(spark, root).menu, out, ckpt)


def run_stream_closing_balance(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_closing_balance")
    return jobs.stream_closing_balance(spark, table_files(root, "customer_transactions"), out, ckpt)


def run_stream_monthly_active(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_monthly_active")
    return jobs.stream_monthly_active(spark, table_files(root, "customer_transactions"), out, ckpt)


def run_stream_churn_events(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_churn_events")
    return jobs.stream_churn_events(spark, table_files(root, "subscriptions"), Tables(spark, root).plans, out, ckpt)


def run_current_plan_merge(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "current_plan")
    return jobs.stream_current_plans(spark, table_files(root, "subscriptions"), Tables(spark, root).plans, out, ckpt)


def run_stream_idle_alerts(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "idle_alerts")
    return jobs.stream_idle_alerts(spark, table_files(root, "customer_transactions"), out, ckpt)
