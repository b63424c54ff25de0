"""Physical plan checks: no Python UDFs, no cartesian products, filters reach the scan."""

from __future__ import annotations

import os

import pytest

from clientele.plans import flows, ledger
from clientele.sources.schemas import schema_of


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tree(plan: str):
    """(depth, text) per operator line of a physical plan's tree string."""
    out = []
    for line in plan.splitlines():
        stripped = line.lstrip(" :+-")
        if not stripped or stripped.startswith("("):
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        out.append((depth, stripped))
    return out


def _unaggregated_windows(plan: str) -> list[str]:
    """Windows with a path down to a table scan that passes no aggregate (broadcast
    sides, which are small dimension tables, are not followed)."""
    nodes = _tree(plan)
    bad = []
    for i, (depth, text) in enumerate(nodes):
        if not text.startswith("Window"):
            continue
        stack = []  # depths of aggregates / broadcasts on the current path
        for d, t in nodes[i + 1:]:
            if d <= depth:
                break
            while stack and stack[-1][0] >= d:
                stack.pop()
            if t.startswith(("HashAggregate", "ObjectHashAggregate", "SortAggregate", "BroadcastExchange")):
                stack.append((d, t))
            if "Scan" in t and not stack:
                bad.append(text[:80])
                break
    return bad


def test_window_check_flags_a_window_over_raw_rows(spark, data_root):
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    from clientele.sources.tables import Tables

    tx = Tables(spark, os.path.join(data_root, "sf0.01")).customer_transactions
    raw = tx.withColumn("r", F.row_number().over(Window.partitionBy("customer_id").orderBy("txn_date")))
    assert _unaggregated_windows(plan_of(raw)) != []


def _groups_after_dealing(plan: str) -> bool:
    """Whether the scans of the ledger are exchanged before rows are grouped in memory."""
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "Scan" in line and "txn_type" in line)
    above = [line for line in lines[:scan] if "Exchange" in line or "Aggregate" in line]
    return "Exchange" in above[-1]


def test_money_by_region_holds_no_file_part_in_memory(spark):
    ledger_rows, allocations, regions = (spark.createDataFrame([], schema_of(name)) for name in ("customer_transactions", "customer_nodes", "regions"))
    assert _groups_after_dealing(plan_of(flows.flow_by_node_region(ledger_rows, allocations, regions)))


def test_repeated_entries_hold_no_file_part_in_memory(spark):
    assert _groups_after_dealing(plan_of(flows.repeated_entries(spark.createDataFrame([], schema_of("customer_transactions")))))
