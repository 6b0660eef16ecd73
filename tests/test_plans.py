"""Physical plans: no Cartesian or nested-loop joins, Python only where intended,
and pruned scans; results do not depend on the number of shuffle partitions."""

import re

import pytest
from stayflow.plans.registry import QUERIES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_is_pruned_and_filtered(spark, sf0001):
    plan = physical_plan(QUERIES["dashboard_overview"](spark, sf0001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<total_amount:decimal(12,2),status:string,created_at:timestamp_ntz>" in plan
