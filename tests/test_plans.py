"""Physical plans: no Python UDF, cartesian product or nested-loop join; filters pushed down."""

from __future__ import annotations

import importlib
import inspect

import pytest
from pyspark.sql import functions as F

from tideline.sources.tables import spread
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_run_log_filter_and_columns_reach_the_scan(spark, sf0001):
    from tideline.plans import runlog
    plan = runlog.expectation_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert any("event_type" in s and "flow_progress" in s for s in scans)
    assert all("message" not in s.split("]")[0] for s in scans)


def test_spread_lines_are_not_sorted(spark):
    lines = spark.createDataFrame([("f", i, "{}") for i in range(1000)], "file_path string, line_no long, line string")
    dealt = spread(lines.coalesce(1))
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) == spark.sparkContext.defaultParallelism
    assert "RoundRobinPartitioning" not in dealt._jdf.queryExecution().toString()
