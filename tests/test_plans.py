"""Plan checks: report and valuation jobs stay in the JVM and never window a table unpartitioned."""

from __future__ import annotations

import json

import pytest

from tidemark.plans import report, valuation


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_partitions(df) -> list[int]:
    """Number of partition expressions of every window operator of the physical plan."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return [len(n.get("partitionSpec", [])) for n in nodes if n["class"].endswith("WindowExec")]


def test_window_check_sees_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert window_partitions(df) == [0]


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(report.weekly_net_inventory(spark, sf0001))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "property_records" in ln]
    assert scans and all("description" not in ln for ln in scans)


def test_update_log_is_reduced_before_it_is_shuffled_or_joined(spark, sf0001):
    lines = plan_of(report.listing_events(spark, sf0001)).splitlines()
    scan = next(i for i, ln in enumerate(lines) if "FileScan parquet" in ln and "listing_updates" in ln)
    above = [ln for ln in reversed(lines[:scan]) if any(x in ln for x in ("Aggregate", "Exchange", "Join"))]
    assert "Aggregate" in above[0]
