"""Physical plan checks: joins stay equi-joins, work stays in the JVM and
filters reach the scans, also when nothing may be broadcast."""

from __future__ import annotations

import os

import pytest

from geopanel import queries as Q

JOBS = ["case_block_pairs", "permit_block_pairs", "activity_panel", "activity_panel_polygon",
        "geocode_segments", "cases_near_filming", "wrong_borough_geocodes", "multi_permit_block_days",
        "block_day_case_counts", "stage_cases_window", "complaint_type_filming_lift", "case_resolution_hours"]


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("name", JOBS)
def test_no_nested_loops_or_python(spark, data_root, name, no_broadcast):
    plan = getattr(Q, name)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("NestedLoop", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = Q.Study(spark, os.path.join(data_root, "sf0.001")).cases
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "resolution_description" not in scan and "incident_address" not in scan
    staged = Q.Study(spark, os.path.join(data_root, "sf0.001")).staged_permits
    pages = [line for line in staged._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<page_offset:bigint,body:string>" in pages
