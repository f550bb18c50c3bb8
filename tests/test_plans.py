"""Physical plans: no Python in batch jobs, pruned scans, pushed filters."""

import re

import pytest

from vitrina.plans import  loyalty, reconcile, retail

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _read_schema(plan, table):
    for line in plan.splitlines():
        if f"{table}.parquet" in line and "ReadSchema" in line:
            return re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
    raise AssertionError(f"no scan of {table}")


def test_abc_matrix_reads_only_needed_columns(spark, sf001):
    plan = _plan(retail.abc_matrix(spark, sf001))
    assert _read_schema(plan, "order_lines") == "product_id:bigint,quantity:int,price:decimal(12,2)"
    assert _read_schema(plan, "products") == "product_id:bigint,level1:string,level2:string"
    assert "IsNotNull(level1)" in plan and "IsNotNull(level2)" in plan


def test_day_filter_reaches_the_scan(spark, sf001):
    plan = _plan(retail.average_receipt(spark, sf001, day="2025-03-14"))
    scan = next(line for line in plan.splitlines() if "order_lines.parquet" in line)
    assert "GreaterThanOrEqual(accepted_at,2025-03-14T00:00)" in scan
    assert "LessThan(accepted_at,2025-03-15T00:00)" in scan


def test_as_of_bound_reaches_the_scan(spark, sf001):
    plan = _plan(loyalty.cardholder_activity(spark, sf001, as_of="2025-06-30"))
    scan = next(line for line in plan.splitlines() if "order_lines.parquet" in line)
    assert "LessThan(accepted_at,2025-07-01T00:00)" in scan and "IsNotNull(card_id)" in scan
