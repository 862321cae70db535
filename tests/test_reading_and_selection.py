"""Column pruning, CSV details and selection by cleaned values, on small made-up rows."""

from __future__ import annotations

import csv

import pytest
from walletscope.operators.selection import filter_regions, varying_numeric_list
from walletscope.sources.customers import latest_customers


def test_latest_versions_read_only_the_columns_in_use(spark, tables_small):
    customers = latest_customers(spark.read.parquet(f"{tables_small}/wallet_customers.parquet"))
    plan = customers.groupBy("region").count()._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema") :].splitlines()[0]
    assert "region" in schema and "referral_note" not in schema and "monthly_income" not in schema


def test_latest_version_keeps_its_nulls(spark):
    rows = spark.createDataFrame([(1, 1, "old"), (1, 2, None), (2, 5, "x"), (2, 5, "x")], "customer_id long, updated_at long, city string")
    assert sorted(map(tuple, latest_customers(rows).collect())) == [(1, 2, None), (2, 5, "x")]


def test_selection(spark):
    rows = spark.createDataFrame([(1, 1, 5, "Southern Reach"), (1, 1, 6, "Capital Coast")], "a int, b int, c int, region string")
    assert varying_numeric_list(rows, cap=2) == ["c"]
    assert filter_regions(rows, [" southern reach"]).count() == 1
