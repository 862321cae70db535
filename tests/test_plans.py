"""Plan shape checks: narrow scans, no Python in row expressions, broadcast lookups."""

from __future__ import annotations

from walletscope.operators import naming
from walletscope.plans import customers, trends


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_customer_scan_reads_only_needed_columns(spark, tables):
    text = plan_text(customers.clip_age(spark, tables))
    assert "ReadSchema: struct<customer_id:bigint,age:bigint,updated_at:timestamp>" in text


def test_jobs_stay_in_the_jvm(spark, tables):
    for df in (customers.customer_validation(spark, tables), customers.region_income_pivot(spark, tables),
               trends.forecast_summary(spark, tables), trends.category_volume_pivot(spark, tables)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_segment_names_are_broadcast(spark):
    clustered = spark.createDataFrame([(i, i % 3) for i in range(30)], "customer_id long, cluster int")
    names = spark.createDataFrame([(0, "A"), (1, "B"), (2, "C")], "cluster int, segment_name string")
    text = plan_text(naming.attach_segment_names(clustered, names))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
