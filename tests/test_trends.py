"""Hand-worked cases for growth, trend fits and forecasts (series made up for the test), and partition independence."""

from __future__ import annotations

import datetime

from walletscope.operators import trends


def series(spark, values, key="X", amounts=None):
    start = datetime.date(2024, 1, 1)
    rows = []
    for i, v in enumerate(values):
        month = datetime.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1)
        rows.append((key, month, v, float(amounts[i]) if amounts else float(v) * 10))
    return spark.createDataFrame(rows, "category string, report_month date, txn_count long, txn_amount double")


def test_growth_cases(spark):
    assert trends.category_growth(series(spark, [10, 10, 10, 12, 12, 12])).first()["growth_pct"] == 20.0
    assert trends.category_growth(series(spark, [10, 10, 10, 12, 12])).first()["growth_pct"] == 0.0
    assert trends.category_growth(series(spark, [0, 0, 0, 1, 1, 1])).first()["growth_pct"] == 0.0


def test_trend_fit_and_forecast(spark):
    fit = trends.linear_trend_fit(series(spark, [1, 3, 2]), ["category"], ["txn_count"]).first()
    assert (fit["n"], fit["slope"], fit["intercept"]) == (3, 0.5, 1.5)
    assert abs(fit["sigma"] - 0.707107) < 1e-6
    one = trends.linear_trend_fit(series(spark, [7]), ["category"], ["txn_count"]).first()
    assert (one["slope"], one["intercept"], one["sigma"]) == (0.0, 7.0, 0.0)
    fc = trends.linear_forecast(series(spark, [1, 3, 2]), ["category"], "txn_count", horizon=1).first()
    assert abs(fc["forecast"] - 3.0) < 1e-12
    assert abs((fc["hi"] - fc["forecast"]) - 0.554372) < 1e-6
    assert fc["step_date"] == datetime.date(2024, 3, 1) + datetime.timedelta(days=30)


def test_recent_point_growth(spark):
    assert abs(trends.recent_point_growth(series(spark, [100, 110, 121])).first()["pct"] - 21.0) < 1e-9
    assert trends.recent_point_growth(series(spark, [100, 110])).first()["pct"] == 0.0
    assert trends.recent_point_growth(series(spark, [0, 110, 121])).first()["pct"] is None


def test_constant_series_is_falling(spark):
    row = trends.forecast_summary(series(spark, [5, 5, 5, 5])).first()
    assert row["trend"] == "Falling" and row["forecast_count"] == 5


def test_next_month_projection(spark):
    s = series(spark, [900, 1000], key="A")
    growth = spark.createDataFrame([("A", 10.0)], "category string, growth_pct double")
    row = trends.next_month_projection(s, growth).first()
    assert (row["last_count"], row["projected"]) == (1000, 1033)


def test_results_do_not_depend_on_partitioning(spark):
    s = series(spark, [3, 9, 4, 12, 15, 11, 20], key="A").unionByName(series(spark, [5, 4, 3, 2, 1, 9, 8], key="B"))
    one = sorted(trends.category_growth(s.repartition(1)).collect())
    many = sorted(trends.category_growth(s.repartition(7)).collect())
    assert one == many


def test_incremental_series_refresh_equals_full_build(spark, tables):
    import tempfile

    from pyspark.sql import functions as F

    from walletscope.plans import trends as plans

    out = tempfile.mkdtemp(prefix="series-")
    full = sorted(map(tuple, plans.category_series_build(spark, tables, out_dir=out).collect()))
    reports = spark.read.parquet(f"{tables}/category_reports.parquet")
    late = reports.agg(F.expr("max(reported_at) - INTERVAL 60 DAYS").alias("t")).first()["t"]
    refreshed = plans.category_series_build(spark, tables, out_dir=out, since=str(late))
    assert sorted(map(tuple, refreshed.collect())) == full


def test_reports_after_publication_revise_only_final_growth(spark):
    """Made-up reports of one merchant: January to June in time, June restated on the day of publication, July late."""
    from datetime import date, datetime

    rows = [(m, 1, "A", date(2024, m, 1), 10 if m < 4 else 12, datetime(2024, m + 1, 2)) for m in range(1, 7)]
    rows += [(7, 1, "A", date(2024, 6, 1), 42, datetime(2024, 7, 8)), (8, 2, "B", date(2024, 7, 1), None, datetime(2025, 1, 1))]
    reports = spark.createDataFrame(rows, "report_id long, merchant_id long, category string, report_month date, txn_count long, reported_at timestamp")
    found = {(r.report_month.month, r.category): tuple(r)[2:] for r in trends.growth_as_published(reports).collect()}
    assert found[6, "A"] == (20.0, 120.0, 100.0, 1, 1) and found[5, "A"] == (0.0, 0.0, 0.0, 1, 1)
    assert found[7, "B"] == (None, 0.0, None, None, 2) and len(found) == 8
    assert {r.revision for r in trends.growth_as_published(reports, lag_days=400).collect()} == {0.0}
