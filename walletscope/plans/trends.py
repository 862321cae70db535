"""Category trend jobs over merchant reports.

Each job reads ``category_reports.parquet`` from a table folder, keeps the
current report per (merchant, category, month) and works on the monthly
category series built from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletscope.functions import vocab
from walletscope.operators import trends
from walletscope.session import read_table, run_dir, stored
from walletscope.sources.reports import current_reports, monthly_series, with_canonical_category


def category_series(spark: SparkSession, tables: str) -> DataFrame:
    """Per category and report month: txn_count, txn_amount (2 decimals) and merchants."""
    series = monthly_series(current_reports(read_table(spark, tables, "category_reports")))
    return series.select("category", "report_month", "txn_count",
                         F.round("txn_amount", 2).alias("txn_amount"), "merchants")


def monthly_category_series(spark: SparkSession, tables: str) -> DataFrame:
    """The unrounded monthly series the trend jobs work on."""
    return monthly_series(current_reports(read_table(spark, tables, "category_reports")))


_series = monthly_category_series


def category_growth(spark: SparkSession, tables: str) -> DataFrame:
    return trends.category_growth(_series(spark, tables))


def city_category_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Three-month growth per city and category, with each city's place within the category."""
    keys = ["city", "category"]
    growth = trends.category_growth(monthly_series(current_reports(read_table(spark, tables, "category_reports")), keys), keys)
    place = Window.partitionBy("category").orderBy(F.desc("growth_pct"), "city")
    return growth.select(*keys, "growth_pct", F.row_number().over(place).cast("int").alias("rank_no"))


def category_growth_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each category's growth comes from merchants that stayed, joined or left."""
    reports = stored(current_reports(read_table(spark, tables, "category_reports")), "current-reports")
    return trends.growth_sources(reports, monthly_series(reports))


def growth_as_published(spark: SparkSession, tables: str, lag_days: int = 7) -> DataFrame:
    """How late and restated reports changed the growth figures first published for each month."""
    reports = with_canonical_category(read_table(spark, tables, "category_reports")).where("category is not null")
    return trends.growth_as_published(reports, lag_days)


def linear_trend_fit(spark: SparkSession, tables: str) -> DataFrame:
    return trends.linear_trend_fit(_series(spark, tables), ["category"], ["txn_count", "txn_amount"])


def linear_forecast(spark: SparkSession, tables: str, horizon: int = vocab.DEFAULT_HORIZON) -> DataFrame:
    return trends.linear_forecast(_series(spark, tables), ["category"], "txn_count", horizon)


def recent_point_growth(spark: SparkSession, tables: str) -> DataFrame:
    return trends.recent_point_growth(_series(spark, tables))


def forecast_growth(spark: SparkSession, tables: str, horizon: int = vocab.DEFAULT_HORIZON) -> DataFrame:
    return trends.forecast_growth(_series(spark, tables), horizon=horizon)


def forecast_summary(spark: SparkSession, tables: str) -> DataFrame:
    return trends.forecast_summary(_series(spark, tables))


def growth_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return trends.growth_ranking(category_growth(spark, tables))


def rising_and_declining(spark: SparkSession, tables: str) -> DataFrame:
    return trends.rising_and_declining(category_growth(spark, tables))


def next_month_projection(spark: SparkSession, tables: str) -> DataFrame:
    series = _series(spark, tables)
    return trends.next_month_projection(series, trends.category_growth(series))


def category_volume_pivot(spark: SparkSession, tables: str) -> DataFrame:
    return trends.volume_pivot(_series(spark, tables), vocab.SPEND_CATEGORIES)


def write_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition).parquet(path))


def category_series_build(spark: SparkSession, tables: str, out_dir: str | None = None,
                          since: str | None = None) -> DataFrame:
    """Build (or refresh) the stored monthly category series and return it.

    The table is partitioned by report month.  With ``since`` (a reported_at
    timestamp) only the months touched by reports that arrived after it are
    recomputed, from all current reports of those months, and only their
    partitions are replaced; other months are left as stored.
    """
    out_dir = out_dir or run_dir(spark, "category-series")
    reports = read_table(spark, tables, "category_reports")
    if since is not None:
        touched = reports.where(F.col("reported_at") > F.to_timestamp(F.lit(since))).select("report_month").distinct()
        reports = reports.join(F.broadcast(touched), "report_month", "left_semi")
    series = monthly_series(current_reports(reports)).select(
        "category", "report_month", "txn_count", F.round("txn_amount", 2).alias("txn_amount"), "merchants"
    )
    write_partitions(series, f"{out_dir}/series", "report_month")
    return spark.read.parquet(f"{out_dir}/series").select(
        "category", "report_month", "txn_count", "txn_amount", "merchants"
    )


def forecast_run(spark: SparkSession, tables: str, run_date: str | None = None, out_dir: str | None = None,
                 horizon: int = vocab.DEFAULT_HORIZON) -> DataFrame:
    """Forecast every (city, category) series, counts and amounts, and store them by run date.

    One shuffle by (city, category) serves the position window and both
    regressions; the forecasts are a narrow explode of the fits.  Writing
    with dynamic partition overwrite makes a re-run for the same run date
    replace exactly its own forecasts.
    """
    import datetime

    run_date = run_date or datetime.date.today().isoformat()
    out_dir = out_dir or run_dir(spark, "forecasts")
    keys = ["city", "category"]
    series = monthly_series(current_reports(read_table(spark, tables, "category_reports")), keys)
    fits = trends.fits_with_last(series, keys, ["txn_count", "txn_amount"])
    parts = [
        trends.forecast_rows(fits, keys, m, horizon).select(*keys, F.lit(m).alias("measure"), "step", "step_date",
                                                            "forecast", "lo", "hi")
        for m in ("txn_count", "txn_amount")
    ]
    rows = parts[0].unionByName(parts[1]).withColumn("run_date", F.to_date(F.lit(run_date)))
    write_partitions(rows, f"{out_dir}/forecasts", "run_date")
    stored = spark.read.parquet(f"{out_dir}/forecasts")
    return stored.where(F.col("run_date") == F.to_date(F.lit(run_date))).select(
        "city", "category", "measure", "step", "step_date", "forecast", "lo", "hi"
    )


def forecast_backtest(spark: SparkSession, tables: str, holdout: int = vocab.DEFAULT_HORIZON) -> DataFrame:
    """How far the forecasts of every city and category miss the last months, against repeating the month before them."""
    keys = ["city", "category"]
    series = monthly_series(current_reports(read_table(spark, tables, "category_reports")), keys)
    return trends.backtest(series, keys, ["txn_count", "txn_amount"], holdout)


# -- DuckDB SQL stating the same results over the same tables, for tests ------

CURRENT_REPORTS_CTE = """
WITH canon AS (
    SELECT * EXCLUDE (category),
        CASE lower(trim(category))
            WHEN 'dining' THEN 'Dining' WHEN 'utilities' THEN 'Utilities'
            WHEN 'online shopping' THEN 'Online Shopping' WHEN 'transit' THEN 'Transit'
            WHEN 'health' THEN 'Health' WHEN 'leisure' THEN 'Leisure' WHEN 'trips' THEN 'Trips'
            WHEN 'apparel' THEN 'Apparel' WHEN 'gadgets' THEN 'Gadgets'
            WHEN 'money transfer' THEN 'Money Transfer' END AS category
    FROM category_reports
),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY merchant_id, category, report_month
                                     ORDER BY reported_at DESC, report_id DESC) AS rn
        FROM canon WHERE category IS NOT NULL) WHERE rn = 1
),
series AS (
    SELECT category, report_month, coalesce(sum(txn_count), 0) AS txn_count,
        coalesce(sum(txn_amount), 0.0) AS txn_amount, count(DISTINCT merchant_id) AS merchants
    FROM cur GROUP BY category, report_month
),
pos AS (
    SELECT *, (row_number() OVER (PARTITION BY category ORDER BY report_month) - 1)::DOUBLE AS x,
        count(*) OVER (PARTITION BY category) AS n
    FROM series
),
fit AS (
    SELECT category, count(*) AS n, max(report_month) AS last_date,
        coalesce(regr_slope(txn_count, x), 0) AS c_slope,
        coalesce(regr_intercept(txn_count, x), avg(txn_count)) AS c_intercept,
        sqrt(greatest(coalesce(regr_syy(txn_count, x) - coalesce(regr_slope(txn_count, x), 0) * regr_sxy(txn_count, x), 0), 0) / count(*)) AS c_sigma,
        coalesce(regr_slope(txn_amount, x), 0) AS a_slope,
        coalesce(regr_intercept(txn_amount, x), avg(txn_amount)) AS a_intercept,
        arg_max(txn_count, x) AS last_count
    FROM pos GROUP BY category
),
growth AS (
    SELECT category,
        CASE WHEN count(*) < 6 OR avg(txn_count) FILTER (WHERE n - x > 3 AND n - x <= 6) <= 0 THEN 0.0
            ELSE round_even((avg(txn_count) FILTER (WHERE n - x <= 3) - avg(txn_count) FILTER (WHERE n - x > 3 AND n - x <= 6))
                 / avg(txn_count) FILTER (WHERE n - x > 3 AND n - x <= 6) * 100, 1) END AS growth_pct
    FROM pos GROUP BY category
)
"""

CATEGORY_SERIES_BUILD_SQL = CURRENT_REPORTS_CTE + """
SELECT category, report_month, txn_count, round(txn_amount, 2) AS txn_amount, merchants FROM series"""

CATEGORY_VOLUME_PIVOT_SQL = CURRENT_REPORTS_CTE + """
SELECT report_month,
    max(txn_count) FILTER (WHERE category = 'Dining') AS dining,
    max(txn_count) FILTER (WHERE category = 'Utilities') AS utilities,
    max(txn_count) FILTER (WHERE category = 'Online Shopping') AS online_shopping,
    max(txn_count) FILTER (WHERE category = 'Transit') AS transit,
    max(txn_count) FILTER (WHERE category = 'Health') AS health,
    max(txn_count) FILTER (WHERE category = 'Leisure') AS leisure,
    max(txn_count) FILTER (WHERE category = 'Trips') AS trips,
    max(txn_count) FILTER (WHERE category = 'Apparel') AS apparel,
    max(txn_count) FILTER (WHERE category = 'Gadgets') AS gadgets,
    max(txn_count) FILTER (WHERE category = 'Money Transfer') AS money_transfer
FROM series GROUP BY report_month"""

CATEGORY_GROWTH_SQL = CURRENT_REPORTS_CTE + "SELECT category, growth_pct FROM growth"

LINEAR_TREND_FIT_SQL = CURRENT_REPORTS_CTE + """,
long AS (SELECT category, x, 'txn_count' AS measure, txn_count::DOUBLE AS y FROM pos
         UNION ALL SELECT category, x, 'txn_amount', txn_amount FROM pos)
SELECT category, measure, count(*) AS n,
    coalesce(regr_slope(y, x), 0) AS slope,
    coalesce(regr_intercept(y, x), avg(y)) AS intercept,
    sqrt(greatest(coalesce(regr_syy(y, x) - coalesce(regr_slope(y, x), 0) * regr_sxy(y, x), 0), 0) / count(*)) AS sigma
FROM long GROUP BY category, measure"""

LINEAR_FORECAST_SQL = CURRENT_REPORTS_CTE + """
SELECT category, h AS step, (last_date + INTERVAL (30 * h) DAY)::DATE AS step_date,
    c_intercept + c_slope * (n - 1 + h) AS forecast,
    c_intercept + c_slope * (n - 1 + h) - 1.96 * 0.4 * c_sigma AS lo,
    c_intercept + c_slope * (n - 1 + h) + 1.96 * 0.4 * c_sigma AS hi
FROM fit, range(1, 7) t(h)"""

RECENT_POINT_GROWTH_SQL = CURRENT_REPORTS_CTE + """
SELECT category,
    CASE WHEN count(*) < 3 THEN 0.0
        ELSE (max(txn_count) FILTER (WHERE n - x = 1)::DOUBLE / nullif(max(txn_count) FILTER (WHERE n - x = 3), 0) - 1) * 100 END AS pct
FROM pos GROUP BY category"""

FORECAST_GROWTH_SQL = CURRENT_REPORTS_CTE + """
SELECT category, ((c_intercept + c_slope * (n - 1 + 6)) / nullif(last_count, 0)::DOUBLE - 1) * 100 AS pct FROM fit"""

FORECAST_SUMMARY_SQL = CURRENT_REPORTS_CTE + """
SELECT category, last_count, trunc(c_intercept + c_slope * (n - 1 + 6))::BIGINT AS forecast_count,
    a_intercept + a_slope * (n - 1 + 6) AS forecast_amount,
    6 * a_intercept + a_slope * (6 * (n - 1) + 21) AS amount_total,
    CASE WHEN c_intercept + c_slope * (n - 1 + 6) > last_count THEN 'Rising' ELSE 'Falling' END AS trend
FROM fit"""

GROWTH_RANKING_SQL = CURRENT_REPORTS_CTE + """
SELECT category, growth_pct, row_number() OVER (ORDER BY growth_pct DESC, category) AS rank_no,
    growth_pct >= 0 AS growing FROM growth"""

RISING_AND_DECLINING_SQL = CURRENT_REPORTS_CTE + """
SELECT * FROM (SELECT 'rising' AS side, row_number() OVER (ORDER BY growth_pct DESC, category) AS place,
    category, growth_pct FROM growth) WHERE place <= 3
UNION ALL
SELECT * FROM (SELECT 'declining' AS side, row_number() OVER (ORDER BY growth_pct, category) AS place,
    category, growth_pct FROM growth) WHERE place <= 2"""

NEXT_MONTH_PROJECTION_SQL = CURRENT_REPORTS_CTE + """
SELECT g.category, f.last_count, g.growth_pct,
    trunc(f.last_count * (1 + g.growth_pct / 100 / 3))::BIGINT AS projected, g.growth_pct / 3 AS mom_pct
FROM growth g JOIN fit f USING (category)
ORDER BY g.growth_pct DESC, g.category LIMIT 1"""

FORECAST_RUN_SQL = """
WITH canon AS (
    SELECT * EXCLUDE (category),
        CASE lower(trim(category))
            WHEN 'dining' THEN 'Dining' WHEN 'utilities' THEN 'Utilities'
            WHEN 'online shopping' THEN 'Online Shopping' WHEN 'transit' THEN 'Transit'
            WHEN 'health' THEN 'Health' WHEN 'leisure' THEN 'Leisure' WHEN 'trips' THEN 'Trips'
            WHEN 'apparel' THEN 'Apparel' WHEN 'gadgets' THEN 'Gadgets'
            WHEN 'money transfer' THEN 'Money Transfer' END AS category
    FROM category_reports
),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY merchant_id, category, report_month
                                     ORDER BY reported_at DESC, report_id DESC) AS rn
        FROM canon WHERE category IS NOT NULL) WHERE rn = 1
),
series AS (
    SELECT city, category, report_month, coalesce(sum(txn_count), 0)::DOUBLE AS txn_count,
        coalesce(sum(txn_amount), 0.0) AS txn_amount
    FROM cur GROUP BY city, category, report_month
),
pos AS (
    SELECT *, (row_number() OVER (PARTITION BY city, category ORDER BY report_month) - 1)::DOUBLE AS x
    FROM series
),
long AS (
    SELECT city, category, report_month, x, 'txn_count' AS measure, txn_count AS y FROM pos
    UNION ALL SELECT city, category, report_month, x, 'txn_amount', txn_amount FROM pos
),
fit AS (
    SELECT city, category, measure, count(*) AS n, max(report_month) AS last_date,
        coalesce(regr_slope(y, x), 0) AS slope, coalesce(regr_intercept(y, x), avg(y)) AS intercept,
        sqrt(greatest(coalesce(regr_syy(y, x) - coalesce(regr_slope(y, x), 0) * regr_sxy(y, x), 0), 0) / count(*)) AS sigma
    FROM long GROUP BY city, category, measure
)
SELECT city, category, measure, h AS step, (last_date + INTERVAL (30 * h) DAY)::DATE AS step_date,
    intercept + slope * (n - 1 + h) AS forecast,
    intercept + slope * (n - 1 + h) - 1.96 * 0.4 * sigma AS lo,
    intercept + slope * (n - 1 + h) + 1.96 * 0.4 * sigma AS hi
FROM fit, range(1, 7) t(h)"""

CURRENT_REPORTS_SQL = CURRENT_REPORTS_CTE + """
SELECT merchant_id, category, report_month, city, txn_count, txn_amount, reported_at, report_id FROM cur"""

FORECAST_BACKTEST_SQL = CURRENT_REPORTS_CTE + """,
long AS (
    SELECT city, category, report_month, unnest(['txn_count', 'txn_amount']) AS measure,
        unnest([coalesce(sum(txn_count), 0)::DOUBLE, coalesce(sum(txn_amount), 0)::DOUBLE]) AS y
    FROM cur GROUP BY city, category, report_month
),
placed AS (
    SELECT *, (row_number() OVER s - 1)::DOUBLE AS x, count(*) OVER (PARTITION BY city, category, measure) - 6 AS n
    FROM long WINDOW s AS (PARTITION BY city, category, measure ORDER BY report_month)
),
fitted AS (
    SELECT city, category, measure, n, arg_max(y, x) AS naive,
        CASE WHEN n > 1 THEN regr_slope(y, x) ELSE 0 END AS slope, CASE WHEN n > 1 THEN regr_intercept(y, x) ELSE avg(y) END AS start,
        CASE WHEN n > 1 THEN 1.96 * 0.4 * sqrt(greatest(regr_syy(y, x) - regr_slope(y, x) * regr_sxy(y, x), 0) / n) ELSE 0 END AS band
    FROM placed WHERE x < n GROUP BY city, category, measure, n
)
SELECT city, category, measure, n,
    CASE WHEN sum(abs(y)) > 0 THEN 100 * sum(abs(y - start - slope * x)) / sum(abs(y)) END AS error_pct,
    CASE WHEN sum(abs(y)) > 0 THEN 100 * sum(abs(y - naive)) / sum(abs(y)) END AS naive_error_pct,
    100 * avg((y BETWEEN start + slope * x - band AND start + slope * x + band)::INT) AS in_band_pct
FROM placed JOIN fitted USING (city, category, measure, n) WHERE x >= n GROUP BY city, category, measure, n"""

CATEGORY_GROWTH_SOURCES_SQL = CURRENT_REPORTS_CTE + """,
months AS (SELECT category, report_month, n - x <= 3 AS new FROM pos WHERE n >= 6 AND n - x <= 6),
merchants AS (
    SELECT category, merchant_id, CASE WHEN bool_and(new) THEN 'joined' WHEN bool_or(new) THEN 'stayed' ELSE 'left' END AS source,
        coalesce(sum(txn_count) FILTER (WHERE NOT new), 0) AS old_count, coalesce(sum(txn_count) FILTER (WHERE new), 0) AS new_count
    FROM cur JOIN months USING (category, report_month) GROUP BY category, merchant_id
),
filled AS (
    SELECT c.category, s.source, count(merchant_id) AS merchants,
        coalesce(sum(old_count), 0)::BIGINT AS old_count, coalesce(sum(new_count), 0)::BIGINT AS new_count
    FROM (SELECT DISTINCT category FROM months) c CROSS JOIN (VALUES ('stayed'), ('joined'), ('left')) s(source)
    LEFT JOIN merchants m ON m.category = c.category AND m.source = s.source GROUP BY c.category, s.source
)
SELECT *, 100.0 * (new_count - old_count) / nullif(sum(old_count) OVER (PARTITION BY category), 0) AS contribution_pct FROM filled"""

GROWTH_AS_PUBLISHED_SQL = CURRENT_REPORTS_CTE + """,
known AS (
    SELECT m.month, v.view, c.* FROM (SELECT DISTINCT report_month AS month FROM cur) m, (VALUES ('published'), ('final')) v(view), canon c
    WHERE c.category IS NOT NULL AND c.report_month <= m.month
        AND (v.view = 'final' OR c.reported_at < m.month + INTERVAL 1 MONTH + INTERVAL 7 DAY)
    QUALIFY row_number() OVER (PARTITION BY m.month, v.view, merchant_id, category, report_month ORDER BY reported_at DESC, report_id DESC) = 1
),
points AS (
    SELECT month, view, category, coalesce(sum(txn_count), 0) AS y, row_number() OVER (PARTITION BY month, view, category ORDER BY report_month DESC) AS back
    FROM known GROUP BY month, view, category, report_month
),
pct AS (
    SELECT month, view, category, CASE WHEN count(*) < 6 OR avg(y) FILTER (WHERE back BETWEEN 4 AND 6) <= 0 THEN 0.0
        ELSE round_even((avg(y) FILTER (WHERE back <= 3) / avg(y) FILTER (WHERE back BETWEEN 4 AND 6) - 1) * 100, 1) END AS growth_pct
    FROM points GROUP BY month, view, category
),
placed AS (SELECT *, row_number() OVER (PARTITION BY month, view ORDER BY growth_pct DESC, category) AS place FROM pct)
SELECT f.month AS report_month, f.category, p.growth_pct AS published_pct, f.growth_pct AS final_pct,
    round(f.growth_pct - p.growth_pct, 1) AS revision, p.place AS published_rank, f.place AS final_rank
FROM (FROM placed WHERE view = 'final') f LEFT JOIN (FROM placed WHERE view = 'published') p USING (month, category)"""

DUCKDB_SQL = {
    "category_growth_sources": CATEGORY_GROWTH_SOURCES_SQL,
    "growth_as_published": GROWTH_AS_PUBLISHED_SQL,
    "forecast_backtest": FORECAST_BACKTEST_SQL,
    "category_series_build": CATEGORY_SERIES_BUILD_SQL,
    "category_volume_pivot": CATEGORY_VOLUME_PIVOT_SQL,
    "category_growth": CATEGORY_GROWTH_SQL,
    "linear_trend_fit": LINEAR_TREND_FIT_SQL,
    "linear_forecast": LINEAR_FORECAST_SQL,
    "recent_point_growth": RECENT_POINT_GROWTH_SQL,
    "forecast_growth": FORECAST_GROWTH_SQL,
    "forecast_summary": FORECAST_SUMMARY_SQL,
    "growth_ranking": GROWTH_RANKING_SQL,
    "rising_and_declining": RISING_AND_DECLINING_SQL,
    "next_month_projection": NEXT_MONTH_PROJECTION_SQL,
    "forecast_run": FORECAST_RUN_SQL,
}
