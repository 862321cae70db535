"""Customer-table jobs: each reads a table folder and returns the result DataFrame.

The folder holds ``wallet_customers.parquet`` (record versions as they
arrived) and ``region_cities.parquet`` (the geography dimension).  Every job
starts from the current version of each customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from walletscope.operators import crosstabs, derive, ranking, selection
from walletscope.session import cut_lineage, read_table, run_dir, stored
from walletscope.sources.customers import Geography, clean_text_columns, latest_customers, load_geography


def current_customers(spark: SparkSession, tables: str, columns: list[str] | None = None) -> DataFrame:
    """The latest stored version of every customer, values unchanged (optionally only ``columns``)."""
    return latest_customers(read_table(spark, tables, "wallet_customers"), columns=columns)


def geography(spark: SparkSession, tables: str) -> Geography:
    return load_geography(read_table(spark, tables, "region_cities"))


def cleaned_customers(spark: SparkSession, tables: str, columns: list[str] | None = None) -> tuple[DataFrame, Geography]:
    """Current customers with trimmed text and canonical gender, region, city and device."""
    geo = geography(spark, tables)
    return clean_text_columns(current_customers(spark, tables, columns), geo), geo


def income_class_bins(spark: SparkSession, tables: str) -> DataFrame:
    return derive.income_class_bins(current_customers(spark, tables, ["monthly_income"]))


def derive_wallet_balance(spark: SparkSession, tables: str) -> DataFrame:
    return derive.derive_wallet_balance(current_customers(spark, tables, ["monthly_income", "wallet_balance"]))


def derive_churn_risk(spark: SparkSession, tables: str) -> DataFrame:
    return derive.derive_churn_risk(current_customers(spark, tables, ["monthly_transactions"]))


def clip_age(spark: SparkSession, tables: str) -> DataFrame:
    return derive.clip_age(current_customers(spark, tables, ["age"]))


def validate_and_store(spark: SparkSession, tables: str, out_dir: str) -> DataFrame:
    """Split the current customers into a clean table and a quarantine table with reasons.

    Both tables are written under ``out_dir`` from one checkpointed check, so
    the rules are evaluated once; the quarantine is returned.
    """
    customers, geo = cleaned_customers(spark, tables)
    checked = cut_lineage(derive.validation_reasons(customers, geo))
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/quarantine")


def customer_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Customers breaking at least one domain rule, with sorted reason codes (stored with the clean rest)."""
    return validate_and_store(spark, tables, run_dir(spark, "customer-validation")).select("customer_id", "reasons")


def filter_domains(spark: SparkSession, tables: str) -> DataFrame:
    customers, _ = cleaned_customers(spark, tables, ["region", "age"])
    return selection.filter_domains(customers)


def filter_regions(spark: SparkSession, tables: str, regions: list[str] | None = None) -> DataFrame:
    """Customers of the chosen regions (default the two rural ones); empty keeps all."""
    customers, _ = cleaned_customers(spark, tables, ["region"])
    chosen = ["Southern Reach", "Northern Hills"] if regions is None else regions
    return selection.filter_regions(customers, chosen).select("customer_id")


def filter_age_range(spark: SparkSession, tables: str, lo: float = 25, hi: float = 45) -> DataFrame:
    return selection.filter_age_range(current_customers(spark, tables, ["age"]), lo, hi).select("customer_id")


def select_features(spark: SparkSession, tables: str, groups: list[str] | None = None) -> DataFrame:
    customers, _ = cleaned_customers(spark, tables)
    return selection.select_features(customers, groups)


def varying_numeric_columns(spark: SparkSession, tables: str, cap: int = 12) -> DataFrame:
    return selection.varying_numeric_columns(current_customers(spark, tables), cap)


def correlation_matrix(spark: SparkSession, tables: str, cap: int = 12) -> DataFrame:
    customers = current_customers(spark, tables)
    numeric = [f.name for f in customers.schema.fields if isinstance(f.dataType, NumericType)]
    customers = stored(customers.select(*numeric), "customer-numbers")  # read by every pass below
    return selection.correlation_matrix(customers, selection.varying_numeric_list(customers, cap))


def top_cities(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    customers, _ = cleaned_customers(spark, tables, ["city"])
    return ranking.top_cities(customers, n).select("city", "customers", "rank_no")


def most_active_region(spark: SparkSession, tables: str) -> DataFrame:
    customers, _ = cleaned_customers(spark, tables, ["region", "monthly_transactions"])
    return ranking.most_active_region(customers)


def overall_top_category(spark: SparkSession, tables: str) -> DataFrame:
    customers, _ = cleaned_customers(spark, tables, ["top_category"])
    return ranking.overall_top_category(customers)


def region_device_rollup(spark: SparkSession, tables: str) -> DataFrame:
    customers, _ = cleaned_customers(spark, tables, ["region", "device"])
    return crosstabs.region_device_rollup(customers)


def region_income_pivot(spark: SparkSession, tables: str) -> DataFrame:
    customers, _ = cleaned_customers(spark, tables, ["region", "income_class"])
    return crosstabs.region_income_pivot(customers)


# -- DuckDB SQL stating the same results over the same tables, for tests ------

LATEST_CUSTOMERS_CTE = """
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
        FROM wallet_customers) WHERE rn = 1
),
geo_regions AS (SELECT DISTINCT region FROM region_cities),
clean AS (
    SELECT l.customer_id, l.age,
        CASE lower(trim(l.gender)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female'
            WHEN 'non-binary' THEN 'Non-binary' ELSE trim(l.gender) END AS gender,
        coalesce(gr.region, trim(l.region)) AS region,
        coalesce(gc.city, trim(l.city)) AS city,
        trim(l.income_class) AS income_class, l.monthly_income, l.monthly_transactions,
        l.avg_transaction_amount, l.wallet_balance, trim(l.lifestyle) AS lifestyle, l.app_usage_days,
        CASE lower(trim(l.device)) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS'
            WHEN 'kaios' THEN 'KaiOS' ELSE trim(l.device) END AS device,
        l.churn_risk, trim(l.top_category) AS top_category, l.referral_note, l.updated_at, l.ingested_at
    FROM latest l
    LEFT JOIN geo_regions gr ON lower(gr.region) = lower(trim(l.region))
    LEFT JOIN region_cities gc ON lower(gc.city) = lower(trim(l.city))
)
"""

INCOME_CLASS_SQL = """CASE WHEN monthly_income > 0 AND monthly_income <= 8000 THEN 'E'
    WHEN monthly_income > 8000 AND monthly_income <= 20000 THEN 'D'
    WHEN monthly_income > 20000 AND monthly_income <= 60000 THEN 'C'
    WHEN monthly_income > 60000 AND monthly_income <= 150000 THEN 'B'
    WHEN monthly_income > 150000 AND monthly_income <= 1000000000 THEN 'A' END"""

INCOME_CLASS_BINS_SQL = LATEST_CUSTOMERS_CTE + f"SELECT customer_id, {INCOME_CLASS_SQL} AS income_class FROM latest"

DERIVE_WALLET_BALANCE_SQL = LATEST_CUSTOMERS_CTE + """
SELECT customer_id, coalesce(monthly_income, 0) * 0.08 AS wallet_balance FROM latest WHERE wallet_balance IS NULL"""

DERIVE_CHURN_RISK_SQL = LATEST_CUSTOMERS_CTE + """,
peak AS (SELECT max(coalesce(monthly_transactions, 0)) AS m FROM latest)
SELECT customer_id,
    1 - coalesce(monthly_transactions, 0) / (CASE WHEN m = 0 THEN 1 ELSE m END)::DOUBLE * 0.7 AS churn_risk
FROM latest, peak"""

CLIP_AGE_SQL = LATEST_CUSTOMERS_CTE + """
SELECT customer_id, CASE WHEN age IS NULL THEN NULL ELSE least(greatest(age, 18), 90) END AS age FROM latest"""

FILTER_REGIONS_SQL = LATEST_CUSTOMERS_CTE + """
SELECT customer_id FROM clean WHERE region IN ('Southern Reach', 'Northern Hills')"""

FILTER_AGE_RANGE_SQL = LATEST_CUSTOMERS_CTE + "SELECT customer_id FROM latest WHERE age BETWEEN 25 AND 45"

TOP_CITIES_SQL = LATEST_CUSTOMERS_CTE + """
SELECT city, customers, row_number() OVER (ORDER BY customers DESC, city) AS rank_no FROM (
    SELECT city, count(*) AS customers FROM clean WHERE city IS NOT NULL GROUP BY city
) ORDER BY customers DESC, city LIMIT 10"""

MOST_ACTIVE_REGION_SQL = LATEST_CUSTOMERS_CTE + """
SELECT region, avg(monthly_transactions) AS avg_transactions FROM clean WHERE region IS NOT NULL
GROUP BY region ORDER BY avg_transactions DESC, region LIMIT 1"""

OVERALL_TOP_CATEGORY_SQL = LATEST_CUSTOMERS_CTE + """
SELECT top_category, count(*) AS customers FROM clean WHERE top_category IS NOT NULL
GROUP BY top_category ORDER BY customers DESC, top_category LIMIT 1"""

REGION_DEVICE_ROLLUP_SQL = LATEST_CUSTOMERS_CTE + """,
kept AS (SELECT region, device FROM clean WHERE region IS NOT NULL AND device IS NOT NULL)
SELECT 'detail' AS grain, region, device, count(*) AS customers FROM kept GROUP BY region, device
UNION ALL SELECT 'region', region, NULL, count(*) FROM kept GROUP BY region
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM kept"""

REGION_INCOME_PIVOT_SQL = LATEST_CUSTOMERS_CTE + """
SELECT region,
    count(*) FILTER (WHERE income_class = 'A') AS a, count(*) FILTER (WHERE income_class = 'B') AS b,
    count(*) FILTER (WHERE income_class = 'C') AS c, count(*) FILTER (WHERE income_class = 'D') AS d,
    count(*) FILTER (WHERE income_class = 'E') AS e
FROM clean WHERE region IS NOT NULL GROUP BY region"""

DUCKDB_SQL = {
    "income_class_bins": INCOME_CLASS_BINS_SQL,
    "derive_wallet_balance": DERIVE_WALLET_BALANCE_SQL,
    "derive_churn_risk": DERIVE_CHURN_RISK_SQL,
    "clip_age": CLIP_AGE_SQL,
    "filter_regions": FILTER_REGIONS_SQL,
    "filter_age_range": FILTER_AGE_RANGE_SQL,
    "top_cities": TOP_CITIES_SQL,
    "most_active_region": MOST_ACTIVE_REGION_SQL,
    "overall_top_category": OVERALL_TOP_CATEGORY_SQL,
    "region_device_rollup": REGION_DEVICE_ROLLUP_SQL,
    "region_income_pivot": REGION_INCOME_PIVOT_SQL,
}

CUSTOMER_VALIDATION_SQL = LATEST_CUSTOMERS_CTE + f""",
home AS (SELECT lower(city) AS city_key, min(region) AS home_region FROM region_cities GROUP BY 1),
checked AS (
    SELECT c.customer_id, list_sort(list_filter([
        CASE WHEN c.age IS NULL OR c.age < 18 OR c.age > 90 THEN 'age_range' END,
        CASE WHEN c.monthly_income IS NULL OR c.monthly_income <= 0 THEN 'income' END,
        CASE WHEN c.region IS NULL OR c.region NOT IN (SELECT region FROM geo_regions) THEN 'region' END,
        CASE WHEN c.city IS NULL OR h.city_key IS NULL THEN 'city' END,
        CASE WHEN c.region IN (SELECT region FROM geo_regions) AND h.city_key IS NOT NULL
             AND h.home_region <> c.region THEN 'city_region' END,
        CASE WHEN c.income_class IS NULL OR ({INCOME_CLASS_SQL}) IS NULL
             OR upper(c.income_class) <> ({INCOME_CLASS_SQL}) THEN 'income_class' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM clean c LEFT JOIN home h ON h.city_key = lower(c.city)
)
SELECT customer_id, reasons FROM checked WHERE len(reasons) > 0"""

FILTER_DOMAINS_SQL = LATEST_CUSTOMERS_CTE + """
SELECT list_sort(list(DISTINCT region) FILTER (WHERE region IS NOT NULL)) AS regions,
    min(age) AS min_age, max(age) AS max_age FROM clean"""

# Numeric customer columns in table order; a column varies when its non-null values differ.
VARYING_NUMERIC_COLUMNS_SQL = LATEST_CUSTOMERS_CTE + """,
flags AS (
    SELECT 'age' AS column_name, 0 AS pos, coalesce(min(age) <> max(age), false) AS varies FROM latest
    UNION ALL SELECT 'monthly_income', 1, coalesce(min(monthly_income) <> max(monthly_income), false) FROM latest
    UNION ALL SELECT 'monthly_transactions', 2, coalesce(min(monthly_transactions) <> max(monthly_transactions), false) FROM latest
    UNION ALL SELECT 'avg_transaction_amount', 3, coalesce(min(avg_transaction_amount) <> max(avg_transaction_amount), false) FROM latest
    UNION ALL SELECT 'wallet_balance', 4, coalesce(min(wallet_balance) <> max(wallet_balance), false) FROM latest
    UNION ALL SELECT 'app_usage_days', 5, coalesce(min(app_usage_days) <> max(app_usage_days), false) FROM latest
    UNION ALL SELECT 'churn_risk', 6, coalesce(min(churn_risk) <> max(churn_risk), false) FROM latest
)
SELECT column_name, (row_number() OVER (ORDER BY pos) - 1)::INT AS ordinal FROM flags WHERE varies"""

# The 11 features of all groups; region, lifestyle and device only when they vary.
SELECT_FEATURES_SQL = LATEST_CUSTOMERS_CTE + """,
v AS (
    SELECT coalesce(min(region) <> max(region), false) AS rv, coalesce(min(lifestyle) <> max(lifestyle), false) AS lv,
        coalesce(min(device) <> max(device), false) AS dv
    FROM clean
),
candidates AS (
    SELECT * FROM (VALUES ('age', 0), ('gender', 1), ('income_class', 2), ('monthly_income', 3), ('region', 4),
        ('monthly_transactions', 5), ('avg_transaction_amount', 6), ('wallet_balance', 7), ('app_usage_days', 8),
        ('lifestyle', 9), ('device', 10)) t(feature, pos)
)
SELECT feature, (row_number() OVER (ORDER BY pos) - 1)::INT AS ordinal FROM candidates, v
WHERE (feature <> 'region' OR rv) AND (feature <> 'lifestyle' OR lv) AND (feature <> 'device' OR dv)"""

_NUMERIC = ["age", "monthly_income", "monthly_transactions", "avg_transaction_amount", "wallet_balance",
            "app_usage_days", "churn_risk"]

# Pearson r for every ordered pair of the numeric columns over pairwise non-null rows.
CORRELATION_MATRIX_SQL = LATEST_CUSTOMERS_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
    CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0
         THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r FROM latest"""
    for a in _NUMERIC for b in _NUMERIC
)

DUCKDB_SQL.update({
    "customer_validation": CUSTOMER_VALIDATION_SQL,
    "filter_domains": FILTER_DOMAINS_SQL,
    "varying_numeric_columns": VARYING_NUMERIC_COLUMNS_SQL,
    "select_features": SELECT_FEATURES_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
})
