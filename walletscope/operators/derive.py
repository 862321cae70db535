"""Row-level derivations of customer fields and the domain-rule check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscope.functions import vocab
from walletscope.functions.cleaning import clip, income_class
from walletscope.sources.customers import Geography


def income_class_bins(customers: DataFrame, income: str = "monthly_income") -> DataFrame:
    """customer_id and the income class from right-closed bins (NULL outside them)."""
    return customers.select("customer_id", income_class(F.col(income)).alias("income_class"))


def derive_wallet_balance(customers: DataFrame) -> DataFrame:
    """For customers with no balance: 8% of monthly income, a NULL income counting as 0."""
    return customers.where(F.col("wallet_balance").isNull()).select(
        "customer_id",
        (F.coalesce(F.col("monthly_income").cast("double"), F.lit(0.0)) * F.lit(0.08)).alias("wallet_balance"),
    )


def churn_from_transactions(txns, max_txns) -> "F.Column":
    """``1 - t / m * 0.7`` with NULL t as 0 and a zero maximum treated as 1."""
    t = F.coalesce(txns.cast("double"), F.lit(0.0))
    m = F.when(max_txns == 0, F.lit(1.0)).otherwise(max_txns.cast("double"))
    return F.lit(1.0) - t / m * F.lit(0.7)


def max_transactions(customers: DataFrame) -> int:
    """The largest monthly transaction count (NULL as 0); one scalar reaches the Spark driver."""
    row = customers.agg(F.max(F.coalesce(F.col("monthly_transactions"), F.lit(0))).alias("m")).first()
    return int(row["m"] or 0)


def derive_churn_risk(customers: DataFrame) -> DataFrame:
    """Churn risk relative to the most active customer.

    The maximum is one global aggregate reduced to a scalar, not an
    unpartitioned window, so the customers stay distributed.
    """
    peak = max_transactions(customers)
    return customers.select(
        "customer_id", churn_from_transactions(F.col("monthly_transactions"), F.lit(peak)).alias("churn_risk")
    )


def clip_age(customers: DataFrame, lo: int = vocab.AGE_MIN, hi: int = vocab.AGE_MAX) -> DataFrame:
    """customer_id and age clamped to [lo, hi]; NULL stays NULL."""
    return customers.select("customer_id", clip(F.col("age"), lo, hi).alias("age"))


def validation_reasons(customers: DataFrame, geo: Geography) -> DataFrame:
    """Adds ``reasons``: sorted reason codes of every domain rule a customer breaks.

    Expects cleaned text (see ``clean_text_columns``).  Rules: age_range,
    income, region, city, city_region and income_class.
    """
    age = F.col("age")
    income = F.col("monthly_income")
    region = F.col("region")
    columns = customers.columns
    customers = customers.join(geo.cities.select("city_key", "home_region"), F.lower("city") == F.col("city_key"), "left")
    home = F.col("home_region")
    known_city = home.isNotNull()
    known_region = region.isin(geo.regions)
    expected_class = income_class(income)
    checks = [
        ("age_range", age.isNull() | (age < vocab.AGE_MIN) | (age > vocab.AGE_MAX)),
        ("city", F.col("city").isNull() | ~known_city),
        ("city_region", known_region & known_city & (home != region)),
        ("income", income.isNull() | (income <= 0)),
        ("income_class", F.col("income_class").isNull() | expected_class.isNull()
         | (F.upper(F.col("income_class")) != F.upper(expected_class))),
        ("region", region.isNull() | ~known_region),
    ]
    # Each check is written to be true or false, never NULL.
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]
    return customers.select(*columns, F.array_compact(F.array(*flags)).alias("reasons"))
