"""Hand-worked cases for customer cleaning, derivations, validation and rankings (rows made up for the test)."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from walletscope.functions import vocab
from walletscope.functions.cleaning import canonical_spelling, clip, income_class, parse_number
from walletscope.operators import derive, selection
from walletscope.sources.customers import clean_text_columns, latest_customers, load_geography


def geography(spark):
    rows = [("Alpha", "Coast", False), ("Beta", "Coast", False), ("Gamma", "Hills", True)]
    return load_geography(spark.createDataFrame(rows, "city string, region string, rural boolean"))


def test_income_class_bins_are_right_closed(spark):
    values = [0.0, 8000.0, 8000.01, 20000.0, 60000.0, 150000.0, 150001.0, None, -5.0, 2e9]
    df = spark.createDataFrame([(v,) for v in values], "income double")
    got = [r[0] for r in df.select(income_class(F.col("income"))).collect()]
    assert got == [None, "E", "D", "D", "C", "B", "A", None, None, None]


def test_churn_risk_relative_to_most_active(spark):
    df = spark.createDataFrame([(1, 0), (2, 5), (3, 10), (4, None)], "customer_id long, monthly_transactions long")
    got = {r[0]: r[1] for r in derive.derive_churn_risk(df).collect()}
    expected = {1: 1.0, 2: 0.65, 3: 0.3, 4: 1.0}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - v) < 1e-12 for k, v in expected.items())
    zeros = spark.createDataFrame([(1, 0), (2, 0)], "customer_id long, monthly_transactions long")
    assert [r[1] for r in derive.derive_churn_risk(zeros).collect()] == [1.0, 1.0]


def test_wallet_balance_only_for_missing_balances(spark):
    df = spark.createDataFrame([(1, 50000.0, None), (2, None, None), (3, 1000.0, 7.0)],
                               "customer_id long, monthly_income double, wallet_balance double")
    got = {r[0]: r[1] for r in derive.derive_wallet_balance(df).collect()}
    assert got == {1: 4000.0, 2: 0.0}


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(5,), (150,), (40,), (None,)], "age long")
    assert [r[0] for r in df.select(clip(F.col("age"), 18, 90)).collect()] == [18, 90, 40, None]


def test_canonical_spelling_trims_and_matches_case_insensitively(spark):
    df = spark.createDataFrame([(" male ",), ("IOS",), ("  Other  ",), (None,)], "v string")
    got = [r[0] for r in df.select(canonical_spelling(F.col("v"), vocab.GENDERS + vocab.DEVICES)).collect()]
    assert got == ["Male", "iOS", "Other", None]


def test_parse_number_accepts_decimals_only(spark):
    df = spark.createDataFrame([(" 12 ",), ("-1.5e3",), ("12d",), ("thirty",), ("n/a",), (".5",), ("NaN",)], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [12.0, -1500.0, None, None, None, 0.5, None]


def test_latest_version_wins_and_copies_count_once(spark):
    t = datetime.datetime
    rows = [
        (1, 30, t(2024, 1, 1)), (1, 31, t(2024, 6, 1)), (1, 31, t(2024, 6, 1)),  # exact re-send
        (2, 50, t(2025, 1, 1)), (2, 49, t(2024, 1, 1)),  # late arrival of an older version
    ]
    df = spark.createDataFrame(rows, "customer_id long, age long, updated_at timestamp")
    got = {r["customer_id"]: r["age"] for r in latest_customers(df).collect()}
    assert got == {1: 31, 2: 50}


def test_validation_reasons_sorted_and_complete(spark):
    rows = [
        (1, 40, 30000.0, "Coast", "Alpha", "C"),     # clean
        (2, 10, 0.0, "Nowhere", None, "C"),          # age, income, region, city, class
        (3, 40, 30000.0, "Hills", "alpha", "c"),     # city in another region; class case-insensitive
        (4, None, 5000.0, "Coast", "Beta", None),    # age NULL, class NULL
    ]
    df = spark.createDataFrame(rows, "customer_id long, age long, monthly_income double, region string, "
                                     "city string, income_class string")
    checked = derive.validation_reasons(clean_text_columns(df, geography(spark)), geography(spark))
    got = {r["customer_id"]: r["reasons"] for r in checked.collect()}
    assert got[1] == []
    assert got[2] == ["age_range", "city", "income", "income_class", "region"]
    assert got[3] == ["city_region"]
    assert got[4] == ["age_range", "income_class"]


def test_feature_choice_refuses_small_inputs(spark):
    rows = [(i, 20 + i % 30, "Male", "A", 1000.0 * i, "Coast", i % 7, 10.0, 5.0, 3, "Gamer", "iOS")
            for i in range(49)]
    schema = ("customer_id long, age long, gender string, income_class string, monthly_income double, "
              "region string, monthly_transactions long, avg_transaction_amount double, wallet_balance double, "
              "app_usage_days long, lifestyle string, device string")
    small = spark.createDataFrame(rows, schema)
    try:
        selection.choose_features(small)
        raise AssertionError("49 customers must be refused")
    except selection.SegmentationRefused:
        pass
    enough = spark.createDataFrame(rows + [(49, 33, "Female", "B", 5.0, "Coast", 1, 2.0, 3.0, 4, "Gamer", "iOS")],
                                   schema)
    features = selection.choose_features(enough)
    # region, lifestyle and device do not vary here, so they are left out.
    assert features == ["age", "gender", "income_class", "monthly_income", "monthly_transactions",
                        "avg_transaction_amount", "wallet_balance", "app_usage_days"]


def test_correlation_laws(spark):
    rows = [(1.0, 2.0, None), (2.0, 4.1, 1.0), (3.0, 6.3, 1.0), (4.0, 7.9, 1.0), (None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r[0], r[1]): r[2] for r in selection.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert abs(got[("a", "a")] - 1.0) < 1e-12
    assert got[("a", "b")] == got[("b", "a")]
    assert 0.99 < got[("a", "b")] <= 1.0
    assert got[("a", "c")] is None  # c is constant where a is present


def test_correlation_of_large_values_and_many_columns(spark):
    columns = [f"c{i}" for i in range(12)]
    df = spark.range(500).selectExpr("id", *(f"if(id % {i + 7} = 0, null, 1e9 + id % {2 * i + 3}) AS c{i}" for i in range(12)))
    expected = df.toPandas()[columns].corr()
    got = {(r.col_a, r.col_b): r.r for r in selection.correlation_matrix(df, columns).collect()}
    assert len(got) == 144
    assert all(abs(got[a, b] - expected.loc[a, b]) < 1e-6 for a in columns for b in columns)


def test_any_number_of_cities(spark):
    cities = spark.range(30_000).selectExpr("concat('City ', id) AS city", "if(id % 2 = 0, 'Coast', 'Hills') AS region", "id % 2 = 1 AS rural")
    rows = spark.createDataFrame([(1, " city 29999", "Coast"), (2, "CITY 4 ", "coast"), (3, "Nowhere ", None), (4, None, "Hills")], "customer_id long, city string, region string")
    cleaned = clean_text_columns(rows, load_geography(cities)).orderBy("customer_id").collect()
    assert [r.city for r in cleaned] == ["City 29999", "City 4", "Nowhere", None]
