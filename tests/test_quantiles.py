"""Exact quantiles against Spark's own percentile, and the zero-filled matrix (rows made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from walletscope.operators import quantiles
from walletscope.operators.quantiles import exact_medians, exact_quantiles


def test_quantiles_equal_percentile_in_small_and_large_groups(spark):
    n = F.col("id")
    large = spark.range(60_000).select((n % 3).alias("g"), F.pmod(F.xxhash64("id"), F.lit(5000)).alias("tied"), F.when(n % 7 > 0, F.rand(1)).alias("gaps"))
    small = spark.createDataFrame([(7, 4, 1.5), (8, 1, None), (8, 2, None), (9, None, None)], "g long, tied long, gaps double")
    df, probs = large.union(small), [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    for accuracy in (100, 10_000, 100_000):
        got = {r.g: r for r in exact_quantiles(df, ["g"], ["tied", "gaps"], probs, accuracy).collect()}
        expected = {r.g: r for r in df.groupBy("g").agg(F.percentile("tied", probs).alias("tied"), F.percentile("gaps", probs).alias("gaps")).collect()}
        assert got.keys() == expected.keys() - {9}  # group 9 holds no value
        for g, row in got.items():
            assert row.tied == expected[g].tied
            assert row.gaps == (expected[g].gaps or [None] * len(probs))


def test_medians_of_a_whole_table(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (4, 3.0), (9, None)], "a long, b double")
    assert exact_medians(df, [], {"a": "x", "b": "y"}).collect() == [(3.0, 2.5)]
    assert exact_medians(df.limit(0), [], {"a": "x"}).first().x is None


def test_quantiles_of_a_whole_table_group_few_values(spark):
    df, probs = spark.range(50_000).select((F.col("id") % 977).alias("tied"), F.when(F.col("id") % 7 > 0, F.rand(1)).alias("gaps")), [0.0, 0.25, 0.5, 1.0]
    expected = df.agg(F.percentile("tied", probs), F.percentile("gaps", probs)).first()
    assert exact_quantiles(df, [], ["tied", "gaps"], probs, accuracy=1000).first() == expected
    assert quantiles._near_overall(df, ["gaps"], [0.5], [0.497, 0.503], 1000).count() < 1000
