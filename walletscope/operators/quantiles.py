"""Exact medians and quantiles of groups of any size.

Spark's own exact percentile keeps a count of every distinct value of a group
in one task.  Here an approximate pass first brackets each quantile; values
below a bracket are only counted, in every task, and just the few distinct
values inside it are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: list[str], columns: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """``keys`` and, for each of ``columns``, the array of its quantiles ``probs``.

    Quantiles between two values are interpolated linearly, as ``percentile``
    does; nulls are ignored.  A column without values in a group gives an array
    of nulls, and groups without any values are left out.  Keys must not be null.
    """
    group, place = [*keys, "_column"], [*keys, "_column", "_prob", "_rank"]
    # The approximate rank is off by at most rows / accuracy, so a margin of three times that holds both neighbours of a quantile.
    margin = 3 / accuracy
    around = [min(max(p + side * margin, 0.0), 1.0) for p in probs for side in (-1, 1)]
    inside = _near_in_groups(df, keys, columns, probs, around, accuracy) if keys else _near_overall(df, columns, probs, around, accuracy)
    inside = inside.withColumn("_upto", F.sum("_times").over(Window.partitionBy(*place).orderBy(F.asc_nulls_first("_value"))))
    found = inside.groupBy(*place).agg(
        F.min(F.when(F.col("_upto") > F.floor("_rank"), F.col("_value"))).alias("_lower"), F.min(F.when(F.col("_upto") > F.ceil("_rank"), F.col("_value"))).alias("_upper")
    )
    between = F.when(F.col("_lower") == F.col("_upper"), F.col("_lower")).otherwise(
        (F.ceil("_rank") - F.col("_rank")) * F.col("_lower") + (F.col("_rank") - F.floor("_rank")) * F.col("_upper")
    )
    return found.select(*group, "_prob", between.alias("_quantile")).groupBy(*keys).agg(*(
        F.array(*(F.max(F.when((F.col("_column") == i) & (F.col("_prob") == j), F.col("_quantile"))) for j in range(len(probs)))).alias(c)
        for i, c in enumerate(columns)
    ))


def _near_overall(df: DataFrame, columns: list[str], probs: list[float], around: list[float], accuracy: int) -> DataFrame:
    """Like ``_near_in_groups`` for the whole table, whose few brackets need no join: only the values inside are ever grouped."""
    numbers = df.select(*(F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(columns)))
    stats = numbers.agg(*(
        F.struct(F.count(c).alias("n"), F.min(c).alias("min"), F.max(c).alias("max"), F.percentile_approx(c, around, accuracy).alias("near")).alias(c) for c in numbers.columns
    )).first()
    entries, near, below = [], F.lit(False), []
    for i, (c, found) in enumerate(zip(numbers.columns, stats)):
        for j, p in enumerate(probs if found["n"] else []):
            low, high = (found["min"], found["max"]) if found["n"] <= accuracy else found["near"][2 * j:2 * j + 2]
            rank, within = p * (found["n"] - 1), F.col(c).between(low, high)
            near, below = near | within, [*below, (i, j, float(rank), F.count(F.when(F.col(c) < low, 1)))]
            entries.append(F.when(within, F.struct(F.lit(i).alias("_column"), F.lit(j).alias("_prob"), F.lit(float(rank)).alias("_rank"), F.col(c).alias("_value"))))
    schema = "_column int, _prob int, _rank double, _value double, _times long"
    if not entries:
        return df.sparkSession.createDataFrame([], schema)
    times = numbers.agg(*(count.alias(f"_{i}") for i, (*_, count) in enumerate(below))).first()
    smaller = df.sparkSession.createDataFrame([(i, j, rank, None, n) for (i, j, rank, _), n in zip(below, times) if n], schema)
    inside = numbers.where(near).select(F.inline(F.array_compact(F.array(*entries))))
    return inside.groupBy("_column", "_prob", "_rank", "_value").agg(F.count("*").alias("_times")).unionByName(smaller)


def _near_in_groups(df: DataFrame, keys: list[str], columns: list[str], probs: list[float], around: list[float], accuracy: int) -> DataFrame:
    """How often each value near a quantile occurs (``_times``), and under a null ``_value`` how many lie before these."""
    entries = [F.struct(F.lit(i).alias("_column"), F.col(c).cast("double").alias("_value")) for i, c in enumerate(columns)]
    values = df.select(*keys, F.explode(F.array(*entries)).alias("_e")).select(*keys, "_e.*").where("_value is not null")
    group = [*keys, "_column"]
    stats = values.groupBy(*group).agg(
        F.count("*").alias("_n"), F.min("_value").alias("_min"), F.max("_value").alias("_max"), F.percentile_approx("_value", around, accuracy).alias("_near")
    )
    few = F.col("_n") <= accuracy
    brackets = stats.select(*group, F.explode(F.array(*(
        F.struct(
            F.lit(j).alias("_prob"), (F.lit(p) * (F.col("_n") - 1)).alias("_rank"),
            F.when(few, F.col("_min")).otherwise(F.col("_near")[2 * j]).alias("_low"), F.when(few, F.col("_max")).otherwise(F.col("_near")[2 * j + 1]).alias("_high"),
        ) for j, p in enumerate(probs)
    ))).alias("_b")).select(*group, "_b.*")

    counted = values.groupBy(*group, "_value").agg(F.count("*").alias("_times"))
    return (
        counted.join(brackets, group).where("_value <= _high")
        .groupBy(*group, "_prob", "_rank", F.when(F.col("_value") >= F.col("_low"), F.col("_value")).alias("_value")).agg(F.sum("_times").alias("_times"))
    )


def exact_medians(df: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """``keys`` and the median of each column of ``columns`` under its new name there."""
    found = exact_quantiles(df, keys, list(columns), [0.5])
    return found.select(*keys, *(F.col(c)[0].alias(name) for c, name in columns.items()))
