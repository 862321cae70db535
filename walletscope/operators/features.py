"""Feature encoding and standardisation for clustering.

A :class:`FeatureModel` holds what a fit learned: the ordinal code of every
text value, the median used for missing numbers, and each feature's mean and
population standard deviation.  The codes are a stored table that is joined to
the customers, as text features may have any number of values; the rest is a
few numbers per feature.  A model can be stored to score new customers later.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletscope.functions import vocab
from walletscope.operators.quantiles import exact_medians
from walletscope.operators.selection import choose_features
from walletscope.session import stored

MISSING_TEXT = "nan"
UNSEEN_CODE = -1


@dataclass
class FeatureModel:
    features: list[str]
    text: list[str] = field(default_factory=list)
    codes: DataFrame | None = None  # feature, value, code
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    sds: dict[str, float] = field(default_factory=dict)

    def encoded(self, customers: DataFrame) -> DataFrame:
        """``customers`` with each text feature as the 0-based rank of its value among the fitted ones; unseen -> -1."""
        for c in self.text:
            codes = self.codes.where(F.col("feature") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
            customers = (
                customers.join(codes, F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT)) == F.col("_value"), "left")
                .withColumn(c, F.coalesce("_code", F.lit(UNSEEN_CODE)).cast("double")).drop("_value", "_code")
            )
        return customers

    # -- expressions over encoded customers ----------------------------------
    def raw(self, name: str) -> Column:
        """The code (text) or imputed value (numeric) before standardising."""
        return F.coalesce(F.col(name).cast("double"), F.lit(self.medians.get(name)).cast("double"))

    def z(self, name: str) -> Column:
        sd = self.sds.get(name) or 0.0
        if sd == 0.0:
            return F.lit(0.0)
        return (self.raw(name) - F.lit(self.means[name])) / F.lit(sd)

    def vector(self) -> Column:
        return F.array(*[self.z(c) for c in self.features])


def text_codes(customers: DataFrame, text: list[str]) -> DataFrame:
    """feature, value and code: the ordinal codes of all values of the text features.

    The distinct values are sorted by range, so each task ranks its own range; a
    row per range and feature then tells how many values come before it.
    """
    values = F.array(*(F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit(MISSING_TEXT)).alias("value")) for c in text))
    distinct = stored(customers.select(F.explode(values).alias("v")).select("v.*").distinct(), "text-values")
    place = F.monotonically_increasing_id()  # the number of the range in the upper bits, a running number below
    placed = stored(distinct.orderBy("feature", "value").withColumn("place", place).withColumn("range", F.shiftright("place", 33)), "text-places")
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("feature", "range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    ranges = ranges.select("feature", "range", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(ranges), ["feature", "range"]).select("feature", "value", (F.col("before") + F.col("place") - F.col("first")).alias("code"))


def fit_feature_model(customers: DataFrame, features: list[str]) -> FeatureModel:
    """Learn codes, medians, means and deviations."""
    text = [c for c in features if c in vocab.TEXT_FEATURES or dict(customers.dtypes)[c] == "string"]
    numeric = [c for c in features if c not in text]
    model = FeatureModel(list(features), text)
    if text:
        model.codes = stored(text_codes(customers, text), "text-codes")
    if numeric:
        found = exact_medians(customers, [], {c: c for c in numeric}).first()
        model.medians = {c: found[c] for c in numeric}
    moments = model.encoded(customers).agg(
        *[F.avg(model.raw(c)).alias(f"m_{c}") for c in features],
        *[F.stddev_pop(model.raw(c)).alias(f"s_{c}") for c in features],
    ).first()
    for c in features:
        model.means[c] = float(moments[f"m_{c}"] or 0.0)
        sd = float(moments[f"s_{c}"] or 0.0)
        # Treat round-off sized deviations of a constant column as zero.
        model.sds[c] = sd if sd > 1e-12 * max(1.0, abs(model.means[c])) else 0.0
    return model


def feature_vectors(
    customers: DataFrame,
    features: list[str] | None = None,
    model: FeatureModel | None = None,
    keep: tuple[str, ...] = ("customer_id", "cluster"),
) -> DataFrame:
    """customer_id (+ cluster if present) and ``features``, the standardised vector."""
    if model is None:
        if features is None:
            features = choose_features(customers)
        model = fit_feature_model(customers, features)
    kept = [c for c in keep if c in customers.columns]
    return model.encoded(customers).select(*kept, model.vector().alias("features"))


def label_codes(customers: DataFrame, model: FeatureModel) -> DataFrame:
    """One row per customer and text feature: the ordinal code before standardising."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("int").alias("code")) for c in model.text]
    return model.encoded(customers).select("customer_id", F.explode(F.array(*entries)).alias("e")).select(
        "customer_id", "e.feature", "e.code"
    )


def standardized_long(customers: DataFrame, model: FeatureModel) -> DataFrame:
    """One row per customer and feature with its z-score."""
    entries = [F.struct(F.lit(c).alias("feature"), model.z(c).alias("z")) for c in model.features]
    return model.encoded(customers).select("customer_id", F.explode(F.array(*entries)).alias("e")).select(
        "customer_id", "e.feature", "e.z"
    )


def save_model(spark: SparkSession, model: FeatureModel, path: str, extra: dict | None = None) -> None:
    """Store the model below ``path``: the text codes as a table, the rest (and any extra fitted state) as JSON."""
    numbers = {"features": model.features, "text": model.text, "medians": model.medians, "means": model.means, "sds": model.sds}
    payload = json.dumps({"model": numbers, "extra": extra or {}}, sort_keys=True)
    spark.createDataFrame([(payload,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/parameters")
    if model.text:
        model.codes.write.mode("overwrite").parquet(f"{path}/codes")


def load_model(spark: SparkSession, path: str) -> tuple[FeatureModel, dict]:
    payload = json.loads(spark.read.text(f"{path}/parameters").first()["value"])
    codes = spark.read.parquet(f"{path}/codes") if payload["model"]["text"] else None
    return FeatureModel(**payload["model"], codes=codes), payload["extra"]
