"""Segmenting every upload separately.

An analyst who uploads a customer file gets that file segmented on its own:
features are chosen, encoded and standardised within the upload, and
k-means runs on the upload's records only.  Every step is keyed by
``upload_id``, so all uploads advance together:

* features are chosen, encoded and standardised in long form, one row per
  (upload, record, feature) z-score;
* the z-scores of a record become one vector, and the vectors of an upload meet
  in one task, which runs all k-means rounds on them; they are shuffled once;
* the few uploads with more than ``WHOLE`` records get distributed rounds,
  which move only sums (:func:`walletscope.operators.kmeans.lloyd`).

Start centres are each upload's first k records by line number, so a run is
reproducible.  Names come from the same rules as the main segmentation,
over per-(upload, cluster) medians.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions import vocab
from walletscope.functions.cleaning import parse_number
from walletscope.operators import kmeans, naming
from walletscope.operators.quantiles import exact_medians
from walletscope.operators.uploads import KEY_NUMERIC
from walletscope.session import cut_lineage, ship_package, stored

FEATURES = [c for _, cols in vocab.FEATURE_GROUPS for c in cols]
WHOLE = 200_000  # records of an upload that one task takes
KEY = ["upload_id", "line_no"]
AFTER_FIELDS = 1 << 30  # places of derived columns, behind those of any file


def upload_features(customers: DataFrame, min_customers: int = vocab.MIN_CUSTOMERS_TO_CLUSTER,
                    min_features: int = vocab.MIN_FEATURES, columns: list[str] = FEATURES) -> DataFrame:
    """Per upload: the chosen features (ordered) or the reason the upload is not segmented."""
    stats = customers.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(c).alias(f"n_{c}") for c in FEATURES],
        *[F.coalesce(F.min(c) != F.max(c), F.lit(False)).alias(f"v_{c}") for c in vocab.MUST_VARY],
    )
    usable = [
        F.when((F.col(f"n_{c}") > 0) & (F.col(f"v_{c}") if c in vocab.MUST_VARY else F.lit(True)), F.lit(c))
        for c in columns
    ]
    chosen = stats.select("upload_id", "records", F.col("n_monthly_transactions").alias("txn_known"),
                          F.array_compact(F.array(*usable)).alias("features"))
    reason = (
        F.when(F.col("records") < min_customers, F.lit("too_few_customers"))
        .when(F.col("txn_known") == 0, F.lit("no_monthly_transactions"))
        .when(F.size("features") < min_features, F.lit("too_few_features"))
    )
    return chosen.select("upload_id", "records", "features", reason.alias("refused"))


def standardized_long(customers: DataFrame, plan: DataFrame) -> DataFrame:
    """(upload_id, line_no, feature, z) for the chosen features of accepted uploads."""
    accepted = plan.where(F.col("refused").isNull()).select("upload_id", F.explode("features").alias("feature"))
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 (F.coalesce(F.col(c), F.lit("nan")) if c in vocab.TEXT_FEATURES else F.lit(None)).cast("string").alias("text"),
                 (F.lit(None) if c in vocab.TEXT_FEATURES else F.col(c)).cast("double").alias("num"))
        for c in FEATURES
    ])
    long = customers.select(*KEY, F.explode(entries).alias("e")).select(*KEY, "e.feature", "e.text", "e.num")
    long = long.join(accepted, ["upload_id", "feature"], "left_semi")
    # Text codes: rank among the upload's distinct values (a small table), joined back.
    values = long.where(F.col("text").isNotNull()).select("upload_id", "feature", "text").distinct()
    ranks = values.withColumn(
        "code", (F.dense_rank().over(Window.partitionBy("upload_id", "feature").orderBy("text")) - 1).cast("double")
    )
    medians = exact_medians(long.where(F.col("text").isNull()), ["upload_id", "feature"], {"num": "med"})
    raw = (
        long.join(ranks, ["upload_id", "feature", "text"], "left")
        .join(medians, ["upload_id", "feature"], "left")
        .select(*KEY, "feature", F.coalesce(F.col("code"), F.col("num"), F.col("med")).alias("x"))
    )
    return standardized(raw)


def standardized(raw: DataFrame) -> DataFrame:
    """(upload_id, line_no, feature, z): each feature ``x`` with mean 0 and standard deviation 1 in its upload, a constant one 0."""
    moments = raw.groupBy("upload_id", "feature").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
    return raw.join(moments, ["upload_id", "feature"]).select(
        *KEY, "feature",
        F.when(F.coalesce(F.col("s"), F.lit(0.0)) <= 1e-12, F.lit(0.0)).otherwise((F.col("x") - F.col("m")) / F.col("s")).alias("z"),
    )


def lloyd(points: np.ndarray, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The cluster of each point (the lowest id on ties) after ``rounds`` rounds from the first ``k`` points, and the centres.

    A centre that lost all its points stays where it was.
    """
    def nearest() -> np.ndarray:
        return np.stack([((points - centre) ** 2).sum(1) for centre in centres], 1).argmin(1)

    centres = points[:k].copy()
    clusters = nearest()
    for _ in range(rounds):
        for c in np.unique(clusters):
            centres[c] = points[clusters == c].mean(0)
        before, clusters = clusters, nearest()
        if (before == clusters).all():
            break
    return clusters, centres


def own_numeric_columns(catalog: DataFrame, layout: DataFrame) -> DataFrame:
    """Per upload its numeric columns in order: upload_id, place, name.

    First come the columns of the file, by position, then those derived from
    others.  The six key columns count whatever their text, as they are made numeric.
    """
    own = catalog.where(F.col("kept") & (F.col("numeric") | F.col("name").isin(KEY_NUMERIC))).select("upload_id", F.col("field_no").alias("place"), "name")
    derived = {
        "age": F.col("derive_age"), "monthly_transactions": F.col("derive_transactions"),
        "wallet_balance": ~F.col("has_wallet_balance") & F.col("has_monthly_income"),
        "churn_risk": ~F.col("has_churn_risk") & (F.col("has_monthly_transactions") | F.col("derive_transactions")),
    }
    after = F.array(*(F.when(is_derived, F.struct(F.lit(AFTER_FIELDS + i).alias("place"), F.lit(c).alias("name"))) for i, (c, is_derived) in enumerate(derived.items())))
    return own.unionByName(layout.select("upload_id", F.inline(F.array_compact(after))))


def numeric_values(records: DataFrame, customers: DataFrame, columns: DataFrame) -> DataFrame:
    """(upload_id, line_no, feature, x): every value of the numeric columns, complete; the feature is the column's place.

    The key columns come from the normalised ``customers``; the others are read from
    the fields, where a null takes the column's median.
    """
    is_key = F.col("name").isin(KEY_NUMERIC)
    places = columns.groupBy("upload_id").agg(
        F.collect_list(F.when(~is_key, F.col("place"))).alias("fields_at"), F.map_from_entries(F.collect_list(F.when(is_key, F.struct("name", "place")))).alias("keys_at")
    )
    number = F.transform("fields_at", lambda at: F.struct(at.alias("feature"), parse_number(F.get("fields", at)).alias("x")))
    others = records.join(places, "upload_id").select(*KEY, F.inline(number))
    medians = exact_medians(others, ["upload_id", "feature"], {"x": "median"})
    others = others.join(medians, ["upload_id", "feature"]).select(*KEY, "feature", F.coalesce("x", "median").alias("x"))
    keys = F.array(*(F.struct(F.element_at("keys_at", F.lit(c)).alias("feature"), F.col(c).alias("x")) for c in KEY_NUMERIC))
    return others.unionByName(customers.join(places, "upload_id").select(*KEY, F.inline(keys)).where("feature is not null"))


def segment_by_own_columns(
    records: DataFrame, customers: DataFrame, catalog: DataFrame, layout: DataFrame, rural_regions: list[str], groups: list[str],
    k: int = 5, rounds: int = 20, max_features: int = 10,
) -> dict[str, DataFrame]:
    """Segment uploads by whatever numeric columns they have, where the feature ``groups`` leave fewer than two features.

    The first ``max_features`` columns with two or more values are the features.
    Returns ``features`` (upload_id, ordinal, feature), ``left_out`` (upload_id,
    reason) and ``segmented``.
    """
    chosen = upload_features(customers, columns=[c for name, columns in vocab.FEATURE_GROUPS if name in groups for c in columns])
    has_transactions = F.col("has_monthly_transactions") | F.col("derive_transactions")
    plan = layout.select("upload_id", has_transactions.alias("segmentable")).join(chosen, "upload_id", "left").select("upload_id", (
        F.when(F.coalesce("records", F.lit(0)) < vocab.MIN_CUSTOMERS_TO_CLUSTER, "too_few_customers").when(~F.col("segmentable"), "no_monthly_transactions")
        .when(F.size("features") >= vocab.MIN_FEATURES, "enough_chosen_features")
    ).alias("reason"))
    plan = cut_lineage(plan)
    columns = cut_lineage(own_numeric_columns(catalog, layout).join(plan.where("reason is null"), "upload_id", "left_semi"))
    values = stored(numeric_values(records, customers, columns), "upload-numbers")
    varying = values.groupBy("upload_id", F.col("feature").alias("place")).agg((F.min("x") < F.max("x")).alias("varies")).where("varies")
    ordinal = F.row_number().over(Window.partitionBy("upload_id").orderBy("place"))
    features = columns.join(varying, ["upload_id", "place"]).withColumn("ordinal", ordinal).where(F.col("ordinal") <= max_features)
    enough = F.count("*").over(Window.partitionBy("upload_id")) >= vocab.MIN_FEATURES
    features = cut_lineage(features.withColumn("enough", enough).where("enough").select("upload_id", "place", "ordinal", F.col("name").alias("feature")))
    used = features.select("upload_id", F.col("place").alias("feature"))
    left_out = plan.join(features.select("upload_id").distinct(), "upload_id", "left_anti").select("upload_id", F.coalesce("reason", F.lit("too_few_features")).alias("reason"))
    z = stored(standardized(values.join(used, ["upload_id", "feature"], "left_semi")), "upload-vectors")
    segmented = named_clusters(customers, cluster_records(z, k, rounds)[0], rural_regions)
    return {"features": features.drop("place"), "left_out": left_out, "segmented": segmented}


def cluster_records(z: DataFrame, k: int, rounds: int, whole: int = WHOLE) -> tuple[DataFrame, DataFrame]:
    """The cluster of every record after ``rounds`` rounds of k-means in each upload, and the centres (upload_id, cluster, feature, c)."""
    spark = z.sparkSession
    ordered = F.sort_array(F.collect_set(F.struct("feature", "z")))
    vectors = stored(z.groupBy(*KEY).agg(ordered.alias("v")).select(*KEY, F.col("v.feature").alias("names"), F.col("v.z").alias("features")), "upload-points")
    large = [r["upload_id"] for r in vectors.groupBy("upload_id").count().where(F.col("count") > whole).collect()]

    def fit(upload: pd.DataFrame) -> pd.DataFrame:
        upload = upload.sort_values("line_no")
        clusters, centres = lloyd(np.stack(upload["features"]), k, rounds)
        members = pd.DataFrame({"upload_id": upload["upload_id"], "line_no": upload["line_no"].astype("Int64"), "cluster": clusters, "centre": None})
        middle = pd.DataFrame({"upload_id": upload["upload_id"].iloc[0], "line_no": pd.array([None] * len(centres), "Int64"), "cluster": range(len(centres)), "centre": list(centres)})
        return pd.concat([members, middle])

    schema = f"upload_id {z.schema['upload_id'].dataType.simpleString()}, line_no {z.schema['line_no'].dataType.simpleString()}, cluster int, centre array<double>"
    ship_package(spark)
    fits = stored(vectors.where(~F.col("upload_id").isin(large)).select(*KEY, "features").groupBy("upload_id").applyInPandas(fit, schema), "upload-clusters")
    assigned, centres = fits.where("line_no is not null").select(*KEY, "cluster"), fits.where("line_no is null").select("upload_id", "cluster", "centre")
    for upload in large:
        own = vectors.where(F.col("upload_id") == upload)
        first = [r["features"] for r in own.orderBy("line_no").limit(k).collect()]
        found = kmeans.lloyd(own, first, rounds, until_stable=True, with_cost=False).centres
        assigned = assigned.unionByName(kmeans.assign(own, found).select(*KEY, "cluster"))
        centres = centres.unionByName(spark.createDataFrame([(upload, c, centre) for c, centre in enumerate(found)], centres.schema))
    names = vectors.groupBy("upload_id").agg(F.first("names").alias("feature"))
    each = F.inline(F.arrays_zip("feature", F.col("centre").alias("c")))
    return assigned, centres.join(names, "upload_id").select("upload_id", "cluster", each)


def named_clusters(customers: DataFrame, assigned: DataFrame, rural_regions: list[str]) -> DataFrame:
    """The cluster of every record with its name, by the rules for segments applied within each upload."""
    clustered = customers.join(assigned, KEY)
    group = ["upload_id", "cluster"]
    measures = {"age": "median_age", "monthly_income": "median_income", "monthly_transactions": "median_transactions"}
    regions = clustered.groupBy(*group).agg(F.mode("region", deterministic=True).alias("modal_region"))
    medians = regions.join(exact_medians(clustered, group, measures), group, "left")
    names = naming.dedupe_segment_names(
        naming.name_segments(medians, rural_regions, within=("upload_id",)), within=("upload_id",)
    )
    return assigned.join(names, ["upload_id", "cluster"], "left").select(*KEY, "cluster", "segment_name")


def segment_uploads(customers: DataFrame, rural_regions: list[str], k: int = 5, rounds: int = 20) -> dict[str, DataFrame]:
    """Segment every accepted upload; returns the plan (with refusals) and the segmented records."""
    plan = cut_lineage(upload_features(customers))
    assigned, centres = cluster_records(cut_lineage(standardized_long(customers, plan)), k, rounds)
    return {"plan": plan, "segmented": named_clusters(customers, assigned, rural_regions), "centres": centres}
