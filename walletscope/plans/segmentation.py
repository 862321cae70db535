"""End-to-end customer segmentation: features, k-means, names, map, scoring.

The pipeline mirrors what an analyst does when segmenting the base:

1. take the current customers, clean their text and apply the region and
   age filters;
2. choose the features of the selected groups (refusing too few customers
   or features);
3. encode text features as ordinal codes, fill missing numbers with the
   median and standardise everything (:class:`FeatureModel`);
4. cluster with k-means (best of several starts), name the clusters from
   their medians and project everyone onto two principal components;
5. store the segmented customers, the run metrics and the fitted model so
   new customers can be scored against it later.
"""

from __future__ import annotations

import datetime
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.functions import vocab
from walletscope.operators import features as feat
from walletscope.operators import kmeans as km
from walletscope.operators import naming, pca, selection, silhouette
from walletscope.plans import customers as customer_sql
from walletscope.plans.customers import cleaned_customers, geography
from walletscope.session import run_dir, stored

DEFAULT_SEEDS = [42 + i for i in range(10)]
FEATURE_COLUMNS = [c for _, columns in vocab.FEATURE_GROUPS for c in columns]


def segmentation_input(
    spark: SparkSession,
    tables: str,
    regions: list[str] | None = None,
    age_range: tuple[float, float] | None = None,
    columns: list[str] | None = None,
) -> tuple[DataFrame, object]:
    """Cleaned current customers after the optional region and age filters.

    The result is stored: feature choice, the feature model and the vectors
    each read it, and recomputing the latest-version aggregate for each would
    triple the scan.  Jobs that only need vectors pass ``FEATURE_COLUMNS``.
    """
    customers, geo = cleaned_customers(spark, tables, columns)
    customers = selection.filter_regions(customers, regions)
    if age_range is not None:
        customers = selection.filter_age_range(customers, *age_range)
    return stored(customers, "segmentation-input"), geo


def fitted_vectors(customers: DataFrame, groups: list[str] | None = None) -> tuple[feat.FeatureModel, DataFrame]:
    """Fit the feature model and return it with the stored standardised vectors."""
    features = selection.choose_features(customers, groups)
    model = feat.fit_feature_model(customers, features)
    return model, stored(feat.feature_vectors(customers, model=model), "feature-vectors")


# -- single-step jobs -------------------------------------------------------

def label_encode(spark: SparkSession, tables: str) -> DataFrame:
    customers, _ = segmentation_input(spark, tables, columns=FEATURE_COLUMNS)
    model = feat.fit_feature_model(customers, selection.choose_features(customers))
    return feat.label_codes(customers, model)


def standardize_features(spark: SparkSession, tables: str) -> DataFrame:
    customers, _ = segmentation_input(spark, tables, columns=FEATURE_COLUMNS)
    model = feat.fit_feature_model(customers, selection.choose_features(customers))
    return feat.standardized_long(customers, model)


def kmeans_cluster(spark: SparkSession, tables: str, k: int = 5, starts: int = 10) -> DataFrame:
    customers, _ = segmentation_input(spark, tables, columns=FEATURE_COLUMNS)
    _, vectors = fitted_vectors(customers)
    result = km.kmeans_best_of(vectors, k, DEFAULT_SEEDS[:starts])
    return km.assign(vectors, result.centres).select("customer_id", "cluster")


def first_customers_as_centres(vectors: DataFrame, k: int) -> list[list[float]]:
    """Vectors of the k customers with the smallest ids (a bounded top-k)."""
    rows = vectors.orderBy("customer_id").limit(k).select("features").collect()
    return [list(r["features"]) for r in rows]


def kmeans_fixed_start(spark: SparkSession, tables: str, k: int = 5, rounds: int = 20) -> DataFrame:
    customers, _ = segmentation_input(spark, tables, columns=FEATURE_COLUMNS)
    _, vectors = fitted_vectors(customers)
    result = km.lloyd(vectors, first_customers_as_centres(vectors, k), rounds, with_cost=False)
    return km.assign(vectors, result.centres).select("customer_id", "cluster")


def kmeans_k_sweep(spark: SparkSession, tables: str, ks: range = range(2, 9), starts: int = 10) -> DataFrame:
    """Cost and silhouette for each k, to choose the number of segments.

    All fits share their passes over the stored vectors, and one pass over the
    customers' distances scores them all.
    """
    customers, _ = segmentation_input(spark, tables, columns=FEATURE_COLUMNS)
    _, vectors = fitted_vectors(customers)
    results = km.kmeans_best_of_each(vectors, list(ks), DEFAULT_SEEDS[:starts])
    clusters = F.array(*(km.nearest_centre(results[k].centres) for k in ks))
    assigned = stored(vectors.select("customer_id", clusters.alias("clusters"), "features"), "swept-clusters")
    scores = {r.clustering: r.silhouette for r in silhouette.silhouette_scores(assigned).collect()}
    return spark.createDataFrame([(k, float(results[k].cost), float(scores[i])) for i, k in enumerate(ks)], "k int, cost double, silhouette double")


def pca_project(spark: SparkSession, tables: str) -> DataFrame:
    customers, _ = segmentation_input(spark, tables, columns=FEATURE_COLUMNS)
    _, vectors = fitted_vectors(customers)
    return pca.pca_project(vectors, pca.fit_pca(vectors))


def pca_explained_variance(spark: SparkSession, tables: str) -> DataFrame:
    customers, _ = segmentation_input(spark, tables, columns=FEATURE_COLUMNS)
    _, vectors = fitted_vectors(customers)
    model = pca.fit_pca(vectors)
    return spark.createDataFrame([(i + 1, r) for i, r in enumerate(model.ratios[:2])], "component int, ratio double")


# -- the full run ------------------------------------------------------------

@dataclass
class SegmentationRun:
    segmented: DataFrame  # customer_id, cluster, segment_name, pca_x, pca_y
    customers: DataFrame  # the filtered customers with cluster and segment_name
    names: DataFrame
    metrics: dict
    model: feat.FeatureModel
    centres: list[list[float]]
    out_dir: str


def run_segmentation(
    spark: SparkSession,
    tables: str,
    k: int = 5,
    starts: int = 10,
    groups: list[str] | None = None,
    regions: list[str] | None = None,
    age_range: tuple[float, float] | None = None,
    out_dir: str | None = None,
    customers: DataFrame | None = None,
    exact_silhouette: bool = False,
) -> SegmentationRun:
    """Segment the customers and store the segmented table, metrics and model under ``out_dir``.

    The run's silhouette is the anchor-sampled estimate unless
    ``exact_silhouette`` is set; the exact score is quadratic in customers.
    """
    if not 2 <= k <= 8:
        raise ValueError("k must be between 2 and 8")
    if customers is None:
        customers, geo = segmentation_input(spark, tables, regions, age_range)
    else:
        geo = geography(spark, tables)
    out_dir = out_dir or run_dir(spark, "segmentation")
    model, vectors = fitted_vectors(customers, groups)
    result = km.kmeans_best_of(vectors, k, DEFAULT_SEEDS[:starts])
    pca_model = pca.fit_pca(vectors)
    x, y = pca.project(pca_model)[:2]
    assigned = km.assign(vectors, result.centres).select(
        "customer_id", "cluster", x.alias("pca_x"), y.alias("pca_y"), "features"
    )
    assigned.write.mode("overwrite").parquet(f"{out_dir}/assigned")
    assigned = spark.read.parquet(f"{out_dir}/assigned")
    clustered = customers.join(assigned.select("customer_id", "cluster"), "customer_id")
    names = naming.segment_names(clustered, geo.rural_regions)
    names = spark.createDataFrame(names.collect(), names.schema)  # k rows
    segmented = naming.attach_segment_names(assigned, names).select(
        "customer_id", "cluster", "segment_name", "pca_x", "pca_y"
    )
    segmented.write.mode("overwrite").parquet(f"{out_dir}/segmented")
    score = silhouette.silhouette_value(assigned.select("customer_id", "cluster", "features"), exact=exact_silhouette)
    metrics = {
        "k": k,
        "silhouette": score,
        "silhouette_exact": exact_silhouette,
        "explained_variance": pca_model.ratios[:2],
        "features": model.features,
        "cost": result.cost,
    }
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/metrics"
    )
    names_map = {r["cluster"]: r["segment_name"] for r in names.collect()}
    feat.save_model(spark, model, f"{out_dir}/model", {"centres": result.centres, "names": names_map,
                                                       "pca": pca_model.components})
    seg = spark.read.parquet(f"{out_dir}/segmented")
    return SegmentationRun(seg, customers.join(seg.select("customer_id", "cluster", "segment_name"), "customer_id"),
                           names, metrics, model, result.centres, out_dir)


def customer_segmentation(spark: SparkSession, tables: str, k: int = 5, starts: int = 10) -> DataFrame:
    return run_segmentation(spark, tables, k=k, starts=starts).segmented


def score_customers(spark: SparkSession, customers: DataFrame, model_dir: str) -> DataFrame:
    """Nearest fitted centre for each customer, with the fit's encoding and names."""
    model, extra = feat.load_model(spark, model_dir)
    centres = extra["centres"]
    names = {int(c): n for c, n in extra["names"].items()}
    vectors = feat.feature_vectors(customers, model=model)
    assigned = km.assign(vectors, centres)
    lookup = F.create_map(*[x for c, n in sorted(names.items()) for x in (F.lit(c), F.lit(n))])
    return assigned.select("customer_id", "cluster", F.try_element_at(lookup, F.col("cluster")).alias("segment_name"))


def segment_scoring(spark: SparkSession, tables: str, cutoff: str = "2025-07-01", k: int = 5,
                    starts: int = 10) -> DataFrame:
    """Fit on customers last updated before ``cutoff``; score those updated on or after it."""
    customers, _ = segmentation_input(spark, tables)
    # The cutoff is a UTC date; compare as an instant so the session time zone does not move it.
    instant = datetime.datetime.fromisoformat(cutoff).replace(tzinfo=datetime.timezone.utc).timestamp()
    boundary = F.timestamp_seconds(F.lit(int(instant)))
    before = customers.where(F.col("updated_at") < boundary)
    after = customers.where(F.col("updated_at") >= boundary)
    run = run_segmentation(spark, tables, k=k, starts=starts, customers=before, exact_silhouette=False)
    scored = score_customers(spark, after, f"{run.out_dir}/model")
    version = run.out_dir.rsplit("/", 1)[-1]
    scored.withColumn("model_version", F.lit(version)).write.mode("overwrite").parquet(f"{run.out_dir}/scored")
    return spark.read.parquet(f"{run.out_dir}/scored").select("customer_id", "cluster", "segment_name")


# -- DuckDB SQL stating the encoding and scaling results, for tests ----------

TEXT_ORDER = ["gender", "income_class", "region", "lifestyle", "device"]
FEATURE_ORDER = ["age", "gender", "income_class", "monthly_income", "region", "monthly_transactions",
             "avg_transaction_amount", "wallet_balance", "app_usage_days", "lifestyle", "device"]

_ENCODED_CTE = customer_sql.LATEST_CUSTOMERS_CTE + """,
texts AS (SELECT customer_id, """ + ", ".join(f"coalesce({c}, 'nan') AS {c}" for c in TEXT_ORDER) + """ FROM clean),
codes AS (SELECT customer_id, """ + ", ".join(
    f"(dense_rank() OVER (ORDER BY {c}) - 1)::DOUBLE AS {c}" for c in TEXT_ORDER) + """ FROM texts),
medians AS (SELECT """ + ", ".join(
    f"median({c}::DOUBLE) AS {c}" for c in FEATURE_ORDER if c not in TEXT_ORDER) + """ FROM clean),
raw AS (
    SELECT c.customer_id, """ + ", ".join(
        f"coalesce(c.{f}::DOUBLE, m.{f}) AS {f}" if f not in TEXT_ORDER else f"k.{f} AS {f}" for f in FEATURE_ORDER) + """
    FROM clean c JOIN codes k USING (customer_id), medians m
),
moments AS (SELECT """ + ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in FEATURE_ORDER) + """ FROM raw)
"""

LABEL_ENCODE_SQL = _ENCODED_CTE + "\nUNION ALL\n".join(
    f"SELECT customer_id, '{c}' AS feature, {c}::INT AS code FROM codes" for c in TEXT_ORDER
)

STANDARDIZE_FEATURES_SQL = _ENCODED_CTE + "\nUNION ALL\n".join(
    f"SELECT customer_id, '{f}' AS feature, CASE WHEN s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS z "
    f"FROM raw, moments" for f in FEATURE_ORDER
)

DUCKDB_SQL = {
    "label_encode": LABEL_ENCODE_SQL,
    "standardize_features": STANDARDIZE_FEATURES_SQL,
}
