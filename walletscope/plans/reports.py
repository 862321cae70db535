"""The full set of segment report tables for one segmentation run.

Every table is one small aggregate over the clustered customers.  The
clustered customers are stored once in the shared folder, so the many
aggregates read just their columns of them instead of re-running the
clustering lineage, and each report is written as its own Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscope.operators import crosstabs, naming, profiles, ranking
from walletscope.session import stored


def report_tables(clustered: DataFrame, names: DataFrame, catalogue: DataFrame,
                  silhouette: float | None) -> dict[str, DataFrame]:
    """All report tables of a segmentation, keyed by table name."""
    campaigns = naming.campaign_lookup(names, catalogue)
    return {
        "kpi_summary": profiles.kpi_summary(clustered, silhouette),
        "segment_names": names,
        "segment_sizes": profiles.segment_sizes(clustered),
        "segment_profile": profiles.segment_profile(clustered),
        "segment_context_profile": profiles.segment_context_profile(clustered),
        "segment_box_stats": profiles.segment_box_stats(clustered),
        "segment_age_distribution": profiles.segment_age_distribution(clustered),
        "region_segment_counts": crosstabs.region_segment_counts(clustered),
        "income_class_segment_counts": crosstabs.income_class_segment_counts(clustered),
        "category_preference": crosstabs.category_preference(clustered),
        "lifestyle_segment_matrix": crosstabs.lifestyle_segment_matrix(clustered),
        "lifestyle_segment_rollup": crosstabs.lifestyle_segment_rollup(clustered),
        "region_device_rollup": crosstabs.region_device_rollup(clustered),
        "region_income_pivot": crosstabs.region_income_pivot(clustered),
        "gender_mix": crosstabs.gender_mix(clustered),
        "income_class_mix": crosstabs.income_class_mix(clustered),
        "top_city_segments": ranking.top_city_segments(clustered),
        "highest_churn_segment": ranking.highest_churn_segment(clustered, names),
        "highest_income_segment": ranking.highest_income_segment(clustered, names),
        "campaign_playbook": profiles.campaign_playbook(clustered, campaigns),
    }


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write one report table and return it as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_segment_report(spark: SparkSession, clustered: DataFrame, names: DataFrame, catalogue: DataFrame,
                         silhouette: float | None, out_dir: str) -> DataFrame:
    """Write every report table under ``out_dir``; returns (table_name, rows, path) per table."""
    clustered = stored(clustered, "clustered-customers")
    index = []
    for name, df in report_tables(clustered, names, catalogue, silhouette).items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "table_name string, rows long, path string")
