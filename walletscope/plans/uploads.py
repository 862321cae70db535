"""Upload jobs: parse analyst uploads and normalise them to the customer schema.

Reads ``uploads``, ``upload_lines`` and ``header_aliases`` from a table
folder.  :func:`ingest_uploads` and :func:`normalize_upload_tables` write
their results under an output folder (by default a fresh folder below the
shared ``spark.checkpoint.dir``); the per-step functions return the
intermediate tables for inspection.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from walletscope.operators import uploads as up
from walletscope.session import read_table, run_dir, stored
from walletscope.sources.uploads import header_fields, parse_uploads, upload_records

RECORD_COLUMNS = ["upload_id", "line_no", "field_no", "column_name", "field_value"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_uploads(spark: SparkSession, tables: str, out_dir: str) -> DataFrame:
    """Parse every upload not yet finished under ``out_dir`` and return all stored records.

    Each run writes its records and quarantined lines to folders of its own and
    only then lists its uploads as finished.  Readers take finished runs alone,
    so a run that stopped halfway leaves nothing behind that counts, and its
    uploads are parsed by the next one.  An upload's records lie together and
    in order, so that reading one upload skips the others.
    """
    lines = read_table(spark, tables, "upload_lines")
    finished = _read_or_none(spark, f"{out_dir}/finished")
    if finished is not None:
        lines = lines.join(finished.select("upload_id"), "upload_id", "left_anti")
    run = f"r{uuid.uuid4().hex[:12]}"
    records, quarantine = parse_uploads(lines)
    together = records.hint("rebalance", "upload_id").sortWithinPartitions("upload_id", "line_no", "field_no")
    together.write.parquet(f"{out_dir}/records/run={run}")
    quarantine.write.parquet(f"{out_dir}/quarantine/run={run}")
    lines.select("upload_id", F.lit(run).alias("run")).distinct().write.mode("append").parquet(f"{out_dir}/finished")
    return ingested(spark, out_dir, "records")


def ingested(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """``records`` or ``quarantine`` of all finished runs below ``out_dir``."""
    runs = [row["run"] for row in spark.read.parquet(f"{out_dir}/finished").select("run").distinct().collect()]
    return spark.read.parquet(f"{out_dir}/{table}").where(F.col("run").isin(runs)).drop("run")


def upload_ingest(spark: SparkSession, tables: str) -> DataFrame:
    return ingest_uploads(spark, tables, run_dir(spark, "upload-ingest")).select(*RECORD_COLUMNS)


def _steps(spark: SparkSession, tables: str, as_of_year: int = 2025) -> up.UploadSteps:
    """The normalisation steps over the stored records of all uploads."""
    def keep(df: DataFrame) -> DataFrame:
        return stored(df, "upload-step")

    lines = read_table(spark, tables, "upload_lines")
    aliases = read_table(spark, tables, "header_aliases")
    return up.UploadSteps(keep(header_fields(lines)), keep(upload_records(lines)), aliases, as_of_year, keep)


def alias_columns(spark: SparkSession, tables: str) -> DataFrame:
    return _steps(spark, tables).catalog.select(
        "upload_id", "field_no", "header", "normalised", "target", "name", "kept"
    )


def age_from_birth_year(spark: SparkSession, tables: str, as_of_year: int = 2025) -> DataFrame:
    return _steps(spark, tables, as_of_year).derived("derive_age", "age")


def sum_purchase_columns(spark: SparkSession, tables: str) -> DataFrame:
    return _steps(spark, tables).derived("derive_transactions", "monthly_transactions")


def rescale_annual_income(spark: SparkSession, tables: str) -> DataFrame:
    return _steps(spark, tables).incomes()


def fill_default_columns(spark: SparkSession, tables: str) -> DataFrame:
    return up.fill_default_columns(_steps(spark, tables).layout)


def top_spend_category(spark: SparkSession, tables: str) -> DataFrame:
    return _steps(spark, tables).derived("derive_top_category", "top_category")


def coerce_impute_numeric(spark: SparkSession, tables: str) -> DataFrame:
    return _steps(spark, tables).key_numbers()


def schema_report(spark: SparkSession, tables: str) -> DataFrame:
    steps = _steps(spark, tables)
    return up.schema_report(steps.customers, steps.layout, steps.catalog)


def normalize_upload_tables(spark: SparkSession, tables: str, out_dir: str) -> DataFrame:
    """Write the normalised customers and the schema report per upload, and flag unsegmentable uploads.

    An upload without monthly transactions (from the file or derived) cannot
    be segmented; the ``segmentable`` table says which uploads can.
    """
    steps = _steps(spark, tables)
    steps.customers.write.mode("overwrite").parquet(f"{out_dir}/customers")
    customers = spark.read.parquet(f"{out_dir}/customers")
    up.schema_report(customers, steps.layout, steps.catalog).write.mode("overwrite").parquet(f"{out_dir}/schema_report")
    steps.layout.select(
        "upload_id", (F.col("has_monthly_transactions") | F.col("derive_transactions")).alias("segmentable")
    ).write.mode("overwrite").parquet(f"{out_dir}/segmentable")
    return customers


def upload_normalize(spark: SparkSession, tables: str) -> DataFrame:
    return normalize_upload_tables(spark, tables, run_dir(spark, "upload-normalize"))


def segment_upload_customers(spark: SparkSession, tables: str, out_dir: str, k: int = 5,
                             rounds: int = 20) -> DataFrame:
    """Normalise every upload, then segment each segmentable upload on its own records.

    Writes the segmented records and the per-upload feature plan (with the
    reason an upload was not segmented) under ``out_dir``.
    """
    from walletscope.operators import grouped_kmeans
    from walletscope.plans.customers import geography

    customers = normalize_upload_tables(spark, tables, f"{out_dir}/normalized")
    result = grouped_kmeans.segment_uploads(customers, geography(spark, tables).rural_regions, k, rounds)
    result["plan"].write.mode("overwrite").parquet(f"{out_dir}/plan")
    result["segmented"].write.mode("overwrite").parquet(f"{out_dir}/segmented")
    return spark.read.parquet(f"{out_dir}/segmented")


def upload_segmentation(spark: SparkSession, tables: str) -> DataFrame:
    return segment_upload_customers(spark, tables, run_dir(spark, "upload-segmentation"))


def segment_uploads_by_own_columns(spark: SparkSession, tables: str, out_dir: str, groups: tuple[str, ...] = ("geographic",)) -> DataFrame:
    """Segment uploads by their own numeric columns where the feature ``groups`` leave fewer than two features.

    Writes ``segmented``, the ``features`` used per upload, and the uploads
    ``left_out`` with the reason, under ``out_dir``.
    """
    from walletscope.operators import grouped_kmeans
    from walletscope.plans.customers import geography

    steps = _steps(spark, tables)
    customers = stored(steps.customers, "upload-customers")
    result = grouped_kmeans.segment_by_own_columns(steps.records, customers, steps.catalog, steps.layout, geography(spark, tables).rural_regions, list(groups))
    for name, table in result.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/segmented")


def upload_fallback_segmentation(spark: SparkSession, tables: str) -> DataFrame:
    return segment_uploads_by_own_columns(spark, tables, run_dir(spark, "upload-fallback-segmentation"))
