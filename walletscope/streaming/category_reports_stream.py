"""Streaming ingestion of merchant category reports.

Reports arrive as Parquet files in a landing folder.  Each micro-batch:

* quarantines reports whose category is NULL or not a known category;
* upserts the rest into the current-reports table by (merchant_id,
  category, report_month), the latest ``reported_at`` winning (ties by the
  larger report_id), so re-sent and restated reports replace earlier ones
  however late they arrive; nothing is dropped for lateness.  The table is
  merge-on-read (see :mod:`walletscope.streaming.upsert`), so a batch costs
  work in proportion to its own size.

Progress is checkpointed by Structured Streaming; the sink is idempotent
per batch, so a restart resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.functions import vocab
from walletscope.sources.reports import REPORT_KEY, with_canonical_category
from walletscope.streaming.upsert import MergeOnReadTable

CURRENT_COLUMNS = ["merchant_id", "category", "report_month", "city", "txn_count", "txn_amount", "reported_at",
                   "report_id"]


def _process(batch: DataFrame, batch_id: int, out_dir: str, categories: list[str], compact_every: int) -> None:
    canon = with_canonical_category(batch, categories)
    raw = batch.select("report_id", F.col("category").alias("raw_category"))
    bad = canon.where(F.col("category").isNull()).select("report_id", "report_month", "reported_at").join(
        raw, "report_id"
    ).withColumn("reason", F.when(F.col("raw_category").isNull(), "null_category").otherwise("unknown_category"))
    # Quarantine is keyed by report_id too, so a re-delivered file does not add copies.
    MergeOnReadTable(f"{out_dir}/quarantine", ["report_id"], ["reported_at"], compact_every).upsert(bad, batch_id)
    good = canon.where(F.col("category").isNotNull()).select(*CURRENT_COLUMNS)
    MergeOnReadTable(f"{out_dir}/current", REPORT_KEY, ["reported_at", "report_id"], compact_every).upsert(
        good, batch_id
    )


def run_report_stream(spark: SparkSession, landing: str, schema, out_dir: str, checkpoint: str,
                      files_per_batch: int = 1, categories: list[str] = vocab.SPEND_CATEGORIES,
                      compact_every: int = 8) -> None:
    """Process every report file available in ``landing`` and stop (restartable)."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: _process(df, bid, out_dir, categories, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


CURRENT_SCHEMA = ("merchant_id long, category string, report_month date, city string, txn_count long, "
                  "txn_amount double, reported_at timestamp, report_id long")


def current_reports_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current report per key, as the stream has stored it."""
    df = MergeOnReadTable(f"{out_dir}/current", REPORT_KEY, ["reported_at", "report_id"]).read(spark, CURRENT_SCHEMA)
    return df.select(*CURRENT_COLUMNS)


def quarantined_reports_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return MergeOnReadTable(f"{out_dir}/quarantine", ["report_id"], ["reported_at"]).read(
        spark, "report_id long, report_month date, reported_at timestamp, raw_category string, reason string"
    )
