"""Streaming upsert of customer record versions into the current-customer table.

Record versions arrive as Parquet files in arrival (ingested_at) order.
Each micro-batch is merged into a table holding one row per customer: the
version with the largest ``updated_at`` wins whatever its arrival order, so
a late version never replaces a newer one, and exact re-sends change
nothing.  The table is merge-on-read (see :mod:`walletscope.streaming.upsert`):
a batch writes only its own delta and periodic compaction folds deltas into
a new base, so replays are idempotent and the stream restarts from its last
committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscope.streaming.upsert import MergeOnReadTable


def _current(out_dir: str, compact_every: int = 8) -> MergeOnReadTable:
    return MergeOnReadTable(f"{out_dir}/current", ["customer_id"], ["updated_at"], compact_every)


def run_customer_stream(spark: SparkSession, landing: str, schema, out_dir: str, checkpoint: str,
                        files_per_batch: int = 1, compact_every: int = 8) -> None:
    """Merge every customer file available in ``landing`` and stop (restartable)."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: _current(out_dir, compact_every).upsert(df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_customers_table(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    return _current(out_dir).read(spark).select(*columns)
