"""Streaming count of advisor questions per day and intent.

Questions arrive as Parquet files.  A streaming aggregation keeps the
running count per (ask_date, intent) in Spark's checkpointed state store;
every micro-batch emits the keys it changed (update mode) and the sink
upserts those totals into a merge-on-read table keyed by (day, intent).  Because the emitted
counts are cumulative and the upsert keeps one row per key, a replayed
batch writes the same totals again: each question counts once however the
stream is split or restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.operators.insights import intent_of
from walletscope.streaming.upsert import MergeOnReadTable


def utc_date(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _counts_table(out_dir: str, compact_every: int = 8) -> MergeOnReadTable:
    return MergeOnReadTable(f"{out_dir}/counts", ["ask_date", "intent"], ["batch_id", "questions"], compact_every)


def _process(batch: DataFrame, batch_id: int, out_dir: str, compact_every: int) -> None:
    rows = batch.select("ask_date", "intent", "questions", F.lit(batch_id).cast("long").alias("batch_id"))
    _counts_table(out_dir, compact_every).upsert(rows, batch_id)


def run_intent_stream(spark: SparkSession, landing: str, schema, out_dir: str, checkpoint: str,
                      files_per_batch: int = 1, compact_every: int = 8) -> None:
    """Process every question file available in ``landing`` and stop (restartable)."""
    questions = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    counts = questions.select(
        utc_date(F.col("asked_at")).alias("ask_date"), intent_of(F.col("text")).alias("intent")
    ).groupBy("ask_date", "intent").agg(F.count(F.lit(1)).alias("questions"))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _process(df, bid, out_dir, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def intent_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    df = _counts_table(out_dir).read(spark, "ask_date date, intent string, questions long, batch_id long")
    return df.select("ask_date", "intent", "questions")
