"""Stream upserts survive replays and late data; the explorer export round-trips exactly."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F
from walletscope.streaming import category_reports_stream, customer_upsert, upsert
from walletscope.streaming.upsert import MergeOnReadTable

T = datetime.datetime
D = datetime.date
REPORT_SCHEMA = ("report_id long, merchant_id long, city string, category string, report_month date, "
                 "txn_count long, txn_amount double, reported_at timestamp")


def test_upsert_keeps_latest_and_is_idempotent(spark):
    out = tempfile.mkdtemp(prefix="upsert-")
    schema = "k long, part int, v string, ts timestamp"
    first = spark.createDataFrame([(1, 0, "a", T(2024, 1, 2)), (2, 1, "b", T(2024, 1, 1))], schema)
    late_old = spark.createDataFrame([(1, 0, "old", T(2023, 1, 1)), (3, 0, "c", T(2024, 1, 1))], schema)
    table = MergeOnReadTable(f"{out}/t", ["k"], ["ts"], compact_every=2)
    for batch_id, batch in [(0, first), (1, late_old), (1, late_old), (2, late_old)]:  # replays included
        table.upsert(batch, batch_id)
    got = sorted((r["k"], r["v"]) for r in table.read(spark).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]
    table.compact(spark, 2)  # compacting again changes nothing
    assert sorted((r["k"], r["v"]) for r in table.read(spark).collect()) == got


def test_large_tables_are_merged_by_more_tasks(spark, monkeypatch):
    """No task gets much more than its share of the rows, whatever number of partitions the session's shuffles have."""
    monkeypatch.setattr(upsert, "ROWS_PER_TASK", 100)
    table = MergeOnReadTable(tempfile.mkdtemp(prefix="upsert-") + "/t", ["k"], ["v"])
    for batch_id in (0, 1):
        table.upsert(spark.range(4000).selectExpr("id AS k", f"id + {batch_id} AS v"), batch_id)
    merged = table.read(spark)
    sizes = merged.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 150 and merged.where("v = k + 1").count() == 4000


def _write_files(spark, rows_per_file, schema, folder):
    for i, rows in enumerate(rows_per_file):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/f={i:03d}")


def test_report_stream_restatements_and_restart(spark):
    base = tempfile.mkdtemp(prefix="report-stream-")
    files = [
        [(1, 7, "X", " dining", D(2024, 1, 1), 10, 1.0, T(2024, 2, 1)),
         (2, 7, "X", None, D(2024, 1, 1), 3, 3.0, T(2024, 2, 1))],            # NULL category: quarantined
        [(3, 7, "X", "DINING", D(2024, 1, 1), 12, 2.0, T(2024, 5, 1)),         # restated later
         (4, 8, "Y", "Trips", D(2024, 2, 1), 5, 5.0, T(2024, 3, 1))],
        [(5, 7, "X", "Dining", D(2024, 1, 1), 11, 9.0, T(2024, 4, 1))],        # arrives late but is older
    ]
    schema = spark.createDataFrame(files[0], REPORT_SCHEMA).schema
    _write_files(spark, files[:2], REPORT_SCHEMA, f"{base}/landing")
    category_reports_stream.run_report_stream(spark, f"{base}/landing/*", schema, f"{base}/out", f"{base}/ck",
                                              compact_every=2)
    _write_files(spark, files, REPORT_SCHEMA, f"{base}/landing")  # restart with one more file
    category_reports_stream.run_report_stream(spark, f"{base}/landing/*", schema, f"{base}/out", f"{base}/ck",
                                              compact_every=2)
    got = sorted((r["merchant_id"], r["category"], r["txn_count"], r["report_id"])
                 for r in category_reports_stream.current_reports_table(spark, f"{base}/out").collect())
    assert got == [(7, "Dining", 12, 3), (8, "Trips", 5, 4)]
    assert category_reports_stream.quarantined_reports_table(spark, f"{base}/out").count() == 1


def test_customer_stream_late_version_never_wins(spark):
    base = tempfile.mkdtemp(prefix="customer-stream-")
    schema = "customer_id long, age long, updated_at timestamp, ingested_at timestamp"
    files = [
        [(1, 30, T(2024, 5, 1), T(2024, 5, 1)), (2, 40, T(2024, 5, 1), T(2024, 5, 1))],
        [(1, 29, T(2024, 1, 1), T(2024, 6, 1)), (2, 40, T(2024, 5, 1), T(2024, 6, 2))],  # late and re-sent
        [(1, 31, T(2024, 7, 1), T(2024, 7, 1))],
    ]
    _write_files(spark, files, schema, f"{base}/landing")
    st = spark.createDataFrame(files[0], schema).schema
    customer_upsert.run_customer_stream(spark, f"{base}/landing/*", st, f"{base}/out", f"{base}/ck",
                                        compact_every=2)
    got = sorted((r["customer_id"], r["age"]) for r in
                 customer_upsert.current_customers_table(spark, f"{base}/out", ["customer_id", "age"]).collect())
    assert got == [(1, 31), (2, 40)]


def test_replayed_compaction_rewrites_the_same_base(spark):
    out = tempfile.mkdtemp(prefix="compact-")
    schema = "k long, v string, ts timestamp"
    table = MergeOnReadTable(f"{out}/t", ["k"], ["ts"], compact_every=2)
    table.upsert(spark.createDataFrame([(1, "a", T(2024, 1, 1))], schema), 0)
    batch = spark.createDataFrame([(1, "b", T(2024, 2, 1)), (2, "c", T(2024, 1, 1))], schema)
    table.upsert(batch, 1)  # compacts into base version 1
    table.upsert(batch, 1)  # the same batch replayed after a crash
    assert sorted((r["k"], r["v"]) for r in table.read(spark).collect()) == [(1, "b"), (2, "c")]
