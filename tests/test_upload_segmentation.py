"""Per-upload k-means: every upload is clustered on its own records, all uploads in one job."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tests.conftest import duck_rows
from walletscope.operators import grouped_kmeans
from walletscope.plans import uploads

COLUMNS = ("upload_id long, line_no long, age double, gender string, region string, city string, "
           "income_class string, monthly_income double, monthly_transactions double, "
           "avg_transaction_amount double, wallet_balance double, lifestyle string, app_usage_days double, "
           "device string, churn_risk double, top_category string")


def _records(upload_id, n, young_rich_first=True):
    # Made-up customers: two clearly separated groups per upload.
    rows = []
    for i in range(n):
        rich = (i % 2 == 0) == young_rich_first
        rows.append((upload_id, i, 25.0 if rich else 60.0, "Male", "Coast", "Alpha", "B",
                     120000.0 if rich else 9000.0, 60.0 if rich else 5.0, None, 1000.0, "Gamer", 10.0,
                     "Android", 0.5, "Dining"))
    return rows


def test_each_upload_is_segmented_separately(spark):
    rows = _records(1, 60) + _records(2, 60, young_rich_first=False) + _records(3, 10)
    customers = spark.createDataFrame(rows, COLUMNS)
    out = grouped_kmeans.segment_uploads(customers, ["Hills"], k=2, rounds=5)
    plan = {r["upload_id"]: r["refused"] for r in out["plan"].collect()}
    assert plan == {1: None, 2: None, 3: "too_few_customers"}
    seg = out["segmented"].toPandas()
    assert set(seg["upload_id"]) == {1, 2}
    for uid in (1, 2):
        part = seg[seg["upload_id"] == uid].sort_values("line_no")
        even = set(part[part["line_no"] % 2 == 0]["cluster"])
        odd = set(part[part["line_no"] % 2 == 1]["cluster"])
        assert len(even) == 1 and len(odd) == 1 and even != odd
    names = set(seg["segment_name"])
    assert "High-Value Digital Natives" in names and "Senior Savers" in names


def test_rounds_of_k_means_do_not_shuffle_the_records_again(spark):
    """More rounds move no more data, and an upload too large for one task gets the same clusters."""
    def on_disk():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle"))

    z = spark.range(60_000).selectExpr("id % 20 AS upload_id", "id div 20 AS line_no", "inline(transform(sequence(0, 3), f -> struct(f AS feature, hash(id, f) / 1e9 AS z)))")
    before = on_disk()
    whole, centres = grouped_kmeans.cluster_records(z, 4, 15)
    whole = {tuple(r[:2]): r.cluster for r in whole.collect()}
    assert on_disk() - before < 15e6
    assert len(whole) == 60_000 and centres.count() == 20 * 4 * 4
    few = z.where("upload_id < 2")
    divided, centres = grouped_kmeans.cluster_records(few, 4, 15, whole=100)
    assert all(whole[r.upload_id, r.line_no] == r.cluster for r in divided.collect())
    assert centres.count() == 2 * 4 * 4


def test_uploads_are_segmented_by_their_own_columns(spark, tables_small, tmp_path):
    """Features, standardisation and k-means of every upload again in NumPy, from the parsed fields."""
    rows = uploads.segment_uploads_by_own_columns(spark, tables_small, str(tmp_path)).collect()
    found = defaultdict(dict)
    for r in rows:
        found[r.upload_id][r.line_no] = r.cluster
    fields = defaultdict(lambda: defaultdict(dict))
    for r in uploads.upload_ingest(spark, tables_small).collect():
        fields[r.upload_id][r.field_no][r.line_no] = r.field_value
    key = defaultdict(lambda: defaultdict(dict))
    for r in uploads.coerce_impute_numeric(spark, tables_small).collect():
        key[r.upload_id][r.column_name][r.line_no] = min(max(r.field_value, 18), 90) if r.column_name == "age" else r.field_value
    status = {(r.upload_id, r.column_name): r.status for r in uploads.schema_report(spark, tables_small).collect()}
    headers = defaultdict(list)
    for r in uploads.alias_columns(spark, tables_small).where("kept").orderBy("upload_id", "field_no").collect():
        headers[r.upload_id].append((r.field_no, r.name))

    used, reasons = defaultdict(list), {r.upload_id: r.reason for r in spark.read.parquet(f"{tmp_path}/left_out").collect()}
    for r in spark.read.parquet(f"{tmp_path}/features").orderBy("upload_id", "ordinal").collect():
        used[r.upload_id].append(r.feature)
    agree = total = 0
    for upload, names in headers.items():
        lines = sorted(next(iter(fields[upload].values()), {}))
        columns = []
        for field, name in names:
            if name in grouped_kmeans.KEY_NUMERIC:
                columns.append((name, key[upload][name]))
                continue
            try:
                numbers = {n: None if v is None or not v.strip() else float(v) for n, v in fields[upload][field].items()}
            except ValueError:
                continue
            middle = np.median([x for x in numbers.values() if x is not None] or [0])
            columns.append((name, {n: middle if x is None else x for n, x in numbers.items()}))
        columns += [(c, key[upload][c]) for c in ("age", "monthly_transactions", "wallet_balance", "churn_risk") if status.get((upload, c)) == "derived"]
        columns = [(c, x) for c, x in columns if len(set(x.values())) > 1][:10]
        if len(lines) < 50 or status[upload, "monthly_transactions"] == "absent" or len(columns) < 2:
            assert upload in reasons and upload not in found
            continue
        assert used[upload] == [c for c, _ in columns] and sorted(found[upload]) == lines
        x = np.array([[values[n] for _, values in columns] for n in lines], float)
        x = (x - x.mean(0)) / x.std(0)
        centres = x[:5].copy()
        for _ in range(20):
            nearest = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(5)])
        nearest = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        agree += sum(found[upload][n] == c for n, c in zip(lines, nearest))
        total += len(lines)
    assert total > 100 and agree == total
    assert set(found) == set(used) and set(found).isdisjoint(reasons) and set(found) | set(reasons) == set(headers)
