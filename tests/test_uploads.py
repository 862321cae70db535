"""Upload parsing and normalisation on small hand-made files (made up for the test)."""

from __future__ import annotations

import pytest

from walletscope.operators import uploads as up
from walletscope.session import read_table

LINES_SCHEMA = "upload_id long, line_no long, line string"


@pytest.fixture(scope="module")
def aliases(spark, tables_small):
    return read_table(spark, tables_small, "header_aliases")


def test_ingest_restart_skips_uploads_already_written(spark, tables_small, tmp_path):
    from walletscope.plans import uploads

    out = str(tmp_path / "ingest")
    first = uploads.ingest_uploads(spark, tables_small, out)
    rows, refused = first.count(), uploads.ingested(spark, out, "quarantine").count()
    # A run that stopped after it wrote its records, before its quarantined lines.
    first.write.parquet(f"{out}/records/run=stopped")
    for _ in range(2):
        assert uploads.ingest_uploads(spark, tables_small, out).count() == rows > 0
        assert uploads.ingested(spark, out, "quarantine").count() == refused > 0
