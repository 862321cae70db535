"""A session without any settings of its own can store intermediate tables."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import ROOT

JOB = """
from walletscope.session import cut_lineage, local_session, stored

spark = local_session(cores="1")
print("rows", stored(spark.range(3).toDF("i"), "numbers").count() + cut_lineage(spark.range(4)).count())
"""


def test_plain_local_session_stores_tables(tmp_path):
    settings = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))}
    ran = subprocess.run([sys.executable, "-c", JOB], env=settings | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": ROOT}, capture_output=True, text=True, timeout=300)
    assert "rows 7" in ran.stdout, ran.stderr[-2000:]
