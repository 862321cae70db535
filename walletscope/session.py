"""Spark session and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "walletscope") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting points at storage every executor can reach, and
    all intermediate tables and stream checkpoints go below it.  Only in local
    mode may it be unset; a private folder is then made and registered as the
    checkpoint directory.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="walletscope-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def checked_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows, else leave the join to the planner.

    For dimension tables (aliases, catalogues) that are small by nature but
    not guaranteed small: the row count is checked with a bounded scan first.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and return it as read from there.

    Unlike a cached copy it outlives lost executors and needs no freeing, readers
    take only the columns they use, and its partitions are sized by bytes.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``walletscope`` importable in local Python workers (needed by pandas UDFs).

    On a cluster the package is deployed with the job (installed on the
    executors or passed with ``--py-files``), so nothing is done.  In local
    mode the package is zipped once per Spark context and added with
    ``addPyFile``.
    """
    import os
    import zipfile

    key = id(spark.sparkContext)
    if key in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="walletscope-pkg-"), "walletscope.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
