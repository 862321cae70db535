"""Keyed upserts into Parquet from micro-batches, idempotent under replay.

Plain Parquet has no MERGE, and rewriting every touched partition per batch
costs as much as the table when keys arrive in random order.  The current
table is therefore kept merge-on-read:

* each micro-batch, reduced to its latest row per key, is written as its own
  delta folder ``deltas/batch=<id>`` (overwritten on replay, so a replayed
  batch leaves the same files);
* every ``compact_every`` batches the newest base and the deltas after it
  are merged into a new base ``base/version=<id>``;
* readers take the newest complete base plus the deltas after it and keep
  the latest row per key.

A batch therefore costs work proportional to its own size, and compaction
amortises the merge.  Taking the latest row per key is idempotent, so
replays and restarts give the same table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


ROWS_PER_TASK = 500_000


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (partially aggregated map-side)."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_r")
    ).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def spread(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` dealt out by key to as many tasks as its number of ``rows`` needs, if the session's shuffles have fewer.

    Streams neither split nor merge the partitions of a shuffle, so with a fixed number of them a task's share would grow with the table.
    """
    tasks = math.ceil(rows / ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the complete (``_SUCCESS``-marked) ``<prefix>=<n>`` sub-folders of ``folder``."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and name.startswith(prefix + "=") and fs.exists(marker):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


class MergeOnReadTable:
    """A keyed table under ``path`` maintained from micro-batches."""

    def __init__(self, path: str, keys: list[str], order: list[str], compact_every: int = 8):
        self.path, self.keys, self.order, self.compact_every = path.rstrip("/"), keys, order, compact_every

    def _merged(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        # Compaction up to batch n never reads base n itself, so a replayed
        # compaction can overwrite it without reading what it replaces.
        bases = [b for b in _numbered(spark, f"{self.path}/base", "version") if upto is None or b < upto]
        base = max(bases) if bases else None
        deltas = [d for d in _numbered(spark, f"{self.path}/deltas", "batch")
                  if (base is None or d > base) and (upto is None or d <= upto)]
        paths = ([f"{self.path}/base/version={base}"] if base is not None else []) + \
                [f"{self.path}/deltas/batch={d}" for d in deltas]
        if not paths:
            return None
        return self._latest(spark.read.parquet(*paths))

    def _latest(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        return latest_per_key(spread(rows, self.keys, rows.count() if number is None else number), self.keys, self.order)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch; compact every ``compact_every`` batches."""
        spark = batch.sparkSession
        if number := batch.count():
            self._latest(batch, number).write.mode("overwrite").parquet(
                f"{self.path}/deltas/batch={batch_id}"
            )
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(spark, batch_id)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Merge the newest base and the deltas up to batch ``upto`` into base version ``upto``."""
        merged = self._merged(spark, upto)
        if merged is not None:
            merged.write.mode("overwrite").parquet(f"{self.path}/base/version={upto}")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The current table: one row per key, latest version (empty with ``schema`` if nothing arrived)."""
        merged = self._merged(spark)
        if merged is None:
            if schema is None:
                raise FileNotFoundError(f"no data under {self.path}")
            return spark.createDataFrame([], schema)
        return merged
