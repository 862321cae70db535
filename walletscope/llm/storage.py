"""Intermediate tables of a corpus job and filters by row keys."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletscope.session import run_dir, ship_package

#: Keys of 8 bytes that a filter may broadcast: 16 MB, some 64 MB as a hash table.
BROADCAST_KEYS = 2_000_000


def keyed_schema(df: DataFrame, id_column: str, rest: str) -> T.StructType:
    """A column ``id`` of the type that ``id_column`` has, then the columns of ``rest``."""
    return T.StructType([T.StructField("id", df.schema[id_column].dataType), *T.StructType.fromDDL(rest).fields])


class Workspace:
    """Tables that one run writes below the shared folder.

    A written table cuts the lineage and outlives lost executors.  ``finish``
    keeps the result and deletes the tables that this run no longer needs.
    """

    def __init__(self, spark: SparkSession, name: str):
        ship_package(spark)
        self.spark = spark
        self.root = run_dir(spark, name)
        self._paths: list[str] = []

    def path(self) -> str:
        """A new path in this run's folder."""
        self._paths.append(f"{self.root}/{len(self._paths)}")
        return self._paths[-1]

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table."""
        path = self.path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, df: DataFrame) -> DataFrame:
        """Store the result and delete every other table of this run."""
        result = self.save(df)
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path
        for path in self._paths[:-1]:
            folder = hadoop(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._paths = self._paths[-1:]
        return result


def join_by_key(df: DataFrame, keys: DataFrame, column: str, how: str, max_broadcast: int = BROADCAST_KEYS, row_bytes: Column | None = None) -> DataFrame:
    """Join a wide table with a stored table of narrow rows.

    Up to ``max_broadcast`` of these are broadcast, so the wide rows stay where
    they are; beyond that both sides are shuffled by the key.  The result is the same.
    Where rows differ in length, ``row_bytes`` gives it, and ``max_broadcast`` is in bytes.
    """
    size = keys.count() if row_bytes is None else keys.agg(F.sum(row_bytes)).first()[0] or 0
    small = size <= max_broadcast
    return df.join(F.broadcast(keys) if small else keys.hint("merge"), column, how)


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Tells rows apart by id and text, as ids may be null or occur more than once; a null text counts as empty."""
    return F.xxhash64(F.col(id_column), F.coalesce(text_column, F.lit("")))


def keep_rows(docs: DataFrame, ws: Workspace, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) that are to stay, and only one of those with equal id and text.

    ``decided`` has ``row`` (the row key) and ``kept`` for every row of ``docs``.
    """
    key = "__row"
    listed = ws.save(decided.groupBy(F.col("row").alias(key)).agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1"))
    repeated = listed.where("kept").select(key)
    keyed = docs.withColumn(key, row_key())
    rest = join_by_key(keyed, listed.select(key), key, "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return rest
    one = join_by_key(keyed, repeated, key, "left_semi").groupBy(key).agg(F.max(F.struct(*docs.columns)).alias("one"))
    return rest.unionByName(one.select("one.*"))


def text_slices(batch: pa.RecordBatch, column: int, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``max_bytes`` of text, a longer text alone.

    Freed memory goes back to the system at the end, as workers live on between tasks.
    """
    ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64())).to_numpy(zero_copy_only=False)
    start, base = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(ends.searchsorted(base + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start, base = stop, int(ends[stop - 1])
    pa.default_memory_pool().release_unused()
