"""Exact duplicates, with frequent texts split from the rest.

Misra-Gries summaries find the digests that a large share of the rows hold.
Their exact counts and surviving rows are few, so they are broadcast and these
rows are resolved where they lie.  Every other digest is rare enough for an
ordinary shuffle by digest.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.llm.storage import Workspace, keep_rows, keyed_schema, row_key, text_slices


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, 1):
            texts = pc.ascii_lower(pc.fill_null(part.column(1), "")).cast(pa.large_binary())
            digests = pa.array([hashlib.sha256(t.as_buffer()).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), digests], ["id", "digest"])


def misra_gries(counters: Counter, counts: Counter, size: int) -> Counter:
    """Add ``counts`` to a summary of at most ``size`` counters.

    An entry is short by at most ``rows / (size + 1)``, so each more frequent value keeps one.
    """
    counters.update(counts)
    if len(counters) > size:
        cut = sorted(counters.values(), reverse=True)[size]
        counters = Counter({k: n - cut for k, n in counters.items() if n > cut})
    return counters


def _summary(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: Counter = Counter()
        for batch in batches:
            seen = batch.column(0).value_counts()
            counters = misra_gries(counters, Counter(dict(zip(seen.field(0).to_pylist(), seen.field(1).to_pylist()))), size)
        yield pa.RecordBatch.from_arrays([pa.array(list(counters), pa.binary()), pa.array(list(counters.values()), pa.int64())], ["digest", "n"])

    return summarise


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = 1000) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty.  The row with the largest id stays.  Returns ``id``, ``keep_id``,
    ``group_size``, ``kept`` and ``digest`` (SHA-256 of the lower-cased UTF-8
    text), one row per input row.  Rows that share an id and a text share their
    outcome; a null id stays only if its whole group has none.  Other columns
    are not read.

    ``counters`` bounds the frequent digests: each text that more than
    ``2 / counters`` of the rows hold is resolved by broadcast.
    """
    ws = Workspace(docs.sparkSession, "exact-duplicates")
    schema = keyed_schema(docs, id_column, "digest binary")
    digests = ws.save(docs.select(id_column, text_column).mapInArrow(_digests, schema))
    candidates = (
        digests.select("digest").mapInArrow(_summary(counters), "digest binary, n long")
        .groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters).select("digest")
    )
    group = [F.max("id").alias("keep_id"), F.count("*").alias("group_size")]
    least = max(2, 2 * digests.count() // counters)
    frequent = ws.save(digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*group).where(F.col("group_size") >= least))
    same = Window.partitionBy("digest")
    hot = digests.join(F.broadcast(frequent), "digest").select("id", "digest", "keep_id", "group_size")
    rest = digests.join(F.broadcast(frequent), "digest", "left_anti").select(
        "id", "digest", F.max("id").over(same).alias("keep_id"), F.count("*").over(same).alias("group_size")
    )
    return ws.finish(hot.unionByName(rest).select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one row of each group of equal texts: one with the largest id."""
    rows = docs.select(F.struct("doc_id", row_key().alias("row")).alias("doc_id"), "text")
    return keep_rows(docs, Workspace(docs.sparkSession, "distinct-texts"), exact_duplicates(rows).select("id.row", "kept"))
