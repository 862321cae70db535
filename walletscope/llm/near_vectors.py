"""Near-duplicate vectors by a pivot-permutation index.

Reference vectors (pivots) are drawn from the data.  Each vector is described by
its nearest pivots, and an inverted list for each pivot holds the vectors that
have it among them.  Vectors that share enough pivots are candidates, and their
cosine decides.  Equal vectors are indexed once.  Very long lists are divided by a
second pivot, and what is still long is compared in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscope.llm.blocks import paired_blocks, spanning_labels
from walletscope.llm.components import connected_components
from walletscope.llm.storage import Workspace, join_by_key, keyed_schema


def unit_vectors(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the usable vectors of ``size`` components, and these with length 1, in double precision."""
    at = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(zero_copy_only=False))
    values = vectors.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(at), size)
    largest = np.abs(values).max(1, initial=0)
    usable = np.isfinite(largest) & (largest > 0)
    values = values[usable] / largest[usable, None]
    return at[usable], values / np.linalg.norm(values, axis=1)[:, None]


def choose_pivots(vectors: DataFrame, size: int, number: int, apart: float = 0.7) -> np.ndarray:
    """Up to ``number`` usable vectors of ``size`` components from the ``2 * number`` with the smallest hash of their id.

    No two have a cosine of ``apart`` or more: pivots within a large group of
    near-duplicates would be in another order for each of its members.
    """
    usable = (F.size("vector") == size) & F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(usable).orderBy(F.xxhash64("id"), "id").limit(2 * number).select("vector").toArrow()["vector"].combine_chunks()
    pivots, count = np.zeros((number, size)), 0
    for vector in unit_vectors(rows, size)[1]:
        if count < number and (pivots[:count] @ vector < apart).all():
            pivots[count], count = vector, count + 1
    return pivots[:count]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, number: int) -> np.ndarray:
    """The numbers of the ``number`` pivots nearest to each vector, nearest first."""
    likeness = vectors @ pivots.T
    if number < len(pivots):
        near = np.argpartition(-likeness, number - 1, axis=1)[:, :number]
        return np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, 1), axis=1, kind="stable"), 1).astype(np.int32)
    return np.argsort(-likeness, axis=1, kind="stable").astype(np.int32)


def _describer(pivots: dict[int, np.ndarray], nearest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, raw = batch.column(0), batch.column(1)
            unusable = np.ones(batch.num_rows, bool)
            for size in np.unique(pc.fill_null(pc.list_value_length(raw), 0).to_numpy(zero_copy_only=False)).tolist():
                at, vectors = unit_vectors(raw, size)
                if not len(at):
                    continue
                unusable[at] = False
                near = nearest_pivots(vectors, pivots[size] if size in pivots else np.eye(1, size), nearest)
                digests = pa.array([hashlib.blake2b(v, digest_size=16).digest() for v in vectors], pa.binary())
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(at)), digests, pa.array(list(vectors), pa.list_(pa.float64())), pa.array(list(near), pa.list_(pa.int32()))], names)
            rest = ids.filter(pa.array(unusable))
            yield pa.RecordBatch.from_arrays([rest, *(pa.nulls(len(rest), t) for t in (pa.binary(), pa.list_(pa.float64()), pa.list_(pa.int32())))], names)

    names = ["id", "digest", "vector", "pivots"]
    return describe


def _meeting_here(left: np.ndarray, right: np.ndarray, shared: int, first: int, second: int) -> np.ndarray:
    """Whether pairs of pivot lists share at least ``shared`` pivots, and the smallest of these are ``first`` and ``second``.

    A pair meets in the list of every pivot it shares; so it counts in one of them.
    """
    common = np.sort(np.where((left[:, :, None] == right[:, None, :]).any(2), left, np.iinfo(np.int32).max), axis=1)
    here = (common[:, shared - 1] < np.iinfo(np.int32).max) & (common[:, 0] == first)
    return here & (common[:, 1] == second) if second >= 0 else here


def _list_links(least: float, shared: dict[int, int]) -> Callable[[pa.Table], pa.Table]:
    """Compare two blocks of a list: how many vectors each one is linked with there, and one of those it is connected with."""

    def compare(rows: pa.Table) -> pa.Table:
        nodes, first, second = rows["node"].combine_chunks(), rows["first"][0].as_py(), rows["second"][0].as_py()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        near = rows["pivots"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        copies = rows["copies"].to_numpy()
        low = rows["block"].to_numpy() == rows["low"].to_numpy()
        left = np.flatnonzero(low)
        same = rows["low"][0] == rows["high"][0]
        right = left if same else np.flatnonzero(~low)
        linked = vectors[left] @ vectors[right].T >= least
        if same:
            np.fill_diagonal(linked, False)
        for start in range(0, len(left), 128):  # counting shared pivots costs more than a cosine, so only linked pairs are counted
            a, b = np.nonzero(linked[start : start + 128])
            linked[start + a, b] = _meeting_here(near[left[start + a]], near[right[b]], shared.get(vectors.shape[1], 1), first, second)
        of_rows, of_columns = spanning_labels(linked | np.eye(len(left), dtype=bool) if same else linked)
        member, centre, links = left, of_rows, linked @ copies[right]
        if not same:
            member, centre, links = np.concatenate([left, right]), np.concatenate([of_rows, of_columns]), np.concatenate([links, copies[left] @ linked])
        found = centre < len(left)
        found[: len(left)] &= linked.any(1)
        return pa.table({"id": nodes.take(pa.array(member[found])), "links": pa.array(links[found], pa.int64()), "other": nodes.take(pa.array(left[centre[found]]))})

    return compare


def near_vectors(
    embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.9,
    nearest: int = 8, shared: int = 2, max_pivots: int = 4096, block: int = 1024, long_list: int = 16_384, few: int = 64,
) -> DataFrame:
    """The links and the group of every vector.

    Vectors of equal length are linked when their cosine is at least ``least`` and
    they share at least ``shared`` of their ``nearest`` pivots, or all pivots if
    there are fewer.  Every length has pivots of its own: four for each square root
    of the number of its vectors, ``max_pivots`` at most, and fewer where vectors lie
    close together.  With a single one, as for lengths of fewer than ``few``
    vectors, all pairs are compared.  Lists of more than ``long_list`` vectors are
    divided by a second pivot.

    Returns ``id``, ``links`` (other rows linked with it), ``component`` (the
    smallest id that links reach) and ``kept`` (it is that id), one row per input
    row.  Vectors that are null, zero or hold null or non-finite components, and
    those with a null id, are linked with nothing.  Rows that share an id count as
    vectors of their own.  Other columns are not read.
    """
    ws = Workspace(embeddings.sparkSession, "near-vectors")
    vectors = embeddings.select(F.col(id_column).alias("id"), F.when(F.col(id_column).isNotNull(), F.col(vector_column)).alias("vector"))
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().where((F.col("size") > 0) & (F.col("count") >= few)).collect()
    pivots = {r["size"]: choose_pivots(vectors, r["size"], int(min(max_pivots, max(16, 4 * r["count"] ** 0.5)))) for r in lengths}
    pivots = {size: points for size, points in pivots.items() if len(points)}
    common = {size: min(shared, len(points)) for size, points in pivots.items()}
    described = ws.save(vectors.mapInArrow(_describer(pivots, nearest), keyed_schema(vectors, "id", "digest binary, vector array<double>, pivots array<int>")))
    usable = described.where("digest is not null")
    different = usable.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("pivots").alias("pivots"))
    different = ws.save(different.select(F.struct("id", "digest").alias("node"), "copies", "vector", "pivots", F.size("vector").alias("size")))

    entries = different.withColumn("first", F.explode("pivots"))
    lists = different.select("size", F.explode("pivots").alias("first")).groupBy("size", "first").agg(F.count("*").alias("members"))
    divided = [size for size, number in common.items() if number > 1]
    second = F.when((F.col("members") > long_list) & F.col("size").isin(divided), F.filter("pivots", lambda p: p > F.col("first"))).otherwise(F.array(F.lit(-1)))
    entries = entries.join(F.broadcast(lists), ["size", "first"]).withColumn("second", F.explode(second)).drop("members")  # a list has a row for each pivot
    key = ["size", "first", "second"]
    long = ws.save(entries.groupBy(*key).agg(F.count("*").alias("members")).where(F.col("members") > block))
    entries = join_by_key(entries, long, key, "left", max_broadcast=500_000)
    entries = paired_blocks(entries, "node.digest", F.ceil(F.coalesce("members", F.lit(1)) / block)).drop("members")
    schema = keyed_schema(different, "node", "links long").add("other", different.schema["node"].dataType)
    found = ws.save(entries.groupBy(*key, "low", "high").applyInArrow(_list_links(least, common), schema))

    components = connected_components(ws, found.select(F.col("id").alias("a"), F.col("other").alias("b"))).select("id.digest", F.col("component.id").alias("component"))
    counts = found.groupBy("id.digest").agg(F.sum("links").alias("links"))
    alone = F.col("copies") == 1
    groups = ws.save(
        different.select("node.*", "copies").join(counts, "digest", "left").join(components, "digest", "left").where(~alone | F.col("links").isNotNull())
        .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    linked = join_by_key(usable.select("id", "digest"), groups, "digest", "left", max_broadcast=500_000).drop("digest")
    rest = described.where("digest is null").select("id", F.lit(None).cast("long").alias("links"), F.col("id").alias("component"))
    component = F.coalesce("component", "id")
    return ws.finish(linked.unionByName(rest).select("id", F.coalesce("links", F.lit(0)).alias("links"), component.alias("component"), F.col("id").eqNullSafe(component).alias("kept")))
