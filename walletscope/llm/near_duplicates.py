"""Near-duplicate documents by a Hamming join over MinHash signatures.

Every document gets 48 MinHash values over its word shingles, each cut to 8
bits and stored in chunks: six of eight values, or more and shorter ones for
lower similarities.  Two signatures with fewer than two differences a chunk
(at most 11 in six chunks, 15 in eight) have, by the pigeonhole principle, a
chunk with at most one.  So each chunk is indexed once for each value that may
be wrong, and every such pair meets under some key.  Candidates whose sizes and profiles
allow the similarity are confirmed on their whole shingle sets.

Groups are resolved without listing all their pairs.  Documents with equal sets
count as one.  The members of a key are first compared with its smallest one.
Where that leaves different components, every pair across them is compared: one
by one in small keys, and block against block in large ones, which yields no
more links than it takes to connect the members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletscope.llm.blocks import paired_blocks, spanning_labels
from walletscope.llm.components import connected_components
from walletscope.llm.storage import Workspace, join_by_key, keep_rows, keyed_schema, row_key, text_slices
from walletscope.llm.words import mix, shingle_hashes

VALUES = 48
_RANGES = np.append(np.arange(256, dtype=np.uint64) << np.uint64(56), np.uint64((1 << 64) - 1))
_SEEDS = mix(np.arange(1, 97, dtype=np.uint64))


def chunk_width(percent: int, missed: float = 0.002) -> int:
    """The most values a chunk may have for pairs of just this similarity to meet but for a share of ``missed``."""
    equal = percent / 100 + (1 - percent / 100) / 256

    def apart(width: int) -> float:
        return (1 - equal**width - width * equal ** (width - 1) * (1 - equal)) ** (VALUES // width)

    return next((width for width in (8, 6, 4) if apart(width) <= missed), 3)


def chunk_names(width: int) -> list[str]:
    return [f"chunk{i}" for i in range(VALUES // width)]


def signatures(shingles: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """48 MinHash values of 8 bits for each run of shingles, as signed 64-bit chunks of ``width`` values; no run may be empty."""
    values = np.zeros((len(starts), VALUES // width, 8), np.uint8)
    for i in range(VALUES):
        least = np.minimum.reduceat((shingles ^ _SEEDS[i]) * (_SEEDS[48 + i] | np.uint64(1)), starts)
        values[:, i // width, i % width] = mix(least) >> np.uint64(56)
    return values.view("<i8")[:, :, 0]


def profile(distinct: np.ndarray) -> np.ndarray:
    """The smallest of a text's sorted shingles in each of 256 ranges, as 4 bits (0: none there), in 16 signed 64-bit numbers."""
    at = distinct.searchsorted(_RANGES)
    found = np.append(distinct, np.uint64(0))[at[:-1]]
    short = np.where(at[:-1] < at[1:], (found & np.uint64(0xFFFFFFFF)) % np.uint64(15) + np.uint64(1), 0).astype(np.uint8)
    return (short[::2] | short[1::2] << 4).view("<i8")


def _sketcher(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = chunk_names(width)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                shingles, before = shingle_hashes(part.column(1))
                sizes = np.zeros(part.num_rows, np.int64)
                digests: list[bytes | None] = [None] * part.num_rows
                profiles: list[np.ndarray | None] = [None] * part.num_rows
                full = np.flatnonzero(np.diff(before))
                for i in full:
                    distinct = np.unique(shingles[before[i] : before[i + 1]])
                    sizes[i], digests[i], profiles[i] = len(distinct), hashlib.blake2b(distinct, digest_size=16).digest(), profile(distinct)
                chunks = np.zeros((part.num_rows, len(names)), np.int64)
                if len(full):
                    chunks[full] = signatures(shingles, before[full], width)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(digests, pa.binary()), pa.array(profiles, pa.list_(pa.int64())), *map(pa.array, chunks.T.copy())],
                    ["id", "n_shingles", "digest", "profile", *names],
                )

    return sketch


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, 1):
            shingles, before = shingle_hashes(part.column(1))
            sets = [np.unique(shingles[i:j]).view(np.int64) for i, j in zip(before, before[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _keys(width: int) -> Column:
    """Each chunk with each of its values replaced by the number of that place."""
    return F.array(*(
        F.col(chunk).bitwiseAND(_signed(~(255 << 8 * i) & (1 << 64) - 1)).bitwiseOR(_signed(width * c + i << 8 * i))
        for c, chunk in enumerate(chunk_names(width)) for i in range(width)
    ))


def _may_be_similar(percent: int) -> Column:
    """Whether the sizes of ``x`` and ``y`` allow the similarity and their profiles are at most 4 standard deviations short of it."""

    def filled(bits: Column) -> Column:
        for shift in (2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(0x1111111111111111))

    share = percent / 100

    def enough(total: Column) -> Column:
        either, differing = F.shiftright(total, 16), total.bitwiseAND(0xFFFF)
        return either - differing >= share * either - 4 * F.sqrt(share * (1 - share) * either)

    # Both counts in one number: ranges filled on either side, and those that differ.
    counts = F.zip_with("x.profile", "y.profile", lambda a, b: filled(a.bitwiseOR(b)) * 65536 + filled(a.bitwiseXOR(b)))
    sizes = 100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")
    return sizes & F.aggregate(counts, F.lit(0).cast("int"), lambda total, n: total + n, enough)


def _shingle_sets(ws: Workspace, texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The whole shingle set of each text whose id is listed."""
    schema = keyed_schema(texts, "id", "shingles array<long>")
    return ws.save(join_by_key(texts, ws.save(ids.distinct()), "id", "left_semi").mapInArrow(_sets, schema))


def _confirmed(ws: Workspace, texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough on whole sets."""
    sets = _shingle_sets(ws, texts, pairs.select(F.col("a").alias("id")).union(pairs.select("b")))
    first = join_by_key(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), pairs, "a", "inner")
    both = first.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")).hint("merge"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return ws.save(both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def _block_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that connect the similar members of two blocks of a key."""

    def compare(rows: pa.Table) -> pa.Table:
        ids, component = rows["id"].combine_chunks(), rows["component"].to_numpy()
        lists = rows["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        _, shingle, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        common = times[shingle] > 1
        owner, shingle = owner[common], (np.cumsum(times > 1) - 1)[shingle[common]]
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], shingle[order]
        low = rows["block"].to_numpy() == rows["low"].to_numpy()
        left = np.flatnonzero(low)
        right = left if rows["low"][0] == rows["high"][0] else np.flatnonzero(~low)
        shared = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
            i, j = shingle.searchsorted([start, start + 4096])
            held = np.zeros((len(sizes), 4096), np.float32)
            held[owner[i:j], shingle[i:j] - start] = 1
            shared += held[left] @ held[right].T
        linked = 100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared)
        # Members that are connected already count as linked, so that only new connections come out.
        linked |= component[left][:, None] == component[right]
        of_rows, of_columns = spanning_labels(linked)
        member, centre = np.concatenate([left, right]), np.concatenate([of_rows, of_columns])
        new = centre < len(left)
        member, centre = member[new], left[centre[new]]
        new = component[member] != component[centre]
        _, once = np.unique(np.stack([component[member[new]], component[centre[new]]]), axis=1, return_index=True)
        return pa.table({"a": ids.take(pa.array(member[new][once])), "b": ids.take(pa.array(centre[new][once]))})

    return compare


def _link(ws: Workspace, classes: DataFrame, texts: DataFrame, percent: int, width: int, small: int = 16, block: int = 512) -> DataFrame:
    """The component of each class that is linked with a smaller one.

    Keys of up to ``small`` members are compared pair by pair, others in blocks
    of about ``block`` members.
    """
    sketches = classes.select("id", "n_shingles", "profile")
    postings = classes.select(F.explode(_keys(width)).alias("key"), "id")
    keys = ws.save(postings.groupBy("key").agg(F.count("*").alias("members"), F.min("id").alias("centre")).where("members > 1"))
    members = ws.save(postings.join(keys, "key"))

    pairs = members.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    near = pairs.join(sketches.alias("x"), F.col("a") == F.col("x.id")).join(sketches.alias("y"), F.col("b") == F.col("y.id")).where(_may_be_similar(percent))
    tested = ws.save(near.select("a", "b"))
    links = _confirmed(ws, texts, tested, percent)
    components = connected_components(ws, links)

    labelled = members.select("key", "id", "members").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    divided = ws.save(labelled.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most").select("key"))
    rest = ws.save(labelled.join(divided, "key"))

    few = ws.save(rest.where(F.col("members") <= small).join(sketches, "id"))
    x, y = few.alias("x"), few.alias("y")
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component")) & _may_be_similar(percent))
    pairs = pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    links = links.union(_confirmed(ws, texts, ws.save(pairs.join(tested, ["a", "b"], "left_anti")), percent))

    many = rest.where(F.col("members") > small)
    many = paired_blocks(many.join(_shingle_sets(ws, texts, many.select("id")), "id"), "id", F.ceil(F.col("members") / block))
    schema = T.StructType([T.StructField(c, texts.schema["id"].dataType) for c in "ab"])
    links = links.union(ws.save(many.groupBy("key", "low", "high").applyInArrow(_block_links(percent), schema)))
    return connected_components(ws, links)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85) -> DataFrame:
    """The group of near-duplicates of every row of ``docs``.

    A text's set is its distinct 5-word shingles (A-Z as a-z), or its whole word
    sequence if shorter; a text without words has an empty set and is linked
    with nothing.  Two texts are linked when their sets' intersection is at least
    ``percent`` of their union.  Returns ``id``, ``n_shingles``, ``component``
    (the smallest id that links reach) and ``kept`` (the row has that id), one
    row per input row.  Rows that repeat an id and text share their outcome; a
    null id is linked with nothing and stays.  Other columns are not read.
    """
    ws = Workspace(docs.sparkSession, "near-duplicates")
    width = chunk_width(percent)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = keyed_schema(texts, "id", ", ".join(["n_shingles long, digest binary, profile array<long>", *(f"{c} long" for c in chunk_names(width))]))
    sketches = ws.save(texts.mapInArrow(_sketcher(width), schema))
    classes = ws.save(
        sketches.where("id is not null and n_shingles > 0").groupBy("digest").agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "profile", *chunk_names(width))))
    )
    components = _link(ws, classes, texts, percent, width)
    smallest = components.select("id", F.col("component").alias("smallest"))
    same = ws.save(classes.join(smallest, "id", "left").select("digest", F.coalesce("smallest", "id").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return ws.finish(
        sketches.select("id", "n_shingles", "digest").join(same, "digest", "left")
        .select("id", "n_shingles", component.alias("component"), F.col("id").eqNullSafe(component).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one row of each group of near-duplicates: one with the smallest id, or a null id if there is no other."""
    ws = Workspace(docs.sparkSession, "dissimilar-texts")
    ids = ws.save(docs.select(row_key().alias("row"), "doc_id"))
    groups = near_duplicates(docs.select(row_key().alias("doc_id"), "text"), percent=percent).select(F.col("id").alias("row"), "component")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    chosen = ws.save(ids.distinct().join(groups.distinct(), "row").groupBy("component").agg(first).select("first.row", F.lit(True).alias("kept")))
    return keep_rows(docs, ws, ids.join(chosen, "row", "left").select("row", F.coalesce("kept", F.lit(False)).alias("kept")))
