"""Ranked search of all documents for many items at once, straight from the texts.

The terms of all items form one automaton, each guarded by a separator at both
ends, so that it matches whole terms only.  The automaton is broadcast, and one
pass of it over a text counts how often every term occurs there; no index of the
documents is built.  A first scan counts the documents that hold each term, and a
second one scores: each term passes its score on to the items that hold it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletscope.llm.storage import text_slices
from walletscope.session import ship_package

#: What each byte of a text becomes: letters and digits stay (A-Z as a-z), other ASCII separates terms.
_PLAIN = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_ALL_DOCUMENTS, _ALL_TERMS = -1, -2
#: Scores and additions held at once while scoring.
_CELLS = 2_000_000


def terms_of(text: str) -> list[str]:
    """The terms of a text in order, one character per byte."""
    return text.encode().translate(_PLAIN).decode("latin-1").split(" ")


@dataclass
class Items:
    """Items to search for: their ids, all their terms, and which items hold each term how often."""

    ids: list
    terms: dict[str, int]
    first: np.ndarray  # where each term's items begin in ``holders``, and one more entry
    holders: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        held: dict[str, list[tuple[int, int]]] = {}
        for item, (_, text) in enumerate(rows):
            for term, n in Counter(t for t in terms_of(text) if t).items():
                held.setdefault(term, []).append((item, n))
        pairs = np.array([pair for pairs in held.values() for pair in pairs], np.int64).reshape(-1, 2)
        first = np.concatenate([[0], np.cumsum([len(pairs) for pairs in held.values()], dtype=np.int64)])
        return cls([i for i, _ in rows], {term: i for i, term in enumerate(held)}, first, pairs[:, 0], pairs[:, 1])

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, i in self.terms.items():
            found.add_word(f" {term} ", i)
        found.make_automaton()
        return found


def _scan(texts: pa.Array, automaton, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text; then text, item term and count of every item term that a text holds."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    data = b" ".join([b"", *(t.as_buffer() for t in texts), b""]).translate(_PLAIN)
    starts = np.cumsum([1, *(pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1)])
    inside = np.frombuffer(data, np.uint8) != 32
    begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    sizes = np.diff(begins.searchsorted(starts))
    matches = automaton.iter(data.decode("latin-1")) if n_terms else ()
    found = np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2)
    keys, counts = np.unique((starts.searchsorted(found[:, 0], side="right") - 1) * max(n_terms, 1) + found[:, 1], return_counts=True)
    return sizes, keys // max(n_terms, 1), keys % max(n_terms, 1), counts


def _count_documents(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents that hold each term, documents with any term, and terms of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = shared.value
        automaton, held, documents, terms = items.automaton(), np.zeros(len(items.terms), np.int64), 0, 0
        for batch in batches:
            for part in text_slices(batch, 0):
                sizes, _, term, _ = _scan(part.column(0), automaton, len(items.terms))
                held += np.bincount(term, minlength=len(held))
                documents += int((sizes > 0).sum())
                terms += int(sizes.sum())
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([_ALL_DOCUMENTS, _ALL_TERMS, *at], pa.int64()), pa.array([documents, terms, *held[at]], pa.int64())], ["term", "n"])

    return count


class _Best:
    """The ``top`` best documents of each item so far."""

    def __init__(self, n_items: int, top: int, kind: pa.DataType):
        self.top, self.least = top, np.ones(n_items, np.int64)
        self.rows = pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], kind)], ["place", "score", "id"])

    def add(self, items: np.ndarray, scores: np.ndarray, ids: pa.Array) -> None:
        rows = pa.concat_tables([self.rows, pa.table([pa.array(items), pa.array(scores), ids], ["place", "score", "id"])])
        rows = rows.take(pc.sort_indices(rows, [("place", "ascending"), ("score", "descending"), ("id", "ascending")]))
        item = rows["place"].to_numpy()
        rank = np.arange(len(item)) - item.searchsorted(item)
        self.rows = rows.filter(pa.array(rank < self.top)).combine_chunks()
        last = rank == self.top - 1
        self.least[item[last]] = rows["score"].to_numpy()[last]


def _score(shared: Broadcast, weights: np.ndarray, documents: int, terms: int, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of each item among those of a task."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = shared.value
        automaton, holders = items.automaton(), np.diff(items.first)
        best = None
        for batch in batches:
            best = best or _Best(len(items.ids), top, batch.schema.types[0])
            for part in text_slices(batch, 1):
                sizes, doc, term, tf = _scan(part.column(1), automaton, len(items.terms))
                length = np.array([25 + 75 * int(n) * documents // max(terms, 1) for n in sizes], np.int64)
                gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
                # Score as many documents at once as bounded memory allows, at least one.
                bounds = doc.searchsorted(np.arange(len(sizes) + 1))
                cost = np.cumsum(np.concatenate([[0], holders[term]]))[bounds] + np.arange(len(sizes) + 1) * len(items.ids)
                start = 0
                while start < len(sizes):
                    stop = max(start + 1, int(cost.searchsorted(cost[start] + _CELLS, side="right")) - 1)
                    of = slice(bounds[start], bounds[stop])
                    n = holders[term[of]]
                    at = np.arange(n.sum()) + np.repeat(items.first[term[of]] - np.cumsum(n) + n, n)
                    scores = np.zeros((stop - start, len(items.ids)), np.int64)
                    np.add.at(scores.reshape(-1), np.repeat((doc[of] - start) * len(items.ids), n) + items.holders[at], np.repeat(gain[of], n) * items.repeats[at])
                    row, item = np.nonzero(scores >= best.least)
                    if len(row):
                        best.add(item, scores[row, item], part.column(0).take(pa.array(row + start)))
                    start = stop
        if best:
            yield from best.rows.to_batches()

    return score


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", max_item_bytes: int = 8 << 20,
) -> DataFrame:
    """The ``top`` documents for each item, by the terms that they share.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII;
    A-Z count as a-z.  A term weighs the more, the fewer documents hold it, and
    its repeats in a document add ever less, the longer the document the less.
    All arithmetic but the logarithm is in whole numbers, so scores do not depend
    on the order of the rows.  Returns ``item``, ``rank`` (from 1), ``id`` and
    ``score``; equal scores rank by ascending id, null ids last.

    An item gets fewer rows, or none, where fewer documents share a term with it.
    Rows with the same item id are one item with all their different texts.
    Documents without a term count nowhere; repeated documents rank each.  Other
    columns are not read.  Items whose texts exceed ``max_item_bytes`` together are
    dealt into blocks, each with two scans and an automaton of its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    wanted = items.where(F.col(item_text_column).isNotNull()).groupBy(F.col(item_column).alias("item")).agg(F.array_join(F.array_sort(F.collect_set(item_text_column)), " ").alias("text"))
    blocks = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // max_item_bytes
    id_type = docs.schema[id_column].dataType
    found = []
    for block in range(blocks):
        part = Items.of([tuple(r) for r in wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").collect()])
        shared = spark.sparkContext.broadcast(part)
        counts = dict(docs.select(text_column).mapInArrow(_count_documents(shared), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        documents, terms = counts.get(_ALL_DOCUMENTS, 0), counts.get(_ALL_TERMS, 0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(part.terms))], np.int64)
        schema = T.StructType([T.StructField("place", T.LongType()), T.StructField("score", T.LongType()), T.StructField("id", id_type)])
        scored = docs.select(id_column, text_column).mapInArrow(_score(shared, weights, documents, terms, top), schema)
        names = spark.createDataFrame(list(enumerate(part.ids)), T.StructType([T.StructField("place", T.LongType()), T.StructField("item", items.schema[item_column].dataType)]))
        order = [F.desc("score"), F.asc_nulls_last("id")]
        # Every task sends its best; ranking them in groups first keeps an item's rows out of one task.
        grouped = scored.withColumn("group", F.spark_partition_id() % 1000)
        few = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("place", "group").orderBy(*order))).where(F.col("rank") <= top)
        ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy(*order))).where(F.col("rank") <= top)
        found.append(ranked.join(F.broadcast(names), "place").select("item", "rank", "id", "score"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
