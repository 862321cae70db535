"""A text quality classifier: a factorisation machine over words and structure.

The features of a text are its words, hashed into buckets and weighted by
frequency, statistics of its structure (letters, digits, symbols, capitals,
repeated words, line lengths, ...) and numeric metadata columns, each as one of
a few bins.  Every feature has a weight and a short vector, and every pair of
features interacts through the product of their vectors.  The sum over all
pairs equals half of (sum of vectors) squared minus the sum of squared vectors,
so a score takes time in proportion to the number of features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscope.llm.storage import keyed_schema, text_slices
from walletscope.llm.words import text_bytes, word_hashes
from walletscope.session import ship_package

WORD_BUCKETS = 1 << 16
BINS = 32
#: Byte classes that are counted, and the statistics made of them.
CLASSES = (b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), b"*#$%&@^~_=+<>\\/", b"|{}[]()", b"!?", b".,;:'\"-", b" \t\r", b"\n", bytes(range(128, 256)))
STATISTICS = len(CLASSES) + 4


@dataclass(frozen=True)
class Model:
    bias: float
    weights: np.ndarray  # by feature
    vectors: np.ndarray  # feature x rank


def _bin(share: np.ndarray) -> np.ndarray:
    """Bins of shares from 0 to 1, finer near 0."""
    return np.minimum(np.sqrt(np.clip(share, 0, 1)) * BINS, BINS - 1).astype(np.int64)


def features(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and where each text's features begin (one more entry than texts)."""
    data, offsets = text_bytes(texts)
    words, before = word_hashes(data, offsets)
    n, counts = len(texts), np.diff(before)
    doc = np.repeat(np.arange(n), counts)
    pairs, times = np.unique(doc * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    word_doc = pairs // WORD_BUCKETS

    histogram = np.array([np.bincount(data[i:j], minlength=256) for i, j in zip(offsets, offsets[1:])]).reshape(n, 256)
    table = np.array([[byte in kind for byte in range(256)] for kind in CLASSES], float)
    classes = histogram @ table.T
    size, total = np.maximum(np.diff(offsets), 1), np.maximum(counts, 1)
    repeated = np.bincount(doc[1:][(words[1:] == words[:-1]) & (doc[1:] == doc[:-1])], minlength=n)
    distinct = np.bincount(word_doc, minlength=n)
    statistics = [*(_bin(c / size) for c in classes.T), _bin(repeated / total), _bin(distinct / total), _bin(size / total / 40), _bin(np.log1p(counts) / 16)]
    for column in metadata:
        values = np.nan_to_num(column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False), nan=-1, posinf=1e15)
        statistics.append(np.where(values < 0, BINS - 1, np.minimum(np.log1p(np.maximum(values, 0)), BINS - 2)).astype(np.int64))
    fixed = np.stack([WORD_BUCKETS + i * BINS + s for i, s in enumerate(statistics)], 1)

    rows = np.concatenate([word_doc, np.repeat(np.arange(n), fixed.shape[1])])
    order = np.argsort(rows, kind="stable")
    found = np.concatenate([pairs % WORD_BUCKETS, fixed.ravel()])[order]
    values = np.concatenate([times / total[word_doc], np.ones(fixed.size)])[order]
    return found, values, np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))])


def scores(model: Model, found: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The probability that each text is good, in time linear in its features."""
    if len(starts) < 2:
        return np.zeros(0)
    weighted = model.vectors[found] * values[:, None]
    sums, squares = np.add.reduceat(weighted, starts[:-1]), np.add.reduceat(weighted**2, starts[:-1])
    z = model.bias + np.add.reduceat(model.weights[found] * values, starts[:-1]) + ((sums**2 - squares).sum(1)) / 2
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit(found: np.ndarray, values: np.ndarray, starts: np.ndarray, labels: np.ndarray, size: int, rank: int = 4, steps: int = 100, rate: float = 0.05, decay: float = 1e-4) -> Model:
    """Fit the machine to labelled texts by gradient steps on the mean logistic loss."""
    rng = np.random.default_rng(7)
    theta = np.concatenate([np.zeros((size, 1)), rng.normal(0, 0.05, (size, rank))], 1).astype(np.float32)  # weight, then vector
    bias, moment, spread = 0.0, np.zeros_like(theta), np.zeros_like(theta)
    row = np.repeat(np.arange(len(labels)), np.diff(starts))
    order = np.argsort(found, kind="stable")
    used, first = np.unique(found[order], return_index=True)
    for step in range(1, steps + 1):
        model = Model(bias, theta[:, 0], theta[:, 1:])
        error = ((scores(model, found, values, starts) - labels) / len(labels)).astype(np.float32)
        weighted = model.vectors[found] * values[:, None]
        sums = np.add.reduceat(weighted, starts[:-1])
        scale = (error[row] * values)[:, None]
        each = np.concatenate([scale, scale * (sums[row] - weighted)], 1)
        gradient = np.add.reduceat(each[order], first) + decay * theta[used]
        moment[used] = 0.9 * moment[used] + 0.1 * gradient
        spread[used] = 0.99 * spread[used] + 0.01 * gradient**2
        theta[used] -= rate * (moment[used] / (1 - 0.9**step)) / (np.sqrt(spread[used] / (1 - 0.99**step)) + 1e-8)
        bias -= rate * 10 * error.sum()
    return Model(float(bias), theta[:, 0].copy(), theta[:, 1:].copy())


def _featuriser(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of labelled texts: label, text, metadata."""
    for batch in batches:
        for part in text_slices(batch, 1):
            found, values, starts = features(part.column(1), part.columns[2:])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(found, pa.int32())), pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(values, pa.float32()))],
                ["label", "found", "weights"],
            )


def train_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    metadata: tuple[str, ...] = ("n_chars",), max_rows: int = 3000,
) -> Model:
    """Fit the classifier on at most ``max_rows`` labelled texts, chosen by a hash of their id.

    ``labels`` holds ids and 0/1 labels; null labels are skipped.  The sample's
    features, some 2 kB a text, are fitted in the driver.  Without any labelled
    text, every score is 0.5.
    """
    ship_package(docs.sparkSession)
    sample = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .select(id_column, F.col(label_column).cast("int").alias("__label"))
        .orderBy(F.xxhash64(id_column), "__label").limit(max_rows)
    )
    rows = (
        docs.join(F.broadcast(sample), id_column).select("__label", text_column, *metadata)
        .mapInArrow(_featuriser, "label int, found array<int>, weights array<float>").toArrow().combine_chunks()
    )
    size = WORD_BUCKETS + (STATISTICS + len(metadata)) * BINS
    if not rows.num_rows:
        return Model(0.0, np.zeros(size, np.float32), np.zeros((size, 1), np.float32))
    lists = rows["found"].combine_chunks()
    starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    found, values = lists.flatten().to_numpy(), rows["weights"].combine_chunks().flatten().to_numpy()
    return fit(found.astype(np.int64), values, starts, rows["label"].to_numpy(), size)


def _scorer(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                found = scores(model, *features(part.column(1), part.columns[2:]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.float64())], ["id", "score"])

    return score


def score_quality(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text", metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) of every row.

    Empty and null texts and null metadata have features of their own, so each
    row gets a score; equal rows get equal scores.  The model (1.3 MB) travels
    with the tasks.
    """
    ship_package(docs.sparkSession)
    schema = keyed_schema(docs, id_column, "score double")
    return docs.select(id_column, text_column, *metadata).mapInArrow(_scorer(model), schema)


def _filter(model: Model, least: float, text_column: str, metadata: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, batch.schema.get_field_index(text_column)):
                found = scores(model, *features(part.column(text_column), [part.column(c) for c in metadata]))
                yield part.filter(pa.array(found >= least))

    return keep


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3, metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the rows that score below ``least``, each judged by itself whatever its id."""
    model = train_quality(docs, labels, metadata=metadata)
    return docs.mapInArrow(_filter(model, least, "text", metadata), docs.schema)
