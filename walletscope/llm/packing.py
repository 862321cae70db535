"""Packing of token sequences into training windows by multiway differencing.

Each task tokenizes its documents, cuts them into pieces and packs the pieces
in groups.  Within a group, the Karmarkar-Karp method starts from one partial
partition per piece and keeps merging the two most uneven ones, the largest
window of one with the smallest of the other, until one partition with nearly
equal windows is left.  If a window exceeds the capacity, the group is packed
again into one window more.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from walletscope.llm.storage import keyed_schema, text_slices
from walletscope.session import ship_package

#: How a byte-level BPE tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Longer runs of white space overflow the stack of the fast encoder.
LONGEST_GAP = 100_000


@lru_cache(maxsize=1)
def _library(path: str):
    """The tokenizer's own library, loaded only where it is needed, as it takes much memory."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=1)
def _encoder(folder: str) -> Callable[[str], list[int]]:
    """The ids of a text as the tokenizer's own library gives them, from a faster one wherever that can."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    path = os.path.join(folder, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        _, _, rest = file.read().partition('"added_tokens":')  # the large vocabulary after it is not parsed
    special = {token["content"]: token["id"] for token in json.JSONDecoder().raw_decode(rest.lstrip())[0]}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)

    def encode(text: str) -> list[int]:
        if len(text) > LONGEST_GAP and any(len(gap) > LONGEST_GAP for gap in re.findall(r"\s{1000,}", text)):
            return _library(path).encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def balanced_windows(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by Karmarkar-Karp differencing into ``windows`` nearly equal sums."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-int(size), i, sums))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, left, a = heapq.heappop(heap)
        _, right, b = heap[0]
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merges.append((left, right, order))
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), len(sizes) + len(merges) - 1, sums))
    # From the last merge back, tell each part which final window its own windows became.
    places = {len(sizes) + len(merges) - 1 if merges else 0: np.arange(windows)}
    for node in range(len(merges) - 1, -1, -1):
        left, right, order = merges[node]
        at = places.pop(len(sizes) + node)
        places[left] = mine = np.empty_like(at)
        mine[order] = at
        places[right] = mine[::-1]
    return np.array([places[i][0] for i in range(len(sizes))], np.int64)


def cut_leftover(size: int, least: int) -> list[int]:
    """Two thirds of what remains, again and again, until at most ``least`` tokens are left.

    The small pieces let the differencing even out the windows.
    """
    sizes = []
    while size > least:
        sizes.append(size * 2 // 3)
        size -= sizes[-1]
    return [*sizes, size] if size else sizes


def pack_group(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, with as few nearly equal windows as the capacity allows."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        found = balanced_windows(sizes, windows)
        if np.bincount(found, sizes).max() <= capacity:
            return found
        windows += 1


_PIECES = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _packer(folder: str, capacity: int, least: int, group: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(folder)
        sequence = TaskContext.get().partitionId() << 36
        pieces: list[tuple] = []  # id, start, ids, tokens of the document
        waiting = 0

        def rows(pieces: list[tuple], sequences: list[int], offsets: list[int]) -> pa.RecordBatch:
            ids, starts, tokens, totals = zip(*pieces)
            columns = [pa.array(ids, kind), pa.array(starts), pa.array([len(t) for t in tokens]), pa.array([t.tobytes() for t in tokens], pa.binary()), pa.array(totals), pa.array(sequences), pa.array(offsets)]
            return pa.RecordBatch.from_arrays([c.cast(f) for c, f in zip(columns, [kind, *_PIECES.types])], ["id", *_PIECES.names])

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            sizes = np.array([len(p[2]) for p in pieces])
            window = pack_group(sizes, capacity)
            order = np.argsort(window, kind="stable")
            before = np.cumsum(sizes[order]) - sizes[order]
            _, first, number = np.unique(window[order], return_index=True, return_inverse=True)
            out = rows([pieces[i] for i in order], (sequence + number).tolist(), (before - before[first][number]).tolist())
            sequence += len(first)
            return out

        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            kind = batch.schema.types[0]
            full: list[tuple] = []
            size = 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                whole = len(ids) - len(ids) % capacity
                full += [(key, i, ids[i : i + capacity], len(ids)) for i in range(0, whole, capacity)]
                size += whole
                start = whole
                for length in cut_leftover(len(ids) - whole, least):
                    if waiting + length > 0.99 * group * capacity:
                        yield packed()
                        pieces, waiting = [], 0
                    pieces.append((key, start, ids[start : start + length], len(ids)))
                    start += length
                    waiting += length
                if size >= 1 << 19:
                    yield rows(full, list(range(sequence, sequence + len(full))), [0] * len(full))
                    sequence += len(full)
                    full, size = [], 0
            if full:
                yield rows(full, list(range(sequence, sequence + len(full))), [0] * len(full))
                sequence += len(full)
        if pieces:
            yield packed()

    return pack


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id", text_column: str = "text",
    capacity: int = 1024, least: int = 32, group: int = 48, end_id: int = 0,
) -> DataFrame:
    """Tokenize every document and pack all tokens into sequences of at most ``capacity``.

    A document is its byte-level BPE ids (vocabulary ``byte_bpe_50k`` in
    ``tokenizer_dir``, by default the folder in ``TOKENIZER_DIR``) followed by
    ``end_id``; the string of a special token gives its id.  Full windows of a
    document are sequences of their own.  What is left is cut into ever smaller
    pieces, down to ``least`` tokens, and packed in groups of ``group`` windows.

    Returns one row per piece: ``id``, ``start`` (tokens of the document before
    it), ``length``, ``tokens`` (the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there,
    without gaps from 0).  A null or empty text is the end id alone.  Repeated
    rows are packed each; other columns are not read.
    """
    ship_package(docs.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = keyed_schema(docs, id_column, "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")
    return docs.select(id_column, text_column).mapInArrow(_packer(folder, capacity, least, group, end_id), schema)
