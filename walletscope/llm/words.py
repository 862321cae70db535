"""Hashes of words and word shingles for whole batches of texts, with NumPy.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base modulo 2**64, and their inverses."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(n, _BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each begins (one more entry than texts); null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words before each text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = word[first]  # a text's first word begins even where the text before ends in one
    ends = word.copy()
    ends[:-1] &= ~word[1:] | begins[1:]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(starts.searchsorted(starts[i] + _BLOCK)))
        lo, hi = starts[i], stops[j - 1]
        up, down = _powers(max(2 * _BLOCK, 1 << int(hi - lo).bit_length()))
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((_LOWER[data[lo:hi]].astype(np.uint64) + np.uint64(1)) * up[: hi - lo], out=total[1:])
        hashes[i:j] = (total[stops[i:j] - lo] - total[starts[i:j] - lo]) * down[starts[i:j] - lo]
        i = j
    return mix(hashes), starts.searchsorted(offsets)


def shingle_hashes(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each run of ``width`` words, and the number of them before each text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, before = word_hashes(*text_bytes(texts))
    counts = np.diff(before)
    factors = mix(np.arange(1, 2 * width + 1, dtype=np.uint64))
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    rolling = np.zeros(len(words), np.uint64)
    for j in range(width):
        rolling += padded[j : j + len(words)] * factors[j]
    whole = np.arange(len(words)) + width <= np.repeat(before[1:], counts)
    for n in range(1, width):
        at = before[:-1][counts == n]
        rolling[at] = sum((words[at + j] * factors[j] for j in range(n)), np.zeros(len(at), np.uint64)) + factors[width + n - 1]
        whole[at] = True
    total = np.concatenate([[0], np.cumsum(whole)])
    return mix(rolling[whole]), total[before]
