"""Unigram subword encoding and decoding with a SentencePiece vocabulary.

Spaces become markers, and the best-scoring split of a text into pieces is found
by the Viterbi algorithm over a double-array trie.  Markers occur only at the
start of a piece, so each word with the markers before it can be split on its
own: a batch's distinct words are split together, position by position.  Very long
words, as in scripts without spaces, are split one by one.  Bytes that no piece
covers become byte pieces.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walletscope.llm.storage import keyed_schema, text_slices
from walletscope.session import ship_package

MARKER = "▁"
#: Bytes beyond which a word is split by itself; few words of one text are as long, and seldom equally long.
LONG_WORD = 256
_WORD = re.compile(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+")


@dataclass(frozen=True)
class Vocabulary:
    pieces: list[bytes]  # by id; empty for control symbols
    scores: np.ndarray  # log probabilities by id
    byte_ids: np.ndarray  # the piece of each byte
    base: np.ndarray  # double-array trie: the child of state s by byte b is base[s] + b,
    check: np.ndarray  # if check of that is s
    ends: np.ndarray  # the piece that ends in a state, or -1
    depth: int


def build_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``ends`` of a double-array trie; state 0 is the root."""
    tree: dict = {}
    for piece, number in pieces.items():
        node = tree
        for byte in piece:
            node = node.setdefault(byte, {})
        node[-1] = number
    size = 1 << 12
    base, check, ends = [0] * size, [-1] * size, [-1] * size
    check[0] = 0
    waiting, free, wide = [(0, tree)], 257, 1
    while waiting:
        state, node = waiting.pop()
        ends[state] = node.pop(-1, -1)
        if not node:
            continue
        children = sorted(node)
        while check[free] >= 0:
            free += 1
        # Lone children fill the gaps; siblings, which rarely fit there, go on from where the last ones found room.
        start = free - children[0] if len(children) == 1 else wide
        while any(start + c < len(check) and check[start + c] >= 0 for c in children):
            start += 1
        wide = start if len(children) > 1 else wide
        if (more := start + 257 - len(check)) > 0:
            more += len(check)
            base += [0] * more
            check += [-1] * more
            ends += [-1] * more
        base[state] = start
        for c in children:
            check[start + c] = state
            waiting.append((start + c, node[c]))
    return np.array(base, np.int32), np.array(check, np.int32), np.array(ends, np.int32)


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces and log scores of a SentencePiece model.

    A model of merges has ranks in place of scores; these become the log
    probabilities of Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in numbers])
    plain = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    kept = {i: model.id_to_piece(i) for i in plain}
    if (scores[plain] == np.round(scores[plain])).all():
        ranks = np.clip(-scores, 0, len(scores)) + 2
        scores = -np.log(ranks) - np.log((1 / ranks[plain]).sum())
    of_bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in numbers if model.is_byte(i)}
    return make_vocabulary(kept, scores, of_bytes)


def make_vocabulary(kept: dict[int, str], scores: np.ndarray, of_bytes: dict[int, int]) -> Vocabulary:
    """A vocabulary from its pieces by id, all scores, and the ids of the 256 byte pieces."""
    if any(MARKER in piece.lstrip(MARKER) for piece in kept.values()):
        raise ValueError("a piece holds a word boundary within")
    pieces = [b""] * len(scores)
    for byte, i in of_bytes.items():
        pieces[i] = bytes([byte])
    for i, piece in kept.items():
        pieces[i] = piece.encode()
    scores = scores.astype(float)
    byte_ids = np.array([of_bytes[byte] for byte in range(256)], np.int32)
    scores[byte_ids] = min(scores[list(kept)]) - 10  # only where no piece fits
    trie = build_trie({piece.encode(): i for i, piece in kept.items()})
    return Vocabulary(pieces, scores, byte_ids, *trie, max(len(piece.encode()) for piece in kept.values()))


def _matches(v: Vocabulary, words: np.ndarray) -> list[np.ndarray]:
    """For each piece length, the piece of that length that starts at each place of a byte matrix, or -1."""
    count, length = words.shape
    state, matches = np.zeros((count, length), np.int32), []
    for depth in range(min(length, v.depth)):  # from every position at once, one byte deeper each time
        width = length - depth
        before = state[:, :width]
        child = v.base[before] + words[:, depth:]
        child[(before < 0) | (child >= len(v.check))] = 0
        state = np.where((child > 0) & (v.check[child] == before), child, -1)
        if not (state >= 0).any():
            break
        matches.append(np.where(state >= 0, v.ends[state], -1))
    if not matches:
        matches.append(np.full((count, length), -1))
    matches[0] = np.where(matches[0] >= 0, matches[0], v.byte_ids[words])
    return matches


def _split_equal(v: Vocabulary, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of words of equal length (a byte matrix), end to end, and how many each word has."""
    count, length = words.shape
    matches = _matches(v, words)
    scores = np.append(v.scores, -np.inf)
    best = np.full((count, length + 1), -np.inf)
    best[:, 0] = 0
    step, piece = np.zeros((count, length + 1), np.int32), np.zeros((count, length + 1), np.int32)
    for end in range(1, length + 1):
        for size in range(1, min(end, len(matches)) + 1):
            last = matches[size - 1][:, end - size]
            total = best[:, end - size] + scores[last]
            better = total >= best[:, end]
            best[better, end], step[better, end], piece[better, end] = total[better], size, last[better]
    row, at = np.arange(count), np.full(count, length)
    used = np.zeros((count, length + 1), bool)  # ends of the pieces of the best split
    while len(row):
        used[row, at] = True
        at = at - step[row, at]
        row, at = row[at > 0], at[at > 0]
    return piece[used], used.sum(1)


def _split_long(v: Vocabulary, word: bytes, window: int = 1 << 16) -> np.ndarray:
    """The pieces of one long word, as :func:`_split_equal` finds them, in one pass over the pieces that occur in it."""
    length, scores = len(word), v.scores.tolist()
    best, step, piece = [0.0] + [-np.inf] * length, np.zeros(length + 1, np.int32), np.zeros(length + 1, np.int32)
    for start in range(0, length, window):
        # Pieces that start in this window may end beyond it.
        text = np.frombuffer(word[start : start + window + v.depth], np.uint8)[None]
        found = [(np.flatnonzero(m[0, :window] >= 0), size, m[0]) for size, m in enumerate(_matches(v, text), 1)]
        begins = np.concatenate([at for at, _, _ in found])
        sizes = np.concatenate([np.full(len(at), size) for at, size, _ in found])
        numbers = np.concatenate([m[at] for at, _, m in found])
        order = np.argsort(begins, kind="stable")
        for begin, size, number in zip((begins[order] + start).tolist(), sizes[order].tolist(), numbers[order].tolist()):
            total, end = best[begin] + scores[number], begin + size
            # Of equal scores the longest last piece wins; it began first, so it stays.
            if total > best[end]:
                best[end], step[end], piece[end] = total, size, number
    pieces, at = [], length
    while at:
        pieces.append(piece[at])
        at -= step[at]
    return np.array(pieces[::-1], np.int64)


def split_words(v: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of each word, end to end, and where each word's begin (one more entry than words)."""
    lengths = np.array([len(w) for w in words], np.int64)
    counts, parts = np.zeros(len(words), np.int64), []
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[group[0]]) if len(group) else 0
        if length > LONG_WORD:
            for i in group.tolist():
                found = _split_long(v, words[i])
                counts[i] = len(found)
                parts.append((np.array([i]), found))
            continue
        for start in range(0, len(group) if length else 0, step := max(1, (1 << 17) // max(length, 1))):
            some = group[start : start + step]
            found, counts[some] = _split_equal(v, np.frombuffer(b"".join([words[i] for i in some]), np.uint8).reshape(len(some), length))
            parts.append((some, found))
    starts = np.concatenate([[0], np.cumsum(counts)])
    pieces = np.zeros(starts[-1], np.int64)
    for some, found in parts:
        pieces[_ranges(starts[some], counts[some])] = found
    return pieces, starts


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + count - 1`` of each range, end to end."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def encode(v: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, end to end, and where each text's begin (one more entry than texts)."""
    words, before = [], [0]
    for text in texts:
        if text:
            words += _WORD.findall(MARKER + text.replace(" ", MARKER))
        before.append(len(words))
    coded = pa.array(words, pa.large_string()).dictionary_encode()
    pieces, starts = split_words(v, coded.dictionary.cast(pa.large_binary()).to_pylist())
    codes = coded.indices.to_numpy()
    counts = np.diff(starts)[codes]
    return pieces[_ranges(starts[codes], counts)], np.concatenate([[0], np.cumsum(counts)])[before]


def decode(v: Vocabulary, ids: np.ndarray) -> str:
    """The text of a sequence of ids; markers become spaces again."""
    return b"".join([v.pieces[i] for i in ids.tolist()]).decode(errors="replace").replace(MARKER, " ")[1:]


def _encoder(v: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, 8 << 20):
                texts = [text or "" for text in part.column(1).to_pylist()]
                ids, starts = encode(v, texts)
                restored = [decode(v, ids[i:j]) == text for i, j, text in zip(starts, starts[1:], texts)]
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(restored)], ["id", "ids", "restored"])

    return run


def encode_subwords(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``ids`` (the pieces of the text) and ``restored`` (decoding gives the text back) of every row.

    Null and empty texts have no pieces.  Only a text that itself holds the
    marker U+2581 is not restored: the marker decodes as a space.  The vocabulary
    travels with the tasks.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    schema = keyed_schema(docs, id_column, "ids array<int>, restored boolean")
    return docs.select(id_column, text_column).mapInArrow(_encoder(read_vocabulary(model_file)), schema)
