"""Exact token counts of every prefix of a text, for a byte-level BPE tokenizer.

The tokens of a word's prefix are those of a shorter prefix and one more token.
Of all tokens that end at a place, exactly one follows the last token of the
prefix before it without a merge across the two.  So one pass over a word, with
an automaton that lists the tokens ending at each place, counts the tokens of all
its prefixes.  Cutting a text to a budget, or asking what its first half costs,
then takes a look-up instead of another encoding.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.llm.storage import keyed_schema, text_slices
from walletscope.session import ship_package

#: How the tokenizer splits text into words, none of which shares a token with another.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
_NEVER = 1 << 60
#: Words that a worker keeps of late, and how long they may be.
_KNOWN_WORDS, _KNOWN_LENGTH = 150_000, 64


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the tokenizer's vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


def _unassigned(start: int, stop: int) -> re.Pattern:
    """Code points of a range without a character, or with a new one, on whose kind Unicode tables differ."""
    gone = [i for i in range(start, stop) if unicodedata.category(chr(i)) == "Cn"]
    first = [i for i, before in zip(gone, [-1, *gone]) if i != before + 1]
    last = [i for i, after in zip(gone, [*gone[1:], -1]) if i != after - 1]
    return re.compile("[" + "".join(f"{re.escape(chr(i))}-{re.escape(chr(j))}" for i, j in zip(first, last)) + "]")


class _Next(dict):
    """For one token, whether another one may follow it."""

    def __init__(self, token: str, fits: Callable[[str, str], bool]):
        self._token, self._fits = token, fits

    def __missing__(self, token: str) -> bool:
        self[token] = fits = self._fits(self._token, token)
        return fits


class PrefixCounter:
    """Token counts of the prefixes of texts."""

    def __init__(self, path: str):
        import ahocorasick
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or spec["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._halves = {left + right: (left, right) for left, right in pairs}
        self._letters = _byte_letters()
        self._tokens = ahocorasick.Automaton()
        for token in [*map(chr, self._letters.values()), *self._halves]:
            self._tokens.add_word(token, (token, len(token) - 1, _Next(token, self._side_by_side)))
        self._tokens.make_automaton()
        self._words, self._gaps = regex.compile(WORDS), regex.compile(r"\p{White_Space}{2,}")
        self._splitter = Tokenizer.from_file(path).pre_tokenizer  # exact for any character, but slower
        # Apart, as a class without characters from 0x10000 on is looked up in a bitmap.
        self._gone, self._gone_above = _unassigned(0, 0x10000), _unassigned(0x10000, sys.maxunicode + 1)
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self._special = regex.compile("|".join(special)) if special else None
        self._edge = lru_cache(None)(self._edge)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The pieces that lie at one side of a token while it is merged, each with the rank of the merge that ends it."""
        if token not in self._halves:
            return [(token, _NEVER)]
        halves = self._halves[token]
        inner = self._edge(halves[side], side)
        return [*inner[:-1], (inner[-1][0], self._ranks[halves]), (token, _NEVER)]

    def _side_by_side(self, left: str, right: str) -> bool:
        """Whether the bytes of two tokens give these two, that is, no merge across them comes first."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (before, a_ends), (after, b_ends) = a[i], b[j]
            across = self._ranks.get((before, after), _NEVER)
            if across < a_ends and across <= b_ends:  # of equal merges, the leftmost comes first
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _count(self, word: str) -> bytes:
        """Tokens of the first character of a word, the first two, and so on, as 32-bit numbers."""
        data = word.encode()
        counts, following = [0] * len(data), [None] * len(data)
        for end, (token, reach, after) in self._tokens.iter(data.decode("latin-1").translate(self._letters)):
            if not counts[end]:
                before = end - reach - 1
                if before < 0:
                    counts[end], following[end] = 1, after
                elif following[before][token]:
                    counts[end], following[end] = counts[before] + 1, after
        if len(data) != len(word):
            counts = [n for n, byte in zip(counts, data[1:] + b" ") if byte & 0xC0 != 0x80]
        if word[0] == "'" and len(word) == 3 and word[1:].isalpha():
            counts[1] = 2  # "'r" is two words, "'re" is one
        return array("i", counts).tobytes()

    def _word(self, word: str) -> bytes:
        """``_count`` of a word, remembered for words met of late."""
        counts = self._older.get(word) or self._count(word)
        if len(word) <= _KNOWN_LENGTH:
            if len(self._known) >= _KNOWN_WORDS:
                self._older, self._known = self._known, {}
            self._known[word] = counts
        return counts

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not (self._gone.search(text) or max(text) > "\uffff" and self._gone_above.search(text)):
            return self._words.findall(text)
        return [text[slice(*span)] for _, span in self._splitter.pre_tokenize_str(text)]

    def _plain(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int64)
        known = self._known.get
        words = [known(word) or self._word(word) for word in self._split(text)]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) >> 2
        counts = np.frombuffer(b"".join(words), np.int32).astype(np.int64)
        totals = counts[np.cumsum(sizes) - 1]
        counts += np.repeat(np.cumsum(totals) - totals, sizes)
        for gap in self._gaps.finditer(text):  # white space at the end of a prefix is one word
            start, stop = gap.span()
            counts[start:stop] = np.frombuffer(self._word(gap[0]), np.int32) + (counts[start - 1] if start else 0)
        return counts

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of the first character of the text, the first two, and so on."""
        parts, before, at = [], 0, 0
        for found in self._special.finditer(text) if self._special else ():
            start, stop = found.span()
            part = self._plain(text[at : stop - 1])  # a prefix may end within the special string
            parts.append(part + before)
            before += (int(part[start - at - 1]) if start > at else 0) + 1
            parts.append(np.array([before]))
            at = stop
        return np.concatenate([*parts, self._plain(text[at:]) + before])


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def _mapper(tokenizer: str, answer: Callable[[np.ndarray], object], kind: pa.DataType, name: str) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            for part in text_slices(batch, 1):
                sizes, totals, answers = [], [], []
                for text in part.column(1):
                    text = text.as_py() or ""
                    counts = counter.prefixes(text)
                    sizes.append(len(text.encode()))
                    totals.append(int(counts[-1]) if text else 0)
                    answers.append(answer(counts))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()), pa.array(answers, kind)], ["id", "n_bytes", "n_tokens", name])

    return count


def prefix_token_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token count of every prefix of every text.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file (JSON).  Counts
    are those of the tokenizer's own library for the same text, without added
    begin or end tokens; strings of special tokens count as one token.  Returns
    ``id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``prefix_tokens``, whose n-th
    element is the count of the first n characters; ask it with
    :func:`tokens_of_first` and :func:`longest_within`.  A null or empty text has
    no tokens.  Repeated rows are counted each; other columns are not read.
    """
    ship_package(docs.sparkSession)
    schema = keyed_schema(docs, id_column, "n_bytes long, n_tokens long, prefix_tokens array<int>")
    return docs.select(id_column, text_column).mapInArrow(_mapper(tokenizer, lambda counts: counts.astype(np.int32), pa.list_(pa.int32()), "prefix_tokens"), schema)


def count_tokens(
    docs: DataFrame, tokenizer: str, budgets: tuple[int, ...] = (), id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Token counts of whole texts, and how much of each text fits into each budget.

    Like :func:`prefix_token_counts`, but instead of all counts it returns
    ``fitting``: for each of ``budgets``, the characters of the longest prefix
    with at most that many tokens.
    """
    ship_package(docs.sparkSession)

    def fitting(counts: np.ndarray) -> list[int]:
        return [len(counts) - int(np.argmax(counts[::-1] <= budget)) if (counts <= budget).any() else 0 for budget in budgets]

    schema = keyed_schema(docs, id_column, "n_bytes long, n_tokens long, fitting array<long>")
    return docs.select(id_column, text_column).mapInArrow(_mapper(tokenizer, fitting, pa.list_(pa.int64()), "fitting"), schema)


def tokens_of_first(characters: Column, prefix_tokens: str = "prefix_tokens") -> Column:
    """Tokens of the first ``characters`` characters of a text, or of all of it if it has no more."""
    return F.coalesce(F.get(prefix_tokens, F.least(characters, F.size(prefix_tokens)) - 1), F.lit(0))


def longest_within(budget: Column, prefix_tokens: str = "prefix_tokens") -> Column:
    """Characters of the longest prefix of a text that has at most ``budget`` tokens."""
    fits = F.reverse(F.transform(prefix_tokens, lambda n: n <= budget))
    place = F.array_position(fits, F.lit(True))
    return F.when(place > 0, F.size(prefix_tokens) - place + 1).otherwise(0)
