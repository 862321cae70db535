"""Groups of words that are spelling variants of one another.

Words are points: one coordinate per letter, its number of occurrences.  One
inserted, deleted or replaced letter moves a point by one or two in L1 distance,
so a range search in a k-d tree, which skips every box farther away than that,
finds all candidates; the order of the letters then decides.  Words are compared
with those of the same length, one letter less and one more.  Lengths with many
words are divided by the top of such a tree into cells for different tasks, and a
word is sent to each cell within its reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.llm.storage import Workspace, text_slices

#: The place of each letter's count in a point: a-z, then the letters from U+00C0 on.
_SLOTS = np.zeros(256, np.int64)
_SLOTS[97:123], _SLOTS[192:] = np.arange(26), np.arange(26, 90)
_LETTERS = 90
#: Letters held at once while comparing, and words that a task counts before it passes them on.
_BLOCK, _COUNTED = 4_000_000, 500_000


def _count_words(least_length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in text_slices(batch, 0):
                for text in part.column(0).drop_null():
                    counts.update(run.findall(text.as_py().encode().lower().decode()))  # bytes lower A-Z only
                    if len(counts) >= _COUNTED:
                        yield counted()
                        counts.clear()
        yield counted()

    return count


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """The point of each word."""
    cells = _SLOTS[rows] + np.arange(len(rows))[:, None] * _LETTERS
    return np.bincount(cells.reshape(-1), minlength=len(rows) * _LETTERS).reshape(-1, _LETTERS).astype(np.int32)


class LetterTree:
    """A k-d tree over letter counts, in leaves of about ``leaf`` points."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.nodes: list[tuple] = []  # (letter, limit, left, right), or (leaf number,)
        self.leaves: list[np.ndarray] = []
        self._build(points, np.arange(len(points)), leaf)

    def _build(self, points: np.ndarray, of: np.ndarray, leaf: int) -> int:
        node = len(self.nodes)
        self.nodes.append((len(self.leaves),))
        some = points[of]
        if len(of) > leaf and (some[0] != some).any():
            letter = int(some.var(0).argmax())
            limit = int(min(np.median(some[:, letter]), some[:, letter].max() - 1))
            low = some[:, letter] <= limit
            left, right = self._build(points, of[low], leaf), self._build(points, of[~low], leaf)
            self.nodes[node] = (letter, limit, left, right)
        else:
            self.leaves.append(of)
            self.nodes[node] = (len(self.leaves) - 1,)
        return node

    def reach(self, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf whose box lies within ``radius`` of any of the points, and which points these are."""
        far = np.iinfo(np.int32).max // 2
        todo = [(0, np.arange(len(points)), np.zeros(len(points), np.int32), {})]
        while todo:
            node, of, away, box = todo.pop()
            if len(self.nodes[node]) == 1:
                yield self.nodes[node][0], of
                continue
            letter, limit, left, right = self.nodes[node]
            low, high = box.get(letter, (-far, far))
            x = points[of, letter].astype(np.int32)
            other = away - np.maximum(low - x, 0) - np.maximum(x - high, 0)  # the distance by all other letters
            for child, bounds in ((left, (low, limit)), (right, (limit + 1, high))):
                now = other + np.maximum(bounds[0] - x, 0) + np.maximum(x - bounds[1], 0)
                near = now <= radius
                if near.any():
                    todo.append((child, of[near], now[near], {**box, letter: bounds}))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ from their counterpart by one letter inserted, deleted or replaced."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    same_start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    same_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_start + same_end >= short.shape[1]


class _Cell:
    """Words of one length, searched for those near to others."""

    def __init__(self, words: list[str], counts: np.ndarray, leaf: int = 32):
        order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))  # whichever is near and first is the form
        self.words, self.counts = [words[i] for i in order], counts[order]
        self.rows = letters(self.words)
        points = letter_counts(self.rows)
        self.used = np.flatnonzero(points.any(0))
        self.points = points[:, self.used].astype(np.min_scalar_type(-self.rows.shape[1] - 2))
        self.tree = LetterTree(self.points, leaf)

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length: how many words here are near, and the first of these (``len(self.words)`` if none)."""
        rows = letters(words)
        points = letter_counts(rows)
        others = points.sum(1) - points[:, self.used].sum(1)  # letters that no word here has
        points = points[:, self.used].astype(self.points.dtype)
        apart = 2 if rows.shape[1] == self.rows.shape[1] else 1
        found, first = np.zeros(len(words), np.int64), np.full(len(words), len(self.words))
        for leaf, of in self.tree.reach(points, apart):
            here = self.tree.leaves[leaf]
            step = max(1, _BLOCK // (len(here) * max(len(self.used), 1)))
            for i in range(0, len(of), step):
                some = of[i : i + step]
                distance = np.abs(points[some, None, :] - self.points[None, here, :]).sum(2, dtype=np.int32) + others[some, None]
                asked, there = np.nonzero(distance == apart)
                pairs = max(1, _BLOCK // rows.shape[1])
                for j in range(0, len(asked), pairs):
                    a, b = some[asked[j : j + pairs]], here[there[j : j + pairs]]
                    near = one_edit(rows[a], self.rows[b])
                    np.add.at(found, a[near], 1)
                    np.minimum.at(first, a[near], b[near])
        return found, first


def _send(trees: dict[int, LetterTree | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send every word to its own cell, and as a question to all cells within its reach."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 0):
                words = part.column(0).to_pylist()
                sizes = np.array([len(w) for w in words])
                for size in np.unique(sizes):
                    of = np.flatnonzero(sizes == size)
                    points = letter_counts(letters([words[i] for i in of]))
                    for length in range(size - 1, size + 2):
                        if length not in trees:
                            continue
                        tree = trees[length]
                        for question in (False, True) if length == size else (True,):
                            cells = tree.reach(points, (1 + (length == size)) * question) if tree else [(0, np.arange(len(of)))]
                            for cell, some in cells:
                                rows = part.take(pa.array(of[some]))
                                fixed = [pa.array(np.full(len(some), v), t) for v, t in ((length, pa.int32()), (cell, pa.int32()), (question, pa.bool_()))]
                                yield pa.RecordBatch.from_arrays([*fixed, *rows.columns], ["length", "cell", "question", "word", "n"])

    return send


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words of each question, from rows sorted so that the words of a cell precede its questions."""
    here, words, counts, cell = None, [], [], None
    for batch in batches:
        keys = np.stack([batch.column(i).cast(pa.int32()).to_numpy(zero_copy_only=False) for i in range(3)], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for start, stop in zip(cuts, cuts[1:]):
            if start == stop:
                continue
            length, number, question = keys[start].tolist()
            if here != (length, number):
                here, words, counts, cell = (length, number), [], [], None
            asked = batch.column(3).slice(start, stop - start).to_pylist()
            if not question:
                words += asked
                counts.append(batch.column(4).slice(start, stop - start).to_numpy())
                continue
            if not words:  # nobody lives in this cell
                continue
            cell = cell or _Cell(words, np.concatenate(counts))
            sizes = np.array([len(w) for w in asked])
            for size in np.unique(sizes):
                some = [asked[i] for i in np.flatnonzero(sizes == size)]
                found, first = cell.near(some)
                hit = np.flatnonzero(found)
                best = first[hit]
                yield pa.RecordBatch.from_arrays([pa.array([some[i] for i in hit], pa.string()), pa.array(found[hit]), pa.array([cell.words[i] for i in best], pa.string()), pa.array(cell.counts[best])], ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame, ws: Workspace, cell_words: int = 50_000, sample: int = 20_000) -> DataFrame:
    """For each of ``words`` (word, n) with near words: ``n_near``, and the one of largest n (``form``, ``form_n``).

    A cell holds about ``cell_words`` words, fewer if they are long.  The cells
    are laid out by a random ``sample`` of the words of each length; it decides
    how evenly they are filled, not what is found.
    """
    size = F.length("word").alias("size")
    sizes = dict(words.groupBy(size).count().collect())
    cells = {length: -(-n // max(1, min(cell_words, 1000 * cell_words // length))) for length, n in sizes.items()}
    large = {length: min(1.0, sample / sizes[length]) for length, n in cells.items() if n > 1}
    drawn: dict[int, list[str]] = {length: [] for length in large}
    if large:
        for row in words.select("word", size).sampleBy("size", large, 1).collect():
            drawn[row.size].append(row.word)
    trees = {length: LetterTree(letter_counts(letters(drawn[length])), -(-len(drawn[length]) // cells[length])) if drawn.get(length) else None for length in sizes}
    sent = words.select("word", "n").mapInArrow(_send(trees), "length int, cell int, question boolean, word string, n long")
    met = sent.repartition("length", "cell").sortWithinPartitions("length", "cell", "question").mapInArrow(_search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return ws.save(met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))).select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame, ws: Workspace) -> DataFrame:
    """The last form of each word of ``forms`` (word, form); every round doubles how far a word sees."""
    roots = ws.save(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = ws.save(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if stepped.where("moved").isEmpty():
            return stepped.select("word", "root")
        roots = stepped.select("word", "root")


def spelling_variants(
    docs: DataFrame, text_column: str = "text", least_length: int = 6, least_count: int = 5, dominance: int = 5, cell_words: int = 50_000,
) -> DataFrame:
    """Every frequent word of all texts with the form that it is probably a misspelling of.

    Words are runs of a-z (A-Z count as a-z) and U+00C0 to U+00FF with at least
    ``least_length`` letters and ``least_count`` occurrences.  Two are near if
    they differ by one letter inserted, deleted or replaced.  A word's ``form`` is
    its near word with most occurrences, the first by code points among equals,
    if it has at least ``dominance`` times as many as the word; else null.

    Returns ``word``, ``form``, ``root`` (where following the forms ends; the word
    itself without a form), ``n``, ``n_near`` and ``form_n``.  Null and empty texts
    have no words; repeated rows count each; other columns are not read.
    """
    ws = Workspace(docs.sparkSession, "spelling-variants")
    counted = docs.select(text_column).mapInArrow(_count_words(least_length), "word string, n long")
    words = ws.save(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))
    near = near_words(words, ws, cell_words)
    joined = words.join(near, "word", "left")

    def if_form(value: str) -> Column:
        return F.when(F.col("form_n") >= dominance * F.col("n"), F.col(value)).alias(value)

    decided = ws.save(joined.select("word", if_form("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), if_form("form_n")))
    roots = _roots(decided.where("form is not null"), ws)
    return ws.finish(decided.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
