"""Duplicate operators against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from walletscope.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from walletscope.llm.line_chunks import remove_repeated_chunks
from walletscope.llm.near_duplicates import chunk_width, drop_near_duplicates, near_duplicates
from walletscope.llm.near_vectors import near_vectors

# "digest", "component" and "key" clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, digest string, component string, key int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in texts], SCHEMA).repartition(3)


def groups(ids, linked):
    """The smallest id that links reach, by brute force."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def odd_texts():
    """Made-up texts: copies, edited copies, short, empty, null and very long ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    base = rng.choices(vocabulary, k=200)
    texts = [" ".join(base)] * 3 + [" ".join(base).upper()]
    for edits in [1, 2, 3, 4, 5, 8, 20] * 6:
        words = base[:]
        for _ in range(edits):
            words[rng.randrange(200)] = rng.choice(vocabulary)
        texts.append("\t".join(words))
    texts += [None, None, "", " \n ", "one", "ONE", "one two", "a b c d", "a b c d e", "é Ü", "É ü", "word " * 60_000]
    texts += [" ".join(rng.choices(vocabulary, k=40)) for _ in range(30)]
    return list(enumerate(texts))


def test_exact_duplicates(spark):
    texts = odd_texts()
    rows = {r.id: r for r in exact_duplicates(table(spark, texts), counters=8).collect()}
    normal = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in texts}
    assert len(rows) == len(texts)
    for i, text in normal.items():
        same = [j for j, other in normal.items() if other == text]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(same), len(same), i == max(same))
        assert bytes(rows[i].digest) == hashlib.sha256(text.encode()).digest()


@pytest.mark.parametrize("small", [True, False])
def test_near_duplicates(spark, monkeypatch, small):
    """Both ways to compare the members of a key find exactly the links of all pairs."""
    from walletscope.llm import near_duplicates as module

    if not small:
        link = module._link
        monkeypatch.setattr(module, "_link", lambda *args: link(*args, small=2, block=7))
    texts = odd_texts()
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = groups(sets, linked)
    rows = near_duplicates(table(spark, texts)).collect()
    assert {r.id: (r.n_shingles, r.component, r.kept) for r in rows} == {i: (len(sets[i]), c, c == i) for i, c in expected.items()}


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_one_row_of_each_group_stays_whatever_its_id(spark, drop):
    """Made-up rows whose ids are null or occur more than once, with equal and with different texts."""
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcde")
    rows = [(1, a), (1, a), (1, a), (2, b), (2, c), (3, c), (None, d), (None, d), (None, e), (4, e), (5, None), (5, None)]
    kept = [(r.doc_id, r.text) for r in drop(table(spark, rows)).collect()]
    texts = [text for _, text in kept if text]
    assert sorted(texts) == [a, b, c, d, e]
    assert {(1, a), (2, b), (None, d), (4, e)} <= set(kept) and kept.count((5, None)) == 1


def test_texts_that_are_four_fifths_alike_are_dropped(spark):
    """Made-up pairs of 405 shingles each, of which 9 edits change 45: a similarity of just 80 %."""
    assert (chunk_width(85), chunk_width(80)) == (8, 6)
    texts = []
    for pair in range(40):
        words = [f"p{pair}w{i}" for i in range(409)]
        edited = [f"new{i}" if i % 40 == 20 and i < 360 else word for i, word in enumerate(words)]
        texts += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(edited))]
    frame = table(spark, texts)
    assert sorted(r.doc_id for r in drop_near_duplicates(frame).collect()) == list(range(0, 80, 2))
    assert near_duplicates(frame).where("kept").count() == 80


@pytest.mark.parametrize("long_list", [16_384, 10])
def test_near_vectors(spark, long_list):
    """Made-up vectors of 16 components, some close to others, and ones that cannot be used."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    vectors = [*base.tolist(), *(base[:20] + rng.normal(scale=0.05, size=(20, 16))).tolist(), *(base[0] + rng.normal(scale=0.02, size=(60, 16))).tolist(), base[0].tolist()]
    usable = len(vectors)
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, links int")
    rows = {r.id: r for r in near_vectors(frame, block=16, long_list=long_list).collect()}
    unit = np.array(vectors[:usable])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = [(a, b) for a, b in combinations(range(usable), 2) if unit[a] @ unit[b] >= 0.9]
    found = sum(r.links for r in rows.values()) / 2
    assert 0.9 * len(linked) <= found <= len(linked)
    assert {i: r.component for i, r in rows.items()} == groups(range(len(vectors)), linked)
    assert all(rows[i].links == 0 and rows[i].kept for i in range(usable, len(vectors)))


def test_vectors_of_every_length_and_repeated_ids(spark):
    """Made-up vectors of three lengths, the longest rare; two ids occur twice, one with equal and one with different vectors."""
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8 if i % 2 else 12).tolist()) for i in range(200)]
    rows += [(200 + i, [2 * x for x in rows[i][1]]) for i in range(50)] + [(300, [1.0] * 20), (301, [1.0] * 20)]
    rows += [rows[60], (61, rows[62][1]), (None, rows[0][1])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    unit = [np.array(v) / np.linalg.norm(v) for _, v in rows]
    linked = [(a, b) for a, b in combinations(range(len(rows) - 1), 2) if len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9]
    place = groups(range(len(rows)), linked)
    smallest = {}
    for at, group in place.items():
        smallest[group] = min(smallest.get(group, 10**6), rows[at][0] if rows[at][0] is not None else 10**6)
    expected = [(i, sum(at in pair for pair in linked), None if i is None else smallest[place[at]]) for at, (i, _) in enumerate(rows)]
    assert sorted((r.id or -1, r.links, r.component) for r in found if r.id is not None) == sorted((i or -1, n, c) for i, n, c in expected if i is not None)
    assert [(r.links, r.component, r.kept) for r in found if r.id is None] == [(0, None, True)]


def test_vectors_of_one_tight_group_are_linked(spark):
    """All vectors alike, alone and among many that cannot be used."""
    for unusable in (0, 200):
        vectors = [[1.0, 2.0, 3.0]] * 5 + [[0.0] * 3, [float("nan"), 1.0, 1.0]] * (unusable // 2)
        rows = near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).where("id < 5").collect()
        assert [(r.links, r.component) for r in rows] == [(4, 0)] * 5


def test_repeated_passages_go_wherever_they_stand(spark):
    passage = "\n".join(f"shared line {i} of the passage" for i in range(40))
    long_line = " ".join(f"word{i}" for i in range(60))
    texts = [
        (1, f"first\n{passage}\nend"), (2, f"other start\nand more\n{passage}\ntail of two"), (3, f"own line\n{long_line}\nown end"), (4, f"{long_line}\nmine"),
        (5, "a single\nclean text"), (6, None), (7, ""), (8, "first\n\n\nlast"), (9, f"first\n{passage}\nend"),
    ]
    rows = {r.id: r for r in remove_repeated_chunks(table(spark, texts)).collect()}
    before = dict(texts)
    for i in (1, 3, 5, 6, 7, 8):
        assert (rows[i].text, rows[i].removed_lines) == (before[i], 0)
    assert rows[4].text == "mine"
    assert rows[2].removed_lines >= 20 and rows[2].text.startswith("other start\nand more") and rows[2].text.endswith("tail of two")
    assert "shared line 5" not in rows[9].text


def test_short_passages_go_whole(spark):
    """Made-up passages of 3 to 8 lines and 51 words or more, each in two surroundings."""
    texts, expected = [], {}
    for n in range(3, 9):
        for k in range(6):
            lengths = [51 // n + 1] * (n - 1) + [51 - (51 // n + 1) * (n - 1) + k] if k % 2 else [51 // n + 2] * n
            passage = "\n".join(" ".join(f"n{n}k{k}l{i}w{j}" for j in range(max(1, size))) for i, size in enumerate(lengths))
            first = len(texts)
            texts += [(first, f"before {n} {k}\n{passage}\nafter {n} {k}"), (first + 1, f"other {n} {k}\n{passage}\nend {n} {k}")]
            expected |= {first: (texts[-2][1], 0), first + 1: (f"other {n} {k}\nend {n} {k}", n)}
    rows = {r.id: (r.text, r.removed_lines) for r in remove_repeated_chunks(table(spark, texts)).collect()}
    assert rows == expected


def code_texts():
    """Made-up code files with blank lines and indented braces; some share functions with others."""
    rng = random.Random(8)
    name = lambda: f"name{rng.randrange(10**6)}"

    def function(lines):
        body = [f"        {name()} = {name()} + {name()} ;" if rng.random() < 0.7 else rng.choice(["", "   ", " " * 50 + "}", "    {"]) for _ in range(lines)]
        return [f"def {name()} ( {name()} ) {{", *body, "}", "", ""]

    shared = [function(n) for n in (4, 9, 12, 15, 20, 40)]
    files = [[line for _ in range(rng.randint(1, 5)) for line in (rng.choice(shared) if rng.random() < 0.3 else function(rng.randint(1, 15)))] for _ in range(60)]
    return [(i, "\n".join(lines)) for i, lines in enumerate(files + files[:2])]


def without_repeats(texts, least):
    """Brute force: drop the lines of every run with ``least`` words that an earlier place holds; blank lines count for nothing."""
    seen, result = {}, {}
    for again in (False, True):
        for i, text in texts:
            lines = text.split("\n")
            solid = [at for at, line in enumerate(lines) if line.strip()]
            gone = set()
            for a in range(len(solid)):
                words = 0
                for b in range(a, len(solid)):
                    words += len(lines[solid[b]].split())
                    if words >= least:
                        run = "\n".join(lines[at] for at in solid[a : b + 1])
                        first = seen.setdefault(run, (i, a, b))
                        if again and (first[0] != i or a > first[2]):
                            gone |= set(range(solid[a], solid[b] + 1))
            result[i] = ("\n".join(line for at, line in enumerate(lines) if at not in gone), len(gone))
    return result


@pytest.mark.parametrize("together", [500, 2])
def test_repeated_code_goes_and_the_rest_stays_as_it_was(spark, monkeypatch, together):
    monkeypatch.setattr("walletscope.llm.line_chunks.COPIES_TOGETHER", together)
    texts = code_texts()
    expected = without_repeats(texts, 50)
    assert sum(n > 0 for _, n in expected.values()) > 10
    rows = remove_repeated_chunks(table(spark, texts + texts[-1:]), chunk_words=50).collect()
    assert len(rows) == len(texts) + 1
    assert {r.id: (r.text, r.removed_lines) for r in rows} == expected


def test_short_repeats_stay(spark):
    """Braces, blank lines and deep indentation that many made-up files share."""
    texts = [(i, f"call{i}(\n{' ' * 60}}}\n\n\n}}\n}}\n\nlast{i}") for i in range(30)]
    rows = remove_repeated_chunks(table(spark, texts)).collect()
    assert {r.id: (r.text, r.removed_lines) for r in rows} == {i: (text, 0) for i, text in texts}


def test_empty_tables(spark):
    docs = table(spark, [])
    assert exact_duplicates(docs).count() == near_duplicates(docs).count() == remove_repeated_chunks(docs).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
