"""Token counts, lexical search and spelling variants against brute force on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletscope.llm.lexical_search import rank_documents
from walletscope.llm.spelling_variants import spelling_variants
from walletscope.llm.token_counts import count_tokens, longest_within, prefix_token_counts, tokens_of_first

ODD = [None, "", " ", "\n\n", "'", "x" * 5000, "漢字" * 2000, "naïve café – 漢字 🎉՘Ᲊ", "It's 'really <|endoftext|> don't\r\n  stop <|endof", " " * 3000 + "a"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), 7) for i, t in enumerate(texts)], "doc_id long, text string, n long, id int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    return path, lambda text: len(library.encode(text, add_special_tokens=False).ids)


def test_every_prefix_has_the_librarys_count(spark, tokenizer):
    path, count = tokenizer
    rng = random.Random(3)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "'re", "'s", "'l", "é", "漢", "1", "23", "!", "==", "🎉", "<|endoftext|>", "<|end", "՘", "\x1c", "　"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)] + ODD
    rows = prefix_token_counts(table(spark, texts), path)
    asked = rows.select("*", tokens_of_first(F.lit(7)).alias("first"), longest_within(F.lit(3)).alias("within")).collect()
    assert len(asked) == len(texts)
    for r in asked:
        text = texts[r.id] or ""
        assert (r.n_bytes, r.n_tokens, len(r.prefix_tokens)) == (len(text.encode()), count(text), len(text))
        if len(text) < 100:
            counts = [count(text[: i + 1]) for i in range(len(text))]
            assert r.prefix_tokens == counts, text
            assert r.first == ([0] + counts)[min(7, len(text))]
            assert r.within == max([i + 1 for i, n in enumerate(counts) if n <= 3], default=0)


def test_token_budgets(spark, tokenizer):
    path, count = tokenizer
    texts = ["one two three four", *ODD, "one two three four"]
    rows = count_tokens(table(spark, texts), path, budgets=(0, 2, 10_000)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.id] or ""
        assert r.n_tokens == count(text) and r.fitting[0] == 0 and r.fitting[2] == len(text)
        assert count(text[: r.fitting[1]]) <= 2 and (r.fitting[1] == len(text) or len(text) > 100 or count(text[: r.fitting[1] + 1]) > 2)
    assert count_tokens(table(spark, texts).limit(0), path).count() == 0


def ranked(documents: list[tuple], items: dict, top: int) -> dict:
    """The ranking by its formula, one document and item at a time."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = [(i, term.findall((text or "").translate(lower))) for i, text in documents]
    n, total = sum(1 for _, t in split if t), sum(len(t) for _, t in split)
    held = Counter(t for _, terms in split for t in set(terms))
    out = {}
    for item, text in items.items():
        scores = []
        for i, terms in split:
            tf, m = Counter(terms), 25 + 75 * len(terms) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m)) for t in term.findall((text or "").translate(lower)) if tf[t])
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out[item] = [(i, -s) for s, _, _, i in sorted(scores)[:top]]
    return out


@pytest.mark.parametrize("max_item_bytes", [8 << 20, 200])
def test_ranking_equals_its_formula(spark, max_item_bytes):
    rng = random.Random(4)
    words = ["the", "The", "a", "é", "É", "漢字", "x1", "co", "cocoa", "oak", *(f"w{i}" for i in range(60))]
    joints = [" ", "  ", "-", ".", "_", "\x7f", "\n"]
    texts = ["".join(rng.choice(words) + rng.choice(joints) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += texts[:20] * 3 + [None, "", "...", "the " * 5000, "cocoa"]
    documents = [*enumerate(texts), (None, texts[0]), (3, texts[3])]
    items = {i: " ".join(rng.choices(words, k=rng.randint(1, 9))) for i in range(30)} | {30: "the the the", 31: "absent", 32: "", 33: None}
    docs = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, item_id int").repartition(4)
    rows = [(i, t, 5) for i, t in items.items()]
    found: dict = {i: [] for i in items}
    for r in rank_documents(docs, spark.createDataFrame(rows + rows[:3], "item_id long, text string, score int"), top=7, max_item_bytes=max_item_bytes).orderBy("item", "rank").collect():
        found[r.item].append((r.id, r.score))
        assert r.rank == len(found[r.item])
    assert found == ranked(documents, items, 7)


def test_ranking_of_empty_tables(spark):
    docs, items = table(spark, ["some text"]), spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0 and rank_documents(docs, items.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("cell_words", [50_000, 40])
def test_variants_equal_all_pairs(spark, cell_words):
    rng = random.Random(5)
    words = {"".join(rng.choices("abcé", k=rng.randint(5, 9))) for _ in range(500)} | {"y" * 300, "y" * 299 + "z", "y" * 301}
    counts = {w: rng.choice([3, 4, 5, 6, 30, 40, 200, 1100]) for w in words}
    stream = [w.capitalize() if rng.random() < 0.2 and w[0] != "é" else w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(stream)
    texts = [", ".join(stream[i : i + 500]) for i in range(0, len(stream), 500)] + [None, "", "1234567 ______"]
    known = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [x for x in known if one_edit(w, x)] for w in known}
    form = {w: best if (best := min(xs, key=lambda x: (-known[x], x), default=None)) and known[best] >= 5 * known[w] else None for w, xs in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    rows = spelling_variants(table(spark, texts), cell_words=cell_words).collect()
    assert {tuple(r) for r in rows} == {(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}
    assert len(rows) == len(known) and len({root(w) for w in known}) < len(known)
    assert np.any([form[w] and form[form[w]] for w in known])
    assert spelling_variants(table(spark, texts).limit(0)).count() == 0
