"""The whole corpus pipeline over small made-up tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, n_chars long, row string, kept int"  # the last two clash with names used inside


def packed_texts(rows):
    """The text of each packed document, by id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r.id][r.start] = np.frombuffer(r.tokens, "<u4").tolist()
    return {i: tokenizer.decode([x for _, piece in sorted(found.items()) for x in piece][:-1]) for i, found in pieces.items()}


def write(spark, folder, documents, labels):
    spark.createDataFrame([(i, text, len(text or ""), "x", 0) for i, text in documents], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_takes_effect_on_what_the_last_one_kept(spark, tmp_path):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "exact duplicates", "near-duplicates", "secrets", "packing"]
    rng = random.Random(4)
    words = ["river", "stone", "walks", "under", "bright", "morning", "slowly", "their", "garden", "window", "letter", "autumn"]
    good = [" ".join(rng.choices(words, k=120)).capitalize() + "." for _ in range(80)]
    bad = [" ".join(w + "***" for w in rng.choices(words, k=120)) for _ in range(80)]
    copies = [good[0], good[0].upper().capitalize(), good[1] + " Stone."]
    secret = good[2][:-1] + " password = abcd12345678 " + good[3]  # an invented credential
    documents = list(enumerate(good + bad + copies + [secret]))
    labels = [(i, int(i < 80)) for i in range(160)]
    texts = packed_texts(corpus_pipeline.run(spark, write(spark, tmp_path / "some", documents, labels)).collect())
    assert not any(80 <= i < 160 for i in texts)
    assert len({0, 160, 161} & set(texts)) == 1 and len({1, 162} & set(texts)) == 1
    assert set(range(2, 80)) <= set(texts) and all(texts[i] == good[i] for i in range(4, 80))
    assert "abcd12345678" not in texts[163] and texts[163].endswith(good[3])


def test_odd_rows_and_empty_tables(spark, tmp_path):
    """Without labels nothing is rejected; null and empty texts, null ids and repeated rows pass through."""
    long = "very long text " * 20_000
    odd = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "without an id"), (4, long)]
    texts = packed_texts(corpus_pipeline.run(spark, write(spark, tmp_path / "odd", odd, [])).collect())
    assert texts[3] == "a" and texts[None] == "without an id" and texts[4] == long
    assert corpus_pipeline.run(spark, write(spark, tmp_path / "none", [], [])).count() == 0
