"""Lattice likelihood against a sum over all segmentations, and the word counts."""

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statemint.llm import likelihood


def test_word_sums_all_segmentations():
    pieces = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0, "ba": -2.2, "aba": -4.0, "▁ab": -3.3}
    lattice = likelihood.Lattice(pieces, byte=-6.0)

    def total(text):
        if not text:
            return 1.0
        ways = sum(math.exp(pieces[text[:n]]) * total(text[n:]) for n in range(1, len(text) + 1) if text[:n] in pieces)
        return ways + (0 if text[0] in pieces else math.exp(-6.0 * len(text[0].encode())) * total(text[1:]))

    for word in ["a", "ab", "abab", "baéab", "bbb", "汉"]:
        assert lattice.word(word) == pytest.approx(math.log(total("▁" + word)))
    assert lattice.word("ab" * 20_000) < -1000


def test_scores(spark):
    texts = ["The cat sat", "the cat", None, "", "a dog\tsat on THE mat É", "unseen words here", "the the the"] * 3
    rows = [(i if i != 5 else None, t, i % 7 == 5, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean, score string").repartition(3)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r for r in likelihood.score_documents(docs, F.col("held"), vocabulary).collect()}
    assert len(got) == len(rows)
    lower = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for _, t, held, _ in rows if not held for w in lower(t))
    total = sum(counts.values())
    for doc_id, text, held, _ in rows:
        r = got[doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in lower(text))
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held, len(lower(text)), total)
        assert r.n_known == sum(counts[w] > 0 for w in lower(text))
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
    assert got[6].score < got[3].score


def test_empty_table(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert likelihood.score_documents(docs, F.lit(False), vocabulary).count() == 0
