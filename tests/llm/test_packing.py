"""Packing: every token id lies in exactly one piece, and the cuts are optimal."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from statemint.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_kept_ids_equal_the_tokenizer(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = packing.TokenBytes(file.read())
    texts = ["", " ", "Don't stop!! It's 42,5 km.\n\nÉtéÉTÉ é ΣΑΣ. x y", "a.'t b?'s rock'n'roll ...,", "İstanbul x² ½.",
             "<|endoftext|> a<|startoftext|>.", "tab\tand\x1cfs 汉字。漢字! ́a \r\n", "WORD!! WoRd., *** a_b _x_"]
    for text in texts * 2:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == want, text


def test_cuts_cost_least():
    rng = random.Random(3)
    for _ in range(200):
        length = rng.randint(3, 12)
        places = [0]
        while len(places) < 12:
            places.append(places[-1] + rng.randint(1, length))
        penalties = [rng.choice([0, 2, 5]) for _ in places]
        cost = {0: 0}
        for j in range(1, len(places)):
            cost[j] = min(cost[i] + length - places[j] + places[i] + penalties[j]
                          for i in range(j) if places[j] - places[i] <= length)
        cuts = packing.best_cuts(places, penalties, length)
        assert cuts[0] == 0 and cuts[-1] == places[-1]
        assert all(0 < b - a <= length for a, b in zip(cuts, cuts[1:]))
        assert cost[len(places) - 1] == sum(length - b + a + penalties[places.index(b)] for a, b in zip(cuts, cuts[1:]))


def test_pieces_cover_every_id_once(spark, tokenizer_file):
    rng = random.Random(5)
    words = "alpha beta, gamma. Delta! omega-3".split()
    texts = [None, "", "one"] + [" ".join(rng.choice(words) for _ in range(rng.choice([3, 40, 900]))) for _ in range(60)]
    texts.append("nostop " * 3000)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = packing.pack_documents(docs.repartition(2), tokenizer_file, length=256, block_tokens=2000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
    total = sum(p.length for p in pieces)
    assert len(by_sequence) * 256 < 1.15 * total + 2 * 256


def test_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer_file).count() == 0
