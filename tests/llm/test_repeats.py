"""Repeated strings against a table of all strings."""

import random
from collections import defaultdict

import pytest

from statemint.llm import repeats


def plain(rows, length, keep_first):
    """Per row: bytes, removed bytes, removed runs and what is left."""
    places = defaultdict(list)
    for i, text in sorted(enumerate(rows), key=lambda r: r[1][0]):
        for at in range(len(text[1]) - length + 1):
            places[text[1][at:at + length]].append((i, at))
    gone = [bytearray(len(t)) for _, t in rows]
    for own in places.values():
        for i, at in own[1:] if keep_first else own if len(own) > 1 else ():
            gone[i][at:at + length] = b"\1" * length
    return [(len(t), sum(g), sum(1 for k in range(len(g)) if g[k] and not (k and g[k - 1])),
             bytes(b for b, x in zip(t, g) if not x)) for (_, t), g in zip(rows, gone)]


@pytest.mark.parametrize("keep_first, crowded", [(True, 2000), (False, 2000), (False, 1), (True, 1)])
def test_matches_plain_version(spark, monkeypatch, keep_first, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    passages = [text(n) for n in (80, 120, 300, 90)]
    texts = [text(rng.randint(0, 500)) + rng.choice(passages) + text(rng.randint(0, 300)) for _ in range(40)]
    texts += ["", "ab" * 400, "x" * 500, "x" * 70, text(79), text(80), texts[3], texts[4][:200] + "!" + texts[4][201:]]
    texts.append(passages[2][:150] + passages[2][:150])
    rows = [(i, t.encode()) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(999, None, None)],
                                 "doc_id long, text string, key string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeats.remove_repeats(docs, 80, keep_first).collect()}
    assert got.pop(999) == (0, 0, 0, b"")
    want = plain(rows, 80, keep_first)
    assert [i for i in range(len(rows)) if got[i] != want[i]] == []


@pytest.mark.parametrize("keep_first", [True, False])
def test_text_that_repeats_only_itself(spark, keep_first):
    line = "".join(random.Random(2).choice("abcdefgh") for _ in range(45))
    texts = ["y" * 100, "only once " + "z" * 110 + " in here", line * 3, line + line[:30], "ab" * 40, "q" * 160]
    rows = [(i, t.encode()) for i, t in enumerate(texts)]
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 80, keep_first)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}
    assert got == dict(enumerate(plain(rows, 80, keep_first)))
    assert keep_first or got[0] == (100, 100, 1, b"")


@pytest.mark.parametrize("keep_first", [True, False])
def test_near_copies_that_crowd_one_gram(spark, monkeypatch, keep_first):
    monkeypatch.setattr(repeats, "CROWDED", 20)
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefgh \n") for _ in range(n))
    passage, line = text(200), text(30)
    texts = []
    for i in range(80):
        at = rng.randint(0, 199)
        texts.append(text(rng.randint(0, 40)) + passage[:at] + str(i % 7) + passage[at + i % 2:] + text(rng.randint(0, 9)))
    texts += [line * 9, line * 5 + "!" + line * 4, "z" * 300, passage]
    rows = [(i, t.encode()) for i, t in enumerate(texts)]
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 80, keep_first)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}
    want = plain(rows, 80, keep_first)
    assert [i for i in range(len(rows)) if got[i] != want[i]] == []


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).count() == 0
