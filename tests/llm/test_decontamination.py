"""Benchmark copies in documents, against a comparison at every alignment."""

import random
import re
from itertools import combinations

from statemint.llm import decontamination

BENCH = "item_id long, text string, words string"
DOCS = "doc_id long, text string, item string"


def plain_matches(doc, item):
    doc, item = (re.findall(r"[^\W_]+", (t or "").lower()) for t in (doc, item))
    best = 0
    for start in range(-len(item) + 1, len(doc)):
        common = [i for i, w in enumerate(item) if 0 <= start + i < len(doc) and doc[start + i] == w]
        for i, first in enumerate(common):
            for n, last in enumerate(common[i:], 1):
                if n >= 0.75 * (last - first + 1):
                    best = max(best, n)
    return best


def test_finds_copies_with_substitutions(spark):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [text(30) for _ in range(6)] + [text(7), text(3), []]
    docs = [text(200) for _ in range(20)]
    docs[0][50:80] = items[0]
    docs[1][10:40] = [w if i % 9 != 4 else "other" for i, w in enumerate(items[1])]
    docs[2][:20] = items[2][10:]
    docs[3][60:67] = items[6]
    docs[4][60:63] = items[7]
    docs[5] = items[3] + docs[5] + items[4]
    docs[6][20:30] = items[5][:10]  # too little to count
    docs += [docs[0], []]
    rows = [(i, " ".join(d).capitalize().replace(" a ", ", A! "), "clash") for i, d in enumerate(docs)]
    rows += [(None, " ".join(docs[0]), None), (99, None, None), rows[0]]
    bench = [(i, " ".join(t) + ".", "clash") for i, t in enumerate(items)] + [(50, None, None)]
    found = decontamination.contaminated(spark.createDataFrame(rows, DOCS), spark.createDataFrame(bench, BENCH)).collect()
    got = {(r.doc_id, r.item_id): r.matched for r in found}
    assert len(got) == len(found)
    want = {}
    for doc_id, doc, _ in rows:
        for item_id, item, _ in bench:
            size = len(re.findall(r"[^\W_]+", item or ""))
            n = plain_matches(doc, item) if size >= 5 else 0
            if n and n >= min(13, -(-size * 3 // 4)):
                want[doc_id, item_id] = n
    assert got == want
    assert {(0, 0), (1, 1), (2, 2), (3, 6), (5, 3), (5, 4), (20, 0), (None, 0)} == set(got)


def test_equal_word_far_from_an_excerpt(spark):
    item = [f"w{i}" for i in range(50)]
    doc = [f"other{i}" for i in range(80)]
    doc[10:25] = item[:15]
    doc[55] = item[45]
    found = decontamination.contaminated(spark.createDataFrame([(1, " ".join(doc), "")], DOCS),
                                         spark.createDataFrame([(2, " ".join(item), "")], BENCH)).collect()
    assert [(r.doc_id, r.item_id, r.start, r.matched) for r in found] == [(1, 2, 10, 15)]


def fits(masks, equal):
    return any(all(equal[at + i] for i, c in enumerate(mask) if c == "1")
               for mask in masks for at in range(len(equal) - len(mask) + 1))


def test_masks_fit_every_substitution():
    for size in range(5, 18):
        masks = decontamination.MASKS[max(n for n in decontamination.MASKS if n <= size)]
        for gone in combinations(range(size), size // 4):
            assert fits(masks, [i not in gone for i in range(size)]), (size, gone)


def test_masks_fit_every_long_stretch():
    masks = decontamination.MASKS[max(decontamination.MASKS)]
    reach = max(map(len, masks))
    # Of all stretches that no mask fits: by their last words and number of equal words, the highest
    # value of equal words less three quarters of all, in quarters.
    values = {((), 0): 0}
    for _ in range(200):
        longer = {}
        for (last, n), value in values.items():
            for equal in (True, False):
                words = (*last, equal)[-reach:]
                if not fits(masks, words):
                    key = words, min(13, n + equal)
                    longer[key] = max(longer.get(key, -999), value + (1 if equal else -3))
        values = longer
        assert not [key for key, value in values.items() if key[1] == 13 and value >= 0]


def test_short_copies_with_substitutions(spark):
    items = [[f"w{size}x{i}" for i in range(size)] for size in (5, 6, 8, 10)]
    docs = [(item_id, ["before", *(f"new{i}" if i in gone else w for i, w in enumerate(item)), "after"])
            for item_id, item in enumerate(items) for gone in combinations(range(len(item)), len(item) // 4)]
    rows = [(i, " ".join(doc), "") for i, (_, doc) in enumerate(docs)]
    found = decontamination.contaminated(spark.createDataFrame(rows, DOCS), spark.createDataFrame(
        [(i, " ".join(item), "") for i, item in enumerate(items)], BENCH)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, item_id) for i, (item_id, _) in enumerate(docs)]


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([(1, "a b c d e f", "")], DOCS), spark.createDataFrame([], BENCH)
    assert decontamination.contaminated(docs, bench).count() == 0
    bench = spark.createDataFrame([(1, "a b c d e f", "")], BENCH)
    assert decontamination.contaminated(docs.limit(0), bench).count() == 0
    assert decontamination.contaminated(docs, bench).count() == 1
