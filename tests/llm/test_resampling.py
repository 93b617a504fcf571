"""Importance resampling against a plain version that builds every n-gram as text."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from statemint.llm import resampling


def runs(text, most=3):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, buckets, percent, least):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t in docs for f in runs(t)[1])
    t = Counter(bucket(f) for x in target for f in runs(x)[1])
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
             for b in range(buckets)]
    rows = []
    for i, text in docs:
        words, own = runs(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[bucket(f)] for f in own)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def test_matches_plain_version(spark):
    rng = random.Random(8)
    words = "Alpha beta2 GAMMA über Ünder 汉字 x y naïve delta 7".split(" ") + ["w" * 70_000]
    text = lambda n: "".join(rng.choice(words[:-1]) + rng.choice([" ", "-", "\n", "\0 ", "... "]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 2, 19, 20, 60]))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " ?! "), (303, f"a {words[-1]} b {words[-1]}"), (304, text(4000))]
    target = [text(30) + " beta2 delta 7" * 5, None, ""]
    rows = spark.createDataFrame([(*r, "clash") for r in docs], "doc_id long, text string, score string").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(rows, wanted, percent=30, buckets=500)
    got = sorted(tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert got == plain(docs, target, 500, 30, 20)
    assert sum(r[4] is not None for r in got) > 10


def test_joined_crcs():
    parts = [(random.Random(i).randbytes(i % 7), random.Random(-i).randbytes(i * i)) for i in range(1, 300)]
    crcs = [np.array([zlib.crc32(p[k]) for p in parts], np.uint32) for k in (0, 1)]
    got = resampling.joined_crcs(*crcs, np.array([len(b) for _, b in parts]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_repeated_rows_and_null_ids(spark):
    text = "one two three " * 10
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    found = resampling.resample(rows, rows, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert [r["rank"] for r in found if r.doc_id == 2] == [None]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
