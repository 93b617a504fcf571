"""SimHash fingerprints and groups against a brute-force version."""

import random
import re

import numpy as np
import pytest
import xxhash

from statemint.llm import simhash


def plain_fingerprint(text, size=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [words[i:i + size] for i in range(len(words) - size + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits=2):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_majority_counts_long_runs():
    rng = np.random.default_rng(1)
    sizes = np.array([0, 1, 3, 254, 255, 256, 0, 1500])
    hashes = rng.integers(0, 2**64, sizes.sum(), np.uint64)
    want, at = [], 0
    for n in sizes:
        own = [int(h) for h in hashes[at:at + n]]
        want.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in own) > n))
        at += n
    assert simhash.majority(hashes, sizes).tolist() == want


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    words = ["Alpha", "beta", "été", "x y", "delta", "ΣΑΣ", "omega", "42"]
    base = " ".join(rng.choice(words) for _ in range(400))
    texts = [None, "", " \t\n", "one", "One", "one two", base, base, base + " end", base.replace("beta", "zeta", 1)]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    rows = [(100 - i, t, "x", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[100 - i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    groups = plain_components(prints)
    for i, g in enumerate(groups):
        assert got[100 - i].component_id == min(100 - j for j, h in enumerate(groups) if h == g)


@pytest.mark.parametrize("bucket_pairs", [2, 64])
def test_links_join_all_within_two_bits(spark, bucket_pairs):
    rng = random.Random(7)
    prints = [rng.getrandbits(64) for _ in range(8)]
    for p in list(prints):
        for _ in range(25):
            p ^= 1 << rng.randrange(64)
            p ^= rng.choice([0, 1 << rng.randrange(64), 3 << rng.randrange(62)])
            prints.append(p)
    prints = sorted(set(prints))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), bucket_pairs=bucket_pairs)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    groups = plain_components(prints)
    for (p,), g in zip(signed, groups):
        members = [q for (q,), h in zip(signed, groups) if h == g]
        assert found.get(p, p) == (min(members) if len(members) > 1 else p)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (9, "a b c d")], schema)
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect()) == [
        (0, 5), (5, 5), (5, 5), (9, 5)]
