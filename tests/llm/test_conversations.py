"""The prefix tree against a plain version that lists every prefix."""

import random
from collections import defaultdict

import pytest

from statemint.llm import conversations


def plain(turns, others=()):
    """Rows of the tree for ``(conv_id, turn, role, text)``."""
    own = defaultdict(list)
    for i, n, role, text in turns:
        own[i].append((n is not None, n, role or "", text or ""))
    paths = {i: () for i in others} | {i: tuple(t[2:] for t in sorted(ts)) for i, ts in own.items()}
    members = defaultdict(list)
    for i, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(i)
    below = lambda p: [q for q in members if q[:len(p)] == p]
    rows = []
    for p, ids in members.items():
        under = below(p)
        rows.append((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids),
                     sum(len(q) == len(p) + 1 for q in under),
                     sum(not any(len(r) == len(q) + 1 for r in below(q)) for q in under),
                     sum((len(members[q]) - 1) * len(q[-1][1]) for q in under if q),
                     sorted(i for i in ids if paths[i] == p)))
    return sorted(rows, key=str)


def tree(spark, turns, others=(), **options):
    rows = spark.createDataFrame([(*t, "clash") for t in turns],
                                 "conv_id long, turn long, role string, text string, path string")
    paths = conversations.saved(conversations.conversation_paths(
        rows.repartition(5), spark.createDataFrame([(i,) for i in others], "conv_id long")))
    ended = defaultdict(list)
    for r in paths.collect():
        ended[bytes(r.sequence)].append(r.conv_id)
    return sorted([(*r[:7], sorted(ended[bytes(r.sequence)]) if r.sequence is not None else [])
                   for r in conversations.prefix_tree(paths, **options).collect()], key=str)


@pytest.mark.parametrize("options", [{}, {"block_turns": 12}, {"block_turns": 1, "fan_in": 1}])
def test_matches_plain_version(spark, options):
    rng = random.Random(6)
    turns = []
    for i in range(120):
        # made-up turns; few different ones, so that beginnings are shared
        turns += [(i, n, rng.choice(["user", "assistant"][n % 2:]), rng.choice(["é", "bb", "汉字汉"])) for n in range(rng.randint(1, 7))]
    turns += [(200 + i, n, "user", f"long {n}") for i in range(6) for n in range(40 - 3 * (i % 2))]
    turns += [(300, None, None, None), (300, 0, "a", "b"), (301, 5, "", ""), (302, 1, "ab", ""), (303, 1, "a", "b")]
    assert tree(spark, turns, [400, 401, 5], **options) == plain(turns, [400, 401])


def test_odd_tables(spark):
    assert tree(spark, []) == []
    assert tree(spark, [], [7, 3]) == [(3, 0, None, 2, 0, 1, 0, [3, 7])]
    assert tree(spark, [(None, 1, "user", "whose?")]) == []
