"""Exact top-k search against a full sort of all scores."""

import random

from pyspark.sql import functions as F

from statemint.llm import topk


def plain(rows, asks, k):
    found = []
    for q, (qid, qt, qw) in enumerate(rows):
        if qid is None or qt is None or not asks(qid):
            continue
        own = dict(zip(qt, qw))
        scored = [(-sum(own.get(t, 0) * w for t, w in zip(terms, weights)), vid)
                  for vid, terms, weights in rows if vid is not None and terms is not None and vid != qid]
        found += [(qid, rank, vid, -s) for rank, (s, vid) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def search(spark, rows, k, **blocks):
    df = spark.createDataFrame([(*r, "clash") for r in rows],
                               "id long, terms array<int>, weights array<long>, score string")
    return sorted(tuple(r) for r in topk.top_k(df, F.col("id") % 5 == 0, k, **blocks).collect())


def test_matches_full_sort(spark):
    rng = random.Random(2)
    rows = []
    for i in range(240):
        terms = [t for t in range(14) if rng.random() < (0.95 if t < 7 else 0.2)]
        rows.append((i, terms, [rng.randint(-3, 3) for _ in terms]))
    rows += [(300, [], []), (305, [2], [10**9]), (306, [2], [10**9]), (None, [1], [1]), (310, None, None)]
    rows += [(400 + i, [0, 3], [2, 1]) for i in range(60)]  # many equal scores
    want = plain(rows, lambda i: i % 5 == 0, 7)
    assert search(spark, rows, 7, block_rows=64, block_queries=20) == want
    assert search(spark, rows, 7) == want


def test_few_rows_and_none(spark):
    assert search(spark, [(5, [1], [2]), (6, [1], [3])], 20) == [(5, 1, 6, 6)]
    assert search(spark, [(5, [1], [2])], 20) == []
    assert search(spark, [], 20) == []


def test_vectors_with_odd_components_take_no_part(spark, tmp_path):
    rows = [(0, [0.5, -0.01]), (20, [0.1, float("nan")]), (3, [float("inf"), 0.0]), (4, [None, 1.0]), (5, None),
            (6, [0.26, 0.5]), (7, [-0.2, 0.9])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r) for r in topk.nearest_embeddings(spark, str(tmp_path)).orderBy("rank").collect()]
    assert got == [(0, 1, 6, 32 * 16 - 32), (0, 2, 7, 32 * -13 - 57)]
