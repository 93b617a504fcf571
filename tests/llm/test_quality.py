"""The quality model on held-out texts, and odd rows."""

import random

import numpy as np

from statemint.llm import quality


def texts(n, seed):
    """Made-up texts of three grades: shouted, with an insult, and plain."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioudnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    for i in range(n):
        own = [rng.choice(words) for _ in range(rng.randint(10, 80))]
        grade = i % 3
        if grade == 0:
            own = [w.upper() + "!!" for w in own]
        elif grade == 1:
            own[rng.randrange(len(own))] = rng.choice(["dolt", "oaf"])
        yield i, " ".join(own), grade


def test_held_out_accuracy(spark):
    rows = list(texts(900, 3))
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], "doc_id long, text string, grade string")
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows if i < 600] + [(1, None), (None, 2), (2, 7)],
                                    "doc_id long, grade int")
    model = quality.train(docs, ratings, levels=3)
    assert np.all(np.diff(model.thresholds) > 0)
    rated = {r.doc_id: r for r in quality.rate(docs, model).collect()}
    held_out = [(rated[i], g) for i, _, g in rows if i >= 600]
    assert np.mean([(r.top_grade_probability >= 0.5) == (g == 2) for r, g in held_out]) > 0.95
    assert np.mean([round(r.expected_grade) == g for r, g in held_out]) > 0.9


def test_odd_rows(spark):
    schema = "doc_id long, text string, expected_grade string"
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "a " * 50_000, None)], schema)
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, grade int"), levels=3)
    rated = quality.rate(docs, model)
    assert rated.count() == 3 and rated.columns == ["doc_id", "text", "expected_grade", "top_grade_probability"]
    assert all(0 <= r.expected_grade <= 2 for r in rated.collect())
    assert quality.rate(docs.limit(0), model).count() == 0
