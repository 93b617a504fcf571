"""Licence notices against a comparison of every passage with every template."""

import random

from statemint.llm import licenses


def test_bounds_lose_nothing():
    rng = random.Random(8)
    vocabulary = sorted({w for _, t in licenses.NOTICES for w in t.split()})
    matcher = licenses.Matcher(licenses.NOTICES, 0.6)
    hits = 0
    for _ in range(3000):
        words = rng.choice(licenses.NOTICES)[1].split()
        for _ in range(rng.randint(0, 6)):
            words.insert(rng.randint(0, len(words)), rng.choice(vocabulary))
        del words[:rng.choice([0, 0, 0, 3])]
        own = licenses.bigrams(" ".join(words))
        scores = []
        for name, text in licenses.NOTICES:
            other = licenses.bigrams(text)
            scores.append(2 * (own & other).total() / max(1, own.total() + other.total()))
        got = matcher.best(" ".join(words))
        assert (got[1] if got else 0) == (max(scores) if max(scores) >= 0.6 else 0)
        hits += bool(got)
    assert 500 < hits < 3000


def test_common_licences_have_their_text():
    names = {name for name, _ in licenses.TEXTS}
    assert names >= {"MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0", "GPL-3.0", "LGPL-2.1",
                     "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "CC0-1.0"}


def test_whole_licences_and_notices_in_longer_passages(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["museum", "river", "of", "the", "stone", "and", "a"]) for _ in range(n))
    long = licenses.HEADERS + licenses.TEXTS
    texts = [(name, f"{prose(50)}.\n\n{text}\n\n{prose(40)}") for name, text in long]
    texts += [(name, f"{prose(40)}. {text} {prose(40)}") for name, text in licenses.NOTICES]
    texts.append(("GPL-3.0", f"{prose(40)}\n{prose(9)}. This work is licensed under the GNU\nGeneral Public License, version 3. {prose(30)}"))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.scan(docs).collect())
    assert got == [(i, name) for i, (name, _) in enumerate(texts)]


def test_scan(spark):
    two_lines = "This work is licensed under the\nGNU General Public License, version 3."
    rows = [(1, f"Some text.\nreleased under the MIT  license\nmore", "x"), (1, two_lines, "x"), (2, None, "x"),
            (None, "Licensed under CC BY-NC 4.0.", None), (4, "", "x"), (5, "word " * 60_000, "x"),
            (6, "The museum has a license for the cafe.", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = [(r.doc_id, r.license, r.start, r.end) for r in licenses.scan(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, "MIT", 11, 42), (1, "GPL-3.0", 0, len(two_lines)),
                                           (None, "CC-BY-NC-4.0", 0, 28)], key=str)
    assert licenses.scan(docs.limit(0)).count() == 0
