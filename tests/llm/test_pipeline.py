"""The stages on made-up documents: what should go goes, and clean text stays."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("aeioudnrst") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    poor = lambda n: " ".join(w.upper() + "!!" for w in text(n).split())
    rows = [(i, poor(60) if i % 4 == 0 else text(60)) for i in range(400)]
    item = text(30)
    rows[1] = (1, text(50) + " " + item)
    rows[2] = (2, rows[3][1])
    rows[5] = (5, rows[5][1] + " a@b.org")
    rows += [(7, rows[7][1]), (None, "no id but text"), (401, None)]
    docs = [(i, t, "en", "s", len(t or "")) for i, t in rows]
    write = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write("documents", docs, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    write("benchmark", [(0, item)], "item_id long, text string")
    current = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = current.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        current = corpus_pipeline.saved(stage(spark, current, str(tmp_path)))
        assert current.columns == columns
        kept[name] = [(r.doc_id, r.text) for r in current.collect()]
    ids = {name: [i for i, _ in own] for name, own in kept.items()}
    good = [i for i in range(400) if i % 4]
    assert [i for i in good if i not in ids["quality"]] == []
    assert [i for i in ids["quality"] if i is not None and i < 400 and i % 4 == 0] == []
    assert ids["near duplicates"].count(7) == 1 and 3 not in ids["near duplicates"] and 2 in ids["near duplicates"]
    assert set(ids["near duplicates"]) - set(ids["benchmark decontamination"]) == {1}
    assert dict(kept["personal data"])[5].endswith(" [email]")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(ids["personal data"])
