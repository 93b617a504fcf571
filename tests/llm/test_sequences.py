"""Sequence files: an exact round trip, equal lengths, and views instead of copies."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from statemint.llm import sequences


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, tokenizer_file, tmp_path):
    rng = random.Random(4)
    words = "alpha beta, Gamma. ARROW1 delta! año # ## omega-3".split()
    texts = {i: " ".join(rng.choice(words) for _ in range(rng.choice([1, 30, 700]))) for i in rng.sample(range(-50, 900), 90)}
    rows = [*texts.items(), (1000, None), (1001, ""), (1002, "汉字 " * 3000), (None, "no id"), (1003, "twice"), (1003, "twice")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, start string")
    folder = str(tmp_path / "out")
    sequences.write_sequences(docs.repartition(3), tokenizer_file, folder, length=64, file_tokens=3000)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encode = lambda t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    found = sequences.read_documents(spark, folder)
    found = sequences.with_stream_starts(found).orderBy("start").collect()
    rows.sort(key=lambda r: (r[0] is not None, r[0]))
    assert [(r.doc_id, bytes(r.ids)) for r in found] == [(i, encode(t)) for i, t in rows]
    assert all((r.n_tokens, r.ids_crc32) == (len(r.ids) // 4, zlib.crc32(r.ids)) for r in found)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found[:-1]]).tolist()

    files = sorted((sequences.SequenceFile(p) for p in glob.glob(f"{folder}/part-*")), key=lambda f: f.place)
    assert len(files) > 3
    kept = []
    for file in files:
        for i in range(len(file)):
            tokens, mask = file[i]
            assert len(tokens) == len(mask) == 64 and (i == len(file) - 1 or mask.all())
            assert not tokens[mask == 0].any()
            kept += tokens[mask == 1].tolist()
    assert np.array(kept, "<u4").tobytes() == b"".join(encode(t) for _, t in rows)


def test_sequences_are_views_of_the_file():
    stream = bytearray(b"".join(np.arange(1000 * i, 1000 * i + 900, dtype=np.uint16).tobytes() for i in range(40)))
    content = sequences.arrow_file(stream, list(range(0, 36_000, 900)), list(range(40)), 100, (0, 0))
    file = sequences.SequenceFile(content)
    assert len(file) == 360
    for i in (0, 255, 256, 359):
        tokens, mask = file[i]
        assert tokens.tolist() == [1000 * (i // 9) + i % 9 * 100 + k for k in range(100)] and mask.all()
        for view in (tokens, mask):
            assert content.address <= view.ctypes.data < content.address + content.size
    with pytest.raises(IndexError):
        file[360]


def test_empty_table(spark, tokenizer_file, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    sequences.write_sequences(docs, tokenizer_file, str(tmp_path / "none"))
    assert sequences.read_documents(spark, str(tmp_path / "none")).count() == 0
