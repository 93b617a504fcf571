"""Document likelihood under a subword lattice, learned from the corpus.

An existing subword vocabulary gives the pieces, and the training documents
their probabilities.  A word's probability is summed over all its segmentations
by a forward recursion in log space; a text's is the product over its words and
its end, since no piece spans two words.

Words are looked up by block: tasks encode their documents as places in a
vocabulary of the block, the words alone are counted and scored across the
corpus, and the scores return to the blocks that asked for them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.llm.support import saved, table

BLOCK_TOKENS = 4_000_000
_ENCODED = "block long, id long, held_out boolean, places binary, word binary, place int, n long"
_ARROW = pa.schema([("block", pa.int64()), ("id", pa.int64()), ("held_out", pa.bool_()), ("places", pa.binary()),
                    ("word", pa.binary()), ("place", pa.int32()), ("n", pa.int64())])


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Rows of two kinds from ``docs(id, held_out, text)``, numbered by block.

    A document row has the ``places`` of its words (32-bit) in the vocabulary of
    its block; a word row has the word, its place and how often the block's
    training documents use it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, places, tokens = TaskContext.get().partitionId() << 24, {}, 0
        counts = np.zeros(0, np.int64)

        def vocabulary() -> pa.RecordBatch:
            n = len(places)
            totals = np.pad(counts, (0, n - len(counts)))
            columns = [pa.array(np.full(n, block)), *[pa.nulls(n, t) for t in (pa.int64(), pa.bool_(), pa.binary())],
                       pa.array(list(places), pa.binary()), pa.array(np.arange(n, dtype=np.int32)), pa.array(totals)]
            return pa.RecordBatch.from_arrays(columns, schema=_ARROW)

        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                encoded, trained = [], []
                for text, held in zip(part.column(2).to_pylist(), part.column(1).to_pylist()):
                    found = np.array([places.setdefault(w, len(places)) for w in (text or b"").lower().split()], np.int32)
                    encoded.append(found.tobytes())
                    tokens += len(found)
                    if not held:
                        trained.append(found)
                if trained:
                    own = np.bincount(np.concatenate(trained), minlength=len(places))
                    counts = own + np.pad(counts, (0, len(own) - len(counts)))
                n = len(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, block)), part.column(0), part.column(1), pa.array(encoded, pa.binary()),
                     pa.nulls(n, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())], schema=_ARROW)
                if tokens > BLOCK_TOKENS:
                    yield vocabulary()
                    block, places, counts, tokens = block + 1, {}, counts[:0], 0
        if places:
            yield vocabulary()

    return docs.select("id", "held_out", F.col("text").cast("binary")).mapInArrow(run, _ENCODED)


class Lattice:
    """Log probabilities of pieces; a character without a piece is spelled in bytes."""

    def __init__(self, pieces: dict[str, float], byte: float):
        self.pieces, self.byte = pieces, byte
        self.longest = max(map(len, pieces), default=1)

    def word(self, word: str) -> float:
        """Natural log of the probability of a word, over all its segmentations."""
        text, get, longest = "▁" + word, self.pieces.get, self.longest
        ahead = [0.0]
        for end in range(1, len(text) + 1):
            ways = [ahead[start] + p for start in range(max(0, end - longest), end)
                    if (p := get(text[start:end])) is not None]
            if text[end - 1] not in self.pieces:
                ways.append(ahead[end - 1] + self.byte * len(text[end - 1].encode("utf-8", "replace")))
            top = max(ways)
            ahead.append(top if len(ways) == 1 else top + log(sum([exp(w - top) for w in ways])))
        return ahead[-1]


def train_lattice(counts: DataFrame, model: bytes, ends: int) -> tuple[Lattice, float]:
    """Piece probabilities from ``counts(word, n)``, and the log probability of a text's end.

    Words are segmented by the vocabulary's own scores; only the sums by piece,
    at most one for each piece of the vocabulary, reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        totals = np.zeros(processor.get_piece_size(), np.int64)
        for batch in batches:
            words = [w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            ids = processor.encode(words, num_threads=1)
            sizes = [len(i) for i in ids]
            flat = np.fromiter((i for own in ids for i in own), np.int64, sum(sizes))
            np.add.at(totals, flat, np.repeat(batch.column(1).to_numpy(), sizes))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["piece", "n"])

    found = counts.where("n > 0").select("word", "n").mapInArrow(run, "piece long, n long")
    totals = {r.piece: r.n for r in found.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    everything = log(sum(totals.values()) + ends + size + 1)
    pieces, in_bytes = {}, 0
    for i in range(size):
        if processor.is_byte(i):
            in_bytes += totals.get(i, 0) + 1
        elif not (processor.is_control(i) or processor.is_unknown(i)):
            pieces[processor.id_to_piece(i)] = log(totals.get(i, 0) + 1) - everything
    return Lattice(pieces, log(max(in_bytes, 1) / 256) - everything), log(ends + 1) - everything


def score_documents(docs: DataFrame, held_out, vocabulary_file: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every row of ``docs``, learned from the rows that aren't ``held_out``.

    ``score`` is that of the lattice; ``base_score`` that of single words with
    add-one smoothing.  A text's tokens are its words, with A-Z in lower case,
    and one end; a null text has only the end.  ``n_known`` counts the tokens
    that occur in training, ``train_tokens`` all tokens there.  Rows with null or
    repeated ids are scored one by one; where ``held_out`` is null, a row trains.
    """
    with open(vocabulary_file, "rb") as file:
        model = file.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).cast("string").alias("text"))
    encoded = saved(encode_blocks(rows))
    texts = encoded.where("places is not null").select("block", "id", "held_out", "places")
    words = encoded.where("word is not null").select("block", "place", "word", "n")
    counts = saved(words.groupBy("word").agg(F.sum("n").alias("n")))
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    ends = texts.where("not held_out").count()
    total, distinct = n_words + ends, n_distinct + (ends > 0)
    lattice, end = train_lattice(counts, model, ends)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lattice.word(w.decode("utf-8", "replace")) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], ["word", "n", "log_p"])

    scored = saved(counts.select("word", "n").mapInArrow(score, "word binary, n long, log_p double"))
    asked = words.drop("n").join(scored, "word").select(F.col("block").alias("asking"), "place", "n", "log_p")
    smooth = log10(total + distinct + 1)

    def add_up(own: pa.Table, values: pa.Table) -> pa.Table:
        order = values["place"].to_numpy()
        n, log_p = np.zeros(len(order) + 1, np.int64), np.zeros(len(order) + 1)
        n[order + 1], log_p[order + 1] = values["n"].to_numpy(), values["log_p"].to_numpy()
        base = np.log10(n + 1) - smooth
        n[0], base[0], log_p[0] = ends, log10(ends + 1) - smooth, end  # the end comes first
        known, out = n > 0, []
        for places in own["places"]:
            at = np.r_[0, np.frombuffer(places.as_py(), np.int32) + 1]
            out.append((len(at), int(known[at].sum()), float(base[at].sum()), float(log_p[at].sum() / log(10))))
        n_tokens, n_known, base_score, lattice_score = zip(*out) if out else ((), (), (), ())
        return pa.table({"id": own["id"], "held_out": own["held_out"], "n_tokens": pa.array(n_tokens, pa.int64()),
                         "n_known": pa.array(n_known, pa.int64()), "train_tokens": pa.array([total] * len(own), pa.int64()),
                         "base_score": pa.array(base_score, pa.float64()), "score": pa.array(lattice_score, pa.float64())})

    return texts.groupBy("block").cogroup(asked.groupBy("asking")).applyInArrow(
        add_up, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                "score double").withColumnRenamed("id", id_col)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; a seventh of them, by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_documents(table(spark, folder, "documents"), held_out, vocabulary)
