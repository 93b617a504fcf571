"""Choosing the documents that look most like a target text, by importance resampling.

Documents and target are bags of word n-grams, counted in hash buckets.  The gain
of a bucket is the logarithm of how much more likely the target is to hold it, and
a document's weight is the sum of its gains.  Gumbel noise, drawn from a hash of the
document's id, turns the highest scores into a sample without replacement that is
the same in every run.

Arrow's kernels split the texts and number their words.  Neighbouring numbers make
the n-grams, and only distinct ones are hashed.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statemint.llm.support import saved, table

SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII but digits and lower-case letters
_TOGETHER = 1 << 23  # bytes of texts split together


def _crc_shifts() -> np.ndarray:
    """``[k, byte, value]``: what a CRC-32 with this byte becomes once 2**k zero bytes follow."""
    one = np.array([zlib.crc32(bytes([v])) for v in range(256)], np.uint32)
    table_of = one ^ one[0]
    shifts = np.empty((16, 4, 256), np.uint32)
    for byte in range(4):
        value = np.arange(256, dtype=np.uint32) << np.uint32(8 * byte)
        shifts[0, byte] = table_of[value & 0xFF] ^ (value >> np.uint32(8))
    for k in range(1, 16):
        for byte in range(4):
            shifts[k, byte] = _shifted(shifts[k - 1], shifts[k - 1, byte])
    return shifts


def _shifted(shift: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (shift[0][crcs & 0xFF] ^ shift[1][(crcs >> np.uint32(8)) & 0xFF]
            ^ shift[2][(crcs >> np.uint32(16)) & 0xFF] ^ shift[3][crcs >> np.uint32(24)])


_SHIFTS = _crc_shifts()


def joined_crcs(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of joined texts, from those of their two parts and the size in bytes of the second."""
    found = first
    for k in range(int(sizes.max(initial=0)).bit_length()):
        moved = (sizes >> k & 1).astype(bool)
        shifted = found
        for _ in range(1 if k < 16 else 1 << (k - 15)):
            shifted = _shifted(_SHIFTS[min(k, 15)], shifted)
        found = np.where(moved, shifted, found)
    return found ^ second


def features(texts: pa.Array, most: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of up to ``most`` words, the text it is in, and the words of every text."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATOR)
    owner = pc.list_parent_indices(parts).to_numpy()
    words = pc.list_flatten(parts)
    filled = pc.not_equal(words, "")
    words, owner = words.filter(filled).dictionary_encode(), owner[filled.to_numpy(zero_copy_only=False)]
    known = [w.encode() for w in words.dictionary.to_pylist()]
    word = words.indices.to_numpy().astype(np.int64)
    spaced = np.array([zlib.crc32(b" " + w) for w in known], np.uint32)
    sizes = np.array([len(w) + 1 for w in known], np.int64)
    crcs, run = np.array([zlib.crc32(w) for w in known], np.uint32), word
    found, owners = [crcs[run] % buckets], [owner]
    for n in range(1, most):
        last = word[n:]
        pairs = pa.array(run[:len(last)] * len(known) + last).dictionary_encode()
        pair = pairs.dictionary.to_numpy()
        crcs = joined_crcs(crcs[pair // max(len(known), 1)], spaced[pair % max(len(known), 1)],
                           sizes[pair % max(len(known), 1)])
        run = pairs.indices.to_numpy().astype(np.int64)
        within = owner[n:] == owner[:len(last)]
        found.append(crcs[run][within] % buckets)
        owners.append(owner[n:][within])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of about as many bytes of text, or one text if it is longer."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(batch):
            upto = (ends[begin - 1] if begin else 0) + _TOGETHER
            end = max(begin + 1, int(np.searchsorted(ends, upto, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def bucket_counts(texts: DataFrame, text_col: str = "text", most: int = 3, buckets: int = 10_000) -> DataFrame:
    """``(bucket, n)``: how many features of all texts fall into each bucket that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for block in _blocks(batches):
            counts += np.bincount(features(block.column("text"), most, buckets)[0], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    rows = texts.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text", most: int = 3,
                 buckets: int = 10_000) -> np.ndarray:
    """A thousand times the log ratio of every bucket's share in ``target`` to that in ``docs``, rounded down."""
    counts = np.zeros((2, buckets))
    for own, texts in zip(counts, (docs, target)):
        for bucket, n in bucket_counts(texts, text_col, most, buckets).collect():
            own[bucket] = n
    source, wanted = counts + 1.0
    sizes = counts.sum(axis=1) + buckets
    return np.array([math.floor(1000 * math.log(t * sizes[0] / (s * sizes[1]))) for s, t in zip(source, wanted)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, seed: int = 42, id_col: str = "doc_id", text_col: str = "text",
          most: int = 3) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` of every row of ``docs``.

    The score is the weight plus Gumbel noise, in thousandths.
    """

    def noise(doc_id: int | None) -> int:
        drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            found, owner, words = features(block.column("text"), most, len(gains))
            n = np.bincount(owner, minlength=len(block))
            weights = np.zeros(len(block), np.int64)
            order = np.argsort(owner, kind="stable")
            held = np.flatnonzero(n)
            if len(held):
                weights[held] = np.add.reduceat(gains[found[order]], (np.cumsum(n) - n)[held])
            scores = weights + np.array([noise(i) for i in block.column("id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([block.column("id"), *map(pa.array, (words, n, weights, scores))],
                                             [id_col, "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` long, n_words long, n_features long, weight long, score long")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """Adds ``rank``, from 1, by the given order, without a task that sees all rows.

    Sorted rows are numbered within their partitions, and the sizes of the
    partitions before are added.
    """
    placed = saved(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()))
    partition = F.shiftright("place", 33)
    sizes = placed.groupBy(partition.alias("partition")).agg(F.count("*").alias("size"))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("partition", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (placed.withColumn("partition", partition).join(before, "partition").withColumn("rank", rank)
            .drop("partition", "place", "before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text", most: int = 3, buckets: int = 10_000) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` of every row; drawn rows have a rank, from 1.

    Drawn are ``percent`` in a hundred of the documents with ``least_words``
    words, rounded down: those that score highest, ties by smaller id, null ids
    last.  Null texts have no words.  Rows may repeat; each is drawn on its own,
    and equal ones follow each other.  An empty target leaves weights that
    favour features rare in ``docs``.
    """
    scored = saved(weigh(docs, bucket_gains(docs, target, text_col, most, buckets), seed, id_col, text_col, most))
    able = F.col("n_words") >= least_words
    draws = scored.where(able).count() * percent // 100
    order = F.desc("score"), F.asc_nulls_last(id_col)
    placed = ranked(scored.where(able), *order)
    rank = F.when(F.col("rank") <= draws, F.col("rank")).cast("long")
    return placed.withColumn("rank", rank).unionByName(
        scored.where(~able).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents``, with those drawn to resemble the ``benchmark`` texts ranked."""
    found = resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
