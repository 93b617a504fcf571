"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority over the XXH64 hashes
of its word shingles.  Documents whose fingerprints differ in at most two bits
are linked, and every document gets the smallest id it can reach over links.

Candidates come from an inverted index on the positional bytes of the
fingerprints.  Two differing bits touch at most two of the eight bytes, so a
linked pair shares at least six bytes at the same positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.llm.support import connected_components, saved, table

SEED = 42
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of each run of ``size`` words (all words, if there are fewer)."""
    words = text.lower().split()
    if not words:
        return []
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    shifted = (islice(words, i, None) for i in range(size))
    return [xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*shifted))]


def majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per group of consecutive hashes, the bits set in over half of them.

    Eight passes each add one bit of every byte, in byte-wide counters that
    hold runs of up to 255 hashes; the runs are then summed by group.
    """
    out = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    sizes = sizes[filled].astype(np.int64)
    runs = -(-sizes // 255)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    starts = np.repeat(np.cumsum(sizes) - sizes, runs) + 255 * within
    found = np.zeros(len(filled), np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run)
        set_bits = (2 * counts > sizes[:, None]).astype(np.uint8)
        found |= set_bits.reshape(-1).view(np.uint64) << np.uint64(bit)
    out[filled] = found
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` for every row; a text without words gets 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = [], []
            for text in batch.column(1):
                own = shingle_hashes(text.as_py() or b"", shingle_words)
                hashes.append(np.array(own, np.uint64))
                sizes.append(len(own))
            joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
            prints = majority(joined, np.array(sizes, np.int64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _byte_masks(shared: int) -> list[int]:
    """Every choice of ``shared`` byte positions, as a signed 64-bit mask."""
    picks = combinations(range(8), shared)
    masks = (sum(0xFF << (8 * i) for i in pick) for pick in picks)
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = 2, bucket_pairs: int = 64) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most ``max_bits`` (0-2) apart.

    A posting list holds the fingerprints with the same bytes at one choice of
    ``8 - max_bits`` positions: every pair in it has reached the least number
    of shared bytes a linked pair can have, and is verified bit by bit.  A list
    holds at most ``256 ** max_bits`` fingerprints.  Lists over
    ``bucket_pairs`` aren't paired up: their members are grouped by the
    fingerprints one bit away, since two fingerprints are within two bits
    exactly if they have such a neighbour (or each other) in common.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits is 0, 1 or 2")
    fp = F.col("fingerprint")
    distinct = prints.select("fingerprint").distinct()
    bucket_pairs = bucket_pairs if max_bits == 2 else 256
    masks = F.array(*[F.struct(F.lit(i).alias("at"), fp.bitwiseAND(F.lit(m)).alias("bytes"))
                      for i, m in enumerate(_byte_masks(8 - max_bits))])
    lists = saved(distinct.select("fingerprint", F.explode(masks).alias("key"))
                  .groupBy("key.at", "key.bytes").agg(F.collect_list("fingerprint").alias("members"))
                  .where(F.size("members") > 1).select("members"))
    pairs = (lists.where(F.size("members") <= bucket_pairs)
             .select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b"))
             .where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    crowded = lists.where(F.size("members") > bucket_pairs).select(F.explode("members").alias("fingerprint")).distinct()
    if max_bits == 2:
        flips = F.array(fp, *[fp.bitwiseXOR(F.lit(m)) for m in [1 << i for i in range(63)] + [-(1 << 63)]])
        near = crowded.select("fingerprint", F.explode(flips).alias("middle"))
        stars = near.join(near.groupBy("middle").agg(F.min("fingerprint").alias("b")), "middle")
        pairs = pairs.union(stars.select(F.col("fingerprint").alias("a"), "b").where("a <> b"))
    return pairs.distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Null texts count as empty; texts without words share fingerprint
    zero.  Rows may repeat, also under one id, and each gets a result.  Null ids
    keep their row but name no component, unless no other id is there.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words))
    components = connected_components(fingerprint_links(prints, max_bits))
    smallest = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
                     .join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                     .withColumn("component", F.coalesce("component", "fingerprint")))
    groups = smallest.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = saved(smallest.join(groups, "component").select("fingerprint", "component_id"))
    return prints.join(members, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay when each near-duplicate group keeps its smallest id.

    Of rows that repeat this id and the text one stays.  Rows without an id all stay.
    """
    kept = saved(near_duplicates(docs, id_col, text_col, **options).where(F.col(id_col) == F.col("component_id"))
                 .groupBy(id_col).agg(F.count("*").alias("rows")))
    once = docs.join(kept.where("rows = 1").select(id_col), id_col, "left_semi")
    repeated = docs.join(kept.where("rows > 1").select(id_col), id_col, "left_semi").dropDuplicates([id_col, text_col])
    return once.union(repeated).union(docs.where(F.col(id_col).isNull()))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(table(spark, folder, "documents"))
