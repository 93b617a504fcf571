"""Document quality as an ordinal regression on graded ratings.

A cumulative-link model: all grades share one score, a weighted sum of hashed
text features, and ordered thresholds turn the score into the probability of
reaching each grade.  It is fitted on a bounded sample of rated documents and
scores every document in Arrow batches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.llm.support import saved, table

BUCKETS = 1 << 20
SHAPES = 64  # the first buckets: shares of words by form
REPEATED = 0  # share of words that repeat the word before
_MOST_WORDS = 500_000


class Features:
    """Hashed features of texts; keeps those of words already seen.

    A word gives two features that count once per text (the word in lower case
    and its first four letters) and one whose share of all words counts (its
    marks behind the letters, and whether it is in capitals).
    """

    def __init__(self) -> None:
        self.words: dict[str, int] = {}
        self.rows = np.zeros((1 << 16, 3), np.int32)

    def _new(self, word: str) -> int:
        letters = word.rstrip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789")
        lower = letters.lower()
        form = word[len(letters):][:4] + ("A" if len(letters) > 1 and letters.isupper() else "a" if letters else "")
        bucket = lambda kind, s: SHAPES + zlib.crc32(f"{kind} {s}".encode("utf-8", "replace")) % (BUCKETS - SHAPES)
        n = len(self.words)
        if n == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[n] = bucket("word", lower), bucket("start", lower[:4]), 1 + zlib.crc32(form.encode()) % (SHAPES - 1)
        self.words[word] = n
        return n

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Bucket numbers and values."""
        known, new = self.words, self._new
        ids = np.array([known[w] if w in known else new(w) for w in text.split()], np.int32)
        if not len(ids):
            return np.zeros(0, np.int32), np.zeros(0, np.float32)
        rows = self.rows[ids]
        once = np.unique(rows[:, :2])
        shares = np.bincount(rows[:, 2], minlength=SHAPES).astype(np.float32)
        shares[REPEATED] = np.count_nonzero(ids[1:] == ids[:-1])
        shares *= 10 / len(ids)
        used = np.flatnonzero(shares)
        if len(known) > _MOST_WORDS:
            known.clear()
        return np.concatenate([used, once]), np.concatenate([shares[used], np.full(len(once), 0.3, np.float32)])


@dataclass
class OrdinalModel:
    """``weights`` by bucket; ``thresholds`` ascend, one for each grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, buckets: np.ndarray, values: np.ndarray) -> float:
        return float(self.weights[buckets] @ values)

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade above the lowest."""
        return _logistic(scores[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(examples: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, levels: int, least_texts: int = 4,
        least_apart: float = 3.5, rounds: int = 20, rate: float = 0.15, decay: float = 1e-5, seed: int = 0) -> OrdinalModel:
    """Maximum likelihood by adaptive gradient steps over small batches.

    With thresholds t, P(grade >= k) is the logistic of score - t[k].  Only
    features are used that occur in ``least_texts`` examples whose share above
    some grade lies ``least_apart`` standard errors from that of all: the many
    others would let the model remember single texts.
    """
    sizes = [len(b) for b, _ in examples]
    buckets = np.concatenate([b for b, _ in examples])
    texts = np.bincount(buckets, minlength=BUCKETS)
    apart = np.zeros(BUCKETS)
    for reached in (grades[:, None] >= np.arange(1, levels)).T:
        distance = np.repeat(reached - reached.mean(), sizes)
        spread = np.sqrt(np.maximum(texts, 1) * max(reached.var(), 1e-9))
        apart = np.maximum(apart, np.abs(np.bincount(buckets, distance, BUCKETS)) / spread)
    used = (texts >= least_texts) & (apart >= least_apart)
    used[:SHAPES] = True
    number = np.cumsum(used) - 1
    examples = [(number[b[used[b]]], v[used[b]]) for b, v in examples]
    n = int(used.sum())
    weights, squares = np.zeros(n), np.full(n, 1e-3)
    gaps, gap_squares = np.array([-1.0] + [0.5] * (levels - 2)), np.full(levels - 1, 1e-3)
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(len(examples)), max(1, len(examples) // 64)):
            sizes = [len(examples[i][0]) for i in batch]
            buckets = np.concatenate([examples[i][0] for i in batch])
            values = np.concatenate([examples[i][1] for i in batch])
            owner = np.repeat(np.arange(len(batch)), sizes)
            scores = np.bincount(owner, weights[buckets] * values, len(batch))
            thresholds = np.cumsum(np.r_[gaps[0], np.exp(gaps[1:])])
            edges = np.c_[np.ones(len(batch)), _logistic(scores[:, None] - thresholds), np.zeros(len(batch))]
            slopes = edges * (1 - edges)
            rows, y = np.arange(len(batch)), grades[batch]
            chance = np.maximum(edges[rows, y] - edges[rows, y + 1], 1e-9)
            pull = (slopes[rows, y] - slopes[rows, y + 1]) / chance  # of the log-likelihood, by score
            step = np.bincount(buckets, pull[owner] * values, n) - decay * len(batch) * weights
            squares += step * step
            weights += rate * step / np.sqrt(squares)
            moves = np.zeros((len(batch), levels + 1))
            moves[rows, y] -= slopes[rows, y] / chance
            moves[rows, y + 1] += slopes[rows, y + 1] / chance
            by_threshold = moves.sum(axis=0)[1:-1]
            step = np.cumsum(by_threshold[::-1])[::-1] * np.r_[1, np.exp(gaps[1:])]
            gap_squares += step * step
            gaps += rate * step / np.sqrt(gap_squares)
    by_bucket = np.zeros(BUCKETS, np.float32)
    by_bucket[used] = weights
    return OrdinalModel(by_bucket, np.cumsum(np.r_[gaps[0], np.exp(gaps[1:])]))


def train(docs: DataFrame, ratings: DataFrame, levels: int, sample_rows: int = 12000, id_col: str = "doc_id",
          text_col: str = "text") -> OrdinalModel:
    """Fit on at most ``sample_rows`` of ``ratings(id, grade)``, chosen by a hash of the id.

    Grades count from 0; rows with a null or unknown grade or id are left out,
    an id rated more than once counts once, with its lowest grade.  One task
    fits the sample, whose size doesn't grow with the tables.  Without any
    rated document the model gives every text the same score.
    """
    rated = (ratings.select(F.col(id_col).cast("long").alias("id"), F.col("grade").cast("long").alias("grade"))
             .where(F.col("id").isNotNull() & F.col("grade").between(0, levels - 1))
             .groupBy("id").agg(F.min("grade").alias("grade")))
    chosen = saved(rated.orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(chosen, "id").dropDuplicates(["id"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Features()
        for batch in batches:
            found = [own.of(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["grade"], pa.array([b for b, _ in found], pa.list_(pa.int32())),
                 pa.array([v for _, v in found], pa.list_(pa.float32()))], ["id", "grade", "buckets", "values"])

    def fitted(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        examples = [(b.values.to_numpy(), v.values.to_numpy()) for b, v in zip(rows["buckets"], rows["values"])]
        model = fit(examples, rows["grade"].to_numpy(), levels)
        return pa.table({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tobytes()]})

    row = (sample.mapInArrow(features, "id long, grade long, buckets array<int>, values array<float>")
           .groupBy((F.col("id") * 0).alias("all")).applyInArrow(fitted, "weights binary, thresholds binary").first())
    if row is None:
        return OrdinalModel(np.zeros(BUCKETS, np.float32), np.arange(levels - 1) - levels / 2)
    return OrdinalModel(np.frombuffer(row.weights, np.float32), np.frombuffer(row.thresholds))


def rate(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``expected_grade`` and ``top_grade_probability`` in place of any of that name.

    Null texts count as empty; a text without words has score zero.
    """
    kept = docs.drop("expected_grade", "top_grade_probability")
    schema = kept.limit(0).withColumns({"expected_grade": F.lit(0.0), "top_grade_probability": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Features()
        for batch in batches:
            texts = batch.column(batch.schema.names.index(text_col))
            reach = model.reach(np.array([model.score(*own.of(t.as_py() or "")) for t in texts], float))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach.sum(axis=1)), pa.array(reach[:, -1])],
                                             [*batch.schema.names, "expected_grade", "top_grade_probability"])

    return kept.mapInArrow(run, schema)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings from 0 to 2: poor text, well written but toxic, and clean."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every one of the ``documents``, learned from ``labels``."""
    docs = table(spark, folder, "documents")
    model = train(docs, graded_labels(table(spark, folder, "labels")), levels=3)
    return rate(docs.select("doc_id", "text"), model).drop("text").withColumn("keep", F.col("top_grade_probability") >= 0.5)
