"""Exact top-k search by inner product over integer term weights.

Queries and rows are dealt into blocks, and each pair of blocks is one task's
group.  There every term of the query rows adds its weighted posting list to
dense score arrays, one array per query; the best of each array are selected
by partition and merged over the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statemint.llm.support import saved, table

AT_ONCE = 32  # queries whose score arrays are filled together


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, term and weight of every non-zero entry."""
    weights = rows["weights"].combine_chunks()
    sizes = np.diff(weights.offsets.to_numpy())
    owner = np.repeat(np.arange(len(rows)), sizes)
    terms = rows["terms"].combine_chunks().flatten().to_numpy()
    values = weights.flatten().to_numpy()
    used = np.flatnonzero(values)
    return owner[used], terms[used], values[used]


def _postings(rows: pa.Table, dtype: type) -> dict[int, tuple[np.ndarray | None, np.ndarray]]:
    """Per term its rows and weights; lists over half the block long become full columns."""
    owner, terms, values = _entries(rows)
    order = np.argsort(terms, kind="stable")
    owner, terms, values = owner[order], terms[order], values[order].astype(dtype)
    starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else []
    found = {}
    for low, high in zip(starts, [*starts[1:], len(terms)]):
        where, own = owner[low:high], values[low:high]
        if 2 * (high - low) > len(rows):
            column = np.zeros(len(rows), dtype)
            column[where] = own
            where, own = None, column
        found[int(terms[low])] = (where, own)
    return found


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and row numbers of each query's ``k`` highest scores, ties to earlier rows."""
    if scores.shape[1] <= k:
        return tuple(x.ravel() for x in np.indices(scores.shape))
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
    above = scores > least
    equal = scores == least
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | (equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= room)))


def search_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of one block for every query of another."""
    rows = rows.sort_by("id")
    query_ids, row_ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    q_owner, q_terms, q_values = _entries(queries)
    largest = max((int(np.abs(x).max()) if len(x) else 0 for x in (q_values, _entries(rows)[2])), default=0)
    longest = int(np.bincount(q_owner).max()) if len(q_owner) else 0
    dtype = np.int32 if largest * largest * longest < 2**30 else np.int64
    lowest = np.iinfo(dtype).min
    postings = _postings(rows, dtype)
    out = []
    for first in range(0, len(query_ids), AT_ONCE):
        ids = query_ids[first:first + AT_ONCE]
        scores = np.zeros((len(ids), len(row_ids)), dtype)
        added = np.empty_like(scores)
        low, high = np.searchsorted(q_owner, [first, first + len(ids)])
        for term in np.unique(q_terms[low:high]):
            where, values = postings.get(int(term), (None, None))
            if values is None:
                continue
            own = low + np.flatnonzero(q_terms[low:high] == term)
            if where is None:
                weights = np.zeros((len(ids), 1), dtype)
                np.add.at(weights[:, 0], q_owner[own] - first, q_values[own].astype(dtype))
                np.multiply(weights, values, out=added)
                scores += added
            else:
                for q, weight in zip(q_owner[own] - first, q_values[own]):
                    scores[q, where] += dtype(weight) * values
        scores[ids[:, None] == row_ids] = lowest
        q, r = _best(scores, k)
        taken = scores[q, r] > lowest
        q, r = q[taken], r[taken]
        out.append((queries["row"].to_numpy()[first + q], ids[q], row_ids[r], scores[q, r].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
    return pa.table(columns, names=["row", "query_id", "vec_id", "score"])


def top_k(rows: DataFrame, is_query: Column, k: int, block_rows: int = 8192, block_queries: int = 1024) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best rows for every query.

    ``rows`` holds ``id``, ``terms`` (array<int>, each term once) and ``weights``
    (array<bigint>) of equal length; queries are the rows that meet ``is_query``.
    Rows with a null in any of them take no part.  Rows under the query's own id are no
    candidates, ties go to smaller ids, and a query with fewer candidates gets
    them all.  Queries that repeat an id are each answered.  Scores are exact
    while they fit 64 bits.
    """
    rows = saved(rows.where(is_query.isNotNull()).select("id", "terms", "weights", is_query.alias("asks"),
                                                         F.monotonically_increasing_id().alias("row"))
                 .where("id is not null and terms is not null and weights is not null"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_rows, n_queries = -(-n_rows // block_rows) or 1, -(-n_queries // block_queries) or 1
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").withColumn("q", block(n_queries)).withColumn("r", every(n_rows))
    held = rows.withColumn("r", block(n_rows)).withColumn("q", every(n_queries))
    found = asked.groupBy("q", "r").cogroup(held.groupBy("q", "r")).applyInArrow(
        lambda left, right: search_block(left, right, k), "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row", "query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best of all ``embeddings`` for every 20th, components in 64ths."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, folder, "embeddings").where(finite).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda x, i: i).alias("terms"),
        F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("weights"))
    return top_k(vectors, F.col("id") % 20 == 0, 20)
