"""Benchmark passages in training documents, by spaced seeds.

A seed is the hash of a few words, picked by a fixed mask that ignores the words
between them, so substituted words don't hide a copy.  Seeds of every place in
the benchmark and in the documents are joined, and every hit is verified by
comparing the words of document and item at the same alignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.llm.support import saved, table

# Words that count (1) and words that are ignored (0), for items of so many words
# and more.  Wherever a quarter of the words is substituted, one of the masks fits.
MASKS = {
    5: ("1111", "10111", "11011", "11101"),
    8: ("11101", "100111", "1101001"),
    12: ("1111", "1100101"),
}
SHORTEST = min(MASKS)  # words an item needs to tell a copy from chance
BROADCAST_SEEDS = 200_000  # seeds of the benchmark up to this number are sent to every executor


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; null gives none."""
    found = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(found, "")


def seeds(texts: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """``texts`` with ``(place, seed)`` for every place of every mask, instead of ``words``."""
    picked = [", ".join(f"get(words, i + {at})" for at, c in enumerate(mask) if c == "1") for mask in masks]
    hashes = ", ".join(f"xxhash64({int(mask, 2)}, {words})" for mask, words in zip(masks, picked))
    last = F.greatest(F.size("words") - min(map(len, masks)), F.lit(0))
    # As a generated column, the split text is computed once and not for every place.
    held = texts.withColumn("words", F.explode(F.array("words"))).withColumn("last", last)
    found = held.withColumn("seeds", F.expr(f"flatten(transform(sequence(0, last), i -> array({hashes})))"))
    kept = [c for c in texts.columns if c != "words"]
    return found.select(*kept, F.posexplode("seeds").alias("at", "seed")).select(
        *kept, F.expr(f"cast(at div {len(masks)} as int)").alias("place"), "seed")


def item_seeds(items: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """The seeds of all ``items``, each by the masks of its own length, and the masks in use."""
    sizes = [size for size, in items.select(F.size("words")).distinct().collect()]
    groups = sorted({max(least for least in MASKS if least <= size) for size in sizes}) or [SHORTEST]
    found = None
    for least in groups:
        beyond = min((other for other in MASKS if other > least), default=None)
        own = items.where(F.size("words") >= least)
        own = seeds(own.where(F.size("words") < beyond) if beyond else own, MASKS[least])
        found = found.union(own) if found else own
    return found, tuple(sorted({mask for least in groups for mask in MASKS[least]}))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", least_words: int = 13, least_share: float = 0.75) -> DataFrame:
    """``(doc_id, item_id, start, matched, text_hash)``: the best alignment of each item copied into a document.

    A copy is a stretch of the item that has ``least_words`` words in common with
    the document at one alignment (all but a quarter of the item's words, if that
    is fewer), and they make up ``least_share`` of the stretch.  Equal words
    outside of it don't matter.  ``matched`` counts those of the longest.  Items of fewer than five words
    are ignored, as are null texts; rows that repeat an id and its text count
    once.  ``start`` is the word of the document where the item begins, below
    zero if only its end was copied.
    """
    items = saved(benchmark.select(F.col(item_col).alias("item"), words(F.col("text")).alias("words"))
                  .where(F.size("words") >= SHORTEST).distinct())
    known, masks = item_seeds(items)
    known = saved(known.withColumnRenamed("place", "at"))
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    split = lambda rows: rows.select("doc", "copy", words(F.col("text")).alias("words"))
    aligned = saved(seeds(split(texts), masks).join(known, "seed")
                    .select("doc", "copy", "item", (F.col("place") - F.col("at")).alias("start")).distinct())
    same = lambda left, right: left["doc"].eqNullSafe(right["doc"]) & (left["copy"] == right["copy"])
    with_hits = aligned.select("doc", "copy").distinct()
    held = saved(split(texts.join(with_hits, same(texts, with_hits), "left_semi")).dropDuplicates(["doc", "copy"]))
    pairs = aligned.join(held, same(aligned, held)).select(aligned["doc"], aligned["copy"], "item", "start", "words")
    # Generated columns again, as the search for stretches reads them many times.
    compared = pairs.join(items.withColumnRenamed("words", "own"), "item").withColumn("common", F.explode(F.array(F.expr(
        "filter(sequence(0, size(own) - 1), i -> start + i >= 0 and start + i < size(words)"
        " and own[i] = words[greatest(start + i, 0)])"))))
    needed = F.least(F.lit(least_words), F.ceil(F.size("own") * 0.75))
    longest = F.expr(
        "array_max(transform(common, (first, i) -> array_max(transform(slice(common, i + 1, size(common)),"
        f" (last, n) -> if(n + 1 >= {least_share}D * (last - first + 1), n + 1, 0)))))")
    return (compared.where(F.size("common") >= needed).withColumn("matched", F.explode(F.array(longest)))
            .where(F.col("matched") >= needed)
            .groupBy("doc", "copy", "item").agg(F.max(F.struct("matched", "start")).alias("best"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.start", "best.matched",
                    F.col("copy").alias("text_hash")))


def without_copies(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no copy of a benchmark item, unchanged."""
    found = contaminated(docs, benchmark, id_col, text_col).select(
        F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash"))
    return docs.join(found, same, "left_anti")


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` that occur in any of the ``documents``."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
