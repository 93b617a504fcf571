"""Long byte strings that occur more than once in a corpus, by suffix order.

Every string of ``length`` bytes belongs to the smallest hash of the short grams
in it.  Consecutive strings under one hash form a segment, and only segments
that share a hash can share a string.  A segment can repeat a string of its own
only if that smallest gram occurs in it more than once.  Equal segments are found
by their digest.  Unequal ones, and those that may repeat themselves, are compared
in tasks that put their suffixes in order: suffixes with ``length`` bytes in common
are then neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.llm.support import saved, table

GRAM = 32
_TOGETHER = 1 << 21  # bytes of texts hashed together
_SORTED = 3 << 20  # bytes of segments put in order together
CROWDED = 2000  # different segments under one hash, beyond which they are divided further
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from every position on, as one number in byte order; ``data`` is padded by zeros."""
    data += bytes(16)
    found = np.empty(len(data) - 16, np.uint64)
    for shift in range(min(8, len(found))):
        own = found[shift::8]
        own[:] = np.frombuffer(data, ">u8", count=len(own), offset=shift)
    return found


def gram_hashes(data: bytes) -> np.ndarray:
    """The hash of the gram at every place of ``data``."""
    words = _words(data)
    n = len(words) - GRAM + 1
    grams = words[:n] * _FACTORS[0]
    for i in (1, 2, 3):
        grams += words[8 * i:8 * i + n] * _FACTORS[i]
        grams ^= grams >> np.uint64(29)
    grams *= _FACTORS[3]
    grams ^= grams >> np.uint64(32)
    return grams


def smallest_grams(grams: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes, the smallest of the hashes ``grams`` in it."""
    reach, width = 1, length - GRAM + 1
    while 2 * reach <= width:
        grams = np.minimum(grams[:-reach], grams[reach:])
        reach *= 2
    return np.minimum(grams[:len(grams) - (width - reach)], grams[width - reach:]) if width > reach else grams


def segments(docs: DataFrame, length: int) -> DataFrame:
    """``(key, doc, id, start, size, digest, recurs)`` of every segment of ``docs(id, doc, text)``.

    ``size`` counts bytes; ``recurs`` tells whether the segment holds its smallest gram more than once.
    """

    def found(ids: list, docs: list, texts: list[bytes]) -> pa.RecordBatch:
        data = b"".join(texts)
        grams = gram_hashes(data)
        keys = smallest_grams(grams, length)
        ends = np.cumsum([len(t) for t in texts])
        begins = ends - [len(t) for t in texts]
        new = np.r_[True, keys[1:] != keys[:-1]]
        new[begins[begins < len(new)]] = True
        past = ends - length + 1
        new[past[past < len(new)]] = True
        starts = np.flatnonzero(new)
        stops = np.r_[starts[1:], len(keys)]
        parts = -(-(stops - starts) // length)  # one gram may stay smallest in a long regular text
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + within * length
        stops = np.minimum(np.repeat(stops, parts), starts + length)
        owner = np.searchsorted(ends, starts, "right")
        whole = stops + length - 1 <= ends[owner]
        starts, stops, owner = starts[whole], stops[whole], owner[whole]
        view = memoryview(data)
        recurs = [np.count_nonzero(grams[a:b] == key) > 1
                  for a, b, key in zip(starts.tolist(), (stops + length - GRAM).tolist(), keys[starts])]
        digests = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), (stops + length - 1).tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[starts].view(np.int64)), pa.array(docs).take(pa.array(owner)),
             pa.array(ids, pa.int64()).take(pa.array(owner)), pa.array(starts - begins[owner]),
             pa.array(stops - starts + length - 1), pa.array(np.array(digests, np.uint64).view(np.int64)),
             pa.array(recurs, pa.bool_())],
            ["key", "doc", "id", "start", "size", "digest", "recurs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for batch in batches:
            for doc_id, doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py()
                if len(text) < length:
                    continue
                for column, value in zip(held, (doc_id, doc, text)):
                    column.append(value)
                size += len(text)
                if size > _TOGETHER:
                    yield found(*held)
                    held, size = ([], [], []), 0
        if size:
            yield found(*held)

    return docs.select("id", "doc", "text").mapInArrow(
        run, "key long, doc long, id long, start long, size long, digest long, recurs boolean")


def suffix_ranks(data: bytes, length: int) -> np.ndarray:
    """Rank of every position by the ``length`` bytes from it on (at least 8); equal strings have equal ranks.

    Ranks of twice the length come from pairs of ranks, as in a suffix array.
    """
    rank, reach = np.unique(_words(data), return_inverse=True)[1], 8
    while reach < length:
        step = min(reach, length - reach)
        following = np.zeros_like(rank)
        following[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1]
        reach += step
    return rank


def repeated_strings(rows: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """``(doc, start, end)``: the parts of segments that are covered by strings found elsewhere among ``rows``."""
    rows = rows.sort_by([("id", "ascending"), ("doc", "ascending"), ("start", "ascending")])
    texts = rows["text"].to_pylist()
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    strings = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), strings)
    within = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    ranks = suffix_ranks(b"".join(texts), length)[begins[owner] + within]
    order = np.argsort(ranks, kind="stable")
    as_before = np.r_[False, ranks[order][1:] == ranks[order][:-1]]
    repeated = np.zeros(len(order), bool)
    repeated[order] = as_before if keep_first else as_before | np.r_[as_before[1:], False]
    places = np.flatnonzero(repeated)
    return _covered(rows, owner[places], within[places], length)


def _covered(rows: pa.Table, owner: np.ndarray, within: np.ndarray, length: int) -> pa.Table:
    new = np.r_[True, (owner[1:] != owner[:-1]) | (within[1:] != within[:-1] + 1)][:len(owner)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(owner)][:len(first)] - 1
    start = rows["start"].to_numpy()[owner[first]]
    return pa.table({"doc": rows["doc"].to_numpy()[owner[first]], "start": start + within[first],
                     "end": start + within[last] + length})


def repeated_parts(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``(doc, start, end)``, overlapping, for ``docs(id, doc, text)``: bytes within strings that also occur elsewhere."""
    found = saved(segments(docs, length))
    place = F.struct("id", "doc", "start")
    spans = saved(found.groupBy("key", "digest", "size").agg(
        F.count("*").alias("n"), F.min(place).alias("first"), F.max("recurs").alias("recurs")))
    keys = spans.groupBy("key").agg(F.count("*").alias("spans"), F.max("recurs").alias("recur"))
    copied = saved(spans.where("n > 1").select("key", "digest", "size", "first"))
    equal = found.join(copied, ["key", "digest", "size"])
    if keep_first:
        equal = equal.where(~place.eqNullSafe(F.col("first")))
    equal = equal.select("doc", "start", (F.col("start") + F.col("size")).alias("end"))
    unequal = saved(spans.join(keys.where("spans > 1 or recur"), "key").select("key", "spans", "size", "first.*"))
    wanted = unequal.groupBy("doc").agg(F.collect_list(F.struct("key", "spans", "size", "start")).alias("parts"))
    texts = docs.select("doc", "text").join(wanted, "doc").dropDuplicates(["doc"])
    held = saved(texts.select("doc", "text", F.explode("parts").alias("part")).select(
        "doc", "part.*", F.expr("substring(text, cast(part.start + 1 as int), cast(part.size as int))").alias("text"))
        .join(unequal.select("id", "doc", "key", "start"), ["doc", "key", "start"]))
    size = held.agg(F.sum("size")).first()[0] or 0
    ordered = held.where(F.col("spans") <= CROWDED).withColumn(
        "part", F.pmod(F.xxhash64("key"), F.lit(1 + size // _SORTED))).select("part", "id", "doc", "start", "text")
    compared = ordered.groupBy("part").applyInArrow(
        lambda rows: repeated_strings(rows, length, keep_first), "doc long, start long, end long")
    return equal.union(compared).union(crowded_parts(held.where(F.col("spans") > CROWDED), length, keep_first))


def string_ranges(segments: DataFrame, length: int, width: int = 16) -> DataFrame:
    """``(id, doc, segment, at, n, core, digest)``: the strings of segments in ranges of up to ``width``.

    A string's offset is the distance to the first smallest gram in it, and equal
    strings have equal offsets.  Strings whose offsets are in one range all hold
    the bytes between, their core; so only ranges with equal cores can share one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, own_id, doc, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                n, at = len(text) - length + 1, 0
                for gram in np.flatnonzero(gram_hashes(text).view(np.int64) == key).tolist():
                    while at < min(gram + 1, n):
                        nearest = (gram - at) // width * width
                        end = min(gram - nearest + 1, n)
                        core = text[gram - nearest:gram - nearest - width + 1 + length]
                        rows.append((own_id, doc, start, at, end - at, xxhash.xxh3_64_intdigest(core, nearest),
                                     xxhash.xxh3_64_intdigest(text[at:end + length - 1])))
                        at = end
            if rows:
                *places, cores, digests = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in places]
                    + [pa.array(np.array(c, np.uint64).view(np.int64)) for c in (cores, digests)],
                    ["id", "doc", "segment", "at", "n", "core", "digest"])

    return segments.select("key", "id", "doc", "start", "text").mapInArrow(
        run, "id long, doc long, segment long, at long, n long, core long, digest long")


def crowded_parts(held: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """As ``repeated_parts``, for segments of which too many share a gram for one task.

    Ranges whose core occurs once are dropped, and equal ones are decided as a
    whole.  What is left are strings next to the places where near copies differ;
    they are counted by hash.
    """
    start = F.col("segment") + F.col("at")
    place = F.struct("id", "doc", start.alias("start"))
    ranges = saved(string_ranges(held, length))
    cores = saved(ranges.groupBy("core").agg(
        F.count("*").alias("ranges"), F.min("digest").alias("low"), F.max("digest").alias("high"),
        F.min(place).alias("first")).where("ranges > 1"))
    shared = ranges.join(cores, "core")
    equal = shared.where("low = high")
    if keep_first:
        equal = equal.where(~place.eqNullSafe(F.col("first")))
    equal = equal.select("doc", start.alias("start"), (start + F.col("n") + length - 1).alias("end"))
    mixed = saved(shared.where("low < high").select("doc", F.col("segment").alias("start"), "at", "n"))
    strings = (mixed.join(held.select("id", "doc", "start", "text").dropDuplicates(["doc", "start"]), ["doc", "start"])
               .withColumn("at", F.explode(F.expr("sequence(at, at + n - 1)")))
               .select("id", "doc", (F.col("start") + F.col("at")).alias("start"),
                       F.xxhash64(F.expr(f"substring(text, cast(at as int) + 1, {length})")).alias("string")))
    strings = saved(strings)
    place = F.struct("id", "doc", "start")
    copies = saved(strings.groupBy("string").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1"))
    found = strings.join(copies, "string")
    if keep_first:
        found = found.where(~place.eqNullSafe(F.col("first")))
    return equal.union(found.select("doc", "start", (F.col("start") + length).alias("end")))


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row: what is left of the text, as bytes.

    Removed are all bytes within a string of ``length`` bytes (64 at least) that
    starts at an earlier place too, by id and position; without ``keep_first``,
    at any other place.  Null texts count as empty.  Rows may repeat; those
    equal in id and text count as copies of each other, and all lose the text.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length is at least {2 * GRAM}")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).select(
        "id", F.xxhash64("id", "text").alias("doc"), "text")
    parts = saved(repeated_parts(rows, length, keep_first).groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("parts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                text, kept, at, n = text.as_py(), [], 0, 0
                for span in spans or ():
                    if span["start"] > at or not n:
                        kept.append(text[at:span["start"]])
                        n += 1
                    at = max(at, span["end"])
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), n, kept))
            sizes = [pa.array([r[i] for r in out], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *sizes, pa.array([r[3] for r in out], pa.binary())],
                                             [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(parts, "doc", "left").select("id", "text", "parts").mapInArrow(
        run, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of all ``documents`` without any string of 400 bytes that occurs twice.

    ``text`` is what is left; a character that lost some of its bytes is replaced.
    """
    found = remove_repeats(table(spark, folder, "documents"), keep_first=False)
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
