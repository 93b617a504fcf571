"""Token ids in Arrow files whose rows all have the same length.

The ids of documents, in ascending order of their ids, are cut into sequences of
``length`` tokens.  A file holds record batches of fixed-size lists, so any sequence
is found by arithmetic and read from a memory map without a copy.  Masks are
fixed-size lists too, of ones where there is a token; as nearly all of them are
equal, they are stored once a file and looked up by a dictionary.  Each sequence
also names the documents that begin in it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statemint.llm.packing import token_bytes
from statemint.llm.support import new_folder, saved, table

BATCH = 256  # sequences in every record batch of a file but the last
MAGIC = b"ARROW1"  # the bytes that end every Arrow file


def arrow_file(stream: bytearray, starts: list[int], doc_ids: list[int | None], length: int, place: tuple[int, int],
               width: type = np.uint16) -> pa.Buffer:
    """Token ids of type ``width`` as one Arrow file; ``stream`` is padded in place.

    Documents begin at ``starts``, counted in tokens.  ``place`` is the number of
    the partition and that of the file in it, which put the files of a table in
    order.
    """
    tokens = len(stream) // np.dtype(width).itemsize
    rows = -(-tokens // length)
    stream.extend(bytes((rows * length - tokens) * np.dtype(width).itemsize))
    masks = np.ones(2 * length, np.uint8)
    masks[length + tokens - (rows - 1) * length:] = 0
    which = np.zeros(rows, np.int8)
    which[-1] = 1
    lists = pa.array(np.searchsorted(starts, np.arange(rows + 1) * length), pa.int32())
    fixed = lambda values: pa.FixedSizeListArray.from_arrays(pa.array(values), length)
    found = pa.table({
        "tokens": fixed(np.frombuffer(stream, width)),
        "mask": pa.DictionaryArray.from_arrays(pa.array(which), fixed(masks)),
        "doc_ids": pa.ListArray.from_arrays(lists, pa.array(doc_ids, pa.int64())),
        "doc_starts": pa.ListArray.from_arrays(lists, pa.array(starts, pa.int64())),
    }).replace_schema_metadata({"partition": str(place[0]), "file": str(place[1]), "tokens": str(tokens)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, found.schema) as file:
        file.write_table(found, max_chunksize=BATCH)
    return sink.getvalue()


class SequenceFile:
    """Random access to the sequences of one file, from a memory map or from bytes."""

    def __init__(self, source: str | pa.Buffer):
        self.reader = pa.ipc.open_file(pa.memory_map(source) if isinstance(source, str) else source)
        found = self.reader.schema.metadata
        self.place = int(found[b"partition"]), int(found[b"file"])
        self.tokens = int(found[b"tokens"])
        self.length = self.reader.schema.field("tokens").type.list_size

    def __len__(self) -> int:
        return -(-self.tokens // self.length)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens and the mask of one sequence, as views of the file."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch, row = self.reader.get_batch(i // BATCH), i % BATCH
        masks = batch.column("mask")
        part = lambda lists, at: lists.values.slice((lists.offset + at) * self.length, self.length).to_numpy()
        return part(batch.column("tokens"), row), part(masks.dictionary, masks.indices[row].as_py())

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Every document's id, first place in the file, and token ids."""
        found = self.reader.read_all()
        stream = np.concatenate([c.values.to_numpy() for c in found["tokens"].chunks])
        ids = [i for own in found["doc_ids"].to_pylist() for i in own]
        starts = [i for own in found["doc_starts"].to_pylist() for i in own]
        for doc_id, start, end in zip(ids, starts, [*starts[1:], self.tokens]):
            yield doc_id, start, stream[start:end]


def write_sequences(docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
                    length: int = 2048, end_id: int = 2, file_tokens: int = 1 << 23) -> None:
    """Write the token ids of ``docs``, each followed by ``end_id``, below ``folder``.

    Documents come in ascending order of ``id_col``, null first; rows with equal
    ids all stay, in an order fixed by their text.  Null texts count as empty.
    A file is closed once it holds ``file_tokens``, at the end of a document, and
    its last sequence is padded by zeros.  Spark's text writer puts the files in
    place, so they reach any store Spark can write to, and retried tasks leave no
    second copy.  It names them ``.txt`` and ends them by a separator: the bytes
    that end an Arrow file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_bytes(tokenizer_json)
        width = np.uint16 if max(len(encoder.ends_sentence), end_id + 1) <= 1 << 16 else np.uint32
        size = np.dtype(width).itemsize
        stream, starts, doc_ids, files = bytearray(), [], [], 0

        def ready() -> pa.RecordBatch:
            content = arrow_file(stream, starts, doc_ids, length, (TaskContext.get().partitionId(), files), width)
            ends = pa.py_buffer(np.array([0, content.size - len(MAGIC)], np.int32))
            return pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), 1, [None, ends, content])], ["value"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                starts.append(len(stream) // size)
                doc_ids.append(doc_id)
                stream += np.frombuffer(encoder.ids(text.as_py() or "") + end, "<u4").astype(width).tobytes()
                if len(stream) >= file_tokens * size:
                    yield ready()
                    stream, starts, doc_ids, files = bytearray(), [], [], files + 1
        if starts:
            yield ready()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    files = rows.orderBy("id", F.xxhash64("text")).mapInArrow(run, "value binary")
    (files.select(F.col("value").cast("string")).write.option("lineSep", MAGIC.decode())
     .option("maxRecordsPerFile", 1).text(folder))


def read_documents(spark: SparkSession, folder: str, ids: bool = True) -> DataFrame:
    """``(partition, file, doc_id, start, n_tokens, ids_crc32, ids)`` of every document in the files below ``folder``.

    ``start`` counts the tokens before the document in its file; ``ids`` are
    little-endian unsigned 32-bit integers, and ``ids_crc32`` is their checksum.
    """
    names = ["partition", "file", "doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * ids
    types = [pa.int64()] * 6 + [pa.binary()] * ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for content in batch.column(0):
                file = SequenceFile(content.as_buffer())
                rows, held = [], 0
                for doc_id, start, tokens in file.documents():
                    own = tokens.astype("<u4").tobytes()
                    rows.append((*file.place, doc_id, start, len(tokens), zlib.crc32(own), own)[:len(names)])
                    held += len(own) if ids else 100
                    if held > 1 << 23:
                        yield ready(rows)
                        rows, held = [], 0
                if rows:
                    yield ready(rows)

    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    return files.select("content").mapInArrow(run, ", ".join(f"{n} long" for n in names[:6]) + ", ids binary" * ids)


def with_stream_starts(documents: DataFrame) -> DataFrame:
    """Makes ``start`` count all tokens before the document, those of earlier files included.

    Needs ``partition, file, start, n_tokens``.  The running sum is over one row
    per file, not per document.
    """
    sizes = documents.groupBy("partition", "file").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("partition", "file").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("partition", "file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return documents.join(before, ["partition", "file"]).withColumn("start", F.col("start") + F.col("before")).drop("before")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``documents`` table as sequences and list the documents that the files hold."""
    path = new_folder(spark, "sequences")
    write_sequences(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    found = saved(read_documents(spark, path, ids=False))
    return with_stream_starts(found).select("doc_id", "start", "n_tokens", "ids_crc32")
