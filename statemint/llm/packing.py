"""Packing tokenized documents into training sequences of a fixed length.

Documents stay in table order.  The token stream of a partition is cut into
windows of at most ``length`` tokens; dynamic programming picks the cuts at
document and sentence ends so that padding plus penalties for truncated
documents is least.  A window's cheapest predecessor is the minimum over a
sliding range of earlier cuts, which a monotone queue keeps at hand, so the
work is linear in the number of possible cuts.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from statemint.llm.support import table

# Costs in tokens of padding.
SENTENCE_CUT = 16
TOKEN_CUT = 64

PIECES = ("{id} long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class TokenBytes(dict):
    """Token ids of blank-separated chunks, as little-endian 32-bit bytes.

    The tokenizer never joins text across white space, nor a word and the
    punctuation behind it, so ids of chunks and of bare words can be kept.
    """

    MOST = 600_000

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        # Latin letters as the model sees them; each has one letter as its lower case, but for the dotted I.
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: spelled(chr(c).lower())[0][0] for c in range(ord("A"), 0x250)
                        if chr(c).isalpha() and chr(c) != "İ"}
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        ends = [i for token, i in vocabulary.items() if token.removesuffix("</w>").endswith((".", "!", "?"))]
        self.ends_sentence[ends] = True

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if word.isascii():
            word = word.lower()
        found = self.words.get(word)
        if found is None:
            if word.isalpha() and (word.isascii() or max(word) < "\u0250" and "İ" not in word):
                # A word of such letters needs neither normalizing nor splitting.
                tokens = self.model.tokenize(word if word.isascii() else word.translate(self.letters))
                found = array("I", [t.id for t in tokens]).tobytes()
            else:
                found = self._encode(word)
            self.words[word] = found
        return found

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(".,;:!?")
        if word.isalpha():
            ids = self._word(word) + (self._word(chunk[len(word):]) if len(word) < len(chunk) else b"")
        else:
            ids = self._encode(chunk)
        self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > self.MOST:
            self.clear()
        if len(self.words) > self.MOST:
            self.words.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def token_bytes(tokenizer_json: str) -> TokenBytes:
    """One per Python worker, so that its words serve later tasks too."""
    return TokenBytes(tokenizer_json)


def best_cuts(places: list[int], penalties: list[int], length: int) -> list[int]:
    """The cuts, from the first place to the last, that cost least.

    ``places`` ascend with gaps of at most ``length``.  A window costs its
    padding and the penalty of its end.  The queue holds the earlier places
    within reach whose cost, less what follows them, still is a minimum.
    """
    cost, before = [0] * len(places), [0] * len(places)
    queue = deque([(places[0], 0)])
    for j in range(1, len(places)):
        at = places[j]
        while places[queue[0][1]] < at - length:
            queue.popleft()
        best, i = queue[0]
        before[j] = i
        cost[j] = best + length - at + penalties[j]
        key = cost[j] + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [places[-1]], len(places) - 1
    while j:
        j = before[j]
        cuts.append(places[j])
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray, length: int) -> tuple[list, list]:
    """Places and penalties: document ends, sentence ends, and steps through longer stretches."""
    penalty = np.full(len(ids) + 1, -1, np.int16)
    step = max(1, length // 8)
    penalty[1:][ends_sentence[ids]] = SENTENCE_CUT
    penalty[ends] = 0
    penalty[0] = penalty[-1] = 0
    places = np.flatnonzero(penalty >= 0)
    wide = np.flatnonzero(np.diff(places) > step)
    for i in wide:
        penalty[places[i] + step:places[i + 1]:step] = TOKEN_CUT
    places = np.flatnonzero(penalty >= 0) if len(wide) else places
    return places.tolist(), penalty[places].tolist()


class Packer:
    """Packs a stream of documents; holds about ``block`` tokens at a time."""

    def __init__(self, ends_sentence: np.ndarray, length: int, block: int, first_sequence: int):
        self.ends_sentence, self.length, self.block = ends_sentence, length, block
        self.sequence = first_sequence
        self.waiting: list[tuple[int | None, bytes, int]] = []  # id, ids, tokens packed already
        self.tokens = 0
        self.pieces: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.waiting.append((doc_id, ids, 0))
        self.tokens += len(ids) // 4
        if self.tokens >= self.block:
            self.pack(last=False)

    def pack(self, last: bool) -> None:
        """Pack what waits; unless it is the last, the final window stays for the next block."""
        if not self.tokens:
            return
        ids = np.frombuffer(b"".join(memoryview(b)[4 * done:] for _, b, done in self.waiting), "<u4")
        ends = np.cumsum([len(b) // 4 - done for _, b, done in self.waiting])
        cuts = best_cuts(*possible_cuts(ids, ends, self.ends_sentence, self.length), self.length)
        if not last:
            cuts.pop()
        doc, begin = 0, 0
        for low, high in zip(cuts, cuts[1:]):
            at = low
            while at < high:
                doc_id, own, done = self.waiting[doc]
                upto = min(high, int(ends[doc]))
                start, stop = done + at - begin, done + upto - begin
                crc = zlib.crc32(memoryview(own)[4 * start:4 * stop])
                self.pieces.append((doc_id, start, stop - start, crc, len(own) // 4, self.sequence, at - low))
                at = upto
                if upto == ends[doc]:
                    doc, begin = doc + 1, upto
            self.sequence += 1
        self.waiting = self.waiting[doc:]
        if self.waiting and cuts[-1] > begin:
            doc_id, own, done = self.waiting[0]
            self.waiting[0] = (doc_id, own, done + cuts[-1] - begin)
        self.tokens = len(ids) - cuts[-1]


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 4096, end_id: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """One row per piece of a document within a sequence.

    Every document is its token ids and then ``end_id``; null texts count as
    empty, so each row of ``docs`` has at least one token.  Rows with equal or
    null ids are packed one by one like any other.  ``start`` counts the
    document's tokens before the piece, ``offset`` those before it in its
    sequence, and ``ids_crc32`` is taken over the piece's ids.  Only the last
    sequence of a partition is short for want of text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], "<u4").tobytes()
    schema = PIECES.format(id=f"`{id_col}`")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_bytes(tokenizer_json)
        packer = Packer(encoder.ends_sentence, length, block_tokens, TaskContext.get().partitionId() << 32)

        def ready() -> pa.RecordBatch:
            columns = zip(*packer.pieces)
            packer.pieces = []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              [id_col, *"start length ids_crc32 doc_tokens sequence_id offset".split()])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, encoder.ids(text.as_py() or "") + end)
            if packer.pieces:
                yield ready()
        packer.pack(last=True)
        if packer.pieces:
            yield ready()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table in sequences of 4,096 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, folder, "documents"), tokenizer_file)
