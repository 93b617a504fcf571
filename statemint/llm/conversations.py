"""The tree of shared beginnings of conversations.

A node is a distinct run of first turns.  Conversations are put in order, so that
those with a common beginning are neighbours, and each task peels blocks of them:
from the greatest depth on, conversations that end there join the nodes left over
from below, every node is reported, loses its last turn, and falls together with
those that now are equal.  All counts of a subtree are added up on the way.

Only the beginnings of a block's first and last conversation can go on outside it.
Their parts are kept, and peeled again for many blocks at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.llm.support import saved

TURN = 20  # bytes that stand for a turn: 16 of a digest, 4 with the length of its text
_BLOCKS_BITS = 20  # a partition has fewer blocks than this power of two

_ROW = pa.schema([("node", pa.binary()), ("depth", pa.int64()), ("parent", pa.binary()), ("conv_id", pa.int64()),
                  ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                  ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("sequence", pa.binary()),
                  ("size", pa.int64()), ("block", pa.int64()), ("first", pa.bool_()), ("last", pa.bool_())])
_PIECES = ("node binary, depth long, parent binary, conv_id long, parent_conv_id long, n_convs long, n_children long, "
           "n_leaves long, saved_tokens long, sequence binary, size long, block long, first boolean, last boolean")


@dataclass(slots=True)
class Node:
    """What is known of a node so far; ``ids`` and ``sizes`` give node and text length by depth."""

    ids: list[bytes] | dict[int, bytes]
    sizes: list[int] | dict[int, int]
    conv_id: int
    convs: int
    children: int = 0
    leaves: int = 0
    saved: int = 0
    sequence: bytes | None = None
    below: list[tuple] = field(default_factory=list)

    def add(self, other: Node) -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.convs += other.convs
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.sequence = self.sequence or other.sequence
        self.below += other.below


def peel(ended: dict[int, dict[bytes, Node]], block: int, first: Iterable[bytes], last: Iterable[bytes]) -> Iterator[tuple]:
    """Report every node of some conversations, as rows of ``_ROW``, from the deepest up.

    ``ended`` holds them by their depth and last node.  Nodes in ``first`` or
    ``last`` go on in other blocks: they are reported as a part, with ``block``.
    """
    first, last, above = set(first), set(last), {}
    for depth in range(max(ended, default=-1), -1, -1):
        level, above = above, {}
        for key, node in ended.pop(depth, {}).items():
            if key in level:
                node.add(level[key])
            level[key] = node
        for key, node in level.items():
            size, parent = node.sizes[depth], node.ids[depth - 1] if depth else None
            if key in first or key in last:
                yield from (row + (None,) * 3 for row in node.below)
                yield (key, depth, parent, node.conv_id, None, node.convs, node.children, node.leaves, node.saved,
                       node.sequence, size, block, key in first, key in last)
                rest = Node(node.ids, node.sizes, node.conv_id, 0)
            else:
                yield from (row[:4] + (node.conv_id,) + row[5:] + (None,) * 3 for row in node.below)
                node.leaves = node.leaves or 1
                node.saved += (node.convs - 1) * size
                row = (key, depth, parent, node.conv_id, None, node.convs, node.children, node.leaves, node.saved,
                       node.sequence, size)
                rest = Node(node.ids, node.sizes, node.conv_id, node.convs, 1, node.leaves, node.saved, None, [row])
                if not depth:
                    yield row + (None,) * 3
            if not depth:
                continue
            if parent in above:
                above[parent].add(rest)
            else:
                above[parent] = rest


def _batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 50_000:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ROW)], schema=_ROW)


def _peel_blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Peel ordered ``(path, conv_id, convs, sequence)``, block by block."""
    block = TaskContext.get().partitionId() << _BLOCKS_BITS
    ended, begin, ids, turns = {}, None, None, 0
    for batch in batches:
        for path, conv_id, convs, sequence in zip(*(c.to_pylist() for c in batch.columns)):
            ids, sizes = [b""], [0]
            for at in range(0, len(path), TURN):
                ids.append(xxhash.xxh3_128_digest(ids[-1] + path[at:at + TURN]))
                sizes.append(int.from_bytes(path[at + 16:at + TURN]))
            begin = begin or ids
            ended.setdefault(len(ids) - 1, {})[ids[-1]] = Node(ids, sizes, conv_id, convs, sequence=sequence)
            turns += len(ids)
            if turns >= block_turns:
                yield from _batches(peel(ended, block, begin, ids))
                ended, begin, turns, block = {}, None, 0, block + 1
    if begin:
        yield from _batches(peel(ended, block, begin, ids))


def _peel_parts(parts: pa.Table, final: bool) -> pa.Table:
    """Peel the parts of neighbouring blocks; without ``final`` there are further blocks around them."""
    ended: dict[int, dict[bytes, Node]] = {}
    first, last = [], []
    rows = parts.select(_ROW.names).to_pylist()
    least, most = min(r["block"] for r in rows), max(r["block"] for r in rows)
    for r in rows:
        depth, key = r["depth"], r["node"]
        node = Node({depth - 1: r["parent"]}, {depth: r["size"]}, r["conv_id"], r["n_convs"], r["n_children"],
                    r["n_leaves"], r["saved_tokens"], r["sequence"])
        level = ended.setdefault(depth, {})
        if key in level:
            level[key].add(node)
        else:
            level[key] = node
        if r["first"] and r["block"] == least and not final:
            first.append(key)
        if r["last"] and r["block"] == most and not final:
            last.append(key)
    return pa.Table.from_batches(_batches(peel(ended, least, first, last)), _ROW)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, sequence, path)``: every conversation's turns as one byte string, and its digest.

    Turns are in order of ``turn``, null first, those with equal numbers by
    content.  Null roles and texts are empty.  Rows without a ``conv_id`` belong
    to no conversation and are left out.  ``conversations`` may name further ones
    that have no turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long"), turn.alias("bytes")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))["bytes"]
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.concat_ws("", ordered)).alias("path"))
    return paths.select("conv_id", F.unhex(F.substring(F.sha2("path", 256), 1, 32)).alias("sequence"), "path")


def prefix_tree(paths: DataFrame, block_turns: int = 200_000, fan_in: int = 8) -> DataFrame:
    """One row per node of the tree of ``conversation_paths``.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so,
    ``parent_conv_id`` that of the node without the last turn (null for the root,
    at ``depth`` 0).  ``n_children`` and ``n_leaves`` count nodes, the latter in
    the whole subtree.  ``saved_tokens`` is how much shorter the texts get, in
    code points, if the subtree stores each node's last text once.  ``sequence``
    is that of the conversations that end here, or null.

    A task peels ``block_turns`` at a time, and then what remains open of
    2 ** ``fan_in`` partitions.
    """
    copies = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("convs"),
                                       F.first("sequence").alias("sequence"))
    pieces = saved(copies.orderBy("path").mapInArrow(
        lambda batches: _peel_blocks(batches, block_turns), _PIECES))
    done = pieces.where("block is null")
    most = pieces.agg(F.max("block")).first()[0]
    shift, tops = _BLOCKS_BITS, None
    while most is not None:
        shift += fan_in
        final = most >> shift == 0
        parts = pieces.where("block is not null").withColumn("group", F.shiftright("block", shift))
        pieces = saved(parts.groupBy("group").applyInArrow(lambda rows: _peel_parts(rows, final), _PIECES))
        found = pieces.where("block is null")
        tops = found if tops is None else tops.union(found)
        most = None if final else most
    if tops is None:
        return _nodes(done)
    done = done.union(tops)
    waits = F.col("parent_conv_id").isNull() & (F.col("depth") > 0)
    parents = tops.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    later = done.where(waits).join(parents, "parent").withColumn("parent_conv_id", F.col("found"))
    return _nodes(done.where(~waits)).union(_nodes(later))


def _nodes(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "sequence")
