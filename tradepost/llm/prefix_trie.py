"""The trie of conversation openings: which conversations begin with the same turns.

Conversations are sorted by their turns, so all that begin alike stand next to
each other, and a node of the trie is an interval of the sorted order.  The
longest common prefixes of neighbours go into a sparse table of range minima.
For every prefix of every conversation, one binary search over the table finds
how far to the left its interval reaches, another how far to the right; no
search needs the result of any other.  Sums over intervals give the rest.

The sorted order is cut into blocks of ``BLOCK`` conversations.  A node that
reaches over the edge of a block comes out of each block in part.  Only the
openings of conversations at block edges can do so; their parts are few and are
put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepost.session import ship_package, shared_root

BLOCK = 1 << 13
# Bytes of a turn's digest.
WIDTH = 16

COUNTS = ["n_convs", "n_children", "n_leaves", "turn_bytes", "new_bytes"]
PARTS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "turn_bytes long, new_bytes long, above_bytes long, ends binary, key binary, parent_key binary, place long")
MERGED = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends_sha256 string, key binary, parent_key binary")
MERGED_SCHEMA = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                           for name, kind in map(str.split, MERGED.split(", "))])


class RangeMinima:
    """Minima of any range of an array, from the minima of ranges whose lengths are powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Minima of the ranges from ``start`` to ``end``, which is inside."""
        out = np.empty(len(start), self.levels[0].dtype)
        level = np.frexp((end - start + 1).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] + 1 - (1 << int(k))])
        return out

    def reach(self, start: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, in the direction of ``step``, are at least ``depth``."""
        count = np.zeros(len(start), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            size, level = 1 << k, self.levels[k]
            at = start + step * count if step > 0 else start - count - size + 1
            inside = np.flatnonzero((at >= 0) & (at < len(level)))
            count[inside[level[at[inside]] >= depth[inside]]] += size
        return count


def _common_turns(left: np.ndarray, right: np.ndarray) -> int:
    """Number of equal turns at the beginning of two paths."""
    n = min(len(left), len(right))
    differ = np.flatnonzero((left[:n] != right[:n]).any(axis=1))
    return int(differ[0]) if len(differ) else n


def _turns(path: bytes) -> np.ndarray:
    return np.frombuffer(path, np.int64).reshape(-1, WIDTH // 8)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last path of a partition."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            paths = batch.column("path")
            first, last = paths[0].as_py() if first is None else first, paths[batch.num_rows - 1].as_py()
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([first], pa.binary()),
                                          pa.array([last], pa.binary())], ["part", "first", "last"])


def _keys(path: bytes, depths: int) -> list[bytes]:
    """Digest of each opening of a path, from no turn up to ``depths`` turns."""
    running, out = hashlib.md5(), []
    for k in range(depths + 1):
        out.append(running.digest())
        running.update(path[k * WIDTH:(k + 1) * WIDTH])
    return out


def _block_nodes(rows: pa.RecordBatch, before: bytes | None, after: bytes | None, place: int) -> pa.RecordBatch:
    """Nodes of one block, whole or in part; ``before`` and ``after`` are the neighbours' paths."""
    m = rows.num_rows
    ids, paths = rows.column("conv_id").to_numpy(), rows.column("path").to_pylist()
    length = np.fromiter((len(p) // WIDTH for p in paths), np.int64, m)
    at = np.cumsum(length) - length
    turns = _turns(b"".join(paths))
    spent = np.append(0, np.cumsum(rows.column("sizes").flatten().to_numpy(zero_copy_only=False), dtype=np.int64))
    total = spent[at + length] - spent[at]
    # Common turns of each row with the one before it, and of the last with the next block; -1: no neighbour.
    both = np.minimum(length[1:], length[:-1])
    row = np.repeat(np.arange(m - 1), both)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
    common = both.copy()
    differ = np.flatnonzero((turns[at[row] + turn] != turns[at[row + 1] + turn]).any(axis=1))[::-1]
    common[row[differ]] = turn[differ]
    edge = [-1 if other is None else _common_turns(_turns(paths[k]), _turns(other))
            for k, other in ((0, before), (m - 1, after))]
    shared = np.concatenate([[edge[0]], common, [edge[1]]])
    # Every prefix of every row looks for both ends of its interval.
    row = np.repeat(np.arange(m), length + 1)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(length + 1) - length - 1, length + 1)
    table = RangeMinima(common) if m > 1 else None
    left = row - table.reach(row - 1, depth, -1) if m > 1 else row
    right = row + table.reach(row, depth, 1) if m > 1 else row
    nodes = np.flatnonzero(left == row)
    number = np.cumsum(left == row) - 1
    start, end, level = row[nodes], right[nodes], depth[nodes]
    # A node begins where its row does not share it with the row before, over block edges too.
    begins = level > shared[start]
    first = np.cumsum(length + 1) - length - 1
    parent, inner = np.full(len(nodes), -1), np.flatnonzero(level > 0)
    parent[inner] = number[first[left[nodes[inner] - 1]] + level[inner] - 1]
    children = np.bincount(parent[begins & (level > 0)], minlength=len(nodes))
    above = np.zeros(len(nodes), np.int64)
    above[inner] = spent[at[start[inner]] + level[inner] - 1] - spent[at[start[inner]]]

    def sums(values: np.ndarray) -> np.ndarray:
        running = np.append(0, np.cumsum(values))
        return running[end + 1] - running[start]

    leaves = sums((shared[1:] < length).astype(np.int64))
    fresh = total - (spent[at + np.maximum(shared[:-1], 0)] - spent[at])
    new = sums(fresh) + np.where(begins, total[start] - above - fresh[start], 0)
    # Conversations that end at a node stand first in its interval.
    final = np.bincount(number[first[left[first + length]] + length], minlength=len(nodes))
    listed = [",".join(map(str, ids[s:s + n].tolist())).encode() if n else b""
              for s, n in zip(start.tolist(), final.tolist())]
    least = RangeMinima(ids).least(start, end)
    # Openings that go on over an edge are known by their digest in every block.
    keys: list[bytes | None] = [None] * len(nodes)
    for over, depths, path in ((start == 0, edge[0], paths[0]), (end == m - 1, edge[1], paths[-1])):
        digests = _keys(path, depths)
        for k in np.flatnonzero(over & (level <= depths)).tolist():
            keys[k] = digests[level[k]]
    parents = parent.tolist()
    known = [None if p < 0 or keys[p] else int(least[p]) for p in parents]
    columns = [least, level, pa.array(known, pa.int64()), end - start + 1, children, leaves, sums(total), new, above,
               pa.array(listed, pa.binary()), pa.array(keys, pa.binary()),
               pa.array([keys[p] if p >= 0 else None for p in parents], pa.binary()), np.full(len(nodes), place)]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                                      _names(PARTS))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a partition in blocks of ``BLOCK``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(b.num_rows for b in held) >= BLOCK:
            rows = pa.Table.from_batches(held).combine_chunks()
            yield rows.slice(0, BLOCK).to_batches()[0]
            held = rows.slice(BLOCK).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put nodes together from their parts, which come by key and in order of their blocks."""
    node: dict | None = None
    digest, ends = hashlib.sha256(), False

    def finished() -> dict:
        saved = node["turn_bytes"] - node["n_convs"] * node["above_bytes"] - node["new_bytes"]
        return node | {"saved_tokens": saved, "ends_sha256": digest.hexdigest()}

    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if node is None or part["key"] != node["key"]:
                done += [finished()] if node else []
                node, digest, ends = part, hashlib.sha256(), False
            else:
                node |= {name: node[name] + part[name] for name in COUNTS}
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
            if part["ends"]:
                digest.update(b"," * ends + part["ends"])
                ends = True
        yield pa.RecordBatch.from_pylist(done, MERGED_SCHEMA)
    if node:
        yield pa.RecordBatch.from_pylist([finished()], MERGED_SCHEMA)


def prefix_trie(chats: DataFrame) -> DataFrame:
    """Every different opening of the conversations, with what begins that way.

    ``chats`` has ``conv_id`` (long) and ``turns``, an array of ``role`` and
    ``text``; other columns are ignored.  A node of depth d stands for one
    sequence of d turns; its text is that of the first d turns of conversation
    ``conv_id``, the smallest that begins with them.  The root has depth 0 and
    all conversations, also those without turns.  Returned are also:

    * ``parent_conv_id``, the ``conv_id`` of the node one turn shorter; null for the root
    * ``n_convs``, ``n_children`` and ``n_leaves``: conversations that begin this
      way, nodes one turn longer, and nodes below or here that none goes beyond
    * ``saved_tokens``: UTF-8 bytes that need not be read again below and here
      if equal openings are read once
    * ``ends_sha256``: digest of the ids, in order, of conversations that end here

    Null roles, texts and turns count as empty, a null array as no turns.  Rows
    without a ``conv_id`` are left out; rows that share one are conversations of
    their own.  Without rows there is no node.  A task holds 20 bytes for each
    turn of ``BLOCK`` conversations.
    """
    spark = chats.sparkSession
    ship_package(spark)
    shared_root(spark)
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digest = F.transform("turns", lambda t: F.md5(F.concat(F.length(role(t)), F.lit(" "), role(t), text(t))))
    rows = chats.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.unhex(F.array_join(digest, "")), F.lit(b"")).alias("path"),
        F.coalesce(F.transform("turns", lambda t: F.octet_length(text(t))), F.array().cast("array<int>")).alias("sizes"))
    ordered = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    edges = ordered.mapInArrow(_edges, "part long, first binary, last binary").orderBy("part").collect()
    before = {b.part: bytes(a.last) for a, b in zip(edges, edges[1:])}
    after = {a.part: bytes(b.first) for a, b in zip(edges, edges[1:])}
    shared = spark.sparkContext.broadcast((before, after))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        previous, block, place = shared.value[0].get(part), None, part << 32
        for following in _blocks(batches):
            if block is not None:
                yield _block_nodes(block, previous, following.column("path")[0].as_py(), place)
                previous, place = block.column("path")[block.num_rows - 1].as_py(), place + 1
            block = following
        if block is not None:
            yield _block_nodes(block, previous, shared.value[1].get(part), place)

    parts = ordered.mapInArrow(nodes, PARTS).checkpoint()
    merged = (parts.where("key is not null").repartition("key").sortWithinPartitions("key", "place")
              .mapInArrow(_merge_parts, MERGED).checkpoint())
    whole = parts.where("key is null").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.expr("turn_bytes - n_convs * above_bytes - new_bytes").alias("saved_tokens"),
        F.sha2("ends", 256).alias("ends_sha256"), "parent_key")
    every = whole.unionByName(merged.drop("key").withColumn("parent_conv_id", F.lit(None).cast("long")))
    # Nodes whose parent is known already are spread over all tasks of the join.
    found = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    alone = F.unhex(F.md5(F.concat_ws(":", "conv_id", "depth")))
    return (every.withColumn("parent_key", F.coalesce("parent_key", alone)).join(found, "parent_key", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).drop("parent_key", "_parent"))
