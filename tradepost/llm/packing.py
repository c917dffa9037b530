"""Token ids packed into rows of one length for training.

Documents are tokenized, closed with an end token and packed best fit first,
longest first: each piece goes to the fullest row that still holds it, which a
segment tree over free capacities finds.  A document longer than a row is cut,
and its pieces say where they belong, so every document can be put together
again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tradepost.llm.words import chunks
from tradepost.session import ship_package

FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text whose pieces are packed together.
POOL = 4 << 20

SCHEMA = ("input_ids binary, cu_seqlens array<int>, position_resets array<int>, "
          "doc_ids array<long>, doc_offsets array<int>")


class Capacities:
    """Rows by free capacity; finds the least capacity that holds a piece."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def add(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._count(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return a row and its capacity, the least of at least ``size``."""
        node = size + self.leaves
        while not self.tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.rows[capacity].pop(), capacity


def pack(lengths: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Rows of pieces ``(document, start, end)`` that hold all documents whole."""
    pieces = [(k, at, min(at + length, n)) for k, n in enumerate(lengths) for at in range(0, n, length)]
    rows: list[list[tuple[int, int, int]]] = []
    free = Capacities(length)
    for piece in sorted(pieces, key=lambda p: (p[1] - p[2], p)):
        size = piece[2] - piece[1]
        row, capacity = free.take(size) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if capacity > size:
            free.add(row, capacity - size)
    return rows


def packed_tokens(docs: DataFrame, ranks: str | None = None, length: int = 2048) -> DataFrame:
    """Pack the token ids of all documents into rows of ``length`` ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``ranks``
    is a tiktoken rank file, by default that of the folder TOKENIZER_DIR names.

    * ``input_ids``: ``length`` little-endian unsigned 16-bit ids, or 32-bit
      ones if the vocabulary needs them, filled up with the end token;
    * ``cu_seqlens``: start of every piece in the row, then the end of the last;
    * ``position_resets``: where position ids begin again at 0;
    * ``doc_ids``, ``doc_offsets``: each piece's document and its first token there.

    Each document ends in one end token; a null or empty text is that token
    alone.  A repeated row is packed again.
    """
    ship_package(docs.sparkSession)
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], FILE), "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    shared = docs.sparkSession.sparkContext.broadcast(table)
    end = max(table.values()) + 1
    width = np.dtype("<u2" if end < 1 << 16 else "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in chunks(batches, "text", POOL):
            ids = [np.append(np.array(coder.encode_ordinary(text or ""), width), width.type(end))
                   for text in batch.column("text").to_pylist()]
            names = batch.column("doc_id").to_pylist()
            columns: list[list] = [[] for _ in range(5)]
            for row in pack([len(i) for i in ids], length):
                bounds = np.cumsum([0, *(b - a for _, a, b in row)]).tolist()
                filled = np.full(length, end, width)
                filled[:bounds[-1]] = np.concatenate([ids[k][a:b] for k, a, b in row])
                for column, value in zip(columns, (filled.tobytes(), bounds, bounds[:-1],
                                                   [names[k] for k, _, _ in row], [a for _, a, _ in row])):
                    column.append(value)
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.binary(), ints, ints, pa.list_(pa.int64()), ints))],
                ["input_ids", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
