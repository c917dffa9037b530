"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles.  Two documents are linked when
their sets' Jaccard similarity reaches a threshold; linked documents form
groups, and the smallest id of a group stands for it.

1. Documents with equal sets collapse into one class, so a text copied
   millions of times is looked at once.
2. Two collections of ``BANDS`` small hashes (``ROWS`` minimum values each) are
   computed per class.  A table's key is one hash of the first collection with
   one of the second, so ``2 * BANDS * ROWS`` minimum values serve
   ``BANDS ** 2`` tables.  A pair at similarity 0.8 misses all of them with a
   probability of 9 in 100,000; closer pairs do so far more rarely.
3. Within a table entry all classes are compared, save those that hang together
   already.  Pairs whose minimum values agree widely join classes into families.
   A bucket of very many classes is cut into blocks, and every two blocks are
   looked at together, so no pair of it is left out.
4. Families are compared exhaustively on their full shingle sets, in blocks of
   bounded size that go to different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepost.llm.components import connected_components
from tradepost.llm.words import Words, chunks, mix
from tradepost.session import ship_package, shared_root

BANDS, ROWS = 14, 3
HASHES = 2 * BANDS * ROWS
# Share of equal minimum values that joins two classes into one family; far
# enough below 0.8 that no pair to be linked is lost by chance, and above what
# a passage common to many documents gives them.
FAMILY_SHARE = 0.6
# Rows of a bucket above which it is cut into blocks; a task holds two of them.
BUCKET_BLOCK = 1 << 14
# Documents of a family that one task compares with as many others.
BLOCK = 512

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))
_XOR, _FACTOR = _SEEDS.astype(np.uint32), (_SEEDS >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a two-dimensional array."""
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _matrix(values: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(-1, width)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            hashes, docs = Words(batch.column("text")).shingles(size)
            n = batch.num_rows
            counts, keys = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            minimums = np.zeros((n, HASHES), np.uint32)
            bounds = np.searchsorted(docs, np.arange(n + 1))
            for k in np.flatnonzero(np.diff(bounds)):
                own = np.unique(hashes[bounds[k]:bounds[k + 1]])
                counts[k] = len(own)
                keys[k] = own.sum(), mix(own ^ np.uint64(size)).sum()
                low = own.astype(np.uint32)
                for at in range(0, len(low), 4096):
                    values = (low[at:at + 4096] ^ _XOR[:, None]) * _FACTOR[:, None]
                    least = values.min(axis=1)
                    minimums[k] = least if at == 0 else np.minimum(minimums[k], least)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _long(counts), _long(keys[:, 0]), _long(keys[:, 1]),
                 _binary(minimums)], ["doc_id", "n_shingles", "set_a", "set_b", "minimums"])
    return run


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each hash of the first collection, with one byte of every minimum value.

    The bytes of the second collection come first.
    """
    half = BANDS * ROWS
    turned = np.r_[half:HASHES, :half]
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            minimums = _matrix(part.column("minimums"), np.uint32, HASHES)
            groups = minimums[:, :half].reshape(-1, BANDS, ROWS)
            value = np.zeros(groups.shape[:2], np.uint64)
            for k in range(ROWS):
                value = mix(value ^ groups[:, :, k]) + np.uint64(k + 1)
            buckets = mix(value + np.arange(BANDS, dtype=np.uint64))
            codes = (minimums * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)[:, turned]
            ids = np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), BANDS)
            yield pa.RecordBatch.from_arrays(
                [_long(buckets.ravel()), _long(ids), _binary(np.repeat(codes, BANDS, axis=0))], ["bucket", "doc", "code"])


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the rows ``a`` and ``b``, and all that hang on them, the smallest root among them."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


def _near(codes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two rows have most minimum values in common, for each pair."""
    return np.concatenate([(codes[a[at:at + 50_000]] == codes[b[at:at + 50_000]]).mean(axis=1) >= FAMILY_SHARE
                           for at in range(0, len(a), 50_000)] or [np.zeros(0, bool)])


def _pairs(buckets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all rows which share a table entry and most minimum values.

    Each row of an entry in turn is compared with those after it, unless both
    hang together by earlier links.  An entry is done when all of its rows do.
    """
    n, found = len(buckets), []
    root = np.arange(n)
    for k in range(BANDS):
        tail = codes[:, ROWS * k:ROWS * (k + 1)].astype(np.int64) @ (1 << 8 * np.arange(ROWS))
        order = np.lexsort([tail, buckets])
        opens = np.r_[True, (np.diff(buckets[order]) != 0) | (np.diff(tail[order]) != 0)]
        entry = np.cumsum(opens) - 1
        lead = np.flatnonzero(opens)[entry]
        live = np.flatnonzero(~opens)
        while len(live):
            a, b = order[lead[live]], order[live]
            apart = np.flatnonzero(root[a] != root[b])
            near = apart[_near(codes, a[apart], b[apart])]
            if len(near):
                found.append((a[near], b[near]))
                _join(root, a[near], b[near])
            # The next row of each entry that still holds rows apart takes the lead.
            open_entries = np.unique(entry[live[root[a] != root[b]]])
            live = live[np.isin(entry[live], open_entries)]
            lead[live] += 1
            live = live[lead[live] < live]
    return tuple(np.concatenate([np.zeros(0, np.int64), *(pair[side] for pair in found)]) for side in (0, 1))


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents that share a table entry and most minimum values.

    Rows come sorted by bucket.  The last bucket of a batch waits for the rest of its rows.
    """
    def links(buckets: np.ndarray, docs: np.ndarray, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        equal = buckets[1:] == buckets[:-1]
        shared = np.flatnonzero(np.r_[equal, False] | np.r_[False, equal])
        if len(shared):
            a, b = (docs[shared[side]] for side in _pairs(buckets[shared], codes[shared]))
            yield pa.RecordBatch.from_arrays([_long(a), _long(b)], ["a", "b"])

    held = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, HASHES), np.uint8)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = (batch.column("bucket").to_numpy(), batch.column("doc").to_numpy(),
                _matrix(batch.column("code"), np.uint8, HASHES))
        held = tuple(np.concatenate(parts) for parts in zip(held, rows))
        start = np.searchsorted(held[0], held[0][-1])
        yield from links(*(part[:start] for part in held))
        held = tuple(part[start:] for part in held)
    yield from links(*held)


def _in_blocks(rows: DataFrame) -> DataFrame:
    """The rows with large buckets cut up: one new bucket for every two blocks of the old one."""
    large = (rows.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_BLOCK).alias("blocks"))
             .where("blocks > 1"))
    return (rows.join(F.broadcast(large), "bucket", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.expr("pmod(xxhash64(doc), blocks)"))
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .where("blocks = 1 or block <> other")
            .select(F.expr("if(blocks = 1, bucket, xxhash64(bucket, least(block, other), greatest(block, other)))")
                    .alias("bucket"), "doc", "code"))


def _confirm(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Link the documents of two blocks whose full sets are similar enough."""
        docs = table.column("doc_id").to_numpy()
        hashes, owner = [], []
        at = 0
        for batch in chunks(table.combine_chunks().to_batches(), "text"):
            own, doc = Words(batch.column("text")).shingles(size)
            hashes.append(own)
            owner.append(doc + at)
            at += batch.num_rows
        _, ids = np.unique(np.concatenate(hashes), return_inverse=True)
        owner = np.concatenate(owner)
        pairs = np.unique((owner.astype(np.uint64) << np.uint64(40)) | ids.astype(np.uint64))
        owner, ids = (pairs >> np.uint64(40)).astype(np.int64), (pairs & np.uint64((1 << 40) - 1)).astype(np.int64)
        starts = np.searchsorted(owner, np.arange(len(docs)))
        sizes = np.bincount(owner, minlength=len(docs))
        block = table.column("block").to_numpy()
        left = np.flatnonzero(block == table.column("low")[0].as_py())
        root = np.arange(len(docs))
        held = np.zeros(ids.max() + 1, bool)
        for k in left:
            if (root == root[k]).all():
                continue
            own = ids[starts[k]:starts[k] + sizes[k]]
            held[own] = True
            common = np.add.reduceat(held[ids], starts, dtype=np.int64)
            held[own] = False
            linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[k] - common))
            root[np.isin(root, root[linked])] = root[k]
        _, least = np.unique(root, return_inverse=True)
        low = np.full(least.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(low, least, docs)
        keep = docs != low[least]
        return pa.table({"a": docs[keep], "b": low[least][keep]})
    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are alike.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Documents are linked when ``100 * |common| >= percent * |union|``.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, its own included) and ``kept`` (whether that is its own), one
    row per input row.

    A text with fewer words than ``size`` is one shingle.  A null or wordless
    text has none and is linked with nothing, and so is a row without an id,
    whose ``component_id`` is null.  Rows that share an id count as one
    document that has the links of all of them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_root(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = texts.mapInArrow(
        _sketch(size), "doc_id long, n_shingles long, set_a long, set_b long, minimums binary").checkpoint()
    filled = sketch.where("doc_id is not null and n_shingles > 0")
    classes = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class"))
    first = (filled.join(classes.select(F.col("class").alias("doc_id")).distinct(), "doc_id")
             .select("doc_id", "minimums"))
    alike = (_in_blocks(first.mapInArrow(_band_rows, "bucket long, doc long, code binary"))
             .repartition("bucket").sortWithinPartitions("bucket", "doc")
             .mapInArrow(_alike, "a long, b long"))
    families = connected_components(alike)
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = (families.join(blocks, "component")
               .withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
               .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
               .select(F.col("node").alias("doc_id"), "component", "block",
                       F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = (texts.join(members, "doc_id").groupBy("component", "low", "high")
             .applyInArrow(_confirm(size, percent), "a long, b long"))
    # Classes of one document id (repeated ids) hang together through that id.
    shared = (filled.join(classes, ["set_a", "set_b"])
              .select(F.col("doc_id").alias("a"), F.col("class").alias("b")))
    groups = connected_components(links.unionByName(shared))
    return (sketch.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates of smaller id, columns unchanged.

    Rows that repeat both id and text are reduced to one.
    """
    groups = near_duplicates(docs, size, percent)
    return (docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")
            .select(docs.columns).dropDuplicates(["doc_id", "text"]))
