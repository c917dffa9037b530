"""Exact search for the vectors with the largest inner products.

Vectors are packed into blocks that lie dimension by dimension.  Every block of
queries meets every block of candidates in one task.  There, scores grow by a
few dimensions at a time, and a candidate is dropped once its score and the most
that its remaining dimensions can add stay below the query's threshold.  The
threshold rises on the way: the candidates that lead so far are scored to the end
at once, and their last place is what all others have to reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepost.session import ship_package, shared_root

# Vectors in a block of candidates and of queries; dimensions added at a time.
CANDIDATES, QUERIES, STEP = 8192, 512, 8
# Leading candidates scored to the end ahead of the others, for each result asked for.
LEADERS = 8

BLOCK = "block long, ids binary, size int, vectors binary"


def quantized(vector: Column, scale: int = 1024) -> Column:
    """Integer components ``floor(scale * x)``; null for a vector with a null,
    infinite or undefined component."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * scale)))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All vectors of a partition as one block, a row of it per dimension."""
    ids, rows = [], []
    for batch in batches:
        ids += batch.column("vec_id").to_pylist()
        rows += [np.array(v, np.int64) for v in batch.column("vector").to_pylist()]
    if ids:
        size = max(map(len, rows))
        vectors = np.zeros((size, len(ids)), np.int64)
        for k, row in enumerate(rows):
            vectors[:len(row), k] = row
        # Blocks are copied for every block they meet: keep them small.
        low, high = vectors.min(initial=0), vectors.max(initial=0)
        vectors = vectors.astype(next(t for t in (np.int16, np.int32, np.int64)
                                      if np.iinfo(t).min <= low and high <= np.iinfo(t).max))
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([np.array(ids, np.int64).tobytes()]),
             pa.array([size], pa.int32()), pa.array([vectors.tobytes()])], ["block", "ids", "size", "vectors"])


def _exact(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products beyond the exact range of doubles, held to that of longs."""
    scores = query.astype(object) @ vectors.astype(object)
    return np.array([min(max(s, -2 ** 63), 2 ** 63 - 1) for s in scores], np.int64)


def best(queries: np.ndarray, vectors: np.ndarray, count: int, floor: np.ndarray) -> list[tuple]:
    """Positions and scores of each query's ``count`` best columns of ``vectors``.

    ``floor`` holds scores that are known to be among each query's best.
    """
    size, n = vectors.shape
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * size
    if most >= 2 ** 53:
        out = []
        for query in queries.T:
            scores = _exact(query, vectors)
            out.append((np.arange(n), scores))
        return out
    columns, rows = vectors.astype(np.float64), queries.astype(np.float64)
    steps = range(0, size, STEP)

    def rest(block: np.ndarray) -> np.ndarray:
        mass = np.add.reduceat(block ** 2, steps, axis=0)
        return np.sqrt(np.cumsum(mass[::-1], axis=0)[::-1] - mass)

    left, own = rest(columns), rest(rows)
    out = []
    for k in range(queries.shape[1]):
        alive, score, least = np.arange(n), np.zeros(n), floor[k]
        for number, at in enumerate(steps):
            part = columns[at:at + STEP] if len(alive) == n else columns[at:at + STEP, alive]
            score = score + rows[at:at + STEP, k] @ part
            # After 1, 2, 4, 8 ... steps.
            if len(alive) > LEADERS * count and number & (number + 1) == 0:
                lead = alive[np.argpartition(score, -LEADERS * count)[-LEADERS * count:]]
                least = max(least, np.partition(rows[:, k] @ columns[:, lead], -count)[-count])
            keep = score + own[number, k] * left[number, alive] * (1 + 1e-9) + 1e-3 >= least
            if not keep.all():
                alive, score = alive[keep], score[keep]
        if len(alive) > count:
            # The last place is shared by all with its score, so ties stay in.
            last = np.partition(score, len(score) - count)[len(score) - count]
            alive, score = alive[score >= last], score[score >= last]
        out.append((alive, score.astype(np.int64)))
    return out


def _matrix(ids: bytes, size: int, vectors: bytes, dimensions: int) -> np.ndarray:
    count = len(ids) // 8
    block = np.frombuffer(vectors, f"i{len(vectors) // (size * count) if size else 8}").reshape(size, count)
    return np.vstack([block, np.zeros((dimensions - size, block.shape[1]), np.int64)])


def _meet(count: int):
    def run(table: pa.Table) -> pa.Table:
        sides = {row["query"]: row for row in table.to_pylist()}
        names = ["block", "place", "query_id", "vec_id", "score", "own"]
        if len(sides) < 2:
            return pa.table({n: pa.array([], pa.bool_() if n == "own" else pa.int64()) for n in names})
        query, other = sides[True], sides[False]
        dimensions = max(query["size"], other["size"])
        rows = _matrix(query["ids"], query["size"], query["vectors"], dimensions)
        vectors = _matrix(other["ids"], other["size"], other["vectors"], dimensions)
        ids, query_ids = np.frombuffer(other["ids"], np.int64), np.frombuffer(query["ids"], np.int64)
        # Queries are candidates too, so their scores among each other are a first threshold.
        floor = np.full(len(query_ids), -np.inf)
        if len(query_ids) > count:
            among = rows.T.astype(np.float64) @ rows.astype(np.float64)
            floor = np.partition(among, -count, axis=1)[:, -count]
            floor -= np.abs(floor) * 1e-9 + 1
        out = []
        for k, (found, score) in enumerate(best(rows, vectors, count, floor)):
            same = (ids[found] == query_ids[k]) & (vectors[:, found] == rows[:, [k]]).all(axis=0)
            order = np.lexsort([ids[found], -score])[:count]
            out.append(np.stack([np.full(len(order), query["q"]), np.full(len(order), k),
                                 np.full(len(order), query_ids[k]), ids[found][order], score[order], same[order]]))
        columns = np.concatenate(out, axis=1)
        return pa.table({n: pa.array(c.astype(bool) if n == "own" else c) for n, c in zip(names, columns)})
    return run


def top_products(vectors: DataFrame, queries: Column, count: int = 10) -> DataFrame:
    """The ``count`` other vectors with the largest inner product, for each query.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long); ``queries``
    is a condition that selects the rows to search for.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.

    Rows with a null id, vector or component take no part.  A row is no
    candidate for itself, but rows that repeat it are, and a repeated query is
    answered as often as it occurs.  Shorter vectors count as ending in zeros.
    Scores beyond the range of a long are held to it.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    shared_root(spark)
    usable = vectors.select("vec_id", "vector").where(
        "vec_id is not null and vector is not null and forall(vector, x -> x is not null)")
    sizes = usable.agg(F.count("*").alias("all"), F.count_if(queries).alias("queries")).first()
    blocks, rounds = -(-sizes["all"] // CANDIDATES) or 1, -(-sizes["queries"] // QUERIES) or 1
    candidates = usable.repartition(blocks).mapInArrow(_pack, BLOCK)
    asked = usable.where(queries).repartition(rounds).mapInArrow(_pack, BLOCK).checkpoint()
    pairs = (candidates.select(F.explode(F.expr(f"sequence(0L, {rounds - 1}L)")).alias("q"), F.col("block").alias("c"), F.lit(False).alias("query"),
                               "ids", "size", "vectors")
             .unionByName(asked.select(F.col("block").alias("q"), F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("c"),
                                       F.lit(True).alias("query"), "ids", "size", "vectors")))
    found = pairs.groupBy("q", "c").applyInArrow(
        _meet(count + 1), "block long, place long, query_id long, vec_id long, score long, own boolean")
    each = Window.partitionBy("block", "place")
    # The query itself is found once among its best, unless better ones crowd it out.
    first = each.orderBy(F.desc("own"), F.desc("score"), "vec_id")
    order = each.orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("place_own", F.row_number().over(first)).where("not (own and place_own = 1)")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
