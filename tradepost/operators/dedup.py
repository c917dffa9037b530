"""Order-aware deduplication and batch union.

"First" and "last" follow the explicit arrival column ``seq``.  Rows are
reduced with a grouped ``min``/``max`` of a struct led by ``seq`` rather than a
window: the aggregate is computed partially on each partition before the
shuffle, so a hot URL (one sponsored listing can hold a large share of all
rows) is reduced to one row per partition instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepost.functions import text as X


def _pick(df: DataFrame, keys: list[str], order: str, fn) -> DataFrame:
    others = [c for c in df.columns if c not in keys and c != order]
    picked = df.groupBy(*keys).agg(fn(F.struct(order, *others)).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) if c not in keys else F.col(c)
                           for c in df.columns])


def keep_first(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """The lowest-``order`` row per key; NULL keys form one group."""
    return _pick(df, keys, order, F.min)


def keep_last(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """The highest-``order`` row per key; NULL keys form one group."""
    return _pick(df, keys, order, F.max)


def dedup_keep_first(df: DataFrame, key: str = "url") -> DataFrame:
    """The earliest row per URL by ``seq``; all NULL URLs form one group."""
    return keep_first(df, [key])


def dedup_keep_last(df: DataFrame, key: str = "url") -> DataFrame:
    """The latest row per ``(day, url)``, day taken from the run stamp."""
    with_day = df.withColumn("day", X.day_of_run("run_id"))
    return keep_last(with_day, ["day", key]).select("day", *df.columns)


# Width of the ``seq`` ranges that union_batches numbers independently.
SEQ_SLICE = 1 << 16


def union_batches(listings: DataFrame, search_runs: DataFrame, slice_size: int = SEQ_SLICE) -> DataFrame:
    """Rows of known searches with their 1-based position within the run.

    Positions follow the search's keyword rank, then ``seq``; exact repeated
    rows take consecutive positions.  No run is numbered in one task: distinct
    keys are counted first (copies collapse in a partial aggregate), running
    sums are taken within ``seq`` ranges of ``slice_size`` (a range holds at
    most that many keys), and each range is offset by the sizes of the ranges
    before it, summed over a small table with one row per range.
    """
    ranks = search_runs.groupBy("run_id", "keyword").agg(F.min("keyword_rank").alias("keyword_rank"))
    rows = listings.join(ranks, ["run_id", "keyword"], "inner")
    keys = (rows.groupBy("run_id", "keyword", "keyword_rank", "seq").agg(F.count("*").alias("_n"))
            .withColumn("_slice", F.floor(F.col("seq") / F.lit(slice_size))))
    part = ["run_id", "keyword_rank", "_slice"]
    within = Window.partitionBy(*part).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = keys.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    sizes = keys.groupBy(*part).agg(F.sum("_n").alias("_size"))
    earlier = Window.partitionBy("run_id").orderBy("keyword_rank", "_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    start = (F.col("_offset") + F.col("_before") + 1).cast("bigint")
    placed = local.join(offsets, part, "inner")
    return placed.select("seq", "run_id", "keyword", "keyword_rank",
                         F.explode(F.sequence(start, start + F.col("_n") - 1)).alias("ord"))
