"""Small helpers over DataFrames that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first longer form of it that is no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sample_each(rows: DataFrame, group: str, key: str, count: int) -> DataFrame:
    """``count`` rows of each group at most, those whose ``key`` has the smallest hash.

    Groups are counted first, and only rows under a hash that leaves hardly more
    than ``count`` of them are put in order, so no task sees a whole group.
    ``key`` should differ from row to row; groups must be few.
    """
    sizes = rows.groupBy(group).count().collect()
    # Far enough above ``count`` that chance never leaves fewer.
    wanted = count + 8 * count ** 0.5 + 40
    hashed = F.xxhash64(key)
    cut = F.lit(False)
    for size in sizes:
        share = min(1.0, wanted / max(1, size["count"]))
        last = int(-(1 << 63) + share * ((1 << 64) - 2))
        cut = F.when(F.col(group).eqNullSafe(F.lit(size[group])), hashed <= min(last, (1 << 63) - 1)).otherwise(cut)
    place = free_name(rows, "place")
    order = Window.partitionBy(group).orderBy(hashed, key)
    return (rows.where(cut).withColumn(place, F.row_number().over(order)).where(F.col(place) <= count).drop(place))
