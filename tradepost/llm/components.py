"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepost.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    links of a node with itself do not matter.  Nodes without a link to
    another node are not returned.

    Every step hangs each node's larger neighbours, then its smaller ones, on
    the smallest node it sees, which leaves one star per component after a few
    steps.  Minima are pre-aggregated before their shuffle, and a node with
    very many links is an ordinary skewed join key, so no task has to hold a
    component.  Each step is cut off by a checkpoint in the shared folder.
    """
    shared_root(links.sparkSession)
    pairs = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        pairs = (small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.withColumnRenamed("low", "b")).distinct().checkpoint())
        state = pairs.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            break
        seen = state
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
