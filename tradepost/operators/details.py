"""Details of tracked listings that a failed fetch erased."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepost.operators import filters

RESTORED = ["condition", "description"]


def restore_details(detailed: DataFrame) -> DataFrame:
    """The sightings with each missing detail taken from the latest earlier sighting of the URL that has it.

    Sightings follow each other by ``run_id``, then ``seq``.  Each detail is
    restored on its own, from original values only.  ``condition_run`` and
    ``description_run`` name the run that a value comes from.  Rows without a URL,
    or without an earlier value, keep theirs.

    A popular listing's sightings are never ordered in one task: values are
    looked up within one run first, and beyond it in a short row for each run
    that has a value.
    """
    rows = filters.normalize_missing(detailed)
    known = F.col("url").isNotNull()

    def value(column: str):
        """Where a row has the value, by order within its run."""
        return F.when(known & F.col(column).isNotNull(), F.struct("seq", column))

    of_run = rows.where(known).groupBy("url", "run_id").agg(*[F.max(value(c)).alias(c) for c in RESTORED])
    before = Window.partitionBy("url").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = of_run.select("url", "run_id", *[
        F.max(F.when(F.col(c).isNotNull(), F.struct("run_id", F.col(c)[c].alias("value")))).over(before).alias(f"_{c}_before")
        for c in RESTORED])
    within = Window.partitionBy("url", "run_id").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumns({f"_{c}_own": F.max(value(c)).over(within)[c] for c in RESTORED})
    joined = found.join(earlier, ["url", "run_id"], "left")

    def source(c: str):
        return F.when(F.coalesce(c, f"_{c}_own").isNotNull(), F.col("run_id")).otherwise(F.col(f"_{c}_before")["run_id"])

    restored = {c: F.coalesce(c, f"_{c}_own", F.col(f"_{c}_before")["value"]).alias(c) for c in RESTORED}
    return joined.select(*[restored.get(c, F.col(c)) for c in rows.columns], *[source(c).alias(f"{c}_run") for c in RESTORED])
