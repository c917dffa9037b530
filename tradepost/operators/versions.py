"""The change history of every tracked listing.

A version opens when a sighting brings a value that the row which opened the
current version does not have, so what a sighting does depends on all before it.
A popular listing is seen in every run, and its history has no bound.  It is
therefore never gathered in one place:

1. The sightings of one listing on one day are summarised.  Whatever version is
   current when the day begins, only a few sightings can be the first to replace
   it: for each field the first with a value, and the first with another value.
   The summary holds those, and the version that is current at the end of the
   day if the history goes on from each of them.
2. The summaries of a listing, one short row per day, are put together in order,
   which tells the version that is current when each day begins.
3. Knowing that, every day is read again on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepost.operators import merge
from tradepost.schemas import COMPARED_FIELDS
from tradepost.session import shared_root

ROW = ["run_id", "seq", *COMPARED_FIELDS]
ROW_TYPE = "struct<" + ",".join(f"{c}:{'bigint' if c == 'seq' else 'string'}" for c in ROW) + ">"


def _next(current: Column, row: Column) -> Column:
    """The row that opened the current version, once ``row`` has been seen."""
    return F.when(current.isNull() | merge.changed(row, current), row).otherwise(current)


def _day_summary(rows: Column) -> list[Column]:
    """``marks`` of each compared field, and ``exits`` for each sighting that may be the first to open a version."""
    marks, runs = [], [F.get(rows, 0)["run_id"]]
    for field in COMPARED_FIELDS:
        first = F.get(F.filter(rows, lambda r: r[field].isNotNull()), 0)
        other = F.get(F.filter(rows, lambda r: r[field] != first[field]), 0)
        marks.append(F.struct(first["run_id"].alias("run_id"), first[field].alias("value"),
                              other["run_id"].alias("other")).alias(field))
        runs += [first["run_id"], other["run_id"]]

    def last_version(run: Column) -> Column:
        own = F.filter(rows, lambda r: r["run_id"] >= run)
        return F.struct(run.alias("run_id"), F.aggregate(own, F.get(own, 0), _next).alias("last"))

    return [F.struct(*marks).alias("marks"),
            F.transform(F.array_distinct(F.array_compact(F.array(*runs))), last_version).alias("exits")]


def _after_day(current: Column, day: Column) -> Column:
    """The current version after a summarised day."""
    opens = F.least(*[
        F.when(current[f].isNull() | (current[f] != day["marks"][f]["value"]), day["marks"][f]["run_id"])
        .otherwise(day["marks"][f]["other"]) for f in COMPARED_FIELDS])
    run = F.when(current.isNull(), F.get(day["exits"], 0)["run_id"]).otherwise(opens)
    return F.coalesce(F.get(F.filter(day["exits"], lambda e: e["run_id"] == run), 0)["last"], current)


def listing_versions(detailed: DataFrame) -> DataFrame:
    """One row per version of each listing, with the runs between which it was valid.

    A listing's first sighting opens version 1.  A later one opens the next if a
    compared field has a value that differs from the current version's, missing
    ones included.  A missing value never opens a version, and sightings that
    open none leave the version as it is.  ``valid_to`` is the run that opened
    the next version, ``sightings`` counts the runs that the version was seen in.
    Within a run the first row per URL counts; rows without a URL are left out.
    """
    shared_root(detailed.sparkSession)
    days = (merge.sightings(detailed).where(F.col("url").isNotNull()).groupBy("url", "day")
            .agg(F.sort_array(F.collect_list(F.struct(*ROW))).alias("rows")).checkpoint())
    summaries = (days.select("url", F.struct("day", *_day_summary(F.col("rows"))).alias("summary")).groupBy("url")
                 .agg(F.sort_array(F.collect_list("summary")).alias("days")))
    none = F.lit(None).cast(ROW_TYPE)

    def begin(state: Column, day: Column) -> Column:
        entry = F.struct(day["day"].alias("day"), state["current"].alias("current"))
        return F.struct(_after_day(state["current"], day).alias("current"),
                        F.array_append(state["entries"], entry).alias("entries"))

    start = F.struct(none.alias("current"),
                     F.array().cast(f"array<struct<day:string,current:{ROW_TYPE}>>").alias("entries"))
    entries = summaries.select("url", F.inline(F.aggregate("days", start, begin, lambda state: state["entries"])))

    def follow(state: Column, row: Column) -> Column:
        current = _next(state["current"], row)
        return F.struct(current.alias("current"), F.array_append(state["seen"], current).alias("seen"))

    start = F.struct(F.col("current"), F.array().cast(f"array<{ROW_TYPE}>").alias("seen"))
    seen = days.join(entries, ["url", "day"]).select(
        "url", F.explode(F.aggregate("rows", start, follow, lambda state: state["seen"])).alias("v"))
    versions = seen.groupBy("url", "v").agg(F.count("*").alias("sightings")).select("url", "v.*", "sightings")
    order = Window.partitionBy("url").orderBy("run_id")
    return versions.select(
        "url", F.row_number().over(order).cast("bigint").alias("version"), "seq", *COMPARED_FIELDS,
        F.col("run_id").alias("valid_from"), F.lead("run_id").over(order).alias("valid_to"), "sightings")
