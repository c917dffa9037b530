"""Which searches are worth their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepost.functions import text as X
from tradepost.session import shared_root

PLAN = "rank bigint, keyword string, searches bigint, found_urls bigint, new_urls bigint, covered_urls bigint"


def keyword_plan(search_runs: DataFrame, *listings: DataFrame) -> DataFrame:
    """Keywords in the order in which each adds the most listings to those before it.

    Keywords count as one if they are equal without white space at their ends and
    in lower case.  ``found_urls`` counts a keyword's listings, ``new_urls`` those
    that no earlier keyword finds, ``covered_urls`` all up to its rank.  Ties, and
    the keywords that add nothing, follow the alphabet.

    Listings found by the same keywords are counted together once, so each rank
    costs one pass over those counts and not over listings.  Keywords come from
    the configuration of the searches, so the driver holds one row for each.
    """
    spark = search_runs.sparkSession
    shared_root(spark)
    keyword = F.lower(X.strip_ws("keyword")).alias("keyword")
    searches = search_runs.groupBy(keyword).agg(F.count_distinct("search_id").alias("searches"))
    rows = None
    for table in listings:
        part = table.select(keyword, X.null_if_missing("url").alias("url"))
        rows = part if rows is None else rows.unionByName(part)
    found = rows.groupBy("keyword").agg(F.lit(0).cast("bigint").alias("searches"))
    known = {r.keyword: r.searches for r in searches.unionByName(found).where("keyword is not null")
             .groupBy("keyword").agg(F.max("searches").alias("searches")).collect()}
    groups = (rows.where("url is not null and keyword is not null").groupBy("url")
              .agg(F.array_sort(F.collect_set("keyword")).alias("keywords"))
              .groupBy("keywords").agg(F.count("*").alias("urls")).checkpoint())

    def counts(seen: list[str]) -> DataFrame:
        """New listings of each keyword beside those that the seen ones find."""
        rest = groups.where(~F.arrays_overlap("keywords", F.array(*map(F.lit, seen)).cast("array<string>")))
        return rest.select(F.explode("keywords").alias("keyword"), "urls").groupBy("keyword").agg(F.sum("urls").alias("urls"))

    totals = {r.keyword: r.urls for r in counts([]).collect()}
    plan, covered = [], 0
    while best := counts([p[1] for p in plan]).orderBy(F.desc("urls"), "keyword").first():
        covered += best.urls
        plan.append((len(plan) + 1, best.keyword, known[best.keyword], totals[best.keyword], best.urls, covered))
    for name in sorted(known.keys() - {p[1] for p in plan}):
        plan.append((len(plan) + 1, name, known[name], totals.get(name, 0), 0, covered))
    return spark.createDataFrame(plan, PLAN)
