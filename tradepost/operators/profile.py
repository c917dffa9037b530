"""Profiles and summary statistics of listing runs and clean tables.

All statistics are single ``groupBy().agg(...)`` passes so that Spark computes
partial aggregates before the shuffle.  Exact medians and quantiles use
``percentile``, whose state is one counter per distinct value in the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepost.functions import text as X
from tradepost.operators import dedup, filters

PROFILE_COLUMNS = ["seq", "title", "price", "location", "url", "image_url", "scraped_at",
                   "keyword", "search_location", "radius_km"]


def distinct_with_null(c: Column | str) -> Column:
    """Distinct values where every NULL counts as one more value."""
    return F.count_distinct(F.struct(X.col_of(c)))


def null_profile(listings: DataFrame, columns=PROFILE_COLUMNS, by: str = "run_id") -> DataFrame:
    """Missing-value count per column for each run, zero counts included."""
    rows = filters.normalize_missing(listings)
    counts = rows.groupBy(by).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(c).cast("bigint").alias("missing"))
                                  for c in columns]))
    return counts.select(by, stacked.alias("p")).select(by, "p.column_name", "p.missing")


def duplicate_count(listings: DataFrame, by: str = "run_id") -> DataFrame:
    """Rows beyond the first per URL, per run; NULL URLs are one value."""
    return listings.groupBy(by).agg(
        F.count("*").alias("rows"),
        (F.count("*") - distinct_with_null("url")).alias("duplicates"))


def priced(listings: DataFrame) -> DataFrame:
    """Add ``price_numeric`` parsed from the price text."""
    return listings.withColumn("price_numeric", X.parse_price("price"))


def price_quantiles(listings: DataFrame, by: str = "keyword",
                    low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Exact interpolated quantiles of parsed prices per group."""
    q = F.percentile("price_numeric", F.array(F.lit(low), F.lit(high)))
    return (priced(listings).groupBy(by).agg(q.alias("q"))
            .select(by, F.get("q", 0).alias("p1"), F.get("q", 1).alias("p99")))


def price_quantiles_approx(listings: DataFrame, by: str = "keyword", low: float = 0.01,
                           high: float = 0.99, accuracy: int = 10000) -> DataFrame:
    """Quantiles from a mergeable sketch; rank error at most ``n / accuracy``."""
    q = F.percentile_approx("price_numeric", [low, high], accuracy)
    return (priced(listings).groupBy(by).agg(q.alias("q"))
            .select(by, F.get("q", 0).cast("double").alias("p1"),
                    F.get("q", 1).cast("double").alias("p99")))


def price_summary(price: Column | str) -> list[Column]:
    """The price statistics as aggregate columns."""
    p = X.col_of(price)
    return [F.count(p).alias("n"), F.avg(p).alias("mean"), F.median(p).alias("median"),
            F.stddev_samp(p).alias("stddev"), F.min(p).alias("min"), F.max(p).alias("max")]


def price_stats(listings: DataFrame, by: str = "keyword") -> DataFrame:
    """Count, mean, exact median, sample deviation, minimum and maximum of parsed prices per group."""
    return priced(listings).groupBy(by).agg(*price_summary("price_numeric"))


DISTRIBUTION_DIMENSIONS = ["phone_model", "price_category", "location_clean"]


def value_counts(clean: DataFrame, dimensions=DISTRIBUTION_DIMENSIONS, keep_nulls: bool = False) -> DataFrame:
    """Rows per value of each dimension, from one scan (NULL values dropped unless asked)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"),
                                         F.col(d).cast("string").alias("value"))
                                for d in dimensions]))
    counts = (clean.select(pairs.alias("p")).select("p.dimension", "p.value")
              .groupBy("dimension", "value").agg(F.count("*").alias("n")))
    return counts if keep_nulls else counts.filter(F.col("value").isNotNull())


def value_distribution(clean: DataFrame, dimensions=DISTRIBUTION_DIMENSIONS) -> DataFrame:
    """Count and share of rows per value; the share's total includes NULL values.

    The total is summed over the aggregated counts of each dimension (a small
    table: one row per distinct value), so the clean rows are scanned once.
    """
    counts = value_counts(clean, dimensions, keep_nulls=True)
    total = F.sum("n").over(Window.partitionBy("dimension"))
    return (counts.withColumn("share", F.col("n") / total)
            .filter(F.col("value").isNotNull()).select("dimension", "value", "n", "share"))


def completeness(clean: DataFrame) -> DataFrame:
    """Rows and percent of rows with a title, a price and a location."""
    n = F.count("*")
    return clean.agg(
        n.alias("rows"),
        F.try_divide(F.count("title") * 100.0, n).alias("title_pct"),
        F.try_divide(F.count("price_numeric") * 100.0, n).alias("price_pct"),
        F.try_divide(F.count("location") * 100.0, n).alias("location_pct"))


def outlier_rate(clean: DataFrame) -> DataFrame:
    """Rows, flagged outliers and their percent."""
    n = F.count("*")
    outliers = F.count_if(F.col("is_price_outlier"))
    return clean.agg(n.alias("rows"), outliers.alias("outliers"),
                     F.try_divide(outliers * 100.0, n).alias("outlier_pct"))


def distinct_models(clean: DataFrame) -> DataFrame:
    """Number of distinct non-NULL phone models."""
    return clean.agg(F.count_distinct("phone_model").alias("unique_models"))


def distinct_values(listings: DataFrame, column: str = "location", by: str = "run_id") -> DataFrame:
    """Distinct values per run with their first ``seq`` and first-seen order."""
    rows = filters.normalize_missing(listings).filter(F.col(column).isNotNull())
    firsts = rows.groupBy(by, column).agg(F.min("seq").alias("first_seq"))
    w = Window.partitionBy(by).orderBy("first_seq", column)
    return firsts.withColumn("ord", F.row_number().over(w))


def keyword_yield(search_runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Rows per search before cross-keyword dedup; zero for searches without rows."""
    per_search = listings.groupBy("run_id", "keyword").agg(F.count("*").alias("items"))
    per_run = listings.groupBy("run_id").agg(distinct_with_null("url").alias("run_unique"))
    return (search_runs.select("search_id", "run_id", "keyword")
            .join(per_search, ["run_id", "keyword"], "left")
            .join(per_run, ["run_id"], "left")
            .select("search_id", "run_id", "keyword",
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                    F.coalesce("run_unique", F.lit(0)).cast("bigint").alias("run_unique")))


def detail_coverage(detailed: DataFrame, by: str = "run_id") -> DataFrame:
    """Per run: rows, rows with a condition and rows with a description (missing tokens count as missing)."""
    rows = filters.normalize_missing(detailed)
    return rows.groupBy(by).agg(F.count("*").alias("rows"),
                                F.count("condition").alias("with_condition"),
                                F.count("description").alias("with_description"))


def raw_price_range(listings: DataFrame, by: str = "run_id") -> DataFrame:
    """Text range beside the numeric range of the prices.

    Strings compare by their UTF-8 bytes, which is code-point order.
    """
    rows = priced(filters.normalize_missing(listings))
    return rows.groupBy(by).agg(
        F.min("price").alias("min_text"), F.max("price").alias("max_text"),
        F.min("price_numeric").alias("min_value"), F.max("price_numeric").alias("max_value"))


def top_values(clean: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Most frequent values per dimension, ties by value; ``limits`` maps dimension to k."""
    limits = limits or {"phone_model": 10, "location_clean": 5}
    counts = value_counts(clean, list(limits))
    w = Window.partitionBy("dimension").orderBy(F.desc("n"), F.asc("value"))
    # A plain bound on the rank first lets Spark keep only the top rows of
    # each dimension on every partition before the window's shuffle.
    ranked = (counts.withColumn("rank", F.row_number().over(w))
              .filter(F.col("rank") <= max(limits.values())))
    keep = None
    for dim, k in limits.items():
        cond = (F.col("dimension") == dim) & (F.col("rank") <= k)
        keep = cond if keep is None else keep | cond
    return ranked.filter(keep).select("dimension", "rank", "value", "n")


def first_n_per_group(listings: DataFrame, store_objects: DataFrame,
                      locations: int = 5, keys: int = 10) -> DataFrame:
    """First locations seen per run and smallest object keys per bucket, as one table."""
    locs = (distinct_values(listings).filter(F.col("ord") <= locations)
            .select(F.lit("run_location").alias("kind"), F.col("run_id").alias("grp"),
                    "ord", F.col("location").alias("value")))
    w = Window.partitionBy("bucket").orderBy("key")
    objs = (store_objects.select("bucket", "key")
            .withColumn("ord", F.row_number().over(w)).filter(F.col("ord") <= keys)
            .select(F.lit("bucket_key").alias("kind"), F.col("bucket").alias("grp"),
                    "ord", F.col("key").alias("value")))
    return locs.unionByName(objs)


def model_band_summary(clean: DataFrame) -> DataFrame:
    """Per phone model and price band: rows, exact median price and outliers."""
    return clean.groupBy("phone_model", "price_category").agg(
        F.count("*").alias("listings"), F.median("price_numeric").alias("median_price"),
        F.count_if(F.col("is_price_outlier")).alias("outliers"))


def daily_model_prices(listings: DataFrame) -> DataFrame:
    """Listings and median asking price per phone model per day."""
    rows = (listings.filter(F.col("url").isNotNull())
            .withColumn("day", X.day_of_run("run_id"))
            .select("day", "url", "seq", "title", "price"))
    firsts = dedup.keep_first(rows, ["day", "url"])
    modeled = X.with_phone_model(firsts, F.lower(X.normalize_title("title"))).select(
        "day", "phone_model", X.parse_price("price").alias("price_numeric"))
    return modeled.groupBy("day", "phone_model").agg(
        F.count("*").alias("listings"), F.count("price_numeric").alias("priced"),
        F.median("price_numeric").alias("median_price"))


def cross_keyword_overlap(listings: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Listings found under two or more keywords of one run, and the keyword kept."""
    ranks = search_runs.groupBy("run_id", "keyword").agg(F.min("keyword_rank").alias("keyword_rank"))
    rows = (listings.filter(F.col("url").isNotNull())
            .join(ranks, ["run_id", "keyword"], "inner"))
    grouped = rows.groupBy("run_id", "url").agg(
        F.count_distinct("keyword").alias("keywords"),
        F.min(F.struct("keyword_rank", "seq", "keyword")).alias("first"))
    return (grouped.filter(F.col("keywords") >= 2)
            .select("run_id", "url", "keywords", F.col("first.keyword").alias("kept_keyword")))


def run_quality_scorecard(listings: DataFrame, by: str = "run_id") -> DataFrame:
    """Per run: rows, missing titles and prices, repeated URLs, and price or time texts that fail to parse."""
    rows = filters.normalize_missing(listings)
    price = F.col("price")
    bad_price = price.isNotNull() & (price != X.PRICE_NOT_LISTED) & X.parse_price(price).isNull()
    bad_time = F.col("scraped_at").isNotNull() & X.coerce_timestamp("scraped_at").isNull()
    return rows.groupBy(by).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("title").isNull()).alias("missing_title"),
        F.count_if(price.isNull()).alias("missing_price"),
        (F.count("*") - distinct_with_null("url")).alias("duplicate_urls"),
        F.count_if(bad_price).alias("bad_price"),
        F.count_if(bad_time).alias("bad_time"))


def distinct_listings_approx(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listing URLs per day from a HyperLogLog++ sketch."""
    return (listings.withColumn("day", X.day_of_run("run_id"))
            .groupBy("day").agg(F.approx_count_distinct("url", rsd).cast("bigint").alias("urls")))


def listing_lifecycle(detailed: DataFrame) -> DataFrame:
    """Per listing URL: first and last run, sightings, days seen and distinct price texts."""
    rows = filters.normalize_missing(detailed).filter(F.col("url").isNotNull())
    return rows.groupBy("url").agg(
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
        F.count("*").alias("sightings"),
        F.count_distinct(X.day_of_run("run_id")).alias("days_seen"),
        F.count_distinct("price").alias("distinct_prices"))


def listing_price_changes(detailed: DataFrame) -> DataFrame:
    """Sightings whose price text differs from the listing's previous sighting.

    A listing's sightings are ordered by ``(run_id, seq)``.  To keep a popular
    listing from landing in one task, the lag is taken within each
    ``(url, run_id)`` slice, and the first row of a slice is compared with the
    last row of the listing's previous slice, found over a table holding one
    row per slice.
    """
    rows = (filters.normalize_missing(detailed).filter(F.col("url").isNotNull())
            .select("url", "run_id", "seq", "price"))
    inner = Window.partitionBy("url", "run_id").orderBy("seq")
    within = rows.withColumns({"_prev": F.lag("price").over(inner),
                               "_pos": F.row_number().over(inner)})
    slices = rows.groupBy("url", "run_id").agg(F.max(F.struct("seq", "price")).alias("last"))
    across = Window.partitionBy("url").orderBy("run_id")
    boundary = slices.select("url", "run_id",
                             F.lag(F.col("last.price")).over(across).alias("_carry"),
                             F.lag(F.col("last.seq")).over(across).alias("_carry_seq"))
    joined = within.join(boundary, ["url", "run_id"], "left")
    old = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    has_prev = (F.col("_pos") > 1) | F.col("_carry_seq").isNotNull()
    return (joined.filter(has_prev & ~old.eqNullSafe(F.col("price")))
            .select("url", "run_id", "seq", old.alias("old_price"), F.col("price").alias("new_price")))


def price_drops(detailed: DataFrame) -> DataFrame:
    """Listings whose latest asking price is below their first, with the drop.

    Sightings with a parsed price are ordered by ``(run_id, seq)``; the first
    and last per URL come from a grouped ``min``/``max`` of a struct, so a
    popular listing is reduced on every partition before the shuffle.
    """
    rows = (filters.normalize_missing(detailed).filter(F.col("url").isNotNull())
            .withColumn("price_numeric", X.parse_price("price"))
            .filter(F.col("price_numeric").isNotNull()))
    ends = rows.groupBy("url").agg(
        F.min(F.struct("run_id", "seq", "price_numeric")).alias("first"),
        F.max(F.struct("run_id", "seq", "price_numeric")).alias("last"))
    first, last = F.col("first.price_numeric"), F.col("last.price_numeric")
    return (ends.filter(last < first)
            .select("url", F.col("first.run_id").alias("first_run"), F.col("last.run_id").alias("last_run"),
                    first.alias("first_price"), last.alias("last_price"), (first - last).alias("drop"),
                    (F.lit(100.0) * (first - last) / first).alias("drop_pct")))


def search_fill_rate(search_runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per flow and keyword: searches, failures, items collected and share of the item limit filled."""
    per_search = listings.groupBy("run_id", "keyword").agg(F.count("*").alias("items"))
    searches = search_runs.join(per_search, ["run_id", "keyword"], "left")
    failed = F.col("status").isNull() | (F.col("status") != "success")
    return searches.groupBy("flow", "keyword").agg(
        F.count("*").alias("searches"), F.count_if(failed).alias("failed_searches"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
        F.sum("max_items").cast("bigint").alias("capacity"),
        F.try_divide(F.coalesce(F.sum("items"), F.lit(0)).cast("double"), F.sum("max_items")).alias("fill_rate"))
