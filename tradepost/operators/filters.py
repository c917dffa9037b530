"""Row filters, fills and derived columns of the cleaning steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepost.functions import text as X

# Unanchored item-link pattern; each '.' matches any character.
ITEM_URL_PATTERN = "market.example/marketplace/item/"
MAX_TITLE_CHARS = 200
MIN_TITLE_CHARS = 3
TAX_RATE = 1.07
DISCOUNT_RATE = 0.9


def normalize_missing(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Replace whole-value missing tokens by NULL in every string column."""
    return df.select([
        X.null_if_missing(F.col(f.name), tokens).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def min_title_filter(df: DataFrame, min_chars: int = MIN_TITLE_CHARS) -> DataFrame:
    """Keep rows whose title is present and longer than ``min_chars`` characters."""
    return df.filter(F.col("title").isNotNull() & (F.length("title") > min_chars))


def drop_missing_keys(df: DataFrame, keys=("title", "url")) -> DataFrame:
    """Drop rows lacking any of the key columns (title and URL by default)."""
    return df.dropna(subset=list(keys))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Missing location becomes 'Unknown', missing price 'Price Not Listed'."""
    return df.fillna({"location": X.UNKNOWN_LOCATION, "price": X.PRICE_NOT_LISTED})


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a value in every column (empty strings count as values)."""
    return df.dropna(how="any")


def derive_prices(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Taxed and discounted prices (doubles, unrounded) and the processing time."""
    price = F.col("price").cast("double")
    return df.withColumns({
        "price_with_tax": price * F.lit(TAX_RATE),
        "discount_price": price * F.lit(DISCOUNT_RATE),
        "processed_at": X.timestamp_literal(as_of),
    })


def is_valid_url(url_col="url", pattern: str = ITEM_URL_PATTERN):
    """Whether the URL matches the unanchored item-link pattern; a missing URL is invalid."""
    return F.coalesce(X.col_of(url_col).rlike(pattern), F.lit(False))


def valid_url_filter(df: DataFrame, pattern: str = ITEM_URL_PATTERN) -> DataFrame:
    """Keep rows whose URL looks like a marketplace item link."""
    return df.filter(is_valid_url("url", pattern))


def max_title_filter(df: DataFrame, max_chars: int = MAX_TITLE_CHARS) -> DataFrame:
    """Drop rows whose cleaned title has ``max_chars`` or more characters."""
    return df.filter(F.length(X.normalize_title("title")) < max_chars)


def search_limits(search_runs: DataFrame) -> DataFrame:
    """Item limit per search ``(run_id, keyword)``; the smallest if listed twice."""
    return search_runs.groupBy("run_id", "keyword").agg(F.min("max_items").alias("max_items"))


def largest_limit(limits: DataFrame) -> int:
    """The greatest item limit of any search (a small control value)."""
    value = limits.agg(F.max("max_items")).first()[0]
    return int(value or 0)


def first_per_search(rows: DataFrame, limits: DataFrame, order, rank_fn=F.dense_rank) -> DataFrame:
    """Rows of each search within its item limit, by ``order``; searches without a limit keep all.

    The rank is bounded by the largest limit as a literal, so Spark keeps only
    that many rows of each search on every partition before the window's
    shuffle, and a search holding a large share of all rows never lands whole
    in one task.  Rows of a search without a limit each form their own window
    partition (keyed by their order columns), so they all rank first and pass,
    and the input is read once.
    """
    from pyspark.sql import Window
    search = ["run_id", "keyword"]
    bound = largest_limit(limits)
    joined = rows.join(limits, search, "left")
    solo = F.when(F.col("max_items").isNull(), F.struct(*[F.col(c) for c in order]))
    w = Window.partitionBy(*search, solo.alias("_solo")).orderBy(*order)
    ranked = joined.withColumn("_pos", rank_fn().over(w))
    kept = ranked.filter((F.col("_pos") <= max(bound, 1))
                         & (F.col("max_items").isNull() | (F.col("_pos") <= F.col("max_items"))))
    return kept.drop("_pos", "max_items")


def cap_per_search(listings: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Keep the first ``max_items`` rows of each search by ``seq``.

    Exact repeated rows share a position (dense rank over ``seq``).  Searches
    without a limit keep every row.
    """
    return first_per_search(listings, search_limits(search_runs), ["seq"]).select(listings.columns)
