"""The listing cleaning job and its step-by-step funnel.

Order of the steps matters and is kept: missing tokens are normalised, rows
without a title or URL dropped, defaults filled, typed and derived columns
added, the first row per URL kept, price bounds taken over those rows, and only
then the URL and title-length filters applied, so rejected rows still move the
outlier bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepost.functions import text as X
from tradepost.operators import dedup, filters
from tradepost.schemas import CLEAN_COLUMNS

LOW_QUANTILE = 0.01
HIGH_QUANTILE = 0.99


def with_features(df: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Typed and derived columns of a normalised, filled listing frame."""
    title_clean = X.normalize_title("title")
    price_numeric = X.parse_price("price")
    scraped = X.coerce_timestamp("scraped_at")
    staged = df.withColumns({
        "scraped_at": scraped,
        "price_numeric": price_numeric,
        "title_clean": title_clean,
        "location_clean": X.titlecase_location("location"),
    })
    return X.with_phone_model(staged, F.lower("title_clean")).withColumns({
        "price_category": X.price_category("price_numeric"),
        "days_since_scraped": X.days_since("scraped_at", as_of),
    })


def price_bounds(df: DataFrame, price: str = "price_numeric",
                 low: float = LOW_QUANTILE, high: float = HIGH_QUANTILE) -> Column:
    """Exact interpolated quantiles of ``price`` over ``df`` as a scalar subquery.

    ``percentile`` keeps one counter per distinct price, which suits whole-baht
    prices; the partial aggregates merge into one small map.
    """
    return df.agg(F.percentile(price, F.array(F.lit(low), F.lit(high))).alias("b")).scalar()


def outlier_flag(price: Column, bounds: Column) -> Column:
    """True when the price lies strictly outside the bounds; a missing price is not an outlier."""
    lo, hi = F.get(bounds, 0), F.get(bounds, 1)
    return F.coalesce((price < lo) | (price > hi), F.lit(False))


def flag_price_outliers(df: DataFrame, low: float = LOW_QUANTILE,
                        high: float = HIGH_QUANTILE) -> DataFrame:
    """Add ``price_numeric`` and ``is_price_outlier`` over all rows; rows are kept."""
    priced = df.withColumn("price_numeric", X.parse_price("price"))
    bounds = price_bounds(priced, low=low, high=high)
    return priced.withColumn("is_price_outlier", outlier_flag(F.col("price_numeric"), bounds))


def clean_listings(raw: DataFrame, as_of: dt.datetime,
                   url_pattern: str = filters.ITEM_URL_PATTERN,
                   max_title: int = filters.MAX_TITLE_CHARS) -> DataFrame:
    """One typed, enriched row per valid listing URL (16 columns).

    Columns are derived after deduplication, for the surviving rows only.
    """
    rows = filters.drop_missing_keys(filters.normalize_missing(raw))
    kept = with_features(filters.fill_defaults(dedup.dedup_keep_first(rows)), as_of)
    # The bounds need only the first price per URL: a narrow second reduction
    # shuffles three columns instead of the whole row.
    first_prices = (rows.groupBy("url").agg(F.min(F.struct("seq", "price")).alias("f"))
                    .select(X.parse_price("f.price").alias("price_numeric")))
    bounds = price_bounds(first_prices)
    flagged = kept.withColumn("is_price_outlier", outlier_flag(F.col("price_numeric"), bounds))
    valid = flagged.filter(filters.is_valid_url("url", url_pattern)
                           & (F.length("title_clean") < max_title))
    return valid.select(CLEAN_COLUMNS)


FUNNEL_REASONS = ["missing_key", "duplicate_url", "invalid_url", "long_title", "kept"]


def cleaning_funnel(raw: DataFrame, url_pattern: str = filters.ITEM_URL_PATTERN,
                    max_title: int = filters.MAX_TITLE_CHARS) -> DataFrame:
    """Rows lost at each cleaning step, in step order; the counts sum to the input.

    Rows are grouped once by URL (rows missing a key share one group); each
    group then contributes its first-failing reason, so the counts come from
    two aggregations and no second pass over the rows.
    """
    rows = filters.normalize_missing(raw)
    has_keys = F.col("title").isNotNull() & F.col("url").isNotNull()
    per_url = (rows.groupBy(F.when(has_keys, F.col("url")).alias("url"), has_keys.alias("keyed"))
               .agg(F.count("*").alias("n"), F.min(F.struct("seq", "title")).alias("first")))
    title_clean = X.normalize_title(F.col("first.title"))
    first_reason = (F.when(~filters.is_valid_url("url", url_pattern), F.lit("invalid_url"))
                    .when(F.length(title_clean) >= max_title, F.lit("long_title"))
                    .otherwise(F.lit("kept")))
    keyed = F.col("keyed")
    totals = per_url.agg(
        F.sum(F.when(~keyed, F.col("n")).otherwise(0)).alias("missing_key"),
        F.sum(F.when(keyed, F.col("n") - 1).otherwise(0)).alias("duplicate_url"),
        *[F.count_if(keyed & (first_reason == r)).alias(r) for r in ("invalid_url", "long_title", "kept")])
    reasons = F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("rows"))
        for r in FUNNEL_REASONS]))
    return totals.select(reasons.alias("r")).select("r.reason", "r.rows")
