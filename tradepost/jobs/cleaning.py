"""Jobs of the cleaning steps and scalar rules over the raw listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.catalog import read_table
from tradepost.functions import text as X
from tradepost.jobs import AS_OF
from tradepost.jobs import rules_sql as R
from tradepost.operators import clean, dedup, filters


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listings_raw")


def normalize_missing(spark, base):
    """Raw listings with whole-value missing tokens in string columns turned into NULL."""
    return filters.normalize_missing(_raw(spark, base))


def cap_per_search(spark, base):
    """Raw listings within their search's item limit, by arrival order; unlimited searches keep all."""
    return filters.cap_per_search(_raw(spark, base), read_table(spark, base, "search_runs"))


def min_title_filter(spark, base):
    """Raw listings whose title is present and longer than three characters."""
    return filters.min_title_filter(_raw(spark, base))


def drop_missing_keys(spark, base):
    """Normalised raw listings that have both a title and a URL."""
    return filters.drop_missing_keys(filters.normalize_missing(_raw(spark, base)))


def fill_defaults(spark, base):
    """Normalised raw listings with missing location 'Unknown' and missing price 'Price Not Listed'."""
    return filters.fill_defaults(filters.normalize_missing(_raw(spark, base)))


def drop_incomplete_rows(spark, base):
    """Product rows with a value in every column."""
    return filters.drop_incomplete_rows(read_table(spark, base, "product_files"))


def derive_prices(spark, base):
    """Product rows with taxed and discounted prices and the processing time."""
    return filters.derive_prices(read_table(spark, base, "product_files"), AS_OF)


def valid_url_filter(spark, base):
    """Raw listings whose URL matches the marketplace item-link pattern."""
    return filters.valid_url_filter(_raw(spark, base))


def max_title_filter(spark, base):
    """Raw listings whose cleaned title is shorter than 200 characters."""
    return filters.max_title_filter(_raw(spark, base))


def flag_price_outliers(spark, base):
    """Every raw listing's parsed price and whether it lies outside the 1st-99th percentile."""
    return clean.flag_price_outliers(_raw(spark, base)).select(
        "seq", "price", "price_numeric", "is_price_outlier")


def dedup_keep_first(spark, base):
    """The earliest raw listing row per URL."""
    return dedup.dedup_keep_first(_raw(spark, base))


def dedup_keep_last(spark, base):
    """The latest detailed sighting per URL per day."""
    return dedup.dedup_keep_last(read_table(spark, base, "listings_detailed"))


def clean_listings(spark, base):
    """The clean listing table: one typed, enriched row per valid listing URL."""
    return clean.clean_listings(_raw(spark, base), AS_OF)


def cleaning_funnel(spark, base):
    """Raw rows lost at each cleaning step, and rows kept."""
    return clean.cleaning_funnel(_raw(spark, base))


def parse_price(spark, base):
    """Parsed baht price of every distinct raw price text."""
    prices = _raw(spark, base).select("price").distinct()
    return prices.select("price", X.parse_price("price").alias("price_numeric"))


def normalize_title(spark, base):
    """Trimmed, space-collapsed and lower-cased form of every distinct raw title."""
    titles = _raw(spark, base).select("title").distinct()
    clean_title = X.normalize_title("title")
    return titles.select("title", clean_title.alias("title_clean"), F.lower(clean_title).alias("title_lower"))


def titlecase_location(spark, base):
    """Trimmed, title-cased form of every distinct raw location."""
    locs = _raw(spark, base).select("location").distinct()
    return locs.select("location", X.titlecase_location("location").alias("location_clean"))


def phone_model(spark, base):
    """Phone model label of every distinct raw title."""
    titles = _raw(spark, base).select("title").distinct()
    return X.with_phone_model(titles, F.lower(X.normalize_title("title")))


def price_category(spark, base):
    """Parsed price and price band of every distinct raw price text."""
    prices = _raw(spark, base).select("price").distinct()
    numeric = X.parse_price("price")
    return prices.select("price", numeric.alias("price_numeric"),
                         X.price_category(numeric).alias("price_category"))


def coerce_timestamp(spark, base):
    """Typed scrape time of every distinct raw scrape-time text."""
    times = _raw(spark, base).select("scraped_at").distinct()
    return times.select("scraped_at", X.coerce_timestamp("scraped_at").alias("scraped_ts"))


def days_since(spark, base):
    """Whole days from each distinct scrape time to the as-of time."""
    times = _raw(spark, base).select("scraped_at").distinct()
    return times.select("scraped_at", X.days_since(X.coerce_timestamp("scraped_at"), AS_OF)
                        .alias("days_since_scraped"))


def period_keys(spark, base):
    """Run, hour and day keys and keyword slug of each search."""
    runs = read_table(spark, base, "search_runs")
    return runs.select("search_id", X.run_key("started_at").alias("run_key"),
                       X.hour_key("started_at").alias("hour_key"), X.day_key("started_at").alias("day_key"),
                       X.keyword_slug("keyword").alias("keyword_slug"))


def snapshot_date(spark, base):
    """Date encoded in each raw snapshot's object name."""
    from tradepost.sources import scans
    return scans.snapshot_dates(read_table(spark, base, "store_objects"))


# DuckDB statements computing the same results over the stored tables.

NORMALIZE_MISSING_SQL = f"SELECT * FROM {R.RAW_NORM}"
MIN_TITLE_FILTER_SQL = "SELECT * FROM listings_raw WHERE title IS NOT NULL AND length(title) > 3"
DROP_MISSING_KEYS_SQL = f"SELECT * FROM {R.RAW_NORM} WHERE title IS NOT NULL AND url IS NOT NULL"
FILL_DEFAULTS_SQL = f"""SELECT * REPLACE (coalesce(location, 'Unknown') AS location,
                              coalesce(price, 'Price Not Listed') AS price) FROM {R.RAW_NORM}"""
DROP_INCOMPLETE_ROWS_SQL = """SELECT * FROM product_files WHERE file_key IS NOT NULL AND id IS NOT NULL
  AND name IS NOT NULL AND price IS NOT NULL AND category IS NOT NULL AND timestamp IS NOT NULL"""
DERIVE_PRICES_SQL = """SELECT *, CAST(price AS DOUBLE) * CAST(1.07 AS DOUBLE) AS price_with_tax,
  CAST(price AS DOUBLE) * CAST(0.9 AS DOUBLE) AS discount_price,
  TIMESTAMP '2026-01-01 00:00:00' AS processed_at FROM product_files"""
VALID_URL_FILTER_SQL = f"SELECT * FROM listings_raw WHERE coalesce(regexp_matches(url, '{R.ITEM_PATTERN}'), false)"
MAX_TITLE_FILTER_SQL = f"SELECT * FROM listings_raw WHERE length({R.title_clean('title')}) < 200"
DEDUP_KEEP_FIRST_SQL = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq) rn
  FROM listings_raw) WHERE rn = 1"""
DEDUP_KEEP_LAST_SQL = """SELECT * EXCLUDE (rn) FROM (SELECT substr(run_id, 1, 8) AS day, *,
  row_number() OVER (PARTITION BY substr(run_id, 1, 8), url ORDER BY seq DESC) rn FROM listings_detailed) WHERE rn = 1"""
CAP_PER_SEARCH_SQL = """WITH lim AS (SELECT run_id, keyword, min(max_items) AS max_items FROM search_runs GROUP BY 1, 2)
SELECT l.* EXCLUDE (pos) FROM (SELECT r.*, dense_rank() OVER (PARTITION BY run_id, keyword ORDER BY seq) AS pos
                 FROM listings_raw r) l
LEFT JOIN lim ON l.run_id = lim.run_id AND l.keyword = lim.keyword
WHERE lim.max_items IS NULL OR l.pos <= lim.max_items"""
PARSE_PRICE_SQL = f"SELECT price, {R.parse_price('price')} AS price_numeric FROM (SELECT DISTINCT price FROM listings_raw)"
PRICE_CATEGORY_SQL = f"""SELECT price, p AS price_numeric, {R.price_category('p')} AS price_category
  FROM (SELECT price, {R.parse_price('price')} AS p FROM (SELECT DISTINCT price FROM listings_raw))"""
NORMALIZE_TITLE_SQL = f"""SELECT title, {R.title_clean('title')} AS title_clean, lower({R.title_clean('title')}) AS title_lower
  FROM (SELECT DISTINCT title FROM listings_raw)"""
TITLECASE_LOCATION_SQL = f"""SELECT location, {R.title_case(R.strip('location'))} AS location_clean
  FROM (SELECT DISTINCT location FROM listings_raw)"""
PHONE_MODEL_SQL = f"""SELECT title, {R.phone_model('lower(' + R.title_clean('title') + ')')} AS phone_model
  FROM (SELECT DISTINCT title FROM listings_raw)"""
COERCE_TIMESTAMP_SQL = f"""SELECT scraped_at, {R.coerce_ts('scraped_at')} AS scraped_ts
  FROM (SELECT DISTINCT scraped_at FROM listings_raw)"""
DAYS_SINCE_SQL = f"""SELECT scraped_at, {R.days_since(R.coerce_ts('scraped_at'))} AS days_since_scraped
  FROM (SELECT DISTINCT scraped_at FROM listings_raw)"""
PERIOD_KEYS_SQL = """SELECT search_id, strftime(started_at, '%Y%m%d_%H%M%S') AS run_key,
  strftime(started_at, '%Y%m%d_%H') AS hour_key, strftime(started_at, '%Y%m%d') AS day_key,
  replace(keyword, ' ', '_') AS keyword_slug FROM search_runs"""
SNAPSHOT_DATE_SQL = r"""SELECT key, CASE WHEN contains(name, 'marketplace_raw_')
    AND regexp_full_match(substr(replace(replace(name, 'marketplace_raw_', ''), '.csv', ''), 1, 8), '[0-9]{8}')
  THEN CAST(try_strptime(substr(replace(replace(name, 'marketplace_raw_', ''), '.csv', ''), 1, 8), '%Y%m%d') AS DATE)
  END AS file_date
FROM (SELECT key, regexp_extract(key, '[^/]*$', 0) AS name FROM store_objects
      WHERE bucket = 'marketplace-data' AND starts_with(key, 'raw/'))"""
CLEAN_LISTINGS_SQL = R.CLEAN_SQL
FLAG_PRICE_OUTLIERS_SQL = f"""WITH p AS (SELECT seq, price, {R.parse_price('price')} AS price_numeric FROM listings_raw),
b AS (SELECT quantile_cont(price_numeric, 0.01) lo, quantile_cont(price_numeric, 0.99) hi FROM p)
SELECT seq, price, price_numeric,
  coalesce(price_numeric < (SELECT lo FROM b) OR price_numeric > (SELECT hi FROM b), false) AS is_price_outlier FROM p"""
CLEANING_FUNNEL_SQL = f"""WITH n AS (SELECT * FROM {R.RAW_NORM}),
k AS (SELECT url, count(*) AS c, arg_min(title, seq) AS first_title FROM n
      WHERE title IS NOT NULL AND url IS NOT NULL GROUP BY url),
v AS (SELECT c, CASE WHEN NOT coalesce(regexp_matches(url, '{R.ITEM_PATTERN}'), false) THEN 'invalid_url'
                     WHEN length({R.title_clean('first_title')}) >= 200 THEN 'long_title' ELSE 'kept' END AS reason FROM k),
t AS (SELECT 'missing_key' AS reason, count(*) AS rows FROM n WHERE title IS NULL OR url IS NULL
      UNION ALL SELECT 'duplicate_url', coalesce(sum(c - 1), 0) FROM v
      UNION ALL SELECT r, (SELECT count(*) FROM v WHERE reason = r) FROM (VALUES ('invalid_url'), ('long_title'), ('kept')) AS x(r))
SELECT reason, CAST(rows AS BIGINT) AS rows FROM t"""
