"""Jobs profiling raw runs, detailed sightings and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradepost.catalog import read_table, table_path
from tradepost.jobs import AS_OF
from tradepost.jobs import rules_sql as R
from tradepost.operators import clean, profile, quality, searches
from tradepost.plans import flows
from tradepost.session import fresh_dir


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listings_raw")


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return clean.clean_listings(_raw(spark, base), AS_OF)


def null_profile(spark, base):
    """Missing values per column for every raw run."""
    return profile.null_profile(_raw(spark, base))


def duplicate_count(spark, base):
    """Rows beyond the first per URL for every raw run."""
    return profile.duplicate_count(_raw(spark, base))


def price_quantiles(spark, base):
    """Exact 1st and 99th percentile of parsed prices per keyword."""
    return profile.price_quantiles(_raw(spark, base))


def price_quantiles_approx(spark, base):
    """Sketch-based 1st and 99th percentile of parsed prices per keyword."""
    return profile.price_quantiles_approx(_raw(spark, base))


def price_stats(spark, base):
    """Count, mean, median, standard deviation, minimum and maximum of parsed prices per keyword."""
    return profile.price_stats(_raw(spark, base))


def value_distribution(spark, base):
    """Count and share of clean listings per phone model, price band and location."""
    return profile.value_distribution(_clean(spark, base))


def completeness(spark, base):
    """Percent of clean listings with a title, a price and a location."""
    return profile.completeness(_clean(spark, base))


def outlier_rate(spark, base):
    """Count and percent of clean listings flagged as price outliers."""
    return profile.outlier_rate(_clean(spark, base))


def distinct_models(spark, base):
    """Number of distinct phone models among clean listings."""
    return profile.distinct_models(_clean(spark, base))


def distinct_values(spark, base):
    """Distinct locations of each raw run in first-seen order."""
    return profile.distinct_values(_raw(spark, base)).select("run_id", "location", "first_seq", "ord")


def keyword_yield(spark, base):
    """Rows each search collected, and each run's distinct URLs."""
    return profile.keyword_yield(read_table(spark, base, "search_runs"), _raw(spark, base))


def detail_coverage(spark, base):
    """Rows with a condition and with a description per detailed run."""
    return profile.detail_coverage(read_table(spark, base, "listings_detailed"))


def raw_price_range(spark, base):
    """Text and numeric price range of each raw run."""
    return profile.raw_price_range(_raw(spark, base))


def top_values(spark, base):
    """Most frequent phone models and locations among clean listings."""
    return profile.top_values(_clean(spark, base))


def first_n_per_group(spark, base):
    """First five locations of each raw run and first ten keys of each storage bucket."""
    return profile.first_n_per_group(_raw(spark, base), read_table(spark, base, "store_objects"))


def model_band_summary(spark, base):
    """Listings, median price and outliers per phone model and price band."""
    return profile.model_band_summary(_clean(spark, base))


def daily_model_prices(spark, base):
    """Listings and median asking price per phone model per day."""
    return profile.daily_model_prices(_raw(spark, base))


def cross_keyword_overlap(spark, base):
    """Listings found by several keywords of one run, and the keyword that keeps them."""
    return profile.cross_keyword_overlap(_raw(spark, base), read_table(spark, base, "search_runs"))


def run_quality_scorecard(spark, base):
    """Row count, missing fields, repeated URLs and unparsable texts per raw run."""
    return profile.run_quality_scorecard(_raw(spark, base))


def distinct_listings_approx(spark, base):
    """Estimated distinct listing URLs per day."""
    return profile.distinct_listings_approx(_raw(spark, base))


def listing_lifecycle(spark, base):
    """First and last run, sightings, days seen and distinct prices per tracked listing."""
    return profile.listing_lifecycle(read_table(spark, base, "listings_detailed"))


def listing_price_changes(spark, base):
    """Every detailed sighting whose price text differs from the listing's previous one."""
    return profile.listing_price_changes(read_table(spark, base, "listings_detailed"))


def price_drops(spark, base):
    """Listings whose latest asking price is below their first, with the drop."""
    return profile.price_drops(read_table(spark, base, "listings_detailed"))


def keyword_plan(spark, base):
    """Search keywords in the order in which each adds the most listings to those before it."""
    return searches.keyword_plan(*[read_table(spark, base, t) for t in ("search_runs", "listings_raw", "listings_detailed")])


def search_fill_rate(spark, base):
    """Searches, failures, items and share of the item limit filled, per flow and keyword."""
    return profile.search_fill_rate(read_table(spark, base, "search_runs"), _raw(spark, base))


def batch_gate(spark, base):
    """Pass, fail or skip verdict of every scrape run."""
    return quality.batch_gate(read_table(spark, base, "search_runs"), _raw(spark, base))


def contract_check(spark, base):
    """The clean table's contract checks: rows, required columns and their types."""
    return quality.contract_check(_clean(spark, base))


def quality_report(spark, base):
    """One-row cleaning report over the raw listings and the clean table."""
    raw = _raw(spark, base)
    return quality.quality_report(raw, clean.clean_listings(raw, AS_OF))


def verification_report(spark, base):
    """One-row verification report of the clean table."""
    return quality.verification_report(_clean(spark, base), AS_OF)


def run_summary(spark, base):
    """One row per scrape run: flow, keywords, search outcomes, rows, URLs and first locations."""
    return flows.run_summary(spark, read_table(spark, base, "search_runs"), _raw(spark, base),
                             fresh_dir(spark, "run_summary"), table_path(base, "listings_raw"))


# DuckDB statements computing the same results over the stored tables.
_PROFILED = ["seq", "title", "price", "location", "url", "image_url", "scraped_at", "keyword",
             "search_location", "radius_km"]
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT run_id, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing "
    f"FROM {R.RAW_NORM} GROUP BY run_id" for c in _PROFILED)
DUPLICATE_COUNT_SQL = f"""SELECT run_id, count(*) AS rows, count(*) - {R.distinct_with_null('url')} AS duplicates
  FROM listings_raw GROUP BY run_id"""
PRICE_QUANTILES_SQL = f"""SELECT keyword, quantile_cont(p, 0.01) AS p1, quantile_cont(p, 0.99) AS p99
  FROM (SELECT keyword, {R.parse_price('price')} AS p FROM listings_raw) GROUP BY keyword"""
PRICE_STATS_SQL = f"""SELECT keyword, count(p) AS n, avg(p) AS mean, median(p) AS median, stddev_samp(p) AS stddev,
  min(p) AS min, max(p) AS max FROM (SELECT keyword, {R.parse_price('price')} AS p FROM listings_raw) GROUP BY keyword"""
DETAIL_COVERAGE_SQL = f"""SELECT run_id, count(*) AS rows, count(condition) AS with_condition,
  count(description) AS with_description FROM {R.DETAILED_NORM} GROUP BY run_id"""
RAW_PRICE_RANGE_SQL = f"""SELECT run_id, min(price) AS min_text, max(price) AS max_text,
  min({R.parse_price('price')}) AS min_value, max({R.parse_price('price')}) AS max_value
  FROM {R.RAW_NORM} GROUP BY run_id"""
DISTINCT_VALUES_SQL = f"""SELECT run_id, location, first_seq,
  CAST(row_number() OVER (PARTITION BY run_id ORDER BY first_seq, location) AS INTEGER) AS ord
  FROM (SELECT run_id, location, min(seq) AS first_seq FROM {R.RAW_NORM} WHERE location IS NOT NULL GROUP BY 1, 2)"""
KEYWORD_YIELD_SQL = f"""SELECT s.search_id, s.run_id, s.keyword, coalesce(y.items, 0) AS items,
  coalesce(u.run_unique, 0) AS run_unique
FROM search_runs s
LEFT JOIN (SELECT run_id, keyword, count(*) AS items FROM listings_raw GROUP BY 1, 2) y
  ON s.run_id = y.run_id AND s.keyword = y.keyword
LEFT JOIN (SELECT run_id, {R.distinct_with_null('url')} AS run_unique FROM listings_raw GROUP BY 1) u
  ON s.run_id = u.run_id"""
RUN_QUALITY_SCORECARD_SQL = f"""SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE title IS NULL) AS missing_title,
  count(*) FILTER (WHERE price IS NULL) AS missing_price, count(*) - {R.distinct_with_null('url')} AS duplicate_urls,
  count(*) FILTER (WHERE price IS NOT NULL AND price <> 'Price Not Listed' AND {R.parse_price('price')} IS NULL) AS bad_price,
  count(*) FILTER (WHERE scraped_at IS NOT NULL AND {R.coerce_ts('scraped_at')} IS NULL) AS bad_time
FROM {R.RAW_NORM} GROUP BY run_id"""
LISTING_LIFECYCLE_SQL = f"""SELECT url, min(run_id) AS first_run, max(run_id) AS last_run, count(*) AS sightings,
  count(DISTINCT substr(run_id, 1, 8)) AS days_seen, count(DISTINCT price) AS distinct_prices
FROM {R.DETAILED_NORM} WHERE url IS NOT NULL GROUP BY url"""
LISTING_PRICE_CHANGES_SQL = f"""SELECT url, run_id, seq, prev AS old_price, price AS new_price FROM (
  SELECT url, run_id, seq, price, lag(price) OVER w AS prev, row_number() OVER w AS rn
  FROM {R.DETAILED_NORM} WHERE url IS NOT NULL WINDOW w AS (PARTITION BY url ORDER BY run_id, seq))
WHERE rn > 1 AND prev IS DISTINCT FROM price"""
CROSS_KEYWORD_OVERLAP_SQL = """WITH r AS (SELECT run_id, keyword, min(keyword_rank) AS keyword_rank FROM search_runs GROUP BY 1, 2)
SELECT l.run_id, l.url, count(DISTINCT l.keyword) AS keywords, arg_min(l.keyword, (r.keyword_rank, l.seq, l.keyword)) AS kept_keyword
FROM listings_raw l JOIN r ON l.run_id = r.run_id AND l.keyword = r.keyword
WHERE l.url IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT l.keyword) >= 2"""
DAILY_MODEL_PRICES_SQL = f"""WITH k AS (SELECT * EXCLUDE (rn) FROM (
    SELECT substr(run_id, 1, 8) AS day, url, title, price,
           row_number() OVER (PARTITION BY substr(run_id, 1, 8), url ORDER BY seq) rn
    FROM listings_raw WHERE url IS NOT NULL) WHERE rn = 1),
m AS (SELECT day, {R.phone_model('lower(' + R.title_clean('title') + ')')} AS phone_model,
             {R.parse_price('price')} AS p FROM k)
SELECT day, phone_model, count(*) AS listings, count(p) AS priced, median(p) AS median_price FROM m GROUP BY 1, 2"""
BATCH_GATE_SQL = f"""WITH s AS (SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE title IS NULL) AS missing_titles,
    count(*) - {R.distinct_with_null('url')} AS duplicate_urls FROM {R.RAW_NORM} GROUP BY run_id),
r AS (SELECT DISTINCT run_id FROM search_runs)
SELECT r.run_id,
  CASE WHEN coalesce(s.rows, 0) = 0 THEN 'skip' WHEN s.rows < 3 THEN 'fail'
       WHEN s.missing_titles > s.rows / 2 THEN 'fail' ELSE 'pass' END AS verdict,
  coalesce(s.rows, 0) AS rows, coalesce(s.missing_titles, 0) AS missing_titles,
  coalesce(s.duplicate_urls, 0) AS duplicate_urls
FROM r LEFT JOIN s ON r.run_id = s.run_id"""
FIRST_N_PER_GROUP_SQL = f"""SELECT 'run_location' AS kind, run_id AS grp, ord, location AS value
  FROM ({DISTINCT_VALUES_SQL}) WHERE ord <= 5
UNION ALL
SELECT 'bucket_key', bucket, CAST(ord AS INTEGER), key FROM (
  SELECT bucket, key, row_number() OVER (PARTITION BY bucket ORDER BY key) AS ord FROM store_objects) WHERE ord <= 10"""
_CLEAN = f"({R.CLEAN_SQL})"
VALUE_DISTRIBUTION_SQL = f"""WITH c AS {_CLEAN}, t AS (SELECT count(*) AS total FROM c),
v AS (SELECT 'phone_model' AS dimension, phone_model AS value FROM c
      UNION ALL SELECT 'price_category', price_category FROM c
      UNION ALL SELECT 'location_clean', location_clean FROM c)
SELECT dimension, value, count(*) AS n, count(*) / (SELECT total FROM t) AS share
FROM v WHERE value IS NOT NULL GROUP BY 1, 2"""
COMPLETENESS_SQL = f"""SELECT count(*) AS rows, 100.0 * count(title) / NULLIF(count(*), 0) AS title_pct,
  100.0 * count(price_numeric) / NULLIF(count(*), 0) AS price_pct,
  100.0 * count(location) / NULLIF(count(*), 0) AS location_pct FROM {_CLEAN}"""
OUTLIER_RATE_SQL = f"""SELECT count(*) AS rows, count(*) FILTER (WHERE is_price_outlier) AS outliers,
  100.0 * count(*) FILTER (WHERE is_price_outlier) / NULLIF(count(*), 0) AS outlier_pct FROM {_CLEAN}"""
DISTINCT_MODELS_SQL = f"SELECT count(DISTINCT phone_model) AS unique_models FROM {_CLEAN}"
MODEL_BAND_SUMMARY_SQL = f"""SELECT phone_model, price_category, count(*) AS listings, median(price_numeric) AS median_price,
  count(*) FILTER (WHERE is_price_outlier) AS outliers FROM {_CLEAN} GROUP BY 1, 2"""
TOP_VALUES_SQL = f"""WITH c AS {_CLEAN},
v AS (SELECT 'phone_model' AS dimension, phone_model AS value FROM c UNION ALL
      SELECT 'location_clean', location_clean FROM c),
n AS (SELECT dimension, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY n DESC, value) AS INTEGER) AS rank FROM n)
SELECT dimension, rank, value, n FROM r
WHERE (dimension = 'phone_model' AND rank <= 10) OR (dimension = 'location_clean' AND rank <= 5)"""
QUALITY_REPORT_SQL = f"""SELECT (SELECT count(*) FROM listings_raw) AS initial_rows, count(*) AS final_rows,
  (SELECT count(*) FROM listings_raw) - count(*) AS rows_removed,
  count(*) FILTER (WHERE price_numeric IS NULL) AS missing_prices,
  count(*) FILTER (WHERE is_price_outlier) AS price_outliers, count(DISTINCT phone_model) AS unique_models,
  min(price_numeric) AS price_range__min, max(price_numeric) AS price_range__max,
  avg(price_numeric) AS price_range__mean, median(price_numeric) AS price_range__median FROM {_CLEAN}"""
RUN_SUMMARY_SQL = f"""WITH dv AS ({DISTINCT_VALUES_SQL}),
runs AS (SELECT run_id, min(flow) AS flow, list(keyword ORDER BY keyword_rank, search_id) AS keywords,
    count(*) AS searches, count(*) FILTER (WHERE status IS NULL OR status <> 'success') AS failed_searches
  FROM search_runs GROUP BY run_id),
cnt AS (SELECT run_id, count(*) AS rows, count(DISTINCT url) AS unique_urls FROM listings_raw GROUP BY run_id),
loc AS (SELECT run_id, list(location ORDER BY ord) AS locations FROM dv WHERE ord <= 5 GROUP BY run_id)
SELECT runs.run_id, flow, keywords, searches, failed_searches, coalesce(rows, 0) AS rows,
  coalesce(unique_urls, 0) AS unique_urls, coalesce(locations, []) AS locations
FROM runs LEFT JOIN cnt ON runs.run_id = cnt.run_id LEFT JOIN loc ON runs.run_id = loc.run_id"""
PRICE_DROPS_SQL = f"""WITH p AS (SELECT url, run_id, seq, {R.parse_price('price')} AS pn FROM {R.DETAILED_NORM}
  WHERE url IS NOT NULL),
e AS (SELECT url, arg_min(run_id, (run_id, seq)) AS first_run, arg_max(run_id, (run_id, seq)) AS last_run,
    arg_min(pn, (run_id, seq)) AS first_price, arg_max(pn, (run_id, seq)) AS last_price
  FROM p WHERE pn IS NOT NULL GROUP BY url)
SELECT url, first_run, last_run, first_price, last_price, first_price - last_price AS drop,
  100.0 * (first_price - last_price) / first_price AS drop_pct FROM e WHERE last_price < first_price"""
SEARCH_FILL_RATE_SQL = """WITH y AS (SELECT run_id, keyword, count(*) AS items FROM listings_raw GROUP BY 1, 2)
SELECT flow, s.keyword, count(*) AS searches, count(*) FILTER (WHERE status IS NULL OR status <> 'success')
    AS failed_searches, CAST(coalesce(sum(items), 0) AS BIGINT) AS items, CAST(sum(max_items) AS BIGINT) AS capacity,
  coalesce(sum(items), 0) / sum(max_items) AS fill_rate
FROM search_runs s LEFT JOIN y ON s.run_id = y.run_id AND s.keyword = y.keyword GROUP BY 1, 2"""
_CLEAN_NAMES = ", ".join(f"'{c}'" for c in ["url", "title", "title_clean", "phone_model", "price", "price_numeric",
                                             "price_category", "is_price_outlier", "location", "location_clean",
                                             "keyword", "search_location", "radius_km", "image_url", "scraped_at",
                                             "days_since_scraped"])
VERIFICATION_REPORT_SQL = f"""WITH c AS {_CLEAN},
m AS (SELECT phone_model, count(*) AS n FROM c WHERE phone_model IS NOT NULL GROUP BY 1)
SELECT TIMESTAMP '2026-01-01 00:00:00' AS checked_at, count(*) AS total_rows, [{_CLEAN_NAMES}] AS columns,
  count(price_numeric) AS price__n, avg(price_numeric) AS price__mean, median(price_numeric) AS price__median,
  stddev_samp(price_numeric) AS price__stddev, min(price_numeric) AS price__min, max(price_numeric) AS price__max,
  (SELECT map_from_entries(list({{'k': phone_model, 'v': n}})) FROM m) AS models,
  100.0 * count(title) / NULLIF(count(*), 0) AS completeness__title_pct,
  100.0 * count(price_numeric) / NULLIF(count(*), 0) AS completeness__price_pct,
  100.0 * count(location) / NULLIF(count(*), 0) AS completeness__location_pct
FROM c"""
