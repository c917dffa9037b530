"""The listing rules written as DuckDB SQL expressions.

These restate the Column rules of ``functions.text`` in another engine, so the
jobs' results can be checked against an independent computation over the
same stored tables.
"""

from __future__ import annotations

from tradepost.functions.text import MISSING_TOKENS

# White space as Python's str.isspace sees it, spelled out for RE2.
WS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"
ITEM_PATTERN = "market.example/marketplace/item/"
RAW_COLS = ["seq", "run_id", "title", "price", "location", "url", "image_url", "scraped_at",
            "keyword", "search_location", "radius_km"]
RAW_STRINGS = [c for c in RAW_COLS if c not in ("seq", "radius_km")]


def nm(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END"


def normalized(table: str, columns: list[str], strings: list[str]) -> str:
    cols = ", ".join(f"{nm(c)} AS {c}" if c in strings else c for c in columns)
    return f"(SELECT {cols} FROM {table})"


RAW_NORM = normalized("listings_raw", RAW_COLS, RAW_STRINGS)
DETAILED_COLS = RAW_COLS + ["condition", "description"]
DETAILED_NORM = normalized("listings_detailed", DETAILED_COLS, RAW_STRINGS + ["condition", "description"])


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def title_clean(c: str) -> str:
    return f"regexp_replace({strip(c)}, '{WS}+', ' ', 'g')"


def parse_price(c: str) -> str:
    digits = f"regexp_extract(regexp_replace({c}, '[฿,THB]|{WS}', '', 'g'), '[0-9๐-๙]+', 0)"
    value = f"TRY_CAST(NULLIF(translate({digits}, '๐๑๒๓๔๕๖๗๘๙', '0123456789'), '') AS DOUBLE)"
    return f"(CASE WHEN {c} IS NULL OR {c} = 'Price Not Listed' THEN NULL ELSE {value} END)"


def price_category(p: str) -> str:
    return (f"(CASE WHEN {p} IS NULL THEN 'Unknown' WHEN {p} < 5000 THEN 'Budget (<5K)' "
            f"WHEN {p} < 15000 THEN 'Mid-Range (5K-15K)' WHEN {p} < 30000 THEN 'Premium (15K-30K)' "
            f"ELSE 'Luxury (>30K)' END)")


def phone_model(lower_title: str) -> str:
    t = lower_title
    iphone = rf"regexp_extract({t}, 'iphone\s*(\d+\s*(?:pro\s*max|pro|plus)?)', 1)"
    samsung = rf"regexp_extract({t}, '(?:galaxy\s*)?([sa]\d+)', 1)"
    return (f"(CASE WHEN {t} IS NULL THEN NULL "
            f"WHEN contains({t}, 'iphone') AND {iphone} <> '' THEN 'iPhone ' || {strip(iphone)} "
            f"WHEN (contains({t}, 'samsung') OR contains({t}, 'galaxy')) AND {samsung} <> '' "
            f"THEN 'Samsung ' || upper({samsung}) ELSE 'Other' END)")


def title_case(c: str) -> str:
    cased = r"regexp_matches(substring({s}, {i}, 1), '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]')"
    here = cased.format(s=c, i="i")
    before = cased.format(s=c, i="i - 1")
    ch = f"substring({c}, i, 1)"
    body = (f"CASE WHEN {here} AND (i = 1 OR NOT {before}) THEN upper({ch}) "
            f"WHEN {here} THEN lower({ch}) ELSE {ch} END")
    return (f"(CASE WHEN {c} IS NULL THEN NULL ELSE "
            f"array_to_string(list_transform(range(1, length({c}) + 1), lambda i: {body}), '') END)")


def coerce_ts(c: str) -> str:
    micros = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}'"
    plain = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'"
    return (f"(CASE WHEN regexp_full_match({c}, {micros}) THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%f') "
            f"WHEN regexp_full_match({c}, {plain}) THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)")


def days_since(ts: str) -> str:
    return f"CAST(floor((epoch_us({AS_OF}) - epoch_us({ts})) / 86400000000.0) AS INTEGER)"


def distinct_with_null(c: str) -> str:
    return f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))"


# The cleaning job: one row per valid URL with features and the outlier flag.
CLEAN_SQL = f"""
WITH n AS (SELECT * FROM {RAW_NORM} WHERE title IS NOT NULL AND url IS NOT NULL),
f AS (
  SELECT seq, url, title, coalesce(price, 'Price Not Listed') AS price,
         coalesce(location, 'Unknown') AS location, image_url, keyword, search_location, radius_km,
         {coerce_ts('scraped_at')} AS scraped_at
  FROM n),
g AS (
  SELECT *, {title_clean('title')} AS title_clean, {parse_price('price')} AS price_numeric,
         {title_case(strip('location'))} AS location_clean
  FROM f),
k AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq) AS rn FROM g) WHERE rn = 1),
b AS (SELECT quantile_cont(price_numeric, 0.01) AS lo, quantile_cont(price_numeric, 0.99) AS hi FROM k)
SELECT url, title, title_clean, {phone_model('lower(title_clean)')} AS phone_model, price, price_numeric,
       {price_category('price_numeric')} AS price_category,
       coalesce(price_numeric < (SELECT lo FROM b) OR price_numeric > (SELECT hi FROM b), false)
         AS is_price_outlier,
       location, location_clean, keyword, search_location, radius_km, image_url, scraped_at,
       {days_since('scraped_at')} AS days_since_scraped
FROM k
WHERE regexp_matches(url, '{ITEM_PATTERN}') AND length(title_clean) < 200
"""
