"""Declared schemas of the listing tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = ["seq", "run_id", "title", "price", "location", "url", "image_url",
               "scraped_at", "keyword", "search_location", "radius_km"]

LISTINGS_RAW = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("scraped_at", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("search_location", T.StringType()),
    T.StructField("radius_km", T.IntegerType()),
])

DETAILED_COLUMNS = RAW_COLUMNS + ["condition", "description"]

LISTINGS_DETAILED = T.StructType(LISTINGS_RAW.fields + [
    T.StructField("condition", T.StringType()),
    T.StructField("description", T.StringType()),
])

CLEAN_COLUMNS = ["url", "title", "title_clean", "phone_model", "price", "price_numeric",
                 "price_category", "is_price_outlier", "location", "location_clean",
                 "keyword", "search_location", "radius_km", "image_url", "scraped_at",
                 "days_since_scraped"]

LISTINGS_CLEAN = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("title_clean", T.StringType()),
    T.StructField("phone_model", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("price_numeric", T.DoubleType()),
    T.StructField("price_category", T.StringType()),
    T.StructField("is_price_outlier", T.BooleanType()),
    T.StructField("location", T.StringType()),
    T.StructField("location_clean", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("search_location", T.StringType()),
    T.StructField("radius_km", T.IntegerType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
    T.StructField("days_since_scraped", T.IntegerType()),
])

# The warehouse keeps prices as exact decimals and adds a serial id and the insert time.
WAREHOUSE = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField("price_numeric", T.DecimalType(10, 2)) if f.name == "price_numeric" else f
       for f in LISTINGS_CLEAN.fields]
    + [T.StructField("created_at", T.TimestampNTZType())])

# Greatest text lengths the warehouse table accepts; other texts are unbounded.
WAREHOUSE_WIDTHS = {"phone_model": 50, "price": 50, "price_category": 50, "location_clean": 100,
                    "keyword": 100, "search_location": 100}

# Columns that a known listing takes from its newest clean row.
WAREHOUSE_UPDATES = ["price_numeric", "scraped_at"]

PRODUCT_COLUMNS = ["file_key", "id", "name", "price", "category", "timestamp"]

PRODUCT_FILES = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# Fields compared when a new sighting of a listing meets the stored row.
COMPARED_FIELDS = ["title", "price", "location", "condition", "description", "image_url"]
