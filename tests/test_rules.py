"""Scalar listing rules on hand-made edge values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradepost.functions import text as X


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_price(spark):
    cases = {"฿12,500": 12500.0, "THB 9,900": 9900.0, "฿1,299.50": 1299.0, "฿5,000 - ฿6,000": 5000.0,
             "12.5K": 12.0, "-฿500": 500.0, "฿0": 0.0, "฿๑๒๓": 123.0, "฿12,000฿15,000": 1200015000.0,
             "Free": None, "Price Not Listed": None, None: None, "฿ 9,900": 9900.0}
    assert one_col(spark, list(cases), X.parse_price) == list(cases.values())


def test_normalize_title_matches_python(spark):
    values = ["\tiPhone  13 Pro ", "  a　b\x1cc  ", "ไอโฟน   13", "", "x"]
    expected = [" ".join(v.split()) for v in values]
    assert one_col(spark, values, X.normalize_title) == expected


def test_title_case_matches_python(spark):
    values = ["BANGKOK, THAILAND", "chiang-mai,th", "o'neil 2nd", "กรุงเทพbangkok", "  padded  ", "ÉCOLE élan"]
    assert one_col(spark, values, X.titlecase_location) == [v.strip().title() for v in values]


def test_phone_model(spark):
    cases = {"iphone 13 pro max 256gb": "iPhone 13 pro max", "iphone13promax": "iPhone 13promax",
             "iphone 13 mini": "iPhone 13", "samsung galaxy s23 ultra": "Samsung S23",
             "samsung tabs8": "Samsung S8", "iphone case for galaxy s21": "Samsung S21",
             "iphone xr": "Other", "samsung note 20": "Other", None: None}
    assert one_col(spark, list(cases), X.phone_model) == list(cases.values())


def test_price_bands(spark):
    values = [4999.0, 5000.0, 14999.0, 15000.0, 29999.0, 30000.0, None]
    expected = ["Budget (<5K)", "Mid-Range (5K-15K)", "Mid-Range (5K-15K)", "Premium (15K-30K)",
                "Premium (15K-30K)", "Luxury (>30K)", "Unknown"]
    assert one_col(spark, values, X.price_category, "double") == expected


def test_coerce_timestamp(spark):
    values = ["2025-11-22T09:00:00.123456", "2025-11-22 09:00:00", "junk", "", None,
              "2025-02-30 10:00:00", "2025-11-22T09:00:00"]
    got = one_col(spark, values, X.coerce_timestamp)
    assert got[:2] == [dt.datetime(2025, 11, 22, 9, 0, 0, 123456), dt.datetime(2025, 11, 22, 9)]
    assert got[2:] == [None] * 5


def test_days_since_floors(spark):
    as_of = dt.datetime(2025, 11, 23, 9)
    values = ["2025-11-22 10:00:00", "2025-11-22 09:00:00", "2025-11-23 10:00:00"]
    assert one_col(spark, values, lambda c: X.days_since(X.coerce_timestamp(c), as_of)) == [0, 1, -1]


def test_snapshot_file_date(spark):
    values = ["raw/marketplace_raw_20251201_235959.csv", "raw/marketplace_raw_20251341_000000.csv",
              "raw/latest_marketplace_raw.csv", "raw/tmp/upload.part"]
    assert one_col(spark, values, X.snapshot_file_date) == [dt.date(2025, 12, 1), None, None, None]


def test_missing_tokens(spark):
    assert one_col(spark, ["N/A", "n/a", "", "NaN", "None", "ok", " N/A"], X.null_if_missing) == \
        [None, None, None, None, None, "ok", " N/A"]


def test_canonical_url(spark):
    values = ["/marketplace/item/1/?ref=x", "https://www.market.example/marketplace/item/2/#frag",
              "/marketplace/item/3/#a?b"]
    assert one_col(spark, values, X.canonical_url) == [
        "https://www.market.example/marketplace/item/1/",
        "https://www.market.example/marketplace/item/2/#frag",
        "https://www.market.example/marketplace/item/3/#a"]
