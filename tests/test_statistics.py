"""Quantiles, outlier flags, gates and retention on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradepost.operators import clean, profile
from tradepost.sources import scans

PRICES = [100, 4999, 5000, 14999, 15000, 29999, 30000, 999999]


def raw_rows(spark, prices, keyword="k"):
    rows = [(i, "20251101_090000", f"title {i}", None if p is None else f"฿{p:,}", "x",
             f"https://www.market.example/marketplace/item/{i}/", None, "2025-11-01 09:00:00",
             keyword, "bangkok", 20) for i, p in enumerate(prices)]
    schema = ("seq bigint, run_id string, title string, price string, location string, url string, "
              "image_url string, scraped_at string, keyword string, search_location string, radius_km int")
    return spark.createDataFrame(rows, schema)


def test_quantiles_and_stats(spark):
    q = profile.price_quantiles(raw_rows(spark, PRICES)).first()
    assert q.p1 == pytest.approx(442.93) and q.p99 == pytest.approx(932099.07)
    s = profile.price_stats(raw_rows(spark, PRICES)).first()
    assert (s.n, s.mean, s.median) == (8, 137512.0, 14999.5)
    assert s.stddev == pytest.approx(348675.3522, abs=1e-4)


def test_outliers_are_the_extremes(spark):
    flagged = clean.flag_price_outliers(raw_rows(spark, PRICES)).filter("is_price_outlier")
    assert sorted(r.price_numeric for r in flagged.collect()) == [100.0, 999999.0]


@pytest.mark.parametrize("prices", [[5000], [7000, 7000, 7000], [None, None], []])
def test_no_outliers_without_spread(spark, prices):
    flagged = clean.flag_price_outliers(raw_rows(spark, prices)).filter("is_price_outlier").count()
    assert flagged == 0


def test_stats_without_prices(spark):
    s = profile.price_stats(raw_rows(spark, [None, None])).first()
    assert s.n == 0 and s.mean is None and s.median is None and s.stddev is None


def test_single_price_has_no_stddev(spark):
    assert profile.price_stats(raw_rows(spark, [900])).first().stddev is None


def test_retention(spark):
    keys = ["raw/marketplace_raw_20251201_235959.csv", "raw/marketplace_raw_20251202_000000.csv",
            "raw/marketplace_raw_2025xx01.csv", "daily/marketplace_raw_20240101_000000.csv"]
    objects = spark.createDataFrame([(k, "marketplace-data") for k in keys], "key string, bucket string")
    got = {r.key: r.verdict for r in scans.retention_verdicts(objects, dt.datetime(2025, 12, 31, 6)).collect()}
    assert got == {keys[0]: "expire", keys[1]: "keep", keys[2]: "keep"}


def test_cleaning_funnel_accounts_for_every_row(spark, root):
    import os
    from tradepost.catalog import read_table
    raw = read_table(spark, os.path.join(root, "odd"), "listings_raw")
    funnel = {r.reason: r.rows for r in clean.cleaning_funnel(raw).collect()}
    assert list(funnel) == clean.FUNNEL_REASONS
    assert sum(funnel.values()) == raw.count()
    assert funnel["kept"] == clean.clean_listings(raw, dt.datetime(2026, 1, 1)).count()


def test_union_positions_across_seq_ranges(spark):
    from tradepost.operators import dedup
    # Made-up rows: one run over three keywords with copies and seq gaps wider than a range.
    listings = spark.createDataFrame(
        [(s, "r", k) for s, k in [(5, "b"), (5, "b"), (1, "a"), (900, "a"), (40, "b"), (7, "c"), (3, "c")]],
        "seq bigint, run_id string, keyword string")
    runs = spark.createDataFrame([("r", "a", 0), ("r", "b", 1), ("r", "c", 2)],
                                 "run_id string, keyword string, keyword_rank int")
    got = sorted((r.ord, r.seq) for r in dedup.union_batches(listings, runs, slice_size=4).collect())
    assert got == [(1, 1), (2, 900), (3, 5), (4, 5), (5, 40), (6, 3), (7, 7)]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_approximate_answers_stay_within_their_bounds(spark, root, sf):
    import math
    import os
    from collections import defaultdict
    from tradepost.catalog import read_table
    from tradepost.functions import text as X
    raw = read_table(spark, os.path.join(root, sf), "listings_raw")
    prices = defaultdict(list)
    for r in raw.select("keyword", X.parse_price("price").alias("p")).collect():
        if r.p is not None:
            prices[r.keyword].append(r.p)
    for r in profile.price_quantiles_approx(raw).collect():
        values = sorted(prices.get(r.keyword, []))
        if not values:
            assert r.p1 is None and r.p99 is None
            continue
        n = len(values)
        for q, got in ((0.01, r.p1), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
    exact = defaultdict(set)
    for r in raw.select("run_id", "url").collect():
        if r.url is not None:
            exact[r.run_id[:8]].add(r.url)
    for r in profile.distinct_listings_approx(raw).collect():
        assert abs(r.urls - len(exact.get(r.day, ()))) <= 0.05 * len(exact.get(r.day, ())) + 0.5
