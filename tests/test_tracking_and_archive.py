"""Tracking from stored pages, restored details, the snapshot archive, keyword plans and price estimates."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from tradepost.catalog import read_table
from tradepost.operators import details, estimate, searches
from tradepost.plans import flows
from tradepost.schemas import LISTINGS_RAW, WAREHOUSE
from tradepost.session import fresh_dir
from tradepost.sources import store

AS_OF = dt.datetime(2026, 1, 1)
RUNS = "search_id bigint, keyword string"
FOUND = "keyword string, url string"


def listing(seq, run, title="t", url="u"):
    return (seq, run, title, "฿1", "loc", url, None, "s", "k", "b", 1)


def test_archiving_again_adds_nothing_and_late_snapshots_join_their_day(spark):
    # Made-up titles with everything that a CSV file has to quote.
    odd = [' "quoted", and\nbroken\r\nlines ', "ไอโฟน 📱", "N/A"]
    first = [listing(k, "20251101_080000", title) for k, title in enumerate(odd)] + [
        listing(0, "20251101_080000", odd[0]), listing(10, "20251201_000000"), listing(11, "20251202_000000"),
        listing(12, "20251301_000000")]
    zone, out = store.OwnSnapshots(spark.createDataFrame(first, LISTINGS_RAW)), fresh_dir(spark, "archive_test")

    def archived():
        return sorted((r.day, r.seq, r.title) for r in flows.archive_snapshots(zone, out, AS_OF).collect())

    expected = [("20251101", 0, odd[0]), ("20251101", 1, odd[1]), ("20251101", 2, None), ("20251201", 10, "t")]
    assert archived() == expected
    assert sorted(r.seq for r in zone.rows().collect()) == [11, 12]
    report = spark.read.json(f"{out}/reports/archive").first()
    assert (report.snapshots, report.rows, report.held_back) == (2, 4, 0)
    zone.add(spark.createDataFrame(first[:4] + [listing(20, "20251101_090000")], LISTINGS_RAW))
    assert archived() == sorted(expected + [("20251101", 20, "t")])
    assert archived() == sorted(expected + [("20251101", 20, "t")])
    assert sorted(r.seq for r in zone.rows().collect()) == [11, 12]


def test_keywords_are_ranked_by_what_they_add(spark):
    rng = random.Random(5)
    found = [(rng.choice([" b", "B", "a", "c ", "d", "e"]), rng.choice([None, "N/A", *map(str, range(rng.choice([9, 40])))]))
             for _ in range(150)]
    runs = [(1, "a"), (1, "a"), (2, "A "), (3, "idle"), (4, "b")]
    plan = searches.keyword_plan(spark.createDataFrame(runs, RUNS), spark.createDataFrame(found[:70], FOUND),
                                 spark.createDataFrame(found[70:], FOUND)).collect()
    urls = {"idle": set()}
    for keyword, url in found:
        urls.setdefault(keyword.strip().lower(), set()).update({url} - {None, "N/A"})
    seen, expected = set(), []
    for rank in range(1, len(urls) + 1):
        best = min(urls.keys() - {e[1] for e in expected}, key=lambda k: (-len(urls[k] - seen), k))
        new = len(urls[best] - seen)
        seen |= urls[best]
        expected.append((rank, best, {"a": 2, "idle": 1, "b": 1}.get(best, 0), len(urls[best]), new, len(seen)))
    assert [tuple(r) for r in plan] == expected
    nothing = spark.createDataFrame([], FOUND)
    assert searches.keyword_plan(spark.createDataFrame([], RUNS), nothing, nothing).count() == 0


def test_estimates_beat_the_median_of_the_phone_model(spark, root):
    table = read_table(spark, os.path.join(root, "sf0.1"), "warehouse_listings")
    out = fresh_dir(spark, "estimate_test")
    found = flows.price_estimate(spark, table, out)
    report = spark.read.json(f"{out}/reports/price_estimate").first()
    priced = table.where("price_numeric > 0").count()
    assert 0.15 * priced <= report.held_out <= 0.25 * priced
    assert report.error < 0.9 * report.model_median_error
    assert found.count() == table.count() and found.where("estimate is null or estimate <= 0").count() == 0


@pytest.mark.parametrize("prices,expected", [([100, 300, 200, None, 0], 200.0), ([None, 0], None)])
def test_unknown_titles_are_worth_the_median_of_all(spark, prices, expected):
    rows = [(f"u{k}", None if k == 1 else f"word{k}", p) for k, p in enumerate(prices)]
    table = spark.createDataFrame(rows, "url string, title string, price_numeric int").withColumn(
        "price_numeric", F.col("price_numeric").cast(WAREHOUSE["price_numeric"].dataType))
    found = estimate.estimate_prices(table).collect()
    assert [(r.estimate, r.held_out) for r in found] == [(expected, False)] * len(prices)
