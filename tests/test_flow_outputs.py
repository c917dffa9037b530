"""What the end-to-end flows leave beside their result: reports, snapshots and warehouse versions."""

import datetime as dt

import pytest
from tradepost.plans import flows
from tradepost.schemas import LISTINGS_CLEAN, LISTINGS_DETAILED, LISTINGS_RAW, WAREHOUSE, WAREHOUSE_UPDATES
from tradepost.sources import sinks

AS_OF = dt.datetime(2026, 1, 1)
RUNS = "search_id long, run_id string, flow string, keyword string, keyword_rank int, max_items int, status string"
PAGES = ("page_id long, run_id string, keyword string, search_location string, radius_km int, page_no int, "
         "fetched_at timestamp_ntz, html string")


def card(number, title, price):
    return (f'<div><a href="/marketplace/item/{number}/?ref=x"><img src="i"><span>{title}</span></a>'
            f"<span>{price}</span><span>Bangkok</span></div>")


def made(spark, schema, *rows):
    """Made-up rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture
def pages(spark):
    html = card(1, "iPhone 13 128GB", "฿12,000") + card(2, "iPhone 14 Pro", "฿25,000") + card(3, "abc", "฿1")
    return spark.createDataFrame(
        [(1, "20251101_090000", "iphone", "bangkok", 40, 1, dt.datetime(2025, 11, 1, 9), html)], PAGES)


@pytest.fixture
def runs(spark):
    return spark.createDataFrame([(1, "20251101_090000", "advanced", "iphone", 0, 20, "success"),
                                  (2, "20251102_090000", "advanced", "galaxy", 0, 20, "success")], RUNS)


def clean_row(url, price):
    return {"url": url, "title": "t", "price_numeric": price, "scraped_at": dt.datetime(2025, 12, 1)}


def test_warehouse_load(spark, tmp_path):
    old = made(spark, WAREHOUSE, {"id": 7, "url": "a", "title": "kept"}, {"id": 9, "url": "b", "title": "kept"})
    incoming = made(spark, LISTINGS_CLEAN, clean_row("b", 5.0), clean_row("c", 1e12))
    got = {r.url: r for r in flows.load_warehouse(spark, old, incoming, str(tmp_path), AS_OF).collect()}
    assert got["a"].id == 7 and got["b"].id == 9 and got["c"].id > 9
    assert (got["b"].title, float(got["b"].price_numeric), got["c"].price_numeric) == ("kept", 5.0, None)
    assert got["c"].created_at == AS_OF
    report = spark.read.json(f"{tmp_path}/reports/warehouse_load").first()
    assert (report.staged_rows, report.price_overflows) == (2, 1)
    assert {r.url for r in spark.read.parquet(f"{tmp_path}/warehouse_staging").collect()} == {"b", "c"}


def test_warehouse_statements_follow_the_schema():
    ddl = sinks.warehouse_ddl("w")
    assert all(f" {c} " in ddl.replace("(", "( ") for c in WAREHOUSE.fieldNames()) and "phone_model VARCHAR(50)" in ddl
    upsert = sinks.warehouse_upsert_sql("w", "s", ["url", *WAREHOUSE_UPDATES])
    assert upsert.endswith("price_numeric = excluded.price_numeric, scraped_at = excluded.scraped_at")


def test_retention_report(spark, tmp_path):
    names = ["raw/marketplace_raw_20251101_090000.csv", "raw/marketplace_raw_20251230_090000.csv", "raw/other.csv"]
    objects = spark.createDataFrame([(k, "marketplace-data") for k in names], "key string, bucket string")
    verdicts = flows.retention_sweep(spark, objects, str(tmp_path), AS_OF)
    assert {r.key: r.verdict for r in verdicts.collect()} == dict(zip(names, ["expire", "keep", "keep"]))
    report = spark.read.json(f"{tmp_path}/reports/retention").first()
    assert (report.checked, report.expired, report.dry_run) == (3, 1, True)


def test_run_summary_keeps_locations(spark, tmp_path, runs):
    rows = made(spark, LISTINGS_RAW, {"seq": 1, "run_id": "20251101_090000", "url": "u", "location": "Bangkok"})
    got = {r.run_id: r.rows for r in flows.run_summary(spark, runs, rows, str(tmp_path), "in").collect()}
    assert got == {"20251101_090000": 1, "20251102_090000": 0}
    stored = spark.read.parquet(f"{tmp_path}/run_summary").select("source", "output").distinct().collect()
    assert [tuple(r) for r in stored] == [("in", f"{tmp_path}/run_summary")]


def test_full_etl(spark, tmp_path, pages, runs):
    clean = flows.full_etl(spark, pages, runs, made(spark, WAREHOUSE), str(tmp_path), AS_OF)
    assert sorted(r.price_numeric for r in clean.collect()) == [12000, 25000]
    quality = spark.read.json(f"{tmp_path}/reports/quality").first()
    assert (quality.initial_rows, quality.final_rows, quality.rows_removed) == (2, 2, 0)
    verified = spark.read.json(f"{tmp_path}/reports/verification").first()
    assert verified.total_rows == 2 and verified.completeness.price_pct == 100
    assert spark.read.parquet(f"{tmp_path}/warehouse").count() == 2


def test_basic_ingest(spark, tmp_path, pages, runs):
    records = flows.basic_ingest(spark, pages, runs, str(tmp_path))
    assert sorted(r.title for r in records.collect()) == ["iPhone 13 128GB", "iPhone 14 Pro"]
    summary = spark.read.parquet(f"{tmp_path}/reports/run_summary").first()
    assert (summary.rows, summary.locations) == (2, ["Bangkok"])


def test_tracked_snapshots(spark, tmp_path):
    rows = [{"seq": k, "run_id": run, "url": "u", "title": "t", "price": price}
            for k, (run, price) in enumerate([("20251101_090000", "฿1"), ("20251101_100000", "฿2")])]
    daily = flows.tracked_snapshots(spark, made(spark, LISTINGS_DETAILED, *rows), str(tmp_path))
    assert [(r.day, r.price) for r in daily.collect()] == [("20251101", "฿2")]
    stats = {r.run_id: (r.new_items, r.updated_items)
             for r in spark.read.parquet(f"{tmp_path}/reports/merge_stats").collect()}
    assert stats == {"20251101_090000": (1, 0), "20251101_100000": (0, 1)}
    assert spark.read.parquet(f"{tmp_path}/hourly").count() == 2
    assert spark.read.parquet(f"{tmp_path}/reports/detail_coverage").count() > 0


def test_multi_keyword_ingest(spark, tmp_path, runs):
    rows = [{"seq": k, "run_id": "20251101_090000", "url": f"u{k}", "title": "t", "keyword": "iphone"}
            for k in range(3)]
    rows.append({"seq": 9, "run_id": "20251102_090000", "url": "u9", "title": "t", "keyword": "galaxy"})
    published = flows.multi_keyword_ingest(spark, made(spark, LISTINGS_RAW, *rows), runs, str(tmp_path), AS_OF, source="in")
    assert sorted(r.seq for r in published.collect()) == [0, 1, 2]
    gates = {r.run_id: r.verdict for r in spark.read.parquet(f"{tmp_path}/reports/gates").collect()}
    assert gates == {"20251101_090000": "pass", "20251102_090000": "fail"}
    summary = {r.run_id: (r.source, r.raw_snapshot) for r in spark.read.parquet(f"{tmp_path}/reports/run_summary").collect()}
    assert summary == {"20251101_090000": ("in", f"{tmp_path}/raw/run_id=20251101_090000"), "20251102_090000": ("in", None)}
    assert {r.verdict for r in spark.read.parquet(f"{tmp_path}/reports/retention").collect()
            if "run_id=" in r.key and not r.key.endswith(".crc")} == {"expire"}
    assert spark.read.parquet(f"{tmp_path}/reports/keyword_yield").count() == 2
