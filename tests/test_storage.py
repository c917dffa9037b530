"""Sinks and scans keep values through a round trip; streams survive restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tradepost.catalog import read_table
from tradepost.operators import filters
from tradepost.schemas import LISTINGS_RAW
from tradepost.session import fresh_dir
from tradepost.sources import scans, sinks
from tradepost.streaming import snapshots

RAW_SCHEMA = ("seq bigint, run_id string, title string, price string, location string, url string, "
              "image_url string, scraped_at string, keyword string, search_location string, radius_km int")


def _folders(path):
    return sorted(n for n in os.listdir(path) if not n.startswith(("_", ".")))


def tricky_rows(spark):
    # Made-up listing rows with the characters a CSV dialect can lose.
    rows = [
        (1, "r1", '6.1" screen, new', "฿1,000", "  padded  ", "u1", None, "", "iphone 13", "bangkok", 20),
        (2, "r1", "line one\nline two", "N/A", "กรุงเทพมหานคร", "u2", "img", "2025-11-22 09:00:00",
         "iphone 13", "bangkok", 20),
        (3, "r2", "ไอโฟน 13 มือสอง", None, 'quote "inside"', None, "", "junk", "samsung galaxy", "bangkok", 20),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_csv_snapshot_round_trip(spark):
    out = fresh_dir(spark, "test_csv")
    df = tricky_rows(spark)
    sinks.csv_snapshot_sink(df, out)
    back = scans.read_partitioned(spark, out, LISTINGS_RAW, ["run_id"], fmt="csv").select(df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert _folders(out) == ["run_id=r1", "run_id=r2"]


def test_rewriting_a_run_replaces_only_its_snapshot(spark):
    out = fresh_dir(spark, "test_csv_rewrite")
    df = tricky_rows(spark)
    sinks.csv_snapshot_sink(df, out)
    sinks.csv_snapshot_sink(df.filter("run_id = 'r2'").withColumn("title", F.lit("changed")), out)
    back = scans.read_partitioned(spark, out, LISTINGS_RAW, ["run_id"], fmt="csv")
    titles = sorted((r.run_id, r.title) for r in back.collect())
    assert titles == [("r1", '6.1" screen, new'), ("r1", "line one\nline two"), ("r2", "changed")]


def test_keyword_folders(spark):
    out = fresh_dir(spark, "test_keyword")
    sinks.keyword_partitioned_sink(tricky_rows(spark), out)
    assert _folders(out) == ["keyword_slug=iphone_13", "keyword_slug=samsung_galaxy"]


def test_parquet_scan_rejects_other_types(spark):
    out = fresh_dir(spark, "test_parquet")
    tricky_rows(spark).withColumn("radius_km", F.col("radius_km").cast("string")).write.parquet(out)
    try:
        scans.parquet_scan(spark, out, LISTINGS_RAW)
    except ValueError as exc:
        assert "radius_km" in str(exc)
    else:
        raise AssertionError("a file with another column type was accepted")


def test_parquet_scan_rejects_a_file_without_a_column(spark):
    rows = tricky_rows(spark)
    for column in ("price", "seq", "radius_km"):
        out = fresh_dir(spark, "test_parquet_column")
        rows.write.parquet(f"{out}/part=1")
        assert scans.parquet_scan(spark, out, LISTINGS_RAW).count() == rows.count()
        rows.drop(column).write.parquet(f"{out}/part=2")
        with pytest.raises(Exception, match=f"no column {column}"):
            # Whatever columns are read afterwards.
            scans.parquet_scan(spark, out, LISTINGS_RAW).count()


def test_file_manifest_of_empty_folder(spark):
    assert scans.file_manifest(spark, tempfile.mkdtemp(prefix="manifest-")).count() == 0


def _split_by_run(spark, df, folder):
    """One Parquet file per run, as a scraper would deliver them."""
    paths = []
    for i, run in enumerate(sorted(r.run_id for r in df.select("run_id").distinct().collect())):
        path = os.path.join(folder, f"part-{i:05d}")
        df.filter(F.col("run_id") == run).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_raw_snapshot_stream_lands_every_row_once(spark, root):
    raw = read_table(spark, os.path.join(root, "odd"), "listings_raw")
    source = tempfile.mkdtemp(prefix="raw-source-")
    out = fresh_dir(spark, "test_raw_stream")
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.mode("append").parquet(source)
    snapshots.raw_snapshot_stream(spark, source, out).awaitTermination()
    halves[1].write.mode("append").parquet(source)
    snapshots.raw_snapshot_stream(spark, source, out).awaitTermination()
    snapshots.raw_snapshot_stream(spark, source, out).awaitTermination()
    got = sorted(map(tuple, snapshots.read_raw_snapshots(spark, out).collect()), key=repr)
    expected = sorted(map(tuple, filters.normalize_missing(raw).collect()), key=repr)
    assert got == expected


def test_newest_snapshot_is_read_whole(spark):
    out = fresh_dir(spark, "test_latest")
    df = tricky_rows(spark)
    for stamp, rows in (("20251101_090000", df.limit(1)), ("20251102_090000", df)):
        rows.repartition(3).write.options(**sinks.CSV_WRITE).csv(f"{out}/products_{stamp}.csv")
    got = scans.latest_snapshot_scan(spark, out, "products_", schema=df.schema)
    assert got.count() == df.count()
    assert scans.latest_snapshot_scan(spark, out, "missing_") is None


def test_file_manifest_lists_written_files(spark):
    out = fresh_dir(spark, "test_manifest")
    sinks.csv_snapshot_sink(tricky_rows(spark), out)
    keys = {r.key: r.size for r in scans.file_manifest(spark, out).collect()}
    data = [k for k in keys if k.endswith(".csv")]
    assert {k.split("/")[0] for k in data} == {"run_id=r1", "run_id=r2"}
    assert all(keys[k] > 0 for k in data)


def test_run_folder_retention(spark):
    import datetime as dt
    files = spark.createDataFrame([("run_id=20251101_090000/part-0.csv",), ("run_id=20251220_090000/part-0.csv",),
                                   ("_SUCCESS",)], "key string")
    got = {r.key: r.verdict for r in scans.expiry(scans.run_folder_dates(files), dt.datetime(2026, 1, 1)).collect()}
    assert got == {"run_id=20251101_090000/part-0.csv": "expire", "run_id=20251220_090000/part-0.csv": "keep",
                   "_SUCCESS": "keep"}


def test_hourly_folder_is_replaced_whole(spark):
    out = fresh_dir(spark, "test_hourly")
    rows = tricky_rows(spark).withColumn("hour", F.lit("20251122_09"))
    sinks.hourly_replace_sink(rows, out)
    sinks.hourly_replace_sink(rows.limit(1).withColumn("hour", F.lit("20251122_10")), out)
    sinks.hourly_replace_sink(rows.filter("seq = 2"), out)
    back = scans.read_partitioned(spark, out, rows.schema, ["hour"])
    assert sorted((r.hour, r.seq) for r in back.collect()) == [("20251122_09", 2), ("20251122_10", 1)]


def test_keyword_rewrite_touches_only_its_run(spark):
    out = fresh_dir(spark, "test_keyword_rewrite")
    df = tricky_rows(spark)
    sinks.keyword_partitioned_sink(df, out)
    sinks.keyword_partitioned_sink(df.filter("run_id = 'r1'").limit(1), out)
    back = scans.read_partitioned(spark, out, LISTINGS_RAW, ["keyword_slug", "run_id"], fmt="csv")
    assert sorted((r.run_id, r.seq) for r in back.collect()) == [("r1", 1), ("r2", 3)]


def test_processed_sink_publishes_only_after_the_check(spark):
    out = fresh_dir(spark, "test_processed")
    df = spark.createDataFrame([("u", 1.0)], "url string, price_numeric double")

    def refuse(staged):
        assert staged.count() == 1
        raise ValueError("contract failed")
    try:
        sinks.processed_sink(df, out, "20260101_000000", check=refuse)
    except ValueError:
        pass
    assert not os.path.exists(os.path.join(out, "processed"))
    parquet_path, csv_path = sinks.processed_sink(df, out, "20260101_000000")
    assert spark.read.parquet(parquet_path).count() == 1
    assert scans.csv_scan(spark, csv_path).count() == 1


def test_gate_withdraws_a_run_that_fails_after_a_restart(spark):
    # Made-up run: three good rows pass, then four rows without titles arrive.
    source = tempfile.mkdtemp(prefix="gate-restart-")
    out = fresh_dir(spark, "test_gate_restart")
    good = [(i, "20251122_090000", f"title {i}", "฿1", "x", f"u{i}", None, None, "k", "b", 1) for i in range(3)]
    bad = [(10 + i, "20251122_090000", None, "฿1", "x", f"v{i}", None, None, "k", "b", 1) for i in range(4)]
    spark.createDataFrame(good, RAW_SCHEMA).write.mode("append").parquet(source)
    snapshots.streaming_batch_gate(spark, source, out).awaitTermination()
    assert snapshots.read_published(spark, out).count() == 3
    spark.createDataFrame(bad, RAW_SCHEMA).write.mode("append").parquet(source)
    snapshots.streaming_batch_gate(spark, source, out).awaitTermination()
    assert [r.verdict for r in snapshots.read_gates(spark, out).collect()] == ["fail"]
    assert snapshots.read_published(spark, out).count() == 0
