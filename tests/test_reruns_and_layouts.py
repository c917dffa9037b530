"""Tables stored as one file or as a folder, repeated jobs and incomplete batches."""

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tradepost.plans import flows
from tradepost.schemas import LISTINGS_DETAILED, LISTINGS_RAW
from tradepost.sources import scans, sinks
from tradepost.streaming import snapshots


def listing(schema, seq, run_id):
    row = {f.name: None for f in schema.fields}
    return {**row, "seq": seq, "run_id": run_id, "title": f"iPhone {seq}", "price": "฿9,900",
            "url": f"https://www.market.example/marketplace/item/{seq}/", "keyword": "iphone"}


def test_a_value_that_does_not_fit_fails(spark):
    df = spark.createDataFrame([("12",), ("twelve",)], "price string")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        scans.align(df, T.StructType([T.StructField("price", T.IntegerType())])).collect()


def test_a_page_with_too_many_links_fails(spark):
    rows = spark.createDataFrame([(1, 5), (1, flows.PAGE_POSITIONS)], "page_id long, pos int")
    assert rows.where("pos = 5").select(flows._scrape_order()).first()[0] == flows.PAGE_POSITIONS + 5
    with pytest.raises(Exception, match="links or more"):
        rows.select(flows._scrape_order()).collect()


def test_a_repeated_stamp_replaces_its_result(spark, tmp_path):
    for value in (1, 2):
        path, _ = sinks.processed_sink(spark.range(value).withColumn("x", F.lit(value)), str(tmp_path), "stamp")
    assert [r.x for r in spark.read.parquet(path).collect()] == [2, 2]


def test_pages_are_numbered_in_the_order_of_their_ids(spark):
    ids = [7 * 10 ** 15 * k - 10 ** 17 for k in range(50)]
    pages = spark.createDataFrame([(k,) for k in [*reversed(ids), ids[3], None]], "page_id long").repartition(7)
    assert dict(flows._page_numbers(pages).collect()) == {k: at for at, k in enumerate(ids, 1)}


@pytest.mark.parametrize("job,schema", [(snapshots.raw_snapshot_stream, LISTINGS_RAW),
                                        (snapshots.streaming_batch_gate, LISTINGS_RAW),
                                        (snapshots.incremental_snapshots, LISTINGS_DETAILED)])
def test_waiting_files_are_taken_at_once(spark, tmp_path, job, schema):
    rows = [listing(schema, k, f"2025110{1 + k % 2}_090000") for k in range(1, 9)]
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{tmp_path}/in")
    job(spark, f"{tmp_path}/in", f"{tmp_path}/out").awaitTermination()
    assert [f.name for f in (tmp_path / "out/checkpoint/commits").glob("[0-9]*")] == ["0"]
    if job is snapshots.raw_snapshot_stream:
        # One snapshot for each run, however many files its rows came in.
        assert len(list((tmp_path / "out/raw").glob("run_id=*/*.csv"))) == 2


def test_csv_types_are_found_without_reading_whole_files(spark, tmp_path, monkeypatch):
    """The types hold every value of all files; Spark's inference over whole files is not used."""
    for run, price in (("a", "5"), ("b", "3000000000"), ("c", "")):
        (tmp_path / f"in/run_id={run}").mkdir(parents=True)
        (tmp_path / f"in/run_id={run}/part.csv").write_text(f'price,title,ok\n{price},"two\nlines",true\n')
    asked = []
    option = DataFrameReader.option
    monkeypatch.setattr(DataFrameReader, "option", lambda self, key, value: asked.append(key) or option(self, key, value))
    schema = T.StructType.fromDDL("run_id string, title string, price bigint, ok boolean")
    found = scans.csv_scan_declared(spark, f"{tmp_path}/in", schema)
    assert found.schema.simpleString() == schema.simpleString() and "inferSchema" not in asked
    assert sorted(map(tuple, found.collect())) == [
        ("a", "two\nlines", 5, True), ("b", "two\nlines", 3000000000, True), ("c", "two\nlines", None, True)]
    texts = spark.createDataFrame([("1", "x", "1.5", None), ("2", "3", "2", None)], "a string, b string, c string, d string")
    assert scans.fitting_types(texts, texts.columns) == {"a": "int", "b": "string", "c": "double", "d": "int"}
