"""Listing versions, warehouse upkeep and deletion against step-by-step computations on made-up rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from tradepost.functions import text as X
from tradepost.operators import versions
from tradepost.plans import flows
from tradepost.schemas import LISTINGS_RAW
from tradepost.session import fresh_dir
from tradepost.sources import store


OBJECTS = [("marketplace-data", "raw/marketplace_raw_20251101_000000.csv"),
           ("marketplace-data", "raw/marketplace_raw_20251102_000000.csv"),
           ("marketplace-data", "raw/../marketplace_raw_20251103_000000.csv"),
           ("marketplace-data", "raw/Marketplace_raw_20251101_000000.csv"),
           ("marketplace-data", "raw/marketplace_raw_20251231_000000.csv"), ("etl-data", "raw/marketplace_raw_20251101_000000.csv")]


def test_a_dry_run_deletes_nothing(spark):
    objects, out = spark.createDataFrame(OBJECTS, "bucket string, key string"), fresh_dir(spark, "retention_test")
    for dry, left in ((True, 6), (False, 3)):
        rows = flows.retention_delete(spark, objects, f"{out}/{dry}", dt.datetime(2026, 1, 1), dry_run=dry).collect()
        assert sum(r.expired for r in rows) == 3 and sum(r.present for r in rows) == left
        report = spark.read.json(f"{out}/{dry}/reports/retention_delete").collect()
        assert [(r.outcome, r.objects, r.dry_run) for r in report] == [("present" if dry else "deleted", 3, dry)]


def test_an_object_that_cannot_be_deleted_is_told(spark):
    objects = spark.createDataFrame(OBJECTS[:3], "bucket string, key string")
    own = store.OwnStore(spark, objects)
    _, _, path = store._file(own._root, *OBJECTS[0])
    os.remove(path)
    os.makedirs(f"{path}/held")
    found = {r.key: r for r in own.delete(objects, dry_run=False).collect()}
    assert [found[key].outcome for _, key in OBJECTS[:3]] == ["failed", "deleted", "deleted"]
    assert found[OBJECTS[0][1]].reason
    again = own.delete(objects.where(F.col("key") != OBJECTS[0][1]), dry_run=False)
    assert {r.outcome for r in again.collect()} == {"absent"}


def test_outputs_stand_where_the_report_says(spark):
    runs = spark.createDataFrame([(k, run, "advanced", word, rank) for k, (run, word, rank) in enumerate([
        ("20251101_000000", "iphone 13", 0), ("20251101_000000", "มือ ถือ 100%", 1), ("20251102_000000", "iphone 13", 0),
        ("20251103_000000", "iphone 13", 0)])], "search_id long, run_id string, flow string, keyword string, keyword_rank int")
    runs = runs.withColumn("status", F.lit("success"))
    rows = [(k, "20251101_000000", f"t{k}", "฿1", "l", f"u{k % 5}", None, None, "iphone 13" if k < 4 else "มือ ถือ 100%", "b", 1)
            for k in range(9)] + [(99, "20251102_000000", "t", "฿1", "l", "u", None, None, "iphone 13", "b", 1)]
    out = fresh_dir(spark, "report_test")
    report = flows.multi_keyword_run_report(spark, spark.createDataFrame(rows, LISTINGS_RAW), runs, out).orderBy("run_id").collect()
    assert [r.verdict for r in report] == ["pass", "fail", "skip"] and [r.unique_items for r in report] == [5, 1, 0]
    assert report[0].keyword_items == {"iphone 13": 4, "มือ ถือ 100%": 5} and report[1].keyword_locations == []
    assert report[0].keyword_locations == ["by_keyword/iphone_13_20251101_000000.csv",
                                           "by_keyword/มือ_ถือ_100%_20251101_000000.csv"]
    parts = [spark.read.option("header", True).csv(f"{out}/{path}") for path in report[0].keyword_locations]
    assert [p.count() for p in parts] == [4, 1]
    whole = spark.read.option("header", True).csv(f"{out}/{report[0].raw_location}")
    assert whole.exceptAll(parts[0].unionByName(parts[1])).count() == 0 and whole.count() == 5


@pytest.mark.parametrize("place,want", [("CHIANG Mai", "Chiang mai"), ("ǆ X", "ǅ x"), ("กรุงเทพ", "กรุงเทพ"), ("", ""), (None, None)])
def test_default_location_has_one_capital(spark, place, want):
    assert spark.createDataFrame([(place,)], "c string").select(X.capitalized("c")).first()[0] == want
