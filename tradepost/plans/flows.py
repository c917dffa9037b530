"""End-to-end jobs of the scrape flows, each writing its zones under one root.

Each job takes its input tables and an output root, writes its side outputs
(raw snapshots, processed copies, reports) and returns the job's main table,
read back from what was written where the flow publishes one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepost.functions import text as X
from tradepost.operators import (clean, dedup, estimate, extract, filters, merge, profile, quality,
                                 warehouse as table)
from tradepost.schemas import (CLEAN_COLUMNS, DETAILED_COLUMNS, LISTINGS_DETAILED, LISTINGS_RAW, PRODUCT_COLUMNS, RAW_COLUMNS,
                               WAREHOUSE)
from tradepost.session import shared_root
from tradepost.sources import scans, sinks, store


def _stamp(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%d_%H%M%S")


PAGE_POSITIONS = 1 << 20


def _write_report(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)


def _page_numbers(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``page_number``: the page's place in the order of ids, from 1.

    Ids may be any long values; the numbers leave room for positions beside them.
    """
    shared_root(pages.sparkSession)
    # The ids are sorted over all tasks; each task's share then starts where the one before it ended.
    order = pages.select("page_id").where("page_id is not null").distinct().orderBy("page_id").select(
        "page_id", F.monotonically_increasing_id().alias("at")).checkpoint()
    share, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = order.groupBy(share.alias("share")).agg(F.count("*").alias("n")).select(
        "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (order.withColumn("share", share).join(F.broadcast(starts), "share")
            .select("page_id", (F.col("start") + place + 1).alias("page_number")))


def _in_scrape_order(records: DataFrame, numbers: DataFrame) -> DataFrame:
    """The records with their ``seq`` in the job; see ``_scrape_order``."""
    return records.join(numbers, "page_id", "left").withColumn("seq", _scrape_order("page_number")).drop("page_number")


def _scrape_order(page: str = "page_id"):
    """Order of a record within the job: page, then position in the page.

    A page with more positions than fit makes the job fail.
    """
    fits = F.when(F.col("pos") < PAGE_POSITIONS, F.col("pos")).otherwise(
        F.raise_error(F.lit(f"a page holds {PAGE_POSITIONS} links or more")).cast("int"))
    return F.col(page) * F.lit(PAGE_POSITIONS) + fits


def load_warehouse(spark: SparkSession, warehouse: DataFrame | None, incoming: DataFrame,
                   root: str, as_of: dt.datetime) -> DataFrame:
    """Upsert clean rows into the warehouse table and return its new version.

    The incoming rows replace the staging table ``warehouse_staging/``.  The new
    version goes to ``warehouse/``, so the table being read is never overwritten;
    without a ``warehouse`` it starts empty.  ``reports/warehouse_load`` counts the
    staged rows and the prices too large for the table, which become NULL.
    """
    if warehouse is None:
        warehouse = spark.createDataFrame([], WAREHOUSE)
    incoming.write.mode("overwrite").parquet(f"{root}/warehouse_staging")
    staged = spark.read.parquet(f"{root}/warehouse_staging")
    merge.warehouse_upsert(warehouse, staged, as_of).write.mode("overwrite").parquet(f"{root}/warehouse")
    _write_report(staged.agg(F.count("*").alias("staged_rows"), merge.price_overflows().alias("price_overflows")),
                  f"{root}/reports/warehouse_load")
    return spark.read.parquet(f"{root}/warehouse")


def warehouse_refresh(spark: SparkSession, warehouse: DataFrame, root: str, as_of: dt.datetime) -> DataFrame:
    """A new version of the warehouse table with up-to-date derived columns.

    ``reports/warehouse_refresh`` counts the rows that changed, by column.
    """
    table.warehouse_refresh(warehouse, as_of).write.mode("overwrite").parquet(f"{root}/warehouse")
    refreshed = spark.read.parquet(f"{root}/warehouse")
    _write_report(table.refresh_report(warehouse, refreshed), f"{root}/reports/warehouse_refresh")
    return refreshed


def warehouse_reconcile(spark: SparkSession, raw: DataFrame, warehouse: DataFrame, root: str) -> DataFrame:
    """The warehouse table held against what all raw runs should have left in it.

    ``reports/warehouse_reconcile`` counts the listings by status.
    """
    found = table.warehouse_reconcile(table.warehouse_rebuild(raw), warehouse)
    found.write.mode("overwrite").parquet(f"{root}/reconciled")
    stored = spark.read.parquet(f"{root}/reconciled")
    _write_report(stored.groupBy("status").agg(F.count("*").alias("listings")), f"{root}/reports/warehouse_reconcile")
    return stored


def full_etl(spark: SparkSession, pages: DataFrame, search_runs: DataFrame,
             warehouse: DataFrame, root: str, as_of: dt.datetime) -> DataFrame:
    """Stored search pages to a verified clean listing table.

    Raw records are stored as one CSV snapshot per run, cleaned into a staging
    folder, checked against the clean-table contract there, and only then
    published as Parquet with a CSV twin and loaded into the warehouse table
    (``load_warehouse``).  Quality and verification reports are written from
    the published table.
    """
    records = extract.listing_records(pages, search_runs, extract.COMPLETE)
    raw = _in_scrape_order(records, _page_numbers(pages))
    sinks.csv_snapshot_sink(raw.select(LISTINGS_RAW.fieldNames()), f"{root}/raw")
    stored_raw = scans.csv_scan(spark, f"{root}/raw", _partition_last(LISTINGS_RAW, "run_id"))
    cleaned = clean.clean_listings(stored_raw, as_of)
    parquet_path, _ = sinks.processed_sink(cleaned, root, _stamp(as_of), check=quality.assert_contract)
    published = spark.read.parquet(parquet_path)
    load_warehouse(spark, warehouse, published, root, as_of)
    _write_report(quality.quality_report(stored_raw, published), f"{root}/reports/quality")
    _write_report(quality.verification_report(published, as_of), f"{root}/reports/verification")
    return published.select(CLEAN_COLUMNS)


def _partition_last(schema, column):
    from pyspark.sql import types as T
    return T.StructType([f for f in schema.fields if f.name != column] + [schema[column]])


def tracked_snapshots(spark: SparkSession, detailed: DataFrame, root: str) -> DataFrame:
    """Detailed runs folded into hourly snapshots and daily keyed tables.

    Writes ``hourly/`` (each hour replaced by its latest run), ``daily/`` (each
    day rewritten from the merge), ``reports/merge_stats`` and
    ``reports/detail_coverage``; returns the daily tables read back.  Every
    write replaces whole partitions, so re-running gives the same tables.
    """
    shared_root(spark)
    norm = filters.normalize_missing(detailed)
    return _track(spark, norm, norm, root).select("day", *detailed.columns)


def _track(spark: SparkSession, rows: DataFrame, merged: DataFrame, root: str) -> DataFrame:
    """Store hourly snapshots of ``rows`` and the daily tables that ``merged`` rows give; returns the latter."""
    sinks.hourly_replace_sink(merge.hourly_snapshots(rows), f"{root}/hourly")
    # The fold feeds both the daily tables and the merge statistics; it is
    # computed once and kept in the shared checkpoint folder.
    folded = merge.fold_days(merged).checkpoint(eager=True)
    sinks.daily_table_sink(merge.daily_merge(merged, folded=folded), f"{root}/daily")
    merge.merge_stats(rows, folded=folded).write.mode("overwrite").parquet(f"{root}/reports/merge_stats")
    profile.detail_coverage(rows).write.mode("overwrite").parquet(f"{root}/reports/detail_coverage")
    return scans.read_partitioned(spark, f"{root}/daily", LISTINGS_DETAILED, ["day"])


def tracked_page_ingest(spark: SparkSession, pages: DataFrame, search_runs: DataFrame, detail_pages: DataFrame,
                        root: str) -> DataFrame:
    """The hourly tracking flow from stored search and detail pages.

    Records take their details from the newest detail page fetched up to their
    own run.  They are then stored and reported like those of
    ``tracked_snapshots``.  Where several searches of a run find a listing, the
    first counts, in the order of keyword, page and place on the page.
    """
    shared_root(spark)
    # The records feed the choice of detail pages and the tables: pages are read once.
    records = extract.listing_records(pages, search_runs, extract.DETAILED, carried=("keyword_rank", "page_no")).checkpoint()
    numbers = _page_numbers(pages)
    described = _in_scrape_order(
        filters.normalize_missing(extract.enrich_with_known_details(records, detail_pages)), numbers).checkpoint()
    firsts = _first_across_keywords(described, ["keyword_rank", "page_no", "page_id", "pos"])
    daily = _track(spark, described.select(DETAILED_COLUMNS), firsts.select(DETAILED_COLUMNS), root)
    return (daily.withColumn("page_number", F.expr(f"seq div {PAGE_POSITIONS}")).join(numbers, "page_number", "left")
            .select("day", "page_id", F.expr(f"seq % {PAGE_POSITIONS}").cast("int").alias("pos"),
                    *[c for c in DETAILED_COLUMNS if c != "seq"]))


def _first_across_keywords(rows: DataFrame, order: list[str]) -> DataFrame:
    """The first row per URL of each run in the given order; the result is kept in the shared folder."""
    shared_root(rows.sparkSession)
    kept = dedup.keep_first(rows.withColumn("_k", F.struct(*order)), ["run_id", "url"], order="_k")
    return kept.drop("_k", "keyword_rank").checkpoint(eager=True)


def _in_keyword_order(listings: DataFrame, advanced: DataFrame) -> DataFrame:
    """Rows of known searches with the rank of their keyword in the run."""
    ranks = advanced.groupBy("run_id", "keyword").agg(F.min("keyword_rank").alias("keyword_rank"))
    return listings.join(ranks, ["run_id", "keyword"], "inner").select(*listings.columns, "keyword_rank")


def _publish_runs(advanced: DataFrame, rows: DataFrame, kept: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Gate every run on its kept rows and store those of passing runs; returns them and the verdicts.

    ``rows`` are those before repeats across keywords went, for the yields.
    """
    gates = quality.batch_gate(advanced, kept).checkpoint(eager=True)
    passing = kept.join(gates.filter(F.col("verdict") == "pass").select("run_id"), ["run_id"], "left_semi").select(
        kept.columns)
    profile.keyword_yield(advanced, rows).write.mode("overwrite").parquet(f"{root}/reports/keyword_yield")
    gates.write.mode("overwrite").parquet(f"{root}/reports/gates")
    sinks.csv_snapshot_sink(passing, f"{root}/raw")
    sinks.keyword_partitioned_sink(passing, f"{root}/by_keyword")
    return passing.withColumn("keyword_slug", X.keyword_slug("keyword")), gates


def multi_keyword_ingest(spark: SparkSession, listings: DataFrame, search_runs: DataFrame,
                         root: str, as_of: dt.datetime, retention_days: int = 30,
                         source: str | None = None) -> DataFrame:
    """Multi-keyword runs: yields, cross-keyword dedup, gate, keyword split.

    Rows of advanced-flow runs are ordered by keyword rank then ``seq``; the
    first row per URL of a run is kept.  Each run is gated on its kept rows and
    only passing runs are published: a raw CSV snapshot per run and one folder
    per keyword slug and run.  Yields, the run report and the retention sweep
    of the raw zone are written under ``reports/``.
    """
    advanced = search_runs.filter(F.col("flow") == "advanced")
    rows = listings.join(advanced.select("run_id").distinct(), ["run_id"], "left_semi")
    kept = _first_across_keywords(_in_keyword_order(rows, advanced), ["keyword_rank", "seq"]).select(listings.columns)
    published, gates = _publish_runs(advanced, rows, kept, root)
    passed = F.col("verdict") == "pass"
    summary = (quality.run_summary(advanced, rows).join(gates.select("run_id", "verdict"), ["run_id"], "left")
               .withColumns({
                   "source": F.lit(source).cast("string"),
                   "raw_snapshot": F.when(passed, F.concat(F.lit(f"{root}/raw/run_id="), F.col("run_id"))),
                   "keyword_folders": F.when(passed, F.lit(f"{root}/by_keyword")),
               }))
    summary.write.mode("overwrite").parquet(f"{root}/reports/run_summary")
    raw_files = scans.run_folder_dates(scans.file_manifest(spark, f"{root}/raw"))
    scans.expiry(raw_files, as_of, retention_days).write.mode("overwrite").parquet(f"{root}/reports/retention")
    return published


def multi_keyword_page_ingest(spark: SparkSession, pages: DataFrame, search_runs: DataFrame, root: str) -> DataFrame:
    """The multi-keyword flow from stored search pages.

    Pages of advanced-flow runs are read with the advanced card profile.  A
    listing that several keywords of a run find stays with the first of them,
    in the order of keyword, page and place on the page.  Runs are gated and
    published as in ``multi_keyword_ingest``; ``reports/keyword_yield`` counts
    each keyword's records before repeats across keywords go.
    """
    shared_root(spark)
    advanced = search_runs.filter(F.col("flow") == "advanced")
    own = pages.join(advanced.select("run_id").distinct(), ["run_id"], "left_semi")
    # The records feed the yields and the published rows: the pages are read once.
    records = extract.listing_records(own, search_runs, extract.ADVANCED, carried=("keyword_rank", "page_no")).checkpoint()
    kept = _first_across_keywords(records, ["keyword_rank", "page_no", "page_id", "pos"]).drop("page_no")
    return _publish_runs(advanced, records, kept, root)[0]


def multi_keyword_run_report(spark: SparkSession, listings: DataFrame, search_runs: DataFrame, root: str) -> DataFrame:
    """One row per multi-keyword run: its yields, its verdict and where its rows were written.

    Passing runs are stored as ``raw/marketplace_raw_<run>.csv`` and one
    ``by_keyword/<slug>_<run>.csv`` for each keyword with rows of its own.  The
    report, stored in ``reports/multi_keyword``, names the files found there
    afterwards, relative to ``root``.
    """
    advanced = search_runs.filter(F.col("flow") == "advanced")
    rows = listings.join(advanced.select("run_id").distinct(), ["run_id"], "left_semi")
    kept = _first_across_keywords(_in_keyword_order(rows, advanced), ["keyword_rank", "seq"]).select(listings.columns)
    gates = quality.batch_gate(advanced, kept).select("run_id", "verdict", "rows").checkpoint(eager=True)
    passing = kept.join(gates.where("verdict = 'pass'").select("run_id"), ["run_id"], "left_semi").select(kept.columns)
    sinks.named_csv_sink(passing, f"{root}/raw", F.concat(F.lit("marketplace_raw_"), "run_id", F.lit(".csv")))
    sinks.named_csv_sink(passing, f"{root}/by_keyword",
                         F.concat(X.keyword_slug("keyword"), F.lit("_"), "run_id", F.lit(".csv")))

    def written(zone: str) -> DataFrame:
        """Name of each stored output with its run."""
        name = F.substring_index("key", "/", 1)
        files = scans.file_manifest(spark, f"{root}/{zone}").select(name.alias("name")).distinct()
        return files.select(F.regexp_extract("name", r"(?s)_([0-9]{8}_[0-9]{6})\.csv$", 1).alias("run_id"),
                            F.concat(F.lit(f"{zone}/"), "name").alias("location"))

    found = rows.groupBy("run_id", "keyword").agg(F.count("*").alias("n"))
    items = (advanced.select("run_id", "keyword").distinct().join(found, ["run_id", "keyword"], "left").groupBy("run_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("keyword", F.coalesce("n", F.lit(0))))).alias("keyword_items")))
    raw = written("raw").groupBy("run_id").agg(F.min("location").alias("raw_location"))
    keywords = written("by_keyword").groupBy("run_id").agg(F.sort_array(F.collect_set("location")).alias("keyword_locations"))
    report = (items.join(gates, "run_id").join(raw, "run_id", "left").join(keywords, "run_id", "left").select(
        "run_id", "keyword_items", F.col("rows").alias("unique_items"), "verdict", "raw_location",
        F.coalesce("keyword_locations", F.array().cast("array<string>")).alias("keyword_locations")))
    report.write.mode("overwrite").parquet(f"{root}/reports/multi_keyword")
    return spark.read.parquet(f"{root}/reports/multi_keyword")


def basic_ingest(spark: SparkSession, pages: DataFrame, search_runs: DataFrame, root: str) -> DataFrame:
    """Basic-profile records from search pages, stored per run and summarised.

    Writes a raw CSV snapshot per run and a run summary holding the run's
    distinct locations and the range of its raw price texts.
    """
    shared_root(spark)
    # The records feed three outputs: the pages are parsed once.
    records = extract.listing_records(pages, search_runs, extract.BASIC).checkpoint(eager=True)
    raw = _in_scrape_order(records, _page_numbers(pages))
    sinks.csv_snapshot_sink(raw.select(LISTINGS_RAW.fieldNames()), f"{root}/raw")
    locations = (profile.distinct_values(raw).groupBy("run_id")
                 .agg(F.transform(F.array_sort(F.collect_list(F.struct("ord", "location"))),
                                  lambda s: s["location"]).alias("locations")))
    summary = (raw.groupBy("run_id").agg(F.count("*").alias("rows"))
               .join(profile.raw_price_range(raw), ["run_id"], "left")
               .join(locations, ["run_id"], "left"))
    summary.write.mode("overwrite").parquet(f"{root}/reports/run_summary")
    return records


def product_etl(spark: SparkSession, products: DataFrame, root: str, as_of: dt.datetime,
                prefix: str = "processed/products_") -> DataFrame:
    """Newest product file with taxed and discounted prices, complete rows only.

    The result is written as a timestamped CSV; the run summary records the
    row count, the source key and the output key.
    """
    newest = scans.latest_by_key(products, "file_key", prefix)
    result = filters.drop_incomplete_rows(filters.derive_prices(newest.select(PRODUCT_COLUMNS), as_of))
    out_key = f"processed/products_transformed_{_stamp(as_of)}.csv"
    result.write.mode("overwrite").options(**sinks.CSV_WRITE).csv(f"{root}/{out_key}")
    summary = result.agg(F.count("*").alias("rows"), F.max("file_key").alias("source_key")).withColumn(
        "output_key", F.lit(out_key))
    summary.write.mode("overwrite").parquet(f"{root}/reports/run_summary")
    return result


def retention_sweep(spark: SparkSession, objects: DataFrame, root: str, as_of: dt.datetime,
                    days: int = 30) -> DataFrame:
    """Keep or expire each raw snapshot; ``reports/retention`` counts the expired ones.

    This is always a dry run: the verdicts are stored for whoever deletes.
    """
    scans.retention_verdicts(objects, as_of, days).write.mode("overwrite").parquet(f"{root}/retention")
    verdicts = spark.read.parquet(f"{root}/retention")
    _write_report(scans.retention_report(verdicts), f"{root}/reports/retention")
    return verdicts


def retention_delete(spark: SparkSession, objects: DataFrame, root: str, as_of: dt.datetime, days: int = 30,
                     dry_run: bool = True) -> DataFrame:
    """Delete expired raw snapshots from a store that this run makes of ``objects``.

    Returns every object with whether it was marked ``expired`` and is still
    ``present``.  A dry run only counts what it would delete.
    ``reports/retention_delete`` counts the expired objects by outcome, and
    ``reports/retention_failures`` lists those that could not be deleted.
    """
    shared_root(spark)
    stored = store.OwnStore(spark, objects)
    verdicts = scans.retention_verdicts(objects, as_of, days).where("verdict = 'expire'").select("key")
    marked = objects.select("bucket", "key").join(verdicts.withColumn("bucket", F.lit(scans.RAW_BUCKET)), ["bucket", "key"],
                                                  "left_semi")
    swept = stored.delete(marked, dry_run)
    _write_report(swept.groupBy("outcome").agg(F.count("*").alias("objects")).withColumn("dry_run", F.lit(dry_run)),
                  f"{root}/reports/retention_delete")
    _write_report(swept.where("outcome = 'failed'"), f"{root}/reports/retention_failures")
    left = stored.present(objects)
    return (left.join(swept.select("bucket", "key", F.lit(True).alias("expired")), ["bucket", "key"], "left")
            .select("key", "bucket", F.coalesce("expired", F.lit(False)).alias("expired"),
                    (F.col("outcome") == "present").alias("present")))


def raw_archive(spark: SparkSession, listings: DataFrame, root: str, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Expired raw snapshots moved into one Parquet archive by day, returned as read back.

    The snapshots are those that this run stores of ``listings`` itself; see
    ``archive_snapshots``.
    """
    return archive_snapshots(store.OwnSnapshots(listings), root, as_of, days)


def archive_snapshots(snapshots: store.OwnSnapshots, root: str, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Move snapshots past the retention into ``archive/``, partitioned by day.

    Only rows that the archive lacks are added, so archiving a snapshot again adds
    nothing and a late one joins its day.  A snapshot is removed once all of its
    rows are found in the archive.  ``reports/archive`` counts the snapshots and
    rows that were moved, and the snapshots held back.
    """
    day = F.substring("run_id", 1, 8)
    date = F.when(day.rlike("^[0-9]{8}$"), F.try_to_date(day, "yyyyMMdd"))
    expired = snapshots.rows().where(scans.is_expired(date, as_of, days))
    spark, path = expired.sparkSession, f"{root}/archive"
    rows = filters.normalize_missing(expired).select(day.alias("day"), *RAW_COLUMNS).distinct().checkpoint()
    touched = [r.day for r in rows.select("day").distinct().collect()]
    # An archive without rows is one too.
    rows.limit(0).write.mode("append").partitionBy("day").parquet(path)

    def archived() -> DataFrame:
        return scans.read_partitioned(spark, path, LISTINGS_RAW, ["day"]).select("day", *RAW_COLUMNS)

    # Only the days of these snapshots are read.
    lacking = rows.subtract(archived().where(F.col("day").isin(touched)))
    lacking.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)
    held = rows.subtract(archived().where(F.col("day").isin(touched))).select("run_id").distinct().checkpoint()
    moved = rows.join(held, "run_id", "left_anti")
    snapshots.remove(moved)
    _write_report(moved.agg(F.count_distinct("run_id").alias("snapshots"), F.count("*").alias("rows"))
                  .withColumn("held_back", F.lit(held.count())), f"{root}/reports/archive")
    return archived()


def price_estimate(spark: SparkSession, warehouse: DataFrame, root: str) -> DataFrame:
    """A fair price for every warehouse listing.

    ``reports/price_estimate`` holds the error on held-out listings beside that of
    the median price of their phone model.
    """
    estimate.estimate_prices(warehouse).write.mode("overwrite").parquet(f"{root}/estimates")
    estimates = spark.read.parquet(f"{root}/estimates")
    _write_report(estimate.estimate_errors(warehouse, estimates), f"{root}/reports/price_estimate")
    return estimates


def run_summary(spark: SparkSession, search_runs: DataFrame, listings: DataFrame, root: str,
                source: str) -> DataFrame:
    """The summary of each scrape run, stored with where its rows came from and where it went."""
    output = f"{root}/run_summary"
    (quality.run_summary(search_runs, listings)
     .withColumns({"source": F.lit(source), "output": F.lit(output)}).write.mode("overwrite").parquet(output))
    return spark.read.parquet(output).drop("source", "output")
