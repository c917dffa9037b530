"""Incremental snapshot tables, streaming gates and raw landing.

Every job reads a file stream, keeps its progress in a checkpoint and writes
through ``foreachBatch`` or the exactly-once file sink.  ``foreachBatch`` may
replay a micro-batch after a failure, so each batch first lands its rows under
its own batch id (a replay overwrites the same folder), and every derived
table is recomputed for the partitions the batch touched from all landed rows.
The results therefore depend only on which rows have arrived, not on how they
were grouped into micro-batches or how often a batch ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepost.functions import text as X
from tradepost.operators import dedup, filters, merge, profile, quality
from tradepost.sources import scans, sinks
from tradepost.schemas import LISTINGS_DETAILED, LISTINGS_RAW


def _stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None,
            name_glob: str | None) -> DataFrame:
    """Parquet files arriving in the folder ``source`` (optionally only names matching a glob).

    A micro-batch takes all files that wait, unless ``files_per_batch`` bounds
    them.  A backlog of many files is then worked off at once, and what a batch
    rewrites is not rewritten for each of them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(source)


def _land(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write the batch's rows by day under its id; a replayed batch overwrites them."""
    (batch.withColumn("day", X.day_of_run("run_id")).hint("rebalance", "day").write.mode("overwrite")
     .partitionBy("day").parquet(f"{root}/landed/batch_id={batch_id}"))


def _touched_days(batch: DataFrame) -> list[str]:
    """Days of one micro-batch's runs: a few values, which prune the landed folders to read."""
    return [r.day for r in batch.select(X.day_of_run("run_id").alias("day")).distinct().collect() if r.day is not None]


def _landed(spark: SparkSession, root: str, schema: T.StructType, days: list[str]) -> DataFrame:
    """All landed rows of the given days."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType()), T.StructField("day", T.StringType())])
    return spark.read.schema(full).parquet(f"{root}/landed").filter(F.col("day").isin(days)).drop("batch_id", "day")


def incremental_snapshots(spark: SparkSession, source: str, root: str, name_glob: str | None = None,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Fold arriving detailed runs into ``hourly/`` and ``daily/`` tables under ``root``.

    Each micro-batch lands its rows by day, then rebuilds the daily merge and
    the hourly snapshots of the days it touched from every landed sighting of
    those days; the applied run ids are recorded in ``applied/``.  A late run
    lands in its own day and hour.  Rows repeated by a re-delivered file carry
    the same ``seq`` and are counted once.
    """
    stream = _stream(spark, source, LISTINGS_DETAILED, files_per_batch, name_glob)

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = _touched_days(batch)
        if not days:
            return
        _land(batch, root, batch_id)
        sightings = _landed(spark, root, LISTINGS_DETAILED, days).dropDuplicates(["seq"])
        sinks.daily_table_sink(merge.daily_merge(sightings), f"{root}/daily")
        sinks.hourly_replace_sink(merge.hourly_snapshots(sightings), f"{root}/hourly")
        applied = batch.groupBy("run_id").agg(F.count("*").alias("rows")).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint"))
        applied.write.mode("overwrite").parquet(f"{root}/applied/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily tables an incremental snapshot job has written."""
    schema = T.StructType(LISTINGS_DETAILED.fields + [T.StructField("day", T.StringType())])
    return spark.read.schema(schema).parquet(f"{root}/daily").select("day", *LISTINGS_DETAILED.fieldNames())


def read_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The hourly snapshots an incremental snapshot job has written."""
    schema = T.StructType(LISTINGS_DETAILED.fields + [T.StructField("hour", T.StringType())])
    return spark.read.schema(schema).parquet(f"{root}/hourly").select("hour", *LISTINGS_DETAILED.fieldNames())


def streaming_batch_gate(spark: SparkSession, source: str, root: str, name_glob: str | None = None,
                         files_per_batch: int | None = None,
                         available_now: bool = True):
    """Gate raw runs as their rows arrive; passing runs are published to ``raw/``.

    A run's verdict is recomputed from all of its landed rows whenever new rows
    of it arrive, so a run spread over several micro-batches ends with the
    verdict of its complete batch.  Verdicts and published rows are kept under
    the batch that made them, and a run's newest verdict decides which of its
    snapshots counts (``read_gates``, ``read_published``).  A published run that
    stops passing is thereby withdrawn, also after a restart.
    """
    stream = _stream(spark, source, LISTINGS_RAW, files_per_batch, name_glob)

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = _touched_days(batch)
        if not days:
            return
        _land(batch, root, batch_id)
        rows = _landed(spark, root, LISTINGS_RAW, days).join(
            batch.select("run_id").distinct(), ["run_id"], "left_semi")
        stats = filters.normalize_missing(rows).groupBy("run_id").agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("title").isNull()).alias("missing_titles"),
            (F.count("*") - profile.distinct_with_null("url")).alias("duplicate_urls"))
        gates = f"{root}/gates/batch_id={batch_id}"
        quality.gate_rows(stats).write.mode("overwrite").parquet(gates)
        # The verdicts just written are read back instead of computed again.
        passing = spark.read.parquet(gates).filter(F.col("verdict") == "pass").select("run_id")
        sinks.csv_snapshot_sink(rows.join(passing, ["run_id"], "left_semi").select(LISTINGS_RAW.fieldNames()),
                                f"{root}/raw/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


GATE_SCHEMA = ("run_id string, verdict string, rows bigint, missing_titles bigint, duplicate_urls bigint, "
               "batch_id bigint")


def _newest_gates(spark: SparkSession, root: str) -> DataFrame:
    """Each run's newest verdict with the batch that made it."""
    return dedup.keep_last(spark.read.schema(GATE_SCHEMA).parquet(f"{root}/gates"), ["run_id"], order="batch_id")


def read_gates(spark: SparkSession, root: str) -> DataFrame:
    """The newest verdict of every run a streaming gate has seen."""
    return _newest_gates(spark, root).drop("batch_id")


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of the runs that pass by their newest verdict."""
    passing = _newest_gates(spark, root).filter(F.col("verdict") == "pass").select("run_id", "batch_id")
    schema = T.StructType(LISTINGS_RAW.fields + [T.StructField("batch_id", T.LongType())])
    rows = scans.read_partitioned(spark, f"{root}/raw", schema, ["run_id"], fmt="csv")
    return rows.join(passing, ["run_id", "batch_id"], "left_semi").select(LISTINGS_RAW.fieldNames())


def raw_snapshot_stream(spark: SparkSession, source: str, root: str, name_glob: str | None = None,
                        files_per_batch: int | None = None,
                        available_now: bool = True):
    """Land arriving raw rows as per-run CSV snapshots with the exactly-once file sink.

    The sink's own log (``_spark_metadata``) records committed files, so a
    replayed micro-batch never adds rows; readers of the folder see only
    committed files.
    """
    # Rows of a run are brought together first: each batch writes one file for it.
    stream = _stream(spark, source, LISTINGS_RAW, files_per_batch, name_glob).repartition("run_id")
    writer = (stream.writeStream.format("csv").options(**sinks.CSV_WRITE)
              .partitionBy("run_id").option("path", f"{root}/raw")
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_raw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Committed snapshot files only; ``run_id`` comes from the folder names.

    The file sink's log lists the committed files, and with it the partition
    column is discovered from the paths rather than taken from the schema.
    """
    schema = T.StructType([f for f in LISTINGS_RAW.fields if f.name != "run_id"])
    rows = scans.csv_scan(spark, f"{root}/raw", schema)
    return rows.withColumn("run_id", F.col("run_id").cast("string")).select(LISTINGS_RAW.fieldNames())
