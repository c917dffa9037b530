"""Readers for stored listing files and object listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepost.functions import text as X
from tradepost.operators import filters

# CSV dialect shared by the writers and readers: quotes doubled inside quoted
# fields, embedded line breaks allowed, no trimming, NULL as an unquoted empty
# field and the empty string as a quoted one.  The reader's NULL marker is a
# lone U+0001, which no stored field holds, so that a quoted empty field reads
# back as an empty string rather than NULL.
CSV_READ = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "nullValue": "\u0001", "emptyValue": "", "mode": "FAILFAST"}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             tokens: list[str] | None = None) -> DataFrame:
    """Read headed CSV files; missing-value tokens in string columns become NULL.

    Without a ``schema`` the column types are inferred from the data.
    """
    reader = spark.read.options(**CSV_READ)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return filters.normalize_missing(reader.csv(path), tokens)


def csv_scan_declared(spark: SparkSession, path: str, declared: T.StructType,
                      tokens: list[str] | None = None) -> DataFrame:
    """Read headed CSV with inferred types, returned in the declared types.

    Columns declared as text are read as text, so inference never rewrites
    them (a column of timestamps keeps its exact spelling); other columns take
    the first type that holds all of their values and are then cast to the
    declared one.  Spark's own inference is left out: over whole-file records
    its time grows with the square of the number of files.
    """
    lines = spark.read.text(path)
    header = lines.where("_metadata.file_block_start = 0").select("value").first()
    names = (spark.read.options(**CSV_READ).csv(spark.sparkContext.parallelize([header.value], 1)).columns
             if header else [c for c in declared.fieldNames() if c not in lines.columns])
    # Columns beside the line itself come from the folders' names.
    names += [c for c in lines.columns if c != "value"]
    text = T.StructType([T.StructField(c, T.StringType()) for c in names])
    rows = filters.normalize_missing(spark.read.options(**CSV_READ).schema(text).csv(path), tokens)
    typed = [f.name for f in declared.fields if not isinstance(f.dataType, T.StringType)]
    return align(rows.withColumns({c: F.col(c).cast(t) for c, t in fitting_types(rows, typed).items()}), declared)


INFERRED_TYPES = ["int", "bigint", "double", "boolean", "timestamp_ntz"]


def fitting_types(rows: DataFrame, columns: list[str]) -> dict[str, str]:
    """The first of ``INFERRED_TYPES`` that holds every value of each text column, else text."""
    misfits = [F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()) for c in columns for t in INFERRED_TYPES]
    if not columns:
        return {}
    counts = iter(rows.agg(F.array(*misfits)).first()[0])
    fits = {c: [t for t in INFERRED_TYPES if next(counts) == 0] for c in columns}
    return {c: (fits[c] or ["string"])[0] for c in columns}


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types ; a value that does not fit makes the job fail."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def json_records_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read files that each hold one JSON array of record objects."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def check_parquet_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail if a file under ``path`` lacks a declared column or holds it in another type.

    The merged footers show another type, or a column that no file has.  For one
    that only some files lack, tasks look into every file's own footer.
    """
    found = spark.read.option("mergeSchema", "true").parquet(path).schema
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    declared = set(schema.fieldNames())

    def footers(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs
        for batch in batches:
            rows = []
            for name in batch.column("path").to_pylist():
                files, file = fs.FileSystem.from_uri(name)
                rows += [(name, column) for column in declared - set(pq.read_schema(file, filesystem=files).names)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], ["path", "lacks"])

    if not problems:
        stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
        lacking = stored.mapInArrow(footers, "path string, lacks string").first()
        problems += [f"{lacking.path} has no column {lacking.lacks}"] if lacking else []
    if problems:
        raise ValueError(f"schema mismatch in {path}: " + "; ".join(problems))


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, failing on a file that does not match it."""
    check_parquet_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def flatten_documents(docs: DataFrame) -> DataFrame:
    """One row per item of each nested document; empty documents keep one row."""
    item = F.col("item")
    return (docs.select("doc_key", "metadata", F.posexplode_outer("items").alias("pos", "item"))
            .select("doc_key",
                    F.col("metadata.created_at").alias("created_at"),
                    F.col("metadata.source").alias("source"),
                    F.col("metadata.version").alias("version"),
                    (F.col("pos") + 1).cast("int").alias("item_pos"),
                    item["id"].alias("item_id"), item["value"].alias("item_value")))


def json_document_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder of nested JSON documents and flatten them to item rows."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    docs = reader.json(path).withColumn("doc_key", F.col("_metadata.file_path"))
    return flatten_documents(docs)


def object_manifest(objects: DataFrame, bucket: str, prefix: str) -> DataFrame:
    """Stored objects of a bucket under a key prefix (sub-folders included)."""
    return (objects.filter((F.col("bucket") == bucket) & F.col("key").startswith(prefix))
            .select("key", "size", F.col("last_modified").cast("timestamp_ntz").alias("last_modified")))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file-system scheme, as file listings report it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` as a table of key, size and modification time.

    Only file metadata is selected, so the binary-file source never reads the
    file contents.  An empty folder gives no rows.
    """
    root = qualified(spark, path).rstrip("/") + "/"
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .select("path", "length", "modificationTime"))
    except Exception as exc:  # an absent or empty folder is an empty manifest
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            schema = "key string, size bigint, last_modified timestamp_ntz"
            return spark.createDataFrame([], schema)
        raise
    return files.select(F.replace("path", F.lit(root), F.lit("")).alias("key"),
                        F.col("length").alias("size"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"))


def latest_by_key(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Rows of the greatest ``key`` starting with ``prefix`` (byte order)."""
    candidates = rows.filter(F.col(key).startswith(prefix))
    newest = candidates.agg(F.max(key)).scalar()
    return candidates.filter(F.col(key) == newest)


def latest_snapshot_scan(spark: SparkSession, folder: str, prefix: str, fmt: str = "csv",
                         schema: T.StructType | None = None) -> DataFrame | None:
    """Read only the newest entry under ``folder`` whose name starts with ``prefix``.

    An entry is a file or a folder of part files directly under ``folder``;
    the greatest name wins.  Only the chosen name reaches the driver; no
    matching entry gives ``None``.
    """
    entries = file_manifest(spark, folder).select(F.substring_index("key", "/", 1).alias("entry"))
    newest = entries.filter(F.col("entry").startswith(prefix)).agg(F.max("entry")).first()[0]
    if newest is None:
        return None
    reader = spark.read.options(**CSV_READ) if fmt == "csv" else spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(f"{folder.rstrip('/')}/{newest}")


# Where the listing flows keep their raw snapshots.
RAW_BUCKET = "marketplace-data"


def snapshot_dates(objects: DataFrame, bucket: str = RAW_BUCKET, prefix: str = "raw/") -> DataFrame:
    """Date encoded in each raw snapshot's name; unparsable names give NULL."""
    return (objects.filter((F.col("bucket") == bucket) & F.col("key").startswith(prefix))
            .select("key", X.snapshot_file_date("key").alias("file_date")))


def is_expired(file_date: Column, as_of, days: int = 30) -> Column:
    """Whether a date's midnight is before ``as_of - days``; false without a date."""
    cutoff = F.timestamp_add("DAY", F.lit(-days), X.timestamp_literal(as_of))
    return file_date.isNotNull() & (file_date.cast("timestamp_ntz") < cutoff)


def expiry(dated: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Keep or expire dated objects: expired when the date's midnight is before ``as_of - days``."""
    return dated.select("key", "file_date",
                        F.when(is_expired(F.col("file_date"), as_of, days), F.lit("expire")).otherwise(F.lit("keep")).alias("verdict"))


def retention_verdicts(objects: DataFrame, as_of, days: int = 30,
                       bucket: str = RAW_BUCKET, prefix: str = "raw/") -> DataFrame:
    """Keep or expire each raw snapshot by the date in its name.

    Only objects under ``prefix`` are considered; names without a date are kept.
    """
    return expiry(snapshot_dates(objects, bucket, prefix), as_of, days)


def retention_report(verdicts: DataFrame) -> DataFrame:
    """One row: objects checked, objects expired and that nothing was deleted."""
    return verdicts.agg(F.count("*").alias("checked"),
                        F.count_if(F.col("verdict") == "expire").alias("expired"),
                        F.lit(True).alias("dry_run"))


def run_folder_dates(files: DataFrame) -> DataFrame:
    """Date of each file in a ``run_id=yyyyMMdd_HHmmss`` folder; other files get NULL."""
    day = F.regexp_extract("key", "(?:^|/)run_id=([0-9]{8})_[0-9]{6}/", 1)
    return files.select("key", F.when(day != "", F.try_to_date(day, "yyyyMMdd")).alias("file_date"))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partition_columns: list[str],
                     fmt: str = "parquet") -> DataFrame:
    """Read a partitioned folder with string partition values (no type inference)."""
    fields = [f for f in schema.fields if f.name not in partition_columns]
    full = T.StructType(fields + [T.StructField(c, T.StringType()) for c in partition_columns])
    reader = spark.read.schema(full)
    if fmt == "csv":
        reader = reader.options(**CSV_READ)
    return reader.format(fmt).load(path)
