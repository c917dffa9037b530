"""Writers for the raw, processed, hourly, daily and keyword zones.

Every writer is idempotent per partition: a run (or hour, day, keyword slug)
is written with dynamic partition overwrite, so rewriting it replaces only its
own folder and a retried task or job never doubles rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepost.functions import text as X
from tradepost.schemas import WAREHOUSE, WAREHOUSE_UPDATES, WAREHOUSE_WIDTHS

# CSV dialect of the stored snapshots; see ``scans.CSV_READ``.
CSV_WRITE = {"header": "true", "escape": '"', "quote": '"', "quoteAll": "false",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "nullValue": "", "emptyValue": '""'}


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet",
                      options: dict[str, str] | None = None, compression: str | None = None) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds.

    The ``rebalance`` hint clusters rows by the partition columns so each task
    writes few files per partition, while adaptive execution still splits a
    partition that is too large for one task.
    """
    writer = (df.hint("rebalance", *by).write
              .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by))
    if options:
        writer = writer.options(**options)
    if compression:
        writer = writer.option("compression", compression)
    writer.format(fmt).save(path)


def csv_snapshot_sink(listings: DataFrame, path: str, by: str = "run_id") -> None:
    """One headed CSV snapshot per run; a rewritten run replaces its own snapshot only."""
    write_partitioned(listings, path, [by], fmt="csv", options=CSV_WRITE)


def named_csv_sink(rows: DataFrame, path: str, name: Column) -> None:
    """Headed CSV outputs directly under ``path``, each under the name that its rows give.

    Spark names the folders of a partitioned write itself, so the rows are
    written to a staging folder and tasks then move each output to its place.
    An output is a folder of part files, which Spark reads like a file.  One that
    a repeated task has moved before is left alone.
    """
    staged = f"{path}-staged-{uuid.uuid4().hex[:12]}"
    named = rows.withColumn("_output", F.base64(F.encode(name, "UTF-8")))
    # Letters, digits and two marks only: the folder's name is the same everywhere.
    named = named.withColumn("_output", F.translate("_output", "+/=", "-_"))
    write_partitioned(named, staged, ["_output"], fmt="csv", options=CSV_WRITE)
    names = named.select("_output", name.alias("name")).distinct()

    def move(batches):
        from pyarrow import fs
        files, source = fs.FileSystem.from_uri(staged)
        target = source[:source.rindex("-staged-")]
        files.create_dir(target)
        for batch in batches:
            for folder, output in zip(*(column.to_pylist() for column in batch.columns)):
                if files.get_file_info(f"{source}/_output={folder}").type != fs.FileType.NotFound:
                    files.move(f"{source}/_output={folder}", f"{target}/{output}")
            yield batch

    names.mapInArrow(move, names.schema).write.format("noop").mode("overwrite").save()


def processed_sink(clean: DataFrame, root: str, stamp: str, check=None) -> tuple[str, str]:
    """Write clean rows as Snappy Parquet, then a CSV twin made from that Parquet.

    The rows are computed once: they are written to a staging folder under
    ``root``, ``check`` (if given) is run on the staged copy and may raise, and
    only then is the staged folder renamed to its published place.  An earlier
    result under the same stamp is replaced, so a job can be run again.  The CSV twin
    is produced from the published files, so both copies hold the same rows
    under the same run stamp.
    """
    spark = clean.sparkSession
    base = root.rstrip("/")
    staged = f"{base}/_staging/processed/{stamp}/listings.parquet"
    parquet_path = f"{base}/processed/{stamp}/listings.parquet"
    csv_path = f"{base}/processed/{stamp}/listings.csv"
    clean.write.mode("overwrite").option("compression", "snappy").parquet(staged)
    if check is not None:
        check(spark.read.parquet(staged))
    _rename(spark, staged, parquet_path)
    spark.read.parquet(parquet_path).write.mode("overwrite").options(**CSV_WRITE).csv(csv_path)
    return parquet_path, csv_path


def _rename(spark, source: str, target: str) -> None:
    """Publish a folder this job just wrote; an earlier result there is overwritten."""
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(dst.getParent())
    if fs.exists(dst):
        spark.read.parquet(source).write.mode("overwrite").option("compression", "snappy").parquet(target)
    elif not fs.rename(src, dst):
        raise IOError(f"could not publish {source} as {target}")


def json_records_sink(df: DataFrame, path: str) -> None:
    """JSON records, one object per line (splittable), non-ASCII kept as is."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def run_documents(detailed: DataFrame, source: str = "marketplace", version: str = "1.0") -> DataFrame:
    """One nested document per run: metadata header and the run's items by ``seq``.

    A run's items are bounded by the search item limit, so gathering them in
    one row is safe.
    """
    item = F.struct("seq", "url", "title", "price")
    created = X.run_time("run_id")
    return detailed.groupBy("run_id").agg(
        F.struct(X.naive_format(created, "yyyy-MM-ddTHH:mm:ss").alias("created_at"),
                 F.lit(source).alias("source"), F.lit(version).alias("version")).alias("metadata"),
        F.array_sort(F.collect_list(item)).alias("items"))


def json_document_sink(detailed: DataFrame, path: str) -> None:
    """Write one document per run, each in its run's folder."""
    write_partitioned(run_documents(detailed), path, ["run_id"], fmt="json")


def keyword_partitioned_sink(listings: DataFrame, path: str) -> None:
    """Raw rows split into ``keyword_slug=/run_id=`` folders; keyword stays a column."""
    slugged = listings.withColumn("keyword_slug", X.keyword_slug("keyword"))
    write_partitioned(slugged, path, ["keyword_slug", "run_id"], fmt="csv", options=CSV_WRITE)


def hourly_replace_sink(snapshots: DataFrame, path: str) -> None:
    """Hourly snapshot folders; each hour written is replaced whole."""
    write_partitioned(snapshots, path, ["hour"])


def daily_table_sink(daily: DataFrame, path: str) -> None:
    """Daily keyed tables; each day written is replaced whole."""
    write_partitioned(daily, path, ["day"])


SQL_TYPES = {"string": "TEXT", "bigint": "BIGINT", "int": "INTEGER", "boolean": "BOOLEAN", "timestamp_ntz": "TIMESTAMP"}


def warehouse_ddl(table: str) -> str:
    """Statement that creates the warehouse table if it is absent, from ``schemas.WAREHOUSE``."""
    extras = {"id": "GENERATED ALWAYS AS IDENTITY PRIMARY KEY", "url": "NOT NULL UNIQUE",
              "created_at": "DEFAULT now()"}
    columns = []
    for f in WAREHOUSE.fields:
        kind = f.dataType.simpleString()
        width = WAREHOUSE_WIDTHS.get(f.name)
        sql_type = f"VARCHAR({width})" if width else SQL_TYPES.get(kind, kind.upper())
        columns.append(" ".join(filter(None, [f.name, sql_type, extras.get(f.name)])))
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(columns)})"


def warehouse_upsert_sql(table: str, staging: str, columns: list[str]) -> str:
    """One set-based upsert by URL: known listings take only ``schemas.WAREHOUSE_UPDATES``."""
    names = ", ".join(columns)
    updates = ", ".join(f"{c} = excluded.{c}" for c in WAREHOUSE_UPDATES)
    return f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} ON CONFLICT (url) DO UPDATE SET {updates}"


def jdbc_staged_load(clean: DataFrame, url: str, table: str, staging: str,
                     properties: dict[str, str], batch_size: int = 1000) -> int:
    """Load clean rows into a JDBC warehouse table through a staging table.

    The target is created if absent; the staging table is replaced by a
    distributed JDBC write in ``batch_size``-row batches; one set-based upsert
    statement then runs on the database.  Prices that do not fit
    ``decimal(10,2)`` are staged as NULL and their number is returned.  Any
    database error is raised.  Needs the database's JDBC driver on the
    classpath.
    """
    overflow = F.col("price_numeric").isNotNull() & F.col("price_numeric").try_cast("decimal(10,2)").isNull()
    staged = clean.withColumn("price_numeric", F.col("price_numeric").try_cast("decimal(10,2)"))
    overflows = clean.agg(F.count_if(overflow)).first()[0]
    (staged.write.mode("overwrite").option("batchsize", str(batch_size))
     .option("truncate", "false").jdbc(url, staging, properties=properties))
    jvm = clean.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(warehouse_ddl(table))
        stmt.execute(warehouse_upsert_sql(table, staging, clean.columns))
    finally:
        conn.close()
    return overflows
