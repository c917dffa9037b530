"""Loading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` in folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """Pattern for a file stream over one stored table, be it a file or a folder of files.

    A stream takes a plain path for a folder; as a pattern it may also name a file.
    """
    return table_path(base, name)[:-1] + "[t]"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def has_table(spark: SparkSession, base: str, name: str) -> bool:
    """Whether the folder holds a stored table of that name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
