"""Stores of a job's own, whose objects tasks write, look up and delete.

The store is a folder that the job makes for itself.  Objects are known by bucket
and key; their files are named by a digest of both, so nothing that stands in the
data can lead to a file outside the store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.schemas import LISTINGS_RAW
from tradepost.session import fresh_dir
from tradepost.sources import scans, sinks

OUTCOME = "bucket string, key string, outcome string, reason string"


def _file(root: str, bucket: str, key: str):
    """File system and path of an object; the two first letters of the digest spread the files over folders."""
    import hashlib

    from pyarrow import fs
    files, folder = fs.FileSystem.from_uri(root)
    name = hashlib.sha256(f"{len(bucket)} {bucket}{key}".encode()).hexdigest()
    return files, f"{folder}/{name[:2]}", f"{folder}/{name[:2]}/{name}"


def _put(root: str, bucket: str, key: str) -> str:
    files, folder, path = _file(root, bucket, key)
    files.create_dir(folder)
    with files.open_output_stream(path) as out:
        out.write(f"{bucket}/{key}\n".encode())
    return "stored"


def _look_up(root: str, bucket: str, key: str) -> str:
    files, _, path = _file(root, bucket, key)
    return "present" if files.get_file_info(path).is_file else "absent"


def _remove(root: str, bucket: str, key: str) -> str:
    files, _, path = _file(root, bucket, key)
    try:
        files.delete_file(path)
    except FileNotFoundError:
        return "absent"
    return "deleted"


class OwnStore:
    """Objects written by this run; only these can be deleted."""

    def __init__(self, spark: SparkSession, objects: DataFrame):
        """Store one object for each row's ``bucket`` and ``key``."""
        self._root = fresh_dir(spark, "store")
        failed = self._each(objects, _put).where("outcome = 'failed'").first()
        if failed:
            raise OSError(f"could not store {failed.key}: {failed.reason}")

    def _each(self, objects: DataFrame, action: Callable[[str, str, str], str]) -> DataFrame:
        """Apply an action to every object once; what goes wrong is told in its row."""
        root = self._root

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.to_pylist()
                for row in rows:
                    try:
                        row |= {"outcome": action(root, row["bucket"], row["key"]), "reason": None}
                    except OSError as error:
                        row |= {"outcome": "failed", "reason": str(error)}
                columns = {c: pa.array([row[c] for row in rows], pa.string())
                           for c in ("bucket", "key", "outcome", "reason")}
                yield pa.RecordBatch.from_pydict(columns)

        return objects.select("bucket", "key").mapInArrow(run, OUTCOME).checkpoint()

    def present(self, objects: DataFrame) -> DataFrame:
        """``bucket``, ``key`` and ``outcome``: whether each object is ``present`` or ``absent``."""
        return self._each(objects, _look_up)

    def delete(self, objects: DataFrame, dry_run: bool = True) -> DataFrame:
        """Delete the objects, or only look them up as long as it is a dry run.

        An object that is gone already is ``absent``, which is no error, so a
        task may be repeated.  One that can't be deleted is ``failed``, with the
        reason, and the others are deleted all the same.
        """
        return self._each(objects, _look_up if dry_run else _remove)


class OwnSnapshots:
    """Raw snapshots written by this run, one CSV snapshot per scrape run; only these can be removed."""

    def __init__(self, listings: DataFrame):
        """Store a snapshot for each ``run_id`` of ``listings``."""
        self._spark = listings.sparkSession
        self._root = fresh_dir(self._spark, "raw")
        self.add(listings)

    def add(self, listings: DataFrame) -> None:
        """Store snapshots of more runs; an earlier snapshot of the same run is replaced."""
        sinks.csv_snapshot_sink(listings.select(LISTINGS_RAW.fieldNames()), self._root)

    def rows(self) -> DataFrame:
        """Rows of all snapshots as stored."""
        return scans.read_partitioned(self._spark, self._root, LISTINGS_RAW, ["run_id"], "csv").select(
            LISTINGS_RAW.fieldNames())

    def remove(self, runs: DataFrame) -> None:
        """Remove the snapshots of the given ``run_id`` values.

        The files are those that reading the store finds.  One that is gone
        already is no error, so a task may be repeated.
        """
        stored = scans.read_partitioned(self._spark, self._root, LISTINGS_RAW, ["run_id"], "csv")
        found = stored.select("run_id", F.col("_metadata.file_path").alias("file")).distinct()
        files = found.join(runs.select("run_id").distinct(), "run_id", "left_semi").select("file").checkpoint()

        def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyarrow import fs
            for batch in batches:
                for name in batch.column("file").to_pylist():
                    system, path = fs.FileSystem.from_uri(name)
                    if system.get_file_info(path).is_file:
                        system.delete_file(path)
                yield batch

        files.mapInArrow(delete, "file string").write.format("noop").mode("overwrite").save()
