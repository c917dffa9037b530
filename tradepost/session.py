"""Spark session defaults and shared output locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the package expects: adaptive execution (runtime
# coalescing and skew-join splitting), a UTC session clock so naive scrape
# times read back unchanged, and Arrow for the HTML parsing batches.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stored pages are tens of kilobytes each: small Arrow batches keep the
    # page-reading Python workers' memory bounded.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def build_session(app: str = "tradepost", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them here.  When
    the setting is absent and the session runs in local mode, a private folder
    is created and registered as the checkpoint directory; a cluster session
    without the setting is an error, because a machine-local folder would not
    be visible to the other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tradepost-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Executors run the page-reading batches, which import ``tradepost``.  When
    the package was not submitted with ``--py-files``, it is zipped and placed
    in the shared checkpoint folder (copied there through the Hadoop file
    system when that folder is not local), then added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    submitted = sc.getConf().get("spark.submit.pyFiles", "") or ""
    if app in _SHIPPED or "tradepost" in submitted:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{fresh_dir(spark, 'package')}/tradepost.zip"
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" not in local and not target.startswith(("hdfs:", "s3a:", "gs:", "abfs:")):
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as fh:
            fh.write(buf.getvalue())
    else:
        staging = tempfile.mkdtemp(prefix="tradepost-pkg-")
        with open(os.path.join(staging, "tradepost.zip"), "wb") as fh:
            fh.write(buf.getvalue())
        jvm = sc._jvm
        dest = jvm.org.apache.hadoop.fs.Path(target)
        dest.getFileSystem(sc._jsc.hadoopConfiguration()).copyFromLocalFile(
            jvm.org.apache.hadoop.fs.Path(os.path.join(staging, "tradepost.zip")), dest)
    sc.addPyFile(target)
    _SHIPPED.add(app)
