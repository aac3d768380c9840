"""Session construction and the storage locations jobs write to."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "devpulse", extra: dict | None = None) -> SparkSession:
    """A session with the settings every job assumes: UTC, AQE, Arrow, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: event dates, clock hours and shard months are UTC by definition."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage that ``path`` names; storage errors are raised."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder rather than one file; a missing path is an error."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(where)
    return [entry.getPath().getName() for entry in found]


def warehouse_root(spark: SparkSession) -> str:
    """Where curated tables live: the session's warehouse folder (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    Falls back to a folder inside the warehouse (also shared storage) when the
    session names none, and registers it with the SparkContext so that
    ``DataFrame.checkpoint`` and MLlib's tree checkpointing can use it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


_SHIPPED: set = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session (like ``--py-files``).

    Operators that run pandas code on executors call this once per
    SparkContext. When the package is installed on the workers already, the
    shipped copy is simply never used first on the path.
    """
    sc = spark.sparkContext
    token = (id(sc), sc.applicationId)
    with _SHIP_LOCK:
        if token not in _SHIPPED:
            _add_package(sc)
            _SHIPPED.add(token)


def _add_package(sc) -> None:
    """Zip the package's modules and SQL files into a fresh folder and add the zip to the context."""
    import os
    import tempfile
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="devpulse-pyfiles-")
    archive = os.path.join(out_dir, "devpulse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
