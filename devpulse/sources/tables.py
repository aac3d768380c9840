"""Curated table writes: replace in full, partitioned by date, or a small sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists, warehouse_root
from .claims import exclusive

DEFAULT_NAMESPACE = "gold"
# One row for each run that wrote a model's result table: its name, what the run read, and when it was done.
LEDGER = "job_runs"


def table_location(spark: SparkSession, namespace: str, name: str, root: str | None = None) -> str:
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{namespace}.db/{name}"


def replace_table(df: DataFrame, name: str, namespace: str = DEFAULT_NAMESPACE, root: str | None = None,
                  partition_by: str | None = None, source: str | None = None) -> DataFrame:
    """Create the namespace if missing, then replace table ``namespace.name`` in full.

    The table is a Parquet table at an explicit location under ``root`` (the
    session warehouse by default), so a rerun in a fresh session overwrites the
    same files instead of failing on an existing folder. Runs that replace the
    same table at once write one after the other. Returns the table as
    written, read back, which also cuts the lineage of what produced it. With
    ``source``, the ledger of job runs notes what the table was made from.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{namespace}`")
    if partition_by:
        df = df.hint("rebalance", partition_by)
    location = table_location(spark, namespace, name, root)
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with exclusive(spark, location):
        writer.saveAsTable(f"`{namespace}`.`{name}`")
    if source is not None:
        run = spark.range(1).select(F.lit(name).alias("name"), F.lit(source).alias("source"), F.current_timestamp().alias("finished_at"))
        run.write.mode("append").parquet(table_location(spark, namespace, LEDGER, root))
    return spark.read.table(f"`{namespace}`.`{name}`")


def current_table(spark: SparkSession, name: str, source: str, namespace: str = DEFAULT_NAMESPACE,
                  root: str | None = None) -> DataFrame | None:
    """Table ``name`` if the last run that wrote it read ``source``, else None."""
    ledger = table_location(spark, namespace, LEDGER, root)
    if not path_exists(spark, ledger):
        return None
    last = spark.read.parquet(ledger).where(F.col("name") == name).agg(F.max_by("source", "finished_at")).first()[0]
    return spark.read.parquet(table_location(spark, namespace, name, root)) if last == source else None


def write_partitioned(df: DataFrame, path: str, by: str = "event_date") -> None:
    """Replace a Parquet folder partitioned by ``by`` (one folder per value).

    A ``rebalance`` hint clusters rows by the partition column, so each value
    is written by few tasks instead of one small file per task and value, and
    lets AQE split a value too large for one task into several files.
    """
    df.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
