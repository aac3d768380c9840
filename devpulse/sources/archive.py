"""Reading the raw event archive and the small side tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_archive(spark: SparkSession, path: str, periods: Iterable[str] | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Scan the event archive with its declared schema, keeping only the chosen shards.

    ``periods`` are ``YYYY-MM`` shard names matched on the ``period`` column; when
    the archive is laid out as ``period=...`` folders this prunes whole folders,
    otherwise it becomes a pushed-down Parquet filter. ``fmt`` may be ``json`` for
    newline-delimited JSON exports of the same records.
    """
    reader = spark.read.schema(schemas.ARCHIVE).format(fmt)
    df = reader.load(path)
    if periods is not None:
        df = df.where(F.col("period").isin(list(periods)))
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table from a data folder, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_tracked_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_repos", schemas.TRACKED_REPOS)


def active_repo_names(tracked: DataFrame) -> DataFrame:
    """Names of repositories whose tracking is on, exactly as entered (no trimming or case folding)."""
    return tracked.where(F.col("active")).select("repo_name").distinct()
