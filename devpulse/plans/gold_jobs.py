"""Batch refresh of the scoped events and the three gold tables, and archive inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import curated, gold, ingest
from ..session import warehouse_root
from ..sources.claims import exclusive
from ..sources.csv_io import export_csv, read_csv_table
from ..sources.tables import DEFAULT_NAMESPACE, replace_table, table_location, write_parquet
from . import inputs

GOLD_TABLES = ("scoped_events", "developer_daily_metrics", "pr_lifecycle", "team_weekly_summary")


def _export_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or warehouse_root(spark)).rstrip('/')}/exports/{name}"


def scoped_events_job(spark: SparkSession, data_dir: str, periods=ingest.DEFAULT_PERIODS,
                      root: str | None = None) -> DataFrame:
    """Read the chosen shards, scope and flatten them, and replace ``gold.scoped_events``."""
    return replace_table(inputs.scoped(spark, data_dir, periods), "scoped_events", root=root)


def daily_metrics_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the daily developer metrics and replace the table, partitioned by event_date."""
    return replace_table(inputs.daily(spark, data_dir), "developer_daily_metrics", root=root,
                         partition_by="event_date").select(*schemas.DAILY.fieldNames())


def pr_lifecycle_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build one row per pull request and replace the lifecycle table."""
    return replace_table(gold.pr_lifecycle(inputs.scoped(spark, data_dir)), "pr_lifecycle", root=root)


def weekly_summary_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the weekly repository summary and replace the weekly table."""
    return replace_table(inputs.weekly(spark, data_dir), "team_weekly_summary", root=root)


def build_gold_tables(spark: SparkSession, data_dir: str, periods=ingest.DEFAULT_PERIODS,
                      root: str | None = None) -> DataFrame:
    """The whole batch refresh: scoped events, then daily, lifecycle and weekly tables.

    The scoped table is written first and the later tables read it back, so
    the archive is scanned once; the weekly table is built from the written
    daily table. Each table is replaced in full, so a rerun gives the same
    tables. Returns (table_name, row_count) per written table.
    """
    scoped = replace_table(inputs.scoped(spark, data_dir, periods), "scoped_events", root=root)
    daily = replace_table(gold.developer_daily_metrics(scoped), "developer_daily_metrics", root=root,
                          partition_by="event_date")
    lifecycle = replace_table(gold.pr_lifecycle(scoped), "pr_lifecycle", root=root)
    weekly = replace_table(gold.team_weekly_summary(daily), "team_weekly_summary", root=root)
    counts = None
    for name, table in zip(GOLD_TABLES, (scoped, daily, lifecycle, weekly)):
        part = table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def refreshed_activity(spark: SparkSession, data_dir: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Refresh the gold tables; the rows of the daily and the weekly one, which a later refresh leaves alone.

    Refreshes started together run one after the other.
    """
    with exclusive(spark, table_location(spark, DEFAULT_NAMESPACE, "refresh", root)):
        build_gold_tables(spark, data_dir, root=root).collect()
        return tuple(inputs.materialize(spark.read.table(f"gold.{t}")) for t in ("developer_daily_metrics", "team_weekly_summary"))


def commit_messages_job(spark: SparkSession, data_dir: str, periods=("2026-01",),
                        root: str | None = None) -> DataFrame:
    """Extract first-commit messages of tracked pushes and export them as a headed CSV."""
    texts = ingest.commit_messages(inputs.archive(spark, data_dir, periods), inputs.active_repos(spark, data_dir))
    path = _export_dir(spark, "commit_messages_csv", root)
    export_csv(texts, path)
    return texts


def filter_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All archive rows (every shard) of active tracked repos and the four metric event types."""
    return ingest.filter_events(inputs.archive(spark, data_dir, None), inputs.active_repos(spark, data_dir))


def union_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scope each of the default monthly shards separately and stack them."""
    return ingest.union_periods(inputs.archive(spark, data_dir, None), inputs.active_repos(spark, data_dir))


def archive_sample_job(spark: SparkSession, data_dir: str, n: int = 200, root: str | None = None) -> DataFrame:
    """Save the first n tracked events in time order as a Parquet folder and return it."""
    sample = ingest.archive_sample(inputs.archive(spark, data_dir), inputs.active_repos(spark, data_dir), n)
    path = _export_dir(spark, "archive_sample", root)
    write_parquet(sample, path)
    return spark.read.parquet(path)


def distinct_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.distinct_values(inputs.scoped(spark, data_dir))


def archive_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every shard of the archive."""
    return ingest.archive_profile(inputs.archive(spark, data_dir, None))


def event_feed_job(spark: SparkSession, data_dir: str, n: int = 20, newest_first: bool = True) -> DataFrame:
    return ingest.event_feed(inputs.scoped(spark, data_dir), n, newest_first)


def developer_day_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.day_totals(spark, data_dir)


def weekly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.weekly_totals(inputs.weekly(spark, data_dir))


def csv_round_trip_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the daily table as a headed CSV and read it back with the declared daily schema."""
    path = _export_dir(spark, "developer_daily_metrics_csv", root)
    export_csv(inputs.daily(spark, data_dir), path)
    return read_csv_table(spark, path, schemas.DAILY)


def pr_openings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per PR: earliest opening and its opener."""
    return gold.pr_openings(inputs.scoped(spark, data_dir))


def pr_closings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per PR: earliest close and the any-merge flag."""
    return gold.pr_closings(inputs.scoped(spark, data_dir))


def pr_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per PR: review count and counts by review state."""
    return gold.pr_reviews(inputs.scoped(spark, data_dir))


def curated_events_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each event of the tracked repositories once, with current names, over all shards; replaces the curated table."""
    events = curated.curated_events(inputs.archive(spark, data_dir, None), inputs.tracked(spark, data_dir))
    return replace_table(events, "curated_events", root=root)
