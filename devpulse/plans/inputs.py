"""Input DataFrames shared by the jobs, built lazily from a data folder.

Jobs that run several actions over the same derived table materialise it once
with a reliable ``checkpoint()`` in the cluster's shared checkpoint folder, so
a lost executor recomputes from the checkpoint rather than from the archive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import gold, ingest
from ..session import checkpoint_root, ensure_utc, warehouse_root
from ..sources.archive import read_archive, read_table, read_tracked_repos, table_path
from ..sources.claims import exclusive
from ..sources.tables import replace_table


def archive(spark: SparkSession, data_dir: str, periods=ingest.DEFAULT_PERIODS) -> DataFrame:
    ensure_utc(spark)
    return read_archive(spark, table_path(data_dir, "gh_events"), periods)


def tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tracked_repos(spark, data_dir)


def active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..sources.archive import active_repo_names
    return active_repo_names(tracked(spark, data_dir))


def scoped(spark: SparkSession, data_dir: str, periods=ingest.DEFAULT_PERIODS,
           nested_review_numbers: bool = False) -> DataFrame:
    return ingest.scoped_events(archive(spark, data_dir, periods), active_repos(spark, data_dir), nested_review_numbers)


def daily(spark: SparkSession, data_dir: str, periods=ingest.DEFAULT_PERIODS) -> DataFrame:
    # Pushes and reviews are only counted, so their payloads stay unread.
    events = ingest.scoped_events(archive(spark, data_dir, periods), active_repos(spark, data_dir),
                                  parsed_types=ingest.ACTION_FILTERED)
    return gold.developer_daily_metrics(events)


def weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.team_weekly_summary(daily(spark, data_dir))


def day_totals(spark: SparkSession, data_dir: str, days: DataFrame | None = None) -> DataFrame:
    return gold.developer_day_totals(daily(spark, data_dir) if days is None else days)


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "chat_messages", schemas.CHAT_MESSAGES)


def intent_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intent_rules", schemas.INTENT_RULES)


def model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "model_calls", schemas.MODEL_CALLS)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def one_at_a_time(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job whose runs, started together, follow each other, as they replace the same models and exports."""
    @wraps(job)
    def run(spark: SparkSession, *args, **settings) -> DataFrame:
        with exclusive(spark, f"{warehouse_root(spark)}/runs/{job.__name__}"):
            return job(spark, *args, **settings)
    return run


def publish(df: DataFrame, name: str, root: str | None = None, source: str | None = None) -> DataFrame:
    """Replace table ``name`` by the rows of ``df``; return those rows, which later runs that replace the table leave alone."""
    rows = materialize(df)
    replace_table(rows, name, root=root, source=source)
    return rows


def steady_layout(df: DataFrame, *keys: str, per_partition: int = 100_000) -> DataFrame:
    """Materialise ``df`` in partitions and an order that depend on its rows only, for seeded fits that draw by partition."""
    rows = materialize(df)
    parts = max(8, math.ceil(rows.count() / per_partition))
    return materialize(rows.repartition(parts, *keys).sortWithinPartitions(*keys))
