"""One row per real event of the tracked repositories, under stable names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_logins(raw: DataFrame) -> DataFrame:
    """The login of each account's last event in the whole archive."""
    newest_first = F.struct(-F.unix_micros("created_at"), -F.col("event_id"), F.col("period"))
    return raw.groupBy(F.col("actor.id").alias("developer_id")).agg(
        F.min_by(F.col("actor.login"), newest_first).alias("developer"))


def curated_events(raw: DataFrame, tracked: DataFrame) -> DataFrame:
    """Events of actively tracked repositories, matched by id, each once.

    A redelivered event keeps the values of its earliest shard. Copies are
    told apart over the whole archive, so payloads of untracked repositories
    are blanked before that shuffle rather than carried through it. An event
    without an account stays, with no developer.
    """
    repos = tracked.where("active").select(
        "repo_id", F.regexp_replace("repo_name", r"^\s+|\s+$", "").alias("repo_name"), "team", F.lit(True).alias("_tracked"))
    events = raw.select("event_id", "period", "created_at", F.col("type").alias("event_type"),
                        F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("developer_id"), "payload")
    marked = events.join(repos, "repo_id", "left").withColumn("payload", F.when(F.col("_tracked"), F.col("payload")))
    delivery = F.row_number().over(Window.partitionBy("event_id").orderBy("period"))
    once = marked.withColumn("_delivery", delivery).where((F.col("_delivery") == 1) & F.col("_tracked"))
    return once.join(current_logins(raw), "developer_id", "left").select(
        "event_id", "created_at", "event_type", "repo_id", "repo_name", "team", "developer_id", "developer", "payload")
