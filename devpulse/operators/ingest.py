"""From the raw event archive to the scoped events table and its inspections.

Scoping keeps the four event kinds the metrics use, for the tracked
repositories only, and flattens the nested actor and repository records and the
JSON payload into typed columns. The repository test is a broadcast semi-join
against the (small, size-checked) list of active tracked repositories, so the
large archive is never shuffled; the type test is a pushed-down filter that runs
before any JSON is parsed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from ..functions.payload import boolean_at, parse_payload, text_at, whole_number_at

METRIC_TYPES = ("PushEvent", "PullRequestEvent", "PullRequestReviewEvent", "IssuesEvent")
ALWAYS_KEPT = ("PushEvent", "PullRequestReviewEvent")
ACTION_FILTERED = ("PullRequestEvent", "IssuesEvent")
KEPT_ACTIONS = ("opened", "closed", "reopened")
DEFAULT_PERIODS = ("2025-11", "2025-12", "2026-01")

SCOPED_COLUMNS = ("created_at", "event_date", "event_type", "repo_name", "actor_login",
                  "action", "number", "pr_merged", "review_state")


def flatten_events(raw: DataFrame, nested_review_numbers: bool = False,
                   parsed_types: Sequence[str] | None = None) -> DataFrame:
    """Flatten repo and actor, derive the UTC date, and read the typed payload fields.

    ``nested_review_numbers`` also looks for a review's number below its pull
    request. Parsing costs more than all the rest; with ``parsed_types``, other
    types of events are spared it and have NULL in all payload fields.
    """
    doc = parse_payload("payload")
    if parsed_types is not None:
        doc = F.when(F.col("type").isin(*parsed_types), doc)
    number = whole_number_at(doc, "$.number")
    if nested_review_numbers:
        number = F.coalesce(number, F.when(F.col("type") == "PullRequestReviewEvent",
                                           whole_number_at(doc, "$.pull_request.number")))
    return raw.select(
        "created_at",
        F.to_date("created_at").alias("event_date"),
        F.col("type").alias("event_type"),
        F.col("repo.name").alias("repo_name"),
        F.col("actor.login").alias("actor_login"),
        text_at(doc, "$.action").alias("action"),
        number.alias("number"),
        boolean_at(doc, "$.pull_request.merged").alias("pr_merged"),
        text_at(doc, "$.review.state").alias("review_state"),
    )


def filter_events(raw: DataFrame, repos: DataFrame, types: Sequence[str] = METRIC_TYPES) -> DataFrame:
    """Raw rows whose repo name is in ``repos.repo_name`` and type in ``types``; exact, case-sensitive.

    Rows keep all their columns and multiplicities.
    """
    names = bounded_broadcast(repos.select(F.col("repo_name").alias("_repo")).distinct())
    kept = raw.where(F.col("type").isin(list(types)))
    return kept.join(names, kept["repo"]["name"] == names["_repo"], "left_semi")


def scoped_events(raw: DataFrame, repos: DataFrame, nested_review_numbers: bool = False,
                  parsed_types: Sequence[str] | None = None) -> DataFrame:
    """Tracked-repo events the metrics use, flattened; repeated archive rows are kept.

    Every PushEvent and PullRequestReviewEvent is kept; PullRequestEvent and
    IssuesEvent rows only when their action is opened, closed or reopened.
    """
    flat = flatten_events(filter_events(raw, repos), nested_review_numbers, parsed_types)
    keep = (F.col("event_type").isin(*ALWAYS_KEPT)
            | (F.col("event_type").isin(*ACTION_FILTERED) & F.col("action").isin(*KEPT_ACTIONS)))
    return flat.where(keep)


def commit_messages(raw: DataFrame, repos: DataFrame) -> DataFrame:
    """Message and sha of the first commit of every push whose first message is a JSON string."""
    pushes = filter_events(raw, repos, ("PushEvent",))
    doc = parse_payload("payload")
    first = pushes.select(
        F.col("actor.login").alias("developer_id"),
        text_at(doc, "$.commits[0].message").alias("commit_message"),
        text_at(doc, "$.commits[0].sha").alias("commit_sha"),
        "created_at",
        F.col("repo.name").alias("repo_name"),
    )
    return first.where(F.col("commit_message").isNotNull())


def union_periods(raw: DataFrame, repos: DataFrame, periods: Iterable[str] = DEFAULT_PERIODS) -> DataFrame:
    """Scope each monthly shard on its own and stack the extracts, duplicates kept.

    Each extract carries the shard it came from. The extracts are built as one
    plan per shard and combined with ``unionByName``, so each shard's scan is
    pruned to its own period.
    """
    parts = []
    for period in periods:
        shard = raw.where(F.col("period") == period)
        parts.append(scoped_events(shard, repos).select(F.lit(period).alias("period"), *SCOPED_COLUMNS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def archive_profile(raw: DataFrame) -> DataFrame:
    """Per shard: rows, distinct events, repeated rows, unreadable payloads, off-month rows, time range.

    Aggregates first per (period, event_id), where copies of one event meet,
    then per period, so the distinct count needs no second distinct shuffle.
    """
    bad = parse_payload("payload").isNull()
    off = F.date_format("created_at", "yyyy-MM") != F.col("period")
    per_event = raw.groupBy("period", "event_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad).alias("bad"),
        F.count_if(off).alias("off"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return per_event.groupBy("period").agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_events"),
        (F.sum("rows") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("bad").alias("bad_payloads"),
        F.sum("off").alias("off_month"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def distinct_values(scoped: DataFrame, columns: Sequence[str] = ("event_type", "review_state")) -> DataFrame:
    """Distinct values of each named column, NULL counted as a value, as (column_name, value)."""
    parts = [scoped.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
             for c in columns]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def event_feed(scoped: DataFrame, n: int = 20, newest_first: bool = True) -> DataFrame:
    """The newest (or oldest) n scoped events with positions 1..n, ties on a full key."""
    time_order = F.col("created_at").desc() if newest_first else F.col("created_at").asc()
    order = [time_order, "event_type", "repo_name", "actor_login", "action", "number"]
    top = scoped.orderBy(*order).limit(n)
    # The window only ever sees the n rows that survived the limit.
    pos = Window.orderBy(*order)
    return top.select(F.row_number().over(pos).cast("int").alias("pos"), "created_at", "event_type",
                      "repo_name", "actor_login", "action", "number")


def archive_sample(raw: DataFrame, repos: DataFrame, n: int = 200) -> DataFrame:
    """The first n archive rows of the tracked repos in time order (then event id, then shard)."""
    kept = tracked_rows(raw, repos)
    return (kept.orderBy("created_at", "event_id", "period").limit(n)
            .select("created_at", "type", F.col("repo.name").alias("repo_name"),
                    F.col("actor.login").alias("actor_login")))


def tracked_rows(raw: DataFrame, repos: DataFrame) -> DataFrame:
    """Archive rows of the tracked repos, any type."""
    names = bounded_broadcast(repos.select(F.col("repo_name").alias("_repo")).distinct())
    return raw.join(names, raw["repo"]["name"] == names["_repo"], "left_semi")
