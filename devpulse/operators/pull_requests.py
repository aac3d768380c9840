"""Who reviews whom, and which pull requests are stuck.

Both operators take scoped events read with ``nested_review_numbers``: public
archives hold a review's pull request number below ``pull_request``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import hours_between
from .gold import pr_openings

PULL_REQUEST, REVIEW = "PullRequestEvent", "PullRequestReviewEvent"


def review_network(scoped: DataFrame) -> DataFrame:
    """Reviews per author and reviewer, and the mean hours until the reviewer's first review.

    Reviews are reduced to one row per pull request and reviewer before they
    meet the openings. Where no opening is known the author is NULL.
    """
    per_pr = scoped.where(F.col("event_type") == REVIEW).groupBy(
        "repo_name", F.col("number").alias("pr_number"), F.col("actor_login").alias("reviewer")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("review_state") == "approved").alias("approvals"),
        F.count_if(F.col("review_state") == "changes_requested").alias("changes_requested"),
        F.min("created_at").alias("first_review_at"))
    known = per_pr.join(pr_openings(scoped), ["repo_name", "pr_number"], "left")
    return known.groupBy(F.col("author_login").alias("author"), "reviewer").agg(
        F.sum("reviews").alias("reviews"),
        F.count("author_login").alias("prs_reviewed"),
        F.sum("approvals").alias("approvals"),
        F.sum("changes_requested").alias("changes_requested"),
        F.avg(F.when(F.col("author_login").isNotNull(), hours_between(F.col("opened_at"), F.col("first_review_at"))))
        .alias("avg_hours_to_first_review"))


def open_pr_backlog(scoped: DataFrame, as_of: Column) -> DataFrame:
    """Pull requests open at ``as_of`` with their age, idle time and reviews.

    One aggregate per pull request over the events before ``as_of``. A close
    counts whatever its time, unless a reopening came later.
    """
    kind, at = F.col("event_type"), F.col("created_at")

    def when_action(action):
        return F.when((kind == PULL_REQUEST) & (F.col("action") == action), at)

    rows = scoped.where((at < as_of) & kind.isin(PULL_REQUEST, REVIEW) & F.col("number").isNotNull())
    per_pr = rows.groupBy("repo_name", F.col("number").alias("pr_number")).agg(
        F.min(F.when(when_action("opened").isNotNull(), F.struct("created_at", "actor_login"))).alias("_opening"),
        F.max(when_action("closed")).alias("_closed"),
        F.max(when_action("reopened")).alias("_reopened"),
        F.max(at).alias("last_activity_at"),
        F.count_if(kind == REVIEW).alias("reviews_count"),
        F.count_if((kind == REVIEW) & (F.col("review_state") == "approved")).alias("approvals_count"))
    still_open = F.col("_closed").isNull() | (F.col("_reopened") > F.col("_closed"))
    opened_at = F.col("_opening.created_at")
    return per_pr.where(F.col("_opening").isNotNull() & still_open).select(
        "repo_name", "pr_number", F.col("_opening.actor_login").alias("author_login"), opened_at.alias("opened_at"),
        "last_activity_at", "reviews_count", "approvals_count",
        hours_between(opened_at, as_of).alias("age_hours"),
        hours_between(F.col("last_activity_at"), as_of).alias("idle_hours"))
