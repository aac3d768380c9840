"""The three curated ("gold") tables built from scoped events.

* daily: one row per date, repository and developer with action counts and
  distinct active hours;
* lifecycle: one row per pull request with its opening, first close, merge
  flag, hours to close and review counts;
* weekly: one row per repository and Monday week.

Each is a single ``groupBy`` whose partial aggregate runs before the shuffle,
so a hot repository contributes one pre-aggregated row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import week_start



def _is(kind: str):
    return F.col("event_type") == kind


def _action(name: str):
    return F.col("action") == name


def distinct_hours(ts_col: str = "created_at"):
    """Number of distinct UTC clock hours among the group's timestamps.

    A 24-bit mask OR-ed across rows: exact, mergeable in the partial aggregate,
    one shuffle (a COUNT DISTINCT needs two), and accepted by streaming state.
    """
    return F.expr(f"CAST(bit_count(bit_or(shiftleft(1L, hour(`{ts_col}`)))) AS BIGINT)")


def developer_daily_metrics(scoped: DataFrame) -> DataFrame:
    """Per date, repo and developer: pushes, PR and issue actions, reviews, distinct active hours."""
    return scoped.groupBy("event_date", "repo_name", F.col("actor_login").alias("developer")).agg(
        *daily_aggregates()
    )


def count_aggregates():
    """The nine action counts of the daily table, shared by the batch, merge and stream jobs."""
    return [
        F.count_if(_is("PushEvent")).alias("commits"),
        F.count_if(_is("PullRequestEvent") & _action("opened")).alias("prs_opened"),
        F.count_if(_is("PullRequestEvent") & _action("reopened")).alias("prs_reopened"),
        F.count_if(_is("PullRequestEvent") & _action("closed")).alias("prs_closed"),
        F.count_if(_is("PullRequestEvent") & _action("closed") & (F.col("pr_merged") == F.lit(True))).alias("prs_merged"),
        F.count_if(_is("PullRequestReviewEvent")).alias("reviews_given"),
        F.count_if(_is("IssuesEvent") & _action("opened")).alias("issues_opened"),
        F.count_if(_is("IssuesEvent") & _action("reopened")).alias("issues_reopened"),
        F.count_if(_is("IssuesEvent") & _action("closed")).alias("issues_closed"),
    ]


def hour_mask(ts_col: str = "created_at"):
    """OR of 1 << hour over the group's timestamps: bit h is set when some row fell in UTC hour h."""
    return F.expr(f"bit_or(shiftleft(1L, hour(`{ts_col}`)))")


def daily_aggregates():
    """The aggregate expressions of the daily table."""
    return [*count_aggregates(), distinct_hours().alias("active_hours")]


def pr_openings(scoped: DataFrame) -> DataFrame:
    """Per repo and PR number: earliest opened time and its opener (lowest login on ties)."""
    opened = scoped.where(_is("PullRequestEvent") & _action("opened") & F.col("number").isNotNull())
    first = opened.groupBy("repo_name", F.col("number").alias("pr_number")).agg(
        F.min(F.struct("created_at", "actor_login")).alias("_o"))
    return first.select("repo_name", "pr_number", F.col("_o.created_at").alias("opened_at"),
                        F.col("_o.actor_login").alias("author_login"))


def pr_closings(scoped: DataFrame) -> DataFrame:
    """Per PR: earliest close, and merged if any close was merged (NULL if every flag is NULL)."""
    closed = scoped.where(_is("PullRequestEvent") & _action("closed") & F.col("number").isNotNull())
    return closed.groupBy("repo_name", F.col("number").alias("pr_number")).agg(
        F.min("created_at").alias("closed_at"), F.max("pr_merged").alias("merged"))


def pr_reviews(scoped: DataFrame) -> DataFrame:
    """Per PR: review count and counts of approved, changes_requested and commented states."""
    reviews = scoped.where(_is("PullRequestReviewEvent") & F.col("number").isNotNull())
    state = F.col("review_state")
    return reviews.groupBy("repo_name", F.col("number").alias("pr_number")).agg(
        F.count(F.lit(1)).alias("reviews_count"),
        F.count_if(state == "approved").alias("approvals_count"),
        F.count_if(state == "changes_requested").alias("changes_requested_count"),
        F.count_if(state == "commented").alias("commented_count"),
    )


def pr_lifecycle(scoped: DataFrame) -> DataFrame:
    """One row per PR that has an opened event: opening, first close, merge flag, hours, reviews.

    Openings, closings and reviews are gathered in ONE conditional aggregate
    keyed by (repo, number) rather than three aggregates joined together, so
    the scoped table is shuffled once. Hours to close are whole hours,
    truncated toward zero, negative when the close came first.
    """
    rows = scoped.where((_is("PullRequestEvent") | _is("PullRequestReviewEvent")) & F.col("number").isNotNull())
    opened = _is("PullRequestEvent") & _action("opened")
    closed = _is("PullRequestEvent") & _action("closed")
    state = F.col("review_state")
    per_pr = rows.groupBy("repo_name", F.col("number").alias("pr_number")).agg(
        F.min(F.when(opened, F.struct("created_at", "actor_login"))).alias("_o"),
        F.min(F.when(closed, F.col("created_at"))).alias("closed_at"),
        F.max(F.when(closed, F.col("pr_merged"))).alias("merged"),
        F.count_if(_is("PullRequestReviewEvent")).alias("reviews_count"),
        F.count_if(_is("PullRequestReviewEvent") & (state == "approved")).alias("approvals_count"),
        F.count_if(_is("PullRequestReviewEvent") & (state == "changes_requested")).alias("changes_requested_count"),
        F.count_if(_is("PullRequestReviewEvent") & (state == "commented")).alias("commented_count"),
    ).where(F.col("_o").isNotNull())
    opened_at = F.col("_o.created_at")
    return per_pr.select(
        "repo_name", "pr_number",
        F.col("_o.actor_login").alias("author_login"),
        opened_at.alias("opened_at"),
        "closed_at", "merged",
        F.timestamp_diff("HOUR", opened_at, F.col("closed_at")).cast("long").alias("time_to_close_hours"),
        "reviews_count", "approvals_count", "changes_requested_count", "commented_count",
    )


def team_weekly_summary(daily: DataFrame) -> DataFrame:
    """Per repo and Monday week: summed activity and the mean active hours of its developer-days."""
    return daily.groupBy("repo_name", week_start(F.col("event_date")).alias("week_start")).agg(
        F.sum("commits").alias("commits"),
        F.sum("prs_opened").alias("prs_opened"),
        F.sum("prs_merged").alias("prs_merged"),
        F.sum("reviews_given").alias("reviews_given"),
        F.avg("active_hours").alias("avg_active_hours_per_dev_day"),
    )


def developer_day_totals(daily: DataFrame) -> DataFrame:
    """Per developer and date: the base metrics summed over repositories (hours may exceed 24)."""
    cols = ("commits", "prs_opened", "prs_merged", "prs_closed", "reviews_given",
            "issues_opened", "issues_closed", "active_hours")
    return daily.groupBy("developer", "event_date").agg(*[F.sum(c).alias(c) for c in cols])


def weekly_totals(weekly: DataFrame) -> DataFrame:
    """One organisation-wide row per week: sums over repos, the average column summed as well."""
    return weekly.groupBy("week_start").agg(
        F.sum("commits").alias("commits"),
        F.sum("prs_opened").alias("prs_opened"),
        F.sum("prs_merged").alias("prs_merged"),
        F.sum("reviews_given").alias("reviews_given"),
        F.sum("avg_active_hours_per_dev_day").alias("avg_active_hours_per_dev_day"),
    )
