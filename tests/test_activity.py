"""Hand-made cases for curated events, reviews, the backlog, commit topics and saved-model scores. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.operators import curated, ingest, pull_requests
from devpulse.plans import scoring_jobs


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def event(spark_id, kind, actor, repo, payload, when, period="2026-01"):
    return (spark_id, kind, actor, repo, payload, when, period)


def test_curated_events_are_unique_and_follow_renames(spark):
    raw = spark.createDataFrame([
        event(1, "PushEvent", (7, "old"), (5, "a/B"), "{}", at(1)),
        event(1, "PushEvent", (7, "old"), (5, "a/B"), "{}", at(1)),
        event(1, "PushEvent", (7, "old"), (5, "a/B"), "{}", at(1), "2026-02"),
        event(2, "WatchEvent", (7, "new"), (9, "x/untracked"), None, at(3)),
        event(3, "ForkEvent", (8, "Eve"), (5, "A/b"), None, at(2)),
        event(4, "PushEvent", (8, "Eve"), (6, "a/off"), "{}", at(2)),
    ], schemas.ARCHIVE)
    tracked = spark.createDataFrame([(5, " a/b ", None, True, None, "main"), (6, "a/off", "t", False, None, "main")],
                                    schemas.TRACKED_REPOS)
    got = {r.event_id: (r.repo_name, r.developer, r.payload) for r in curated.curated_events(raw, tracked).collect()}
    assert got == {1: ("a/b", "new", "{}"), 3: ("a/b", "Eve", None)}
    assert curated.curated_events(raw, tracked).count() == 2


def test_curated_events_keep_events_without_an_account(spark):
    raw = spark.createDataFrame([event(1, "PushEvent", None, (5, "a/b"), "{}", at(1)),
                                 event(2, "PushEvent", (7, "eve"), (5, "a/b"), "{}", at(1))], schemas.ARCHIVE)
    tracked = spark.createDataFrame([(5, "a/b", None, True, None, "main")], schemas.TRACKED_REPOS)
    assert {r.event_id: r.developer for r in curated.curated_events(raw, tracked).collect()} == {1: None, 2: "eve"}


def reviews_and_requests(spark):
    nested = '{"pull_request":{"number":%s},"review":{"state":"%s"}}'
    raw = spark.createDataFrame([
        event(1, "PullRequestEvent", (1, "ann"), (5, "a/b"), '{"action":"opened","number":1}', at(1)),
        event(2, "PullRequestReviewEvent", (2, "bob"), (5, "a/b"), nested % (1, "approved"), at(1, 6)),
        event(3, "PullRequestReviewEvent", (2, "bob"), (5, "a/b"), nested % ('"1"', "commented"), at(2)),
        event(4, "PullRequestReviewEvent", (2, "bob"), (5, "a/b"), nested % (99, "approved"), at(2)),
        event(5, "PullRequestReviewEvent", (2, "bob"), (5, "a/b"), "broken", at(2)),
        event(6, "PullRequestEvent", (1, "ann"), (5, "a/b"), '{"action":"opened","number":2}', at(3)),
        event(7, "PullRequestEvent", (1, "ann"), (5, "a/b"), '{"action":"closed","number":2}', at(2)),
        event(8, "PullRequestEvent", (1, "ann"), (5, "a/b"), '{"action":"opened","number":3}', at(3)),
        event(9, "PullRequestEvent", (1, "ann"), (5, "a/b"), '{"action":"closed","number":3}', at(4)),
        event(10, "PullRequestEvent", (1, "ann"), (5, "a/b"), '{"action":"reopened","number":3}', at(5)),
        event(11, "PullRequestEvent", (1, "ann"), (5, "a/b"), '{"action":"closed","number":1}', at(20)),
    ], schemas.ARCHIVE)
    return ingest.scoped_events(raw, spark.createDataFrame([("a/b",)], "repo_name string"), nested_review_numbers=True)


def test_reviews_count_towards_the_author_of_their_pull_request(spark):
    got = {(r.author, r.reviewer): tuple(r)[2:] for r in pull_requests.review_network(reviews_and_requests(spark)).collect()}
    assert got == {("ann", "bob"): (2, 1, 1, 0, 6.0), (None, "bob"): (2, 0, 1, 0, None)}


def test_backlog_keeps_what_is_open_at_the_time(spark):
    rows = pull_requests.open_pr_backlog(reviews_and_requests(spark), F.lit(at(10))).collect()
    got = {r.pr_number: (r.reviews_count, r.approvals_count, r.age_hours, r.idle_hours) for r in rows}
    assert got == {1: (2, 1, 216.0, 192.0), 3: (0, 0, 168.0, 120.0)}


def day_totals(spark, last_day, developers=12):
    start = dt.date(2025, 12, 1)
    rows = [(f"d{d}", start + dt.timedelta(days=i), *[(d * 3 + i) % 7] * len(schemas.BASE))
            for d in range(developers) for i in range(last_day)]
    rows.append(("fresh", dt.date(2026, 1, 2), *[1] * len(schemas.BASE)))
    return spark.createDataFrame(rows, "developer string, event_date date, " + ", ".join(f"{c} long" for c in schemas.BASE))


def test_later_days_leave_a_saved_model_alone(spark, scratch):
    scores = []
    for last_day in (35, 45):
        totals = day_totals(spark, last_day)
        assert scoring_jobs.train_next_day(totals, "2026-01-01", f"{scratch}/next-day-{last_day}")
        scored = scoring_jobs.score_days(totals, "2026-01-01", f"{scratch}/next-day-{last_day}").collect()
        scores.append({(r.developer, r.event_date): r.predicted for r in scored})
    assert len(scores[0]) == 12 * 4 and len(scores[1]) == 12 * 14
    assert scores[0].items() <= scores[1].items()
    assert not scoring_jobs.train_next_day(day_totals(spark, 5), "2026-01-01", f"{scratch}/untrained")
