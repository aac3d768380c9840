"""Scoped events and the three gold tables against DuckDB reference SQL, plus hand-made edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.operators import gold, ingest
from devpulse.operators.reference_sql import compose
from devpulse.plans import gold_jobs, inputs
from devpulse.sources import tables

from .oracle import assert_same, duck


def test_scoped_events_matches_sql(spark, sf001):
    assert_same(inputs.scoped(spark, sf001), duck(sf001, compose("scoped_events")))


def test_daily_matches_sql(spark, sf001):
    assert_same(inputs.daily(spark, sf001), duck(sf001, compose("developer_daily_metrics")))


def test_weekly_matches_sql(spark, sf001):
    assert_same(inputs.weekly(spark, sf001), duck(sf001, compose("team_weekly_summary")))


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.ARCHIVE)


def _ev(i, typ, payload, ts, repo="acme/app", login="dev-a", period="2025-11"):
    return (i, typ, (1, login), (7, repo), payload, ts, period)


def _repos(spark, names=("acme/app",)):
    return spark.createDataFrame([(i, n, "t", True, dt.datetime(2024, 1, 1), "main") for i, n in enumerate(names)],
                                 schemas.TRACKED_REPOS)


def test_payload_edge_cases(spark):
    t = dt.datetime(2025, 11, 3, 9, 1)
    # Made-up archive rows with deliberately malformed or oddly typed payloads.
    rows = [
        _ev(1, "PullRequestEvent", '{"action":"opened","number":"x"}', t),
        _ev(2, "PullRequestEvent", '{"action":{"a":1},"number":5}', t),
        _ev(3, "PushEvent", '{"action":"a","action":"b"}', t),
        _ev(4, "PushEvent", None, t),
        _ev(5, "PushEvent", None, t),
        _ev(6, "PullRequestEvent", '{"number":9}', t),
        _ev(7, "PullRequestReviewEvent", '{"number":"12","review":{"state":"APPROVED"}}', t),
        _ev(8, "PushEvent", '{}', t, repo="Acme/App"),
    ]
    out = ingest.scoped_events(_raw(spark, rows), _repos(spark)).orderBy("number", "event_type").collect()
    kinds = sorted((r.event_type, r.action, r.number, r.review_state) for r in out)
    # opened with a non-numeric number is kept with NULL number; an object action drops the PR row;
    # a push with repeated keys and both NULL pushes are kept; the PR without action is dropped;
    # the review keeps its quoted number; the differently cased repo is not tracked.
    assert kinds == sorted([("PullRequestEvent", "opened", None, None), ("PushEvent", None, None, None),
                            ("PushEvent", None, None, None), ("PushEvent", None, None, None),
                            ("PullRequestReviewEvent", None, 12, "APPROVED")])


def test_active_hours_and_merge_rules(spark):
    # Made-up events for one developer and one pull request.
    rows = [
        _ev(1, "PushEvent", "{}", dt.datetime(2025, 11, 3, 9, 1)),
        _ev(2, "PushEvent", "{}", dt.datetime(2025, 11, 3, 9, 59)),
        _ev(3, "PushEvent", "{}", dt.datetime(2025, 11, 3, 10, 0)),
        _ev(4, "PullRequestEvent", '{"action":"opened","number":1}', dt.datetime(2025, 11, 3, 10, 59)),
        _ev(5, "PullRequestEvent", '{"action":"closed","number":1,"pull_request":{"merged":false}}',
            dt.datetime(2025, 11, 3, 11, 1)),
        _ev(6, "PullRequestEvent", '{"action":"reopened","number":1}', dt.datetime(2025, 11, 4, 8, 0)),
        _ev(7, "PullRequestEvent", '{"action":"closed","number":1,"pull_request":{"merged":true}}',
            dt.datetime(2025, 11, 4, 9, 0)),
        _ev(8, "PullRequestEvent", '{"action":"closed","number":2,"pull_request":{"merged":true}}',
            dt.datetime(2025, 11, 4, 9, 0)),
    ]
    scoped = ingest.scoped_events(_raw(spark, rows), _repos(spark))
    day = gold.developer_daily_metrics(scoped).where(F.col("event_date") == dt.date(2025, 11, 3)).first()
    assert (day.commits, day.active_hours, day.prs_opened, day.prs_closed, day.prs_merged) == (3, 3, 1, 1, 0)
    life = gold.pr_lifecycle(scoped).collect()
    assert len(life) == 1
    pr = life[0]
    assert (pr.pr_number, pr.closed_at, pr.merged, pr.time_to_close_hours, pr.reviews_count) == \
        (1, dt.datetime(2025, 11, 3, 11, 1), True, 0, 0)


def test_build_gold_tables_rerun_is_stable(spark, sf0001):
    first = {r.table_name: r.row_count for r in gold_jobs.build_gold_tables(spark, sf0001).collect()}
    second = {r.table_name: r.row_count for r in gold_jobs.build_gold_tables(spark, sf0001).collect()}
    assert first == second
    assert first["developer_daily_metrics"] == inputs.daily(spark, sf0001).count()
    weekly = spark.read.table("gold.team_weekly_summary").agg(F.sum("commits")).first()[0]
    daily = spark.read.table("gold.developer_daily_metrics").agg(F.sum("commits")).first()[0]
    assert weekly == daily


def test_repeated_key_deep_in_payload_voids_every_field(spark):
    t = dt.datetime(2025, 11, 3, 9, 1)
    rows = [
        # Made-up payloads: a key repeated inside a commit's author object, and a clean twin.
        _ev(1, "PushEvent", '{"commits":[{"sha":"a","message":"m","author":{"name":"x","name":"y"}}]}', t),
        _ev(2, "PushEvent", '{"commits":[{"sha":"a","message":"m","author":{"name":"x"}}]}', t),
        _ev(3, "PullRequestEvent", '{"action":"opened","number":4,"pull_request":{"head":{"sha":"1","sha":"2"}}}', t),
    ]
    raw = _raw(spark, rows)
    texts = ingest.commit_messages(raw, _repos(spark)).collect()
    assert [r.commit_message for r in texts] == ["m"]
    assert ingest.scoped_events(raw, _repos(spark)).where(F.col("event_type") == "PullRequestEvent").count() == 0
    profile = ingest.archive_profile(raw).first()
    assert profile.bad_payloads == 2


def test_daily_counts_need_the_payloads_of_actions_only(spark, sf001):
    repos = inputs.active_repos(spark, sf001)
    raw = inputs.archive(spark, sf001)
    events = ingest.scoped_events(raw, repos, parsed_types=ingest.ACTION_FILTERED)
    counted = events.where(events.event_type.isin(*ingest.ALWAYS_KEPT))
    assert counted.where("action is not null or number is not null or review_state is not null").isEmpty()
    whole = gold.developer_daily_metrics(ingest.scoped_events(raw, repos))
    assert sorted(map(tuple, inputs.daily(spark, sf001).collect())) == sorted(map(tuple, whole.collect()))


def test_ledger_tells_what_a_table_was_made_from(spark, scratch):
    root = f"{scratch}/ledger"
    assert tables.current_table(spark, "noted", "a", "notes", root) is None
    tables.replace_table(spark.range(2), "noted", "notes", root, source="a")
    assert tables.current_table(spark, "noted", "a", "notes", root).count() == 2
    tables.replace_table(spark.range(3), "noted", "notes", root, source="b")
    assert tables.current_table(spark, "noted", "a", "notes", root) is None
    assert tables.current_table(spark, "noted", "b", "notes", root).count() == 3


def test_published_rows_outlive_the_table_they_were_written_to(spark, scratch):
    root = f"{scratch}/published"
    first = inputs.publish(spark.range(3), "published_rows", root)
    inputs.publish(spark.range(5), "published_rows", root)
    assert first.count() == 3 and spark.read.table("gold.published_rows").count() == 5
