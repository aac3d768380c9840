"""Report, chat, strategy and monitoring operators on hand-made inputs and known answers."""

import datetime as dt
import math


from devpulse import schemas
from devpulse.operators import chat, dashboard, reports


def test_forecast_counts_examples(spark):
    df = spark.createDataFrame([(2.5,), (30.0,), (90.0,), (-1.0,)], "prediction double")
    got = [(r.commits, r.prs, r.reviews) for r in reports.forecast_counts(df).collect()]
    assert got == [(2, 1, 1), (30, 10, 16), (90, 31, 50), (0, 0, 0)]


def test_rule_archetypes_first_match(spark):
    rows = [("lead", 0.9, 5.0, 0.0, 9.0), ("committer", 0.6, 1.0, 0.0, 9.0), ("reviewer", 0.5, 1.0, 0.0, 2.0),
            ("tracker", 0.2, 0.0, 0.5, 0.0), ("silent", 0.4, 0.0, 0.5, 0.0)]
    df = spark.createDataFrame(rows, "developer string, p double, commits double, prs_opened double, reviews_given double")
    out = {r.developer: (r.archetype, r.archetype_id) for r in reports.rule_archetypes(df).collect()}
    assert out == {"lead": ("Team Lead", 4), "committer": ("Code Committer", 3), "reviewer": ("PR Reviewer", 2),
                   "tracker": ("Issue Tracker", 1), "silent": ("Silent Stalker", 0)}


def test_classify_intents_rules(spark):
    rules = spark.createDataFrame([
        (1, 0, "clusters", "any", ["cluster"], [], None, 10), (2, 0, "clusters", "page", [], [], "team", 3),
        (3, 1, "errors", "any", ["error"], ["stack"], None, 10), (4, 2, "greet", "all", ["hello", "there"], [], None, 10),
        (5, 3, "isolation", "any", ["isolation"], [], None, 5)], schemas.INTENT_RULES)
    # Made-up chat messages, including blank and NULL texts and a repeated send.
    msgs = spark.createDataFrame([
        (1, 1, dt.datetime(2026, 1, 1), "home", "u", "Which CLUSTER?"), (2, 1, dt.datetime(2026, 1, 1), "team", "u", "hi"),
        (3, 1, dt.datetime(2026, 1, 1), None, None, "error in stack trace"), (4, 1, dt.datetime(2026, 1, 1), None, None, "   "),
        (5, 1, dt.datetime(2026, 1, 1), None, None, None), (6, 1, dt.datetime(2026, 1, 1), None, None, "Hello there, error"),
        (6, 1, dt.datetime(2026, 1, 1), None, None, "Hello there, error"),
        (7, 1, dt.datetime(2026, 1, 1), None, None, "İSOLATION forest")], schemas.CHAT_MESSAGES)
    got = sorted((r.message_id, r.intent, r.score) for r in chat.classify_intents(msgs, rules).collect())
    assert got == [(1, "clusters", 10), (2, "clusters", 3), (3, "fallback", 0), (6, "errors", 10),
                   (6, "errors", 10), (7, "isolation", 5)]


def test_search_text_ignores_case(spark):
    df = spark.createDataFrame([("Retry the job",), ("RETRYING",), ("nothing",), (None,)], "m string")
    assert reports.search_text(df, "m", "rEtRy").count() == 2
    assert reports.search_text(df, "m", "").count() == 3


def _assigned(spark, commits, arm=3):
    start = dt.date(2025, 11, 3)
    rows = [("t", start + dt.timedelta(weeks=i), c, 0, 0, arm, 0.0) for i, c in enumerate(commits)]
    return spark.createDataFrame(rows, "team string, week_start date, commits long, prs_opened long, "
                                       "reviews_given long, arm int, distance double")


def test_flow_sessions_and_heatmap(spark):
    t0 = dt.datetime(2025, 11, 3, 9, 0)
    rows = [(t0 + dt.timedelta(minutes=m), dt.date(2025, 11, 3), "PushEvent", repo, "dev", None, None, None, None)
            for m, repo in ((0, "a"), (20, "b"), (45, "b"), (70, "a"), (200, "a"))]
    scoped = spark.createDataFrame(rows, schemas.SCOPED)
    out = dashboard.flow_sessions(scoped).first()
    assert (out.sessions, out.repo_switches) == (2, 2)
    assert math.isclose(out.deep_hours, 70 / 60) and math.isclose(out.deep_share, 1.0)
    heat = dashboard.activity_heatmap(scoped, "2025-11-10").collect()
    assert len(heat) == 35 and max(r.pct for r in heat) == 100.0


def test_gold_parts_agree_with_lifecycle(spark, sf001):
    from devpulse.operators import gold
    from devpulse.plans import inputs
    scoped = inputs.scoped(spark, sf001)
    life = gold.pr_lifecycle(scoped)
    parts = (gold.pr_openings(scoped).join(gold.pr_closings(scoped), ["repo_name", "pr_number"], "left")
             .join(gold.pr_reviews(scoped), ["repo_name", "pr_number"], "left").fillna(0, ["reviews_count"]))
    a = sorted((r.repo_name, r.pr_number, r.opened_at, r.closed_at, r.merged, r.reviews_count) for r in life.collect())
    b = sorted((r.repo_name, r.pr_number, r.opened_at, r.closed_at, r.merged, r.reviews_count) for r in parts.collect())
    assert a == b


def test_insights_digest_sections(spark):
    clusters = spark.createDataFrame([(f"d{i:02d}", "Team Lead") for i in range(12)], "developer string, archetype string")
    alerts = spark.createDataFrame([("d01", dt.date(2026, 1, 2), "r", 0.7, "Drop"), ("d00", dt.date(2026, 1, 3), "r", 0.6, "Spike")],
                                   "developer string, event_date date, repo_name string, anomaly_score double, type string")
    recs = spark.createDataFrame([("t", 0, "Balanced", 0.61234, True), ("t", 1, "Other", 0.5, False)],
                                 "team string, arm int, strategy string, posterior_mean double, is_best boolean")
    weeks = spark.createDataFrame([("r", dt.date(2026, 1, 5), 0.123, True), ("r", dt.date(2026, 1, 12), 0.9, False)],
                                  "repo_name string, week_start date, recon_error double, is_anomaly boolean")
    out = reports.insights_digest(clusters, alerts, recs, weeks).collect()
    by = {}
    for r in out:
        by.setdefault(r.section, []).append(r)
    assert len(by["developers"]) == 10 and by["developers"][0].item == "d00"
    assert [r.item for r in by["alerts"]] == ["d00", "d01"]
    assert by["strategy"][0].value == 0.612 and by["flagged_week"][0].value == 0.12


def test_models_of_a_report_share_the_daily_rows(spark, sf0001, monkeypatch):
    from devpulse.plans import inputs, report_jobs
    reads, archive = [], inputs.archive
    monkeypatch.setattr(inputs, "archive", lambda *a, **k: reads.append(a) or archive(*a, **k))
    assert report_jobs.insights_digest_job(spark, sf0001).count() > 0
    assert len(reads) == 2  # the daily rows, and the gold tables
    assert report_jobs.health_metrics_job(spark, sf0001).count() > 0
    assert len(reads) == 3


def test_sessions_of_a_busy_day_do_not_depend_on_its_blocks(spark):
    import random

    from devpulse.operators import dashboard
    rng, start = random.Random(5), dt.datetime(2026, 1, 5)
    steps = [0, 1, 60, 299, 301, 1799, 1800, 1801, 4000]  # seconds; half an hour is still one session
    times = [start]
    while times[-1] < start + dt.timedelta(hours=20):
        times.append(times[-1] + dt.timedelta(seconds=rng.choice(steps)))
    rows = sorted((t, rng.choice(["a/a", "a/b"])) for t in times)
    scoped = spark.createDataFrame([("bot", t.date(), t, repo) for t, repo in rows],
                                   "actor_login string, event_date date, created_at timestamp, repo_name string")
    sessions = [[rows[0][0], rows[0][0]]]
    for (before, _), (at, _) in zip(rows, rows[1:]):
        if at - before > dt.timedelta(minutes=30):
            sessions.append([at, at])
        sessions[-1][1] = at
    hours = [(b - a).total_seconds() / 3600 for a, b in sessions]
    deep = sum(h for h in hours if h >= 1)
    switches = sum(a[1] != b[1] for a, b in zip(rows, rows[1:]))
    for minutes in (1, 5, 60):
        row = dashboard.flow_sessions(scoped, block_minutes=minutes).first()
        assert (row.sessions, row.repo_switches) == (len(sessions), switches)
        assert abs(row.deep_hours - deep) < 1e-9 and abs(row.deep_share - deep / sum(hours)) < 1e-9
