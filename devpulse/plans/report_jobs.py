"""Team, dashboard, chat and health reports built from the archive and side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import chat, dashboard, features as feat, monitoring, pull_requests, reports
from ..sources.tables import current_table
from . import inputs


def archetypes(spark: SparkSession, data_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Rule archetypes of every profiled developer (profiles, percentile and archetype)."""
    profiles = inputs.materialize(feat.developer_profiles(inputs.daily(spark, data_dir) if daily is None else daily))
    pct = feat.commit_percentile(profiles).select("developer", "p")
    return reports.rule_archetypes(profiles.join(pct, "developer"))


def rule_archetypes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archetypes(spark, data_dir).select("developer", "p", "ratio", "archetype", "archetype_id")


def headline_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.headline_stats(feat.developer_profiles(inputs.daily(spark, data_dir)))


def search_commit_text_job(spark: SparkSession, data_dir: str, query: str = "retry") -> DataFrame:
    """Commit messages (default shard) containing ``query``, ignoring case."""
    from ..operators import ingest
    texts = ingest.commit_messages(inputs.archive(spark, data_dir, ("2026-01",)), inputs.active_repos(spark, data_dir))
    return reports.search_text(texts, "commit_message", query)


def classify_chat_intents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat.classify_intents(inputs.chat_messages(spark, data_dir), inputs.intent_rules(spark, data_dir))


def latency_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.latency_histogram(inputs.model_calls(spark, data_dir))


def latest_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = inputs.materialize(inputs.daily(spark, data_dir))
    from ..operators.gold import team_weekly_summary
    return monitoring.latest_activity(team_weekly_summary(daily), daily)


def data_freshness_job(spark: SparkSession, data_dir: str, as_of: str = "2026-02-01 00:00:00") -> DataFrame:
    daily = inputs.materialize(inputs.daily(spark, data_dir))
    from ..operators.gold import team_weekly_summary
    return monitoring.data_freshness(team_weekly_summary(daily), daily, as_of)


def period_stats_job(spark: SparkSession, data_dir: str, as_of: str = "2026-02-01") -> DataFrame:
    daily = inputs.materialize(inputs.daily(spark, data_dir))
    profiles = feat.developer_profiles(daily)
    pct = feat.commit_percentile(inputs.materialize(profiles)).select("developer", "p")
    arch = reports.rule_archetypes(profiles.join(pct, "developer"))
    return dashboard.period_stats(daily, arch, as_of)


def activity_heatmap_job(spark: SparkSession, data_dir: str, as_of: str = "2026-02-01") -> DataFrame:
    return dashboard.activity_heatmap(inputs.scoped(spark, data_dir), as_of)


def pr_cycle_phases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.pr_cycle_phases(inputs.scoped(spark, data_dir))


def flow_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.flow_sessions(inputs.scoped(spark, data_dir))


def health_metrics_job(spark: SparkSession, data_dir: str, as_of: str = "2026-02-01 00:00:00") -> DataFrame:
    """All monitoring gauges, from the archive and the models' result tables.

    A table that the ledger of runs doesn't list as made from this folder is
    made now, so what a session did before makes no difference. They share the
    daily rows; only the strategy job reads the archive again, for the gold tables.
    """
    from ..operators.gold import team_weekly_summary
    from . import anomaly_jobs, cluster_jobs, forecast_jobs, strategy_jobs
    names = ("burnout_alerts", "week_scores", "developer_clusters", "strategy_recommendations", "next_day_forecasts")
    tables = {name: current_table(spark, name, data_dir) for name in names}
    daily = inputs.materialize(inputs.daily(spark, data_dir))
    weekly = inputs.materialize(team_weekly_summary(daily))
    jobs = {"burnout_alerts": lambda: anomaly_jobs.burnout_alerts(spark, data_dir, daily=daily),
            "week_scores": lambda: cluster_jobs.weekly_reconstruction_anomalies(spark, data_dir, weekly=weekly),
            "developer_clusters": lambda: cluster_jobs.cluster_developers(spark, data_dir, daily=daily),
            "strategy_recommendations": lambda: strategy_jobs.sprint_strategy_report(spark, data_dir),
            "next_day_forecasts": lambda: forecast_jobs.next_day_forecast(spark, data_dir, daily=daily)}
    made = [tables[name] if tables[name] is not None else jobs[name]() for name in names]
    return inputs.materialize(monitoring.health_metrics(
        spark, weekly, daily, archetypes(spark, data_dir, daily), *made, as_of))


def insights_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insights page, refreshing alerts, week scores, clusters and recommendations first."""
    from ..operators.gold import team_weekly_summary
    from . import anomaly_jobs, cluster_jobs, strategy_jobs
    daily = inputs.materialize(inputs.daily(spark, data_dir))
    weekly = inputs.materialize(team_weekly_summary(daily))
    alerts = anomaly_jobs.burnout_alerts(spark, data_dir, daily=daily)
    weeks = cluster_jobs.weekly_reconstruction_anomalies(spark, data_dir, weekly=weekly)
    clusters = cluster_jobs.cluster_developers(spark, data_dir, daily=daily)
    recs = strategy_jobs.sprint_strategy_report(spark, data_dir)
    return inputs.materialize(reports.insights_digest(clusters, alerts, recs, weeks))


def review_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who reviews whose pull requests, how often and how soon."""
    return pull_requests.review_network(inputs.scoped(spark, data_dir, nested_review_numbers=True))


def open_pr_backlog_job(spark: SparkSession, data_dir: str, as_of: str = "2026-02-01 00:00:00") -> DataFrame:
    """Pull requests still open at ``as_of`` (UTC), to find stuck work."""
    scoped = inputs.scoped(spark, data_dir, nested_review_numbers=True)
    return pull_requests.open_pr_backlog(scoped, F.lit(as_of).cast("timestamp"))
