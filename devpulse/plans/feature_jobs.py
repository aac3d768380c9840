"""Feature tables for the models: daily series, calendar, lags, z-scores, splits, scalers, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import features as feat
from . import inputs

SCALED_FEATURES = ("prs_opened", "prs_merged", "prs_closed", "reviews_given", "issues_opened", "issues_closed",
                   "day_of_week", "is_weekend", "week_number", "commits")


def developer_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.developer_profiles(inputs.daily(spark, data_dir))


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.calendar_features(inputs.day_totals(spark, data_dir))


def active_developers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.active_developers(inputs.day_totals(spark, data_dir))


def active_calendar(spark: SparkSession, data_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Calendar features of the active developers' day totals: the forecasters' population."""
    return feat.calendar_features(feat.active_developers(inputs.day_totals(spark, data_dir, daily)))


def daily_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.calendar_features(inputs.daily(spark, data_dir), target=None)


def lag_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.lag_features(inputs.materialize(daily_with_calendar(spark, data_dir)))


def developer_zscores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.developer_zscores(inputs.daily(spark, data_dir))


def commit_percentile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.commit_percentile(inputs.materialize(feat.developer_profiles(inputs.daily(spark, data_dir))))


def encode_developers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.encode_developers(inputs.materialize(inputs.daily(spark, data_dir).select("developer").distinct()))


def date_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    active = inputs.materialize(feat.active_developers(inputs.day_totals(spark, data_dir)))
    return feat.date_split(active).select("developer", "event_date", "cutoff", "is_test")


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = feat.date_split(inputs.materialize(active_calendar(spark, data_dir)))
    return feat.minmax_scale(split, SCALED_FEATURES, keep=("developer", "event_date", "is_test"))


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = feat.developer_profiles(inputs.daily(spark, data_dir))
    return feat.standard_scale(profiles, schemas.PROFILE, keep=("developer",))


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.table_profile(inputs.daily(spark, data_dir))


def target_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.target_stats(inputs.materialize(inputs.day_totals(spark, data_dir)))


def recent_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.recent_engagement(inputs.day_totals(spark, data_dir))


def padded_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.padded_history(feat.recent_engagement(inputs.day_totals(spark, data_dir)))


def sequence_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    days = inputs.materialize(active_calendar(spark, data_dir))
    return feat.sequence_windows(days, feat.date_cutoff(days))


def multi_step_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.multi_step_windows(inputs.weekly(spark, data_dir))


def position_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = feat.multi_step_windows(inputs.weekly(spark, data_dir))
    return feat.position_split(samples).select("repo_name", "week_start", "is_test")


def sample_rows_job(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    return feat.sample_rows(inputs.daily(spark, data_dir), n, seed).select(
        "event_date", "repo_name", "developer", "commits")
