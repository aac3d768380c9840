"""Forecasting jobs: baseline, tabular models, model comparison, next-day and multi-week forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import evaluation, explain, features as feat, forecast
from ..session import checkpoint_root, warehouse_root
from ..sources.models import fingerprint, save_pipeline, saved_fingerprint
from ..sources.tables import replace_table
from . import feature_jobs, inputs
from .parallel import run_all

MODELS = ("ols", "ridge", "tree", "forest", "gbt", "gbt_xgb")


def _models_dir(spark, root):
    return f"{(root or warehouse_root(spark)).rstrip('/')}/models/forecast"


def model_rows(spark: SparkSession, data_dir: str, with_codes: bool = False, daily: DataFrame | None = None) -> DataFrame:
    """The tabular models' rows; the archive is read once, or not at all when ``daily`` is given.

    Every fit, prediction and fingerprint reads these rows again, so developer
    codes are joined to them once, not each time.
    """
    daily = inputs.materialize(inputs.daily(spark, data_dir)) if daily is None else daily
    calendar = feat.calendar_features(daily, target=None)
    rows = forecast.lag_model_rows(inputs.materialize(feat.lag_features(calendar, keep=schemas.CALENDAR)))
    return inputs.materialize(rows.join(feat.encode_developers(daily), "developer")) if with_codes else rows


def mean_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = feat.date_split(inputs.materialize(feature_jobs.active_calendar(spark, data_dir)))
    return forecast.mean_baseline(split)


def _features(name: str) -> tuple[str, ...]:
    return forecast.TABULAR_FEATURES + (("developer_code",) if name == "gbt_xgb" else ())


def _fingerprint(rows: DataFrame, name: str) -> str:
    """What a saved model was trained on: its preset, and the features and targets of the training rows."""
    return fingerprint(rows.where(~F.col("is_test")), [*_features(name), "commits"], preset=name)


def _predict(spark, data_dir, names, root=None, rows=None, parallelism: int = 4):
    """Fit the named presets (concurrently) on one split; returns (stacked predictions, fitted models)."""
    checkpoint_root(spark)
    if rows is None or ("gbt_xgb" in names and "developer_code" not in rows.columns):
        rows = model_rows(spark, data_dir, with_codes="gbt_xgb" in names)

    def task(name):
        def fit():
            feats = _features(name)
            model, pred = forecast.fit_and_predict(rows, name, feats)
            save_pipeline(model, f"{_models_dir(spark, root)}/{name}", feats, spark, {"fingerprint": _fingerprint(rows, name)})
            return model, inputs.materialize(pred)
        return fit

    results = run_all([task(n) for n in names], parallelism)
    fitted = {n: r[0] for n, r in zip(names, results)}
    out = None
    for _, pred in results:
        out = pred if out is None else out.unionByName(pred)
    return out, fitted


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, ("ols", "ridge"))[0]


def tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, ("tree",))[0]


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, ("forest",))[0]


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, ("gbt", "gbt_xgb"))[0]


def signed_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per base lag feature: the sum of the OLS coefficients of its five lags."""
    _, fitted = _predict(spark, data_dir, ("ols",))
    pairs = forecast.signed_importance(list(fitted["ols"].coefficients))
    return spark.createDataFrame(pairs, "feature string, importance double")


def model_comparison(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fit every forecaster on one split, score held-out rows and write the leaderboard."""
    rows = model_rows(spark, data_dir, with_codes=True)
    preds, _ = _predict(spark, data_dir, MODELS, root, rows)
    base = mean_baseline_job(spark, data_dir).select(F.lit("mean").alias("model"), "developer", "event_date",
                                                     F.lit(None).cast("string").alias("repo_name"), "actual",
                                                     "prediction")
    metrics = inputs.materialize(evaluation.regression_metrics(preds.unionByName(base), "log"))
    board = evaluation.model_leaderboard(metrics)
    out = metrics.join(board.select("model", "position", "status"), "model").select(
        "model", "n", "mae", "rmse", "r2", "position", "status")
    return replace_table(out, "model_leaderboard", root=root)


@inputs.one_at_a_time
def next_day_forecast(spark: SparkSession, data_dir: str, root: str | None = None, daily: DataFrame | None = None) -> DataFrame:
    """Train on active developers' five-day windows; forecast tomorrow for every developer.

    Features and the log target are min-max scaled on training rows; the
    scaler, feature order and version are saved with the model, and held-out
    MAE, RMSE and R² are written next to the mean baseline's.
    """
    from ..operators import reports
    from ..sources.models import scaler_table
    checkpoint_root(spark)
    days = feat.date_split(inputs.materialize(feature_jobs.active_calendar(spark, data_dir, daily)))
    seq = list(schemas.SEQUENCE)
    stats = forecast.minmax_stats(days.where(~F.col("is_test")), seq + ["log_commits"])
    scaled = forecast.apply_minmax(days, stats)
    samples = forecast.sequence_samples(scaled, [f"m_{c}" for c in seq], "m_log_commits").withColumn(
        "features", forecast.flatten_window())
    samples = inputs.materialize(samples)
    model = forecast.next_day_regressor().fit(samples.where(~F.col("is_test")))
    lo_t, rng_t = stats["log_commits"]

    def to_commits(col):
        return F.expm1(col * F.lit(rng_t) + F.lit(lo_t))

    test = model.transform(samples.where(F.col("is_test"))).select(
        F.col("commits").alias("actual"), F.greatest(F.lit(0.0), to_commits(F.col("prediction"))).alias("prediction"))
    base = days.where(~F.col("is_test")).agg(F.expm1(F.avg("log_commits")).alias("b")).first()["b"]
    held_out = test.select(F.lit("next_day").alias("model"), "actual", "prediction").unionByName(
        test.select(F.lit("mean").alias("model"), "actual", F.lit(base).cast("double").alias("prediction")))
    base_dir = f"{_models_dir(spark, root)}/next_day"
    save_pipeline(model, base_dir, [f"m_{c}" for c in seq], spark,
                  {"window": 5, "target": "log1p(commits), min-max scaled"})
    scaler_table(spark, {c: s[0] for c, s in stats.items()}, {c: s[0] + s[1] for c, s in stats.items()}) \
        .write.mode("overwrite").parquet(f"{base_dir}/scaler")
    replace_table(evaluation.regression_metrics(held_out, "log"), "next_day_metrics", root=root)
    history = feat.padded_history(feat.recent_engagement(inputs.day_totals(spark, data_dir, daily)))
    serving = forecast.apply_minmax(history, {c: stats[c] for c in seq})
    vec = F.array(*[F.col(f"m_{c}") for c in seq])
    windows = serving.groupBy("developer").agg(
        F.array_sort(F.collect_list(F.struct("slot", vec.alias("v")))).alias("_w"))
    windows = windows.select("developer", F.transform("_w", lambda s: s["v"]).alias("window")).withColumn(
        "features", forecast.flatten_window())
    pred = model.transform(windows).select("developer", to_commits(F.col("prediction")).alias("prediction"))
    forecasts = reports.forecast_counts(pred).select("developer", "commits", "prs", "reviews")
    return inputs.publish(forecasts, "next_day_forecasts", root=root, source=data_dir)


def multi_week_forecast(spark: SparkSession, data_dir: str, horizon: int = 3, root: str | None = None,
                        weekly: DataFrame | None = None) -> DataFrame:
    """Per repository: commits for the three weeks after its last week, with held-out error per step."""
    from pyspark.sql import Window
    checkpoint_root(spark)
    weekly = inputs.materialize(inputs.weekly(spark, data_dir)) if weekly is None else weekly
    samples = inputs.materialize(feat.position_split(feat.multi_step_windows(weekly, horizon=horizon)))
    train = samples.where(~F.col("is_test"))
    if train.limit(1).count() == 0:
        return spark.createDataFrame([], "repo_name string, step int, week_start date, prediction double, "
                                         "mae double, r2 double")
    names = list(schemas.WEEKLY_FEATURES)
    flat = train.select(F.explode("history").alias("h")).select(*[F.col("h")[i].alias(c) for i, c in enumerate(names)])
    stats = forecast.minmax_stats(flat, names)
    lo = F.array(*[F.lit(stats[c][0]) for c in names])
    rng = F.array(*[F.lit(stats[c][1]) for c in names])

    def scaled_vector(col):
        return forecast.array_to_vector(F.flatten(F.transform(col, lambda week: F.zip_with(
            F.zip_with(week, lo, lambda x, a: x - a), rng, lambda d, r: d / r))))

    data = samples.withColumn("features", scaled_vector(F.col("history")))
    w = Window.partitionBy("repo_name").orderBy("week_start")
    vec = F.array(*[F.col(c).cast("double") for c in names])
    last = (weekly.select("repo_name", "week_start", F.collect_list(vec).over(w.rowsBetween(-4, 0)).alias("history"),
                          F.row_number().over(w.orderBy(F.col("week_start").desc())).alias("_rn"))
            .where((F.col("_rn") == 1) & (F.size("history") == 5)).withColumn("features", scaled_vector(F.col("history"))))
    last = inputs.materialize(last)
    out = None
    for step in range(1, horizon + 1):
        labelled = data.withColumn("label", F.col("horizon")[step - 1].cast("double"))
        model = forecast.weekly_regressor().fit(labelled.where(~F.col("is_test")))
        save_pipeline(model, f"{_models_dir(spark, root)}/multi_week_step{step}", names, spark, {"step": step})
        held = model.transform(labelled.where(F.col("is_test"))).select(
            F.lit("w").alias("model"), F.col("label").alias("actual"),
            F.greatest(F.lit(0.0), F.col("prediction")).alias("prediction"))
        m = evaluation.regression_metrics(held, "raw").select("mae", "r2")
        m = m if m.limit(1).count() else spark.createDataFrame([(None, None)], "mae double, r2 double")
        part = model.transform(last).crossJoin(F.broadcast(m)).select(
            "repo_name", F.lit(step).alias("step"), F.date_add("week_start", 7 * step).alias("week_start"),
            F.greatest(F.lit(0.0), F.col("prediction")).alias("prediction"), "mae", "r2")
        out = part if out is None else out.unionByName(part)
    return out


def boosted_model(spark: SparkSession, data_dir: str, root: str | None = None,
                  daily: DataFrame | None = None) -> tuple[DataFrame, str]:
    """The tabular rows, and where the gbt preset fitted on them is saved.

    The model that a forecasting job saved is kept if it was trained on the
    same rows; otherwise the preset is fitted, and saved, first.
    """
    rows = model_rows(spark, data_dir, daily=daily)
    path = f"{_models_dir(spark, root)}/gbt"
    if saved_fingerprint(spark, path) != _fingerprint(rows, "gbt"):
        _predict(spark, data_dir, ("gbt",), root, rows)
    return rows, path


def explain_predictions(spark: SparkSession, data_dir: str, root: str | None = None, daily: DataFrame | None = None,
                        model: tuple[DataFrame, str] | None = None) -> DataFrame:
    """Exact Shapley attributions of the gbt preset's log-space output for every feature row.

    ``model`` is what :func:`boosted_model` returned, if it has run already.
    """
    rows, path = model or boosted_model(spark, data_dir, root, daily)
    leaves, base = explain.leaf_tables(explain.read_ensemble(spark, f"{path}/model"))
    return explain.explain_rows(rows, forecast.TABULAR_FEATURES, leaves, base)
