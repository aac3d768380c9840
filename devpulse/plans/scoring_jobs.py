"""Scoring new days with a next-day model that was trained and saved earlier."""

from __future__ import annotations

import json

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import __version__, schemas
from ..operators import features as feat, forecast
from ..session import warehouse_root
from ..sources.models import save_pipeline, scaler_table
from ..sources.tables import replace_table
from . import inputs

SCORES = "developer string, event_date date, actual bigint, predicted bigint, model_version string"
TARGET = "log_commits"
DAYS = 5


def train_next_day(totals: DataFrame, until: str, path: str) -> bool:
    """Fit the next-day model on the days before ``until`` and save it with its scaler, feature order and version.

    Returns False, and saves nothing, when those days hold no training sample.
    """
    past = totals.where(F.col("event_date") < F.lit(until).cast("date"))
    days = feat.calendar_features(feat.active_developers(past)).withColumn("is_test", F.lit(False))
    # Forests draw rows by partition: a layout that follows from these rows alone keeps later days out of the model.
    days = inputs.steady_layout(days, "developer", "event_date")
    names = list(schemas.SEQUENCE)
    stats = forecast.minmax_stats(days, names + [TARGET])
    samples = forecast.sequence_samples(forecast.apply_minmax(days, stats), [f"m_{c}" for c in names], f"m_{TARGET}", DAYS)
    samples = inputs.steady_layout(samples.withColumn("features", forecast.flatten_window()), "developer", "event_date")
    if samples.isEmpty():
        return False
    spark = totals.sparkSession
    save_pipeline(forecast.next_day_regressor().fit(samples), path, names, spark,
                  {"window": DAYS, "version": f"{__version__}-until-{until}"})
    scaler_table(spark, {c: lo for c, (lo, _) in stats.items()}, {c: lo + width for c, (lo, width) in stats.items()}) \
        .write.mode("overwrite").parquet(f"{path}/scaler")
    return True


def score_days(totals: DataFrame, since: str, path: str) -> DataFrame:
    """Forecast each developer-day from ``since`` on with the model saved at ``path``, beside what happened.

    A forecast sees the developer's last rows before the day; missing ones are
    neutral: no activity, weekday 0, week 1. A developer's first day has none.
    """
    spark = totals.sparkSession
    model = RandomForestRegressionModel.load(f"{path}/model")
    meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
    stats = {r["feature"]: (r["min"], r["range"]) for r in spark.read.parquet(f"{path}/scaler").collect()}
    names, n = meta["features"], meta["window"]
    neutral = F.array(*[F.lit(((1.0 if c == "week_number" else 0.0) - stats[c][0]) / stats[c][1]) for c in names])
    days = forecast.apply_minmax(feat.calendar_features(totals), {c: stats[c] for c in names})
    earlier = Window.partitionBy("developer").orderBy("event_date").rowsBetween(-n, -1)
    history = days.select("developer", "event_date", F.col("commits").cast("long").alias("actual"),
                          F.collect_list(F.array(*[F.col(f"m_{c}") for c in names])).over(earlier).alias("_seen"))
    wanted = history.where((F.col("event_date") >= F.lit(since).cast("date")) & (F.size("_seen") > 0))
    padded = wanted.withColumn("window", F.concat(F.array_repeat(neutral, F.lit(n) - F.size("_seen")), "_seen"))
    lo, width = stats[TARGET]
    commits = F.expm1(F.col("prediction") * F.lit(width) + F.lit(lo))
    return model.transform(padded.withColumn("features", forecast.flatten_window())).select(
        "developer", "event_date", "actual", F.greatest(F.lit(0.0), F.rint(commits)).cast("long").alias("predicted"),
        F.lit(meta["version"]).alias("model_version"))


def saved_model_scores(spark: SparkSession, data_dir: str, train_until: str = "2026-01-01",
                       root: str | None = None) -> DataFrame:
    """Train on the days before ``train_until``, then load the saved model, score the later days and write them."""
    totals = inputs.materialize(inputs.day_totals(spark, data_dir))
    path = f"{(root or warehouse_root(spark)).rstrip('/')}/models/forecast/next_day_until_{train_until}"
    trained = train_next_day(totals, train_until, path)
    scores = score_days(totals, train_until, path) if trained else spark.createDataFrame([], SCORES)
    return replace_table(scores, "next_day_scores", root=root)
