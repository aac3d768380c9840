"""Anomaly thresholds, labels and the reports built on the alerts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.order_stats import exact_quantile

KEY = ("developer", "event_date", "repo_name")


def flag_by_percentile(scored: DataFrame, score: str = "anomaly_score", q: float = 0.95,
                       flag: str = "flagged") -> DataFrame:
    """Flag rows whose score lies strictly above the interpolated q-quantile of all scores."""
    threshold = exact_quantile(scored, score, q)
    return scored.withColumns({"threshold": F.lit(threshold).cast("double"),
                               flag: F.col(score) > F.lit(threshold).cast("double")})


def approx_flag_by_percentile(scored: DataFrame, score: str = "anomaly_score", q: float = 0.95,
                              relative_error: float = 0.0005) -> DataFrame:
    """Like :func:`flag_by_percentile` with an approximate threshold from one sketch pass.

    ``percentile_approx`` with accuracy 1 / relative_error returns a score value
    whose rank is within relative_error × n of q × n.
    """
    accuracy = int(round(1.0 / relative_error))
    th = scored.agg(F.percentile_approx(score, q, accuracy).cast("double").alias("threshold"))
    return scored.crossJoin(F.broadcast(th)).withColumn("flagged", F.col(score) > F.col("threshold"))


def label_type(flagged: str = "flagged"):
    """Spike when flagged and z_commits > 2 (strictly), Drop when flagged otherwise, else Normal."""
    return (F.when(F.col(flagged) & (F.col("z_commits") > 2), "Spike")
            .when(F.col(flagged), "Drop").otherwise("Normal"))


def label_anomalies(flags: DataFrame, zscores: DataFrame) -> DataFrame:
    """The alerts table: flagged rows with their counts, score, z_commits and Drop/Spike type."""
    joined = flags.select(*KEY, "anomaly_score", "flagged").join(zscores, list(KEY))
    return joined.where(F.col("flagged")).select(
        "developer", "event_date", "repo_name", "commits", "reviews_given", "active_hours", "anomaly_score",
        "z_commits", label_type().alias("type"))


def anomaly_breakdown(labelled: DataFrame) -> DataFrame:
    """Count and percentage of Normal, Drop and Spike rows (labels that occur)."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("row_count"))
    total = counts.agg(F.sum("row_count").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "label", "row_count", (F.lit(100.0) * F.col("row_count") / F.col("_total")).alias("pct"))


def score_histogram(flags: DataFrame, score: str = "anomaly_score", normal_bins: int = 50,
                    flagged_bins: int = 30) -> DataFrame:
    """Equal-width histograms per class over the class's own range, with the lowest flagged score."""
    cls = F.when(F.col("flagged"), "flagged").otherwise("normal")
    df = flags.select(cls.alias("class"), F.col(score).alias("s"))
    ranges = df.groupBy("class").agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
    bins = F.when(F.col("class") == "flagged", flagged_bins).otherwise(normal_bins)
    width = (F.col("hi") - F.col("lo")) / bins
    joined = df.join(F.broadcast(ranges), "class")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("s") - F.col("lo")) / width) + 1, bins)).cast("int")
    counted = joined.withColumn("bin", b).groupBy("class", "bin", "lo", "hi").agg(
        F.count(F.lit(1)).alias("row_count"))
    threshold = flags.where(F.col("flagged")).agg(F.min(score).alias("threshold"))
    w = (F.col("hi") - F.col("lo")) / bins
    return counted.crossJoin(F.broadcast(threshold)).select(
        "class", "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_low"),
        (F.col("lo") + F.col("bin") * w).alias("bin_high"), "row_count", F.col("threshold").cast("double"))


def top_at_risk(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k developers with the most Drop alerts, ties by developer ascending, ranked 1..k."""
    drops = alerts.where(F.col("type") == "Drop").groupBy("developer").agg(F.count(F.lit(1)).alias("drop_days"))
    top = drops.orderBy(F.col("drop_days").desc(), "developer").limit(k)
    # The ranking window only sees the k rows kept by the limit.
    w = Window.orderBy(F.col("drop_days").desc(), "developer")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "developer",
                      F.col("drop_days").cast("long"))


def at_risk_timelines(labelled: DataFrame, top: DataFrame, k: int = 3) -> DataFrame:
    """Every scored row, with its label, of the first k developers of the at-risk list."""
    chosen = F.broadcast(top.where(F.col("rank") <= k).select("developer"))
    return labelled.join(chosen, "developer", "left_semi").select(
        "developer", "event_date", "repo_name", "commits", "label")


def top_k(df: DataFrame, value: str, tie_keys, k: int = 5) -> DataFrame:
    """The k rows with the largest ``value``, ties broken by ``tie_keys`` ascending, ranked 1..k."""
    order = [F.col(value).desc(), *tie_keys]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
