"""Per-developer and per-repository features for the models and reports.

All windows are partitioned by developer or repository, whose row counts are
bounded by the calendar span (days or weeks) times repositories; no window is
ever ordered over a whole table. Global ranks and quantiles go through
:mod:`devpulse.functions.order_stats`, and global statistics (means, ranges)
are one-row aggregates that are broadcast back.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.calendar import day_of_week, is_weekend, iso_week
from ..functions.numeric import uniform
from ..functions.order_stats import average_rank, exact_quantile, value_at_distinct_index, value_ranks


def developer_profiles(daily: DataFrame, cols: Sequence[str] = schemas.PROFILE) -> DataFrame:
    """Mean of each profile column over all of a developer's daily rows; rows with a NULL mean dropped."""
    return daily.groupBy("developer").agg(*[F.avg(c).alias(c) for c in cols]).dropna()


def calendar_features(df: DataFrame, date_col: str = "event_date", target: str | None = "commits") -> DataFrame:
    """Add day_of_week (Monday 0), is_weekend, ISO week_number and, optionally, log_commits."""
    d = F.col(date_col)
    out = df.withColumns({"day_of_week": day_of_week(d), "is_weekend": is_weekend(d), "week_number": iso_week(d)})
    if target:
        out = out.withColumn("log_commits", F.log1p(F.col(target).cast("double")))
    return out


def active_developers(day_totals: DataFrame, min_days: int = 8) -> DataFrame:
    """All rows of developers with at least ``min_days`` rows; other developers dropped.

    Row counts come from a partial aggregate per developer and are applied with
    a semi-join, so a developer holding a large share of the rows is never
    buffered whole in one task (AQE splits a skewed join partition).
    """
    keep = (day_totals.groupBy("developer").agg(F.count(F.lit(1)).alias("_days"))
            .where(F.col("_days") >= min_days).select("developer"))
    return day_totals.join(keep, "developer", "left_semi")


def lag_features(daily_cal: DataFrame, features: Sequence[str] = schemas.LAG, n: int = 5,
                 keep: Sequence[str] = (), block: int = 100_000) -> DataFrame:
    """``{f}_lag{k}``: the feature from the k-th previous row of the developer, date gaps ignored.

    Rows are ordered by date and repository within each developer; rows with
    fewer than n previous rows are dropped. A developer's rows are numbered day
    by day and cut into blocks of ``block`` rows (more than n), each sorted on
    its own with the n rows before it as context: a bot active in every
    repository spreads over many tasks.
    """
    per_day = daily_cal.groupBy("developer", "event_date").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("developer").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("developer", "event_date", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    in_day = F.row_number().over(Window.partitionBy("developer", "event_date").orderBy("repo_name"))
    placed = daily_cal.join(offsets, ["developer", "event_date"]).withColumn("_row", F.col("_before") + in_day - 1)
    home = F.floor(F.col("_row") / F.lit(block))
    context = F.when(F.col("_row") % block >= block - n, home + 1)
    blocks = placed.withColumn("_block", F.explode(F.array_compact(F.array(home, context))))
    w = Window.partitionBy("developer", "_block").orderBy("_row")
    lags = {f"{f}_lag{k}": F.lag(F.col(f), k).over(w).cast("long") for f in features for k in range(1, n + 1)}
    out = blocks.select("developer", "event_date", "repo_name", "commits",
                        *[c.alias(name) for name, c in lags.items()], *keep, "_row", "_block")
    return out.where((F.col("_row") >= n) & (F.col("_block") == home)).drop("_row", "_block")


def lag_columns(features: Sequence[str] = schemas.LAG, n: int = 5) -> list[str]:
    return [f"{f}_lag{k}" for f in features for k in range(1, n + 1)]


def developer_zscores(daily: DataFrame, cols: Sequence[str] = schemas.ANOMALY, floor: float = 0.01) -> DataFrame:
    """(x - developer mean) / max(developer sample std, floor) over the developer's whole history.

    A developer with one row has no sample std and gets 0; a constant column gives 0.
    The per-developer mean and spread are a partial aggregate joined back on
    the developer, rather than a window that would hold all of a busy
    developer's rows in one task.
    """
    stats = daily.groupBy("developer").agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_mu_{c}") for c in cols],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"_sd_{c}") for c in cols])
    joined = daily.join(stats, "developer")
    zs = {}
    for c in cols:
        x, sd = F.col(c).cast("double"), F.col(f"_sd_{c}")
        zs[f"z_{c}"] = F.when(sd.isNull(), F.lit(0.0)).otherwise((x - F.col(f"_mu_{c}")) / F.greatest(sd, F.lit(floor)))
    return joined.select("developer", "event_date", "repo_name", "commits", "reviews_given", "active_hours",
                         *[v.alias(k) for k, v in zs.items()])


def commit_percentile(profiles: DataFrame, col: str = "commits") -> DataFrame:
    """p = average rank of the developer's value (ties share their mean rank) / number of developers."""
    n = profiles.count()
    ranks = average_rank(profiles, col)
    return profiles.join(ranks, col).select("developer", col, (F.col("avg_rank") / F.lit(float(n))).alias("p"))


def encode_developers(daily: DataFrame) -> DataFrame:
    """developer_code = number of distinct logins sorting before it (code-point order)."""
    ranks = value_ranks(daily.select("developer"), "developer")
    return ranks.select("developer", F.col("values_before").cast("long").alias("developer_code"))


def date_cutoff(df: DataFrame, ratio: float = 0.75, date_col: str = "event_date"):
    """The distinct date at zero-based index floor(ratio * m) among the m sorted distinct dates."""
    return value_at_distinct_index(df.select(date_col), date_col, lambda m: min(m - 1, math.floor(ratio * m)))


def date_split(df: DataFrame, ratio: float = 0.75, date_col: str = "event_date") -> DataFrame:
    """Add ``cutoff`` and ``is_test`` = date on or after the cutoff."""
    cutoff = date_cutoff(df, ratio, date_col)
    return df.withColumns({"cutoff": F.lit(cutoff).cast("date"),
                           "is_test": F.col(date_col) >= F.lit(cutoff).cast("date")})


def position_split(samples: DataFrame, by: str = "repo_name", order: str = "week_start",
                   ratio: float = 0.75) -> DataFrame:
    """Per series, the first max(1, floor(ratio * n)) samples train and the rest test."""
    w = Window.partitionBy(by).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(by))
    train = F.greatest(F.lit(1), F.floor(n * F.lit(ratio)))
    return samples.withColumn("is_test", F.row_number().over(w) > train)


def standard_scale(df: DataFrame, cols: Sequence[str], prefix: str = "s_", keep: Sequence[str] = ()) -> DataFrame:
    """(x - mean) / population std over all rows; a constant column gives 0.

    The statistics are one aggregate row, broadcast back; ``scale_stats`` returns
    them for the inverse transform.
    """
    stats = scale_stats(df, cols)
    joined = df.crossJoin(F.broadcast(stats))
    scaled = []
    for c in cols:
        sd = F.col(f"_sd_{c}")
        scaled.append(F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_mu_{c}")) / sd).alias(prefix + c))
    return joined.select(*keep, *scaled)


def scale_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"_mu_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}")]
    return df.agg(*aggs)


def minmax_scale(df: DataFrame, cols: Sequence[str], train_flag: str = "is_test", prefix: str = "m_",
                 keep: Sequence[str] = ()) -> DataFrame:
    """(x - train min) / (train max - train min), a zero range dividing by 1; unclipped."""
    train = df.where(~F.col(train_flag))
    stats = train.agg(*[F.min(F.col(c).cast("double")).alias(f"_lo_{c}") for c in cols],
                      *[F.max(F.col(c).cast("double")).alias(f"_hi_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for c in cols:
        rng = F.col(f"_hi_{c}") - F.col(f"_lo_{c}")
        out.append(((F.col(c).cast("double") - F.col(f"_lo_{c}")) /
                    F.when(rng == 0, F.lit(1.0)).otherwise(rng)).alias(prefix + c))
    return joined.select(*keep, *out)


def table_profile(daily: DataFrame) -> DataFrame:
    """Row count, distinct developers and dates, first and last date of a daily table."""
    per_dev = daily.groupBy("developer").agg(F.count(F.lit(1)).alias("n"))
    per_date = daily.groupBy("event_date").agg(F.count(F.lit(1)).alias("n"))
    devs = per_dev.agg(F.count(F.lit(1)).alias("developers"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"))
    dates = per_date.agg(F.count(F.lit(1)).alias("dates"), F.min("event_date").alias("first_date"),
                         F.max("event_date").alias("last_date"))
    return devs.crossJoin(dates).select(F.col("row_count").cast("long"), F.col("developers").cast("long"),
                                        F.col("dates").cast("long"), "first_date", "last_date")


def target_stats(df: DataFrame, col: str = "commits") -> DataFrame:
    """Mean, exact median, max, adjusted sample skewness and share of positive rows of ``col``."""
    median = exact_quantile(df, col, 0.5)
    x = F.col(col).cast("double")
    agg = df.agg(F.avg(x).alias("mean"), F.max(col).cast("long").alias("max"),
                 F.skewness(x).alias("_g1"), F.count(x).alias("_n"), F.stddev_pop(x).alias("_sd"),
                 F.avg(F.when(F.col(col) > 0, 1.0).otherwise(0.0)).alias("share_positive"))
    n = F.col("_n").cast("double")
    skew = F.when((F.col("_n") < 3) | (F.col("_sd") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    return agg.select("mean", F.lit(median).cast("double").alias("median"), "max", skew.alias("skewness"),
                      "share_positive")


def recent_engagement(day_totals: DataFrame, n: int = 5, developers: Iterable[str] | None = None,
                      cols: Sequence[str] = schemas.BASE) -> DataFrame:
    """Each developer's n latest rows, pos 1 for the oldest of them."""
    df = day_totals
    if developers is not None:
        df = df.where(F.col("developer").isin(list(developers)))
    latest = Window.partitionBy("developer").orderBy(F.col("event_date").desc())
    ranked = df.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= n)
    kept = F.count(F.lit(1)).over(Window.partitionBy("developer"))
    return ranked.select("developer", (kept - F.col("_rn") + 1).cast("int").alias("pos"), "event_date",
                         *[F.col(c) for c in cols])


def padded_history(recent: DataFrame, n: int = 5) -> DataFrame:
    """Exactly n slots per developer: neutral padding first, then the real rows in date order.

    Padding rows have zero counts, a NULL date, weekday 0, weekend 0 and week 1.
    """
    m = F.max("pos").over(Window.partitionBy("developer"))
    real = calendar_features(recent, target=None).withColumn("slot", (F.col("pos") + F.lit(n) - m).cast("int"))
    slots = (recent.select("developer").distinct()
             .select("developer", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("slot")))
    joined = slots.join(real, ["developer", "slot"], "left")
    counts = ("commits", "prs_opened", "prs_merged", "prs_closed", "reviews_given", "issues_opened", "issues_closed")
    pad = F.col("pos").isNull()
    return joined.select(
        "developer", "slot", "event_date", pad.alias("is_pad"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("day_of_week", F.lit(0)).cast("int").alias("day_of_week"),
        F.coalesce("is_weekend", F.lit(0)).cast("int").alias("is_weekend"),
        F.coalesce("week_number", F.lit(1)).cast("int").alias("week_number"),
    )


def sequence_windows(days: DataFrame, cutoff, features: Sequence[str] = schemas.SEQUENCE, n: int = 5) -> DataFrame:
    """For each row with n previous rows: their feature vectors (oldest first) and this row's commits."""
    w = Window.partitionBy("developer").orderBy("event_date")
    vec = F.array(*[F.col(f).cast("double") for f in features])
    windowed = days.select("developer", "event_date", F.col("commits").alias("target"),
                           F.collect_list(vec).over(w.rowsBetween(-n, -1)).alias("window"))
    return windowed.where(F.size("window") == n).select(
        "developer", "event_date", "window", F.col("target").cast("long").alias("target"),
        (F.col("event_date") >= F.lit(cutoff).cast("date")).alias("is_test"))


def multi_step_windows(weekly: DataFrame, by: str = "repo_name", features: Sequence[str] = schemas.WEEKLY_FEATURES,
                       n: int = 5, horizon: int = 3) -> DataFrame:
    """Samples of n weeks of features (oldest first) and the next ``horizon`` weeks' commits."""
    w = Window.partitionBy(by).orderBy("week_start")
    vec = F.array(*[F.col(f).cast("double") for f in features])
    out = weekly.select(by, "week_start",
                        F.collect_list(vec).over(w.rowsBetween(-(n - 1), 0)).alias("history"),
                        F.collect_list(F.col("commits").cast("long")).over(w.rowsBetween(1, horizon)).alias("horizon"))
    return out.where((F.size("history") == n) & (F.size("horizon") == horizon))


def sample_rows(df: DataFrame, n: int = 500, seed: int = 42, key: Sequence[str] = ("event_date", "repo_name", "developer")) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for a seed whatever the partitioning.

    Each row gets a seeded hash of its key as a uniform draw; the n smallest
    draws win (a distributed top-n, with the key breaking hash ties).
    """
    draw = uniform(seed, *[F.col(k) for k in key])
    return df.withColumn("_draw", draw).orderBy("_draw", *key).limit(n).drop("_draw")
