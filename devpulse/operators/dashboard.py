"""Dashboard measures: trailing-period stats, weekly heatmap, PR cycle phases, flow sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_of_week, hours_between, week_start


def period_stats(daily: DataFrame, archetypes: DataFrame, as_of: str = "2026-02-01",
                 days: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Activity in trailing periods and the period before, per archetype and for 'All'.

    Each daily row is tagged with the (period length, current/previous)
    windows it falls in by exploding a small array (a range join against at
    most 2 × len(days) windows), then reduced per developer before the
    distinct-developer counts, so each count is over pre-aggregated rows.
    """
    end = F.to_date(F.lit(as_of))
    tags = []
    for d in days:
        cur = (F.col("event_date") >= F.date_sub(end, d)) & (F.col("event_date") <= F.date_sub(end, 1))
        prev = (F.col("event_date") >= F.date_sub(end, 2 * d)) & (F.col("event_date") <= F.date_sub(end, d + 1))
        tags += [F.when(cur, F.struct(F.lit(d).alias("days"), F.lit(True).alias("cur"))),
                 F.when(prev, F.struct(F.lit(d).alias("days"), F.lit(False).alias("cur")))]
    horizon = F.col("event_date") >= F.date_sub(end, 2 * max(days))
    tagged = (daily.where(horizon & (F.col("event_date") < end))
              .select("developer", "commits", "prs_opened", "prs_merged", "reviews_given",
                      F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("t"))
              .select("developer", "t.days", "t.cur", "commits", "prs_opened", "prs_merged", "reviews_given"))
    per_dev = tagged.groupBy("developer", "days", "cur").agg(
        F.sum("commits").alias("c"), F.sum(F.col("prs_opened") + F.col("prs_merged")).alias("p"),
        F.sum("reviews_given").alias("r"))
    arch = archetypes.select("developer", "archetype")
    with_arch = per_dev.join(arch, "developer", "left")
    def summarise(df, label):
        return df.groupBy(label, "days", "cur").agg(F.sum("c").alias("c"), F.sum("p").alias("p"),
                                                    F.sum("r").alias("r"), F.count(F.lit(1)).alias("n"))
    by_arch = summarise(with_arch.where(F.col("archetype").isNotNull()), "archetype")
    overall = summarise(per_dev.withColumn("archetype", F.lit("All")), "archetype")
    both = by_arch.unionByName(overall)
    names = arch.select("archetype").distinct().unionByName(
        archetypes.sparkSession.createDataFrame([("All",)], "archetype string"))
    grid = names.crossJoin(F.broadcast(archetypes.sparkSession.createDataFrame([(d,) for d in days], "days int")))
    wide = both.groupBy("archetype", "days").agg(
        *[F.sum(F.when(F.col("cur") == flag, F.col(m))).alias(f"{m}_{tag}")
          for m in ("c", "p", "r", "n") for flag, tag in ((True, "cur"), (False, "prev"))])
    full = grid.join(wide, ["archetype", "days"], "left")
    def cur(m):
        return F.coalesce(F.col(f"{m}_cur"), F.lit(0)).cast("long")
    def change(m):
        prev = F.coalesce(F.col(f"{m}_prev"), F.lit(0)).cast("double")
        return F.when(prev == 0, F.lit(None).cast("double")).otherwise(F.lit(100.0) * (cur(m) - prev) / prev)
    return full.select(
        "archetype", F.col("days").cast("int"), cur("c").alias("commits"), cur("p").alias("prs"),
        cur("r").alias("reviews"), cur("n").alias("developers"), change("c").alias("commits_change_pct"),
        change("p").alias("prs_change_pct"), change("r").alias("reviews_change_pct"),
        change("n").alias("developers_change_pct"))


def activity_heatmap(scoped: DataFrame, as_of: str = "2026-02-01", weeks: int = 5) -> DataFrame:
    """Events per Monday week and weekday over the last ``weeks`` weeks, zero-filled, as % of the busiest cell."""
    spark = scoped.sparkSession
    last = week_start(F.date_sub(F.to_date(F.lit(as_of)), 1))
    first = F.date_sub(last, 7 * (weeks - 1))
    cells = (spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
             .crossJoin(spark.range(7).select(F.col("id").cast("int").alias("day_of_week"))))
    counted = (scoped.where((F.col("event_date") >= first) & (F.col("event_date") < F.date_add(last, 7)))
               .groupBy(week_start(F.col("event_date")).alias("week_start"),
                        day_of_week(F.col("event_date")).alias("day_of_week"))
               .agg(F.count(F.lit(1)).alias("events")))
    grid = F.broadcast(cells).join(counted, ["week_start", "day_of_week"], "left").fillna(0, ["events"])
    top = F.max("events").over(Window.partitionBy(F.lit(1)))
    return grid.select("week_start", "day_of_week", F.col("events").cast("long"),
                       F.when(top == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("events") / top).alias("pct"))


def pr_cycle_phases(scoped: DataFrame) -> DataFrame:
    """Mean hours of merged PRs per repo: opening → first review → first approval → merge.

    Only reviews between the opening and the merging close (inclusive) count.
    Openings and merges are aggregated to one row per PR before its reviews
    join them, so a PR with very many reviews can be split across tasks.
    """
    key, at = ["repo_name", "number"], F.col("created_at")
    requests = scoped.where((F.col("event_type") == "PullRequestEvent") & F.col("number").isNotNull())
    bounds = requests.groupBy(*key).agg(
        F.min(F.when(F.col("action") == "opened", at)).alias("o"),
        F.min(F.when((F.col("action") == "closed") & F.col("pr_merged"), at)).alias("m")
    ).where(F.col("o").isNotNull() & F.col("m").isNotNull())
    reviews = scoped.where((F.col("event_type") == "PullRequestReviewEvent") & F.col("number").isNotNull()).select(
        *key, "created_at", "review_state")
    in_span = at.between(F.col("o"), F.col("m"))
    per_pr = reviews.join(bounds, key, "right").groupBy(*key, "o", "m").agg(
        F.min(F.when(in_span, at)).alias("rv"),
        F.min(F.when(in_span & (F.col("review_state") == "approved"), at)).alias("ap"))
    to_review = hours_between(F.col("o"), F.col("rv"))
    to_approval = hours_between(F.col("rv"), F.col("ap"))
    to_merge = hours_between(F.coalesce("ap", "rv", "o"), F.col("m"))
    return per_pr.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("merged_prs"), F.avg(to_review).alias("avg_hours_to_first_review"),
        F.avg(to_approval).alias("avg_hours_to_first_approval"), F.avg(to_merge).alias("avg_hours_to_merge"))


def flow_sessions(scoped: DataFrame, gap_minutes: int = 30, min_deep_minutes: int = 60,
                  block_minutes: int = 5) -> DataFrame:
    """Per developer and day: sessions split at gaps over ``gap``, deep-work hours and share, repo switches.

    A day is cut into blocks no longer than the gap, so no session ends inside
    one. A block is summed up by its first and last event and the switches
    between them; only these sums, a few hundred a day at most, are put in order
    to find the sessions. A bot's busy day is spread over many tasks this way.
    """
    span = max(1, 60_000_000 * min(block_minutes, gap_minutes))
    ev = scoped.select(F.col("actor_login").alias("developer"), "event_date", "created_at", "repo_name",
                       F.floor(F.unix_micros("created_at") / F.lit(span)).alias("_block"))
    event = F.struct("created_at", "repo_name")
    before = F.lag("repo_name").over(Window.partitionBy("developer", "event_date", "_block").orderBy("created_at", "repo_name"))
    blocks = ev.withColumn("_switch", (before != F.col("repo_name")).cast("int")).groupBy("developer", "event_date", "_block").agg(
        F.min(event).alias("_first"), F.max(event).alias("_last"), F.coalesce(F.sum("_switch"), F.lit(0)).alias("_inside"))
    day = Window.partitionBy("developer", "event_date").orderBy("_block")
    last = F.lag("_last").over(day)
    pause = F.unix_micros("_first.created_at") - F.unix_micros(last["created_at"])
    joined = blocks.withColumns({
        "_new": F.when(pause <= F.lit(gap_minutes * 60_000_000), 0).otherwise(1),
        "_switches": F.col("_inside") + F.when(last["repo_name"] != F.col("_first.repo_name"), 1).otherwise(0)})
    per_session = joined.withColumn("_session", F.sum("_new").over(day)).groupBy("developer", "event_date", "_session").agg(
        hours_between(F.min("_first.created_at"), F.max("_last.created_at")).alias("_hours"), F.sum("_switches").alias("_switches"))
    deep = F.col("_hours") >= F.lit(min_deep_minutes / 60.0)
    return per_session.groupBy("developer", "event_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(F.when(deep, F.col("_hours")).otherwise(0.0)).alias("deep_hours"),
        F.sum("_hours").alias("_total"), F.sum("_switches").alias("repo_switches")).select(
        "developer", "event_date", "sessions", "deep_hours",
        F.when(F.col("_total") != 0, F.col("deep_hours") / F.col("_total")).alias("deep_share"), "repo_switches")
