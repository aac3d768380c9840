"""Team and dashboard reports over developer profiles, archetypes and alerts.

Rule archetypes come from a commit percentile and a review ratio; teams are
archetype groups with averaged activity; rosters list members with rounded
means. All of these are per-developer or per-archetype aggregates; the five
archetypes and six arms are fixed lookup tables, broadcast by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.numeric import round_even, round_even_long
from ..functions.order_stats import value_ranks

# Rule archetypes with their ids, in the order the rules are tried (Team Lead first).
ARCHETYPE_IDS = (("Team Lead", 4), ("Code Committer", 3), ("PR Reviewer", 2), ("Issue Tracker", 1),
                 ("Silent Stalker", 0))


def rule_archetypes(profiles_p: DataFrame) -> DataFrame:
    """First matching rule: p >= 0.80 Team Lead; p >= 0.55 Code Committer; review ratio >= 1.5 PR
    Reviewer; prs_opened >= 0.5 and p < 0.35 Issue Tracker; otherwise Silent Stalker."""
    p = F.col("p")
    ratio = F.col("reviews_given") / (F.col("commits") + F.lit(0.01))
    name = (F.when(p >= 0.80, "Team Lead").when(p >= 0.55, "Code Committer").when(ratio >= 1.5, "PR Reviewer")
            .when((F.col("prs_opened") >= 0.5) & (p < 0.35), "Issue Tracker").otherwise("Silent Stalker"))
    ids = F.create_map(*[x for n, i in ARCHETYPE_IDS for x in (F.lit(n), F.lit(i))])
    out = profiles_p.withColumns({"ratio": ratio, "archetype": name})
    return out.withColumn("archetype_id", ids[F.col("archetype")].cast("int"))


def alerts_per_developer(alerts: DataFrame) -> DataFrame:
    """Alert count per developer and the type of the earliest alert (Drop before Spike on ties)."""
    return alerts.groupBy("developer").agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.min(F.struct("event_date", "type")).getField("type").alias("anomaly_type"))


def profiles_with_alerts(profiles: DataFrame, per_dev_alerts: DataFrame) -> DataFrame:
    """Every profile with its alert count (0 when none) and first alert type ('' when none)."""
    joined = profiles.join(per_dev_alerts, "developer", "left")
    return joined.select("developer", *schemas.PROFILE,
                         F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("anomaly_count"),
                         F.coalesce("anomaly_type", F.lit("")).alias("anomaly_type"))


def archetype_teams(members: DataFrame) -> DataFrame:
    """Per non-empty archetype: size, 2-place mean activity, predicted commits and summed alerts.

    ``members`` holds one row per developer with archetype, archetype_id, the
    profile means and anomaly_count.
    """
    g = members.groupBy("archetype", "archetype_id").agg(
        F.count(F.lit(1)).alias("members"), F.avg("commits").alias("_c"), F.avg("prs_opened").alias("_p"),
        F.avg("reviews_given").alias("_r"), F.avg("active_hours").alias("_h"),
        F.sum("anomaly_count").cast("long").alias("anomaly_count"))
    return g.select("archetype", F.col("archetype_id").cast("int"), F.col("members").cast("long"),
                    round_even(F.col("_c"), 2).alias("avg_commits"), round_even(F.col("_p"), 2).alias("avg_prs"),
                    round_even(F.col("_r"), 2).alias("avg_reviews"), round_even(F.col("_h"), 2).alias("avg_hours"),
                    round_even_long(F.col("_c") * F.lit(1.1) * F.col("members")).alias("predicted_commits"),
                    "anomaly_count")


def archetype_members(members: DataFrame) -> DataFrame:
    """Roster: one row per developer with 1-place means, first alert type and predicted commits."""
    return members.select(
        "archetype", "developer",
        *[round_even(F.col(c), 1).alias(c) for c in ("commits", "prs_opened", "prs_merged", "reviews_given",
                                                      "active_hours")],
        F.when(F.col("anomaly_count") > 0, F.col("anomaly_type")).alias("anomaly"),
        round_even_long(F.greatest(F.lit(0.0), F.lit(1.1) * F.col("commits"))).alias("predicted_commits"))


def team_analysis_report(teams: DataFrame, roster: DataFrame, total_developers: DataFrame) -> DataFrame:
    """Teams with their member roster nested (ordered by developer) and the total developer count.

    The roster is nested per archetype with ``collect_list`` after a group-by;
    each list holds one archetype's members.
    """
    member = F.struct("developer", "commits", "prs_opened", "prs_merged", "reviews_given", "active_hours",
                      "anomaly", "predicted_commits")
    nested = roster.groupBy("archetype").agg(F.array_sort(F.collect_list(member)).alias("members_list"))
    return (teams.join(nested, "archetype", "left").crossJoin(F.broadcast(total_developers))
            .select(*teams.columns, "members_list", "total_developers"))


def headline_stats(profiles: DataFrame) -> DataFrame:
    """Truncated sums of per-developer means: commits, PRs opened + merged, reviews; developer count."""
    return profiles.agg(
        F.floor(F.sum("commits")).cast("long").alias("commits"),
        F.floor(F.sum("prs_opened") + F.sum("prs_merged")).cast("long").alias("prs"),
        F.floor(F.sum("reviews_given")).cast("long").alias("reviews"),
        F.count(F.lit(1)).cast("long").alias("devs"))


def forecast_counts(pred: DataFrame, col: str = "prediction") -> DataFrame:
    """commits = round(max(0, x)); prs = round(0.35 × commits); reviews = round(0.55 × commits); halves to even."""
    commits = F.rint(F.greatest(F.lit(0.0), F.col(col).cast("double")))
    return pred.withColumns({
        "commits": commits.cast("long"),
        "prs": F.rint(F.lit(0.35) * commits).cast("long"),
        "reviews": F.rint(F.lit(0.55) * commits).cast("long"),
    })


def velocity_series(recent: DataFrame, forecast: DataFrame) -> DataFrame:
    """Each developer's history rows (weekday name, commits, PRs opened + merged, reviews) then 'Tomorrow'."""
    hist = recent.select("developer", F.col("pos").cast("int"), F.date_format("event_date", "EEE").alias("day"),
                         F.coalesce("commits", F.lit(0)).cast("long").alias("commits"),
                         (F.coalesce("prs_opened", F.lit(0)) + F.coalesce("prs_merged", F.lit(0))).cast("long").alias("prs"),
                         F.coalesce("reviews_given", F.lit(0)).cast("long").alias("reviews"))
    m = recent.groupBy("developer").agg(F.max("pos").alias("_m"))
    tomorrow = forecast.join(m, "developer").select(
        "developer", (F.col("_m") + 1).cast("int").alias("pos"), F.lit("Tomorrow").alias("day"),
        F.col("commits").cast("long"), F.col("prs").cast("long"), F.col("reviews").cast("long"))
    return hist.unionByName(tomorrow)


def archetype_radar(teams: DataFrame, cap: float = 10.0) -> DataFrame:
    """Five axes per team, each min(cap, value): commits, 2 × PRs, reviews, hours, forecast."""
    axes = F.array(
        F.struct(F.lit("Commits").alias("axis"), F.col("avg_commits").cast("double").alias("v")),
        F.struct(F.lit("PRs").alias("axis"), (F.lit(2.0) * F.col("avg_prs")).alias("v")),
        F.struct(F.lit("Reviews").alias("axis"), F.col("avg_reviews").cast("double").alias("v")),
        F.struct(F.lit("Hours").alias("axis"), F.col("avg_hours").cast("double").alias("v")),
        F.struct(F.lit("Forecast").alias("axis"), F.col("predicted_commits").cast("double").alias("v")))
    return teams.select("archetype", F.inline(axes)).select(
        "archetype", "axis", F.least(F.lit(cap), F.col("v")).alias("value"))


def simple_lower(col):
    """Unicode simple lower case: like ``lower`` but dotted capital I maps to plain 'i' and every capital sigma to 'σ'."""
    return F.lower(F.translate(col, "İΣ", "iσ"))


def search_text(df: DataFrame, col: str, query: str) -> DataFrame:
    """Rows whose ``col`` contains ``query`` as a literal substring, ignoring letter case."""
    needle = query.replace("İ", "i").replace("Σ", "σ").lower()
    return df.where(F.col(col).isNotNull() & F.contains(simple_lower(F.col(col)), F.lit(needle)))


def cluster_summary(profiles: DataFrame, cols: Sequence[str] = schemas.PROFILE) -> DataFrame:
    """Per cluster and archetype: member count and 2-place profile means."""
    g = profiles.groupBy("cluster", "archetype").agg(F.count(F.lit(1)).alias("developers"),
                                                      *[F.avg(c).alias(c) for c in cols])
    return g.select(F.col("cluster").cast("int"), "archetype", F.col("developers").cast("long"),
                    *[round_even(F.col(c), 2).alias(c) for c in cols])


# Cluster names by ascending rank of the centroid's mean commits (rank 1 first).
CLUSTER_NAMES = ("Silent Stalker", "Contributor", "Issue Tracker", "PR Reviewer", "Code Committer", "Team Lead")


def name_clusters(clustered: DataFrame, cluster_col: str = "cluster", value: str = "commits") -> DataFrame:
    """Rank cluster centroids by raw mean commits (ties averaged, then truncated) and name them.

    There are at most a handful of clusters, so ranking the centroid rows with
    a small global window is safe.
    """
    cent = clustered.groupBy(cluster_col).agg(F.avg(value).alias("centroid_commits"))
    w = Window.orderBy("centroid_commits")
    ties = Window.partitionBy("centroid_commits")
    first = F.rank().over(w)
    n_tied = F.count(F.lit(1)).over(ties)
    avg_rank = first + (n_tied - 1) / F.lit(2.0)
    names = F.array(*[F.lit(n) for n in CLUSTER_NAMES])
    ranked = cent.withColumn("rank", F.floor(avg_rank).cast("int"))
    return ranked.select(F.col(cluster_col).cast("int").alias("cluster"), "centroid_commits", "rank",
                         F.element_at(names, F.least(F.col("rank"), F.lit(len(CLUSTER_NAMES)))).alias("name"))


def insights_digest(clusters: DataFrame, alerts: DataFrame, recommendations: DataFrame,
                    week_scores: DataFrame) -> DataFrame:
    """The insights page as (section, pos, item, detail, value) rows.

    First 10 developers (by login) with their archetype; first 5 alerts by
    developer and date; each team's best strategy with its posterior mean to
    3 places; the latest flagged week with its error to 2 places, if any.
    The other sections are ordered limits over a full key.
    """
    from pyspark.sql import Window

    def ranked(df, order, n, section, item, detail, value):
        top = df.orderBy(*order).limit(n)
        return top.select(F.lit(section).alias("section"),
                          F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
                          item.cast("string").alias("item"), detail.cast("string").alias("detail"),
                          value.cast("double").alias("value"))

    devs = ranked(clusters, ["developer"], 10, "developers", F.col("developer"), F.col("archetype"), F.lit(None))
    first_alerts = ranked(alerts, ["developer", "event_date", "repo_name"], 5, "alerts", F.col("developer"),
                          F.concat_ws(" ", F.col("event_date").cast("string"), F.col("type")), F.col("anomaly_score"))
    best = recommendations.where("is_best")
    # One row per team, as many as there are: numbered by rank instead of an ordered window over all of them.
    places = value_ranks(best, "team").select("team", (F.col("rows_before") + 1).cast("int").alias("pos"))
    strat = best.join(places, "team").select(
        F.lit("strategy").alias("section"), "pos", F.col("team").cast("string").alias("item"),
        F.col("strategy").cast("string").alias("detail"), round_even(F.col("posterior_mean"), 3).cast("double").alias("value"))
    flagged = week_scores.where("is_anomaly")
    week = ranked(flagged, [F.col("week_start").desc(), "repo_name"], 1, "flagged_week", F.col("repo_name"),
                  F.col("week_start"), round_even(F.col("recon_error"), 2))
    return devs.unionByName(first_alerts).unionByName(strat).unionByName(week)
