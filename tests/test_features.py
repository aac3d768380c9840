"""Feature operators on small hand-built tables, including odd rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.operators import features as feat
from devpulse.plans import inputs

D0 = dt.date(2025, 11, 3)


def _daily(spark, rows):
    """rows: (developer, day offset, repo, commits, reviews, hours)."""
    full = [(D0 + dt.timedelta(days=o), repo, dev, c, 0, 0, 0, 0, r, 0, 0, 0, h) for dev, o, repo, c, r, h in rows]
    return spark.createDataFrame(full, schemas.DAILY)


def test_commit_percentile_average_ranks(spark):
    vals = [0, 0, 0, 1, 2, 2, 9]
    prof = spark.createDataFrame([(f"d{i}", float(v)) for i, v in enumerate(vals)], "developer string, commits double")
    got = sorted(r.p for r in feat.commit_percentile(prof).collect())
    want = sorted([2 / 7] * 3 + [4 / 7] + [5.5 / 7] * 2 + [1.0])
    assert all(math.isclose(a, b) for a, b in zip(got, want))


def test_zscores_single_row_and_constant(spark):
    daily = _daily(spark, [("solo", 0, "r", 5, 1, 2), ("flat", 0, "r", 3, 1, 1), ("flat", 1, "r", 3, 1, 1),
                           ("var", 0, "r", 1, 0, 1), ("var", 1, "r", 3, 0, 1)])
    out = {(r.developer, r.event_date): r for r in feat.developer_zscores(daily).collect()}
    assert out[("solo", D0)].z_commits == 0.0
    assert out[("flat", D0)].z_commits == 0.0
    assert math.isclose(out[("var", D0)].z_commits, -1 / math.sqrt(2))


def test_lag_features_ignore_date_gaps(spark):
    rows = [("a", o, "r", o, 0, 1) for o in (0, 2, 5, 9, 10, 20)]
    lags = feat.lag_features(feat.calendar_features(_daily(spark, rows), target=None)).collect()
    assert len(lags) == 1 and lags[0].event_date == D0 + dt.timedelta(days=20)
    assert lags[0].active_hours_lag5 == 1 and lags[0].day_of_week_lag1 == (D0 + dt.timedelta(days=10)).weekday()


def test_active_developers_threshold(spark):
    rows = [("seven", o, "r", 1, 0, 1) for o in range(7)] + [("eight", o, "r", 1, 0, 1) for o in range(8)]
    totals = feat.developer_profiles(_daily(spark, rows))
    kept = feat.active_developers(_daily(spark, rows).select("developer", "event_date", "commits"))
    assert {r.developer for r in kept.collect()} == {"eight"}
    assert totals.count() == 2


def test_multi_step_windows_counts(spark):
    def weekly(n, repo):
        return [(repo, D0 + dt.timedelta(weeks=i), i, 0, 0, 0, 1.0) for i in range(n)]
    df = spark.createDataFrame(weekly(7, "seven") + weekly(8, "eight"), schemas.WEEKLY)
    out = feat.multi_step_windows(df).collect()
    assert [(r.repo_name, r.horizon) for r in out] == [("eight", [5, 6, 7])]
    assert out[0].history[0][0] == 0.0 and out[0].history[-1][0] == 4.0


def test_padded_history_two_rows(spark):
    days = spark.createDataFrame([("a", D0, 1, 0, 0, 0, 0, 0, 0, 1), ("a", D0 + dt.timedelta(days=1), 2, 0, 0, 0, 0, 0, 0, 1)],
                                 "developer string, event_date date, commits long, prs_opened long, prs_merged long, "
                                 "prs_closed long, reviews_given long, issues_opened long, issues_closed long, "
                                 "active_hours long")
    out = sorted(feat.padded_history(feat.recent_engagement(days)).collect(), key=lambda r: r.slot)
    assert [r.is_pad for r in out] == [True, True, True, False, False]
    assert out[0].week_number == 1 and out[0].event_date is None and out[4].commits == 2


def test_iso_week_and_monday(spark):
    row = spark.createDataFrame([(dt.date(2025, 12, 28),), (dt.date(2025, 12, 29),)], "d date").select(
        F.weekofyear("d").alias("w"), F.trunc("d", "week").alias("m")).collect()
    assert row[1].w == 1 and row[0].m != row[1].m


def test_sample_rows_ignores_partitioning(spark, sf0001):
    daily = inputs.daily(spark, sf0001)
    a = feat.sample_rows(daily.repartition(3), 50, 42).collect()
    b = feat.sample_rows(daily.repartition(11), 50, 42).collect()
    assert len(a) == 50 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert feat.sample_rows(daily, 10 ** 6, 1).count() == daily.count()


def test_encode_developers_dense_codes(spark, sf0001):
    codes = feat.encode_developers(inputs.daily(spark, sf0001)).toPandas().sort_values("developer_code")
    assert list(codes.developer_code) == list(range(len(codes)))
    assert list(codes.developer) == sorted(codes.developer, key=lambda s: s.encode("utf-8"))


def test_date_split_and_target_stats(spark, sf001):
    active = feat.active_developers(inputs.day_totals(spark, sf001))
    split = feat.date_split(active)
    pdf = split.toPandas()
    dates = sorted(pdf.event_date.unique())
    assert pdf.cutoff.iloc[0] == dates[math.floor(0.75 * len(dates))]
    assert pdf[~pdf.is_test].event_date.max() < pdf[pdf.is_test].event_date.min()
    stats = feat.target_stats(inputs.day_totals(spark, sf001)).first()
    c = inputs.day_totals(spark, sf001).toPandas().commits.astype(float)
    assert math.isclose(stats.median, c.median()) and math.isclose(stats.skewness, c.skew())
    assert math.isclose(stats.mean, c.mean()) and math.isclose(stats.share_positive, (c > 0).mean())


def test_table_profile_of_empty_table(spark):
    out = feat.table_profile(spark.createDataFrame([], schemas.DAILY)).first()
    assert (out.row_count, out.developers, out.dates, out.first_date) == (0, 0, 0, None)


def test_minmax_uses_training_rows_only(spark):
    df = spark.createDataFrame([(1.0, False), (3.0, False), (5.0, True)], "x double, is_test boolean")
    out = [r.m_x for r in feat.minmax_scale(df, ["x"], keep=("is_test",)).orderBy("m_x").collect()]
    assert out == [0.0, 1.0, 2.0]


def test_standard_scale_inverts(spark, sf001):
    prof = feat.developer_profiles(inputs.daily(spark, sf001))
    scaled = feat.standard_scale(prof, schemas.PROFILE, keep=("developer",)).toPandas()
    assert abs(scaled.s_commits.mean()) < 1e-9 and math.isclose(scaled.s_commits.std(ddof=0), 1.0)


def test_csv_round_trip_keeps_rows(spark, sf0001):
    from devpulse.plans import gold_jobs
    back = gold_jobs.csv_round_trip_job(spark, sf0001)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, inputs.daily(spark, sf0001).collect()))


def test_lags_do_not_depend_on_how_a_busy_developer_is_split(spark, sf0001):
    daily = feat.calendar_features(inputs.materialize(inputs.daily(spark, sf0001)), target=None)
    # One made-up account holds every row, as a bot active in all repositories would.
    one = daily.dropDuplicates(["event_date", "repo_name"]).withColumn("developer", F.lit("bot"))
    one = inputs.materialize(one)
    whole, split = (sorted(map(tuple, feat.lag_features(one, block=b).collect())) for b in (100_000, 7))
    assert len(whole) == one.count() - 5 and whole == split
