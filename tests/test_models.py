"""Fitted models and their checks: planted structure, brute force and closed forms."""

import datetime as dt
import itertools
import math
import threading

import numpy as np
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.operators import anomaly
from devpulse.plans import forecast_jobs


def test_flag_by_percentile_known_case(spark):
    scores = [0.14173897, 0.118025444, 0.74858457, 0.18072739, 0.14207137, 1.1458561]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id long, anomaly_score double")
    out = anomaly.flag_by_percentile(df, q=0.90).orderBy("id").collect()
    assert math.isclose(out[0].threshold, 0.947220335, abs_tol=1e-9)
    assert [r.flagged for r in out] == [False] * 5 + [True]


def test_spike_needs_z_above_two(spark):
    df = spark.createDataFrame([(True, 2.0), (True, 2.5), (False, 9.0)], "flagged boolean, z_commits double")
    assert [r[0] for r in df.select(anomaly.label_type()).collect()] == ["Drop", "Spike", "Normal"]


def test_score_histogram_puts_max_in_last_bin(spark):
    df = spark.createDataFrame([(float(x), x >= 8) for x in range(10)], "anomaly_score double, flagged boolean")
    out = {(r["class"], r.bin): r.row_count for r in anomaly.score_histogram(df).collect()}
    assert out[("normal", 50)] == 1 and out[("flagged", 30)] == 1 and sum(out.values()) == 10


def _brute_force_density(pts, eps=1.5, min_samples=3):
    near = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1)) <= eps
    core = near.sum(1) >= min_samples
    return core, ~core & ~(near & core[None, :]).any(1)


def _brute_shap(nodes, x, n_features):
    """Shapley values of the path-dependent tree game by enumerating feature subsets."""
    root = min(nodes)

    def expect(nid, present):
        node = nodes[nid]
        if node["left"] < 0:
            return node["pred"]
        f = node["feat"]
        if f in present:
            return expect(node["left"] if x[f] <= node["thr"] else node["right"], present)
        total = node["count"]
        return sum(nodes[c]["count"] / total * expect(c, present) for c in (node["left"], node["right"]))

    phi = np.zeros(n_features)
    feats = list(range(n_features))
    for i in feats:
        others = [f for f in feats if f != i]
        for size in range(len(others) + 1):
            for sub in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
                phi[i] += w * (expect(root, set(sub) | {i}) - expect(root, set(sub)))
    return phi, expect(root, set())


def test_next_day_forecast_beats_mean_baseline_mae(spark, sf001):
    out = forecast_jobs.next_day_forecast(spark, sf001).toPandas()
    assert (out[["commits", "prs", "reviews"]] >= 0).all().all()
    assert (out.prs == np.rint(0.35 * out.commits)).all()
    m = {r.model: r.mae for r in spark.read.table("gold.next_day_metrics").collect()}
    assert m["next_day"] <= m["mean"] + 1e-9


def test_score_sequences_applies_a_trained_model(spark, sf001):
    from devpulse.operators import features as feat, inference
    from devpulse.plans import feature_jobs
    days = feature_jobs.active_calendar(spark, sf001)
    windows = feat.sequence_windows(days, feat.date_cutoff(days))
    weights = np.linspace(-1, 1, 45).reshape(5, 9)

    def load():
        # A fixed linear sequence model stands in for a network trained elsewhere.
        return lambda x: (x * weights).sum(axis=(1, 2))

    scored = inference.score_sequences(windows, load).toPandas()
    want = np.array([(np.array([list(r) for r in w]) * weights).sum() for w in scored.window])
    assert np.allclose(scored.prediction.to_numpy(), want)


def test_developer_codes_are_joined_once_for_all_fits(spark):
    # Made-up daily rows: three developers with seven days each, so two rows have five days before them.
    days = [(dt.date(2026, 1, d), "a/b", who, *[d + c for c in range(len(schemas.DAILY_COUNTS))])
            for who in ("cy", "al", "bo") for d in range(1, 8)]
    rows = forecast_jobs.model_rows(spark, "", with_codes=True, daily=spark.createDataFrame(days, schemas.DAILY))
    assert sorted((r.developer, r.developer_code) for r in rows.collect()) == [
        ("al", 0), ("al", 0), ("bo", 1), ("bo", 1), ("cy", 2), ("cy", 2)]
    assert "Join" not in rows._jdf.queryExecution().analyzed().toString()
