"""Distributed ranks and quantiles, forced to use many value ranges, against NumPy."""

import numpy as np
import pandas as pd
import pytest

from devpulse.functions import order_stats


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(11)
    # A third of the rows share one value, the rest are spread with further ties.
    x = np.concatenate([np.zeros(300), rng.integers(1, 60, 500).astype(float), rng.normal(5, 3, 100)])
    rng.shuffle(x)
    return x, spark.createDataFrame([(float(v),) for v in x], "v double").repartition(7)


@pytest.mark.parametrize("per_range", [3, 17, 1_000_000])
def test_quantiles_match_numpy(values, per_range):
    x, df = values
    for q in (0.0, 0.37, 0.5, 0.95, 1.0):
        got = order_stats.exact_quantile(df, "v", q, per_range)
        assert np.isclose(got, np.quantile(x, q, method="linear"), rtol=0, atol=1e-12)


@pytest.mark.parametrize("per_range", [3, 17])
def test_ranks_match_pandas(values, per_range):
    x, df = values
    got = {r.v: r.avg_rank for r in order_stats.average_rank(df, "v", per_range).collect()}
    want = pd.Series(x).rank(method="average")
    assert all(np.isclose(got[v], r) for v, r in zip(x, want))
    ranks = order_stats.value_ranks(df, "v", per_range).toPandas().sort_values("v")
    assert list(ranks.values_before) == list(range(len(ranks)))
    assert list(ranks.rows_before) == list(np.concatenate([[0], np.cumsum(ranks.cnt)[:-1]]))


def test_string_ranks_follow_code_points(spark):
    # Made-up logins mixing case, digits and non-Latin letters, with repeats.
    logins = ["alice", "Bob", "bob", "Zoë", "zed", "ÅSA", "émile", "李", "a1", "A1"] * 3 + ["solo"]
    df = spark.createDataFrame([(s,) for s in logins], "developer string")
    ranks = order_stats.value_ranks(df, "developer", per_range=3).toPandas()
    got = list(ranks.sort_values("values_before").developer)
    assert got == sorted(set(logins), key=lambda s: s.encode("utf-8"))
