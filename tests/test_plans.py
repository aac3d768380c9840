"""Physical-plan properties that keep the jobs scalable."""

import pytest

from devpulse.operators import features as feat, gold
from devpulse.plans import feature_jobs, inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(inputs.scoped(spark, sf001))
    assert "PushedFilters: [In(period" in plan and "In(type" in plan
    assert "ReadSchema: struct<type:string,actor:struct<login:string>,repo:struct<name:string>" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "event_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("build", [
    lambda s, d: inputs.daily(s, d),
    lambda s, d: gold.pr_lifecycle(inputs.scoped(s, d)),
    lambda s, d: inputs.weekly(s, d),
    lambda s, d: feat.developer_zscores(inputs.daily(s, d)),
    lambda s, d: feat.active_developers(inputs.day_totals(s, d)),
    lambda s, d: feature_jobs.lag_features_job(s, d),
    lambda s, d: feat.developer_profiles(inputs.daily(s, d)),
])
def test_no_single_partition_or_row_python(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


def test_daily_aggregate_is_partial_before_shuffle(spark, sf001):
    plan = _plan(inputs.daily(spark, sf001))
    assert "partial_count" in plan and "partial_bit_or" in plan
    assert plan.count("Exchange hashpartitioning") >= 1
