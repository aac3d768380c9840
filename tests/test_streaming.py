"""The daily-metrics stream across several micro-batches and a restart, and the incremental merge."""

import datetime
import os

from pyspark.sql import functions as F
from devpulse.operators.incremental import IncrementalTables
from devpulse.plans import inputs
from devpulse.sources.claims import exclusive


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_incremental_merge_equals_rebuild_and_is_idempotent(spark, sf001, scratch):
    tables = IncrementalTables(spark, os.path.join(scratch, "incr"),
                               archive=lambda periods: inputs.archive(spark, sf001, periods),
                               repos=inputs.active_repos(spark, sf001))
    tables.process(["2025-11", "2025-12"])
    tables.process(["2026-01"])
    once = _rows(tables.daily())
    tables.process(["2026-01"])
    assert once == _rows(tables.daily()) == _rows(inputs.daily(spark, sf001))
    from devpulse.operators import gold
    assert _rows(tables.weekly()) == _rows(gold.team_weekly_summary(inputs.daily(spark, sf001)))


def _deliver(raw, src, period):
    raw.where(F.col("period") == period).coalesce(1).write.mode("overwrite").parquet(f"{src}/shard={period}")


def test_a_claim_left_by_a_dead_run_is_passed_over(spark, scratch):
    left = os.path.join(scratch, "left_claims")
    os.makedirs(left)
    open(os.path.join(left, "4"), "w").close()
    with exclusive(spark, os.path.join(scratch, "left"), patience=0.5):
        assert {name for name in os.listdir(left) if name.isdigit()} == {"4", "5"}
    assert {name for name in os.listdir(left) if name.isdigit()} == {"4"}
