"""Incremental maintenance of the daily and weekly tables as archive shards arrive.

Instead of rebuilding from the whole archive, a new shard only recomputes the
daily keys it touches, from every processed shard (so late rows are counted
with the rest of their day), and rewrites just those date partitions; weekly
rows are rebuilt for the touched repository-weeks only. A ledger records the
processed shards, so processing a shard twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.calendar import week_start
from ..session import checkpoint_root, path_exists
from . import gold, ingest

KEY = ["event_date", "repo_name", "developer"]


class IncrementalTables:
    """Daily and weekly tables plus a shard ledger stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str, archive: Callable[[Sequence[str]], DataFrame],
                 repos: DataFrame):
        self.spark, self.folder, self.archive, self.repos = spark, folder.rstrip("/"), archive, repos
        checkpoint_root(spark)

    def _read(self, name: str, schema) -> DataFrame:
        if path_exists(self.spark, f"{self.folder}/{name}"):
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        return self.spark.createDataFrame([], schema)

    def ledger(self) -> list[str]:
        return [r[0] for r in self._read("ledger", "period string").collect()]

    def daily(self) -> DataFrame:
        return self._read("daily", schemas.DAILY).select(*schemas.DAILY.fieldNames())

    def weekly(self) -> DataFrame:
        return self._read("weekly", schemas.WEEKLY).select(*schemas.WEEKLY.fieldNames())

    def process(self, shards: Sequence[str]) -> None:
        done = set(self.ledger())
        new = [s for s in shards if s not in done]
        if not new:
            return
        processed = sorted(done | set(new))
        touched = (ingest.scoped_events(self.archive(new), self.repos)
                   .select("event_date", "repo_name", F.col("actor_login").alias("developer")).distinct())
        touched = touched.checkpoint(eager=True)
        dates = touched.select("event_date").distinct()
        first = touched.agg(F.min("event_date")).first()[0]
        if first is None:
            self._record(new)
            return
        source = self.archive(processed).where(F.col("created_at") >= F.lit(first).cast("timestamp") - F.expr("INTERVAL 1 DAY"))
        scoped = ingest.scoped_events(source, self.repos)
        fresh = gold.developer_daily_metrics(scoped).join(touched, KEY, "left_semi")
        old = self.daily().join(F.broadcast(dates), "event_date", "left_semi").join(touched, KEY, "left_anti")
        merged = old.unionByName(fresh.select(*schemas.DAILY.fieldNames())).checkpoint(eager=True)
        (merged.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(f"{self.folder}/daily"))
        weeks = touched.select("repo_name", week_start(F.col("event_date")).alias("week_start")).distinct()
        daily_now = self.daily().withColumn("week_start", week_start(F.col("event_date")))
        rebuilt = gold.team_weekly_summary(daily_now.join(weeks, ["repo_name", "week_start"], "left_semi").drop("week_start"))
        same_weeks = self.weekly().join(weeks.select("week_start").distinct(), "week_start", "left_semi")
        kept = same_weeks.select(*schemas.WEEKLY.fieldNames()).join(weeks, ["repo_name", "week_start"], "left_anti")
        weekly = kept.unionByName(rebuilt.select(*schemas.WEEKLY.fieldNames())).checkpoint(eager=True)
        (weekly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("week_start").parquet(f"{self.folder}/weekly"))
        self._record(new)

    def _record(self, shards: Sequence[str]) -> None:
        self.spark.createDataFrame([(s,) for s in shards], "period string").write.mode("append").parquet(
            f"{self.folder}/ledger")
