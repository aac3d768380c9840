"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.inputs import materialize
from ..session import checkpoint_root, ship_package

__all__ = ["bucket_of", "checkpoint_root", "materialize", "number_within", "read_table", "ship_package"]

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of the table ``name`` (one Parquet file or a folder of part files)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def bucket_of(buckets: int, *cols: str | Column) -> Column:
    """An even, repeatable bucket number from 0 to ``buckets`` - 1 for the values of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(max(1, buckets))).cast("long")


def number_within(df: DataFrame, group: str, order: str, name: str, rows: int,
                  rows_per_bucket: int = 100_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in no particular order.

    A group may hold most of the table, so it is cut into hashed buckets that
    are numbered on their own and shifted by the counts of the buckets before
    them. ``order`` must be unique within a group. ``rows`` is the table's
    approximate row count; it only sets the number of buckets.
    """
    cut = df.withColumn("_bucket", bucket_of(math.ceil(rows / rows_per_bucket), order))
    counts = cut.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(F.col(group).alias("_group"), F.col("_bucket").alias("_b"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(order)) - 1
    numbered = cut.withColumn("_place", place)
    joined = numbered.join(shifts, numbered[group].eqNullSafe(shifts["_group"]) & (F.col("_bucket") == F.col("_b")))
    return joined.withColumn(name, F.col("_shift") + F.col("_place")).select(*df.columns, name)
