"""Exact ranks and quantiles without funnelling a whole column into one task.

A global ``Window.orderBy`` (no partition) or the exact ``percentile``
aggregate moves every value into a single task. Here values are first reduced
to distinct values with counts (a partial aggregate, so a value held by a
third of the rows is one row), dealt into value ranges by a range shuffle,
ranked inside each range by a partitioned window, and shifted by the totals of
the ranges before them. Only a few scalars reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

DEFAULT_VALUES_PER_RANGE = 1_000_000


def _in_ranges(values: DataFrame, col: str, per_range: int) -> DataFrame:
    """Add ``_range``: ascending numbers of value ranges that hold about ``per_range`` distinct values each.

    A range shuffle deals the values out, and a checkpoint keeps them where they fell.
    """
    ranges = math.ceil(values.count() / per_range)
    if ranges <= 1:
        return values.withColumn("_range", F.lit(0))
    checkpoint_root(values.sparkSession)
    return values.repartitionByRange(ranges, col).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def value_ranks(df: DataFrame, col: str, per_range: int = DEFAULT_VALUES_PER_RANGE) -> DataFrame:
    """One row per distinct non-NULL value of ``col``, in ascending order statistics.

    Columns: ``col``; ``cnt`` rows holding it; ``rows_before`` rows with a
    smaller value; ``values_before`` distinct values smaller than it.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))
    counts_r = _in_ranges(counts, col, per_range)
    # One row per range, so a tiny ordered window is safe.
    totals = counts_r.groupBy("_range").agg(F.sum("cnt").alias("_rows"), F.count(F.lit(1)).alias("_values"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_offset"),
        F.coalesce(F.sum("_values").over(before), F.lit(0)).alias("_value_offset"),
    )
    inside = Window.partitionBy("_range").orderBy(col)
    ranked = counts_r.join(F.broadcast(offsets), "_range").select(
        col, "cnt",
        (F.col("_row_offset") + F.coalesce(F.sum("cnt").over(inside.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0))).alias("rows_before"),
        (F.col("_value_offset") + F.row_number().over(inside) - 1).alias("values_before"),
    )
    return ranked


def average_rank(df: DataFrame, col: str, per_range: int = DEFAULT_VALUES_PER_RANGE) -> DataFrame:
    """Per distinct value: 1-based rank with ties sharing the mean of their ranks."""
    ranks = value_ranks(df, col, per_range)
    return ranks.select(col, (F.col("rows_before") + (F.col("cnt") + 1) / F.lit(2.0)).alias("avg_rank"))


def exact_quantile(df: DataFrame, col: str, q: float, per_range: int = DEFAULT_VALUES_PER_RANGE):
    """The q-quantile of ``col`` with linear interpolation at position q * (n - 1).

    Returns a Python float, or None when the column has no non-NULL value.
    """
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    pos = q * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    ranks = value_ranks(df, col, per_range)
    hit = ranks.where(
        ((F.col("rows_before") <= lo) & (F.lit(lo) < F.col("rows_before") + F.col("cnt")))
        | ((F.col("rows_before") <= hi) & (F.lit(hi) < F.col("rows_before") + F.col("cnt")))
    ).select(col, "rows_before", "cnt").collect()
    v_lo = v_hi = None
    for value, start, cnt in hit:
        if start <= lo < start + cnt:
            v_lo = float(value)
        if start <= hi < start + cnt:
            v_hi = float(value)
    return v_lo + (v_hi - v_lo) * (pos - lo)


def value_at_distinct_index(df: DataFrame, col: str, index_of, per_range: int = DEFAULT_VALUES_PER_RANGE) -> object:
    """The distinct value at zero-based position ``index_of(m)`` among m sorted distinct values."""
    ranks = value_ranks(df, col, per_range)
    m = ranks.count()
    if m == 0:
        return None
    idx = index_of(m)
    row = ranks.where(F.col("values_before") == idx).select(col).first()
    return row[0] if row else None
