"""Calendar columns used as model features and report keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(date_col: Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(date_col).cast("int")


def is_weekend(date_col: Column) -> Column:
    return (F.weekday(date_col) >= 5).cast("int")


def iso_week(date_col: Column) -> Column:
    """ISO 8601 week of the year (2025-12-29 is week 1 of 2026)."""
    return F.weekofyear(date_col).cast("int")


def week_start(date_col: Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(date_col, "week")


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative when end is earlier)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000.0)
