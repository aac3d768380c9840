"""Rounding and repeatable pseudo-random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def round_even(col: Column, places: int = 0) -> Column:
    """Round half to even to ``places`` decimals, as a double."""
    return F.bround(col.cast("double"), places)


def round_even_long(col: Column) -> Column:
    """Round half to even to a whole number, as BIGINT (``rint`` on doubles)."""
    return F.rint(col.cast("double")).cast("long")


def uniform(seed: int, *cols) -> Column:
    """A repeatable uniform number in [0, 1) from a seed and key columns.

    It depends only on the key values, never on partitioning or row order, so a
    recomputed task after a lost executor draws the same numbers.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA + 1))
