"""Rounding and arithmetic columns with explicit semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col, digits: int = 0) -> Column:
    """Round half away from zero, as SQL ``ROUND`` on numerics does."""
    return F.round(_c(col).cast("double"), digits)


def round_half_even(col, digits: int = 0) -> Column:
    """Round halves to the even neighbour, as Python's ``round`` does."""
    return F.bround(_c(col).cast("double"), digits)


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def relative_change(before, after, absolute: bool = False) -> Column:
    """100 * (after - before) / before; NULL when before is 0 or NULL."""
    diff = _c(after).cast("double") - _c(before).cast("double")
    if absolute:
        diff = F.abs(diff)
    return safe_ratio(diff * 100.0, before)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col
