"""Arithmetic that stays defined under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """``(part / whole) * 100`` as a double, in that order; NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def abs_diff(a: str | Column, b: str | Column) -> Column:
    """``|a - b|``; NULL when either side is NULL."""
    return F.abs(_col(a) - _col(b))


def null_as_zero(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(0))
