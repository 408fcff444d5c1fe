"""Severity tiers from a confirmed-case count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (exclusive upper bound, label) in ascending order; counts at or above the last
# bound get CRITICAL. Low < 10,000 <= Medium < 100,000 <= High < 1,000,000 <= Critical.
SEVERITY_BOUNDS: list[tuple[int, str]] = [
    (10_000, "Low"),
    (100_000, "Medium"),
    (1_000_000, "High"),
]
CRITICAL = "Critical"
SEVERITY_LABELS: list[str] = [label for _, label in SEVERITY_BOUNDS] + [CRITICAL]


def severity(c: str | Column, bounds: Sequence[tuple[int, str]] = SEVERITY_BOUNDS,
             top_label: str = CRITICAL, null_label: str | None = CRITICAL) -> Column:
    """Tier label of a count. Negative counts fall in the lowest tier.

    A NULL count fails every comparison and so falls through to the top tier,
    which is the report's definition; pass ``null_label`` to label it otherwise.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = F.when(c.isNull(), F.lit(null_label)) if null_label != top_label else None
    for bound, label in bounds:
        expr = (F.when(c < F.lit(bound), F.lit(label)) if expr is None
                else expr.when(c < F.lit(bound), F.lit(label)))
    return expr.otherwise(F.lit(top_label))
