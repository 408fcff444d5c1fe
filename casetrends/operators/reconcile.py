"""Reconciling sources: matching two snapshots, thresholds, unmatched names, totals.

The snapshots hold one row per country, so their joins are small; Spark's
adaptive execution turns them into broadcast joins when the measured size of
a side allows, and keeps a shuffle join otherwise. Joins are equi-joins on
the key only; NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.functions.numeric import abs_diff

# (metric, column in the first source, column in the second source)
SOURCE_METRICS: list[tuple[str, str, str]] = [
    ("confirmed", "confirmed", "total_cases"),
    ("deaths", "deaths", "total_deaths"),
    ("recovered", "recovered", "total_recovered"),
]

# A difference strictly above these marks a real disagreement between sources.
DISCREPANCY_THRESHOLDS: dict[str, int] = {"confirmed": 10_000, "deaths": 1_000, "recovered": 10_000}


def compare_sources(first: DataFrame, second: DataFrame, key: str = "country",
                    how: str = "inner") -> DataFrame:
    """Matched rows with each source's metrics (``_src1``, ``_src2``) and absolute differences."""
    a = first.select(key, *[F.col(c).alias(f"{m}_src1") for m, c, _ in SOURCE_METRICS])
    b = second.select(key, *[F.col(c).alias(f"{m}_src2") for m, _, c in SOURCE_METRICS])
    joined = a.join(b, key, how)
    return joined.select(
        key,
        *[f"{m}_src1" for m, _, _ in SOURCE_METRICS],
        *[f"{m}_src2" for m, _, _ in SOURCE_METRICS],
        *[abs_diff(f"{m}_src1", f"{m}_src2").alias(f"{m}_diff") for m, _, _ in SOURCE_METRICS],
    )


def discrepancies(compared: DataFrame, thresholds: Mapping[str, int] = DISCREPANCY_THRESHOLDS) -> DataFrame:
    """Rows where any difference strictly exceeds its threshold.

    SQL's three-valued logic is kept: a NULL difference leaves its own test
    unknown, so such a row passes only if another test is true.
    """
    cond = None
    for m, t in thresholds.items():
        c = F.col(f"{m}_diff") > F.lit(t)
        cond = c if cond is None else (cond | c)
    return compared.where(cond)


def unmatched_names(first: DataFrame, second: DataFrame, key: str = "country",
                    labels: tuple[str, str] = ("src1", "src2")) -> DataFrame:
    """Distinct key values found in only one input, tagged with the side they come from."""
    a = first.select(key).distinct()
    b = second.select(key).distinct()
    return (a.join(b, key, "left_anti").withColumn("side", F.lit(labels[0]))
            .unionByName(b.join(a, key, "left_anti").withColumn("side", F.lit(labels[1]))))


def snapshot_vs_series(snapshot: DataFrame, latest: DataFrame, key: str = "country",
                       measure: str = "confirmed") -> DataFrame:
    """Published snapshot against the series' latest row: both values and the signed difference."""
    a = snapshot.select(key, F.col(measure).alias(f"{measure}_snapshot"))
    b = latest.select(key, F.col(measure).alias(f"{measure}_daily"))
    return a.join(b, key, "inner").withColumn(
        f"{measure}_diff", F.col(f"{measure}_snapshot") - F.col(f"{measure}_daily"))


def totals_vs_parts(totals: DataFrame, parts: DataFrame, date: str = "date",
                    measure: str = "confirmed") -> DataFrame:
    """Per date of ``totals``: its value, the sum over ``parts`` of that date, their count and difference."""
    summed = parts.groupBy(date).agg(F.sum(measure).cast("long").alias(f"countries_{measure}"),
                                     F.count(F.lit(1)).alias("countries"))
    out = totals.select(date, F.col(measure).alias(f"global_{measure}")).join(summed, date, "left")
    return out.select(
        date, f"global_{measure}", f"countries_{measure}",
        F.coalesce(F.col("countries"), F.lit(0)).cast("long").alias("countries"),
        (F.col(f"global_{measure}") - F.col(f"countries_{measure}")).alias("difference"))
