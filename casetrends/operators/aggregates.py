"""Grouped totals: regions, months, states, severity tiers, distinct counts.

All are hash aggregations with a map-side partial step, so a skewed group
(one state holding a large share of county rows) is combined per task before
it is shuffled. Sums are over ``bigint`` columns and ignore NULLs; a group
whose values are all NULL sums to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.functions.dates import month_start
from casetrends.functions.tiers import SEVERITY_LABELS, severity
from casetrends.operators.timeseries import FIRST, with_previous

LEVELS = ("confirmed", "deaths", "recovered")


def group_totals(df: DataFrame, key: str, measures: Sequence[str] = LEVELS, prefix: str = "total_",
                 count_as: str | None = None) -> DataFrame:
    """Per ``key`` value (NULL its own group): sums of ``measures``, largest first by the first."""
    aggs = [F.sum(m).cast("long").alias(f"{prefix}{m}") for m in measures]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return df.groupBy(key).agg(*aggs).orderBy(F.desc(f"{prefix}{measures[0]}"), F.asc(key))


def region_totals(df: DataFrame, region: str = "who_region") -> DataFrame:
    """Sums of confirmed, deaths and recovered per region over every row given.

    Over a daily table these add a cumulative level once per day; that is the
    report's definition. Pass a snapshot (one row per country) for true totals.
    """
    return group_totals(df, region)


def monthly_totals(df: DataFrame, measure: str = "confirmed", by_year: bool = False) -> DataFrame:
    """Sum of ``measure`` per month number (years merged), or per month start when ``by_year``."""
    if by_year:
        key = month_start("date").alias("month_start")
        name = "month_start"
    else:
        key = F.month("date").alias("month")
        name = "month"
    return (df.groupBy(key).agg(F.sum(measure).cast("long").alias(f"total_{measure}"))
            .orderBy(F.asc_nulls_first(name)))


def monthly_flows(df: DataFrame, key: str = "country",
                  flows: Sequence[str] = ("new_cases", "new_deaths")) -> DataFrame:
    """Sums of daily flows per (key, month start); levels are never summed here."""
    return df.groupBy(key, month_start("date").alias("month_start")).agg(
        *[F.sum(f).cast("long").alias(f) for f in flows])


def distinct_per_group(df: DataFrame, group: str = "state", value: str = "county",
                       name: str = "county_count") -> DataFrame:
    """Exact number of distinct non-NULL ``value`` per ``group``; a group of only NULLs scores 0.

    Spark plans this as a (group, value) de-duplication followed by a count per
    group, so a hot group reaches the second shuffle as its distinct values only.
    """
    return (df.groupBy(group).agg(F.count_distinct(value).cast("long").alias(name))
            .orderBy(F.desc(name), F.asc(group)))


def approx_distinct_per_group(df: DataFrame, group: str = "state", value: str = "county",
                              name: str = "estimated_counties", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per ``group``, in one pass.

    Each task keeps a fixed-size sketch per group, so memory does not grow with
    the number of distinct values. ``rsd`` is the relative standard deviation.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def with_severity(df: DataFrame, count: str = "confirmed", name: str = "severity") -> DataFrame:
    return df.withColumn(name, severity(count))


def severity_distribution(df: DataFrame, count: str = "confirmed") -> DataFrame:
    """Rows per severity tier and each tier's share in percent, Low to Critical; empty tiers absent.

    The share divides by the total over the (at most four) tier rows, so the
    window that carries the total sees only those rows.
    """
    tiers = df.groupBy(severity(count).alias("severity")).agg(F.count(F.lit(1)).alias("countries"))
    total = F.sum("countries").over(Window.partitionBy())
    tier_order = F.array_position(F.array(*[F.lit(t) for t in SEVERITY_LABELS]), F.col("severity"))
    return (tiers.select("severity", "countries",
                         (F.col("countries") * F.lit(100) / total).cast("double").alias("share_pct"))
            .orderBy(tier_order))


def severity_by_group(df: DataFrame, group: str = "who_region", count: str = "confirmed") -> DataFrame:
    """Rows per (group, severity tier) present."""
    return df.groupBy(group, severity(count).alias("severity")).agg(
        F.count(F.lit(1)).alias("countries"))


def location_day_totals(df: DataFrame, group: Sequence[str] = ("state", "date"), location: str = "uid",
                        measures: Sequence[str] = ("confirmed", "deaths")) -> DataFrame:
    """Per group: number of locations and sums of ``measures``.

    Input must hold at most one row per (location, date) — the reduced county
    table does — so counting non-NULL locations per (group, date) counts
    distinct locations without a second, distinct-aggregation shuffle.
    """
    return df.groupBy(*group).agg(F.count(location).alias("locations"),
                                  *[F.sum(m).cast("long").alias(m) for m in measures])


def weekly_flows(df: DataFrame, key: str = "country", flow: str = "new_cases") -> DataFrame:
    """Per key and ISO week (starting Monday): the summed flow and the previous reported week's sum.

    ``week_change`` is this week's sum minus the previous reported week's
    (NULL for a key's first week or when either sum is NULL); a week with no
    rows is skipped, so "previous" is the previous reported week.
    """
    weeks = df.groupBy(key, F.trunc("date", "week").alias("week_start")).agg(
        F.sum(flow).cast("long").alias(flow))
    prev = with_previous(weeks, [flow], (key,), "week_start")
    return prev.select(key, "week_start", flow, f"prev_{flow}",
                       (F.col(flow) - F.col(f"prev_{flow}")).alias("week_change")).drop(FIRST)
