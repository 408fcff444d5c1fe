"""Tables behind the report's charts: stacked bars, labelled leaders, peak flags, trends.

These replace drawing code that pulled whole tables into one process; here
each is a distributed transform whose result is small enough to plot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.functions.numeric import null_as_zero


def stacked_bars(totals: DataFrame, group: str = "who_region",
                 metrics: Sequence[str] = ("confirmed", "deaths", "recovered"),
                 prefix: str = "total_") -> DataFrame:
    """Three rows per group: metric, value and the base it sits on (the sum of earlier metrics).

    A NULL total counts as 0 in the bases above it but stays NULL as a value.
    Bars stack on top of one another as given, even where one metric already
    contains another (confirmed includes deaths and recoveries).
    """
    entries = []
    base = F.lit(0).cast("long")
    for m in metrics:
        v = F.col(f"{prefix}{m}")
        entries.append(F.struct(F.lit(m).alias("metric"), v.alias("value"), base.alias("base")))
        base = base + null_as_zero(v)
    return totals.select(group, F.explode(F.array(*entries)).alias("_e")).select(
        group, "_e.metric", "_e.value", "_e.base")


def labelled(df: DataFrame, group: str = "who_region", key: str = "country", name: str = "label") -> DataFrame:
    """Rows labelled ``<group>-<key>`` for grouped bar charts, in (group, rank, key) order."""
    out = df.withColumn(name, F.concat_ws("-", F.col(group), F.col(key)))
    order = [c for c in (group, "rank", key) if c in out.columns]
    return out.orderBy(*order)


def flag_peaks(series: DataFrame, peaks: DataFrame, date: str = "date",
               metrics: Sequence[str] = ("new_cases", "new_deaths"),
               flags: Sequence[str] = ("is_cases_peak", "is_deaths_peak"), tag: str = "metric") -> DataFrame:
    """The whole series with one boolean column per metric, true on that metric's peak day.

    ``peaks`` holds one (metric, date) row per metric, so the join side is
    bounded by the number of metrics.
    """
    marks = peaks.groupBy(F.col(date)).agg(
        *[F.max(F.col(tag) == F.lit(m)).alias(f) for m, f in zip(metrics, flags)])
    out = series.select(date, *metrics).join(marks, date, "left")
    return out.select(date, *metrics, *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags])


def single_series(increases: DataFrame, name: str, key: str = "country", date: str = "date",
                  value: str = "daily_increase") -> DataFrame:
    """One key's (date, value) rows with a known value, in date order."""
    return (increases.where((F.col(key) == F.lit(name)) & F.col(value).isNotNull())
            .select(date, value).orderBy(date))
