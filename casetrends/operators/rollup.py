"""Country series put together from the reports of their provinces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.operators.series import without_gaps

LEVELS = ("confirmed", "deaths", "recovered")


def country_levels(reports: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Sums of each location's latest known levels per country and day, up to the last day of ``reports``.

    ``reports`` has one row per ``country``, ``province`` and ``date``. A level is NULL until one
    location has reported it. Only the changes of each location are added up, day by day: locations
    that report nothing on a day need no row for it.
    """
    location = Window.partitionBy("country", "province").orderBy("date")
    until_now = location.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = location.rowsBetween(Window.unboundedPreceding, -1)
    changes = reports.where("date IS NOT NULL").select("country", "date", *(
        (F.last(c, ignorenulls=True).over(until_now) - F.coalesce(F.last(c, ignorenulls=True).over(before), F.lit(0))).alias(c)
        for c in levels))
    days = changes.groupBy("country", "date").agg(*(F.sum(c).alias(c) for c in levels))
    country = Window.partitionBy("country").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = days.select("country", "date", *(F.sum(c).over(country).alias(c) for c in levels))
    return without_gaps(sums, "country", levels, until=reports.agg(F.max("date")).scalar()).drop("reported")


def with_flows(series: DataFrame) -> DataFrame:
    """``series`` with ``active`` cases and each level's change since the day before, 0 on a country's first day."""
    days = Window.partitionBy("country").orderBy("date")
    flows = {"new_cases": "confirmed", "new_deaths": "deaths", "new_recovered": "recovered"}
    first = F.row_number().over(days) == 1
    return series.select("date", "country", *LEVELS, (F.col("confirmed") - F.col("deaths") - F.col("recovered")).alias("active"), *(
        F.when(first, F.lit(0)).otherwise(F.col(c) - F.lag(c).over(days)).cast("long").alias(name) for name, c in flows.items()))
