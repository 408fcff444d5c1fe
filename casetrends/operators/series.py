"""Transforms of keyed daily series: missing days, halving points, common starts, incidence, versions, forecasts.

Apart from ``versions`` all take one row per key and date (see ``cleaning.latest_per_key``), so a
series is bounded by its days.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrends.functions.dates import day_number
from casetrends.operators.cleaning import latest_per_key


def without_gaps(df: DataFrame, key: str = "country", values: Sequence[str] = ("confirmed",), until: Column | None = None) -> DataFrame:
    """One row per key and calendar day from the key's first date to its last, or to the date ``until``.

    A missing day or value carries that value's last known one; ``reported`` tells whether the day
    had a row. Rows without a date are left out. Each row makes the days up to the next one, so no
    table of dates is joined.
    """
    series = Window.partitionBy(key).orderBy("date")
    known = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = df.where(F.col("date").isNotNull()).select(
        key, F.col("date").alias("_from"), F.coalesce(F.date_sub(F.lead("date").over(series), 1), "date" if until is None else until).alias("_to"),
        *(F.last(v, ignorenulls=True).over(known).alias(v) for v in values))
    return spans.select("*", F.explode(F.sequence("_from", "_to")).alias("date")).select(
        key, "date", *values, (F.col("date") == F.col("_from")).alias("reported"))


def _halving(series: pa.Table) -> pa.Table:
    """Days back to the last level of at most half, for one series."""
    series = series.sort_by("date")
    levels: list[int] = []
    dates: list[dt.date] = []
    days: list[int | None] = []
    for date, level in zip(series["date"].to_pylist(), series["level"].to_pylist()):
        if date is None or level is None:
            days.append(None)
            continue
        at = bisect_right(levels, level) if level > 0 else 0
        days.append((date - dates[at - 1]).days if at else None)
        # Only levels below all later ones can be the last of their size, so the doubled levels stay sorted.
        while levels and levels[-1] >= 2 * level:
            levels.pop()
            dates.pop()
        levels.append(2 * level)
        dates.append(date)
    return series.append_column("days", pa.array(days, pa.int32()))


def doubling_days(df: DataFrame, key: str = "country", level: str = "confirmed", name: str = "doubling_days") -> DataFrame:
    """Each row's days since its series' level was last at or below half of the row's level.

    Levels can fall and rise again; the latest such day counts, however long ago. NULL if there is
    none, or if the row's level or date is NULL or the level is not above 0. A sorted list of the
    levels still in reach makes this one search per row, which no built-in function offers; so
    the series pass through Python, each as one Arrow table.
    """
    rows = df.select(F.col(key).alias("key"), "date", F.col(level).cast("long").alias("level"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.groupBy("key").applyInArrow(_halving, f"key {kind}, date date, level long, days int").select(
        F.col("key").alias(key), "date", F.col("level").alias(level), F.col("days").alias(name))


def since_threshold(df: DataFrame, key: str = "country", level: str = "confirmed", threshold: int = 100) -> DataFrame:
    """Rows from the day on which each series' level first reached ``threshold``, with ``day_number`` from 0."""
    start = F.min(F.when(F.col(level) >= threshold, F.col("date"))).over(Window.partitionBy(key))
    return (df.withColumn("_start", start).where(F.col("date") >= F.col("_start"))
            .select(key, F.date_diff("date", "_start").alias("day_number"), "date", level))


def incidence(df: DataFrame, population: DataFrame, key: str = "country", flow: str = "new_cases", days: int = 14) -> DataFrame:
    """Sum of ``flow`` over each row's last ``days`` calendar days, also per 100,000 inhabitants.

    ``population`` has columns ``key`` and ``population``; of several rows for one key the largest
    counts. Without a match, or with no inhabitants, the rate is NULL.
    """
    recent = Window.partitionBy(key).orderBy(day_number("date")).rangeBetween(-(days - 1), Window.currentRow)
    cases, rate = f"cases_{days}d", f"incidence_{days}d"
    sums = df.select(key, "date", F.sum(flow).over(recent).alias(cases))
    people = population.groupBy(key).agg(F.max("population").alias("population"))
    return sums.join(people, key, "left").select(
        key, "date", cases, "population",
        F.when(F.col("population") > 0, F.col(cases) / F.col("population") * 100000).alias(rate))


def versions(df: DataFrame, keys: Sequence[str] = ("country", "date"), loaded: str = "loaded_at") -> DataFrame:
    """Every change of each key's values, with the time from which (inclusive) and to which it was valid.

    A row sent again with equal values adds nothing; a return to earlier values is a new version.
    Where rows of one load time differ, the one that ``latest_per_key`` prefers stands for them.
    The current version has a NULL ``valid_to``. Copies of a row are cut to one in each task
    before they move.
    """
    values = [c for c in df.columns if c not in keys and c != loaded]
    of_key = Window.partitionBy(*keys).orderBy(loaded)
    state = F.struct(*values)
    opened = (latest_per_key(df, [*keys, loaded], ())
              .withColumn("_same", F.coalesce(F.lag(state).over(of_key) == state, F.lit(False)))
              .where(~F.col("_same")))
    return opened.select(*keys, *values, F.col(loaded).alias("valid_from"), F.lead(loaded).over(of_key).alias("valid_to"))


def as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The rows of a ``versions`` table that were valid at ``time``, without their validity."""
    time = F.lit(time)
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))).drop(
        "valid_from", "valid_to")


#: Days in a forecast, and days whose median is a level: half as many, so that two levels give a trend.
HORIZON, SPAN = 14, 7
#: A week's change counts within these bounds, and for the next week to this share.
LEAST_CHANGE, MOST_CHANGE, FADING = 0.3, 3.0, 0.6


def forecasts(df: DataFrame, key: str = "country", flow: str = "new_cases", back_tests: int = 10) -> DataFrame:
    """Expected daily ``flow`` for the ``HORIZON`` days after the last date, and after earlier cutoffs.

    The cutoffs are the table's last date and ``back_tests`` earlier ones, each ``HORIZON`` days
    before the next; a forecast uses rows up to its cutoff only. Medians of the last week and of
    the one before give a level and a trend that single wrong reports cannot move. The trend goes
    on, but fades week by week. A key without reports in its last fortnight keeps its last known
    value. Returns ``cutoff``, key, ``date`` and ``forecast`` for each key known at the cutoff.
    """
    end = df.agg(F.max("date").alias("end")).scalar()
    # Fortnights count back from the last date: number k ends on cutoff k.
    back = F.date_diff(end, F.col("date"))
    known = df.where(F.col(flow).isNotNull() & F.col("date").isNotNull()).select(
        key, "date", F.col(flow).cast("double").alias("value"), F.floor(back / HORIZON).cast("int").alias("fortnight"),
        (back % HORIZON < SPAN).alias("late"))
    levels = known.groupBy(key, "fortnight").agg(
        F.median(F.when(F.col("late"), F.col("value"))).alias("level"), F.median(F.when(~F.col("late"), F.col("value"))).alias("before"),
        F.max_by("value", "date").alias("last"))
    # A fortnight without reports takes the values of the one before it.
    series = Window.partitionBy(key).orderBy(F.desc("fortnight"))
    spans = levels.select("*", F.coalesce(F.lead("fortnight").over(series) + 1, F.lit(0)).alias("until"))
    filled = spans.select("*", F.explode(F.sequence("fortnight", "until", F.lit(-1))).alias("cut")).where(F.col("cut") <= back_tests)
    current = F.col("cut") == F.col("fortnight")
    level = F.greatest(F.when(current, F.coalesce("level", "last")).otherwise(F.col("last")), F.lit(0.0))
    before = F.when(current & F.col("level").isNotNull() & F.col("before").isNotNull(), F.greatest("before", F.lit(0.0)))
    change = F.least(F.greatest(F.coalesce((level + 1) / (before + 1), F.lit(1.0)), F.lit(LEAST_CHANGE)), F.lit(MOST_CHANGE))
    # The level is that of the week's middle day; from there on, weeks of change, fading after the cutoff.
    weeks = [((SPAN - 1) / 2 + sum(FADING ** (j / SPAN) for j in range(1, day + 1))) / SPAN for day in range(1, HORIZON + 1)]
    cutoff = F.date_sub(end, F.col("cut") * HORIZON)
    return filled.select(key, cutoff.alias("cutoff"), level.alias("level"), change.alias("change"),
                         F.posexplode(F.lit(weeks)).alias("ahead", "weeks")).select(
        "cutoff", key, F.date_add("cutoff", F.col("ahead") + 1).alias("date"), (F.col("level") * F.pow("change", "weeks")).alias("forecast"))
