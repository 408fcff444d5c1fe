"""Previous-row differences and ratios over keyed daily series.

"Previous" always means the previous row of the same series in date order,
not the previous calendar day: a missing day is absorbed by the next row.

Keyed series (one per country, location, ...) are a window partitioned by the
key: one shuffle on the key, then a sort within each partition. Each series
holds at most one row per day once its reports are reduced, so no task holds
more than one series' days per key.

A single unkeyed series (the world totals) would put the whole table in one
window partition. Instead the series is cut into month buckets, the lag runs
within each bucket in parallel, and each bucket's first row takes the last
value of the previous non-empty bucket from a table of one row per bucket.
The result is the same as one global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrends.functions.dates import day_number, month_start

FIRST = "_is_first"


def with_previous(df: DataFrame, values: Sequence[str], keys: Sequence[str] = (),
                  order: str | Sequence[str] = "date", prefix: str = "prev_",
                  bucket: Column | None = None) -> DataFrame:
    """Add ``<prefix><v>`` (value of the previous row) for each ``v``, and a first-row flag ``_is_first``.

    With ``keys`` the series are the key groups, ordered by ``order`` (one or
    more columns; extra columns settle rows that share a date). Without keys
    the single series is processed in buckets (``bucket``, default the month of
    ``order``); the order column must then be a single, unique, non-NULL column.
    """
    values = list(values)
    if keys:
        orders = [order] if isinstance(order, str) else list(order)
        w = Window.partitionBy(*keys).orderBy(*orders)
        return df.select(*df.columns, *[F.lag(v).over(w).alias(prefix + v) for v in values],
                         F.lag(F.lit(1)).over(w).isNull().alias(FIRST))

    b = df.withColumn("_bucket", month_start(order) if bucket is None else bucket)
    w = Window.partitionBy("_bucket").orderBy(order)
    within = b.select(*df.columns, "_bucket",
                      *[F.lag(v).over(w).alias(prefix + v) for v in values],
                      F.lag(F.lit(1)).over(w).isNull().alias("_bucket_first"))
    # One row per bucket: its last row's values, then the previous bucket's.
    last = b.groupBy("_bucket").agg(F.max(F.struct(order, *values)).alias("_last"))
    carry = last.select("_bucket", F.lag("_last").over(Window.orderBy("_bucket")).alias("_carry"))
    joined = within.join(carry, "_bucket", "left")
    prev = [F.when(F.col("_bucket_first"), F.col(f"_carry.{v}")).otherwise(F.col(prefix + v)).alias(prefix + v)
            for v in values]
    is_first = (F.col("_bucket_first") & F.col("_carry").isNull()).alias(FIRST)
    return joined.select(*df.columns, *prev, is_first)


def change(value: str, prev: str) -> Column:
    """``value - prev``, with 0 when ``prev`` is NULL (first row, or a NULL before it)."""
    return F.when(F.col(prev).isNull(), F.lit(0).cast("long")).otherwise(F.col(value) - F.col(prev))


def strict_change(value: str, prev: str) -> Column:
    """0 on a series' first row, else ``value - prev`` (NULL when either is NULL)."""
    return F.when(F.col(FIRST), F.lit(0).cast("long")).otherwise(F.col(value) - F.col(prev))


def ratio_pct(value: str, prev: str) -> Column:
    """``(value / prev) * 100``; 0 when ``prev`` is NULL or 0."""
    return (F.when(F.col(prev).isNull() | (F.col(prev) == 0), F.lit(0.0))
            .otherwise(F.try_divide(F.col(value).cast("double"), F.col(prev).cast("double")) * F.lit(100.0)))


def daily_increase(df: DataFrame, keys: Sequence[str] = ("country",), value: str = "confirmed",
                   order: str | Sequence[str] = "date", name: str = "daily_increase") -> DataFrame:
    """Rows with ``prev_<value>`` and ``name`` = value - previous value (0 when the previous is NULL)."""
    prev = f"prev_{value}"
    out = with_previous(df, [value], keys, order)
    return out.withColumn(name, change(value, prev)).drop(FIRST)


def growth_pct(df: DataFrame, keys: Sequence[str] = (), value: str = "new_deaths", order: str = "date",
               prev: str = "prev_deaths", name: str = "death_growth_pct") -> DataFrame:
    """Rows with ``prev`` (previous row's value) and ``name`` = (value / prev) * 100, 0 when undefined."""
    out = with_previous(df, [value], keys, order, prefix="_prev_")
    return (out.withColumnRenamed(f"_prev_{value}", prev)
            .withColumn(name, ratio_pct(value, prev)).drop(FIRST))


def level_changes(df: DataFrame, keys: Sequence[str] = (), level: str = "confirmed", order: str = "date",
                  name: str = "level_change") -> DataFrame:
    """Rows with ``name`` = level - previous row's level; NULL on a series' first row."""
    out = with_previous(df, [level], keys, order, prefix="_prev_")
    return (out.withColumn(name, F.when(F.col(FIRST), F.lit(None).cast("long"))
                           .otherwise(F.col(level) - F.col(f"_prev_{level}")))
            .drop(FIRST, f"_prev_{level}"))


def flow_level_mismatch(df: DataFrame, flow: str = "new_cases", level: str = "confirmed",
                        order: str = "date") -> DataFrame:
    """Days (after the first) whose stored flow differs from the change in the level."""
    out = level_changes(df, (), level, order)
    return (out.where(F.col("level_change").isNotNull() & F.col(flow).isNotNull()
                      & (F.col(flow) != F.col("level_change")))
            .select(order, flow, "level_change", (F.col(flow) - F.col("level_change")).alias("gap")))


def flow_mismatch_by_key(increases: DataFrame, key: str = "country", flow: str = "new_cases",
                         derived: str = "daily_increase") -> DataFrame:
    """Per key: days (other than its first) whose stored flow differs from the derived change."""
    diff = F.col(flow) - F.col(derived)
    hit = (~F.col(FIRST)) & F.col(flow).isNotNull() & F.col(derived).isNotNull() & (diff != 0)
    return (increases.where(hit).groupBy(key)
            .agg(F.count(F.lit(1)).alias("mismatched_days"), F.sum(F.abs(diff)).cast("long").alias("abs_gap")))


def rolling_mean(df: DataFrame, keys: Sequence[str] = ("country",), value: str = "new_cases",
                 order: str = "date", days: int = 7, name: str = "rolling_avg") -> DataFrame:
    """Mean of ``value`` over each row's last ``days`` calendar days (the row's day included).

    The frame is a range over day numbers, so missing days shorten it instead
    of pulling in older rows; NULL values are left out of the mean, and a frame
    of only NULLs gives NULL. ``reported_days`` counts the rows in the frame.
    """
    w = (Window.partitionBy(*keys).orderBy(day_number(order))
         .rangeBetween(-(days - 1), Window.currentRow))
    return df.select(*df.columns, F.avg(value).over(w).alias(name),
                     F.count(F.lit(1)).over(w).alias("reported_days"))


def mean_rise(df: DataFrame, keys: Sequence[str] = ("uid",), level: str = "confirmed", order: str = "date",
              days: int = 7, name: str = "rolling_avg") -> DataFrame:
    """Mean daily rise of a running total over each row's last ``days`` calendar days.

    The rise counts from the earliest known total of the ``days`` days before the row and is
    divided by the days since then (``days_covered``), so missing days do not inflate it. It is
    NULL where the row's own total is unknown or none is known in the days before it.
    """
    day = day_number(order)
    w = Window.partitionBy(*keys).orderBy(day).rangeBetween(-days, -1)
    known = F.when(F.col(level).isNotNull(), F.struct(day.alias("day"), F.col(level).alias("level")))
    covered = day - F.col("_from.day")
    return df.withColumn("_from", F.min(known).over(w)).select(
        *df.columns, ((F.col(level) - F.col("_from.level")) / covered).alias(name), covered.alias("days_covered"))
