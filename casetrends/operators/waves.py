"""Waves of an outbreak, and the delay between its cases and its deaths.

Both take series without missing days (see ``series.without_gaps``), so a number of
rows is a number of days and each series passes one sorted window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def outbreak_waves(df: DataFrame, key: str = "country", level: str = "confirmed", days: int = 14, share: int = 5) -> DataFrame:
    """Unbroken runs of days whose rise over ``days`` days exceeds a part (one in ``share``) of the series' greatest.

    NULL levels and the days before a series begins count as 0. A series that never rises has no
    wave. ``cases`` is what the level gained from the day before the wave to its last day.
    """
    series, whole = Window.partitionBy(key).orderBy("date"), Window.partitionBy(key)
    known = F.coalesce(F.col(level), F.lit(0))
    rises = df.select(
        key, "date", known.alias("_level"), F.lag(known, 1, 0).over(series).alias("_before"),
        (known - F.lag(known, days, 0).over(series)).alias("_rise"))
    high = rises.select("*", F.max("_rise").over(whole).alias("_top"), F.max("date").over(whole).alias("_last")).where(
        (F.col("_top") > 0) & (F.col("_rise") * share > F.col("_top")))
    # Dates minus their numbers are equal as long as no day is left out.
    runs = high.withColumn("_run", F.date_sub("date", F.row_number().over(series))).groupBy(key, "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.min_by("date", F.struct(-F.col("_rise"), "date")).alias("peak_date"), F.max("_rise").alias("peak_rise"),
        (F.max_by("_level", "date") - F.min_by("_before", "date")).alias("cases"),
        (F.max("date") == F.max("_last")).alias("ongoing"))
    return runs.select(key, F.row_number().over(Window.partitionBy(key).orderBy("start_date")).alias("wave"),
                       "start_date", "end_date", "peak_date", "peak_rise", "cases", "ongoing")


def death_lag(df: DataFrame, key: str = "country", cases: str = "confirmed", deaths: str = "deaths",
              longest: int = 40, least_pairs: int = 60) -> DataFrame:
    """By how many days weekly deaths trail weekly cases, and the percentage of those cases that died.

    Weekly figures are a level's change over 7 days, unknown where either level is. Of all lags up
    to ``longest`` with at least ``least_pairs`` pairs, neither side constant, the one with the
    highest correlation counts (the shortest if they agree to nine digits). Keys without such a
    lag are left out. The percentage is NULL unless the cases add up to more than 0.
    """
    series = Window.partitionBy(key).orderBy("date")
    weekly = df.select(key, "date", *((F.col(c) - F.lag(c, 7).over(series)).alias(name) for c, name in ((cases, "_cases"), (deaths, "_deaths"))))
    # In structs, unknown values keep their places in the list.
    recent = F.reverse(F.collect_list(F.struct("_cases")).over(series.rowsBetween(-longest, Window.currentRow)))
    pairs = weekly.select(key, "_deaths", recent.alias("_recent")).where("_deaths IS NOT NULL").select(
        key, "_deaths", F.posexplode("_recent").alias("_lag", "_past")).select(key, "_deaths", "_lag", F.col("_past._cases").alias("_cases"))
    # Unlike F.corr this doesn't fail where a side is constant.
    spread = F.stddev_pop("_deaths") * F.stddev_pop("_cases")
    lags = pairs.where("_cases IS NOT NULL").groupBy(key, "_lag").agg(
        F.try_divide(F.covar_pop("_deaths", "_cases"), spread).alias("correlation"), F.count("*").alias("pairs"),
        F.sum("_deaths").alias("_died"), F.sum("_cases").alias("_ill"),
        ((F.min("_deaths") < F.max("_deaths")) & (F.min("_cases") < F.max("_cases"))).alias("_vary"))
    best = F.max_by(F.struct("_lag", "correlation", "pairs", "_died", "_ill"), F.struct(F.round("correlation", 9), -F.col("_lag")))
    return lags.where(F.col("_vary") & (F.col("pairs") >= least_pairs)).groupBy(key).agg(best.alias("_best")).select(
        key, F.col("_best._lag").alias("lag_days"), "_best.correlation", "_best.pairs",
        F.when(F.col("_best._ill") > 0, 100 * F.col("_best._died") / F.col("_best._ill")).alias("fatality_pct"))
