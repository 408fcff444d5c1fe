"""Row-level filters and derived columns: tiers, rates, map points, risk lists.

All are narrow (no shuffle) and stay inside whole-stage code generation;
Parquet scans receive their NULL filters as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.functions.numeric import percent_of
from casetrends.functions.tiers import severity


def severity_category(df: DataFrame, key: str = "country", count: str = "confirmed") -> DataFrame:
    """Each row's key and count with its severity tier."""
    return df.select(key, count, severity(count).alias("severity"))


def recovery_rate(df: DataFrame) -> DataFrame:
    """Rows with confirmed > 0 and recovered known, with (recovered / confirmed) * 100, unrounded."""
    return (df.where((F.col("confirmed") > 0) & F.col("recovered").isNotNull())
            .select("country", "confirmed", "recovered",
                    percent_of("recovered", "confirmed").alias("recovery_rate")))


def geo_points(df: DataFrame) -> DataFrame:
    """(lat, lon, confirmed) of every row where all three are known; nothing merged."""
    return (df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("confirmed").isNotNull())
            .select("lat", "lon", "confirmed"))


def geo_bubbles(points: DataFrame, scale: float = 1000.0) -> DataFrame:
    """Map points with a bubble size of confirmed / ``scale``."""
    return points.withColumn("size", F.col("confirmed").cast("double") / F.lit(scale))


def high_risk(df: DataFrame) -> DataFrame:
    """Rows whose active cases strictly exceed recoveries, largest active first."""
    return (df.where(F.col("active") > F.col("recovered"))
            .select("country", "active", "recovered", "confirmed")
            .orderBy(F.desc("active"), F.asc("country")))


def infection_rate(df: DataFrame) -> DataFrame:
    """Rows with a positive population, with (total_cases / population) * 100."""
    return (df.where(F.col("population") > 0)
            .select("country", "total_cases", "population",
                    percent_of("total_cases", "population").alias("infection_rate")))
