"""Jobs that follow outbreaks: growth, common starts, incidence, history, forecasts, hotspots, name pairs.

Like the report jobs they take a session and the folder of the input tables. The statement
beside a job gives its result as DuckDB SQL over the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.operators import cleaning, reconcile, series
from casetrends.operators.graph import written
from casetrends.operators.hotspots import linked_places
from casetrends.operators.matching import name_pairs
from casetrends.plans.sql import UPSERT_COUNTRY_DAILY, cleaned_name
from casetrends.session import work_dir
from casetrends.sources import Catalog
from casetrends.sources.sinks import read_parquet, write_parquet


def _reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The latest loaded row of each cleaned country and date."""
    rows = Catalog(spark, data_dir).table("country_daily").select("country", "date", "loaded_at", *columns)
    return cleaning.reduce_country_daily(rows)


def gap_free_country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for every country and day: unreported days and values carry the last known level."""
    levels = ("confirmed", "deaths", "recovered", "active")
    return series.without_gaps(_reports(spark, data_dir, *levels), "country", levels)


GAP_FREE_COUNTRY_DAILY = f"""
WITH r AS ({UPSERT_COUNTRY_DAILY}),
days AS (SELECT country, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM r GROUP BY country)
SELECT d.country, d.date, {", ".join(f"last_value(r.{c} IGNORE NULLS) OVER w AS {c}" for c in ("confirmed", "deaths", "recovered", "active"))},
       r.date IS NOT NULL AS reported
FROM days d LEFT JOIN r ON r.country IS NOT DISTINCT FROM d.country AND r.date = d.date
WINDOW w AS (PARTITION BY d.country ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and date, days since the confirmed level was last at or below half its value."""
    return series.doubling_days(_reports(spark, data_dir, "confirmed"))


DOUBLING_TIME = f"""
WITH r AS ({UPSERT_COUNTRY_DAILY})
SELECT a.country, a.date, a.confirmed, CAST(a.date - max(b.date) AS INTEGER) AS doubling_days
FROM r a LEFT JOIN r b ON a.country IS NOT DISTINCT FROM b.country AND b.date < a.date AND 2 * b.confirmed <= a.confirmed AND a.confirmed > 0
GROUP BY a.country, a.date, a.confirmed
"""


def aligned_outbreak_curves(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Country curves by days since the confirmed level first reached ``threshold``."""
    return series.since_threshold(_reports(spark, data_dir, "confirmed"), threshold=threshold)


ALIGNED_OUTBREAK_CURVES = f"""
WITH r AS ({UPSERT_COUNTRY_DAILY}), s AS (SELECT country, min(date) AS start FROM r WHERE confirmed >= 100 GROUP BY country)
SELECT r.country, CAST(r.date - s.start AS INTEGER) AS day_number, r.date, r.confirmed
FROM r JOIN s ON r.country IS NOT DISTINCT FROM s.country AND r.date >= s.start
"""


def country_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases of the last 14 days per country and date, also per 100,000 inhabitants."""
    people = cleaning.clean_names(Catalog(spark, data_dir).table("country_stats").select("country", "population"))
    return series.incidence(_reports(spark, data_dir, "new_cases"), people)


COUNTRY_INCIDENCE = f"""
WITH r AS ({UPSERT_COUNTRY_DAILY}),
p AS (SELECT {cleaned_name()} AS country, max(population) AS population FROM country_stats GROUP BY 1),
s AS (SELECT country, date, CAST(sum(new_cases) OVER (PARTITION BY country ORDER BY date
      RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS cases_14d FROM r)
SELECT s.country, s.date, cases_14d, population,
       CASE WHEN population > 0 THEN CAST(cases_14d AS DOUBLE) / population * 100000 END AS incidence_14d
FROM s LEFT JOIN p ON s.country = p.country
"""


def country_daily_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each country's daily report with the time it was valid, and read it back.

    ``series.as_of`` gives the reports as they stood at any time.
    """
    out = out_dir or work_dir(spark, "tables", "country_daily_history", uuid.uuid4().hex)
    rows = cleaning.clean_names(Catalog(spark, data_dir).table("country_daily"))
    values = [c for c in rows.columns if c not in ("country", "date", "loaded_at")]
    history = series.versions(rows.select("country", "date", *values, "loaded_at"))
    write_parquet(history, out)
    return read_parquet(spark, out, history.schema)


def forecast_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's expected new cases for the next 14 days, and the same from ten earlier fortnights."""
    return series.forecasts(_reports(spark, data_dir, "new_cases"))


def hotspot_clusters(spark: SparkSession, data_dir: str, km: float = 50, days: int = 14) -> DataFrame:
    """Areas of neighbouring county locations whose cases rose more in the last ``days`` days than in those before.

    Locations within ``km`` of each other belong to one cluster, named for its smallest ``uid``.
    Those without a known count on the three days that matter, or without a place, are left out.
    """
    rows = Catalog(spark, data_dir).table("county_daily").select("uid", "date", "loaded_at", "lat", "lon", "confirmed")
    end = rows.agg(F.max("date")).first()[0]
    if end is None:
        return spark.createDataFrame([], "cluster_id long, locations long, confirmed long, cases_14d long")
    # As plain dates these reach the scan, which then skips most of the table.
    dates = [end - dt.timedelta(days=days * k) for k in range(3)]
    latest = cleaning.latest_per_key(rows.where(F.col("date").isin(dates)), ("uid", "date"))
    levels = [F.max(F.when(F.col("date") == d, F.col("confirmed"))).alias(f"c{k}") for k, d in enumerate(dates)]
    place = [F.max(F.when(F.col("date") == end, F.col(c))).alias(c) for c in ("lat", "lon")]
    hot = latest.groupBy("uid").agg(*levels, *place).where("c0 - c1 > c1 - c2 AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)")
    hot = written(hot, "hotspots")
    clusters = linked_places(hot.select(F.col("uid").alias("id"), "lat", "lon"), km)
    return hot.join(clusters, F.col("uid") == F.col("id")).groupBy("cluster_id").agg(
        F.count("*").alias("locations"), F.sum("c0").alias("confirmed"), F.sum(F.col("c0") - F.col("c1")).alias(f"cases_{days}d"))


def match_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of differently spelled countries of the two snapshots: ``country``, ``stats_country`` and ``score``.

    Only cleaned names without an exact match are paired, by their words, initials and case counts.
    """
    catalog = Catalog(spark, data_dir)
    first = cleaning.clean_names(catalog.table("country_latest")).selectExpr("country AS name", "confirmed AS f0", "deaths AS f1")
    second = cleaning.clean_names(catalog.table("country_stats")).selectExpr("country AS name", "total_cases AS f0", "total_deaths AS f1")
    return name_pairs(first, second, 2).toDF("country", "stats_country", "score")


def compare_matched_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison of both snapshots with the countries that they spell differently, under the first one's names."""
    catalog = Catalog(spark, data_dir)
    first, second = (cleaning.clean_names(catalog.table(t)) for t in ("country_latest", "country_stats"))
    pairs = match_country_names(spark, data_dir).select(F.col("country").alias("_first"), F.col("stats_country").alias("_second"))
    renamed = second.join(pairs, F.col("country") == F.col("_second"), "left").withColumn("country", F.coalesce("_first", "country"))
    return reconcile.compare_sources(first, renamed.drop("_first", "_second"))
