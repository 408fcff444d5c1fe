"""The two end-to-end report pipelines.

``report_etl`` loads the country tables, de-duplicates and aliases them, and
writes four report tables. ``full_report`` audits and cleans all six inputs,
computes every named report table, writes each, then runs the ETL.

Both write every output as header CSV and as Parquet under
``<out_dir>/<name>/{csv,parquet}``, replacing earlier output, from the
executors; nothing is gathered on the driver. Cleaned inputs shared by several
outputs are written once as a Parquet table (which also cuts their lineage) or,
when small, persisted while the outputs are written. Independent outputs are
written by a few concurrent Spark jobs. The returned frame lists each output
with its row count, read from the written Parquet files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.functions.names import COUNTRY_ALIASES, ETL_COUNTRY_ALIASES
from casetrends.operators import aggregates, charts, cleaning, quality, ranking, reconcile, rowwise, timeseries
from casetrends.session import work_dir
from casetrends.sources import Catalog
from casetrends.sources.sinks import read_parquet, write_table

ETL_OUTPUTS = ("top_countries", "death_report", "region_summary", "daily_trend")


def write_outputs(spark: SparkSession, outputs: Mapping[str, Callable[[], DataFrame]], out_dir: str,
                  parallel: int = 4) -> DataFrame:
    """Write each output as CSV and Parquet; return (output_name, row_count) for all of them.

    Outputs are given as callables so that each frame is built on the thread
    that writes it.
    """
    def write(name: str) -> None:
        write_table(outputs[name](), f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for f in [pool.submit(write, n) for n in outputs]:
            f.result()
    parts = [read_parquet(spark, f"{out_dir}/{n}/parquet").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("output_name"), "row_count") for n in outputs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_outputs(spark: SparkSession, out_dir: str, names: tuple[str, ...] = ETL_OUTPUTS) -> dict[str, DataFrame]:
    """The written report tables by name, read back from their Parquet copies."""
    return {n: read_parquet(spark, f"{out_dir}/{n}/parquet") for n in names}


# ------------------------------------------------------------------ ETL

def etl_tables(country_daily: DataFrame, country_latest: DataFrame) -> dict[str, DataFrame]:
    """The four ETL tables from raw inputs.

    De-duplication runs on the raw (country, date) key before aliasing, so a
    'US' and a 'USA' row of one date both survive as 'USA'; their order in the
    trend is settled by their counts and load time. Names are not stripped.
    """
    daily = cleaning.standardize_names(cleaning.deduplicate(country_daily), "country", ETL_COUNTRY_ALIASES)
    latest = cleaning.standardize_names(country_latest, "country", ETL_COUNTRY_ALIASES)
    trend = timeseries.daily_increase(daily.select("date", "country", "confirmed", "loaded_at"), ("country",),
                                      order=("date", "confirmed", "loaded_at"))
    return {
        "top_countries": ranking.top_n(latest, "confirmed", 10, ["country", "confirmed"]),
        "death_report": ranking.top_n(latest, "deaths_per_100_cases", 10, ["country", "deaths_per_100_cases"]),
        "region_summary": aggregates.region_totals(daily),
        "daily_trend": trend.select("date", "country", "confirmed", "prev_confirmed", "daily_increase"),
    }


def run_etl(spark: SparkSession, catalog: Catalog, out_dir: str) -> DataFrame:
    daily = cleaning.deduplicate(catalog.table("country_daily"))
    daily_path = f"{out_dir}/_inputs/country_daily_dedup"
    daily.write.mode("overwrite").parquet(daily_path)
    shared = read_parquet(spark, daily_path, catalog.table("country_daily").schema)
    latest = catalog.table("country_latest").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = etl_tables(shared, latest)
        return write_outputs(spark, {n: (lambda n=n: tables[n]) for n in ETL_OUTPUTS}, out_dir)
    finally:
        latest.unpersist()


def report_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ETL over ``data_dir`` and return (output_name, row_count) of its four tables."""
    out = out_dir or work_dir(spark, "reports", "etl", uuid.uuid4().hex)
    return run_etl(spark, Catalog(spark, data_dir), out)


# ------------------------------------------------------------------ full report

FULL_REPORT_OUTPUTS = (
    "null_report", "missing_province_count", "duplicate_keys", "dedup_audit", "distinct_countries",
    "top_confirmed", "top_death_rate", "region_totals", "region_stack", "daily_new_cases", "death_growth",
    "monthly_totals", "top_per_region", "region_leaders", "country_trend", "compare_sources",
    "source_discrepancies", "top_infection_rate", "county_distribution", "geo_points", "geo_bubbles",
    "recovery_extremes", "high_risk", "peak_days", "peak_markers", "severity_distribution",
)


def report_tables(province: DataFrame, daily_clean: DataFrame, key_counts: DataFrame, latest: DataFrame,
                  stats: DataFrame, county: DataFrame, world: DataFrame,
                  trend_country: str = "USA") -> dict[str, Callable[[], DataFrame]]:
    """Every named report table over cleaned inputs, as builders.

    ``daily_clean`` is the country table after alias, strip and one row per
    key; ``key_counts`` are its (country, date) counts before de-duplication.
    """
    def increases() -> DataFrame:
        return timeseries.daily_increase(daily_clean.select("date", "country", "confirmed"), ("country",))

    def region() -> DataFrame:
        return aggregates.region_totals(daily_clean)

    def top_region() -> DataFrame:
        return ranking.top_per_group(latest, "who_region", "confirmed", 5)

    def compared() -> DataFrame:
        return reconcile.compare_sources(latest, stats)

    def points() -> DataFrame:
        return rowwise.geo_points(province)

    def peaks() -> DataFrame:
        return ranking.peak_rows(world)

    dedup = key_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))

    return {
        "null_report": lambda: quality.null_report(province),
        "missing_province_count": lambda: quality.null_count(province, "province", "missing_provinces"),
        "duplicate_keys": lambda: key_counts.where(F.col("count") > 1),
        "dedup_audit": lambda: dedup,
        "distinct_countries": lambda: key_counts.select("country").distinct(),
        "top_confirmed": lambda: ranking.top_n(latest, "confirmed", 10, ["country", "confirmed"]),
        "top_death_rate": lambda: ranking.top_n(latest, "deaths_per_100_cases", 10,
                                                ["country", "deaths_per_100_cases"]),
        "region_totals": region,
        "region_stack": lambda: charts.stacked_bars(region()),
        "daily_new_cases": lambda: world.select("date", "new_cases").orderBy("date"),
        "death_growth": lambda: timeseries.growth_pct(world.select("date", "new_deaths"), ()),
        "monthly_totals": lambda: aggregates.monthly_totals(daily_clean),
        "top_per_region": top_region,
        "region_leaders": lambda: charts.labelled(top_region()),
        "country_trend": lambda: charts.single_series(increases(), trend_country),
        "compare_sources": compared,
        "source_discrepancies": lambda: reconcile.discrepancies(compared()),
        "top_infection_rate": lambda: ranking.top_n(rowwise.infection_rate(stats), "infection_rate", 10),
        "county_distribution": lambda: aggregates.distinct_per_group(county, "state", "county"),
        "geo_points": points,
        "geo_bubbles": lambda: rowwise.geo_bubbles(points()),
        "recovery_extremes": lambda: ranking.extremes(rowwise.recovery_rate(latest), "recovery_rate", 10),
        "high_risk": lambda: rowwise.high_risk(latest),
        "peak_days": peaks,
        "peak_markers": lambda: charts.flag_peaks(world.select("date", "new_cases", "new_deaths"),
                                                  peaks().select("metric", "date")),
        "severity_distribution": lambda: aggregates.severity_distribution(latest),
    }


def full_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit, clean, compute and write every report table, then run the ETL.

    Returns (output_name, row_count) for the named tables and the ETL's four.
    """
    return run_report(Catalog(spark, data_dir), out_dir or work_dir(spark, "reports", "full", uuid.uuid4().hex))


def run_report(cat: Catalog, out: str) -> DataFrame:
    """The whole report over any catalog of the six inputs, such as a delivery of raw CSV files."""
    spark = cat.spark
    if cat.fmt == "csv":
        cat = cat.as_parquet(f"{out}/_inputs/delivery")
    # Clean names once; the cleaned daily table and its key counts are written
    # as tables, which every later output reads instead of recomputing them.
    cleaned = cleaning.clean_names(cat.table("country_daily"), "country", COUNTRY_ALIASES)
    counts_path = f"{out}/_inputs/country_daily_key_counts"
    daily_path = f"{out}/_inputs/country_daily_clean"
    quality.key_counts(cleaned, ("country", "date")).write.mode("overwrite").parquet(counts_path)
    cleaning.reduce_reports(cleaned, aliases=None).write.mode("overwrite").parquet(daily_path)
    key_counts = spark.read.parquet(counts_path)
    daily_clean = read_parquet(spark, daily_path, cat.table("country_daily").schema)

    latest = cleaning.clean_names(cat.table("country_latest")).persist(StorageLevel.MEMORY_AND_DISK)
    stats = cleaning.clean_names(cat.table("country_stats")).persist(StorageLevel.MEMORY_AND_DISK)
    world = cat.table("global_daily").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = report_tables(cat.table("province_daily"), daily_clean, key_counts, latest, stats,
                               cat.table("county_daily"), world)
        named = write_outputs(spark, tables, out)
    finally:
        for df in (latest, stats, world):
            df.unpersist()
    etl = run_etl(spark, cat, f"{out}/etl")
    return named.unionByName(etl)
