"""Report jobs: each binds the input tables to the operators and returns a lazy DataFrame.

Every job takes a ``SparkSession`` and the folder holding the inputs
(``<data_dir>/<table>.parquet``), reads only the tables and columns it needs
under their declared schemas, and returns the result without running it,
except where the job's point is a write (sinks, cleaned tables), which it
performs before returning the written rows read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.functions.names import COUNTRY_ALIASES
from casetrends.operators import aggregates, charts, cleaning, quality, ranking, reconcile, rowwise, timeseries
from casetrends.plans import report
from casetrends.plans.upsert import LatestRowTable, country_table, county_table, province_table
from casetrends.session import work_dir
from casetrends.sources import Catalog, fs, schemas
from casetrends.sources.csv import read_csv_output, write_csv
from casetrends.sources.sinks import read_parquet, write_parquet


def _cat(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(spark, data_dir)


# ---------------------------------------------------------------- inputs and sinks

def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the six registered inputs (registration itself reads nothing)."""
    return _cat(spark, data_dir).summary()


def csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the country table as header CSV part files, replacing old output, and read it back."""
    out = out_dir or work_dir(spark, "sinks", "country_daily_csv", uuid.uuid4().hex)
    write_csv(_cat(spark, data_dir).table("country_daily"), out)
    return read_csv_output(spark, out, schemas.schema("country_daily"))


def parquet_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the county table as Parquet part files, replacing old output, and read it back."""
    out = out_dir or work_dir(spark, "sinks", "county_daily_parquet", uuid.uuid4().hex)
    write_parquet(_cat(spark, data_dir).table("county_daily"), out)
    return read_parquet(spark, out, schemas.schema("county_daily"))


# ---------------------------------------------------------------- cleaning

def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.standardize_names(_cat(spark, data_dir).table("country_daily"))


def trim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.trim_names(_cat(spark, data_dir).table("country_daily"))


def fill_missing_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_missing(_cat(spark, data_dir).table("province_daily"), "province")


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate(_cat(spark, data_dir).table("country_daily"))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    cd = _cat(spark, data_dir).table("country_daily").select("country")
    return quality.distinct_values(cleaning.clean_names(cd), "country")


def clean_country_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned country-by-day table (aliased, stripped, one row per key) as Parquet."""
    out = out_dir or work_dir(spark, "tables", "country_daily_clean", uuid.uuid4().hex)
    write_parquet(cleaning.reduce_country_daily(_cat(spark, data_dir).table("country_daily")), out)
    return read_parquet(spark, out, schemas.schema("country_daily"))


# ---------------------------------------------------------------- audits

def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_count(_cat(spark, data_dir).table("county_daily"))


def missing_province_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_count(_cat(spark, data_dir).table("province_daily"), "province", "missing_provinces")


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_report(_cat(spark, data_dir).table("province_daily"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(_cat(spark, data_dir).table("country_daily"), ("country", "date"))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_audit(_cat(spark, data_dir).table("country_daily"), ("country", "date"))


def province_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(_cat(spark, data_dir).table("province_daily"), ("country", "province", "date"))


def county_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.copy_audit(_cat(spark, data_dir).table("county_daily"), ("uid", "date"))


def late_rows_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _cat(spark, data_dir)
    return quality.arrival_delays({n: cat.table(n).select("date", "loaded_at")
                                   for n in ("country_daily", "province_daily", "county_daily")})


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data-quality stage of the report as (check, value) rows."""
    cat = _cat(spark, data_dir)
    province = cat.table("province_daily").select("province")
    filled = cleaning.fill_missing(province, "province")
    counts = quality.key_counts(cleaning.clean_names(cat.table("country_daily").select("country", "date")),
                                ("country", "date"))
    dup = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows_before"),
        F.count_if(F.col("count") > 1).cast("long").alias("duplicate_keys"),
        F.count(F.lit(1)).alias("rows_after"),
        (F.count_distinct("country") + F.max(F.col("country").isNull().cast("int"))).cast("long")
        .alias("distinct_countries"),
    )
    stats = dup.select(
        "rows_before", "duplicate_keys", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        F.coalesce(F.col("distinct_countries"), F.lit(0)).cast("long").alias("distinct_countries"))
    before = quality.null_count(province, "province", "v")
    after = quality.null_count(filled, "province", "v")
    stacked = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).alias("value")) for c in stats.columns])).alias("_c")
    ).select("_c.check", "_c.value")
    return quality.checks_table({"null_provinces_before": before,
                                 "null_provinces_after": after}).unionByName(stacked)


# ---------------------------------------------------------------- snapshot rankings and filters

def top_confirmed(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    cl = _cat(spark, data_dir).table("country_latest")
    return ranking.top_n(cl, "confirmed", n, ["country", "confirmed"])


def top_death_rate(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    cl = _cat(spark, data_dir).table("country_latest")
    return ranking.top_n(cl, "deaths_per_100_cases", n, ["country", "deaths_per_100_cases"])


def top_infection_rate(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    rates = rowwise.infection_rate(_cat(spark, data_dir).table("country_stats"))
    return ranking.top_n(rates, "infection_rate", n)


def top_per_region(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ranking.top_per_group(_cat(spark, data_dir).table("country_latest"), "who_region", "confirmed", n)


def region_leaders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return charts.labelled(top_per_region(spark, data_dir, n))


def severity_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return rowwise.severity_category(_cat(spark, data_dir).table("country_latest"))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.severity_distribution(_cat(spark, data_dir).table("country_latest"))


def severity_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.severity_by_group(_cat(spark, data_dir).table("country_latest"))


def recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rowwise.recovery_rate(_cat(spark, data_dir).table("country_latest"))


def recovery_extremes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ranking.extremes(recovery_rate(spark, data_dir), "recovery_rate", n)


def high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return rowwise.high_risk(_cat(spark, data_dir).table("country_latest"))


def region_totals_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    cl = _cat(spark, data_dir).table("country_latest")
    return aggregates.group_totals(cl, "who_region", count_as="countries")


# ---------------------------------------------------------------- daily country table

def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.region_totals(_cat(spark, data_dir).table("country_daily"))


def region_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.stacked_bars(region_totals(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.monthly_totals(_cat(spark, data_dir).table("country_daily"))


def monthly_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.monthly_totals(_cat(spark, data_dir).table("country_daily"), by_year=True)


def _reduced_country_daily(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    cd = _cat(spark, data_dir).table("country_daily").select("country", "date", "loaded_at", *cols)
    return cleaning.reduce_country_daily(cd)


def monthly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.monthly_flows(_reduced_country_daily(spark, data_dir, "new_cases", "new_deaths"))


def daily_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    reduced = _reduced_country_daily(spark, data_dir, "confirmed")
    return timeseries.daily_increase(reduced, ("country",)).select(
        "date", "country", "confirmed", "prev_confirmed", "daily_increase")


def country_trend(spark: SparkSession, data_dir: str, name: str = "USA") -> DataFrame:
    return charts.single_series(daily_increase(spark, data_dir), name)


def negative_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_increase(spark, data_dir).where(F.col("daily_increase") < 0).select(
        "country", "date", "confirmed", "prev_confirmed", "daily_increase")


def country_flow_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    reduced = _reduced_country_daily(spark, data_dir, "confirmed", "new_cases")
    inc = timeseries.with_previous(reduced, ["confirmed"], ("country",)).withColumn(
        "daily_increase", timeseries.change("confirmed", "prev_confirmed"))
    return timeseries.flow_mismatch_by_key(inc, "country")


def death_growth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    reduced = _reduced_country_daily(spark, data_dir, "new_deaths")
    return timeseries.growth_pct(reduced, ("country",)).select(
        "country", "date", "new_deaths", "prev_deaths", "death_growth_pct")


def region_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and date: countries reporting and the sums of their stored daily flows.

    Flows (not levels) are summed, so each region's series adds up over time
    to its true totals; one latest-loaded row per cleaned country and date.
    """
    reduced = _reduced_country_daily(spark, data_dir, "new_cases", "new_deaths", "new_recovered", "who_region")
    return reduced.groupBy("who_region", "date").agg(
        F.count(F.lit(1)).alias("countries"),
        *[F.sum(c).cast("long").alias(c) for c in ("new_cases", "new_deaths", "new_recovered")])


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and ISO week: stored new cases, the previous reported week's, and the change."""
    return aggregates.weekly_flows(_reduced_country_daily(spark, data_dir, "new_cases"))


def rolling_new_cases(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per country and date, the mean of the stored new cases over the last ``days`` calendar days."""
    reduced = _reduced_country_daily(spark, data_dir, "new_cases")
    return timeseries.rolling_mean(reduced.select("country", "date", "new_cases"), ("country",), "new_cases",
                                   days=days)


def peak_days_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.peak_per_key(_reduced_country_daily(spark, data_dir, "new_cases"), "country", "new_cases")


def snapshot_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    levels = ("confirmed", "deaths", "recovered", "active")
    rows = _cat(spark, data_dir).table("country_daily").select("country", "date", "loaded_at", *levels)
    return ranking.latest_per_group(cleaning.clean_names(rows), "country").select("country", "date", "confirmed", "deaths", "recovered", "active")


def snapshot_vs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = cleaning.clean_names(_cat(spark, data_dir).table("country_latest").select("country", "confirmed"))
    return reconcile.snapshot_vs_series(snap, snapshot_from_daily(spark, data_dir))


def global_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    gd = _cat(spark, data_dir).table("global_daily")
    return reconcile.totals_vs_parts(gd, _reduced_country_daily(spark, data_dir, "confirmed"))


# ---------------------------------------------------------------- global series

def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cat(spark, data_dir).table("global_daily").select("date", "new_cases").orderBy("date")


def death_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    gd = _cat(spark, data_dir).table("global_daily").select("date", "new_deaths")
    return timeseries.growth_pct(gd, ()).select("date", "new_deaths", "prev_deaths", "death_growth_pct")


def flow_level_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    gd = _cat(spark, data_dir).table("global_daily").select("date", "confirmed", "new_cases")
    return timeseries.flow_level_mismatch(gd)


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.peak_rows(_cat(spark, data_dir).table("global_daily"))


def peak_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    gd = _cat(spark, data_dir).table("global_daily").select("date", "new_cases", "new_deaths")
    return charts.flag_peaks(gd, ranking.peak_rows(gd).select("metric", "date")).orderBy("date")


# ---------------------------------------------------------------- provinces and counties

def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return rowwise.geo_points(_cat(spark, data_dir).table("province_daily"))


def geo_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rowwise.geo_bubbles(geo_points(spark, data_dir))


def province_daily_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    pd_ = _cat(spark, data_dir).table("province_daily").select("country", "province", "date", "loaded_at",
                                                               "confirmed")
    reduced = cleaning.reduce_province_daily(pd_)
    return timeseries.daily_increase(reduced, ("country", "province")).select(
        "country", "province", "date", "confirmed", "prev_confirmed", "daily_increase")


def county_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.distinct_per_group(_cat(spark, data_dir).table("county_daily"), "state", "county")


def county_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.approx_distinct_per_group(_cat(spark, data_dir).table("county_daily"), "state", "county")


def _reduced_county_daily(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    cd = _cat(spark, data_dir).table("county_daily").select("uid", "date", "loaded_at", *cols)
    return cleaning.reduce_county_daily(cd)


def county_daily_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    reduced = _reduced_county_daily(spark, data_dir, "confirmed", "deaths")
    prev = timeseries.with_previous(reduced, ["confirmed", "deaths"], ("uid",))
    return prev.select(
        "uid", "date", "confirmed",
        timeseries.strict_change("confirmed", "prev_confirmed").alias("daily_increase"),
        "deaths", timeseries.strict_change("deaths", "prev_deaths").alias("deaths_increase"))


def county_rolling_increase(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per county location and date, the mean daily rise in confirmed over the last ``days`` calendar days."""
    levels = _reduced_county_daily(spark, data_dir, "confirmed").select("uid", "date", "confirmed")
    return timeseries.mean_rise(levels, ("uid",), "confirmed", days=days)


def state_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    reduced = _reduced_county_daily(spark, data_dir, "state", "confirmed", "deaths")
    return aggregates.location_day_totals(reduced)


def top_confirmed_counties(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    rows = _cat(spark, data_dir).table("county_daily").select("uid", "date", "loaded_at", "county", "state", "confirmed")
    return ranking.top_n(ranking.latest_per_group(rows, "uid"), "confirmed", n, ["uid", "county", "state", "date", "confirmed"],
                         tie_break=("uid",))


# ---------------------------------------------------------------- two sources

def _clean_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cat = _cat(spark, data_dir)
    first = cleaning.clean_names(cat.table("country_latest"), "country", COUNTRY_ALIASES)
    second = cleaning.clean_names(cat.table("country_stats"), "country", COUNTRY_ALIASES)
    return first, second


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.compare_sources(*_clean_snapshots(spark, data_dir))


def source_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.discrepancies(compare_sources(spark, data_dir))


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.unmatched_names(*_clean_snapshots(spark, data_dir))


# ---------------------------------------------------------------- merged (upserted) tables

def load_slices(rows: DataFrame, months: int = 6) -> list[F.Column]:
    """A filter for each slice of ``months`` calendar months of load time, oldest first.

    The filters are plain ranges on ``loaded_at``, so Parquet scans skip the
    row groups outside a slice. A NULL load time goes with the first slice.
    """
    # Bounds as microseconds since the epoch: independent of the session time zone.
    lo, hi = rows.agg(F.unix_micros(F.min("loaded_at")), F.unix_micros(F.max("loaded_at"))).first()
    if lo is None:
        return [F.col("loaded_at").isNull()]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    lo, hi = epoch + dt.timedelta(microseconds=lo), epoch + dt.timedelta(microseconds=hi)
    start = dt.datetime(lo.year, lo.month - (lo.month - 1) % months, 1, tzinfo=dt.timezone.utc)
    out: list[F.Column] = []
    while start <= hi:
        m = start.month - 1 + months
        end = dt.datetime(start.year + m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc)
        cond = (F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))
        out.append(cond if out else cond | F.col("loaded_at").isNull())
        start = end
    return out


def merge_in_load_slices(table: LatestRowTable, rows: DataFrame, months: int = 6) -> list[int]:
    """Merge ``rows`` into ``table``; returns the batch ids.

    A first load into an empty table is one batch. Later loads merge one load-time slice
    at a time, oldest first. Every call merges all its rows under new ids: merging rows
    again changes nothing, and no two different loads can be taken for one another.
    """
    started = fs.exists(table.spark, f"{table.data_path}/_SUCCESS")
    ids = []
    for cond in load_slices(rows, months) if started else [F.lit(True)]:
        batch_id = uuid.uuid4().int >> 68
        table.merge(rows.where(cond), batch_id)
        table.release(batch_id)
        ids.append(batch_id)
    return ids


def upsert_country_daily(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the country reports into a persistent table, latest loaded row per cleaned (country, date)."""
    table = country_table(spark, target or work_dir(spark, "tables", "upsert", uuid.uuid4().hex), track_changes=False)
    merge_in_load_slices(table, _cat(spark, data_dir).table("country_daily"))
    return table.read()


def upsert_county_daily(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the county reports into a persistent table, latest loaded row per (uid, date)."""
    table = county_table(spark, target or work_dir(spark, "tables", "upsert", uuid.uuid4().hex), track_changes=False)
    merge_in_load_slices(table, _cat(spark, data_dir).table("county_daily"))
    return table.read()


def upsert_province_daily(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the province reports into a persistent table, latest loaded row per cleaned location and date."""
    table = province_table(spark, target or work_dir(spark, "tables", "upsert", uuid.uuid4().hex), track_changes=False)
    merge_in_load_slices(table, _cat(spark, data_dir).table("province_daily"))
    return table.read()


def report_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETL run: four report tables written as CSV and Parquet; their names and row counts."""
    return report.report_etl(spark, data_dir)


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report: every named table written as CSV and Parquet, then the ETL; names and row counts."""
    return report.full_report(spark, data_dir)
