"""Relations that hold between jobs, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casetrends.operators import timeseries
from casetrends.operators.cleaning import reduce_country_daily
from casetrends.plans import jobs
from casetrends.plans.report import ETL_OUTPUTS, FULL_REPORT_OUTPUTS, full_report
from casetrends.sources import Catalog
from tests.conftest import data_dir
from tests.rows import norm_rows


def one(df):
    return df.first()


def test_counts_agree_across_audits(spark, odd):
    assert one(jobs.null_report(spark, odd).agg(F.sum("null_provinces")))[0] == \
        one(jobs.missing_province_count(spark, odd)).missing_provinces
    audit = one(jobs.dedup_audit(spark, odd))
    extra = one(jobs.duplicate_keys(spark, odd).agg(F.sum(F.col("count") - 1)))[0]
    assert extra == audit.rows_removed >= 0
    assert audit.rows_after == jobs.deduplicate(spark, odd).count()
    cat = Catalog(spark, odd)
    late = {r.table_name: r.n for r in jobs.late_rows_summary(spark, odd).groupBy("table_name")
            .agg(F.sum("rows").alias("n")).collect()}
    for t in ("country_daily", "province_daily", "county_daily"):
        assert late[t] == cat.table(t).count()


def test_shares_and_tiers_add_up(spark, odd):
    n = Catalog(spark, odd).table("country_latest").count()
    dist = jobs.severity_distribution(spark, odd).agg(F.sum("countries"), F.sum("share_pct")).first()
    assert dist[0] == n and abs(dist[1] - 100.0) < 1e-9
    assert one(jobs.severity_by_region(spark, odd).agg(F.sum("countries")))[0] == n
    assert one(jobs.region_totals_latest(spark, odd).agg(F.sum("countries")))[0] == n


def test_increases_sum_to_last_minus_first(spark, sf001):
    inc = jobs.daily_increase(spark, sf001)
    full = inc.groupBy("country").agg(
        F.sum("daily_increase").alias("s"), F.count_if(F.col("confirmed").isNull()).alias("nulls"),
        F.max_by("confirmed", "date").alias("last"), F.min_by("confirmed", "date").alias("first"))
    rows = full.where(F.col("nulls") == 0).collect()
    assert rows
    for r in rows:
        assert r.s == r.last - r.first


def test_county_increase_one_row_per_location_day(spark, odd):
    out = jobs.county_daily_increase(spark, odd)
    assert out.count() == Catalog(spark, odd).table("county_daily").select("uid", "date").distinct().count()


def test_result_does_not_depend_on_partitioning(spark, odd):
    src = Catalog(spark, odd).table("country_daily")
    base = timeseries.daily_increase(reduce_country_daily(src).select("country", "date", "confirmed"))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = src.repartition(5, F.rand(seed=3))
        other = timeseries.daily_increase(reduce_country_daily(shuffled).select("country", "date", "confirmed"))
        assert norm_rows(base.collect()) == norm_rows(other.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_within_five_percent(spark, folder):
    d = data_dir(folder)
    exact = {r.state: r.county_count for r in jobs.county_distribution(spark, d).collect()}
    approx = {r.state: r.estimated_counties for r in jobs.county_distribution_approx(spark, d).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        if n == 0:
            assert approx[state] == 0
        else:
            assert abs(approx[state] - n) <= 0.05 * n


def test_peak_markers_match_peak_days(spark, odd):
    peaks = {r.metric: r.date for r in jobs.peak_days(spark, odd).collect()}
    marks = jobs.peak_markers(spark, odd)
    assert [r.date for r in marks.where("is_cases_peak").collect()] == [peaks["new_cases"]]
    assert [r.date for r in marks.where("is_deaths_peak").collect()] == [peaks["new_deaths"]]


def test_full_report_counts_match_jobs(spark, sf0001, tmp_path):
    counts = {r.output_name: r.row_count for r in full_report(spark, sf0001, str(tmp_path / "out")).collect()}
    for name in ("null_report", "missing_province_count", "county_distribution", "geo_points", "top_confirmed",
                 "daily_new_cases", "death_growth", "peak_markers", "compare_sources", "source_discrepancies",
                 "top_infection_rate", "recovery_extremes", "high_risk", "severity_distribution",
                 "distinct_countries", "country_trend", "top_per_region"):
        assert counts[name] == getattr(jobs, name)(spark, sf0001).count(), name
    assert counts["region_totals"] == reduce_country_daily(
        Catalog(spark, sf0001).table("country_daily")).select("who_region").distinct().count()
    assert list(counts) == list(FULL_REPORT_OUTPUTS) + list(ETL_OUTPUTS)
