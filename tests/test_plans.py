"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import inspect

import pytest

from casetrends.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


WRITING_JOBS = {"csv_sink", "parquet_sink", "clean_country_daily", "upsert_country_daily", "upsert_county_daily",
                "upsert_province_daily", "report_etl", "full_report"}


def _is_job(f) -> bool:
    if not inspect.isfunction(f) or f.__module__ != jobs.__name__ or f.__name__.startswith("_"):
        return False
    return list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]


PLAIN_JOBS = sorted(n for n, f in vars(jobs).items() if _is_job(f) and n not in WRITING_JOBS)


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    p = plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in p


@pytest.mark.parametrize("name", ["top_confirmed_counties", "snapshot_from_daily"])
def test_latest_rows_take_one_shuffle(spark, sf0001, name):
    assert plan(getattr(jobs, name)(spark, sf0001)).count("Exchange hashpartitioning") == 1


def test_top_k_does_not_sort_everything(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(jobs.top_confirmed(spark, sf0001))
    assert "TakeOrderedAndProject" in plan(jobs.top_confirmed_counties(spark, sf0001))


def test_per_group_limits_run_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan(jobs.top_per_region(spark, sf0001))
    p = plan(jobs.deduplicate(spark, sf0001))
    assert "Partial" in p and "WindowGroupLimit" in p


def test_filters_reach_the_scan(spark, sf0001):
    p = plan(jobs.geo_points(spark, sf0001))
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon), IsNotNull(confirmed)]" in p
    p = plan(jobs.recovery_rate(spark, sf0001))
    assert "GreaterThan(confirmed,0)" in p


def test_columns_are_pruned(spark, sf0001):
    p = plan(jobs.daily_increase(spark, sf0001))
    assert "ReadSchema: struct<date:date,country:string,confirmed:bigint,loaded_at:timestamp>" in p
    p = plan(jobs.row_count(spark, sf0001))
    assert "ReadSchema: struct<>" in p


def test_world_series_window_is_partitioned(spark, sf0001):
    p = plan(jobs.death_growth(spark, sf0001))
    # The lag runs per month bucket; only the one-row-per-month carry table is unpartitioned.
    assert "hashpartitioning(_bucket" in p
