"""Outbreak monitoring: jobs against their statements, and operators on small hand-written series."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from casetrends.operators import series
from casetrends.plans import jobs, monitoring
from tests.conftest import data_dir
from tests.rows import assert_same_rows, duck


def day(n: int) -> dt.date:
    return dt.date(2021, 1, 1) + dt.timedelta(days=n)


def at(n: int) -> dt.datetime:
    return dt.datetime(2021, 2, 1) + dt.timedelta(hours=n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, statement", [
    (monitoring.gap_free_country_daily, monitoring.GAP_FREE_COUNTRY_DAILY), (monitoring.doubling_time, monitoring.DOUBLING_TIME),
    (monitoring.aligned_outbreak_curves, monitoring.ALIGNED_OUTBREAK_CURVES),
    (monitoring.country_incidence, monitoring.COUNTRY_INCIDENCE)])
def test_jobs_equal_their_statements(spark, job, statement, folder):
    got = job(spark, data_dir(folder))
    want = duck(data_dir(folder)).execute(f"SELECT {', '.join(got.columns)} FROM ({statement})").fetchall()
    assert_same_rows(got.collect(), want, job.__name__)


def test_gaps_carry_each_value_on_its_own(spark):
    rows = [("A", day(0), None, 1), ("A", day(1), 5, None), ("A", day(4), None, 3), ("B", day(2), 1, 1), (None, day(0), 2, 2),
            (None, day(2), 1, None), ("B", None, 9, 9)]
    got = series.without_gaps(spark.createDataFrame(rows, "country string, date date, confirmed long, deaths long"),
                              values=("confirmed", "deaths")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("A", day(0), None, 1, True), ("A", day(1), 5, 1, True), ("A", day(2), 5, 1, False), ("A", day(3), 5, 1, False),
        ("A", day(4), 5, 3, True), ("B", day(2), 1, 1, True), (None, day(0), 2, 2, True), (None, day(1), 2, 2, False),
        (None, day(2), 1, 2, True)], key=repr)


def test_doubling_counts_from_the_last_half(spark):
    levels = [0, 2, 5, 3, 4, None, 10, 4, 7, 0, -1, 1, 2]
    rows = [("A", day(2 * n), v) for n, v in enumerate(levels)]
    got = {r.date: r.doubling_days for r in series.doubling_days(spark.createDataFrame(rows, "country string, date date, confirmed long")).collect()}
    want = {}
    for n, v in enumerate(levels):
        earlier = [m for m in range(n) if v and v > 0 and levels[m] is not None and 2 * levels[m] <= v]
        want[day(2 * n)] = 2 * (n - max(earlier)) if earlier else None
    assert got == want


def test_curves_start_on_one_day(spark):
    rows = [("A", day(0), 99), ("A", day(2), 100), ("A", day(3), None), ("A", day(5), 50), ("B", day(1), 99), ("C", day(1), 500)]
    got = series.since_threshold(spark.createDataFrame(rows, "country string, date date, confirmed long")).collect()
    assert sorted((r.country, r.day_number, r.confirmed) for r in got if r.confirmed) == [("A", 0, 100), ("A", 3, 50), ("C", 0, 500)]
    assert len(got) == 4


def test_history_keeps_every_change(spark):
    rows = [("A", day(0), 1, None, at(0)), ("A", day(0), 1, None, at(0)), ("A", day(0), 1, None, at(1)), ("A", day(0), 1, 7, at(2)),
            ("A", day(0), 1, None, at(5)), ("A", day(0), 2, None, at(6)), ("A", day(1), 3, 3, at(3)), (None, None, 3, 3, at(3))]
    history = series.versions(spark.createDataFrame(rows, "country string, date date, confirmed long, deaths long, loaded_at timestamp"))
    got = [tuple(r)[2:] for r in history.where("country = 'A' AND date = '2021-01-01'").orderBy("valid_from").collect()]
    assert got == [(1, None, at(0), at(2)), (1, 7, at(2), at(5)), (1, None, at(5), at(6)), (2, None, at(6), None)]
    assert history.count() == 6
    stood = {hours: [r.deaths for r in series.as_of(history, at(hours)).where("date = '2021-01-01'").collect()] for hours in (-1, 0, 2, 4, 5)}
    assert stood == {-1: [], 0: [None], 2: [7], 4: [7], 5: [None]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_versions_are_the_merged_reports(spark, folder):
    history = monitoring.country_daily_history(spark, data_dir(folder))
    current = history.where("valid_to IS NULL")
    merged = jobs.upsert_country_daily(spark, data_dir(folder))
    columns = [c for c in history.columns if not c.startswith("valid")]
    assert_same_rows(current.select(columns).collect(), merged.select(columns).collect())
    # As they stood at the last load time, too.
    last = history.agg({"valid_from": "max"}).first()[0]
    assert_same_rows(series.as_of(history, last).select(columns).collect(), merged.select(columns).collect())
    assert history.count() > current.count()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecasts_beat_the_last_week_s_mean(spark, folder):
    reports = monitoring._reports(spark, data_dir(folder), "new_cases").collect()
    known = {(r.country, r.date): r.new_cases for r in reports if r.new_cases is not None}
    end = max(r.date for r in reports)
    found = {}
    for r in monitoring.forecast_new_cases(spark, data_dir(folder)).collect():
        assert r.forecast >= 0
        assert found.setdefault((r.cutoff, r.country), {}).setdefault(r.date, r.forecast) == r.forecast
    cutoffs = [end - dt.timedelta(days=14 * k) for k in range(11)]
    assert set(found) == {(cut, c) for cut in cutoffs for c, d in known if d <= cut}
    ratios = []
    for (cut, country), days in found.items():
        assert sorted(days) == [cut + dt.timedelta(days=k) for k in range(1, 15)]
        week = [known[country, d] for k in range(7) if (country, d := cut - dt.timedelta(days=k)) in known]
        truth = {d: known[country, d] for d in days if (country, d) in known}
        base = sum(abs(statistics.mean(week) - v) for v in truth.values()) if week else 0
        if base:
            ratios.append(sum(abs(days[d] - v) for d, v in truth.items()) / base)
    assert statistics.median(ratios) <= 0.9


def test_forecasts_of_silent_countries(spark):
    rows = [("A", day(0), 5), ("A", day(1), None), ("B", day(60), 2), ("B", day(59), 4), ("C", day(3), None), ("D", day(50), -3)]
    frame = spark.createDataFrame(rows, "country string, date date, new_cases long")
    got = {(r.cutoff, r.country): r.forecast for r in series.forecasts(frame).where("date = date_add(cutoff, 1)").collect()}
    assert got == {**{(day(60 - 14 * k), "A"): 5.0 for k in range(5)}, (day(60), "B"): 3.0, (day(60), "D"): 0.0}
