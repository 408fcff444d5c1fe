"""Surveillance: jobs against their statements, and operators on small hand-written rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from casetrends.operators import rollup, screening, tiles, waves
from casetrends.plans import surveillance
from tests.conftest import data_dir
from tests.rows import assert_same_rows, duck


def day(n: int) -> dt.date:
    return dt.date(2021, 1, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, statement", [
    (surveillance.outbreak_waves, surveillance.OUTBREAK_WAVES), (surveillance.case_death_lag, surveillance.CASE_DEATH_LAG),
    (surveillance.quarantine_reports, surveillance.QUARANTINE_REPORTS),
    (surveillance.country_daily_from_provinces, surveillance.COUNTRY_DAILY_FROM_PROVINCES)])
def test_jobs_equal_their_statements(spark, job, statement, folder):
    got = job(spark, data_dir(folder))
    want = duck(data_dir(folder)).execute(f"SELECT {', '.join(got.columns)} FROM ({statement})").fetchall()
    assert_same_rows(got.collect(), want, job.__name__)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tiles_equal_their_statement(spark, folder):
    got = surveillance.map_tiles(spark, data_dir(folder))
    want = duck(data_dir(folder)).execute(f"SELECT {', '.join(got.columns)} FROM ({surveillance.MAP_TILES})").fetchall()
    found, wanted = ({tuple(r[:5]): tuple(r[5:]) for r in rows} for rows in (got.collect(), want))
    assert found.keys() == wanted.keys() and len(want) == len(wanted)
    for key, (locations, confirmed, *place) in wanted.items():  # the means' last digits depend on the order of rows
        assert found[key][:2] == (locations, confirmed)
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(found[key][2:], place))


def test_waves_need_more_than_a_fifth_of_the_greatest_rise(spark):
    # Over one day: rises of 10, 2 (exactly a fifth), 3, 3, 0, a fall, and 10 again on the last day.
    levels = [10, 12, 15, 18, 18, 8, 18]
    rows = [("A", day(n), v) for n, v in enumerate(levels)] + [("B", day(0), 0), ("B", day(1), None), (None, day(3), 7)]
    got = waves.outbreak_waves(spark.createDataFrame(rows, "country string, date date, confirmed long"), days=1).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("A", 1, day(0), day(0), day(0), 10, 10, False), ("A", 2, day(2), day(3), day(2), 3, 6, False),
        ("A", 3, day(6), day(6), day(6), 10, 10, True), (None, 1, day(3), day(3), day(3), 7, 7, True)], key=repr)


def test_deaths_trail_cases_by_the_made_delay(spark):
    cases = [int(1000 * (1.5 + math.sin(n / 9) + math.cos(n / 5) / 3)) for n in range(150)]
    total = [sum(cases[:n + 1]) for n in range(150)]
    rows = [("A", day(n), 50 * total[n], total[n - 12] if n >= 12 else 0) for n in range(150)]
    rows += [("short", day(n), n * n, n * n) for n in range(66)] + [("flat", day(n), 5, n * n) for n in range(150)]
    got = waves.death_lag(spark.createDataFrame(rows, "country string, date date, confirmed long, deaths long")).collect()
    assert [(r.country, r.lag_days) for r in got] == [("A", 12)]
    assert got[0].correlation > 0.999 and abs(got[0].fatality_pct - 2) < 0.05


def test_tiles_keep_totals_at_every_zoom(spark):
    rows = [(1, 90.0, 180.0, 1), (1, -90.0, -180.0, None), (1, 0.0, 10.0, 5), (1, 0.0, 0.0, 99), (1, math.nan, 1.0, 99),
            (1, None, 1.0, 99), (1, 91.0, 1.0, 99), (2, -45.0, 10.0, None), (2, -45.0, 10.0, None)]
    got = tiles.map_tiles(spark.createDataFrame(rows, "day int, lat double, lon double, confirmed long"), ["day"]).collect()
    for zoom in range(9):
        own = [r for r in got if r.zoom == zoom]
        assert sum(r.locations for r in own if r.day == 1) == 3 and sum(r.confirmed or 0 for r in own) == 6
        assert {(r.x, r.y) for r in own} >= {(2 ** zoom - 1, 0), (0, 2 ** zoom - 1)} and max(r.locations for r in own if r.day == 2) == 2
    assert all(r.confirmed is None for r in got if r.day == 2)


def test_reasons_come_in_order(spark):
    early, late = dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 1)
    rows = [("US", day(0), 5, 2, 3, late), (" USA ", day(0), 5, 3, 3, late), ("usa", day(0), None, 9, None, late),
            (None, day(1), -1, None, None, early), ("Burma", day(1), 4, None, None, early)]
    reports = spark.createDataFrame(rows, "country string, date date, confirmed long, deaths long, recovered long, loaded_at timestamp")
    known = spark.createDataFrame([("USA",), ("US",), ("Myanmar ",), (None,)], "country string")
    found = {(r.country, r.confirmed): r.reasons for r in screening.with_reasons(reports, known).collect()}
    assert found == {("US", 5): [], (" USA ", 5): ["too many"], ("usa", None): ["unknown country", "no count"],
                     (None, -1): ["unknown country", "negative", "too many", "too early"], ("Burma", 4): ["too early"]}


def test_accepted_and_rejected_rows_are_all_rows(spark, tmp_path):
    surveillance.quarantine_reports(spark, data_dir("odd"), str(tmp_path))
    for name in ("country_daily", "province_daily", "county_daily"):
        accepted, rejected = (spark.read.parquet(str(tmp_path / name / part)) for part in ("accepted", "rejected"))
        rows = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
        both = accepted.unionByName(rejected.drop("reasons")).select(rows.columns)
        assert accepted.columns == rows.columns
        assert both.exceptAll(rows).isEmpty() and rows.exceptAll(both).isEmpty()


def test_countries_add_up_what_each_province_last_reported(spark):
    rows = [("A", "x", day(0), 5, None, 1), ("A", "y", day(1), None, None, 2), ("A", "x", day(3), 4, 1, None), ("A", "y", day(4), 10, None, 3),
            ("B", "z", day(2), None, None, None), ("B", "z", day(5), 1, 1, 1)]
    reports = spark.createDataFrame(rows, "country string, province string, date date, confirmed long, deaths long, recovered long")
    got = rollup.with_flows(rollup.country_levels(reports)).orderBy("country", "date").collect()
    assert [(r.country, r.confirmed, r.deaths, r.recovered, r.active, r.new_cases) for r in got] == [
        ("A", 5, None, 1, None, 0), ("A", 5, None, 3, None, 0), ("A", 5, None, 3, None, 0), ("A", 4, 1, 3, 0, -1),
        ("A", 14, 1, 4, 9, 10), ("A", 14, 1, 4, 9, 0),
        ("B", None, None, None, None, 0), ("B", None, None, None, None, None), ("B", None, None, None, None, None), ("B", 1, 1, 1, -1, None)]
