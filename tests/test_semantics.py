"""Edge cases of the report's semantics, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casetrends.operators import aggregates, charts, cleaning, quality, ranking, reconcile, rowwise, timeseries
from casetrends.sources import schemas

D = dt.date


def country_rows(spark, rows):
    """country_daily rows from (date, country, confirmed, loaded_at) tuples; other columns NULL."""
    base = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    full = []
    for r in rows:
        date, country, confirmed = r[:3]
        loaded = r[3] if len(r) > 3 else base
        full.append((date, country, confirmed, None, None, None, None, None, None, None, loaded))
    return spark.createDataFrame(full, schemas.schema("country_daily"))


def test_standardize_names_whole_value_case_sensitive(spark):
    df = spark.createDataFrame([("US",), ("us",), (" US",), ("Burma",), (None,), ("Korea, South",)], "country string")
    got = [r.country for r in cleaning.standardize_names(df).collect()]
    assert got == ["USA", "us", " US", "Myanmar", None, "South Korea"]


def test_trim_names_ascii_whitespace_only(spark):
    df = spark.createDataFrame([("A ",), ("\tA\n",), ("A B",), ("A ",), (" \x0b\f\r ",), (None,)],
                               "country string")
    got = [r.country for r in cleaning.trim_names(df).collect()]
    assert got == ["A", "A", "A B", "A ", "", None]


def test_clean_aliases_before_stripping(spark):
    df = spark.createDataFrame([(" US",), ("US",), ("Burma ",)], "country string")
    got = [r.country for r in cleaning.clean_names(df).collect()]
    assert got == ["US", "USA", "Burma"]


def test_fill_missing_province_keeps_empty_strings(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("Unknown",), ("X",)], "province string")
    got = [r.province for r in cleaning.fill_missing(df).collect()]
    assert got == ["Unknown", "", "  ", "Unknown", "X"]


def test_severity_boundaries_and_null(spark):
    values = [-1, 9_999, 10_000, 99_999, 100_000, 999_999, 1_000_000, None]
    df = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate(values)], "country string, confirmed long")
    got = [r.severity for r in rowwise.severity_category(df).collect()]
    assert got == ["Low", "Low", "Medium", "Medium", "High", "High", "Critical", "Critical"]


def test_severity_distribution_shares(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 20_000), ("d", None)], "country string, confirmed long")
    got = {r.severity: (r.countries, r.share_pct) for r in aggregates.severity_distribution(df).collect()}
    assert got == {"Low": (2, 50.0), "Medium": (1, 25.0), "Critical": (1, 25.0)}


def test_recovery_rate_filters_and_ratio(spark):
    df = spark.createDataFrame([("a", 0, 0), ("b", 10, None), ("c", 10, 0), ("d", 8, 2)],
                               "country string, confirmed long, recovered long")
    got = {r.country: r.recovery_rate for r in rowwise.recovery_rate(df).collect()}
    assert got == {"c": 0.0, "d": 25.0}


def test_high_risk_is_strict(spark):
    df = spark.createDataFrame([("a", 5, 5, 10), ("b", 6, 5, 11), ("c", 6, None, 6)],
                               "country string, active long, recovered long, confirmed long")
    assert [r.country for r in rowwise.high_risk(df).collect()] == ["b"]


def test_discrepancies_three_valued_logic(spark):
    df = spark.createDataFrame([("a", 10_000, 1_000, 10_000), ("b", 10_001, None, None), ("c", 0, None, 0)],
                               "country string, confirmed_diff long, deaths_diff long, recovered_diff long")
    assert [r.country for r in reconcile.discrepancies(df).collect()] == ["b"]


def test_compare_sources_drops_unmatched_and_null_keys(spark):
    a = spark.createDataFrame([("x", 1, 1, 1), ("only_a", 2, 2, 2), (None, 3, 3, 3)],
                              "country string, confirmed long, deaths long, recovered long")
    b = spark.createDataFrame([("x", 5, None, 0), ("only_b", 2, 2, 2), (None, 3, 3, 3)],
                              "country string, total_cases long, total_deaths long, total_recovered long")
    rows = reconcile.compare_sources(a, b).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.country, r.confirmed_diff, r.deaths_diff, r.recovered_diff) == ("x", 4, None, 1)
    un = {(r.country, r.side) for r in reconcile.unmatched_names(a, b).collect()}
    assert un == {("only_a", "src1"), (None, "src1"), ("only_b", "src2"), (None, "src2")}


def test_duplicate_audits(spark):
    df = country_rows(spark, [(D(2020, 1, 1), "A", 1), (D(2020, 1, 1), "A", 1), (D(2020, 1, 1), "A", 2),
                              (D(2020, 1, 2), "A", 3)])
    assert cleaning.deduplicate(df).count() == 2
    dups = [(r.country, r.date, r["count"]) for r in quality.duplicate_keys(df).collect()]
    assert dups == [("A", D(2020, 1, 1), 3)]
    audit = quality.dedup_audit(df).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (4, 2, 2)


def test_dedup_audit_of_empty_table(spark):
    df = country_rows(spark, [])
    audit = quality.dedup_audit(df).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (0, 0, 0)


def test_copy_audit_counts_exact_copies_and_revisions(spark):
    # Key 1/day1 sent twice identically and once revised; key 2 once; NULL fields equal NULL.
    rows = [(1, "a", None), (1, "a", None), (1, "b", None), (2, "a", 5)]
    df = spark.createDataFrame([(u, D(2020, 1, 1), v, n) for u, v, n in rows],
                               "uid long, date date, v string, n long")
    r = quality.copy_audit(df, ("uid", "date")).first()
    assert (r.rows_before, r.rows_after, r.rows_removed, r.exact_copies, r.revised_keys) == (4, 2, 2, 1, 1)


def test_latest_loaded_row_wins_and_is_whole(spark):
    t0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    t1 = t0 + dt.timedelta(days=5)
    df = country_rows(spark, [(D(2020, 1, 1), "US", 10, t1), (D(2020, 1, 1), "USA ", 7, t0),
                              (D(2020, 1, 1), "USA", 99, t0)])
    rows = cleaning.reduce_country_daily(df).collect()
    assert [(r.country, r.confirmed) for r in rows] == [("USA", 10)]


def test_monthly_totals_merge_years_unless_asked(spark):
    df = country_rows(spark, [(D(2020, 1, 5), "A", 1), (D(2021, 1, 5), "A", 2), (D(2020, 2, 1), "A", None)])
    got = [(r.month, r.total_confirmed) for r in aggregates.monthly_totals(df).collect()]
    assert got == [(1, 3), (2, None)]
    by_year = [(r.month_start, r.total_confirmed) for r in aggregates.monthly_totals(df, by_year=True).collect()]
    assert by_year == [(D(2020, 1, 1), 1), (D(2020, 2, 1), None), (D(2021, 1, 1), 2)]


def test_daily_increase_previous_row_rules(spark):
    rows = [(D(2020, 1, 1), "A", 5), (D(2020, 1, 2), "A", 8), (D(2020, 1, 3), "A", 7),
            (D(2020, 1, 5), "A", None), (D(2020, 1, 6), "A", 9), (D(2020, 1, 1), "B", 4)]
    df = country_rows(spark, rows).select("country", "date", "confirmed")
    got = {(r.country, r.date): (r.prev_confirmed, r.daily_increase)
           for r in timeseries.daily_increase(df, ("country",)).collect()}
    assert [got[("A", d)] for d in (D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 3), D(2020, 1, 5), D(2020, 1, 6))] == [
        (None, 0), (5, 3), (8, -1), (7, None), (None, 0)]
    assert got[("B", D(2020, 1, 1))] == (None, 0)


def test_county_change_is_strict_after_first_row(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 1), 5), (1, D(2020, 1, 2), None), (1, D(2020, 1, 3), 9)],
                               "uid long, date date, confirmed long")
    prev = timeseries.with_previous(df, ["confirmed"], ("uid",))
    inc = prev.select("date", timeseries.strict_change("confirmed", "prev_confirmed").alias("inc"))
    assert [r.inc for r in inc.orderBy(F.col("date")).collect()] == [0, None, None]


def test_death_growth_ratio_rules(spark):
    start = D(2020, 1, 30)
    deaths = [0, 4, 4, 2, 0, 3, None]
    df = spark.createDataFrame([(start + dt.timedelta(days=i), v) for i, v in enumerate(deaths)],
                               "date date, new_deaths long")
    got = [r.death_growth_pct for r in timeseries.growth_pct(df, ()).orderBy("date").collect()]
    assert got == [0.0, 0.0, 100.0, 50.0, 0.0, 0.0, None]


@pytest.mark.parametrize("gaps", [False, True])
def test_bucketed_global_lag_equals_plain_lag(spark, gaps):
    # A series over several months, optionally with whole months missing.
    days = [D(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, 200, 3)]
    if gaps:
        days = [d for d in days if d.month not in (3, 4)]
    df = spark.createDataFrame([(d, i * 7 % 11) for i, d in enumerate(days)], "date date, v long")
    got = [(r.date, r.prev_v, r[timeseries.FIRST]) for r in
           timeseries.with_previous(df, ["v"], ()).orderBy("date").collect()]
    values = [i * 7 % 11 for i in range(len(days))]
    want = [(d, values[i - 1] if i else None, i == 0) for i, d in enumerate(days)]
    assert got == want


def test_top_per_region_dense_rank_keeps_ties(spark):
    df = spark.createDataFrame([("R", f"c{i}", v) for i, v in enumerate([9, 9, 8, 7, 6, 5, 4])],
                               "who_region string, country string, confirmed long")
    got = sorted(r["rank"] for r in ranking.top_per_group(df, n=5).collect())
    assert got == [1, 1, 2, 3, 4, 5]


def test_top_n_nulls_last_and_tie_break(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", None), ("d", 1)], "country string, confirmed long")
    assert [r.country for r in ranking.top_n(df, "confirmed", 3).collect()] == ["a", "b", "d"]


def test_infection_rate_drops_null_and_zero_population(spark):
    df = spark.createDataFrame([("a", 10, None), ("b", 10, 0), ("c", 3_000_000_000, 6_000_000_000)],
                               "country string, total_cases long, population long")
    got = [(r.country, r.infection_rate) for r in rowwise.infection_rate(df).collect()]
    assert got == [("c", 50.0)]


def test_peaks_prefer_earliest_date_and_ignore_nulls(spark):
    df = spark.createDataFrame([(D(2020, 1, 3), 9, None), (D(2020, 1, 1), 9, 1), (D(2020, 1, 2), None, 1)],
                               "date date, new_cases long, new_deaths long")
    got = {r.metric: r.date for r in ranking.peak_rows(df).collect()}
    assert got == {"new_cases": D(2020, 1, 1), "new_deaths": D(2020, 1, 1)}
    flags = {r.date: (r.is_cases_peak, r.is_deaths_peak) for r in
             charts.flag_peaks(df, ranking.peak_rows(df).select("metric", "date")).collect()}
    assert flags == {D(2020, 1, 1): (True, True), D(2020, 1, 2): (False, False), D(2020, 1, 3): (False, False)}


def test_stacked_bars_bases(spark):
    df = spark.createDataFrame([("R", 100, 10, 60), ("S", None, 5, 1)],
                               "who_region string, total_confirmed long, total_deaths long, total_recovered long")
    got = {(r.who_region, r.metric): (r.value, r.base) for r in charts.stacked_bars(df).collect()}
    assert got[("R", "confirmed")] == (100, 0)
    assert got[("R", "deaths")] == (10, 100)
    assert got[("R", "recovered")] == (60, 110)
    assert got[("S", "deaths")] == (5, 0)
    assert got[("S", "confirmed")] == (None, 0)


def test_arrival_delay_uses_utc_date(spark):
    late = dt.datetime(2020, 1, 3, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(D(2020, 1, 1), late)], "date date, loaded_at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = quality.arrival_delays({"t": df}).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (got.table_name, got.delay_days, got.rows) == ("t", 2, 1)


def test_distinct_per_group_counts_zero_for_all_null(spark):
    df = spark.createDataFrame([("S", None), ("S", None), ("T", "x"), ("T", "x "), (None, "y")],
                               "state string, county string")
    got = {r.state: r.county_count for r in aggregates.distinct_per_group(df).collect()}
    assert got == {"S": 0, "T": 2, None: 1}


def test_location_day_totals_null_sums(spark):
    df = spark.createDataFrame([(1, "S", D(2020, 1, 1), None, 1), (2, "S", D(2020, 1, 1), None, None)],
                               "uid long, state string, date date, confirmed long, deaths long")
    r = aggregates.location_day_totals(df).first()
    assert (r.locations, r.confirmed, r.deaths) == (2, None, 1)


def test_rolling_mean_uses_calendar_days(spark):
    days = [D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 9), D(2020, 1, 10)]
    df = spark.createDataFrame([("A", d, v) for d, v in zip(days, [2, 4, None, 10])],
                               "country string, date date, new_cases long")
    got = [(r.rolling_avg, r.reported_days) for r in timeseries.rolling_mean(df).orderBy("date").collect()]
    # 9 January is 8 days after the 1st, so its window holds only itself (a NULL).
    assert got == [(2.0, 1), (3.0, 2), (None, 1), (10.0, 2)]


def test_mean_rise_spreads_gaps_over_their_days(spark):
    levels = {1: 10, 2: 20, 6: 60, 7: None, 8: 50, 20: 100}
    df = spark.createDataFrame([(1, D(2020, 1, d), v) for d, v in levels.items()], "uid long, date date, confirmed long")
    got = [(r.rolling_avg, r.days_covered) for r in timeseries.mean_rise(df).orderBy("date").collect()]
    assert got == [(None, None), (10.0, 1), (10.0, 5), (None, 6), (40 / 7, 7), (None, None)]


def test_latest_per_group_takes_the_last_load_of_the_last_date(spark):
    first, second = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    df = spark.createDataFrame(
        [("A", D(2020, 1, 1), 9, second), ("A", D(2020, 1, 2), 5, first), ("A", D(2020, 1, 2), 4, second),
         ("A", None, 7, second), ("B", None, 1, first)], "country string, date date, confirmed long, loaded_at timestamp")
    got = ranking.latest_per_group(df, "country").select("country", "date", "confirmed").collect()
    assert [tuple(r) for r in got] == [("A", D(2020, 1, 2), 4)]


def test_cluster_conf_scales_partitions():
    from casetrends.session import cluster_conf
    small = cluster_conf(10 * 1024**2)
    big = cluster_conf(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_command_line_runs_a_job(spark, tmp_path):
    from casetrends.__main__ import job_names, main
    from tests.conftest import data_dir
    assert "daily_increase" in job_names() and "full_report" in job_names()
    out = str(tmp_path / "top")
    assert main(["top_confirmed", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_weekly_flows_compare_with_previous_reported_week(spark):
    # Mon 6 Jan and Wed 8 Jan share a week; the week of 13 Jan is missing; 20 Jan has only NULL.
    rows = [("A", D(2020, 1, 6), 3), ("A", D(2020, 1, 8), 4), ("A", D(2020, 1, 27), 10),
            ("A", D(2020, 1, 20), None), ("B", D(2020, 1, 8), 1)]
    df = spark.createDataFrame(rows, "country string, date date, new_cases long")
    got = {(r.country, r.week_start): (r.new_cases, r.prev_new_cases, r.week_change)
           for r in aggregates.weekly_flows(df).collect()}
    assert got == {("A", D(2020, 1, 6)): (7, None, None), ("A", D(2020, 1, 20)): (None, 7, None),
                   ("A", D(2020, 1, 27)): (10, None, None), ("B", D(2020, 1, 6)): (1, None, None)}


def test_severity_distribution_in_tier_order(spark):
    df = spark.createDataFrame([("a", 2_000_000), ("b", 5), ("c", 50_000), ("d", 500_000)],
                               "country string, confirmed long")
    assert [r.severity for r in aggregates.severity_distribution(df).collect()] == [
        "Low", "Medium", "High", "Critical"]
