"""The results of the report jobs stated as DuckDB SQL over the raw input tables.

Tests run these against the same Parquet files (each table registered as a
view under its own name) and compare the rows with the Spark jobs. Where a job
may pick any of several rows (a tie on load time), the statement settles the
tie the way the job does: the row greatest by the columns the job carries, in
their order, NULL lowest.
"""

from __future__ import annotations

from casetrends.sources import schemas

# Alias, then strip ASCII white space (space, tab, newline, vertical tab, form feed, return).
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def cleaned_name(col: str = "country") -> str:
    return (f"trim(CASE {col} WHEN 'US' THEN 'USA' WHEN 'Korea, South' THEN 'South Korea' "
            f"WHEN 'Russian Federation' THEN 'Russia' WHEN 'Burma' THEN 'Myanmar' ELSE {col} END, {_WS})")


def _latest(source: str, keys: str, carried: list[str]) -> str:
    """Latest loaded row per key of ``source`` (a table or a parenthesised query)."""
    order = ", ".join(["loaded_at DESC"] + [f"{c} DESC NULLS LAST" for c in carried])
    return f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1"


def _reduced_country(carried: list[str]) -> str:
    inner = f"SELECT {cleaned_name()} AS country, date, loaded_at, {', '.join(carried)} FROM country_daily"
    return _latest(f"({inner})", "country, date", carried)


def _reduced_county(carried: list[str]) -> str:
    inner = f"SELECT uid, date, loaded_at, {', '.join(carried)} FROM county_daily"
    return _latest(f"({inner})", "uid, date", carried)


def _severity(col: str = "confirmed") -> str:
    return (f"CASE WHEN {col} IS NULL THEN 'Critical' WHEN {col} < 10000 THEN 'Low' "
            f"WHEN {col} < 100000 THEN 'Medium' WHEN {col} < 1000000 THEN 'High' ELSE 'Critical' END")


def _all_columns(table: str, replace: dict[str, str]) -> str:
    return ", ".join(f"{replace[c]} AS {c}" if c in replace else c for c in schemas.columns(table))


_CD_REST = ["confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths", "new_recovered", "who_region"]
_COUNTY_REST = ["iso2", "iso3", "code3", "fips", "county", "state", "country", "lat", "lon", "combined_key",
                "confirmed", "deaths"]

REGION_TOTALS = """
SELECT who_region, CAST(sum(confirmed) AS BIGINT) AS total_confirmed, CAST(sum(deaths) AS BIGINT) AS total_deaths,
       CAST(sum(recovered) AS BIGINT) AS total_recovered
FROM country_daily GROUP BY who_region ORDER BY total_confirmed DESC NULLS LAST, who_region NULLS FIRST
"""

REGION_TOTALS_LATEST = """
SELECT who_region, count(*) AS countries, CAST(sum(confirmed) AS BIGINT) AS total_confirmed,
       CAST(sum(deaths) AS BIGINT) AS total_deaths, CAST(sum(recovered) AS BIGINT) AS total_recovered
FROM country_latest GROUP BY who_region ORDER BY total_confirmed DESC NULLS LAST, who_region NULLS FIRST
"""

REGION_STACK = f"""
WITH t AS ({REGION_TOTALS})
SELECT who_region, 'confirmed' AS metric, total_confirmed AS value, CAST(0 AS BIGINT) AS base FROM t
UNION ALL SELECT who_region, 'deaths', total_deaths, coalesce(total_confirmed, 0) FROM t
UNION ALL SELECT who_region, 'recovered', total_recovered, coalesce(total_confirmed, 0) + coalesce(total_deaths, 0) FROM t
"""

MONTHLY_TOTALS = """
SELECT CAST(month(date) AS INTEGER) AS month, CAST(sum(confirmed) AS BIGINT) AS total_confirmed
FROM country_daily GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_TOTALS_BY_YEAR = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, CAST(sum(confirmed) AS BIGINT) AS total_confirmed
FROM country_daily GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_NEW_CASES = f"""
SELECT country, CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
FROM ({_reduced_country(['new_cases', 'new_deaths'])}) GROUP BY 1, 2
"""

COUNTY_DISTRIBUTION = """
SELECT state, count(DISTINCT county) AS county_count FROM county_daily GROUP BY state
ORDER BY county_count DESC, state NULLS FIRST
"""

SEVERITY_CATEGORY = f"SELECT country, confirmed, {_severity()} AS severity FROM country_latest"

SEVERITY_DISTRIBUTION = f"""
SELECT severity, count(*) AS countries, CAST(count(*) * 100 / sum(count(*)) OVER () AS DOUBLE) AS share_pct
FROM (SELECT {_severity()} AS severity FROM country_latest) GROUP BY severity
"""

SEVERITY_BY_REGION = f"""
SELECT who_region, {_severity()} AS severity, count(*) AS countries FROM country_latest GROUP BY 1, 2
"""

DAILY_INCREASE = f"""
SELECT date, country, confirmed, lag(confirmed) OVER w AS prev_confirmed,
       CASE WHEN lag(confirmed) OVER w IS NULL THEN 0 ELSE confirmed - lag(confirmed) OVER w END AS daily_increase
FROM ({_reduced_country(['confirmed'])}) WINDOW w AS (PARTITION BY country ORDER BY date)
"""

COUNTRY_TREND = f"""
SELECT date, daily_increase FROM ({DAILY_INCREASE})
WHERE country = 'USA' AND daily_increase IS NOT NULL ORDER BY date
"""

NEGATIVE_REVISIONS = f"""
SELECT country, date, confirmed, prev_confirmed, daily_increase FROM ({DAILY_INCREASE}) WHERE daily_increase < 0
"""

COUNTRY_FLOW_MISMATCH = f"""
WITH r AS (
  SELECT country, date, new_cases, row_number() OVER w AS rn,
         CASE WHEN lag(confirmed) OVER w IS NULL THEN 0 ELSE confirmed - lag(confirmed) OVER w END AS daily_increase
  FROM ({_reduced_country(['confirmed', 'new_cases'])}) WINDOW w AS (PARTITION BY country ORDER BY date))
SELECT country, count(*) AS mismatched_days, CAST(sum(abs(new_cases - daily_increase)) AS BIGINT) AS abs_gap
FROM r WHERE rn > 1 AND new_cases IS NOT NULL AND daily_increase IS NOT NULL AND new_cases <> daily_increase
GROUP BY country
"""

DEATH_GROWTH = """
SELECT date, new_deaths, lag(new_deaths) OVER w AS prev_deaths,
       CASE WHEN lag(new_deaths) OVER w IS NULL OR lag(new_deaths) OVER w = 0 THEN 0.0
            ELSE (new_deaths / lag(new_deaths) OVER w) * 100 END AS death_growth_pct
FROM global_daily WINDOW w AS (ORDER BY date)
"""

DEATH_GROWTH_BY_COUNTRY = f"""
SELECT country, date, new_deaths, lag(new_deaths) OVER w AS prev_deaths,
       CASE WHEN lag(new_deaths) OVER w IS NULL OR lag(new_deaths) OVER w = 0 THEN 0.0
            ELSE (new_deaths / lag(new_deaths) OVER w) * 100 END AS death_growth_pct
FROM ({_reduced_country(['new_deaths'])}) WINDOW w AS (PARTITION BY country ORDER BY date)
"""

FLOW_LEVEL_MISMATCH = """
SELECT date, new_cases, level_change, new_cases - level_change AS gap FROM (
  SELECT date, new_cases, confirmed - lag(confirmed) OVER (ORDER BY date) AS level_change FROM global_daily)
WHERE level_change IS NOT NULL AND new_cases <> level_change
"""

DAILY_NEW_CASES = "SELECT date, new_cases FROM global_daily ORDER BY date"

PEAK_DAYS = """
(SELECT 'new_cases' AS metric, * FROM global_daily WHERE new_cases IS NOT NULL ORDER BY new_cases DESC, date LIMIT 1)
UNION ALL
(SELECT 'new_deaths' AS metric, * FROM global_daily WHERE new_deaths IS NOT NULL ORDER BY new_deaths DESC, date LIMIT 1)
"""

PEAK_MARKERS = """
SELECT date, new_cases, new_deaths,
       date IN (SELECT date FROM global_daily WHERE new_cases IS NOT NULL ORDER BY new_cases DESC, date LIMIT 1)
         AS is_cases_peak,
       date IN (SELECT date FROM global_daily WHERE new_deaths IS NOT NULL ORDER BY new_deaths DESC, date LIMIT 1)
         AS is_deaths_peak
FROM global_daily ORDER BY date
"""

PEAK_DAYS_BY_COUNTRY = f"""
SELECT country, date, new_cases FROM ({_reduced_country(['new_cases'])})
WHERE new_cases IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY new_cases DESC, date) = 1
"""

SNAPSHOT_FROM_DAILY = f"""
SELECT country, date, confirmed, deaths, recovered, active
FROM ({_reduced_country(['confirmed', 'deaths', 'recovered', 'active'])}) WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY date DESC) = 1
"""

SNAPSHOT_VS_DAILY = f"""
SELECT s.country, s.confirmed AS confirmed_snapshot, d.confirmed AS confirmed_daily,
       s.confirmed - d.confirmed AS confirmed_diff
FROM (SELECT {cleaned_name()} AS country, confirmed FROM country_latest) s JOIN ({SNAPSHOT_FROM_DAILY}) d USING (country)
"""

GLOBAL_RECONCILE = f"""
WITH p AS (SELECT date, CAST(sum(confirmed) AS BIGINT) AS countries_confirmed, count(*) AS countries
           FROM ({_reduced_country(['confirmed'])}) GROUP BY date)
SELECT g.date, g.confirmed AS global_confirmed, p.countries_confirmed, coalesce(p.countries, 0) AS countries,
       g.confirmed - p.countries_confirmed AS difference
FROM global_daily g LEFT JOIN p USING (date)
"""

REGION_DAILY_SERIES = f"""
SELECT who_region, date, count(*) AS countries, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths, CAST(sum(new_recovered) AS BIGINT) AS new_recovered
FROM ({_reduced_country(['new_cases', 'new_deaths', 'new_recovered', 'who_region'])}) GROUP BY who_region, date
"""

WEEKLY_GROWTH = f"""
SELECT country, week_start, new_cases, lag(new_cases) OVER w AS prev_new_cases,
       new_cases - lag(new_cases) OVER w AS week_change
FROM (SELECT country, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(sum(new_cases) AS BIGINT) AS new_cases
      FROM ({_reduced_country(['new_cases'])}) GROUP BY 1, 2)
WINDOW w AS (PARTITION BY country ORDER BY week_start)
"""

ROLLING_NEW_CASES = f"""
SELECT country, date, new_cases,
       avg(new_cases) OVER w AS rolling_avg, count(*) OVER w AS reported_days
FROM ({_reduced_country(['new_cases'])})
WINDOW w AS (PARTITION BY country ORDER BY date_diff('day', DATE '1970-01-01', date)
             RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

TOP_CONFIRMED = "SELECT country, confirmed FROM country_latest ORDER BY confirmed DESC NULLS LAST, country LIMIT 10"

TOP_DEATH_RATE = """
SELECT country, deaths_per_100_cases FROM country_latest ORDER BY deaths_per_100_cases DESC NULLS LAST, country LIMIT 10
"""

TOP_INFECTION_RATE = """
SELECT country, total_cases, population, (total_cases / population) * 100 AS infection_rate
FROM country_stats WHERE population > 0 ORDER BY infection_rate DESC NULLS LAST, country LIMIT 10
"""

TOP_PER_REGION = """
SELECT * FROM (SELECT who_region, country, confirmed,
  CAST(dense_rank() OVER (PARTITION BY who_region ORDER BY confirmed DESC NULLS LAST) AS INTEGER) AS rank
  FROM country_latest) WHERE rank <= 5
"""

REGION_LEADERS = f"""
SELECT who_region, country, confirmed, rank, concat_ws('-', who_region, country) AS label
FROM ({TOP_PER_REGION}) ORDER BY who_region NULLS FIRST, rank, country NULLS FIRST
"""

RECOVERY_RATE = """
SELECT country, confirmed, recovered, (recovered / confirmed) * 100 AS recovery_rate
FROM country_latest WHERE confirmed > 0 AND recovered IS NOT NULL
"""

RECOVERY_EXTREMES = f"""
(SELECT 'best' AS side, * FROM ({RECOVERY_RATE}) ORDER BY recovery_rate DESC NULLS LAST, country LIMIT 10)
UNION ALL
(SELECT 'worst' AS side, * FROM ({RECOVERY_RATE}) ORDER BY recovery_rate ASC NULLS LAST, country LIMIT 10)
"""

HIGH_RISK = """
SELECT country, active, recovered, confirmed FROM country_latest WHERE active > recovered
ORDER BY active DESC, country
"""

GEO_POINTS = """
SELECT lat, lon, confirmed FROM province_daily WHERE lat IS NOT NULL AND lon IS NOT NULL AND confirmed IS NOT NULL
"""

GEO_BUBBLES = f"SELECT lat, lon, confirmed, confirmed / 1000 AS size FROM ({GEO_POINTS})"

NULL_REPORT = """
SELECT country, count(*) AS null_provinces FROM province_daily WHERE province IS NULL GROUP BY country
ORDER BY null_provinces DESC, country NULLS FIRST
"""

MISSING_PROVINCE_COUNT = "SELECT count(*) FILTER (WHERE province IS NULL) AS missing_provinces FROM province_daily"

ROW_COUNT = "SELECT count(*) AS row_count FROM county_daily"

DUPLICATE_KEYS = "SELECT country, date, count(*) AS count FROM country_daily GROUP BY country, date HAVING count(*) > 1"

PROVINCE_DUPLICATE_KEYS = """
SELECT country, province, date, count(*) AS count FROM province_daily GROUP BY country, province, date
HAVING count(*) > 1
"""

DEDUP_AUDIT = """
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_before, count(*) AS rows_after,
       CAST(coalesce(sum(n), 0) AS BIGINT) - count(*) AS rows_removed
FROM (SELECT country, date, count(*) AS n FROM country_daily GROUP BY country, date)
"""

COUNTY_DEDUP_AUDIT = f"""
WITH v AS (SELECT {', '.join(schemas.columns('county_daily'))}, count(*) AS n FROM county_daily GROUP BY ALL),
k AS (SELECT uid, date, sum(n) AS n, count(*) AS variants FROM v GROUP BY uid, date)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_before, count(*) AS rows_after,
       CAST(coalesce(sum(n), 0) AS BIGINT) - count(*) AS rows_removed,
       CAST(coalesce(sum(n), 0) - coalesce(sum(variants), 0) AS BIGINT) AS exact_copies,
       count(*) FILTER (WHERE variants > 1) AS revised_keys
FROM k
"""

LATE_ROWS_SUMMARY = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, "
    f"CAST(date_diff('day', date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS delay_days, "
    f"count(*) AS rows FROM {t} GROUP BY 2"
    for t in ("country_daily", "province_daily", "county_daily"))

STANDARDIZE_NAMES = (
    "SELECT " + _all_columns("country_daily", {"country": (
        "CASE country WHEN 'US' THEN 'USA' WHEN 'Korea, South' THEN 'South Korea' "
        "WHEN 'Russian Federation' THEN 'Russia' WHEN 'Burma' THEN 'Myanmar' ELSE country END")})
    + " FROM country_daily")

TRIM_NAMES = "SELECT " + _all_columns("country_daily", {"country": f"trim(country, {_WS})"}) + " FROM country_daily"

FILL_MISSING_PROVINCE = ("SELECT " + _all_columns("province_daily", {"province": "coalesce(province, 'Unknown')"})
                         + " FROM province_daily")

DEDUPLICATE = (
    f"SELECT {', '.join(schemas.columns('country_daily'))} FROM country_daily QUALIFY row_number() OVER ("
    f"PARTITION BY country, date ORDER BY loaded_at DESC, "
    f"{', '.join(c + ' DESC NULLS LAST' for c in _CD_REST)}) = 1")

CLEAN_COUNTRY_DAILY = (f"SELECT {', '.join(schemas.columns('country_daily'))} "
                       f"FROM ({_reduced_country(_CD_REST)})")

UPSERT_COUNTRY_DAILY = CLEAN_COUNTRY_DAILY

UPSERT_COUNTY_DAILY = (f"SELECT {', '.join(schemas.columns('county_daily'))} "
                       f"FROM ({_reduced_county(_COUNTY_REST)})")

_PROVINCE_REST = ["lat", "lon", "confirmed", "deaths", "recovered", "active", "who_region"]
UPSERT_PROVINCE_DAILY = (
    f"SELECT {', '.join(schemas.columns('province_daily'))} FROM ("
    + _latest(f"(SELECT coalesce(province, 'Unknown') AS province, {cleaned_name()} AS country, "
              f"{', '.join(c for c in schemas.columns('province_daily') if c not in ('province', 'country'))} "
              f"FROM province_daily)", "country, province, date", _PROVINCE_REST) + ")")

DISTINCT_COUNTRIES = f"SELECT DISTINCT {cleaned_name()} AS country FROM country_daily"

PROVINCE_DAILY_INCREASE = f"""
SELECT country, province, date, confirmed, lag(confirmed) OVER w AS prev_confirmed,
       CASE WHEN lag(confirmed) OVER w IS NULL THEN 0 ELSE confirmed - lag(confirmed) OVER w END AS daily_increase
FROM ({_latest(
    f"(SELECT {cleaned_name()} AS country, coalesce(province, 'Unknown') AS province, date, loaded_at, confirmed "
    f"FROM province_daily)", "country, province, date", ['confirmed'])})
WINDOW w AS (PARTITION BY country, province ORDER BY date)
"""

COUNTY_DAILY_INCREASE = f"""
SELECT uid, date, confirmed,
       CASE WHEN row_number() OVER w = 1 THEN 0 ELSE confirmed - lag(confirmed) OVER w END AS daily_increase,
       deaths,
       CASE WHEN row_number() OVER w = 1 THEN 0 ELSE deaths - lag(deaths) OVER w END AS deaths_increase
FROM ({_reduced_county(['confirmed', 'deaths'])}) WINDOW w AS (PARTITION BY uid ORDER BY date)
"""

COUNTY_ROLLING_INCREASE = f"""
SELECT uid, date, confirmed, (confirmed - arg_min(confirmed, day) OVER w) / (day - min(known_day) OVER w) AS rolling_avg,
       day - min(known_day) OVER w AS days_covered
FROM (SELECT *, date_diff('day', DATE '1970-01-01', date) AS day, CASE WHEN confirmed IS NOT NULL THEN day END AS known_day
      FROM ({_reduced_county(['confirmed'])}))
WINDOW w AS (PARTITION BY uid ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

STATE_DAILY_TOTALS = f"""
SELECT state, date, count(uid) AS locations, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(deaths) AS BIGINT) AS deaths
FROM ({_reduced_county(['state', 'confirmed', 'deaths'])}) GROUP BY state, date
"""

TOP_CONFIRMED_COUNTIES = f"""
SELECT uid, county, state, date, confirmed FROM (
  SELECT * FROM ({_reduced_county(['county', 'state', 'confirmed'])}) WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY date DESC) = 1)
ORDER BY confirmed DESC NULLS LAST, uid LIMIT 10
"""

COMPARE_SOURCES = f"""
SELECT a.country, a.confirmed AS confirmed_src1, a.deaths AS deaths_src1, a.recovered AS recovered_src1,
       b.total_cases AS confirmed_src2, b.total_deaths AS deaths_src2, b.total_recovered AS recovered_src2,
       abs(a.confirmed - b.total_cases) AS confirmed_diff, abs(a.deaths - b.total_deaths) AS deaths_diff,
       abs(a.recovered - b.total_recovered) AS recovered_diff
FROM (SELECT {cleaned_name()} AS country, confirmed, deaths, recovered FROM country_latest) a
JOIN (SELECT {cleaned_name()} AS country, total_cases, total_deaths, total_recovered FROM country_stats) b
  ON a.country = b.country
"""

SOURCE_DISCREPANCIES = f"""
SELECT * FROM ({COMPARE_SOURCES})
WHERE confirmed_diff > 10000 OR deaths_diff > 1000 OR recovered_diff > 10000
"""

UNMATCHED_COUNTRIES = f"""
WITH a AS (SELECT DISTINCT {cleaned_name()} AS country FROM country_latest),
     b AS (SELECT DISTINCT {cleaned_name()} AS country FROM country_stats)
SELECT country, 'src1' AS side FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.country = a.country)
UNION ALL
SELECT country, 'src2' AS side FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.country = b.country)
"""

QUALITY_AUDIT = f"""
WITH k AS (SELECT country, date, count(*) AS n FROM (SELECT {cleaned_name()} AS country, date FROM country_daily)
           GROUP BY country, date)
SELECT 'null_provinces_before' AS "check", count(*) FILTER (WHERE province IS NULL) AS value FROM province_daily
UNION ALL SELECT 'null_provinces_after', CAST(0 AS BIGINT)
UNION ALL SELECT 'rows_before', CAST(coalesce(sum(n), 0) AS BIGINT) FROM k
UNION ALL SELECT 'duplicate_keys', count(*) FILTER (WHERE n > 1) FROM k
UNION ALL SELECT 'rows_after', count(*) FROM k
UNION ALL SELECT 'rows_removed', CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) FROM k
UNION ALL SELECT 'distinct_countries', count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) FROM k
"""

CATALOG_LOAD = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(schemas.columns(t))} AS INTEGER) AS column_count "
    f"FROM {t}" for t in schemas.TABLE_NAMES)


CSV_SINK = f"SELECT {', '.join(schemas.columns('country_daily'))} FROM country_daily"
PARQUET_SINK = f"SELECT {', '.join(schemas.columns('county_daily'))} FROM county_daily"

REPORT_ETL = """
WITH d AS (SELECT country, date, who_region FROM country_daily
           QUALIFY row_number() OVER (PARTITION BY country, date ORDER BY loaded_at DESC) = 1)
SELECT 'top_countries' AS output_name, least(count(*), 10) AS row_count FROM country_latest
UNION ALL SELECT 'death_report', least(count(*), 10) FROM country_latest
UNION ALL SELECT 'region_summary', count(DISTINCT who_region) + max(CASE WHEN who_region IS NULL THEN 1 ELSE 0 END)
  FROM d
UNION ALL SELECT 'daily_trend', count(*) FROM d
"""

# Job name -> statement of its result.
BY_JOB: dict[str, str] = {
    "region_totals": REGION_TOTALS,
    "region_totals_latest": REGION_TOTALS_LATEST,
    "region_stack": REGION_STACK,
    "monthly_totals": MONTHLY_TOTALS,
    "monthly_totals_by_year": MONTHLY_TOTALS_BY_YEAR,
    "monthly_new_cases": MONTHLY_NEW_CASES,
    "county_distribution": COUNTY_DISTRIBUTION,
    "severity_category": SEVERITY_CATEGORY,
    "severity_distribution": SEVERITY_DISTRIBUTION,
    "severity_by_region": SEVERITY_BY_REGION,
    "daily_increase": DAILY_INCREASE,
    "country_trend": COUNTRY_TREND,
    "negative_revisions": NEGATIVE_REVISIONS,
    "country_flow_mismatch": COUNTRY_FLOW_MISMATCH,
    "death_growth": DEATH_GROWTH,
    "death_growth_by_country": DEATH_GROWTH_BY_COUNTRY,
    "flow_level_mismatch": FLOW_LEVEL_MISMATCH,
    "daily_new_cases": DAILY_NEW_CASES,
    "peak_days": PEAK_DAYS,
    "peak_markers": PEAK_MARKERS,
    "peak_days_by_country": PEAK_DAYS_BY_COUNTRY,
    "rolling_new_cases": ROLLING_NEW_CASES,
    "weekly_growth": WEEKLY_GROWTH,
    "region_daily_series": REGION_DAILY_SERIES,
    "snapshot_from_daily": SNAPSHOT_FROM_DAILY,
    "snapshot_vs_daily": SNAPSHOT_VS_DAILY,
    "global_reconcile": GLOBAL_RECONCILE,
    "top_confirmed": TOP_CONFIRMED,
    "top_death_rate": TOP_DEATH_RATE,
    "top_infection_rate": TOP_INFECTION_RATE,
    "top_per_region": TOP_PER_REGION,
    "region_leaders": REGION_LEADERS,
    "recovery_rate": RECOVERY_RATE,
    "recovery_extremes": RECOVERY_EXTREMES,
    "high_risk": HIGH_RISK,
    "geo_points": GEO_POINTS,
    "geo_bubbles": GEO_BUBBLES,
    "null_report": NULL_REPORT,
    "missing_province_count": MISSING_PROVINCE_COUNT,
    "row_count": ROW_COUNT,
    "duplicate_keys": DUPLICATE_KEYS,
    "province_duplicate_keys": PROVINCE_DUPLICATE_KEYS,
    "dedup_audit": DEDUP_AUDIT,
    "county_dedup_audit": COUNTY_DEDUP_AUDIT,
    "late_rows_summary": LATE_ROWS_SUMMARY,
    "standardize_names": STANDARDIZE_NAMES,
    "trim_names": TRIM_NAMES,
    "fill_missing_province": FILL_MISSING_PROVINCE,
    "deduplicate": DEDUPLICATE,
    "clean_country_daily": CLEAN_COUNTRY_DAILY,
    "upsert_country_daily": UPSERT_COUNTRY_DAILY,
    "upsert_county_daily": UPSERT_COUNTY_DAILY,
    "upsert_province_daily": UPSERT_PROVINCE_DAILY,
    "distinct_countries": DISTINCT_COUNTRIES,
    "province_daily_increase": PROVINCE_DAILY_INCREASE,
    "county_daily_increase": COUNTY_DAILY_INCREASE,
    "state_daily_totals": STATE_DAILY_TOTALS,
    "county_rolling_increase": COUNTY_ROLLING_INCREASE,
    "top_confirmed_counties": TOP_CONFIRMED_COUNTIES,
    "compare_sources": COMPARE_SOURCES,
    "source_discrepancies": SOURCE_DISCREPANCIES,
    "unmatched_countries": UNMATCHED_COUNTRIES,
    "quality_audit": QUALITY_AUDIT,
    "catalog_load": CATALOG_LOAD,
    "csv_sink": CSV_SINK,
    "parquet_sink": PARQUET_SINK,
    "report_etl": REPORT_ETL,
}
