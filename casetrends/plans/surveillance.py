"""Jobs that watch outbreaks and the reports about them: waves, death lags, map tiles, screening, missing country files.

Like the report jobs they take a session and the folder of the input tables. The statement
beside a job gives its result as DuckDB SQL over the same tables.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.functions.names import alias_names, strip_all_whitespace
from casetrends.operators import cleaning, rollup, screening, tiles, waves
from casetrends.plans.monitoring import GAP_FREE_COUNTRY_DAILY, gap_free_country_daily
from casetrends.plans.sql import UPSERT_COUNTY_DAILY, UPSERT_PROVINCE_DAILY, cleaned_name
from casetrends.session import work_dir
from casetrends.sources import Catalog
from casetrends.sources.sinks import read_parquet, write_parquet


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's waves: the stretches of days on which cases rose by more than a fifth of their fastest rise."""
    return waves.outbreak_waves(gap_free_country_daily(spark, data_dir))


OUTBREAK_WAVES = f"""
WITH g AS (SELECT country, date, coalesce(confirmed, 0) AS level FROM ({GAP_FREE_COUNTRY_DAILY})),
r AS (SELECT a.country, a.date, a.level, a.level - coalesce(b.level, 0) AS rise
      FROM g a LEFT JOIN g b ON a.country IS NOT DISTINCT FROM b.country AND b.date = a.date - 14),
t AS (SELECT country, max(rise) AS top, max(date) AS last FROM r GROUP BY country),
h AS (SELECT r.*, t.last, r.date - CAST(row_number() OVER (PARTITION BY r.country ORDER BY r.date) AS INTEGER) AS run
      FROM r JOIN t ON r.country IS NOT DISTINCT FROM t.country WHERE top > 0 AND 5 * rise > top),
w AS (SELECT country, min(date) AS start_date, max(date) AS end_date, max(rise) AS peak_rise, max(date) = max(last) AS ongoing,
             arg_max(level, date) AS level FROM h GROUP BY country, run)
SELECT w.country, CAST(row_number() OVER (PARTITION BY w.country ORDER BY start_date) AS INTEGER) AS wave, start_date, end_date,
       (SELECT min(h.date) FROM h WHERE h.country IS NOT DISTINCT FROM w.country AND h.rise = w.peak_rise
        AND h.date BETWEEN start_date AND end_date) AS peak_date,
       peak_rise, w.level - coalesce(g.level, 0) AS cases, ongoing
FROM w LEFT JOIN g ON g.country IS NOT DISTINCT FROM w.country AND g.date = w.start_date - 1
"""


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days deaths trail cases in each country, and the share of cases that died after that delay."""
    return waves.death_lag(gap_free_country_daily(spark, data_dir))


CASE_DEATH_LAG = f"""
WITH g AS ({GAP_FREE_COUNTRY_DAILY}),
w AS (SELECT a.country, a.date, a.confirmed - b.confirmed AS cases, a.deaths - b.deaths AS deaths
      FROM g a JOIN g b ON a.country IS NOT DISTINCT FROM b.country AND b.date = a.date - 7),
l AS (SELECT d.country, CAST(d.date - c.date AS INTEGER) AS lag_days, corr(d.deaths, c.cases) AS correlation, count(*) AS pairs,
             CASE WHEN sum(c.cases) > 0 THEN CAST(100 * sum(d.deaths) AS DOUBLE) / sum(c.cases) END AS fatality_pct
      FROM w d JOIN w c ON d.country IS NOT DISTINCT FROM c.country AND c.date BETWEEN d.date - 40 AND d.date
      WHERE d.deaths IS NOT NULL AND c.cases IS NOT NULL GROUP BY 1, 2
      HAVING count(*) >= 60 AND min(d.deaths) < max(d.deaths) AND min(c.cases) < max(c.cases))
SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY country ORDER BY round(correlation, 9) DESC, lag_days) = 1
"""


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations and confirmed cases per map tile, day and zoom, in a layer of provinces and one of counties."""
    catalog = Catalog(spark, data_dir)
    place = ("date", "loaded_at", "lat", "lon", "confirmed")
    provinces = cleaning.reduce_province_daily(catalog.table("province_daily").select("country", "province", *place))
    counties = cleaning.reduce_county_daily(catalog.table("county_daily").select("uid", *place))
    layers = [rows.select(F.lit(name).alias("layer"), "date", "lat", "lon", "confirmed")
              for name, rows in (("province", provinces), ("county", counties))]
    return tiles.map_tiles(layers[0].unionByName(layers[1]))


MAP_TILES = f"""
WITH p AS (SELECT 'province' AS layer, date, lat, lon, confirmed FROM ({UPSERT_PROVINCE_DAILY})
           UNION ALL SELECT 'county', date, lat, lon, confirmed FROM ({UPSERT_COUNTY_DAILY})),
z AS (SELECT *, CAST(unnest(range(9)) AS INTEGER) AS zoom FROM p
      WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0))
SELECT layer, date, zoom,
       CAST(greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * (lon + 180) / 360))) AS INTEGER) AS x,
       CAST(greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2))) AS INTEGER) AS y,
       count(*) AS locations, CAST(sum(confirmed) AS BIGINT) AS confirmed, avg(lat) AS lat, avg(lon) AS lon
FROM z GROUP BY ALL
"""


def quarantine_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sort every daily report row into ``<table>/accepted`` or ``<table>/rejected`` and return the rejected ones.

    Accepted rows are written unchanged, rejected ones with the reasons against them.
    """
    catalog = Catalog(spark, data_dir)
    out = out_dir or work_dir(spark, "tables", "quarantine", uuid.uuid4().hex)
    rejected = []
    for name in ("country_daily", "province_daily", "county_daily"):
        reports = catalog.table(name)
        checked = screening.with_reasons(reports, catalog.table("country_latest").select("country"))
        sound = F.size("reasons") == 0
        write_parquet(checked.where(sound).drop("reasons"), f"{out}/{name}/accepted")
        write_parquet(checked.where(~sound), f"{out}/{name}/rejected")
        rows = read_parquet(spark, f"{out}/{name}/rejected", checked.schema)
        province = F.col("province") if name == "province_daily" else F.lit(None).cast("string")
        uid = F.col("uid") if name == "county_daily" else F.lit(None).cast("long")
        rejected.append(rows.select(F.lit(name).alias("table_name"), "country", province.alias("province"), uid.alias("uid"),
                                    "date", "confirmed", "deaths", "loaded_at", "reasons"))
    return reduce(DataFrame.unionByName, rejected)


_CHECKED = """
SELECT '{table}' AS table_name, country, {province} AS province, {uid} AS uid, date, confirmed, deaths, loaded_at,
       list_filter([CASE WHEN {cleaned} NOT IN (SELECT {cleaned} FROM country_latest WHERE country IS NOT NULL) OR country IS NULL
                         THEN 'unknown country' END,
                    CASE WHEN confirmed IS NULL THEN 'no count' END,
                    CASE WHEN confirmed < 0 OR deaths < 0 OR {recovered} < 0 THEN 'negative' END,
                    CASE WHEN coalesce(deaths, 0) + coalesce({recovered}, 0) > confirmed THEN 'too many' END,
                    CASE WHEN CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) < date THEN 'too early' END], lambda x: x IS NOT NULL) AS reasons
FROM {table}"""
QUARANTINE_REPORTS = "SELECT * FROM (" + " UNION ALL ".join(
    _CHECKED.format(table=table, province=province, uid=uid, recovered=recovered, cleaned=cleaned_name())
    for table, province, uid, recovered in (("country_daily", "NULL", "NULL", "recovered"), ("province_daily", "province", "NULL", "recovered"),
                                            ("county_daily", "NULL", "uid", "0"))) + ") WHERE len(reasons) > 0"


def country_daily_from_provinces(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the country series from province reports, for deliveries without country files.

    Writes three tables: ``countries`` (returned), ``world`` with its sums per date, and
    ``snapshot`` with each country's row of the last date.
    """
    out = out_dir or work_dir(spark, "tables", "from_provinces", uuid.uuid4().hex)
    reports = Catalog(spark, data_dir).table("province_daily").select("country", "province", "date", "loaded_at", *rollup.LEVELS, "who_region")
    reports = cleaning.fill_missing(reports.withColumn("country", alias_names(strip_all_whitespace("country"))), "province")
    latest = cleaning.latest_per_key(reports.drop("who_region"), ("country", "province", "date"))
    regions = reports.groupBy(F.col("country").alias("_country")).agg(F.max("who_region").alias("who_region"))
    series = rollup.with_flows(rollup.country_levels(latest))
    series = series.join(regions, F.col("country").eqNullSafe(F.col("_country")), "left").drop("_country")
    write_parquet(series, f"{out}/countries")
    countries = read_parquet(spark, f"{out}/countries", series.schema)
    counts = [c for c in series.columns if c not in ("date", "country", "who_region")]
    write_parquet(countries.groupBy("date").agg(*(F.sum(c).alias(c) for c in counts)), f"{out}/world")
    write_parquet(countries.where(F.col("date") == countries.agg(F.max("date")).scalar()), f"{out}/snapshot")
    return countries


_STRIPPED = r"regexp_replace(country, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')"
COUNTRY_DAILY_FROM_PROVINCES = f"""
WITH s AS (SELECT * REPLACE ({_STRIPPED} AS country, coalesce(province, 'Unknown') AS province) FROM province_daily),
a AS (SELECT * REPLACE ({cleaned_name()} AS country) FROM s),
r AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY country, province, date
      ORDER BY loaded_at DESC, confirmed DESC NULLS LAST, deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1),
l AS (SELECT country, province, CAST(unnest(generate_series(min(date), (SELECT max(date) FROM a), INTERVAL 1 DAY)) AS DATE) AS date
      FROM r GROUP BY country, province),
f AS (SELECT l.country, l.date, {", ".join(f"last_value(r.{c} IGNORE NULLS) OVER w AS {c}" for c in rollup.LEVELS)}
      FROM l LEFT JOIN r ON r.country IS NOT DISTINCT FROM l.country AND r.province = l.province AND r.date = l.date
      WINDOW w AS (PARTITION BY l.country, l.province ORDER BY l.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT country, date, {", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in rollup.LEVELS)} FROM f GROUP BY country, date),
g AS (SELECT country, max(who_region) AS who_region FROM a GROUP BY country)
SELECT c.date, c.country, c.confirmed, c.deaths, c.recovered, c.confirmed - c.deaths - c.recovered AS active,
       {", ".join(f"CASE WHEN row_number() OVER d = 1 THEN 0 ELSE c.{c} - lag(c.{c}) OVER d END AS {n}"
                  for n, c in (("new_cases", "confirmed"), ("new_deaths", "deaths"), ("new_recovered", "recovered")))}, g.who_region
FROM c JOIN g ON c.country IS NOT DISTINCT FROM g.country WINDOW d AS (PARTITION BY c.country ORDER BY c.date)
"""
