"""Declared schemas of the six report inputs.

Every table is read under a declared ``StructType``: no schema inference, so a
load never scans data just to learn types, and integer counts stay ``bigint``
(populations above 2^31 and products such as ``confirmed * 100`` must not
overflow). Each field also carries the header the raw CSV export uses, so the
CSV reader can map those headers to snake_case names once, at load.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
DT = T.DateType()
TS = T.TimestampType()

# (snake_case name, Spark type, header in the raw CSV export), in file column order.
# Headers are the column titles of the public source files these tables come from.
TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType, str]]] = {
    "country_daily": [
        ("date", DT, "Date"),
        ("country", S, "Country/Region"),
        ("confirmed", L, "Confirmed"),
        ("deaths", L, "Deaths"),
        ("recovered", L, "Recovered"),
        ("active", L, "Active"),
        ("new_cases", L, "New cases"),
        ("new_deaths", L, "New deaths"),
        ("new_recovered", L, "New recovered"),
        ("who_region", S, "WHO Region"),
        ("loaded_at", TS, "Loaded at"),
    ],
    "province_daily": [
        ("province", S, "Province/State"),
        ("country", S, "Country/Region"),
        ("lat", D, "Lat"),
        ("lon", D, "Long"),
        ("date", DT, "Date"),
        ("confirmed", L, "Confirmed"),
        ("deaths", L, "Deaths"),
        ("recovered", L, "Recovered"),
        ("active", L, "Active"),
        ("who_region", S, "WHO Region"),
        ("loaded_at", TS, "Loaded at"),
    ],
    "county_daily": [
        ("uid", L, "UID"),
        ("iso2", S, "iso2"),
        ("iso3", S, "iso3"),
        ("code3", I, "code3"),
        ("fips", D, "FIPS"),
        ("county", S, "Admin2"),
        ("state", S, "Province_State"),
        ("country", S, "Country_Region"),
        ("lat", D, "Lat"),
        ("lon", D, "Long_"),
        ("combined_key", S, "Combined_Key"),
        ("date", DT, "Date"),
        ("confirmed", L, "Confirmed"),
        ("deaths", L, "Deaths"),
        ("loaded_at", TS, "Loaded at"),
    ],
    "country_latest": [
        ("country", S, "Country/Region"),
        ("confirmed", L, "Confirmed"),
        ("deaths", L, "Deaths"),
        ("recovered", L, "Recovered"),
        ("active", L, "Active"),
        ("new_cases", L, "New cases"),
        ("new_deaths", L, "New deaths"),
        ("new_recovered", L, "New recovered"),
        ("deaths_per_100_cases", D, "Deaths / 100 Cases"),
        ("recovered_per_100_cases", D, "Recovered / 100 Cases"),
        ("deaths_per_100_recovered", D, "Deaths / 100 Recovered"),
        ("confirmed_last_week", L, "Confirmed last week"),
        ("week_change", L, "1 week change"),
        ("week_pct_increase", D, "1 week % increase"),
        ("who_region", S, "WHO Region"),
    ],
    "country_stats": [
        ("country", S, "Country/Region"),
        ("continent", S, "Continent"),
        ("population", L, "Population"),
        ("total_cases", L, "TotalCases"),
        ("new_cases", L, "NewCases"),
        ("total_deaths", L, "TotalDeaths"),
        ("new_deaths", L, "NewDeaths"),
        ("total_recovered", L, "TotalRecovered"),
        ("new_recovered", L, "NewRecovered"),
        ("active_cases", L, "ActiveCases"),
        ("serious_critical", L, "Serious,Critical"),
        ("cases_per_million", L, "Tot Cases/1M pop"),
        ("deaths_per_million", D, "Deaths/1M pop"),
        ("total_tests", L, "TotalTests"),
        ("tests_per_million", L, "Tests/1M pop"),
        ("who_region", S, "WHO Region"),
    ],
    "global_daily": [
        ("date", DT, "Date"),
        ("confirmed", L, "Confirmed"),
        ("deaths", L, "Deaths"),
        ("recovered", L, "Recovered"),
        ("active", L, "Active"),
        ("new_cases", L, "New cases"),
        ("new_deaths", L, "New deaths"),
        ("new_recovered", L, "New recovered"),
        ("deaths_per_100_cases", D, "Deaths / 100 Cases"),
        ("recovered_per_100_cases", D, "Recovered / 100 Cases"),
        ("deaths_per_100_recovered", D, "Deaths / 100 Recovered"),
        ("n_countries", L, "No. of countries"),
    ],
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_COLUMNS)


def _check(name: str) -> list[tuple[str, T.DataType, str]]:
    try:
        return TABLE_COLUMNS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; registered tables: {', '.join(TABLE_NAMES)}") from None


def schema(name: str) -> T.StructType:
    """The declared schema of ``name``, with snake_case column names."""
    return T.StructType([T.StructField(c, t, True) for c, t, _ in _check(name)])


def source_schema(name: str) -> T.StructType:
    """The declared schema of ``name`` under the raw CSV export's headers."""
    return T.StructType([T.StructField(h, t, True) for _, t, h in _check(name)])


def columns(name: str) -> list[str]:
    return [c for c, _, _ in _check(name)]


def source_headers(name: str) -> list[str]:
    return [h for _, _, h in _check(name)]
