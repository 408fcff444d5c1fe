"""Readers and sinks: exact round trips, header checks, the catalog."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrends.plans import jobs
from casetrends.sources import Catalog, schemas
from casetrends.sources.csv import read_csv, read_csv_output, read_csv_table, write_csv
from tests.rows import norm_rows

TS = dt.datetime(2020, 5, 1, 13, 2, 3, 123456, tzinfo=dt.timezone.utc)


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("x", T.DoubleType()), T.StructField("t", T.TimestampType()),
                           T.StructField("d", T.DateType())])
    # Made-up values chosen to stress quoting, white space and special numbers.
    rows = [("  a b \t", 2**40, float("inf"), TS, dt.date(2020, 1, 1)), ("", None, None, None, None),
            (None, -1, float("-inf"), TS, None), ("x\ny\r\nz", 3, float("nan"), TS, None),
            ('q"uo,te\\', 4, 1.5e-300, TS, None), ("nb ", 5, 0.1, TS, None), ("\t", 6, -0.0, TS, None)]
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "csv")
    write_csv(df, out)
    write_csv(df, out)
    assert norm_rows(read_csv_output(spark, out, schema).collect()) == norm_rows(rows)


def test_csv_header_must_match(spark, tmp_path):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    out = str(tmp_path / "csv")
    write_csv(df, out)
    with pytest.raises(Exception):
        read_csv(spark, out, T.StructType([T.StructField("a", T.LongType())])).collect()
    with pytest.raises(Exception):
        read_csv(spark, out, T.StructType([T.StructField("a", T.LongType()),
                                           T.StructField("c", T.LongType())])).collect()


def test_raw_export_headers_map_to_snake_case(spark, tmp_path):
    # A made-up raw export with the source's headers, inf and an empty field.
    path = tmp_path / "latest.csv"
    headers = schemas.source_headers("country_latest")
    header_line = ",".join(f'"{h}"' if "," in h else h for h in headers)
    row = ["Brunei ", "10", "1", "0", "9", "", "0", "0", "10.0", "0.0", "inf", "8", "2", "-25.5", "West"]
    path.write_text(header_line + "\n" + ",".join(row) + "\n")
    got = read_csv_table(spark, str(path), "country_latest").first()
    assert got.country == "Brunei "
    assert got.new_cases is None
    assert got.deaths_per_100_recovered == float("inf")
    assert got.week_pct_increase == -25.5
    assert read_csv_table(spark, str(path), "country_latest").schema == schemas.schema("country_latest")


def test_catalog_rejects_unknown_names(spark, sf0001):
    cat = Catalog(spark, sf0001)
    with pytest.raises(KeyError):
        cat.table("not_a_table")
    with pytest.raises(KeyError):
        Catalog(spark, sf0001, paths={"nope": "/x"})


def test_catalog_summary(spark, sf0001):
    rows = {r.table_name: (r.row_count, r.column_count) for r in Catalog(spark, sf0001).summary().collect()}
    assert set(rows) == set(schemas.TABLE_NAMES)
    assert rows["country_daily"][1] == 11 and rows["county_daily"][1] == 15


def test_csv_sink_replaces_and_round_trips(spark, sf0001, tmp_path):
    out = str(tmp_path / "sink")
    jobs.csv_sink(spark, sf0001, out)
    back = jobs.csv_sink(spark, sf0001, out)
    src = Catalog(spark, sf0001).table("country_daily")
    assert norm_rows(back.collect()) == norm_rows(src.collect())
    assert sum(f.endswith(".csv") for f in os.listdir(out)) >= 1


def test_parquet_sink_keeps_types(spark, sf0001, tmp_path):
    out = str(tmp_path / "pq")
    jobs.parquet_sink(spark, sf0001, out)
    back = jobs.parquet_sink(spark, sf0001, out)
    src = Catalog(spark, sf0001).table("county_daily")
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_clean_country_daily_is_idempotent(spark, sf0001, tmp_path):
    out = jobs.clean_country_daily(spark, sf0001, str(tmp_path / "clean"))
    assert out.groupBy("country", "date").count().where(F.col("count") > 1).count() == 0
    from casetrends.operators.cleaning import latest_per_key
    again = latest_per_key(out, ("country", "date"))
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


def test_alias_then_strip_is_not_idempotent(spark):
    # Stripping can expose an alias, so a second cleaning pass can rename again.
    from casetrends.operators.cleaning import clean_names
    df = spark.createDataFrame([(" US",)], "country string")
    once = clean_names(df)
    assert once.first().country == "US"
    assert clean_names(once).first().country == "USA"


def test_raw_export_with_missing_or_extra_column_fails(spark, tmp_path):
    # Made-up exports: one drops the last header, one adds a header the table lacks.
    headers = schemas.source_headers("global_daily")
    row = ["2020-01-22", "1", "0", "0", "1", "0", "0", "0", "0.0", "0.0", "0.0", "1"]
    missing = tmp_path / "missing.csv"
    missing.write_text(",".join(headers[:-1]) + "\n" + ",".join(row[:-1]) + "\n")
    extra = tmp_path / "extra.csv"
    extra.write_text(",".join(headers + ["Extra"]) + "\n" + ",".join(row + ["x"]) + "\n")
    for path in (missing, extra):
        with pytest.raises(Exception):
            read_csv_table(spark, str(path), "global_daily").collect()
    good = tmp_path / "good.csv"
    good.write_text(",".join(headers) + "\n" + ",".join(row) + "\n")
    assert read_csv_table(spark, str(good), "global_daily").first().n_countries == 1


def test_a_second_run_leaves_the_first_result_readable(spark, sf0001, odd):
    from casetrends.plans import jobs

    for job in (jobs.clean_country_daily, jobs.csv_sink, jobs.parquet_sink):
        first = job(spark, sf0001)
        rows = first.count()
        job(spark, odd)
        assert first.count() == rows
