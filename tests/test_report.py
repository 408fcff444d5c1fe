"""The ETL's own cleaning rules (on rows made up for the test) and the report pipelines' written outputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from casetrends.plans import report
from casetrends.sources import Catalog, schemas
from casetrends.sources.csv import read_csv, spans_lines, write_csv
from tests.conftest import data_dir
from tests.rows import assert_same_rows

D = dt.date
T0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def test_etl_deduplicates_before_aliasing_and_does_not_strip(spark):
    rows = [(D(2020, 1, 1), "US", 5, 0, 0, 5, 5, 0, 0, "R", T0),
            (D(2020, 1, 1), "USA", 7, 0, 0, 7, 7, 0, 0, "R", T0),
            (D(2020, 1, 2), "US", 9, 0, 0, 9, 4, 0, 0, "R", T0),
            (D(2020, 1, 1), "US ", 1, 0, 0, 1, 1, 0, 0, "R", T0),
            (D(2020, 1, 1), "Burma", 2, 0, 0, 2, 2, 0, 0, "R", T0)]
    daily = spark.createDataFrame(rows, schemas.schema("country_daily"))
    latest = spark.createDataFrame(
        [("US", 10, 1, 2, 7, 0, 0, 0, 10.0, 20.0, 50.0, 8, 2, 25.0, "R"),
         ("Burma", 3, 0, 0, 3, 0, 0, 0, 0.0, 0.0, None, 3, 0, 0.0, "R")], schemas.schema("country_latest"))
    tables = report.etl_tables(daily, latest)
    trend = sorted((r.country, r.date, r.confirmed) for r in tables["daily_trend"].collect())
    assert trend == [("Burma", D(2020, 1, 1), 2), ("US ", D(2020, 1, 1), 1), ("USA", D(2020, 1, 1), 5),
                     ("USA", D(2020, 1, 1), 7), ("USA", D(2020, 1, 2), 9)]
    assert sorted(r.country for r in tables["top_countries"].collect()) == ["Burma", "USA"]
    assert [r.total_confirmed for r in tables["region_summary"].collect()] == [24]


def test_report_etl_writes_both_formats(spark, tmp_path):
    out = str(tmp_path / "etl")
    counts = {r.output_name: r.row_count for r in report.report_etl(spark, data_dir("sf0.001"), out).collect()}
    assert set(counts) == set(report.ETL_OUTPUTS)
    for name in report.ETL_OUTPUTS:
        assert os.path.exists(f"{out}/{name}/csv/_SUCCESS")
        assert os.path.exists(f"{out}/{name}/parquet/_SUCCESS")
        back = spark.read.parquet(f"{out}/{name}/parquet")
        assert back.count() == counts[name]
    tables = report.read_outputs(spark, out)
    assert {n: t.count() for n, t in tables.items()} == counts
    assert dict(tables["daily_trend"].dtypes)["prev_confirmed"] == "bigint"


def test_report_on_raw_csv_gives_the_same_tables(spark, tmp_path):
    typed = Catalog(spark, data_dir("odd"))
    for name in typed.names:
        # Raw exports have headers of their own and write infinity as "inf".
        doubles = [c for c, t in typed.table(name).dtypes if t == "double"]
        rows = typed.table(name).withColumns({c: F.when(F.col(c) == float("inf"), "inf").otherwise(F.col(c).cast("string")) for c in doubles})
        write_csv(rows.toDF(*schemas.source_schema(name).names), str(tmp_path / "raw" / name))
    outs = [str(tmp_path / kind) for kind in ("typed", "csv")]
    report.run_report(typed, outs[0])
    counts = {r.output_name: r.row_count for r in report.run_report(Catalog(spark, str(tmp_path / "raw"), fmt="csv"), outs[1]).collect()}
    names = [*report.FULL_REPORT_OUTPUTS, *(f"etl/{n}" for n in report.ETL_OUTPUTS)]
    for name in names:
        first, second = (spark.read.parquet(f"{out}/{name}/parquet") for out in outs)
        assert first.dtypes == second.dtypes
        assert_same_rows(second.collect(), first.collect(), name)
        assert counts[name.removeprefix("etl/")] == first.count()


def test_large_csv_files_are_split_unless_values_span_lines(spark, tmp_path):
    rows = spark.range(3000).selectExpr("id", "concat('a \"b\", ', id) AS name")
    write_csv(rows.coalesce(1), str(tmp_path / "plain"))
    write_csv(rows.union(spark.sql("SELECT 1L, 'x\ny'")).coalesce(1), str(tmp_path / "broken"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        for name, whole in (("plain", False), ("broken", True)):
            path = str(tmp_path / name)
            back = read_csv(spark, path, rows.schema)
            assert spans_lines(spark, path) == whole and (back.rdd.getNumPartitions() == 1) == whole
            assert back.count() == 3000 + whole and back.where("name LIKE 'a \"b\", %'").count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
