"""The merge table: batch order does not matter, re-merging is a no-op, retries are exact."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from casetrends.operators.cleaning import reduce_country_daily, reduce_county_daily
from casetrends.plans import jobs
from casetrends.sources import Catalog, schemas
from casetrends.plans.upsert import country_table, county_table
from tests.rows import norm_rows


def same(a, b) -> bool:
    return norm_rows(a.collect()) == norm_rows(b.collect())


def test_batches_in_any_order_give_latest_rows(spark, odd, tmp_path):
    src = Catalog(spark, odd).table("country_daily")
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=7)
    forward = country_table(spark, str(tmp_path / "fwd"))
    backward = country_table(spark, str(tmp_path / "bwd"))
    for i, p in enumerate(parts):
        forward.merge(p, i)
        forward.release(i)
    for i, p in enumerate(reversed(parts)):
        backward.merge(p, i)
        backward.release(i)
    want = reduce_country_daily(src)
    assert same(forward.read(), want)
    assert same(backward.read(), want)


def test_re_merging_changes_nothing(spark, sf0001, tmp_path):
    src = Catalog(spark, sf0001).table("county_daily")
    table = county_table(spark, str(tmp_path / "t"))
    changes = table.merge(src, 1)
    assert changes.where(F.col("sign") == 1).count() == src.select("uid", "date").distinct().count()
    table.release(1)
    assert table.merge(src, 1) is None
    again = table.merge(src, 2)
    assert again.count() == 0
    table.release(2)
    assert same(table.read(), reduce_county_daily(src))
    assert [r.batch_id for r in table.loads().orderBy("batch_id").collect()] == [1, 2]


def test_later_row_replaces_and_earlier_never_does(spark, tmp_path):
    t0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    s = schemas.schema("country_daily")

    def row(confirmed, loaded, country="US"):
        return (dt.date(2020, 3, 1), country, confirmed, None, None, None, None, None, None, "R", loaded)

    table = country_table(spark, str(tmp_path / "t"))
    table.merge(spark.createDataFrame([row(5, t0 + dt.timedelta(days=2))], s), 1)
    table.release(1)
    ch = table.merge(spark.createDataFrame([row(9, t0, " USA")], s), 2)
    assert ch.count() == 0
    table.release(2)
    ch = table.merge(spark.createDataFrame([row(None, t0 + dt.timedelta(days=3), "USA\t")], s), 3)
    assert sorted((r.sign, r.confirmed) for r in ch.collect()) == [(-1, 5), (1, None)]
    table.release(3)
    assert [(r.country, r.confirmed) for r in table.read().collect()] == [("USA", None)]


def test_retry_after_commit_reuses_staged_changes(spark, sf0001, tmp_path):
    src = Catalog(spark, sf0001).table("country_daily")
    table = country_table(spark, str(tmp_path / "t"))
    first = table.merge(src, 5).count()
    # The run stops before releasing the batch: a retry gets the same change set back.
    assert table.pending_batches() == [5]
    assert table.merge(src, 5).count() == first
    table.release(5)
    assert table.pending_batches() == []


def test_upsert_jobs_equal_reduced_tables(spark, odd, tmp_path):
    got = jobs.upsert_country_daily(spark, odd, str(tmp_path / "c"))
    assert same(got, reduce_country_daily(Catalog(spark, odd).table("country_daily")))


def test_load_slices_cover_every_row_in_any_session_time_zone(spark, sf0001):
    src = Catalog(spark, sf0001).table("country_daily")
    total = src.count()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            slices = jobs.load_slices(src)
            assert sum(src.where(cond).count() for cond in slices) == total
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_merging_again_changes_nothing_and_grown_loads_arrive(spark, sf0001, tmp_path):
    src = Catalog(spark, sf0001).table("country_daily")
    last_day = src.agg(F.max("loaded_at")).first()[0]
    table = country_table(spark, str(tmp_path / "t"))
    jobs.merge_in_load_slices(table, src.where(F.col("loaded_at") < F.lit(last_day)))
    jobs.merge_in_load_slices(table, src)
    jobs.merge_in_load_slices(table, src)
    assert same(table.read(), reduce_country_daily(src))


def test_loads_of_equal_size_and_time_all_arrive(spark, sf0001, tmp_path):
    # Loads are often stamped with one time per run; they must not be taken for each other.
    src = Catalog(spark, sf0001).table("country_daily").withColumn("loaded_at", F.lit(dt.datetime(2021, 7, 1)))
    days = [r.date for r in src.select("date").distinct().orderBy("date").limit(3).collect()]
    table = country_table(spark, str(tmp_path / "t"))
    for day in days:
        jobs.merge_in_load_slices(table, src.where(F.col("date") == F.lit(day)).limit(2))
    assert table.read().select("date").distinct().count() == 3


def test_merge_reads_only_the_months_of_its_batch(spark, sf0001, tmp_path):
    src = Catalog(spark, sf0001).table("country_daily")
    table = country_table(spark, str(tmp_path / "t"))
    table.merge(src, 1)
    month = table.stored_in([dt.date(2021, 3, 1)])
    assert {r.part_month for r in month.select("part_month").distinct().collect()} == {dt.date(2021, 3, 1)}
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan


def test_staged_but_uncommitted_batch_commits_on_retry(spark, sf0001, tmp_path):
    src = Catalog(spark, sf0001).table("county_daily")
    table = county_table(spark, str(tmp_path / "t"))
    # The run stops after staging, before the table is touched.
    table._stage(src, 9)
    assert table.read().count() == 0 and not table.is_merged(9)
    table.merge(src, 9)
    table.release(9)
    assert same(table.read(), reduce_county_daily(src))


def test_totals_apply_each_batch_once(spark, tmp_path):
    from pyspark.sql import types as T

    from casetrends.streaming.totals import DeltaTotals
    totals = DeltaTotals(spark, str(tmp_path / "totals"), [("k", T.StringType())], ["v"])
    first = spark.createDataFrame([(1, "a", 5), (1, "a", None), (1, None, 2)], "sign int, k string, v long")
    totals.apply(first, 1)
    totals.apply(first, 1)
    second = spark.createDataFrame([(-1, "a", 5), (1, "b", None)], "sign int, k string, v long")
    totals.apply(second, 2)
    got = {r.k: (r.rows, r.v) for r in totals.read(count_as="rows").collect()}
    assert got == {"a": (1, None), None: (1, 2), "b": (1, None)}


def test_table_without_change_sets_merges_the_same(spark, odd, tmp_path):
    src = Catalog(spark, odd).table("province_daily")
    from casetrends.operators.cleaning import reduce_province_daily
    from casetrends.plans.upsert import province_table
    table = province_table(spark, str(tmp_path / "t"), track_changes=False)
    for i, part in enumerate(src.randomSplit([1.0, 1.0], seed=3)):
        assert table.merge(part, i) is None
        table.release(i)
    assert table.merge(src, 0) is None
    assert same(table.read(), reduce_province_daily(src))
    assert table.loads().count() == 2


def test_an_interrupted_commit_is_completed_by_the_next_merge(spark, sf0001, tmp_path):
    src = Catalog(spark, sf0001).table("country_daily")
    halves = src.randomSplit([1.0, 1.0], seed=5)
    table = country_table(spark, str(tmp_path / "t"))
    table.merge(halves[0], 1)
    table.release(1)
    # The run stops while months are replaced: some are gone, and the load is not retried under its id.
    table._stage(halves[1], 2)
    for month in sorted((tmp_path / "t" / "country_daily" / "data").glob("part_month=*"))[:5]:
        shutil.rmtree(month)
    country_table(spark, str(tmp_path / "t")).merge(halves[0].limit(1), 3)
    assert same(table.read(), reduce_country_daily(src))
    assert sorted(r.batch_id for r in table.loads().collect()) == [1, 2, 3]


def test_months_are_written_as_few_files(spark, sf0001, tmp_path):
    src = Catalog(spark, sf0001).table("county_daily")
    table = county_table(spark, str(tmp_path / "t"), track_changes=False)
    table.merge(src.repartition(16), 1)
    months = list((tmp_path / "t" / "county_daily" / "data").glob("part_month=*"))
    assert months and all(len(list(m.glob("*.parquet"))) <= 2 for m in months)


def test_a_merge_stages_each_row_once(spark, sf0001, tmp_path):
    src = Catalog(spark, sf0001).table("county_daily")
    table = county_table(spark, str(tmp_path / "t"))
    changes = table.merge(src, 1)
    staged = list((tmp_path / "t" / "county_daily" / "staging" / "1").rglob("*.parquet"))
    rows = sum(pq.read_metadata(f).num_rows for f in staged)
    assert rows == changes.count() + 1  # and the entry of the load log


def test_a_first_merge_moves_rows_in_few_steps(spark, sf0001, tmp_path):
    src = Catalog(spark, sf0001).table("county_daily")
    spark.sparkContext.setJobGroup("first merge", "")
    try:
        county_table(spark, str(tmp_path / "t"), track_changes=False).merge(src, 1)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("first merge") for s in tracker.getJobInfo(job).stageIds}
    run = [s for s in stages if (info := tracker.getStageInfo(s)) and info.numCompletedTasks]
    # By key, by month, the staged rows and the table's; the load log is written twice.
    assert len(run) <= 6
