"""Properties checked on random small report tables, made up by hypothesis, against plain-Python models."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casetrends.operators import quality, timeseries
from casetrends.operators.cleaning import latest_per_key
from casetrends.plans.upsert import LatestRowTable
from pyspark.sql import types as T
from tests.rows import norm_rows

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("date", T.DateType()),
                       T.StructField("v", T.LongType()), T.StructField("loaded_at", T.TimestampType())])
T0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 50)),
              st.integers(0, 3)),
    min_size=1, max_size=30)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def to_rows(raw):
    return [(k, dt.date(2020, 1, 1) + dt.timedelta(days=d), v, T0 + dt.timedelta(hours=h)) for k, d, v, h in raw]


def model_latest(rows):
    best = {}
    for r in rows:
        key = (r[0], r[1])
        rank = (r[3], -1 if r[2] is None else 0, r[2] if r[2] is not None else 0)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return sorted(v[1] for v in best.values())


@SETTINGS
@given(rows_strategy)
def test_latest_per_key_matches_model(spark, raw):
    rows = to_rows(raw)
    got = latest_per_key(spark.createDataFrame(rows, SCHEMA), ("k", "date")).collect()
    assert norm_rows(got) == norm_rows(model_latest(rows))


@SETTINGS
@given(rows_strategy)
def test_increase_model(spark, raw):
    rows = model_latest(to_rows(raw))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.k, r.date): (r.prev_v, r.inc) for r in
           timeseries.daily_increase(df, ("k",), "v", name="inc").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        series = sorted(r for r in rows if r[0] == k)
        prev = None
        for i, r in enumerate(series):
            want[(k, r[1])] = (prev, 0 if prev is None else (None if r[2] is None else r[2] - prev))
            prev = r[2]
    assert got == want


@SETTINGS
@given(rows_strategy, st.integers(1, 4))
def test_merge_in_batches_equals_one_reduction(spark, tmp_path_factory, raw, n_batches):
    rows = to_rows(raw)
    table = LatestRowTable(spark, str(tmp_path_factory.mktemp("merge")), SCHEMA, ("k", "date"))
    for b in range(n_batches):
        part = rows[b::n_batches]
        if part:
            table.merge(spark.createDataFrame(part, SCHEMA), b)
            table.release(b)
    assert norm_rows(table.read().collect()) == norm_rows(model_latest(rows))


@SETTINGS
@given(rows_strategy)
def test_copy_audit_model(spark, raw):
    rows = to_rows(raw)
    r = quality.copy_audit(spark.createDataFrame(rows, SCHEMA), ("k", "date")).first()
    keys = {(x[0], x[1]) for x in rows}
    revised = sum(1 for key in keys if len({x for x in rows if (x[0], x[1]) == key}) > 1)
    assert (r.rows_before, r.rows_after, r.exact_copies, r.revised_keys) == (
        len(rows), len(keys), len(rows) - len(set(rows)), revised)
