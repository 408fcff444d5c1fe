"""Each job's rows equal its DuckDB statement over the same tables.

Runs at sf0.01 and on the small table copy with NULLs, repeats and revisions.
"""

from __future__ import annotations

import pytest

from casetrends.plans import jobs
from casetrends.plans.sql import BY_JOB
from tests.conftest import data_dir
from tests.rows import assert_same_rows, duck

# Pipelines that write several tables; compared on the small table copy below.
ELSEWHERE = {"report_etl", "upsert_country_daily", "upsert_county_daily", "upsert_province_daily"}

NAMES = sorted(n for n in BY_JOB if n not in ELSEWHERE)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    d = data_dir(folder)
    got = getattr(jobs, name)(spark, d).collect()
    want = duck(d).execute(BY_JOB[name]).fetchall()
    assert_same_rows(got, want, f"{name}@{folder}")


@pytest.mark.parametrize("name", ["report_etl", "upsert_country_daily", "upsert_county_daily",
                                  "upsert_province_daily"])
def test_pipeline_matches_sql(spark, name):
    d = data_dir("odd")
    got = getattr(jobs, name)(spark, d).collect()
    assert_same_rows(got, duck(d).execute(BY_JOB[name]).fetchall(), f"{name}@odd")
