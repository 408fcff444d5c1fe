"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from casetrends.session import RECOMMENDED_CONF, WORK_DIR_KEY


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = str(tmp_path_factory.mktemp("casetrends-work"))
    b = SparkSession.builder.master("local[*]").appName("casetrends-tests")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    session = (b.config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
               .config(WORK_DIR_KEY, work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
