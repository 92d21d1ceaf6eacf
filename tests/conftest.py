"""Shared fixtures: one local Spark session, feed folders and a DuckDB
connection over the same feed files for expected-result SQL."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

FEED_TABLES = [
    "state_codes",
    "county_cases",
    "case_corrections",
    "state_tests",
    "county_population",
    "county_forecasts",
    "poverty_estimates",
    "education_levels",
    "county_demographics",
    "poll_answers",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("epilake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="epilake-test-checkpoint-"))
    yield session


@pytest.fixture(scope="session")
def feeds() -> str:
    """The sf0.01 feed folder."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_feeds() -> str:
    """The sf0.001 feed folder."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_feeds() -> str:
    """A small copy of the feeds with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(feed_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def scratch_dir():
    """A fresh local folder for files a test writes."""
    return tempfile.mkdtemp(prefix="epilake-test-")
