"""Lake jobs: rebuild the tables the warehouse loads, and keep all eight
feeds' tables in sync.

A lake is a root folder with one Parquet table per dataset.  Tables are only
ever replaced by a staged swap, so a stopped or failed run leaves each table
wholly old or wholly new.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.operators import datasets as D
from epilake.session import read_feed, work_dir
from epilake.sinks.lake import (
    AmbiguousMerge,
    export_parquet,
    merge_upsert,
    replace_table,
    write_if_absent,
    write_overwrite,
    write_overwrite_schema,
)
from epilake.sources.lake import table_exists
from epilake.streaming.cases import newest_per_key

T = TypeVar("T")

# Lake column -> warehouse column, in warehouse order, for each exported table.
EXPORT_COLUMNS = {
    "cases": {c: c for c in ["date", "county", "state_full", "fips", "cases", "deaths", "code"]},
    "tests": {
        "date": "date",
        "state": "state_full",
        "positive": "positive",
        "negative": "negative",
        "death": "death",
        "total": "total",
        "hash": "hash",
        "dateChecked": "dateChecked",
        "totalTestResults": "totalTestResults",
        "fips": "fips",
        "deathIncrease": "deathIncrease",
        "hospitalizedIncrease": "hospitalizedIncrease",
        "negativeIncrease": "negativeIncrease",
        "positiveIncrease": "positiveIncrease",
        "totalTestResultsIncrease": "totalTestResultsIncrease",
        "hospitalized": "hospitalized",
        "pending": "pending",
    },
    "populations": {
        "Id": "Id",
        "Id2": "Id2",
        "County": "County",
        "State": "state",
        "pop_estimate_2018": "pop_estimate_2018",
        "fips": "fips",
    },
}

REFRESHED_TABLES = ["cases", "tests", "populations"]


def run_concurrently(task: Callable[[str], T], names: list[str]) -> list[T]:
    """Run one task per table from separate threads; results keep ``names``' order.

    Each task submits its own Spark jobs, which the scheduler runs side by
    side, so small tables do not leave the cluster idle while a large one
    loads.  The first failure is raised once every task has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        futures = [pool.submit(task, name) for name in names]
        return [f.result() for f in futures]


def refresh_lake(
    spark: SparkSession,
    cases: DataFrame,
    states: DataFrame,
    tests: DataFrame,
    populations: DataFrame,
    lake_root: str,
    export_root: str,
    partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild cases, tests and populations and export them for bulk loading.

    Cases and tests are overwritten keeping the table's schema; populations
    replace theirs.  Each table is then exported as plain Parquet in its
    warehouse column order under ``export_root``.  Returns one row per table
    with the rows written, counted from the written files.

    ``partitions`` names a partition column for tables created by this run
    (for example ``{"cases": "date"}``); an existing table keeps the
    partitioning it has.
    """
    loads = {
        "cases": (D.load_cases(cases, states), write_overwrite),
        "tests": (D.load_tests(tests), write_overwrite),
        "populations": (D.load_populations(populations), write_overwrite_schema),
    }

    def refresh_one(name: str) -> tuple[str, int]:
        rows, write = loads[name]
        path = f"{lake_root}/{name}"
        part = (partitions or {}).get(name)
        if part and (write is write_overwrite_schema or not table_exists(spark, path)):
            replace_table(rows, path, partition_by=[part])
        else:
            write(rows, path)
        export_parquet(spark, path, f"{export_root}/{name}", EXPORT_COLUMNS[name])
        return name, spark.read.parquet(path).count()

    counts = run_concurrently(refresh_one, list(loads))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def lake_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebuild the lake tables the warehouse loads, under a fresh root."""
    root = work_dir(spark, "lake-refresh")
    return refresh_lake(
        spark,
        read_feed(spark, feed_dir, "county_cases"),
        read_feed(spark, feed_dir, "state_codes"),
        read_feed(spark, feed_dir, "state_tests"),
        read_feed(spark, feed_dir, "county_population"),
        f"{root}/lake",
        f"{root}/export",
    )


# Upsert keys of each lake dataset; datasets without keys are overwritten.
SYNC_KEYS: dict[str, list[str] | None] = {
    "cases": ["date", "state_full", "county"],
    "tests": ["date", "fips"],
    "predictions": ["countyfips", "predicted_date"],
    "populations": ["fips"],
    "poverty": ["fips"],
    "education": ["fips"],
    "polls": None,
    "demographics": None,
}


ON_EXISTS = ("auto", "skip", "overwrite", "upsert")


# A partitioning by a key column for the time-keyed datasets, so a later
# upsert rewrites only the days its delivery touches.  Worth it when the
# tables are large; small tables are faster to keep in one folder.
DATE_PARTITIONS = {"cases": "date", "tests": "date", "predictions": "predicted_date"}


def without_repeats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows without exact repeats; of rows with ``ingested_at``, the current ones.

    A restated key keeps its latest delivery, with ties broken by the
    greatest cases and deaths, as in the current-revision table.
    """
    if "ingested_at" not in rows.columns:
        return rows.distinct()
    return newest_per_key(rows, keys, rows.columns)


def sync_feeds(
    feeds: Mapping[str, Callable[[], DataFrame]],
    root: str,
    spark: SparkSession,
    on_exists: str = "auto",
    partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create, upsert or overwrite one lake table per dataset under ``root``.

    ``feeds`` maps a dataset name to a function giving its loaded rows.
    Rows with a NULL key column are rejected.  A missing table is created,
    partitioned by the column ``partitions`` names for its dataset, if any
    (for example :data:`DATE_PARTITIONS`); upserts into a table partitioned
    by a key column rewrite only the partitions they touch.
    For an existing table ``on_exists`` decides: ``'auto'`` upserts keyed
    tables and overwrites unkeyed ones, ``'skip'`` leaves it, ``'overwrite'``
    replaces its rows keeping its schema, and ``'upsert'`` merges on the
    dataset's keys (an unkeyed dataset is overwritten).  A new table keeps
    the feed's repeated rows; before an upsert they are reduced with
    :func:`without_repeats`.  An upsert that is still ambiguous fails that
    table only and leaves it unchanged.  Returns dataset, action and the
    loaded rows with whole keys (0 if nothing was written).
    """
    if on_exists not in ON_EXISTS:
        raise ValueError(f"on_exists must be one of {ON_EXISTS}")

    def sync_one(name: str) -> tuple[str, str, int]:
        keys = SYNC_KEYS.get(name)
        rows = feeds[name]()
        if keys:
            rows = rows.where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
        path = f"{root}/{name}"
        part = (partitions or {}).get(name)
        if write_if_absent(rows, path, partition_by=[part] if part else None):
            return name, "created", spark.read.parquet(path).count()
        if on_exists == "skip":
            return name, "skipped", 0
        if keys and on_exists in ("auto", "upsert"):
            try:
                merge_upsert(spark, path, without_repeats(rows, keys), keys)
            except AmbiguousMerge:
                return name, "failed", 0
            return name, "upserted", rows.count()
        write_overwrite(rows, path)
        return name, "overwritten", spark.read.parquet(path).count()

    report = run_concurrently(sync_one, list(feeds))
    return spark.createDataFrame(report, "dataset string, action string, rows bigint")


def sync_lake(
    spark: SparkSession,
    feed_dir: str,
    root: str,
    on_exists: str = "auto",
    partitions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load all eight feeds into the lake at ``root`` (see :func:`sync_feeds`)."""
    states = read_feed(spark, feed_dir, "state_codes")
    feeds = {
        "cases": lambda: D.load_cases(read_feed(spark, feed_dir, "county_cases"), states),
        "tests": lambda: D.load_tests(read_feed(spark, feed_dir, "state_tests")),
        "predictions": lambda: D.load_predictions(read_feed(spark, feed_dir, "county_forecasts")),
        "populations": lambda: D.load_populations(read_feed(spark, feed_dir, "county_population")),
        "poverty": lambda: D.load_poverty(read_feed(spark, feed_dir, "poverty_estimates")),
        "education": lambda: D.load_education(read_feed(spark, feed_dir, "education_levels")),
        "polls": lambda: D.load_polls(read_feed(spark, feed_dir, "poll_answers")),
        "demographics": lambda: D.load_demographics(read_feed(spark, feed_dir, "county_demographics")),
    }
    return sync_feeds(feeds, root, spark, on_exists, partitions)


def lake_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all eight feeds into a fresh lake root."""
    return sync_lake(spark, feed_dir, work_dir(spark, "lake-sync"))


# SQL (DuckDB dialect) stating the rows of the lake refresh report: rows written per lake table.
LAKE_REFRESH_SQL = """
SELECT 'cases' AS table_name, CAST(count(*) AS BIGINT) AS rows
FROM county_cases c JOIN state_codes s ON c.state = s.State
UNION ALL SELECT 'tests', CAST(count(*) AS BIGINT) FROM state_tests
UNION ALL SELECT 'populations', CAST(count(*) AS BIGINT) FROM county_population
"""

_FIPS5 = "CASE WHEN regexp_matches(regexp_replace(CAST({x} AS VARCHAR), '^\\s+|\\s+$', '', 'g'), '^[0-9]{{1,{w}}}(\\.0*)?$') THEN 1 END"
_ISO = "TRY_CAST(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN {x} END AS DATE)"
_COMPACT = (
    "CASE WHEN regexp_matches(CAST({x} AS VARCHAR), '^[0-9]{{8}}$') THEN TRY_CAST(substr(CAST({x} AS VARCHAR), 1, 4) "
    "|| '-' || substr(CAST({x} AS VARCHAR), 5, 2) || '-' || substr(CAST({x} AS VARCHAR), 7, 2) AS DATE) END"
)

# SQL (DuckDB dialect) stating the rows of a first sync into an empty lake root: every table created
# with the rows whose key columns are all present.
LAKE_SYNC_SQL = f"""
SELECT 'cases' AS dataset, 'created' AS action, CAST(count(*) AS BIGINT) AS rows
FROM county_cases c JOIN state_codes s ON c.state = s.State
WHERE {_ISO.format(x='c.date')} IS NOT NULL AND c.county IS NOT NULL
UNION ALL SELECT 'tests', 'created', CAST(count(*) AS BIGINT) FROM state_tests
  WHERE {_COMPACT.format(x='date')} IS NOT NULL AND {_FIPS5.format(x='fips', w=2)} IS NOT NULL
UNION ALL SELECT 'predictions', 'created', CAST(count(*) AS BIGINT) FROM county_forecasts
  WHERE {_FIPS5.format(x='countyfips', w=5)} IS NOT NULL AND {_ISO.format(x='predicted_date')} IS NOT NULL
UNION ALL SELECT 'populations', 'created', CAST(count(*) AS BIGINT) FROM county_population
  WHERE {_FIPS5.format(x='Id2', w=5)} IS NOT NULL
UNION ALL SELECT 'poverty', 'created', CAST(count(*) AS BIGINT) FROM poverty_estimates
  WHERE {_FIPS5.format(x='FIPStxt', w=5)} IS NOT NULL
UNION ALL SELECT 'education', 'created', CAST(count(*) AS BIGINT) FROM education_levels
  WHERE {_FIPS5.format(x='FIPS_Code', w=5)} IS NOT NULL
UNION ALL SELECT 'polls', 'created', CAST(count(*) AS BIGINT) FROM poll_answers
UNION ALL SELECT 'demographics', 'created', CAST(count(*) AS BIGINT) FROM county_demographics
"""
