"""Warehouse jobs: load the star schema from the lake export and gate it.

The warehouse is a database of the session catalog.  A build drops and
recreates its four tables, appends the three exported lake tables, derives
the date dimension from the loaded cases and runs both quality gates.  The
loaded data stays even when a gate then fails the run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.operators import datasets as D
from epilake.operators import quality as Q
from epilake.plans.lake import REFRESHED_TABLES, refresh_lake, run_concurrently
from epilake.session import read_feed, work_dir
from epilake.sinks import warehouse as W

# Warehouse table loaded from each exported lake table.
LOADED_FROM_EXPORT = {"cases": "covid_cases", "tests": "covid_tests", "populations": "populations"}

REPORT_SCHEMA = "check string, table_name string, value bigint, passed boolean"


def _year_row(check: str, passed: Column) -> Column:
    """One year check's own result; without any year it has not passed."""
    value = F.col(check).cast("bigint").alias("value")
    return F.struct(F.lit(check).alias("check"), value, F.coalesce(passed, F.lit(False)).alias("passed"))


def build_warehouse(spark: SparkSession, export_root: str, database: str) -> DataFrame:
    """Reset, load and gate the warehouse in ``database``.

    Returns the gate report (check, table_name, value, passed); raises
    :class:`~epilake.operators.quality.QualityCheckFailed` afterwards if a
    gate failed.  The report is a handful of rows, gathered on the Spark
    driver to decide whether to fail.
    """
    W.drop_tables(spark, database)
    W.create_tables(spark, database)
    def copy_one(lake_table: str) -> None:
        W.copy_parquet(spark, f"{export_root}/{lake_table}", database, LOADED_FROM_EXPORT[lake_table])

    run_concurrently(copy_one, REFRESHED_TABLES)
    cases = spark.table(f"`{database}`.`covid_cases`")
    W.insert_select(D.time_dimension(cases.select("date")), database, "time", W.table_columns("time"))
    tables = {t: spark.table(f"`{database}`.`{t}`") for t in W.WAREHOUSE_TABLES}
    counts = Q.check_row_count(tables).select(
        F.lit("row_count").alias("check"), "table_name", F.col("rows").alias("value"), "passed"
    )
    years = Q.check_year_range(tables["time"])
    year_rows = years.select(
        F.inline(
            F.array(
                _year_row("year_max", F.col("year_max") <= Q.YEAR_HIGH),
                _year_row("year_min", F.col("year_min") >= Q.YEAR_LOW),
            )
        )
    ).select("check", F.lit("time").alias("table_name"), "value", "passed")
    rows = counts.unionByName(year_rows).collect()
    report = spark.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)
    failed = [r for r in rows if not r["passed"]]
    if failed:
        first = failed[0]
        raise Q.QualityCheckFailed(
            f"check {first['check']} failed for {first['table_name']} (value {first['value']})"
        )
    return report


def warehouse_build(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Refresh the lake from the feeds, then build and gate a fresh warehouse."""
    root = work_dir(spark, "warehouse")
    refresh_lake(
        spark,
        read_feed(spark, feed_dir, "county_cases"),
        read_feed(spark, feed_dir, "state_codes"),
        read_feed(spark, feed_dir, "state_tests"),
        read_feed(spark, feed_dir, "county_population"),
        f"{root}/lake",
        f"{root}/export",
    )
    database = f"epilake_{uuid.uuid4().hex[:12]}"
    W.create_database(spark, database, f"{root}/warehouse")
    return build_warehouse(spark, f"{root}/export", database)


def _gate_tables(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    cases = D.load_cases(read_feed(spark, feed_dir, "county_cases"), read_feed(spark, feed_dir, "state_codes"))
    return {
        "covid_cases": cases,
        "covid_tests": D.load_tests(read_feed(spark, feed_dir, "state_tests")),
        "populations": D.load_populations(read_feed(spark, feed_dir, "county_population")),
        "time": D.time_dimension(cases.select("date")),
    }


GATE_TABLE_ORDER = ["covid_cases", "covid_tests", "populations", "time"]


def check_row_count(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row-count gate over the four loaded tables.

    The report (four rows) is computed once and gathered on the Spark
    driver; if a table failed, an error naming the first failing table in
    table order follows the report.
    """
    report = Q.check_row_count(_gate_tables(spark, feed_dir))
    rows = report.collect()
    frozen = spark.createDataFrame([tuple(r) for r in rows], "table_name string, rows bigint, passed boolean")
    Q.raise_on_row_count(frozen, GATE_TABLE_ORDER)
    return frozen


def check_year_range(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Year-range gate over the date dimension; raises after the report if it failed."""
    row = Q.check_year_range(_gate_tables(spark, feed_dir)["time"]).first()
    frozen = spark.createDataFrame([tuple(row)], "year_min int, year_max int, passed boolean")
    if not row["passed"]:
        Q.raise_on_year_range(frozen)
    return frozen


_LOADED_CASES = "(SELECT * FROM county_cases c JOIN state_codes s ON c.state = s.State)"
_CASE_DATES = (
    "(SELECT DISTINCT TRY_CAST(CASE WHEN regexp_matches(c.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN c.date END AS DATE) AS d FROM county_cases c JOIN state_codes s ON c.state = s.State)"
)

# SQL (DuckDB dialect) stating the rows of the row-count gate over the four loaded tables.
CHECK_ROW_COUNT_SQL = f"""
SELECT table_name, rows, rows >= 2 AS passed FROM (
  SELECT 'covid_cases' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {_LOADED_CASES}
  UNION ALL SELECT 'covid_tests', CAST(count(*) AS BIGINT) FROM state_tests
  UNION ALL SELECT 'populations', CAST(count(*) AS BIGINT) FROM county_population
  UNION ALL SELECT 'time', CAST(count(*) AS BIGINT) FROM {_CASE_DATES} WHERE d IS NOT NULL)
"""

# SQL (DuckDB dialect) stating the rows of the year-range gate over the date dimension.
CHECK_YEAR_RANGE_SQL = f"""
SELECT CAST(min(year(d)) AS INTEGER) AS year_min, CAST(max(year(d)) AS INTEGER) AS year_max,
       coalesce(max(year(d)) <= 2022 AND min(year(d)) >= 2019, false) AS passed
FROM {_CASE_DATES} WHERE d IS NOT NULL
"""

# SQL (DuckDB dialect) stating the rows of the warehouse build's gate report.
WAREHOUSE_BUILD_SQL = f"""
SELECT 'row_count' AS "check", table_name, rows AS value, passed FROM ({CHECK_ROW_COUNT_SQL})
UNION ALL SELECT 'year_max', 'time', CAST(year_max AS BIGINT), coalesce(year_max <= 2022, false) FROM ({CHECK_YEAR_RANGE_SQL})
UNION ALL SELECT 'year_min', 'time', CAST(year_min AS BIGINT), coalesce(year_min >= 2019, false) FROM ({CHECK_YEAR_RANGE_SQL})
"""
