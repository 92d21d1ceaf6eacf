"""Jobs that exercise the relational helpers on the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions import fips_string, parse_iso_date, year_of
from epilake.operators import relational as Rel
from epilake.plans.datasets import fips_sql
from epilake.session import read_feed

# Feeds counted by the row-count job, in report order.
COUNTED_FEEDS = [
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

# Sort order that makes a preview of the cases feed repeatable.
PREVIEW_ORDER = ["ingested_at", "date", "state", "county", "fips", "cases", "deaths"]


def select_columns_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The lookup's code and state name, matched without case."""
    return Rel.select_columns(read_feed(spark, feed_dir, "state_codes"), ["code", "STATE"])


def rename_columns_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """County populations with the estimate renamed; an absent name is ignored."""
    return Rel.rename_columns(
        read_feed(spark, feed_dir, "county_population"),
        {"Population_Estimate_2018": "pop_estimate_2018", "Population_Estimate_2019": "pop_estimate_2019"},
    )


def drop_columns_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Forecasts without the severity column; an absent name is ignored."""
    return Rel.drop_columns(read_feed(spark, feed_dir, "county_forecasts"), ["SEVERITY_COUNTY_5_DAY", "model_run"])


def derive_columns_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cases with fips normalised in place, and date_ts and year appended."""
    return Rel.derive_columns(
        read_feed(spark, feed_dir, "county_cases"),
        {
            "fips": fips_string("fips", 5),
            "date_ts": parse_iso_date("date"),
            "year": year_of(F.col("date_ts")),
        },
    )


def filter_not_null_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cases rows whose date text is present."""
    return Rel.filter_not_null(read_feed(spark, feed_dir, "county_cases"), "date")


def preview_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The first 20 cases rows in a total order: a repeatable preview."""
    return Rel.preview(read_feed(spark, feed_dir, "county_cases"), 20, PREVIEW_ORDER)


def lookup_join_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every cases row of a listed state with the state's two-letter code."""
    return Rel.lookup_join(
        read_feed(spark, feed_dir, "county_cases"),
        read_feed(spark, feed_dir, "state_codes"),
        "state",
        "State",
        {"Code": "code"},
    )


def distinct_values_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The distinct stored date texts of the cases feed."""
    return Rel.distinct_values(read_feed(spark, feed_dir, "county_cases"), ["date"])


def count_rows_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row counts of the ten public-health feeds."""
    return Rel.count_rows({name: read_feed(spark, feed_dir, name) for name in COUNTED_FEEDS})


def min_max_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Extremes of the tests feed's date and positive columns."""
    return Rel.min_max(read_feed(spark, feed_dir, "state_tests"), ["date", "positive"])


# SQL (DuckDB dialect) stating the rows of each job above, over the raw feed tables.
SELECT_COLUMNS_SQL = "SELECT Code AS code, State AS STATE FROM state_codes"
RENAME_COLUMNS_SQL = (
    "SELECT Id, Id2, County, State, Population_Estimate_2018 AS pop_estimate_2018 FROM county_population"
)
DROP_COLUMNS_SQL = (
    "SELECT countyfips, countyname, predicted_date, predicted_deaths, statename FROM county_forecasts"
)
DERIVE_COLUMNS_SQL = f"""
SELECT date, county, state, {fips_sql('fips', 5)} AS fips, cases, deaths, ingested_at,
       TRY_CAST(CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN date END AS DATE) AS date_ts,
       CAST(year(TRY_CAST(CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN date END AS DATE)) AS INTEGER) AS year
FROM county_cases
"""
FILTER_NOT_NULL_SQL = "SELECT * FROM county_cases WHERE date IS NOT NULL"
PREVIEW_SQL = (
    "SELECT * FROM county_cases ORDER BY ingested_at NULLS FIRST, date NULLS FIRST, state NULLS FIRST, "
    "county NULLS FIRST, fips NULLS FIRST, cases NULLS FIRST, deaths NULLS FIRST LIMIT 20"
)
LOOKUP_JOIN_SQL = (
    "SELECT c.*, s.Code AS code FROM county_cases c JOIN state_codes s ON c.state = s.State"
)
DISTINCT_VALUES_SQL = "SELECT DISTINCT date FROM county_cases"
COUNT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {name}" for name in COUNTED_FEEDS
)
MIN_MAX_SQL = (
    "SELECT min(date) AS date_min, max(date) AS date_max, min(positive) AS positive_min, "
    "max(positive) AS positive_max FROM state_tests"
)
