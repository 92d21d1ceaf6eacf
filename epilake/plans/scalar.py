"""Jobs that apply the column functions to the feeds' raw values.

Each lists the distinct raw values of the relevant columns with their
normalised or parsed form, so the functions can be checked value by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions import (
    calendar_parts,
    cast_id_string,
    fips_string,
    parse_compact_date,
    parse_iso_date,
    parse_us_date,
    parse_us_timestamp,
)
from epilake.operators import datasets as D
from epilake.plans.datasets import LOAD_CASES_SQL, US_DATE_SQL, US_TIMESTAMP_SQL, fips_sql
from epilake.session import read_feed


def cast_id_string_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Poll identifiers as plain decimal text, one row per poll answer."""
    polls = read_feed(spark, feed_dir, "poll_answers")
    return polls.select(*[cast_id_string(c).alias(c) for c in ("question_id", "poll_id", "pollster_id")])


def fips_string_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every distinct raw county code of the cases and forecasts feeds, normalised."""
    cases = read_feed(spark, feed_dir, "county_cases").select(F.col("fips").cast("string").alias("raw"))
    forecasts = read_feed(spark, feed_dir, "county_forecasts").select(
        F.col("countyfips").cast("string").alias("raw")
    )
    raw = cases.unionByName(forecasts).distinct()
    return raw.select("raw", fips_string("raw", 5).alias("fips5"))


def parse_compact_date_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every distinct ``yyyyMMdd`` value of the tests feed as a date."""
    raw = read_feed(spark, feed_dir, "state_tests").select(F.col("date").alias("raw")).distinct()
    return raw.select("raw", parse_compact_date("raw").alias("date"))


def parse_us_date_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every distinct poll start, end and election date text, parsed."""
    polls = read_feed(spark, feed_dir, "poll_answers")
    raw = (
        polls.select(F.col("start_date").alias("raw"))
        .unionByName(polls.select(F.col("end_date").alias("raw")))
        .unionByName(polls.select(F.col("election_date").alias("raw")))
        .distinct()
    )
    return raw.select("raw", parse_us_date("raw").alias("date"))


def parse_us_timestamp_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every distinct poll creation time text, parsed as UTC wall-clock time."""
    raw = read_feed(spark, feed_dir, "poll_answers").select(F.col("created_at").alias("raw")).distinct()
    return raw.select("raw", parse_us_timestamp("raw").alias("ts"))


def parse_iso_date_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every distinct date text of the cases feed, parsed."""
    raw = read_feed(spark, feed_dir, "county_cases").select(F.col("date").alias("raw")).distinct()
    return raw.select("raw", parse_iso_date("raw").alias("date"))


def _case_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    cases = D.load_cases(read_feed(spark, feed_dir, "county_cases"), read_feed(spark, feed_dir, "state_codes"))
    return cases.select("date").where(F.col("date").isNotNull()).distinct()


def extract_date_parts_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Day of month, month and calendar year of each distinct case date."""
    parts = calendar_parts("date")
    return _case_dates(spark, feed_dir).select(
        "date", parts["day"].alias("day"), parts["month"].alias("month"), parts["year"].alias("year")
    )


def extract_week_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """ISO week number of each distinct case date."""
    return _case_dates(spark, feed_dir).select("date", calendar_parts("date")["week"].alias("week"))


def extract_weekday_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Day of week (Sunday = 0) of each distinct case date."""
    return _case_dates(spark, feed_dir).select("date", calendar_parts("date")["weekday"].alias("weekday"))


# SQL (DuckDB dialect) stating the rows of: poll identifiers as text.
CAST_ID_STRING_SQL = """
SELECT CAST(question_id AS VARCHAR) AS question_id, CAST(poll_id AS VARCHAR) AS poll_id,
       CAST(pollster_id AS VARCHAR) AS pollster_id
FROM poll_answers
"""

# SQL (DuckDB dialect) stating the rows of: distinct raw county codes of two feeds, normalised to five digits.
FIPS_STRING_SQL = f"""
SELECT raw, {fips_sql('raw', 5)} AS fips5 FROM (
  SELECT fips AS raw FROM county_cases UNION SELECT countyfips FROM county_forecasts)
"""

# SQL (DuckDB dialect) stating the rows of: distinct compact dates of the tests feed.
PARSE_COMPACT_DATE_SQL = """
SELECT raw, CASE WHEN regexp_matches(CAST(raw AS VARCHAR), '^[0-9]{8}$')
  THEN TRY_CAST(substr(CAST(raw AS VARCHAR), 1, 4) || '-' || substr(CAST(raw AS VARCHAR), 5, 2) || '-'
                || substr(CAST(raw AS VARCHAR), 7, 2) AS DATE) END AS date
FROM (SELECT DISTINCT date AS raw FROM state_tests)
"""

# SQL (DuckDB dialect) stating the rows of: distinct poll date texts parsed as dates.
PARSE_US_DATE_SQL = f"""
SELECT raw, {US_DATE_SQL.format(x='raw')} AS date FROM (
  SELECT start_date AS raw FROM poll_answers UNION SELECT end_date FROM poll_answers
  UNION SELECT election_date FROM poll_answers)
"""

# SQL (DuckDB dialect) stating the rows of: distinct poll creation texts parsed as timestamps.
PARSE_US_TIMESTAMP_SQL = f"""
SELECT raw, {US_TIMESTAMP_SQL.format(x='raw')} AS ts
FROM (SELECT DISTINCT created_at AS raw FROM poll_answers)
"""

# SQL (DuckDB dialect) stating the rows of: distinct case date texts parsed as ISO dates.
PARSE_ISO_DATE_SQL = """
SELECT raw, TRY_CAST(CASE WHEN regexp_matches(raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN raw END AS DATE) AS date
FROM (SELECT DISTINCT date AS raw FROM county_cases)
"""

_CASE_DATES_SQL = f"(SELECT DISTINCT date FROM ({LOAD_CASES_SQL}) WHERE date IS NOT NULL)"

# SQL (DuckDB dialect) stating the rows of: calendar parts of the distinct case dates.
EXTRACT_DATE_PARTS_SQL = f"""
SELECT date, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year FROM {_CASE_DATES_SQL}
"""

# SQL (DuckDB dialect) stating the rows of: ISO week numbers of the distinct case dates.
EXTRACT_WEEK_SQL = f"SELECT date, CAST(weekofyear(date) AS INTEGER) AS week FROM {_CASE_DATES_SQL}"

# SQL (DuckDB dialect) stating the rows of: weekday numbers (Sunday = 0) of the distinct case dates.
EXTRACT_WEEKDAY_SQL = f"SELECT date, CAST(dayofweek(date) AS INTEGER) AS weekday FROM {_CASE_DATES_SQL}"
