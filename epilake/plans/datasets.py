"""Jobs that type each raw feed into its lake dataset, and the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epilake.operators import datasets as D
from epilake.session import read_feed


def load_states(spark: SparkSession, feed_dir: str) -> DataFrame:
    """(state_full, code) pairs of the state lookup."""
    return D.load_states(read_feed(spark, feed_dir, "state_codes"))


def load_cases(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The typed cases feed with each listed state's code; repeats kept."""
    return D.load_cases(read_feed(spark, feed_dir, "county_cases"), read_feed(spark, feed_dir, "state_codes"))


def load_tests(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The typed state tests feed."""
    return D.load_tests(read_feed(spark, feed_dir, "state_tests"))


def load_predictions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The typed county death forecasts."""
    return D.load_predictions(read_feed(spark, feed_dir, "county_forecasts"))


def load_populations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """County populations with the 2018 estimate renamed and a five-digit code."""
    return D.load_populations(read_feed(spark, feed_dir, "county_population"))


def load_poverty(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Poverty estimates plus their five-digit area code."""
    return D.load_poverty(read_feed(spark, feed_dir, "poverty_estimates"))


def load_education(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Education shares plus their five-digit area code (from ``FIPS_Code``)."""
    return D.load_education(read_feed(spark, feed_dir, "education_levels"), code_column="FIPS_Code")


def load_polls(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The typed presidential polls feed."""
    return D.load_polls(read_feed(spark, feed_dir, "poll_answers"))


def load_demographics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """County age and sex estimates, unchanged."""
    return D.load_demographics(read_feed(spark, feed_dir, "county_demographics"))


def time_dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per distinct case date of the loaded cases, with calendar parts."""
    return D.time_dimension(load_cases(spark, feed_dir).select("date"))


# SQL (DuckDB dialect) stating the rows of the state lookup load, over the raw feed tables.
LOAD_STATES_SQL = "SELECT State AS state_full, Code AS code FROM state_codes"

def fips_sql(x: str, width: int = 5) -> str:
    """SQL text normalising the area code in expression ``x`` to ``width`` digits."""
    trimmed = f"regexp_replace(CAST({x} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({trimmed}, '^[0-9]{{1,{width}}}(\\.0*)?$') "
        f"THEN lpad(regexp_extract({trimmed}, '^([0-9]+)', 1), {width}, '0') END"
    )


# SQL text of an ISO date parsed from text column {x}.
ISO_DATE_SQL = (
    "TRY_CAST(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN {x} END AS DATE)"
)

# Month/day/year text X rebuilt as yyyy-mm-dd text, when it has that shape.
US_DATE_ISO_SQL = (
    "CASE WHEN regexp_matches({x}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}|[0-9]{{2}}){tail}$') THEN "
    "(CASE WHEN length(regexp_extract({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{4}}|[0-9]{{2}})', 1)) = 2 "
    "THEN '20' ELSE '' END) || regexp_extract({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{4}}|[0-9]{{2}})', 1) "
    "|| '-' || lpad(regexp_extract({x}, '^([0-9]{{1,2}})/', 1), 2, '0') "
    "|| '-' || lpad(regexp_extract({x}, '^[0-9]{{1,2}}/([0-9]{{1,2}})/', 1), 2, '0') END"
)

# SQL text of a month/day/year text {x} parsed as a date; fill in with .format(x=...).
US_DATE_SQL = "TRY_CAST(" + US_DATE_ISO_SQL.replace("{tail}", "") + " AS DATE)"

# SQL text of a month/day/year hour:minute text {x} parsed as a timestamp.
US_TIMESTAMP_SQL = (
    "CASE WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{4}}|[0-9]{{2}}) [0-9]{{1,2}}:[0-9]{{2}}$') "
    "AND CAST(regexp_extract({x}, ' ([0-9]{{1,2}}):', 1) AS INTEGER) < 24 "
    "AND CAST(regexp_extract({x}, ':([0-9]{{2}})$', 1) AS INTEGER) < 60 "
    "THEN TRY_CAST(TRY_CAST(" + US_DATE_ISO_SQL.replace("{tail}", " [0-9]{{1,2}}:[0-9]{{2}}") + " AS DATE) AS TIMESTAMP) "
    "+ to_hours(CAST(regexp_extract({x}, ' ([0-9]{{1,2}}):', 1) AS INTEGER)) "
    "+ to_minutes(CAST(regexp_extract({x}, ':([0-9]{{2}})$', 1) AS INTEGER)) END"
)

# SQL (DuckDB dialect) stating the rows of the cases load: typed, coded and inner-joined to the lookup.
LOAD_CASES_SQL = f"""
SELECT {ISO_DATE_SQL.format(x='c.date')} AS date,
       c.county, c.state AS state_full, {fips_sql('c.fips', 5)} AS fips,
       c.cases, c.deaths, s.Code AS code, c.ingested_at
FROM county_cases c JOIN state_codes s ON c.state = s.State
"""

# SQL (DuckDB dialect) stating the rows of the typed tests feed: compact date, two-digit code, update time dropped.
LOAD_TESTS_SQL = f"""
SELECT CASE WHEN regexp_matches(CAST(date AS VARCHAR), '^[0-9]{{8}}$')
         THEN TRY_CAST(substr(CAST(date AS VARCHAR), 1, 4) || '-' || substr(CAST(date AS VARCHAR), 5, 2) || '-'
                       || substr(CAST(date AS VARCHAR), 7, 2) AS DATE) END AS date,
       state, positive, negative, pending, hospitalizedCurrently, hospitalizedCumulative, inIcuCurrently,
       onVentilatorCurrently, recovered, dataQualityGrade, dateModified, checkTimeEt, death, hospitalized,
       dateChecked, {fips_sql('fips', 2)} AS fips, positiveIncrease, negativeIncrease, total, totalTestResults,
       totalTestResultsIncrease, posNeg, deathIncrease, hospitalizedIncrease, hash
FROM state_tests
"""

# SQL (DuckDB dialect) stating the rows of the typed county death forecasts.
LOAD_PREDICTIONS_SQL = f"""
SELECT {fips_sql('countyfips', 5)} AS countyfips, countyname, {ISO_DATE_SQL.format(x='predicted_date')} AS predicted_date,
       predicted_deaths, severity_county_5_day, statename
FROM county_forecasts
"""

# SQL (DuckDB dialect) stating the rows of the populations load.
LOAD_POPULATIONS_SQL = f"""
SELECT Id, Id2, County, State, Population_Estimate_2018 AS pop_estimate_2018, {fips_sql('Id2', 5)} AS fips
FROM county_population
"""

# SQL (DuckDB dialect) stating the rows of the poverty and education loads: all columns plus a five-digit code.
LOAD_POVERTY_SQL = f"SELECT *, {fips_sql('FIPStxt', 5)} AS fips FROM poverty_estimates"
LOAD_EDUCATION_SQL = f"SELECT *, {fips_sql('FIPS_Code', 5)} AS fips FROM education_levels"
LOAD_DEMOGRAPHICS_SQL = "SELECT * FROM county_demographics"

# SQL (DuckDB dialect) stating the rows of the typed polls feed.
LOAD_POLLS_SQL = f"""
SELECT CAST(question_id AS VARCHAR) AS question_id, CAST(poll_id AS VARCHAR) AS poll_id, cycle, state,
       CAST(pollster_id AS VARCHAR) AS pollster_id, pollster, sponsor_ids, sponsors, display_name,
       pollster_rating_id, fte_grade, sample_size, population, methodology, office_type,
       {US_DATE_SQL.format(x='start_date')} AS start_date, {US_DATE_SQL.format(x='end_date')} AS end_date,
       {US_DATE_SQL.format(x='election_date')} AS election_date, internal, partisan, tracking,
       {US_TIMESTAMP_SQL.format(x='created_at')} AS created_at, notes, url, race_id, answer,
       candidate_id, candidate_name, candidate_party, pct
FROM poll_answers
"""

# SQL (DuckDB dialect) stating the rows of the date dimension built from the loaded cases.
TIME_DIMENSION_SQL = f"""
SELECT strftime(d, '%Y-%m-%d') AS date, d AS date_ts,
       CAST(day(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
       CAST(dayofweek(d) AS INTEGER) AS weekday
FROM (SELECT DISTINCT date AS d FROM ({LOAD_CASES_SQL}) WHERE date IS NOT NULL)
"""
