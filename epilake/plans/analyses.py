"""Analysis jobs: revisions, increases, trends, per-capita rates and
distributions of the cases, tests, forecasts and poverty feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.functions import month_of, year_of
from epilake.operators import analytics as A
from epilake.operators import datasets as D
from epilake.operators import profiles as P
from epilake.operators import revisions as R
from epilake.operators.relational import bounded_broadcast
from epilake.plans.datasets import ISO_DATE_SQL, LOAD_CASES_SQL, US_DATE_SQL, fips_sql
from epilake.session import read_feed


def _revisions(spark: SparkSession, feed_dir: str, with_fips: bool = True) -> DataFrame:
    return R.latest_revision(read_feed(spark, feed_dir, "county_cases"), with_fips=with_fips)


def _populations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return D.load_populations(read_feed(spark, feed_dir, "county_population"))


def cases_latest_revision(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One current row per county and day of the cases feed."""
    return _revisions(spark, feed_dir)


def monthly_cases_per_100k(revisions: DataFrame, states: DataFrame, populations_raw: DataFrame) -> DataFrame:
    """New cases per 100,000 residents by state code and calendar month.

    Increases are computed per county, summed per (state, year, month)
    with a map-side partial aggregate, and only then joined to the
    broadcast lookup and to state populations summed from their own table.
    States without a lookup entry or without population rows are left out.
    """
    inc = A.daily_increase(revisions, measures={"cases": "new_cases"})
    monthly = inc.groupBy(
        "state", year_of("date").alias("year"), month_of("date").alias("month")
    ).agg(F.sum("new_cases").alias("new_cases"))
    lookup = states.select(F.col("State").alias("__state"), F.col("Code").alias("code"))
    population = populations_raw.groupBy(F.col("State").alias("__pstate")).agg(
        F.sum("Population_Estimate_2018").alias("population")
    )
    joined = monthly.join(bounded_broadcast(lookup), F.col("state") == F.col("__state"), "inner").join(
        population, F.col("state") == F.col("__pstate"), "inner"
    )
    return joined.select(
        "code",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("new_cases").cast("bigint").alias("new_cases"),
        F.col("population").cast("bigint").alias("population"),
        A.rate(F.col("new_cases"), F.col("population")).alias("cases_per_100k"),
    )


def state_monthly_cases_per_100k(spark: SparkSession, feed_dir: str) -> DataFrame:
    """New confirmed cases per 100,000 residents by state and month."""
    return monthly_cases_per_100k(
        _revisions(spark, feed_dir, with_fips=False),
        read_feed(spark, feed_dir, "state_codes"),
        read_feed(spark, feed_dir, "county_population"),
    )


def daily_increase(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Day-over-day change of cumulative cases and deaths per county."""
    inc = A.daily_increase(_revisions(spark, feed_dir, with_fips=False))
    return inc.select("date", "state", "county", "cases", "deaths", "new_cases", "new_deaths")


def _county_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    return A.county_trend(A.daily_increase(_revisions(spark, feed_dir)))


def county_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """New cases and deaths by county and Monday-started week."""
    return _county_trend(spark, feed_dir)


def state_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Weekly new cases, deaths, tests and positives by state code."""
    return A.state_trend(
        _county_trend(spark, feed_dir),
        read_feed(spark, feed_dir, "state_codes"),
        read_feed(spark, feed_dir, "state_tests"),
    )


def per_capita(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Weekly county trends per 100,000 county residents."""
    return A.per_capita(_county_trend(spark, feed_dir), _populations(spark, feed_dir), level="county")


def total_test_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Positive plus negative tests per row of the tests feed."""
    return A.total_test_results(read_feed(spark, feed_dir, "state_tests"))


def cumulative_decrease_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """County-days whose cumulative cases fall below the previous day's."""
    return A.cumulative_decreases(_revisions(spark, feed_dir, with_fips=False))


def late_arrivals_by_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How late the cases feed delivers rows, by state and month."""
    return A.late_arrivals(read_feed(spark, feed_dir, "county_cases"))


def county_rolling_average(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Seven-day average of new cases per county and day."""
    return A.rolling_average(A.daily_increase(_revisions(spark, feed_dir, with_fips=False)))


def _latest_per_capita(spark: SparkSession, feed_dir: str) -> DataFrame:
    return A.latest_per_capita(R.typed_cases(read_feed(spark, feed_dir, "county_cases")), _populations(spark, feed_dir))


def county_latest_per_capita(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Latest cumulative cases and deaths per 100,000 residents per county."""
    return _latest_per_capita(spark, feed_dir).select(
        "state", "county", "fips", "date", "cases", "deaths", "population", "cases_per_100k", "deaths_per_100k"
    )


def top_counties_per_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The five counties with the highest latest case rate in each state."""
    return A.top_counties(_latest_per_capita(spark, feed_dir), k=5)


def case_rate_percentiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of latest county case rates per state."""
    return A.rate_percentiles(_latest_per_capita(spark, feed_dir))


def approx_distinct_counties(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate number of distinct counties reporting, by state and month."""
    return A.approx_distinct_counties(read_feed(spark, feed_dir, "county_cases"))


def forecast_vs_actual(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each county death forecast against the deaths later reported."""
    predictions = D.load_predictions(read_feed(spark, feed_dir, "county_forecasts"))
    revisions = R.latest_revision(
        read_feed(spark, feed_dir, "county_cases"), only_dates=predictions.select("predicted_date")
    )
    return A.forecast_vs_actual(predictions, revisions)


def forecast_model_comparison(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Errors of the published death forecasts beside those of each county's own trend."""
    predictions = D.load_predictions(read_feed(spark, feed_dir, "county_forecasts"))
    return A.forecast_comparison(predictions, _revisions(spark, feed_dir))


def poverty_band_case_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Latest case rates of counties grouped by their poverty rate."""
    poverty = D.load_poverty(read_feed(spark, feed_dir, "poverty_estimates"))
    return A.poverty_band_rates(poverty, _latest_per_capita(spark, feed_dir))


def education_band_case_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Latest case and death rates of counties grouped by adult education."""
    education = D.load_education(read_feed(spark, feed_dir, "education_levels"))
    return A.education_band_rates(education, _latest_per_capita(spark, feed_dir))


def older_population_case_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Latest case and death rates of counties grouped by share of residents aged 65 and over."""
    demographics = D.load_demographics(read_feed(spark, feed_dir, "county_demographics"))
    return A.older_population_rates(demographics, _latest_per_capita(spark, feed_dir))


def poll_weekly_averages(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average candidate share per state, week and party from the polls feed."""
    return A.poll_weekly_averages(D.load_polls(read_feed(spark, feed_dir, "poll_answers")))


def poll_weekly_averages_weighted(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average candidate share per state, week and party, every pollster weighing the same."""
    return A.pollster_weighted_averages(D.load_polls(read_feed(spark, feed_dir, "poll_answers")))


def polls_with_case_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every poll answer beside the new cases per resident where and while the poll was taken."""
    return A.polls_with_case_rates(
        D.load_polls(read_feed(spark, feed_dir, "poll_answers")),
        A.daily_increase(_revisions(spark, feed_dir, with_fips=False), measures={"cases": "new_cases"}),
        _populations(spark, feed_dir),
        read_feed(spark, feed_dir, "state_codes"),
    )


def state_wave_lags(spark: SparkSession, feed_dir: str) -> DataFrame:
    """By how many days hospital load and deaths follow new positive tests in each state."""
    return A.wave_lags(read_feed(spark, feed_dir, "state_tests"))


#: The feeds that a profile covers.
FEEDS = [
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


def feeds_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Missing, distinct, dominant and extreme values of every column of all feeds."""
    return P.profile_tables({name: read_feed(spark, feed_dir, name) for name in FEEDS})


def cases_revision_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every version of each county-day, from the feed and its later corrections."""
    feeds = [read_feed(spark, feed_dir, name) for name in ("county_cases", "case_corrections")]
    return R.revision_history(feeds[0].unionByName(feeds[1]))


def enrich_facts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every loaded cases row with county population and calendar columns."""
    cases = D.load_cases(read_feed(spark, feed_dir, "county_cases"), read_feed(spark, feed_dir, "state_codes"))
    return A.enrich_facts(cases, _populations(spark, feed_dir), None, level="county")


def tests_weekly_positivity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Weekly share of positive tests per state from the tests feed."""
    return A.weekly_positivity(read_feed(spark, feed_dir, "state_tests"))


def state_hospital_load_weekly(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Weekly mean and peak hospital, intensive-care and ventilator load per state."""
    return A.hospital_load_weekly(read_feed(spark, feed_dir, "state_tests"))


def tests_increase_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """State-days where the tests feed's increase columns disagree with its totals."""
    return R.tests_increase_audit(read_feed(spark, feed_dir, "state_tests"))


# SQL (DuckDB dialect) stating the rows of the current revision per county-day of the cases feed.
CASES_LATEST_REVISION_SQL = f"""
SELECT date, county, state, fips, cases, deaths, ingested_at FROM (
  SELECT TRY_CAST(CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN date END AS DATE) AS date,
         county, state, {fips_sql('fips', 5)} AS fips, cases, deaths, ingested_at,
         row_number() OVER (
           PARTITION BY TRY_CAST(CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN date END AS DATE), state, county
           ORDER BY ingested_at DESC, cases DESC, deaths DESC NULLS LAST, {fips_sql('fips', 5)} DESC NULLS LAST) AS rn
  FROM county_cases)
WHERE rn = 1 AND date IS NOT NULL
"""

# SQL (DuckDB dialect) stating the rows of new cases per 100,000 residents by state and month.
STATE_MONTHLY_CASES_PER_100K_SQL = f"""
WITH rev AS ({CASES_LATEST_REVISION_SQL}),
inc AS (
  SELECT state, date,
         cases - coalesce(lag(cases) OVER (PARTITION BY state, county ORDER BY date), 0) AS n
  FROM rev),
pop AS (
  SELECT State, sum(Population_Estimate_2018) AS population
  FROM county_population GROUP BY State)
SELECT s.Code AS code, CAST(year(i.date) AS INTEGER) AS year, CAST(month(i.date) AS INTEGER) AS month,
       CAST(sum(i.n) AS BIGINT) AS new_cases, CAST(p.population AS BIGINT) AS population,
       CASE WHEN p.population <> 0 THEN CAST(sum(i.n) AS DOUBLE) * 100000 / p.population END AS cases_per_100k
FROM inc i JOIN state_codes s ON i.state = s.State JOIN pop p ON i.state = p.State
GROUP BY s.Code, year(i.date), month(i.date), p.population
"""

_REV = f"({CASES_LATEST_REVISION_SQL})"

# SQL (DuckDB dialect) stating the rows of the day-over-day changes per county.
DAILY_INCREASE_SQL = f"""
SELECT date, state, county, cases, deaths,
  CASE WHEN cases IS NOT NULL THEN cases - coalesce(last_value(cases IGNORE NULLS) OVER w, 0) END AS new_cases,
  CASE WHEN deaths IS NOT NULL THEN deaths - coalesce(last_value(deaths IGNORE NULLS) OVER w, 0) END AS new_deaths
FROM {_REV}
WINDOW w AS (PARTITION BY state, county ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

# SQL (DuckDB dialect) stating the rows of weekly county trends.
COUNTY_TREND_SQL = f"""
WITH inc AS ({DAILY_INCREASE_SQL}),
f AS (SELECT state, county, min(fips) AS fips FROM {_REV} GROUP BY state, county)
SELECT i.state, i.county, f.fips, CAST(date_trunc('week', i.date) AS DATE) AS week_start,
       CAST(sum(i.new_cases) AS BIGINT) AS new_cases, CAST(sum(i.new_deaths) AS BIGINT) AS new_deaths
FROM inc i JOIN f ON i.state = f.state AND i.county = f.county
GROUP BY i.state, i.county, f.fips, date_trunc('week', i.date)
"""

# SQL (DuckDB dialect) stating the rows of weekly state trends from both facts.
STATE_TREND_SQL = f"""
WITH ct AS ({COUNTY_TREND_SQL}),
cases AS (
  SELECT s.Code AS code, ct.week_start, CAST(sum(ct.new_cases) AS BIGINT) AS new_cases,
         CAST(sum(ct.new_deaths) AS BIGINT) AS new_deaths
  FROM ct JOIN state_codes s ON ct.state = s.State GROUP BY s.Code, ct.week_start),
t AS (
  SELECT DISTINCT CASE WHEN regexp_matches(CAST(date AS VARCHAR), '^[0-9]{{8}}$')
           THEN TRY_CAST(substr(CAST(date AS VARCHAR), 1, 4) || '-' || substr(CAST(date AS VARCHAR), 5, 2) || '-'
                         || substr(CAST(date AS VARCHAR), 7, 2) AS DATE) END AS d,
         state, totalTestResults, positive, death
  FROM state_tests),
ti AS (
  SELECT state, d,
    CASE WHEN totalTestResults IS NOT NULL THEN totalTestResults - coalesce(last_value(totalTestResults IGNORE NULLS) OVER w, 0) END AS nt,
    CASE WHEN positive IS NOT NULL THEN positive - coalesce(last_value(positive IGNORE NULLS) OVER w, 0) END AS np,
    CASE WHEN death IS NOT NULL THEN death - coalesce(last_value(death IGNORE NULLS) OVER w, 0) END AS nd
  FROM t WHERE d IS NOT NULL
  WINDOW w AS (PARTITION BY state ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
tests AS (
  SELECT state AS code, CAST(date_trunc('week', d) AS DATE) AS week_start, CAST(sum(nt) AS BIGINT) AS new_tests,
         CAST(sum(np) AS BIGINT) AS new_positives, CAST(sum(nd) AS BIGINT) AS new_test_deaths
  FROM ti GROUP BY state, date_trunc('week', d))
SELECT coalesce(c.code, t.code) AS code, coalesce(c.week_start, t.week_start) AS week_start,
       c.new_cases, c.new_deaths, t.new_tests, t.new_positives, t.new_test_deaths
FROM cases c FULL OUTER JOIN tests t ON c.code = t.code AND c.week_start = t.week_start
"""

_POP = f"(SELECT {fips_sql('Id2', 5)} AS fips, Population_Estimate_2018 AS population FROM county_population)"

# SQL (DuckDB dialect) stating the rows of weekly county trends per 100,000 residents.
PER_CAPITA_SQL = f"""
SELECT ct.*, p.population,
  CASE WHEN p.population <> 0 THEN ct.new_cases * 100000.0 / p.population END AS cases_per_100k,
  CASE WHEN p.population <> 0 THEN ct.new_deaths * 100000.0 / p.population END AS deaths_per_100k
FROM ({COUNTY_TREND_SQL}) ct LEFT JOIN {_POP} p ON ct.fips = p.fips
"""

# SQL (DuckDB dialect) stating the rows of total test results.
TOTAL_TEST_RESULTS_SQL = """
SELECT date, state, positive, negative, coalesce(positive + negative, positive, negative) AS total_test_results
FROM state_tests
"""

# SQL (DuckDB dialect) stating the rows of falling cumulative totals.
CUMULATIVE_DECREASE_REPORT_SQL = f"""
SELECT state, county, date, previous_cases, cases, previous_cases - cases AS decrease FROM (
  SELECT state, county, date, cases, lag(cases) OVER (PARTITION BY state, county ORDER BY date) AS previous_cases
  FROM {_REV}) WHERE cases < previous_cases
"""

# SQL (DuckDB dialect) stating the rows of delivery delays by state and month.
LATE_ARRIVALS_BY_STATE_SQL = f"""
SELECT state, CAST(date_trunc('month', d) AS DATE) AS month_start, count(*) AS rows,
       count(*) FILTER (WHERE delay > 2) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT state, {ISO_DATE_SQL.format(x='date')} AS d,
             date_diff('day', {ISO_DATE_SQL.format(x='date')}, CAST(ingested_at AS DATE)) AS delay
      FROM county_cases)
WHERE d IS NOT NULL GROUP BY state, date_trunc('month', d)
"""

# SQL (DuckDB dialect) stating the rows of the seven-day average of new cases.
COUNTY_ROLLING_AVERAGE_SQL = f"""
SELECT date, state, county, new_cases,
       avg(new_cases) OVER w AS avg7, CAST(count(new_cases) OVER w AS INTEGER) AS days7
FROM ({DAILY_INCREASE_SQL})
WINDOW w AS (PARTITION BY state, county ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

# SQL (DuckDB dialect) stating the rows of each county's latest rates.
COUNTY_LATEST_PER_CAPITA_SQL = f"""
SELECT r.state, r.county, r.fips, r.date, r.cases, r.deaths, p.population,
  CASE WHEN p.population <> 0 THEN r.cases * 100000.0 / p.population END AS cases_per_100k,
  CASE WHEN p.population <> 0 THEN r.deaths * 100000.0 / p.population END AS deaths_per_100k
FROM (SELECT *, row_number() OVER (PARTITION BY state, county ORDER BY date DESC) AS rn FROM {_REV}) r
LEFT JOIN {_POP} p ON r.fips = p.fips
WHERE r.rn = 1
"""

# SQL (DuckDB dialect) stating the rows of the top five counties by latest case rate per state.
TOP_COUNTIES_PER_STATE_SQL = f"""
SELECT state, CAST(rank AS INTEGER) AS rank, county, fips, cases, population, cases_per_100k FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY cases_per_100k DESC, county ASC) AS rank
  FROM ({COUNTY_LATEST_PER_CAPITA_SQL}) WHERE cases_per_100k IS NOT NULL)
WHERE rank <= 5
"""

# SQL (DuckDB dialect) stating the rows of forecasts against reported deaths.
FORECAST_VS_ACTUAL_SQL = f"""
SELECT f.countyfips, f.predicted_date, f.predicted_deaths, r.deaths AS actual_deaths,
       f.predicted_deaths - r.deaths AS error
FROM (SELECT DISTINCT {fips_sql('countyfips', 5)} AS countyfips,
             {ISO_DATE_SQL.format(x='predicted_date')} AS predicted_date, predicted_deaths
      FROM county_forecasts) f
LEFT JOIN {_REV} r ON r.fips = f.countyfips AND r.date = f.predicted_date
WHERE f.countyfips IS NOT NULL AND f.predicted_date IS NOT NULL
"""

# SQL (DuckDB dialect) stating the errors of published forecasts and of the counties' own trends.
FORECAST_MODEL_COMPARISON_SQL = f"""
WITH known AS (
  SELECT fips, date, deaths,
         last_value(deaths IGNORE NULLS) OVER (PARTITION BY state, county ORDER BY date
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 5 DAYS PRECEDING) AS last,
         coalesce(last_value(deaths IGNORE NULLS) OVER (PARTITION BY state, county ORDER BY date
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 19 DAYS PRECEDING), 0) AS before
  FROM {_REV} WHERE date IS NOT NULL),
miss AS (
  SELECT f.countyfips, abs(f.error) AS published,
         abs(k.last + greatest(k.last - k.before, 0) * 5 / 14.0::DOUBLE - k.deaths) AS own
  FROM ({FORECAST_VS_ACTUAL_SQL}) f JOIN known k ON k.fips = f.countyfips AND k.date = f.predicted_date)
SELECT countyfips, count(*) AS days, avg(published) AS published_error, avg(own) AS trend_error,
       count(*) FILTER (published < own) AS published_closer
FROM miss WHERE published IS NOT NULL AND own IS NOT NULL GROUP BY countyfips
"""

# SQL (DuckDB dialect) stating the rows of latest case rates by poverty band.
POVERTY_BAND_CASE_RATES_SQL = f"""
SELECT band, count(*) AS counties, CAST(sum(population) AS BIGINT) AS population, CAST(sum(cases) AS BIGINT) AS cases,
       sum(cases) * 100000.0 / sum(population) AS cases_per_100k
FROM (
  SELECT l.population, l.cases,
         CASE WHEN p.PCTPOVALL_2018 < 10 THEN 'low' WHEN p.PCTPOVALL_2018 < 20 THEN 'mid' ELSE 'high' END AS band
  FROM ({COUNTY_LATEST_PER_CAPITA_SQL}) l
  JOIN (SELECT *, {fips_sql('FIPStxt', 5)} AS fips5 FROM poverty_estimates) p ON l.fips = p.fips5
  WHERE p.fips5 NOT LIKE '%000' AND l.population > 0)
GROUP BY band
"""

# SQL (DuckDB dialect) stating the rows of the loaded cases with population and calendar columns.
ENRICH_FACTS_SQL = f"""
WITH c AS ({LOAD_CASES_SQL}),
t AS (SELECT DISTINCT date AS d FROM c WHERE date IS NOT NULL)
SELECT c.*, p.population AS pop_estimate_2018,
       CAST(day(t.d) AS INTEGER) AS day, CAST(weekofyear(t.d) AS INTEGER) AS week,
       CAST(month(t.d) AS INTEGER) AS month, CAST(year(t.d) AS INTEGER) AS year,
       CAST(dayofweek(t.d) AS INTEGER) AS weekday
FROM c LEFT JOIN {_POP} p ON c.fips = p.fips LEFT JOIN t ON c.date = t.d
"""

# SQL (DuckDB dialect) stating the rows of the tests feed's disagreeing increase columns.
TESTS_INCREASE_AUDIT_SQL = """
WITH t AS (
  SELECT DISTINCT CASE WHEN regexp_matches(CAST(date AS VARCHAR), '^[0-9]{8}$')
           THEN TRY_CAST(substr(CAST(date AS VARCHAR), 1, 4) || '-' || substr(CAST(date AS VARCHAR), 5, 2) || '-'
                         || substr(CAST(date AS VARCHAR), 7, 2) AS DATE) END AS d,
         state, positive, positiveIncrease, negative, negativeIncrease, death, deathIncrease,
         hospitalizedCumulative, hospitalizedIncrease, totalTestResults, totalTestResultsIncrease
  FROM state_tests),
c AS (
  SELECT state, d,
    positive - coalesce(last_value(positive IGNORE NULLS) OVER w, 0) AS c_positive, positiveIncrease,
    negative - coalesce(last_value(negative IGNORE NULLS) OVER w, 0) AS c_negative, negativeIncrease,
    death - coalesce(last_value(death IGNORE NULLS) OVER w, 0) AS c_death, deathIncrease,
    hospitalizedCumulative - coalesce(last_value(hospitalizedCumulative IGNORE NULLS) OVER w, 0) AS c_hosp, hospitalizedIncrease,
    totalTestResults - coalesce(last_value(totalTestResults IGNORE NULLS) OVER w, 0) AS c_total, totalTestResultsIncrease
  FROM t WHERE d IS NOT NULL
  WINDOW w AS (PARTITION BY state ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT state, d AS date, measure, reported, computed FROM (
  SELECT state, d, 'positive' AS measure, positiveIncrease AS reported, c_positive AS computed FROM c
  UNION ALL SELECT state, d, 'negative', negativeIncrease, c_negative FROM c
  UNION ALL SELECT state, d, 'death', deathIncrease, c_death FROM c
  UNION ALL SELECT state, d, 'hospitalizedCumulative', hospitalizedIncrease, c_hosp FROM c
  UNION ALL SELECT state, d, 'totalTestResults', totalTestResultsIncrease, c_total FROM c)
WHERE reported IS NOT NULL AND computed IS NOT NULL AND reported <> computed
"""

# SQL (DuckDB dialect) stating the rows of weekly test positivity per state.
TESTS_WEEKLY_POSITIVITY_SQL = """
WITH t AS (
  SELECT DISTINCT CASE WHEN regexp_matches(CAST(date AS VARCHAR), '^[0-9]{8}$')
           THEN TRY_CAST(substr(CAST(date AS VARCHAR), 1, 4) || '-' || substr(CAST(date AS VARCHAR), 5, 2) || '-'
                         || substr(CAST(date AS VARCHAR), 7, 2) AS DATE) END AS d,
         state, totalTestResults, positive, death
  FROM state_tests),
ti AS (
  SELECT state, d,
    CASE WHEN totalTestResults IS NOT NULL THEN totalTestResults - coalesce(last_value(totalTestResults IGNORE NULLS) OVER w, 0) END AS nt,
    CASE WHEN positive IS NOT NULL THEN positive - coalesce(last_value(positive IGNORE NULLS) OVER w, 0) END AS np
  FROM t WHERE d IS NOT NULL
  WINDOW w AS (PARTITION BY state ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
wk AS (
  SELECT state AS code, CAST(date_trunc('week', d) AS DATE) AS week_start,
         CAST(sum(nt) AS BIGINT) AS new_tests, CAST(sum(np) AS BIGINT) AS new_positives
  FROM ti GROUP BY state, date_trunc('week', d))
SELECT code, week_start, new_tests, new_positives,
       CASE WHEN new_tests > 0 THEN CAST(new_positives AS DOUBLE) / new_tests END AS positivity
FROM wk
"""

# SQL (DuckDB dialect) stating the rows of latest rates by education band.
EDUCATION_BAND_CASE_RATES_SQL = f"""
SELECT band, count(*) AS counties, CAST(sum(population) AS BIGINT) AS population,
       CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths,
       sum(cases) * 100000.0 / sum(population) AS cases_per_100k,
       sum(deaths) * 100000.0 / sum(population) AS deaths_per_100k
FROM (
  SELECT l.population, l.cases, l.deaths,
         CASE WHEN e.Percent_bachelors_or_higher_2014_18 < 20 THEN 'low'
              WHEN e.Percent_bachelors_or_higher_2014_18 < 35 THEN 'mid'
              WHEN e.Percent_bachelors_or_higher_2014_18 >= 35 THEN 'high' END AS band
  FROM ({COUNTY_LATEST_PER_CAPITA_SQL}) l
  JOIN (SELECT *, {fips_sql('FIPS_Code', 5)} AS fips5 FROM education_levels) e ON l.fips = e.fips5
  WHERE e.fips5 NOT LIKE '%000' AND l.population > 0)
WHERE band IS NOT NULL
GROUP BY band
"""

# SQL (DuckDB dialect) stating the rows of weekly poll averages.
POLL_WEEKLY_AVERAGES_SQL = f"""
SELECT state, CAST(date_trunc('week', d) AS DATE) AS week_start, candidate_party,
       count(*) AS answers, count(DISTINCT poll_id) AS polls, avg(pct) AS avg_pct
FROM (
  SELECT state, poll_id, candidate_party, pct, {US_DATE_SQL.format(x='end_date')} AS d,
         row_number() OVER (PARTITION BY question_id, candidate_id ORDER BY poll_id) AS rn
  FROM poll_answers)
WHERE rn = 1 AND d IS NOT NULL
GROUP BY state, date_trunc('week', d), candidate_party
"""

# SQL (DuckDB dialect) stating the rows of the same averages with every pollster weighing the same.
POLL_WEEKLY_AVERAGES_WEIGHTED_SQL = f"""
WITH answer AS (
  SELECT state, CAST(date_trunc('week', d) AS DATE) AS week_start, candidate_party, pollster_id, poll_id, pct
  FROM (SELECT *, {US_DATE_SQL.format(x='end_date')} AS d,
               row_number() OVER (PARTITION BY question_id, candidate_id ORDER BY poll_id) AS rn FROM poll_answers)
  WHERE rn = 1 AND d IS NOT NULL),
weighted AS (
  SELECT *, avg(pct) OVER (PARTITION BY state, week_start, candidate_party, pollster_id) AS mean,
         row_number() OVER (PARTITION BY state, week_start, candidate_party, pollster_id ORDER BY poll_id) AS place
  FROM answer)
SELECT state, week_start, candidate_party, avg(CASE WHEN place = 1 THEN mean END) AS avg_pct,
       count(*) AS answers, count(DISTINCT poll_id) AS polls, count(DISTINCT pollster_id) AS pollsters
FROM weighted GROUP BY state, week_start, candidate_party
"""

# SQL (DuckDB dialect) stating each poll answer with the cases of its area on its field days.
POLLS_WITH_CASE_RATES_SQL = f"""
WITH inc AS ({DAILY_INCREASE_SQL}),
daily AS (SELECT state, date, sum(new_cases) AS n FROM inc GROUP BY state, date),
answer AS (
  SELECT CAST(question_id AS VARCHAR) AS question_id, candidate_id, state, candidate_party, pct,
         {US_DATE_SQL.format(x='start_date')} AS start_date, {US_DATE_SQL.format(x='end_date')} AS end_date
  FROM (SELECT *, row_number() OVER (PARTITION BY question_id, candidate_id ORDER BY poll_id) AS place FROM poll_answers)
  WHERE place = 1),
field AS (SELECT DISTINCT state, start_date, end_date FROM answer WHERE end_date >= start_date),
met AS (
  SELECT f.state, f.start_date, f.end_date, sum(d.n) AS new_cases
  FROM field f JOIN daily d ON d.date BETWEEN f.start_date AND f.end_date
   AND (d.state = f.state OR (f.state IS NULL AND d.state IN (SELECT State FROM state_codes)))
  GROUP BY f.state, f.start_date, f.end_date),
people AS (
  SELECT State AS state, sum(Population_Estimate_2018) AS population FROM county_population GROUP BY State
  UNION ALL
  SELECT NULL, sum(Population_Estimate_2018) FROM county_population WHERE State IN (SELECT State FROM state_codes)),
joined AS (
  SELECT a.*, CAST(CASE WHEN a.end_date >= a.start_date THEN a.end_date - a.start_date + 1 END AS INTEGER) AS field_days,
         CAST(CASE WHEN a.end_date >= a.start_date THEN coalesce(m.new_cases, 0) END AS BIGINT) AS new_cases,
         CAST(p.population AS BIGINT) AS population
  FROM answer a
  LEFT JOIN met m ON a.state IS NOT DISTINCT FROM m.state AND a.start_date = m.start_date AND a.end_date = m.end_date
  LEFT JOIN people p ON a.state IS NOT DISTINCT FROM p.state)
SELECT *, CASE WHEN population <> 0 THEN CAST(new_cases AS DOUBLE) * 100000 / population / field_days END AS daily_cases_per_100k
FROM joined
"""

_COMPACT_SQL = "TRY_CAST(substr({x}, 1, 4) || '-' || substr({x}, 5, 2) || '-' || substr({x}, 7, 2) AS DATE)".format(x="CAST(date AS VARCHAR)")

# SQL (DuckDB dialect) stating the correlation of each state's new positive tests with later load and deaths.
STATE_WAVE_LAGS_SQL = f"""
WITH t AS (
  SELECT DISTINCT state, {_COMPACT_SQL} AS d, positive, death, hospitalizedCurrently AS load FROM state_tests
  WHERE {_COMPACT_SQL} IS NOT NULL),
day AS (
  SELECT t.state, t.d, t.positive - b.positive AS rise, t.death - b.death AS death, t.load
  FROM t LEFT JOIN t b ON t.state = b.state AND b.d = t.d - 7),
pair AS (
  SELECT a.state, l.range AS lag_days, a.rise, b.death, b.load
  FROM day a CROSS JOIN range(43) l LEFT JOIN day b ON a.state = b.state AND b.d = a.d + CAST(l.range AS INTEGER)),
long AS (
  SELECT state, 'hospitalizedCurrently' AS measure, lag_days, rise AS x, load AS y FROM pair
  UNION ALL SELECT state, 'death', lag_days, rise, death FROM pair),
checked AS (SELECT state, measure, lag_days, x, y, x IS NOT NULL AND y IS NOT NULL AS ok FROM long),
found AS (
  SELECT state, measure, lag_days, count(CASE WHEN ok THEN 1 END) AS pairs,
         CASE WHEN count(CASE WHEN ok THEN 1 END) >= 30 AND min(CASE WHEN ok THEN x END) < max(CASE WHEN ok THEN x END)
               AND min(CASE WHEN ok THEN y END) < max(CASE WHEN ok THEN y END) THEN corr(x, y) END AS correlation
  FROM checked GROUP BY state, measure, lag_days)
SELECT state, measure, CAST(lag_days AS INTEGER) AS lag_days, pairs, correlation,
       correlation IS NOT NULL AND row_number() OVER (PARTITION BY state, measure ORDER BY correlation DESC NULLS LAST, lag_days) = 1 AS best
FROM found
"""

_DELIVERY_COLUMNS = "date, county, state, cases, deaths, ingested_at"

# SQL (DuckDB dialect) stating every version of each county-day and when it was current.
CASES_REVISION_HISTORY_SQL = f"""
WITH delivered AS (
  SELECT {ISO_DATE_SQL.format(x='date')} AS day, * FROM (
    SELECT {_DELIVERY_COLUMNS} FROM county_cases UNION ALL SELECT {_DELIVERY_COLUMNS} FROM case_corrections)),
published AS (
  SELECT *, row_number() OVER (PARTITION BY day, state, county, ingested_at ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST) AS place
  FROM delivered WHERE day IS NOT NULL),
compared AS (
  SELECT *, row_number() OVER w AS n, lag(cases) OVER w AS old_cases, lag(deaths) OVER w AS old_deaths
  FROM published WHERE place = 1 WINDOW w AS (PARTITION BY day, state, county ORDER BY ingested_at))
SELECT day AS date, state, county, CAST(row_number() OVER w AS INTEGER) AS version, cases, deaths,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM compared
WHERE n = 1 OR cases IS DISTINCT FROM old_cases OR deaths IS DISTINCT FROM old_deaths
WINDOW w AS (PARTITION BY day, state, county ORDER BY ingested_at)
"""

# SQL (DuckDB dialect) stating the rows of latest rates by share of older residents.
OLDER_POPULATION_CASE_RATES_SQL = f"""
WITH per_year AS (
  SELECT {fips_sql('STATE * 1000 + COUNTY', 5)} AS fips, YEAR AS year,
         sum(CASE WHEN AGEGRP IN (14, 15, 16, 17, 18) THEN TOT_POP END) AS older,
         sum(CASE WHEN AGEGRP = 0 THEN TOT_POP END) AS total
  FROM county_demographics GROUP BY 1, 2),
latest AS (
  SELECT fips, CASE WHEN total > 0 THEN older * 100.0 / total END AS share
  FROM (SELECT *, row_number() OVER (PARTITION BY fips ORDER BY year DESC) AS rn FROM per_year) WHERE rn = 1),
banded AS (
  SELECT fips, CASE WHEN share < 15 THEN 'young' WHEN share < 25 THEN 'middle' WHEN share >= 25 THEN 'old' END AS band
  FROM latest)
SELECT band, count(*) AS counties, CAST(sum(population) AS BIGINT) AS population,
       CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths,
       sum(cases) * 100000.0 / sum(population) AS cases_per_100k,
       sum(deaths) * 100000.0 / sum(population) AS deaths_per_100k
FROM ({COUNTY_LATEST_PER_CAPITA_SQL}) l JOIN banded b ON l.fips = b.fips
WHERE l.population > 0 AND b.band IS NOT NULL
GROUP BY band
"""

# SQL (DuckDB dialect) stating the rows of weekly hospital load per state.
STATE_HOSPITAL_LOAD_WEEKLY_SQL = """
WITH t AS (
  SELECT DISTINCT CASE WHEN regexp_matches(CAST(date AS VARCHAR), '^[0-9]{8}$')
           THEN TRY_CAST(substr(CAST(date AS VARCHAR), 1, 4) || '-' || substr(CAST(date AS VARCHAR), 5, 2) || '-'
                         || substr(CAST(date AS VARCHAR), 7, 2) AS DATE) END AS d,
         state, hospitalizedCurrently, inIcuCurrently, onVentilatorCurrently
  FROM state_tests)
SELECT state AS code, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS days,
       avg(hospitalizedCurrently) AS avg_hospitalized, max(hospitalizedCurrently) AS peak_hospitalized,
       avg(inIcuCurrently) AS avg_in_icu, avg(onVentilatorCurrently) AS avg_on_ventilator
FROM t WHERE d IS NOT NULL
GROUP BY state, date_trunc('week', d)
"""
