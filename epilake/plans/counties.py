"""County jobs: outbreaks, the county profile and what goes along with high rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epilake.operators import analytics as A
from epilake.operators import counties as C
from epilake.operators import datasets as D
from epilake.operators import revisions as R
from epilake.plans.analyses import CASES_LATEST_REVISION_SQL, DAILY_INCREASE_SQL
from epilake.plans.datasets import fips_sql
from epilake.session import read_feed


def weekly_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """New cases per 100,000 residents over seven days, for each county and day."""
    cases = read_feed(spark, feed_dir, "county_cases")
    populations = D.load_populations(read_feed(spark, feed_dir, "county_population"))
    residents = C.county_codes(cases).join(C.population_by_code(populations), "fips")
    increases = A.daily_increase(R.latest_revision(cases, with_fips=False), measures={"cases": "new_cases"})
    return C.weekly_rates(increases, residents)


def county_outbreaks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each county's unbroken spells of many new cases per resident."""
    return C.outbreaks(weekly_rates(spark, feed_dir))


def county_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per county: latest rates beside population and social factors."""
    return C.county_profile(
        read_feed(spark, feed_dir, "county_cases"),
        D.load_populations(read_feed(spark, feed_dir, "county_population")),
        D.load_poverty(read_feed(spark, feed_dir, "poverty_estimates")),
        D.load_education(read_feed(spark, feed_dir, "education_levels")),
        D.load_demographics(read_feed(spark, feed_dir, "county_demographics")),
    )


def county_factor_correlations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How strongly each social factor goes along with case and death rates."""
    return C.correlations(county_profile(spark, feed_dir))


def county_peers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each county's rates beside those of the ten counties most like it."""
    return C.county_peers(county_profile(spark, feed_dir))


def county_cases_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cumulative cases and deaths of each county on the seven days after the feed ends."""
    return C.forecast_totals(R.latest_revision(read_feed(spark, feed_dir, "county_cases"), with_fips=False))


_CODES_SQL = f"SELECT state, county, max({fips_sql('fips', 5)}) AS fips FROM county_cases GROUP BY state, county"
_POPULATION_SQL = f"""
SELECT {fips_sql('Id2', 5)} AS fips, CAST(sum(Population_Estimate_2018) AS BIGINT) AS population
FROM county_population GROUP BY 1"""

# SQL (DuckDB dialect) stating the rows of the counties' outbreaks: at least 100
# new cases a week per 100,000 residents, gaps of at most 14 days.
COUNTY_OUTBREAKS_SQL = f"""
WITH inc AS ({DAILY_INCREASE_SQL}),
county AS (SELECT c.state, c.county, p.population FROM ({_CODES_SQL}) c JOIN ({_POPULATION_SQL}) p ON c.fips = p.fips WHERE p.population > 0),
day AS (
  SELECT a.state, a.county, a.date, CAST(sum(b.new_cases) AS DOUBLE) * 100000 / c.population AS rate
  FROM inc a JOIN county c ON a.state = c.state AND a.county = c.county
  JOIN inc b ON a.state = b.state AND a.county = b.county AND b.date BETWEEN a.date - 6 AND a.date
  GROUP BY a.state, a.county, a.date, c.population),
high AS (
  SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY state, county ORDER BY date) <= 14 THEN 0 ELSE 1 END AS opens
  FROM day WHERE rate >= 100),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY state, county ORDER BY date) AS outbreak FROM high),
ranked AS (SELECT *, row_number() OVER (PARTITION BY state, county, outbreak ORDER BY rate DESC, date) AS place FROM numbered),
spell AS (
  SELECT state, county, min(date) AS start_date, max(date) AS end_date,
         max(CASE WHEN place = 1 THEN date END) AS peak_date, max(rate) AS peak_rate
  FROM ranked GROUP BY state, county, outbreak)
SELECT s.state, s.county, s.start_date, s.end_date,
       max(i.date) - s.end_date <= 14 AS ongoing,
       CAST(sum(CASE WHEN i.date BETWEEN s.start_date AND s.end_date THEN i.new_cases END) AS BIGINT) AS new_cases,
       s.peak_date, s.peak_rate
FROM spell s JOIN inc i ON s.state = i.state AND s.county = i.county
GROUP BY s.state, s.county, s.start_date, s.end_date, s.peak_date, s.peak_rate
"""

# SQL (DuckDB dialect) stating the rows of the county profile.
COUNTY_PROFILE_SQL = f"""
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY state, county ORDER BY date DESC) AS place FROM ({CASES_LATEST_REVISION_SQL}))
  WHERE place = 1),
people AS (
  SELECT lpad(CAST(STATE AS VARCHAR), 2, '0') || lpad(CAST(COUNTY AS VARCHAR), 3, '0') AS fips,
         sum(TOT_POP) AS everyone, sum(CASE WHEN AGEGRP >= 14 THEN TOT_POP END) AS older,
         sum(BA_MALE + BA_FEMALE) AS black, sum(H_MALE + H_FEMALE) AS hispanic
  FROM county_demographics d
  WHERE AGEGRP BETWEEN 1 AND 18 AND YEAR = (SELECT max(YEAR) FROM county_demographics e WHERE e.STATE = d.STATE AND e.COUNTY = d.COUNTY)
  GROUP BY 1)
SELECT l.state, l.county, c.fips, l.date, l.cases, l.deaths, p.population,
       CASE WHEN p.population <> 0 THEN CAST(l.cases AS DOUBLE) * 100000 / p.population END AS cases_per_100k,
       CASE WHEN p.population <> 0 THEN CAST(l.deaths AS DOUBLE) * 100000 / p.population END AS deaths_per_100k,
       v.PCTPOVALL_2018 AS poverty_pct, v.MEDHHINC_2018 AS median_income, v.Rural_urban_Continuum_Code_2013 AS rural_urban_code,
       e.Percent_bachelors_or_higher_2014_18 AS bachelors_pct,
       CASE WHEN d.everyone <> 0 THEN 100.0 * d.older / d.everyone END AS older_pct,
       CASE WHEN d.everyone <> 0 THEN 100.0 * d.black / d.everyone END AS black_pct,
       CASE WHEN d.everyone <> 0 THEN 100.0 * d.hispanic / d.everyone END AS hispanic_pct
FROM last l JOIN ({_CODES_SQL}) c ON l.state = c.state AND l.county = c.county
LEFT JOIN ({_POPULATION_SQL}) p ON c.fips = p.fips
LEFT JOIN poverty_estimates v ON c.fips = {fips_sql('v.FIPStxt', 5)}
LEFT JOIN education_levels e ON c.fips = {fips_sql('e.FIPS_Code', 5)}
LEFT JOIN people d ON c.fips = d.fips
"""

_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{factor}' AS factor, '{outcome}' AS outcome, CAST({factor} AS DOUBLE) AS x, {outcome} AS y FROM profile"
    for factor in C.FACTORS
    for outcome in C.OUTCOMES
)

# SQL (DuckDB dialect) stating the correlation of each factor with each outcome over the county profile.
COUNTY_FACTOR_CORRELATIONS_SQL = f"""
WITH profile AS ({COUNTY_PROFILE_SQL}), pairs AS ({_PAIRS_SQL})
SELECT factor, outcome, count(CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN 1 END) AS counties,
       CASE WHEN min(CASE WHEN y IS NOT NULL THEN x END) < max(CASE WHEN y IS NOT NULL THEN x END)
             AND min(CASE WHEN x IS NOT NULL THEN y END) < max(CASE WHEN x IS NOT NULL THEN y END) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY factor, outcome
"""
