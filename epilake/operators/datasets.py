"""Typing and normalisation of each raw feed into its lake dataset.

Each function takes the raw feed as a DataFrame (however it was read) and
returns the dataset; none of them reads or writes.  The output shapes are the
lake's: dates as ``date``, area codes as zero-padded text, the state lookup
columns as ``state_full`` and ``code``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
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
from epilake.operators.relational import lookup_join, resolve_column

# Lake column order of the cases dataset.
CASES_COLUMNS = ["date", "county", "state_full", "fips", "cases", "deaths", "code", "ingested_at"]


def _c(df: DataFrame, name: str):
    return F.col(f"`{resolve_column(df, name)}`")


def load_states(states: DataFrame) -> DataFrame:
    """The state lookup as (state_full, code) pairs, values unchanged."""
    return states.select(_c(states, "State").alias("state_full"), _c(states, "Code").alias("code"))


def load_cases(cases: DataFrame, states: DataFrame, how: str = "inner") -> DataFrame:
    """Type the county cases feed and add each state's two-letter code.

    ``date`` becomes a date (NULL if not a real ``yyyy-MM-dd`` date) and
    ``fips`` five-digit text.  The state is matched exactly against the
    lookup; with the default inner join, unlisted and NULL states (such as
    territories) are dropped.  Repeated and restated rows are kept.
    """
    typed = cases.select(
        parse_iso_date(_c(cases, "date")).alias("date"),
        _c(cases, "county").alias("county"),
        _c(cases, "state").alias("state_full"),
        fips_string(_c(cases, "fips"), 5).alias("fips"),
        _c(cases, "cases").cast("bigint").alias("cases"),
        _c(cases, "deaths").cast("bigint").alias("deaths"),
        _c(cases, "ingested_at").alias("ingested_at"),
    )
    coded = lookup_join(typed, load_states(states), "state_full", "state_full", {"code": "code"}, how)
    return coded.select(*CASES_COLUMNS)


def load_tests(tests: DataFrame) -> DataFrame:
    """Type the state tests feed: a real date, two-digit state codes, and the
    update-time column dropped.  Every other column is unchanged, in order."""
    out = []
    for name in tests.columns:
        low = name.lower()
        if low == "lastupdateet":
            continue
        if low == "date":
            out.append(parse_compact_date(F.col(f"`{name}`")).alias(name))
        elif low == "fips":
            out.append(fips_string(F.col(f"`{name}`"), 2).alias(name))
        else:
            out.append(F.col(f"`{name}`"))
    return tests.select(*out)


# Columns of the county death forecasts, bound by name.
PREDICTION_COLUMNS = [
    "countyfips",
    "countyname",
    "predicted_date",
    "predicted_deaths",
    "severity_county_5_day",
    "statename",
]


def load_predictions(forecasts: DataFrame) -> DataFrame:
    """Type the county death forecasts: five-digit text codes and real dates."""
    return forecasts.select(
        fips_string(_c(forecasts, "countyfips"), 5).alias("countyfips"),
        _c(forecasts, "countyname").alias("countyname"),
        parse_iso_date(_c(forecasts, "predicted_date")).alias("predicted_date"),
        _c(forecasts, "predicted_deaths").cast("double").alias("predicted_deaths"),
        _c(forecasts, "severity_county_5_day").cast("double").alias("severity_county_5_day"),
        _c(forecasts, "statename").alias("statename"),
    )


def load_populations(populations: DataFrame, estimate_column: str = "Population_Estimate_2018") -> DataFrame:
    """Rename the 2018 estimate to ``pop_estimate_2018`` and add ``fips``.

    ``fips`` is ``Id2`` as five-digit text (NULL when negative or too long);
    names and counts are kept as published, NULL and 0 included.
    """
    return populations.select(
        _c(populations, "Id").alias("Id"),
        _c(populations, "Id2").alias("Id2"),
        _c(populations, "County").alias("County"),
        _c(populations, "State").alias("State"),
        _c(populations, estimate_column).alias("pop_estimate_2018"),
        fips_string(_c(populations, "Id2"), 5).alias("fips"),
    )


def with_area_code(df: DataFrame, code_column: str, width: int = 5) -> DataFrame:
    """All columns unchanged plus ``fips``: the code column as padded text.

    A missing code column is an error.
    """
    return df.withColumn("fips", fips_string(_c(df, code_column), width))


def load_poverty(poverty: DataFrame, code_column: str = "FIPStxt") -> DataFrame:
    """Poverty estimates unchanged, plus their area code as five-digit text."""
    return with_area_code(poverty, code_column)


def load_education(education: DataFrame, code_column: str = "FIPS_Code") -> DataFrame:
    """Education shares unchanged, plus the named code column as five-digit text."""
    return with_area_code(education, code_column)


# Identifier and date columns of the polls feed that get typed.
POLL_ID_COLUMNS = ["question_id", "poll_id", "pollster_id"]
POLL_DATE_COLUMNS = ["start_date", "end_date", "election_date"]
POLL_TIMESTAMP_COLUMNS = ["created_at"]


def load_polls(polls: DataFrame) -> DataFrame:
    """Type the polls feed in one projection: ids as text, dates, timestamp.

    Text that does not parse gives NULL; other columns keep their order.
    """
    out = []
    for name in polls.columns:
        low = name.lower()
        col = F.col(f"`{name}`")
        if low in POLL_ID_COLUMNS:
            out.append(cast_id_string(col).alias(name))
        elif low in POLL_DATE_COLUMNS:
            out.append(parse_us_date(col).alias(name))
        elif low in POLL_TIMESTAMP_COLUMNS:
            out.append(parse_us_timestamp(col).alias(name))
        else:
            out.append(col)
    return polls.select(*out)


def load_demographics(demographics: DataFrame) -> DataFrame:
    """County age and sex estimates, read unchanged."""
    return demographics


def time_dimension(dates: DataFrame, date_column: str = "date") -> DataFrame:
    """One row per distinct non-NULL date, with its calendar parts.

    Distinct runs before the derivations, so the parts are computed once per
    date, not once per fact row.  Dates absent from the input are not filled.
    """
    d = F.col(f"`{resolve_column(dates, date_column)}`")
    distinct = dates.where(d.isNotNull()).select(d.alias("date_ts")).distinct()
    parts = calendar_parts("date_ts")
    return distinct.select(
        F.date_format("date_ts", "yyyy-MM-dd").alias("date"),
        F.col("date_ts"),
        *[parts[k].cast("int").alias(k) for k in ("day", "week", "month", "year", "weekday")],
    )


__all__ = [
    "CASES_COLUMNS",
    "load_cases",
    "load_demographics",
    "load_education",
    "load_polls",
    "load_populations",
    "load_poverty",
    "load_predictions",
    "load_states",
    "load_tests",
    "time_dimension",
    "with_area_code",
]
