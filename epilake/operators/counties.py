"""What is known about each county: outbreaks, a profile across all feeds, and
how social factors go along with case and death rates.

Feeds meet on the five-digit county code.  Everything but the cases feed has
a handful of rows per county, so the feed is reduced to one row per county, or
windowed by county, before anything is joined to it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions import fips_string
from epilake.operators.analytics import OLDER_AGE_GROUPS, PER_100K, pearson, rate
from epilake.operators.relational import resolve_column
from epilake.operators.revisions import typed_cases


def _c(df: DataFrame, name: str) -> Column:
    return F.col(f"`{resolve_column(df, name)}`")


def county_codes(cases: DataFrame) -> DataFrame:
    """``state``, ``county`` and the greatest valid ``fips`` of its rows in the raw feed."""
    code = fips_string(_c(cases, "fips"), 5).alias("fips")
    rows = cases.select(_c(cases, "state").alias("state"), _c(cases, "county").alias("county"), code)
    return rows.groupBy("state", "county").agg(F.max("fips").alias("fips"))


def population_by_code(populations: DataFrame) -> DataFrame:
    """``fips`` and ``population``, the sum of the estimates under that code."""
    known = populations.where(F.col("fips").isNotNull())
    return known.groupBy("fips").agg(F.sum("pop_estimate_2018").alias("population"))


#: Weekly new cases per 100,000 residents from which a day counts as high, and
#: the most days between two high days of one outbreak.
HIGH_RATE, GAP_DAYS = 100, 14


def weekly_rates(increases: DataFrame, residents: DataFrame) -> DataFrame:
    """Daily increases of counties with residents, with ``rate`` over seven days.

    ``rate`` is the county's new cases of the calendar days ``date``-6 to
    ``date`` per 100,000 residents.  ``residents`` has ``state``, ``county``
    and ``population``; counties without a population above 0 are left out.
    """
    week = Window.partitionBy("state", "county").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    known = increases.join(residents.where("population > 0").select("state", "county", "population"), ["state", "county"])
    return known.withColumn("rate", rate(F.sum("new_cases").over(week), F.col("population"), PER_100K))


def outbreaks(rates: DataFrame, high_rate: float = HIGH_RATE, gap_days: int = GAP_DAYS) -> DataFrame:
    """One row per outbreak: a county's high days with no long gap between them.

    ``rates`` comes from :func:`weekly_rates`.  A day is high if its rate is
    at least ``high_rate``; a high day more than ``gap_days`` after the one
    before opens a new outbreak.  An outbreak is ``ongoing`` if it ended at
    most ``gap_days`` before the county's latest row.  ``new_cases`` counts
    all days from the first to the last high day, high or not: it is the
    difference of two running sums, so only high days are grouped.

    All windows share the partitioning by county, whose series is bounded by
    the number of days.
    """
    county = Window.partitionBy("state", "county")
    by_day = county.orderBy("date")
    so_far = F.sum("new_cases").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    days = rates.select(
        "state",
        "county",
        "date",
        "rate",
        F.coalesce(so_far, F.lit(0)).alias("until"),
        F.coalesce("new_cases", F.lit(0)).alias("today"),
        F.max("date").over(county).alias("latest"),
    )
    high = days.where(F.col("rate") >= high_rate)
    opens = F.coalesce(F.datediff("date", F.lag("date").over(by_day)) > gap_days, F.lit(True))
    numbered = high.withColumn("opens", opens.cast("int")).withColumn("outbreak", F.sum("opens").over(by_day))
    peak = F.max(F.struct("rate", (-F.unix_date("date")).alias("early"), "date"))
    found = numbered.groupBy("state", "county", "outbreak").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.max("latest").alias("latest"),
        (F.max_by("until", "date") - F.min_by(F.col("until") - F.col("today"), "date")).alias("new_cases"),
        peak.alias("peak"),
    )
    return found.select(
        "state",
        "county",
        "start_date",
        "end_date",
        (F.datediff("latest", "end_date") <= gap_days).alias("ongoing"),
        "new_cases",
        F.col("peak.date").alias("peak_date"),
        F.col("peak.rate").alias("peak_rate"),
    )


def latest_counts(cases: DataFrame) -> DataFrame:
    """Each county's last day with its current counts, and its greatest valid code.

    One grouped ``max`` over a struct finds the last day and the current
    revision of that day together, so each task ships one row per county.
    Counties without any valid date are left out.
    """
    typed = typed_cases(cases)
    last = F.max(F.when(F.col("date").isNotNull(), F.struct("date", "ingested_at", "cases", "deaths"))).alias("last")
    found = typed.groupBy("state", "county").agg(F.max("fips").alias("fips"), last)
    return found.where("last is not null").select("state", "county", "fips", "last.date", "last.cases", "last.deaths")


def resident_shares(demographics: DataFrame) -> DataFrame:
    """Shares of older, Black and Hispanic residents per county, in percent.

    The age groups of a county's latest estimate year become columns in one
    conditional aggregate.  Age group 0 repeats the others' total and is left
    out of the sums.  Shares of nobody are NULL.
    """
    age, total = _c(demographics, "AGEGRP"), _c(demographics, "TOT_POP")
    code = F.concat(fips_string(_c(demographics, "STATE"), 2), fips_string(_c(demographics, "COUNTY"), 3))

    def people(count: Column, groups: Sequence[int] = tuple(range(1, 19))) -> Column:
        return F.sum(F.when(age.isin(list(groups)), count))

    yearly = demographics.groupBy(code.alias("fips"), _c(demographics, "YEAR").alias("year")).agg(
        people(total).alias("all"),
        people(total, OLDER_AGE_GROUPS).alias("older"),
        people(_c(demographics, "BA_MALE") + _c(demographics, "BA_FEMALE")).alias("black"),
        people(_c(demographics, "H_MALE") + _c(demographics, "H_FEMALE")).alias("hispanic"),
    )
    latest = yearly.groupBy("fips").agg(F.max(F.struct("year", "all", "older", "black", "hispanic")).alias("r"))
    groups = ("older", "black", "hispanic")
    return latest.select("fips", *[rate(F.col(f"r.{g}"), F.col("r.all"), 100).alias(f"{g}_pct") for g in groups])


def county_profile(
    cases: DataFrame, populations: DataFrame, poverty: DataFrame, education: DataFrame, demographics: DataFrame
) -> DataFrame:
    """One row per county of the cases feed with what the other feeds say of it.

    ``cases`` and ``demographics`` are the raw feeds; the others carry the
    five-digit ``fips`` their loads add.  Columns of a feed that lacks the
    county are NULL, and so are rates of a county without residents.
    """
    poverty = poverty.select(
        "fips",
        _c(poverty, "PCTPOVALL_2018").alias("poverty_pct"),
        _c(poverty, "MEDHHINC_2018").alias("median_income"),
        _c(poverty, "Rural_urban_Continuum_Code_2013").alias("rural_urban_code"),
    )
    education = education.select("fips", _c(education, "Percent_bachelors_or_higher_2014_18").alias("bachelors_pct"))
    joined = latest_counts(cases)
    for factors in (population_by_code(populations), poverty, education, resident_shares(demographics)):
        joined = joined.join(factors, "fips", "left")
    return joined.select(
        "state",
        "county",
        "fips",
        "date",
        "cases",
        "deaths",
        "population",
        rate(F.col("cases"), F.col("population")).alias("cases_per_100k"),
        rate(F.col("deaths"), F.col("population")).alias("deaths_per_100k"),
        *FACTORS,
    )


FACTORS = ["poverty_pct", "median_income", "rural_urban_code", "bachelors_pct", "older_pct", "black_pct", "hispanic_pct"]
OUTCOMES = ["cases_per_100k", "deaths_per_100k"]


def correlations(profile: DataFrame, factors: Sequence[str] = FACTORS, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """The Pearson correlation of every factor with every outcome.

    Each pair uses the rows in which both are present, and ``counties`` says
    how many those are; ``correlation`` is NULL for fewer than two of them
    or if either column is constant over them.  All pairs are aggregates of
    one pass, so the result is whole, one row per pair, even for an empty
    profile.
    """
    aggregates, rows = [], []
    for i, factor in enumerate(factors):
        for j, outcome in enumerate(outcomes):
            counties, correlation = pearson(F.col(factor), F.col(outcome))
            name = f"pair_{i}_{j}"
            aggregates.append(F.struct(counties.alias("counties"), correlation.alias("r")).alias(name))
            rows.append(F.struct(F.lit(factor).alias("factor"), F.lit(outcome).alias("outcome"), F.col(name).alias("found")))
    pairs = profile.agg(*aggregates).select(F.inline(F.array(*rows)))
    return pairs.select("factor", "outcome", "found.counties", F.col("found.r").alias("correlation"))


#: The most counties whose distances to each other are worked out at once.
PEER_BLOCK = 2000
_COUNTY = "state string, county string, fips string, cases_per_100k double, deaths_per_100k double"
_PEERS = f"own_state string, own_county string, distance double, {_COUNTY}"


def _scaled(profile: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Counties with all values; ``x`` has each factor with mean 0 and standard deviation 1."""
    known = profile.dropna(subset=[*OUTCOMES, *factors])
    spread = [F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("sd"), (F.min(f) < F.max(f)).alias("varies")) for f in factors]
    scales = known.agg(F.array(*spread).alias("scales"))
    scale = [F.col("scales")[k] for k in range(len(factors))]
    x = [F.when(s["varies"], (F.col(f) - s["mean"]) / s["sd"]).otherwise(0.0) for f, s in zip(factors, scale, strict=True)]
    # The scales are one row.
    return known.join(F.broadcast(scales)).select("state", "county", "fips", *OUTCOMES, F.array(*x).alias("x"))


def nearest_counties(profile: DataFrame, peers: int = 10, factors: Sequence[str] = FACTORS, block: int = PEER_BLOCK) -> DataFrame:
    """Each county's nearest others by scaled factors: a row per pair, with ``distance``.

    Every county is compared with every other, in pairs of blocks of at most
    about ``block`` counties, each a task of its own that passes on only the
    nearest; the nearest of those are the result.  Ties go to the smaller
    state, then county.
    """
    scaled = _scaled(profile, factors)
    count = -(-scaled.count() // block) or 1
    number = F.pmod(F.xxhash64("state", "county"), F.lit(count))
    others = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows = scaled.withColumn("number", number)
    own = rows.select(F.col("number").alias("i"), others.alias("j"), "*")
    other = rows.select(others.alias("i"), F.col("number").alias("j"), "*")
    other = other.toDF(*other.columns)  # columns of its own, apart from the other side's

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values(["state", "county"], key=lambda names: names.str.encode("utf-8"), ignore_index=True)
        a, b = (np.array(side["x"].tolist()).reshape(len(side), len(factors)) for side in (left, right))
        found = []
        for k, (state, county) in enumerate(zip(left["state"], left["county"], strict=True)):
            distance = np.sqrt(((b - a[k]) ** 2).sum(axis=1)) if len(b) else np.zeros(0)
            distance[(right["state"] == state) & (right["county"] == county)] = np.inf
            near = np.argsort(distance, kind="stable")[:peers]
            near = near[np.isfinite(distance[near])]
            found.append(right.iloc[near].assign(own_state=state, own_county=county, distance=distance[near]))
        names = [field.split()[0] for field in _PEERS.split(", ")]
        return pd.concat(found)[names] if found else pd.DataFrame({name: [] for name in names})

    near = own.groupBy("i", "j").cogroup(other.groupBy("i", "j")).applyInPandas(compared, _PEERS)
    ranked = Window.partitionBy("own_state", "own_county").orderBy("distance", "state", "county")
    return near.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= peers)


def county_peers(profile: DataFrame, peers: int = 10, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Each county's rates beside those of the counties most like it.

    ``profile`` comes from :func:`county_profile`.  ``peer_fips`` lists the
    ``peers`` nearest counties (see :func:`nearest_counties`), nearest first;
    a ratio above 1 says that the county is hit harder than they are.  A
    county that lacks a rate or a factor has no peers and is nobody's peer.
    """
    in_order = F.sort_array(F.collect_list(F.struct("place", "fips")))
    means = [F.avg(outcome).alias(f"peer_{outcome}") for outcome in OUTCOMES]
    found = nearest_counties(profile, peers, factors).groupBy(F.col("own_state").alias("state"), F.col("own_county").alias("county"))
    joined = profile.select("state", "county", *OUTCOMES).join(found.agg(in_order["fips"].alias("peer_fips"), *means), ["state", "county"], "left")
    ratios = [F.try_divide(outcome, f"peer_{outcome}").alias(outcome.replace("per_100k", "ratio")) for outcome in OUTCOMES]
    peer_fips = F.coalesce("peer_fips", F.array().cast("array<string>")).alias("peer_fips")
    return joined.select("state", "county", *OUTCOMES, peer_fips, *[f"peer_{outcome}" for outcome in OUTCOMES], *ratios)


#: Days that are forecast, and days over which growth is measured.
FORECAST_DAYS, GROWTH_DAYS = 7, 14


def forecast_totals(revisions: DataFrame, days: int = FORECAST_DAYS, growth_days: int = GROWTH_DAYS) -> DataFrame:
    """Each county's cumulative cases and deaths on the ``days`` days after the latest date.

    A total goes on growing as it did on average over the ``growth_days``
    days before its last known value, and never falls.  A county without any
    known deaths gets no forecast of them.
    """
    last_day = revisions.agg(F.max("date").alias("last_day"))
    until = Window.partitionBy("state", "county").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -growth_days)
    totals = ["cases", "deaths"]
    before = {f"{t}_before": F.coalesce(F.last(t, ignorenulls=True).over(until), F.lit(0)) for t in totals}
    known = [F.max(F.when(F.col(t).isNotNull(), F.struct("date", t, f"{t}_before"))).alias(f"last_{t}") for t in totals]
    counties = revisions.select("state", "county", "date", *totals).withColumns(before).groupBy("state", "county").agg(*known)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
    dated = counties.join(F.broadcast(last_day)).select("*", ahead).withColumn("date", F.date_add("last_day", F.col("ahead")))
    forecasts = []
    for t in totals:
        last = F.col(f"last_{t}")
        growth = F.greatest(last[t] - last[f"{t}_before"], F.lit(0)) / growth_days
        forecasts.append((last[t] + growth * F.datediff("date", last["date"])).alias(f"forecast_{t}"))
    return dated.select("state", "county", "date", *forecasts)


__all__ = [
    "FACTORS",
    "FORECAST_DAYS",
    "GROWTH_DAYS",
    "GAP_DAYS",
    "HIGH_RATE",
    "OUTCOMES",
    "correlations",
    "county_codes",
    "county_peers",
    "county_profile",
    "forecast_totals",
    "latest_counts",
    "nearest_counties",
    "outbreaks",
    "population_by_code",
    "resident_shares",
    "weekly_rates",
]
