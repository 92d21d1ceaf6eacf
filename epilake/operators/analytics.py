"""Trend, per-capita and distribution analyses over the lake datasets.

Every window here is partitioned by a county or a state, whose series is
bounded by the number of days, and every aggregate is a grouped aggregate
that Spark combines map-side before shuffling.  Populations are always summed
from their own table, never after joining them to daily facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions import calendar_parts, fips_string, month_start, parse_compact_date, parse_iso_date, week_start
from epilake.operators.relational import bounded_broadcast, resolve_column
from epilake.operators.revisions import increase_over

PER_100K = 100_000


def _c(df: DataFrame, name: str) -> Column:
    return F.col(f"`{resolve_column(df, name)}`")


def rate(count: Column, population: Column, per: int = PER_100K) -> Column:
    """``count × per / population`` as a double; NULL for a 0 or NULL
    population or a NULL count."""
    return F.when(population != 0, count.cast("double") * F.lit(per) / population.cast("double"))


def pearson(x: Column, y: Column, least: int = 2) -> tuple[Column, Column]:
    """Two aggregates: the rows that have both values, and their correlation.

    The correlation is NULL for fewer than ``least`` such rows or if either
    side is constant over them.
    """
    both = x.isNotNull() & y.isNotNull()
    x, y = (F.when(both, side.cast("double")) for side in (x, y))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & (F.count(x) >= least)
    return F.count(x), F.try_divide(F.covar_pop(x, y), F.when(varies, F.stddev_pop(x) * F.stddev_pop(y)))


def daily_increase(
    df: DataFrame,
    keys: Sequence[str] = ("state", "county"),
    order: str = "date",
    measures: Mapping[str, str] | None = None,
    cumulative: bool = True,
) -> DataFrame:
    """Add the day-over-day change of running totals, per key in date order.

    ``measures`` maps a total's column to the name of its change (default
    cases → new_cases, deaths → new_deaths).  A change is the total minus
    the last earlier non-NULL total (0 if none) and NULL when the total is
    NULL, so totals 3, 5, NULL, 4 give 3, 2, NULL, -1 and the non-NULL
    changes of a key sum to its last non-NULL total.  With
    ``cumulative=False`` the measures already are daily counts and are
    copied as they are (no window, no shuffle).
    """
    measures = dict(measures or {"cases": "new_cases", "deaths": "new_deaths"})
    if not cumulative:
        return df.withColumns({new: _c(df, total) for total, new in measures.items()})
    w = Window.partitionBy(*[_c(df, k) for k in keys]).orderBy(_c(df, order))
    return df.withColumns({new: increase_over(_c(df, total), w) for total, new in measures.items()})


def county_trend(increases: DataFrame, period: str = "week") -> DataFrame:
    """New cases and deaths by county and period (weeks start on Monday).

    ``fips`` is the county's smallest non-NULL code over all its rows.  The
    county-wide minimum is a window over the same (state, county)
    partitioning as the increases, and the period aggregate reuses it, so
    the whole chain needs one shuffle.
    """
    if period == "week":
        start = week_start("date")
    elif period == "month":
        start = month_start("date")
    else:
        start = F.date_trunc(period, F.col("date")).cast("date")
    county = Window.partitionBy("state", "county")
    with_fips = increases.withColumns(
        {"fips": F.min("fips").over(county), "week_start": start}
    )
    # fips is constant within a county here, so grouping by it changes no
    # group and keeps the aggregate a hash aggregate over fixed-width sums.
    return with_fips.groupBy("state", "county", "fips", "week_start").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
    ).select("state", "county", "fips", "week_start", "new_cases", "new_deaths")


def tests_weekly(tests: DataFrame) -> DataFrame:
    """Weekly new tests, positives and deaths per state code from the tests feed.

    The date is parsed from ``yyyyMMdd``; changes are computed per state as
    in :func:`daily_increase` and summed per Monday-started week.  An exact
    repeat of a state-day follows its twin in the window and so changes
    nothing (its increase is 0, or NULL with it), which makes removing
    repeats, and the shuffle that would cost, unnecessary for these sums.
    """
    cols = ["date", "state", "totalTestResults", "positive", "death"]
    base = tests.select(*[_c(tests, c).alias(c) for c in cols])
    base = base.withColumn("date", parse_compact_date("date")).where(F.col("date").isNotNull())
    inc = daily_increase(
        base,
        keys=("state",),
        measures={"totalTestResults": "new_tests", "positive": "new_positives", "death": "new_test_deaths"},
    )
    return inc.groupBy(F.col("state").alias("code"), week_start("date").alias("week_start")).agg(
        F.sum("new_tests").alias("new_tests"),
        F.sum("new_positives").alias("new_positives"),
        F.sum("new_test_deaths").alias("new_test_deaths"),
    )


# Point-in-time measures of the tests feed (people in hospital on the day).
CURRENT_LOAD_COLUMNS = ["hospitalizedCurrently", "inIcuCurrently", "onVentilatorCurrently"]


def hospital_load_weekly(tests: DataFrame) -> DataFrame:
    """Weekly hospital load per state code from the tests feed's current counts.

    Exact repeats count once.  For each Monday-started week: the days
    reported, the mean and peak of people in hospital, and the means of
    people in intensive care and on ventilators (NULL days skipped).
    """
    cols = ["date", "state"] + CURRENT_LOAD_COLUMNS
    base = tests.select(*[_c(tests, c).alias(c) for c in cols]).distinct()
    dated = base.withColumn("date", parse_compact_date("date")).where(F.col("date").isNotNull())
    return dated.groupBy(F.col("state").alias("code"), week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("hospitalizedCurrently").alias("avg_hospitalized"),
        F.max("hospitalizedCurrently").alias("peak_hospitalized"),
        F.avg("inIcuCurrently").alias("avg_in_icu"),
        F.avg("onVentilatorCurrently").alias("avg_on_ventilator"),
    )


#: Days by which a measure may follow new positive tests, and the least pairs of days for a correlation.
LAG_DAYS, LEAST_PAIRS = 42, 30


def wave_lags(tests: DataFrame, lag_days: int = LAG_DAYS, least_pairs: int = LEAST_PAIRS) -> DataFrame:
    """How hospital load and deaths follow new positive tests, by state and lag.

    The rise of positives over seven days is paired with people in hospital,
    and with the rise of deaths, 0 to ``lag_days`` days later.  ``best`` marks
    the lag with the greatest correlation, the smallest if tied.  Exact
    repeats count once; a state has one row per day otherwise.  Each day
    meets ``lag_days`` + 1 others, so the pairs grow with the days.
    """
    cols = ["date", "state", "positive", "death", "hospitalizedCurrently"]
    days = tests.select(*[_c(tests, c).alias(c) for c in cols]).distinct()
    days = days.withColumn("date", parse_compact_date("date")).where(F.col("date").isNotNull())
    week_before = Window.partitionBy("state").orderBy(F.unix_date("date")).rangeBetween(-7, -7)
    rises = {name: F.col(name) - F.max(name).over(week_before) for name in ("positive", "death")}
    days = days.select("state", "date", rises["positive"].alias("rise"), rises["death"].alias("death"), "hospitalizedCurrently")
    lags = F.explode(F.sequence(F.lit(0), F.lit(lag_days))).alias("lag_days")
    earlier = days.select("state", "date", "rise", lags).withColumn("date", F.date_add("date", F.col("lag_days")))
    paired = earlier.join(days.drop("rise"), ["state", "date"], "left")
    found = []
    for measure in ("hospitalizedCurrently", "death"):
        pairs, correlation = pearson(F.col("rise"), F.col(measure), least_pairs)
        found.append(F.struct(F.lit(measure).alias("measure"), pairs.alias("pairs"), correlation.alias("correlation")))
    rows = paired.groupBy("state", "lag_days").agg(F.array(*found).alias("found")).select("state", "lag_days", F.inline("found"))
    ranked = Window.partitionBy("state", "measure").orderBy(F.col("correlation").desc_nulls_last(), "lag_days")
    best = (F.row_number().over(ranked) == 1) & F.col("correlation").isNotNull()
    return rows.select("state", "measure", "lag_days", "pairs", "correlation", best.alias("best"))


def weekly_positivity(tests: DataFrame) -> DataFrame:
    """Share of new tests that were positive, per state code and week.

    From the tests feed's own totals (see :func:`tests_weekly`);
    ``positivity`` is NULL when the week has no positive number of new
    tests or no new positives.
    """
    weekly = tests_weekly(tests)
    share = F.when(F.col("new_tests") > 0, F.col("new_positives").cast("double") / F.col("new_tests"))
    return weekly.select("code", "week_start", "new_tests", "new_positives", share.alias("positivity"))


def cases_weekly_by_code(trend: DataFrame, states: DataFrame) -> DataFrame:
    """County trends of listed states summed per state code and week."""
    lookup = states.select(_c(states, "State").alias("__state"), _c(states, "Code").alias("code"))
    coded = trend.join(bounded_broadcast(lookup), F.col("state") == F.col("__state"), "inner")
    return coded.groupBy("code", "week_start").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )


def state_trend(trend: DataFrame, states: DataFrame, tests: DataFrame) -> DataFrame:
    """Weekly cases, deaths, tests and positives per state from both facts.

    Each fact is first aggregated to (code, week), so the full outer join
    meets two small tables; a side missing for a week gives NULLs.
    """
    cases = cases_weekly_by_code(trend, states)
    tests_side = tests_weekly(tests)
    return cases.join(tests_side, ["code", "week_start"], "full").select(
        "code", "week_start", "new_cases", "new_deaths", "new_tests", "new_positives", "new_test_deaths"
    )


def per_capita(
    trend: DataFrame,
    populations: DataFrame,
    level: str = "county",
    per: int = PER_100K,
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scale a trend by population, per ``per`` residents.

    ``level='county'`` matches the trend's ``fips`` to the populations'
    ``fips``; ``level='state'`` sums county populations per state name first
    and matches the trend's ``state``.  Each population is taken once from
    its own table, never summed over days.
    """
    measures = dict(measures or {"new_cases": "cases_per_100k", "new_deaths": "deaths_per_100k"})
    if level == "county":
        pop = populations.select(F.col("fips").alias("__fips"), F.col("pop_estimate_2018").alias("population"))
        joined = trend.join(pop, F.col("fips") == F.col("__fips"), "left").drop("__fips")
    elif level == "state":
        pop = populations.groupBy(F.col("State").alias("__state")).agg(
            F.sum("pop_estimate_2018").alias("population")
        )
        joined = trend.join(pop, F.col("state") == F.col("__state"), "left").drop("__state")
    else:
        raise ValueError("level must be 'county' or 'state'")
    return joined.withColumns({name: rate(F.col(m), F.col("population"), per) for m, name in measures.items()})


def total_test_results(tests: DataFrame) -> DataFrame:
    """positive + negative; the non-NULL side when one is missing; NULL if both."""
    p, n = _c(tests, "positive"), _c(tests, "negative")
    return tests.select(
        _c(tests, "date").alias("date"),
        _c(tests, "state").alias("state"),
        p.alias("positive"),
        n.alias("negative"),
        F.coalesce(p + n, p, n).alias("total_test_results"),
    )


def cumulative_decreases(revisions: DataFrame) -> DataFrame:
    """County-days whose cumulative cases fall below the previous row's."""
    w = Window.partitionBy("state", "county").orderBy("date")
    prev = revisions.withColumn("previous_cases", F.lag("cases").over(w))
    return prev.where(F.col("cases") < F.col("previous_cases")).select(
        "state",
        "county",
        "date",
        "previous_cases",
        "cases",
        (F.col("previous_cases") - F.col("cases")).alias("decrease"),
    )


LATE_AFTER_DAYS = 2


def late_arrivals(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Delivery delay of the cases feed by state and month, every row counted."""
    d = parse_iso_date(_c(raw, "date"))
    typed = raw.select(
        _c(raw, "state").alias("state"),
        d.alias("date"),
        F.datediff(F.to_date(_c(raw, "ingested_at")), d).alias("delay_days"),
    ).where(F.col("date").isNotNull())
    return typed.groupBy("state", month_start("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay_days") > late_after_days, 1)).alias("late_rows"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


def rolling_average(increases: DataFrame, days: int = 7) -> DataFrame:
    """Mean of non-NULL new cases over the calendar days date-(days-1)..date.

    A range frame over the day number skips missing days; ``days7`` is how
    many values were averaged.
    """
    w = (
        Window.partitionBy("state", "county")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), 0)
    )
    return increases.select(
        "date",
        "state",
        "county",
        "new_cases",
        F.avg("new_cases").over(w).alias("avg7"),
        F.count("new_cases").over(w).cast("int").alias("days7"),
    )


def latest_per_capita(cases: DataFrame, populations: DataFrame, per: int = PER_100K) -> DataFrame:
    """Each county's latest cumulative cases and deaths per ``per`` residents.

    ``cases`` has typed deliveries, repeats and restatements included.  One
    grouped ``max`` finds the last day and its current revision together, so
    each task ships one row per county; the population is matched on ``fips``.
    """
    latest = cases.where(F.col("date").isNotNull()).groupBy("state", "county").agg(
        F.max(F.struct("date", "ingested_at", "cases", "deaths", "fips")).alias("r")
    ).select("state", "county", "r.fips", "r.date", "r.cases", "r.deaths")
    pop = populations.select(F.col("fips").alias("__fips"), F.col("pop_estimate_2018").alias("population"))
    joined = latest.join(pop, F.col("fips") == F.col("__fips"), "left").drop("__fips")
    return joined.withColumns(
        {
            "cases_per_100k": rate(F.col("cases"), F.col("population"), per),
            "deaths_per_100k": rate(F.col("deaths"), F.col("population"), per),
        }
    )


def top_counties(latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` counties with the highest case rate per state.

    Ties go to the county name in ascending text order.  Spark plans the
    ranked filter as a per-partition group limit before the shuffle, so each
    task ships at most ``k`` rows per state.
    """
    rated = latest.where(F.col("cases_per_100k").isNotNull())
    w = Window.partitionBy("state").orderBy(F.col("cases_per_100k").desc(), F.col("county").asc())
    ranked = rated.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "state", F.col("rank").cast("int").alias("rank"), "county", "fips", "cases", "population", "cases_per_100k"
    )


PERCENTILE_ACCURACY = 10_000


def rate_percentiles(latest: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of county case rates per state.

    ``percentile_approx`` keeps a mergeable quantile summary per state, so
    the aggregate is partial-then-final; its results are actual values with
    rank error at most ``1/accuracy`` of the count.
    """
    rated = latest.where(F.col("cases_per_100k").isNotNull())
    return rated.groupBy("state").agg(
        F.count(F.lit(1)).alias("counties"),
        F.percentile_approx("cases_per_100k", [0.5, 0.9], accuracy).alias("p"),
    ).select("state", "counties", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


HLL_LG_K = 12


def approx_distinct_counties(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct counties reporting per state and month.

    A mergeable HyperLogLog sketch per group; it counts small sets exactly
    and has a relative standard error of about ``1.04 / sqrt(2**lg_k)``.
    """
    d = parse_iso_date(_c(raw, "date"))
    typed = raw.select(_c(raw, "state").alias("state"), _c(raw, "county").alias("county"), d.alias("date"))
    return typed.where(F.col("date").isNotNull()).groupBy(
        "state", month_start("date").alias("month_start")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("county", lg_k)).cast("bigint").alias("counties_estimate"),
    )


def forecast_vs_actual(predictions: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each county death forecast against the deaths reported for that day."""
    forecasts = (
        predictions.select("countyfips", "predicted_date", "predicted_deaths")
        .where(F.col("countyfips").isNotNull() & F.col("predicted_date").isNotNull())
        .distinct()
    )
    actual = revisions.select(
        F.col("fips").alias("__fips"), F.col("date").alias("__date"), F.col("deaths").alias("actual_deaths")
    ).where(F.col("__fips").isNotNull())
    joined = forecasts.join(
        actual,
        (F.col("countyfips") == F.col("__fips")) & (F.col("predicted_date") == F.col("__date")),
        "left",
    )
    return joined.select(
        "countyfips",
        "predicted_date",
        "predicted_deaths",
        "actual_deaths",
        (F.col("predicted_deaths") - F.col("actual_deaths")).alias("error"),
    )


def forecast_comparison(
    predictions: DataFrame, revisions: DataFrame, lead_days: int = 5, growth_days: int = 14
) -> DataFrame:
    """How far published death forecasts and the county's own trend miss, per county.

    The trend of a day starts from the last total known ``lead_days`` days
    before, and goes on growing as it did on average over the ``growth_days``
    days up to then.  Only days with a forecast, a trend and a reported total
    count, so both are scored on the same days.

    Result: ``countyfips``, ``days``, the mean absolute errors
    ``published_error`` and ``trend_error``, and ``published_closer``, the
    number of days on which the published forecast missed by less.
    """
    county = Window.partitionBy("state", "county").orderBy(F.unix_date("date"))

    def known(days_ago: int) -> Column:
        return F.last("deaths", ignorenulls=True).over(county.rangeBetween(Window.unboundedPreceding, -days_ago))

    last, before = known(lead_days), F.coalesce(known(lead_days + growth_days), F.lit(0))
    trend = last + F.greatest(last - before, F.lit(0)) * lead_days / growth_days
    reported = revisions.where("fips is not null and date is not null").select(
        F.col("fips").alias("countyfips"), F.col("date").alias("predicted_date"), "deaths", trend.alias("trend")
    )
    published = predictions.select("countyfips", "predicted_date", "predicted_deaths").distinct()
    misses = published.join(reported, ["countyfips", "predicted_date"]).select(
        "countyfips",
        F.abs(F.col("predicted_deaths") - F.col("deaths")).alias("published"),
        F.abs(F.col("trend") - F.col("deaths")).alias("own"),
    )
    return misses.where("published is not null and own is not null").groupBy("countyfips").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("published").alias("published_error"),
        F.avg("own").alias("trend_error"),
        F.count_if(F.col("published") < F.col("own")).alias("published_closer"),
    )


def poverty_band(pct: Column) -> Column:
    """'low' below 10, 'mid' from 10 to below 20, 'high' from 20."""
    return F.when(pct < 10, "low").when(pct < 20, "mid").when(pct >= 20, "high")


def poverty_band_rates(poverty: DataFrame, latest: DataFrame, per: int = PER_100K) -> DataFrame:
    """Latest case rates of counties grouped by poverty band."""
    counties = poverty.where(F.col("fips").isNotNull() & ~F.col("fips").endswith("000")).select(
        F.col("fips").alias("__fips"), poverty_band(_c(poverty, "PCTPOVALL_2018")).alias("band")
    )
    joined = latest.join(counties, F.col("fips") == F.col("__fips"), "inner").where(
        (F.col("population") > 0) & F.col("band").isNotNull()
    )
    return joined.groupBy("band").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("population").alias("population"),
        F.sum("cases").alias("cases"),
    ).withColumn("cases_per_100k", rate(F.col("cases"), F.col("population"), per))


def education_band(share: Column) -> Column:
    """'low' below 20 % of adults with a bachelor's degree or more, 'mid' from
    20 to below 35, 'high' from 35."""
    return F.when(share < 20, "low").when(share < 35, "mid").when(share >= 35, "high")


def education_band_rates(education: DataFrame, latest: DataFrame, per: int = PER_100K) -> DataFrame:
    """Latest case and death rates of counties grouped by adult education.

    County rows of the education shares (codes not ending in ``000``) are
    joined to each county's latest rates on the five-digit code; counties
    with a positive population and a known share count.
    """
    counties = education.where(F.col("fips").isNotNull() & ~F.col("fips").endswith("000")).select(
        F.col("fips").alias("__fips"),
        education_band(_c(education, "Percent_bachelors_or_higher_2014_18")).alias("band"),
    )
    joined = latest.join(counties, F.col("fips") == F.col("__fips"), "inner").where(
        (F.col("population") > 0) & F.col("band").isNotNull()
    )
    return joined.groupBy("band").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("population").alias("population"),
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
    ).withColumns(
        {
            "cases_per_100k": rate(F.col("cases"), F.col("population"), per),
            "deaths_per_100k": rate(F.col("deaths"), F.col("population"), per),
        }
    )


# Census age groups 14 to 18 cover ages 65 and over; group 0 is all ages.
OLDER_AGE_GROUPS = [14, 15, 16, 17, 18]
ALL_AGES_GROUP = 0


def older_share(demographics: DataFrame) -> DataFrame:
    """Each county's share of residents aged 65 and over, latest estimate year.

    Returns ``fips`` (state and county codes as five digits), ``year`` and
    ``older_share`` in percent.  One grouped aggregate per county and year,
    then a grouped ``max`` picks the latest year; both combine map-side.
    """
    fips = fips_string((_c(demographics, "STATE") * 1000 + _c(demographics, "COUNTY")).cast("bigint"), 5)
    agegrp, pop = _c(demographics, "AGEGRP"), _c(demographics, "TOT_POP")
    per_year = demographics.groupBy(fips.alias("fips"), _c(demographics, "YEAR").alias("year")).agg(
        F.sum(F.when(agegrp.isin(OLDER_AGE_GROUPS), pop)).alias("older"),
        F.sum(F.when(agegrp == ALL_AGES_GROUP, pop)).alias("total"),
    )
    latest = per_year.groupBy("fips").agg(F.max(F.struct("year", "older", "total")).alias("r"))
    return latest.select(
        "fips",
        F.col("r.year").alias("year"),
        F.when(F.col("r.total") > 0, F.col("r.older") * 100.0 / F.col("r.total")).alias("older_share"),
    )


def older_band(share: Column) -> Column:
    """'young' below 15 % aged 65 and over, 'middle' from 15 to below 25, 'old' from 25."""
    return F.when(share < 15, "young").when(share < 25, "middle").when(share >= 25, "old")


def older_population_rates(demographics: DataFrame, latest: DataFrame, per: int = PER_100K) -> DataFrame:
    """Latest case and death rates of counties grouped by their share of older residents."""
    shares = older_share(demographics).select(F.col("fips").alias("__fips"), older_band(F.col("older_share")).alias("band"))
    joined = latest.join(shares, F.col("fips") == F.col("__fips"), "inner").where(
        (F.col("population") > 0) & F.col("band").isNotNull()
    )
    return joined.groupBy("band").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("population").alias("population"),
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
    ).withColumns(
        {
            "cases_per_100k": rate(F.col("cases"), F.col("population"), per),
            "deaths_per_100k": rate(F.col("deaths"), F.col("population"), per),
        }
    )


def poll_weekly_averages(polls: DataFrame) -> DataFrame:
    """Average candidate share per state, week of poll end and party.

    Repeated answers count once.  National polls (no state) form their own
    group.  ``answers`` counts answers, ``polls`` distinct polls.  Both
    aggregates combine map-side, so a pollster that publishes daily adds
    rows to a group without gathering them in one task.
    """
    answers = polls.select(
        "question_id", "candidate_id", "poll_id", "state", "end_date", "candidate_party", "pct"
    ).distinct()
    dated = answers.where(F.col("end_date").isNotNull())
    return dated.groupBy("state", week_start("end_date").alias("week_start"), "candidate_party").agg(
        F.count(F.lit(1)).alias("answers"),
        F.countDistinct("poll_id").alias("polls"),
        F.avg("pct").alias("avg_pct"),
    )


def polls_with_case_rates(
    polls: DataFrame, increases: DataFrame, populations: DataFrame, states: DataFrame, per: int = PER_100K
) -> DataFrame:
    """Every poll answer with the new cases per resident where and while the poll was taken.

    A poll's area is its state, or every state of the lookup for a national
    poll.  ``new_cases`` adds up the area's daily increases from ``start_date``
    to ``end_date``: the difference of two running totals, looked up by day,
    so no answer meets more than two rows.  Without valid dates the cases are
    NULL.  Exact repeats count once; no answer is dropped.

    Running totals have one row per state and day, so they are broadcast
    after a check of their number.
    """
    listed = states.select(_c(states, "State").alias("state")).distinct()
    # The area of a national poll is the null state, which no row of the feeds has.
    national = lambda rows: rows.join(bounded_broadcast(listed), "state", "left_semi").withColumn("state", F.lit(None).cast("string"))
    daily = increases.where(F.col("state").isNotNull() & F.col("date").isNotNull()).groupBy("state", "date").agg(F.sum("new_cases").alias("n"))
    people = populations.select(F.col("State").alias("state"), "pop_estimate_2018").where(F.col("state").isNotNull())
    people = people.unionByName(national(people)).groupBy("state").agg(F.sum("pop_estimate_2018").alias("population"))

    first, last = daily.agg(F.min("date"), F.max("date")).first()
    answers = polls.select(*POLL_ANSWER_COLUMNS).distinct()
    valid = F.col("end_date") >= F.col("start_date")
    field_days = F.when(valid, F.datediff("end_date", "start_date") + 1)
    found = answers.withColumn("field_days", field_days).withColumn("new_cases", F.when(valid, F.lit(0).cast("long")))
    if first is not None:
        areas = daily.unionByName(national(daily))
        calendar = areas.select("state").distinct().select("state", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
        same_day = F.col("d.state").eqNullSafe(F.col("a.state")) & (F.col("d.date") == F.col("a.date"))
        by_day = areas.groupBy("state", "date").agg(F.sum("n").alias("n"))
        dense = calendar.alias("d").join(by_day.alias("a"), same_day, "left").select("d.state", "d.date", "n")
        so_far = F.sum("n").over(Window.partitionBy("state").orderBy("date"))
        totals = bounded_broadcast(dense.select(F.col("state").alias("area"), F.col("date").alias("day"), F.coalesce(so_far, F.lit(0)).alias("total")))
        for name, day in (("before", F.date_sub("start_date", 1)), ("until", F.col("end_date"))):
            side = totals.withColumnsRenamed({"area": f"{name}_area", "day": f"{name}_day", "total": name})
            met = F.col("state").eqNullSafe(F.col(f"{name}_area")) & (F.least(day, F.lit(last)) == F.col(f"{name}_day"))
            found = found.join(side, met, "left").drop(f"{name}_area", f"{name}_day")
        cases = F.coalesce("until", F.lit(0)) - F.coalesce("before", F.lit(0))
        found = found.withColumn("new_cases", F.when(valid, cases)).drop("before", "until")
    people = bounded_broadcast(people.withColumnRenamed("state", "area"))
    joined = found.join(people, F.col("state").eqNullSafe(F.col("area")), "left")
    daily_rate = rate(F.col("new_cases"), F.col("population"), per) / F.col("field_days")
    return joined.select(*POLL_ANSWER_COLUMNS, "field_days", "new_cases", "population", daily_rate.alias("daily_cases_per_100k"))


POLL_ANSWER_COLUMNS = ["question_id", "candidate_id", "state", "candidate_party", "pct", "start_date", "end_date"]


def pollster_weighted_averages(polls: DataFrame) -> DataFrame:
    """Average candidate share per state, week and party, every pollster weighing the same.

    A pollster's answers in a group are averaged first, then the pollsters,
    so one that publishes daily counts no more than one that polls once.
    Repeated answers count once and national polls (no state) form groups of
    their own.  ``answers``, ``polls`` and ``pollsters`` say what a mean rests
    on.  Answers are added up per poll before they are shuffled by pollster,
    and a poll that several pollsters share is counted at one of them.
    """
    group = ["state", "week_start", "candidate_party"]
    answers = polls.where(F.col("end_date").isNotNull()).select(
        "question_id", "candidate_id", "poll_id", "pollster_id", "state", week_start("end_date").alias("week_start"), "candidate_party", "pct"
    ).distinct()
    per_poll = answers.groupBy(*group, "poll_id", "pollster_id").agg(
        F.sum("pct").alias("pct"), F.count("pct").alias("given"), F.count(F.lit(1)).alias("answers")
    )
    same_poll = Window.partitionBy(*group, "poll_id").orderBy("pollster_id")
    first = (F.row_number().over(same_poll) == 1) & F.col("poll_id").isNotNull()
    per_pollster = per_poll.withColumn("polls", first.cast("int")).groupBy(*group, "pollster_id").agg(
        F.try_divide(F.sum("pct"), F.sum("given")).alias("pct"), F.sum("answers").alias("answers"), F.sum("polls").alias("polls")
    )
    return per_pollster.groupBy(*group).agg(
        F.avg("pct").alias("avg_pct"),
        F.sum("answers").alias("answers"),
        F.sum("polls").alias("polls"),
        F.count("pollster_id").alias("pollsters"),
    )


def region_weekly(
    cases_by_code: DataFrame,
    regions: DataFrame,
    states: DataFrame,
    populations: DataFrame,
    per: int = PER_100K,
) -> DataFrame:
    """Weekly new cases per ``per`` residents for caller-defined state regions.

    ``regions`` maps a state name (``State``) to a ``region``.  Cases reach
    a region through the state's code; the population is the sum of the
    region's county populations, computed from the populations table alone.
    """
    region_map = regions.select(_c(regions, "State").alias("__state"), _c(regions, "region").alias("region"))
    codes = states.select(_c(states, "State").alias("__state"), _c(states, "Code").alias("__code"))
    code_region = region_map.join(codes, "__state", "inner").select("__code", "region")
    weekly = (
        cases_by_code.where(F.col("new_cases").isNotNull())
        .join(bounded_broadcast(code_region), F.col("code") == F.col("__code"), "inner")
        .groupBy("region", "week_start")
        .agg(F.sum("new_cases").alias("new_cases"))
    )
    pop = (
        populations.join(bounded_broadcast(region_map), F.col("State") == F.col("__state"), "inner")
        .groupBy("region")
        .agg(F.sum("pop_estimate_2018").alias("population"))
    )
    return weekly.join(pop, "region", "left").select(
        "region",
        "week_start",
        "new_cases",
        "population",
        rate(F.col("new_cases"), F.col("population"), per).alias("cases_per_100k"),
    )


def enrich_facts(
    fact: DataFrame, populations: DataFrame, time: DataFrame | None, level: str = "county"
) -> DataFrame:
    """Add population and calendar columns to every fact row, none dropped.

    ``level='county'`` matches five-digit ``fips``; ``level='state'`` sums
    county populations per two-digit state code first and matches the
    fact's two-digit ``fips``.  Calendar parts come from ``time`` on
    ``date = date_ts``.  When ``time`` is None the dimension is the one built
    from these same facts (one row per distinct non-NULL date), and since
    joining it gives exactly the parts of each row's own date, they are
    computed in place instead: no second pass over the facts, no join.
    """
    if level == "county":
        pop = populations.select(F.col("fips").alias("__pfips"), "pop_estimate_2018")
    elif level == "state":
        pop = populations.groupBy(F.substring("fips", 1, 2).alias("__pfips")).agg(
            F.sum("pop_estimate_2018").alias("pop_estimate_2018")
        )
    else:
        raise ValueError("level must be 'county' or 'state'")
    parts = ["day", "week", "month", "year", "weekday"]
    out = fact.join(pop, F.col("fips") == F.col("__pfips"), "left")
    if time is None:
        derived = calendar_parts("date")
        calendar = [derived[p].cast("int").alias(p) for p in parts]
    else:
        cal = time.select(F.col("date_ts").alias("__date_ts"), *parts)
        out = out.join(cal, F.col("date") == F.col("__date_ts"), "left")
        calendar = [F.col(p) for p in parts]
    return out.select(*[F.col(f"`{c}`") for c in fact.columns], "pop_estimate_2018", *calendar)


__all__ = [
    "CURRENT_LOAD_COLUMNS",
    "HLL_LG_K",
    "LATE_AFTER_DAYS",
    "PERCENTILE_ACCURACY",
    "PER_100K",
    "approx_distinct_counties",
    "cases_weekly_by_code",
    "county_trend",
    "cumulative_decreases",
    "daily_increase",
    "education_band",
    "education_band_rates",
    "enrich_facts",
    "forecast_comparison",
    "forecast_vs_actual",
    "hospital_load_weekly",
    "late_arrivals",
    "latest_per_capita",
    "pearson",
    "per_capita",
    "OLDER_AGE_GROUPS",
    "older_band",
    "older_population_rates",
    "older_share",
    "polls_with_case_rates",
    "pollster_weighted_averages",
    "poll_weekly_averages",
    "poverty_band",
    "poverty_band_rates",
    "rate",
    "rate_percentiles",
    "region_weekly",
    "rolling_average",
    "state_trend",
    "tests_weekly",
    "wave_lags",
    "weekly_positivity",
    "top_counties",
    "total_test_results",
]
