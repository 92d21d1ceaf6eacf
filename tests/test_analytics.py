"""Increases, revisions, trends, rates, top-k and sketches on rows built here."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from epilake.operators import analytics as A
from epilake.operators import revisions as R

D0 = dt.date(2020, 3, 1)


def _day(i):
    return D0 + dt.timedelta(days=i)


def test_increase_measures_from_last_known_total(spark):
    df = spark.createDataFrame(
        [(_day(i), "S", "C", v) for i, v in enumerate([3, 5, None, 4])], "date date, state string, county string, cases bigint"
    )
    out = A.daily_increase(df, measures={"cases": "new_cases"}).orderBy("date")
    assert [r["new_cases"] for r in out.collect()] == [3, 2, None, -1]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 10_000)), min_size=1, max_size=15))
def test_increases_sum_to_last_total(spark, totals):
    rows = [(_day(i), "S", "C", v) for i, v in enumerate(totals)]
    df = spark.createDataFrame(rows, "date date, state string, county string, cases bigint")
    got = [r["new_cases"] for r in A.daily_increase(df, measures={"cases": "new_cases"}).collect()]
    known = [v for v in totals if v is not None]
    assert sum(v for v in got if v is not None) == (known[-1] if known else 0)


def test_latest_revision_rule(spark):
    t1, t2 = dt.datetime(2020, 3, 2), dt.datetime(2020, 3, 9)
    # Made-up deliveries of one county-day: a repeat, a restatement, a tie on time.
    raw = spark.createDataFrame(
        [
            ("2020-03-01", "C", "S", "1004", 5, 1, t1),
            ("2020-03-01", "C", "S", "1004", 5, 1, t1),
            ("2020-03-01", "C", "S", "1004.0", 7, None, t2),
            ("2020-03-01", "C", "S", "01004", 7, 2, t2),
            ("2020-02-30", "C", "S", "1004", 9, 9, t2),
            (None, "C", "S", "1004", 9, 9, t2),
        ],
        "date string, county string, state string, fips string, cases bigint, deaths bigint, ingested_at timestamp_ntz",
    )
    rows = R.latest_revision(raw).collect()
    assert [tuple(r) for r in rows] == [(D0, "C", "S", "01004", 7, 2, t2)]


def test_validation_reasons_in_order(spark):
    states = spark.createDataFrame([("Aldora", "A.", "AL")], "State string, Abbrev string, Code string")
    t = dt.datetime(2020, 3, 2)
    raw = spark.createDataFrame(
        [
            ("bad", "C", "Nowhere", "x", -1, None, t),
            ("2020-03-01", "C", "Nowhere", "x", -1, None, t),
            ("2020-03-01", "C", "Aldora", "x", -1, None, t),
            ("2020-03-01", "C", "Aldora", None, -1, None, t),
            ("2020-03-01", "C", "Aldora", None, 1, None, t),
        ],
        "date string, county string, state string, fips string, cases bigint, deaths bigint, ingested_at timestamp_ntz",
    )
    reasons = [r["reason"] for r in R.validate_cases(raw, states).collect()]
    assert sorted(reasons, key=str) == sorted(["bad_date", "unknown_state", "bad_fips", "negative_count", None], key=str)


def test_rates_are_null_for_zero_or_missing_population(spark):
    df = spark.createDataFrame([(10, 0), (10, None), (10, 200000), (None, 5)], "n bigint, p bigint")
    got = [r[0] for r in df.select(A.rate(df.n, df.p)).collect()]
    assert got == [None, None, 5.0, None]


def test_rolling_average_skips_missing_days(spark):
    rows = [(_day(i), "S", "C", v) for i, v in [(0, 7), (1, None), (5, 3), (7, 1)]]
    df = spark.createDataFrame(rows, "date date, state string, county string, new_cases bigint")
    out = {r["date"]: (r["avg7"], r["days7"]) for r in A.rolling_average(df).collect()}
    assert out[_day(5)] == (5.0, 2)
    assert out[_day(7)] == (2.0, 2)
    assert out[_day(1)] == (7.0, 1)


def test_top_counties_ties_go_to_name(spark):
    rows = [("S", c, 1.0 if c in "bcd" else 0.5) for c in "abcdefg"]
    df = spark.createDataFrame(rows, "state string, county string, cases_per_100k double")
    df = df.selectExpr("*", "'00000' AS fips", "1L AS cases", "1L AS population")
    got = [(r["rank"], r["county"]) for r in A.top_counties(df, 5).orderBy("rank").collect()]
    assert got == [(1, "b"), (2, "c"), (3, "d"), (4, "a"), (5, "e")]


def test_distinct_estimate_is_exact_for_small_groups(spark):
    rows = [("S", f"{d}", f"county-{c}") for d in ("2020-03-01", "2020-03-02") for c in range(9)]
    df = spark.createDataFrame(rows, "state string, date string, county string")
    out = A.approx_distinct_counties(df.selectExpr("state", "county", "date", "current_timestamp() AS ingested_at")).collect()
    assert [(r["rows"], r["counties_estimate"]) for r in out] == [(18, 9)]


def test_distinct_estimate_within_ten_percent(spark):
    df = spark.range(5000).selectExpr("'S' AS state", "'2020-03-01' AS date", "CAST(id % 2000 AS STRING) AS county")
    est = A.approx_distinct_counties(df).first()["counties_estimate"]
    assert abs(est - 2000) <= 200


def test_percentiles_are_values_with_bounded_rank(spark):
    values = [float(v) for v in range(1, 301)]
    df = spark.createDataFrame([("S", v) for v in values], "state string, cases_per_100k double")
    row = A.rate_percentiles(df).first()
    n = len(values)
    for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
        assert got in values
        rank = values.index(got) + 1
        assert abs(rank - math.ceil(q * n)) <= max(1, 0.01 * n)


def test_enrich_with_and_without_a_time_table_agree(spark):
    facts = spark.createDataFrame(
        [(dt.date(2021, 1, 3), "01001"), (None, "01001"), (dt.date(2020, 2, 29), None)], "date date, fips string"
    )
    pops = spark.createDataFrame([("01001", 10)], "fips string, pop_estimate_2018 bigint")
    from epilake.operators.datasets import time_dimension

    joined = A.enrich_facts(facts, pops, time_dimension(facts), "county")
    derived = A.enrich_facts(facts, pops, None, "county")
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, derived.collect()), key=repr)
    assert joined.schema == derived.schema


def test_state_level_population_is_summed_from_counties_first(spark):
    pops = spark.createDataFrame(
        [("01001", "Aldora", 100), ("01003", "Aldora", 300), ("02001", "Kestrel", 50)],
        "fips string, State string, pop_estimate_2018 bigint",
    )
    tests = spark.createDataFrame([(dt.date(2020, 3, 1), "01"), (dt.date(2020, 3, 2), "01"), (dt.date(2020, 3, 1), "09")], "date date, fips string")
    enriched = A.enrich_facts(tests, pops, None, level="state").orderBy("date", "fips").collect()
    assert [r["pop_estimate_2018"] for r in enriched] == [400, None, 400]
    trend = spark.createDataFrame([("Aldora", 8), ("Kestrel", 1), ("Nowhere", 3)], "state string, new_cases bigint")
    rates = {r["state"]: r["cases_per_100k"] for r in A.per_capita(trend, pops, level="state", measures={"new_cases": "cases_per_100k"}).collect()}
    assert rates == {"Aldora": 2000.0, "Kestrel": 2000.0, "Nowhere": None}


def test_daily_counts_need_no_differencing(spark):
    df = spark.createDataFrame([(_day(i), "S", "C", v) for i, v in enumerate([3, 5, None])], "date date, state string, county string, cases bigint")
    out = A.daily_increase(df, measures={"cases": "new_cases"}, cumulative=False).orderBy("date")
    assert [r["new_cases"] for r in out.collect()] == [3, 5, None]


def test_forecasts_and_trends_are_scored_on_the_same_days(spark):
    # An invented county that gains two deaths a day, with one day unreported.
    days = [(_day(k), None if k == 25 else 2 * k) for k in range(30)]
    revisions = spark.createDataFrame([("S", "C", "01001", day, deaths) for day, deaths in days], "state string, county string, fips string, date date, deaths long")
    published = [("01001", days[k][0], float(2 * k + miss)) for k, miss in ((2, 9), (24, 3), (25, 0), (28, -1))] + [("01003", days[24][0], 5.0), ("01001", None, 1.0)]
    predictions = spark.createDataFrame(published, "countyfips string, predicted_date date, predicted_deaths double")
    (row,) = A.forecast_comparison(predictions, revisions).collect()
    # Day 2 has no total from five days before; on days 24 and 28 the trend is right.
    assert (row.countyfips, row.days, row.published_error, row.trend_error, row.published_closer) == ("01001", 2, 2.0, 0.0, 0)
