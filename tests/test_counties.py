"""Outbreaks, county profile, correlations, revision history and pollster averages on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from epilake.operators import analytics as A
from epilake.operators import counties as C
from epilake.operators import revisions as R
from tests.compare import rows_equal

DAY = dt.date(2021, 1, 1)


def _rates(spark, days):
    """One county of 1,000 residents; ``days`` maps a day number to its new cases."""
    increases = spark.createDataFrame(
        [("Aldora", "Birchdale", DAY + dt.timedelta(d), n) for d, n in days.items()], "state string, county string, date date, new_cases bigint"
    )
    residents = spark.createDataFrame([("Aldora", "Birchdale", 1000), ("Aldora", "Empty", 0)], "state string, county string, population bigint")
    return C.weekly_rates(increases, residents)


def test_outbreaks_split_at_long_gaps_and_count_low_days_inside(spark):
    # One case a week is a rate of 100.  Day 0 keeps days 0 to 6 high, so the
    # next high day, 20, is 14 days after day 6, and day 41 is 15 days after day 26.
    days = {0: 1, 3: 0, 6: 0, 10: 0, 20: 3, 26: 0, 41: 1, 56: 0}
    found = sorted(tuple(r) for r in C.outbreaks(_rates(spark, days)).collect())
    at = lambda d: DAY + dt.timedelta(d)
    assert found == [
        ("Aldora", "Birchdale", at(0), at(26), False, 4, at(20), 300.0),
        ("Aldora", "Birchdale", at(41), at(41), False, 1, at(41), 100.0),
    ]
    assert [r["ongoing"] for r in C.outbreaks(_rates(spark, {0: 1, 14: 0})).collect()] == [True]
    assert C.outbreaks(_rates(spark, {0: 1, 14: 0}), high_rate=101).count() == 0
    assert C.outbreaks(_rates(spark, days), gap_days=13).count() == 3


def test_outbreaks_are_disjoint_and_count_every_high_day(spark):
    rng = np.random.default_rng(5)
    days = {d: int(n) for d, n in enumerate(rng.poisson(0.12, 600)) if rng.random() < 0.8}
    rates = _rates(spark, days)
    spells = sorted((r["start_date"], r["end_date"], r["new_cases"]) for r in C.outbreaks(rates).collect())
    assert len(spells) > 3
    assert all((b[0] - a[1]).days > C.GAP_DAYS for a, b in zip(spells, spells[1:]))
    high = [r["date"] for r in rates.where(F.col("rate") >= C.HIGH_RATE).collect()]
    assert all(sum(a <= d <= b for a, b, _ in spells) == 1 for d in high)
    by_date = {DAY + dt.timedelta(d): n for d, n in days.items()}
    assert all(n == sum(v for d, v in by_date.items() if a <= d <= b) for a, b, n in spells)


def _profile(spark, rows):
    columns = C.FACTORS + C.OUTCOMES
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))


def test_correlations_use_the_rows_that_have_both(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(200, 9)).cumsum(axis=1)
    values[:, 1] = 7.0  # constant
    holes = rng.random((200, 9)) < 0.2
    holes[1:, 2] = True  # one value
    rows = [tuple(None if h else float(v) for v, h in zip(*r)) for r in zip(values, holes)]
    found = {(r["factor"], r["outcome"]): (r["counties"], r["correlation"]) for r in C.correlations(_profile(spark, rows)).collect()}
    assert len(found) == 14
    for i, factor in enumerate(C.FACTORS):
        for j, outcome in enumerate(C.OUTCOMES, 7):
            both = ~holes[:, i] & ~holes[:, j]
            n, r = found[factor, outcome]
            assert n == both.sum()
            if i in (1, 2):
                assert r is None
            else:
                assert r == pytest.approx(np.corrcoef(values[both, i], values[both, j])[0, 1], abs=1e-12)


def test_correlations_of_no_counties(spark):
    found = C.correlations(_profile(spark, [])).collect()
    assert len(found) == 14 and {(r["counties"], r["correlation"]) for r in found} == {(0, None)}


def test_history_has_no_gaps_and_shows_what_was_known(spark, small_feeds):
    feeds = [spark.read.parquet(f"{small_feeds}/{n}.parquet") for n in ("county_cases", "case_corrections")]
    rows = feeds[0].unionByName(feeds[1])
    history = R.revision_history(rows).persist()
    spans = {}
    for r in history.collect():
        spans.setdefault((r["date"], r["state"], r["county"]), []).append((r["version"], r["valid_from"], r["valid_to"]))
    assert any(len(s) > 1 for s in spans.values())
    for versions in spans.values():
        versions.sort()
        assert [v for v, _, _ in versions] == list(range(1, len(versions) + 1))
        assert [end for _, _, end in versions] == [start for _, start, _ in versions[1:]] + [None]
    columns = ["date", "state", "county", "cases", "deaths"]
    moments = [r[0] for r in rows.select("ingested_at").distinct().orderBy(F.xxhash64("ingested_at")).limit(4).collect()]
    for moment in moments:
        known = R.known_at(history, F.lit(moment)).select(columns).collect()
        want = R.latest_revision(rows.where(F.col("ingested_at") <= F.lit(moment)), with_fips=False).select(columns).collect()
        assert rows_equal(known, want) is True
    history.unpersist()


def test_history_skips_unchanged_and_simultaneous_rows(spark):
    t = lambda h: dt.datetime(2021, 1, 2, h)
    rows = [("2021-01-01", "A", "Aldora", "1", c, d, t(h)) for h, c, d in [(1, 5, None), (2, 5, None), (3, 5, 1), (3, 6, None), (4, 6, None), (5, 5, None)]]
    rows += [("2021-02-30", "A", "Aldora", "1", 9, 9, t(1)), (None, "A", "Aldora", "1", 9, 9, t(1))]
    raw = spark.createDataFrame(rows, "date string, county string, state string, fips string, cases bigint, deaths bigint, ingested_at timestamp_ntz")
    found = [tuple(r)[3:] for r in R.revision_history(raw).orderBy("version").collect()]
    assert found == [(1, 5, None, t(1), t(3)), (2, 6, None, t(3), t(5)), (3, 5, None, t(5), None)]


def test_answers_that_equal_a_pollsters_mean_change_nothing(spark):
    schema = "question_id string, candidate_id bigint, poll_id string, pollster_id string, state string, end_date date, candidate_party string, pct double"
    rows = [("1", 1, "p1", "a", None, DAY, "X", 40.0), ("2", 1, "p2", "a", None, DAY, "X", 50.0), ("3", 1, "p3", "b", None, DAY, "X", 61.0)]
    more = rows + [(str(k), 1, "p2", "a", None, DAY, "X", 45.0) for k in range(10, 30)] + rows[:1]
    few, many = (A.pollster_weighted_averages(spark.createDataFrame(r, schema)).first() for r in (rows, more))
    assert few["avg_pct"] == many["avg_pct"] == 53.0
    assert (few["answers"], many["answers"]) == (3, 23) and few["polls"] == many["polls"] == 3 and many["pollsters"] == 2


def _plain_peers(rows, peers):
    """The nearest others of each complete county, by comparing all of them."""
    whole = [r for r in rows if all(r[c] is not None for c in C.FACTORS + C.OUTCOMES)]
    x = np.array([[float(r[f]) for f in C.FACTORS] for r in whole]).reshape(len(whole), 7)
    spread = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(x.max(axis=0) > x.min(axis=0), spread, np.inf) if len(x) else x
    found = {}
    for k, own in enumerate(whole):
        order = sorted((round(float(np.sqrt(((x[k] - x[i]) ** 2).sum())), 9), r["state"], r["county"], i) for i, r in enumerate(whole) if i != k)
        found[own["state"], own["county"]] = [whole[i] for *_, i in order[:peers]]
    return found


@pytest.mark.parametrize("block", [2000, 9])
def test_peers_are_the_nearest_counties(spark, monkeypatch, block):
    monkeypatch.setattr(C, "PEER_BLOCK", block)
    rng = np.random.default_rng(block)
    values = rng.normal(size=(50, 9)).round(3) + 5
    values[:, 2] = 1.0  # a constant factor
    values[10:14] = values[9]  # counties that are all alike
    rows = [(f"{'AÉz'[k % 3]}", f"county {k}", f"{k:05d}", *(None if rng.random() < 0.02 else float(v) for v in row)) for k, row in enumerate(values)]
    columns = C.FACTORS + C.OUTCOMES
    profile = spark.createDataFrame(rows, "state string, county string, fips string, " + ", ".join(f"{c} double" for c in columns)).persist()
    rows = profile.collect()
    want = _plain_peers(rows, 4)
    near = C.nearest_counties(profile, 4, block=block).orderBy("place").collect()
    got = {}
    for r in near:
        got.setdefault((r["own_state"], r["own_county"]), []).append(r["fips"])
    assert len(want) > 20 and got == {k: [r["fips"] for r in v] for k, v in want.items()}
    found = C.county_peers(profile, 4).collect()
    assert len(found) == len(rows)
    for r in found:
        own = want.get((r["state"], r["county"]), [])
        assert r["peer_fips"] == [p["fips"] for p in own]
        if own:
            mean = sum(p["cases_per_100k"] for p in own) / len(own)
            assert r["peer_cases_per_100k"] == pytest.approx(mean) and r["cases_ratio"] == pytest.approx(r["cases_per_100k"] / mean)
        else:
            assert r["peer_cases_per_100k"] is None is r["cases_ratio"]
    # Another unit of a factor changes nothing.
    scaled = profile.withColumn("median_income", F.col("median_income") / 1000 + 7)
    assert {tuple(r)[:2]: r["peer_fips"] for r in C.county_peers(scaled, 4).collect()} == {tuple(r)[:2]: r["peer_fips"] for r in found}
    profile.unpersist()


def test_forecasts_never_fall_and_beat_the_last_total(spark, feeds):
    from epilake.plans.counties import county_cases_forecast

    forecast = county_cases_forecast(spark, feeds).persist()
    latest = R.latest_revision(spark.read.parquet(f"{feeds}/county_cases.parquet"), with_fips=False)
    last = {(r["state"], r["county"]): r for r in latest.groupBy("state", "county").agg(
        F.max_by("cases", F.when(F.col("cases").isNotNull(), F.col("date"))).alias("cases"),
        F.max_by("deaths", F.when(F.col("deaths").isNotNull(), F.col("date"))).alias("deaths"),
    ).collect()}
    series = {}
    for r in forecast.orderBy("date").collect():
        series.setdefault((r["state"], r["county"]), []).append(r)
    assert series.keys() == last.keys()
    for key, days in series.items():
        assert len(days) == 7
        for total in ("cases", "deaths"):
            values = [r[f"forecast_{total}"] for r in days]
            if last[key][total] is None:
                assert values == [None] * 7
            else:
                assert values == sorted(values) and values[0] >= last[key][total]
    later = R.typed_cases(spark.read.parquet(f"{feeds}/case_corrections.parquet"))
    rows = later.select("state", "county", "date", "cases", "deaths").join(forecast, ["state", "county", "date"]).collect()
    assert rows
    error = {t: sum(abs(r[f"forecast_{t}"] - r[t]) for r in rows if r[t] is not None and r[f"forecast_{t}"] is not None) for t in ("cases", "deaths")}
    plain = {t: sum(abs(last[r["state"], r["county"]][t] - r[t]) for r in rows if r[t] is not None and r[f"forecast_{t}"] is not None) for t in ("cases", "deaths")}
    assert error["cases"] <= plain["cases"] / 2 and error["deaths"] < plain["deaths"]
    forecast.unpersist()
