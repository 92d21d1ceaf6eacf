"""Feed loads: names, types and normalisation on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from epilake.operators import datasets as D


def test_populations_code_from_numeric_id(spark):
    rows = [("0500000US01001", 1001, "Birchdale County ", "Aldora", 0), ("x", -5, "X", "Aldora", None), ("y", 123456, "Y", "Aldora", 7)]
    pops = spark.createDataFrame(rows, "Id string, Id2 bigint, County string, State string, Population_Estimate_2018 bigint")
    out = D.load_populations(pops)
    assert out.columns == ["Id", "Id2", "County", "State", "pop_estimate_2018", "fips"]
    assert [r["fips"] for r in out.collect()] == ["01001", None, None]
    assert out.collect()[0]["County"] == "Birchdale County "


def test_tests_load_drops_update_time_and_keeps_order(spark):
    tests = spark.createDataFrame(
        [(20200301, "AL", "1", "3/1/2020 10:00", 5), (20200230, "AL", "1", None, None)],
        "date bigint, state string, fips string, lastUpdateET string, positive bigint",
    )
    out = D.load_tests(tests)
    assert out.columns == ["date", "state", "fips", "positive"]
    assert [tuple(r) for r in out.collect()] == [(dt.date(2020, 3, 1), "AL", "01", 5), (None, "AL", "01", None)]


def test_education_code_column_is_a_parameter(spark):
    edu = spark.createDataFrame([(0, "US"), (1000, "AL"), (1001, "AL")], "FIPS_Code bigint, State string")
    assert [r["fips"] for r in D.load_education(edu, "FIPS_Code").collect()] == ["00000", "01000", "01001"]
    with pytest.raises(ValueError):
        D.load_education(edu, "fips_code_missing")


def test_polls_load_types_ids_dates_and_times(spark):
    polls = spark.createDataFrame(
        [(7, 12, 99, "11/3/20", "11/3/2020", "02/30/20", "9/5/20 7:04", "x")],
        "question_id bigint, poll_id bigint, pollster_id bigint, start_date string, end_date string, "
        "election_date string, created_at string, notes string",
    )
    row = D.load_polls(polls).first()
    assert (row["question_id"], row["poll_id"], row["pollster_id"]) == ("7", "12", "99")
    assert (row["start_date"], row["end_date"], row["election_date"]) == (dt.date(2020, 11, 3), dt.date(2020, 11, 3), None)
    assert row["created_at"] == dt.datetime(2020, 9, 5, 7, 4)
    assert row["notes"] == "x"


def test_cases_load_codes_listed_states_only(spark):
    t = dt.datetime(2020, 3, 2)
    # Made-up rows: a listed state, a territory and a NULL state.
    cases = spark.createDataFrame(
        [("2020-03-01", "A", "Aldora", "1001.0", 1, None, t), ("2020-03-01", "Z", "Isla Verdemar", None, 2, 0, t), ("2020-03-01", "Q", None, None, 3, 0, t)],
        "date string, county string, state string, fips string, cases bigint, deaths bigint, ingested_at timestamp_ntz",
    )
    states = spark.createDataFrame([("Aldora", "Aldo.", "AL")], "State string, Abbrev string, Code string")
    out = D.load_cases(cases, states)
    assert out.columns == D.CASES_COLUMNS
    assert [tuple(r) for r in out.collect()] == [(dt.date(2020, 3, 1), "A", "Aldora", "01001", 1, None, "AL", t)]
    assert D.load_cases(cases, states, how="left").count() == 3
