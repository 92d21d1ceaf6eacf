"""Column functions: area codes, parsers and calendar parts, edge cases first."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from epilake.functions import (
    calendar_parts,
    cast_id_string,
    fips_string,
    parse_compact_date,
    parse_iso_date,
    parse_us_date,
    parse_us_timestamp,
)


def _one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_fips_valid_forms_pad_to_width(spark):
    df = _one_column(spark, ["1001", "1001.0", "01001", " 1001 ", "1001.000"])
    assert [r[0] for r in df.select(fips_string("v", 5)).collect()] == ["01001"] * 5


def test_fips_invalid_forms_are_null(spark):
    df = _one_column(spark, [None, "NaN", "abc", "1001.5", "-1", "123456", "", "1e3", "１２"])
    assert [r[0] for r in df.select(fips_string("v", 5)).collect()] == [None] * 9


def test_fips_from_numbers_and_state_width(spark):
    df = spark.createDataFrame([(1001, 1001.0, "1")], "a bigint, b double, c string")
    row = df.select(fips_string("a", 5), fips_string("b", 5), fips_string("c", 2)).first()
    assert tuple(row) == ("01001", "01001", "01")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.- xa", max_size=8), min_size=1, max_size=20))
def test_fips_law_null_or_exact_width(spark, values):
    out = [r[0] for r in _one_column(spark, values).select(fips_string("v", 5)).collect()]
    assert all(v is None or (len(v) == 5 and v.isdigit()) for v in out)


def test_cast_id_string(spark):
    df = spark.createDataFrame([(7,), (-3,), (None,), (1234567890123,)], "v bigint")
    assert [r[0] for r in df.select(cast_id_string("v")).collect()] == ["7", "-3", None, "1234567890123"]


def test_compact_dates(spark):
    df = spark.createDataFrame([(20200229,), (20200230,), (2020022,), (None,)], "v bigint")
    assert [r[0] for r in df.select(parse_compact_date("v")).collect()] == [dt.date(2020, 2, 29), None, None, None]


def test_iso_dates(spark):
    df = _one_column(spark, ["2020-02-29", "2020-02-30", "2020-2-3", "2020-02-29 ", "", None])
    assert [r[0] for r in df.select(parse_iso_date("v")).collect()] == [dt.date(2020, 2, 29)] + [None] * 5


def test_us_dates(spark):
    good = ["11/3/20", "11/03/20", "11/3/2020"]
    bad = ["02/30/20", "11/03/20 x", "11-03-20", "011/3/20", "11/3/202", None]
    df = _one_column(spark, good + bad)
    got = [r[0] for r in df.select(parse_us_date("v")).collect()]
    assert got == [dt.date(2020, 11, 3)] * 3 + [None] * 6


def test_us_timestamps_are_utc_wall_clock(spark):
    df = _one_column(spark, ["9/5/20 7:04", "9/5/2020 07:04", "9/5/20 24:00", "9/5/20 7:4", "9/5/20"])
    rows = df.select(parse_us_timestamp("v").cast("string")).collect()
    assert [r[0] for r in rows] == ["2020-09-05 07:04:00", "2020-09-05 07:04:00", None, None, None]


def test_calendar_parts_examples(spark):
    df = spark.createDataFrame(
        [(dt.date(2019, 12, 30),), (dt.date(2020, 2, 29),), (dt.date(2021, 1, 3),)], "d date"
    )
    parts = calendar_parts("d")
    rows = df.select(parts["week"], parts["year"], parts["weekday"], parts["day"], parts["month"]).collect()
    assert [tuple(r) for r in rows] == [(1, 2019, 1, 30, 12), (9, 2020, 6, 29, 2), (53, 2021, 0, 3, 1)]


def test_time_dimension_one_row_per_distinct_date(spark):
    from epilake.operators.datasets import time_dimension

    dates = spark.createDataFrame(
        [(dt.date(2020, 2, 29),), (dt.date(2020, 2, 29),), (None,), (dt.date(2019, 12, 30),)], "date date"
    )
    rows = sorted(tuple(r) for r in time_dimension(dates).collect())
    assert rows == [
        ("2019-12-30", dt.date(2019, 12, 30), 30, 1, 12, 2019, 1),
        ("2020-02-29", dt.date(2020, 2, 29), 29, 9, 2, 2020, 6),
    ]


def test_dates_take_no_trailing_line_break(spark):
    from epilake.functions import parse_compact_date, parse_iso_date, parse_us_date

    row = spark.createDataFrame([("2020-02-29\n", "20200229\n", "2/29/20\n")], "a string, b string, c string")
    assert tuple(row.select(parse_iso_date("a"), parse_compact_date("b"), parse_us_date("c")).first()) == (None, None, None)
