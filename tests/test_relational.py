"""Projection, renaming, lookup and summary helpers."""

from __future__ import annotations

import pytest

from epilake.operators import relational as R


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(
        [("Aldora", "Aldo.", "AL"), ("Kestrel", "Kest.", "KE")], "State string, Abbrev string, Code string"
    )


def test_select_ignores_case_and_names_as_requested(lookup):
    out = R.select_columns(lookup, ["code", "STATE"])
    assert out.columns == ["code", "STATE"]
    assert out.collect()[0] == ("AL", "Aldora")


def test_select_unknown_column_is_an_error(lookup):
    with pytest.raises(ValueError):
        R.select_columns(lookup, ["nope"])


def test_rename_and_drop_ignore_absent_names(lookup):
    renamed = R.rename_columns(lookup, {"Abbrev": "short", "missing": "x"})
    assert renamed.columns == ["State", "short", "Code"]
    dropped = R.drop_columns(lookup, ["ABBREV", "missing"])
    assert dropped.columns == ["State", "Code"]


def test_lookup_join_drops_unlisted_null_and_wrong_case(spark, lookup):
    # Made-up fact rows for the test.
    facts = spark.createDataFrame(
        [("Aldora", 1), ("aldora", 2), (None, 3), ("Isla Verdemar", 4), ("Kestrel", 5), ("Aldora", 6)],
        "state string, n int",
    )
    out = R.lookup_join(facts, lookup, "state", "State", {"Code": "code"})
    assert sorted(tuple(r) for r in out.collect()) == [("Aldora", 1, "AL"), ("Aldora", 6, "AL"), ("Kestrel", 5, "KE")]
    left = R.lookup_join(facts, lookup, "state", "State", {"Code": "code"}, how="left")
    assert left.count() == 6


def test_lookup_is_broadcast_when_small(spark, lookup):
    facts = spark.createDataFrame([("Aldora", 1)], "state string, n int")
    plan = R.lookup_join(facts, lookup, "state", "State", {"Code": "code"})._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_preview_is_repeatable_and_keeps_repeats(spark):
    rows = [(3, "c"), (1, "a"), (1, "a"), (None, "z"), (2, "b")]
    df = spark.createDataFrame(rows, "k int, v string").repartition(3)
    first = [tuple(r) for r in R.preview(df, 3, ["k", "v"]).collect()]
    assert first == [(None, "z"), (1, "a"), (1, "a")]
    assert [tuple(r) for r in R.preview(df, 10, ["k", "v"]).collect()][-1] == (3, "c")


def test_distinct_values_keeps_one_null(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",), (None,)], "d string")
    assert sorted((r[0] for r in R.distinct_values(df, ["d"]).collect()), key=str) == [None, "a"]


def test_count_rows_and_min_max(spark):
    a = spark.createDataFrame([(None,), (None,)], "x int")
    b = spark.createDataFrame([], "x int")
    counts = {r["table_name"]: r["rows"] for r in R.count_rows({"a": a, "b": b}).collect()}
    assert counts == {"a": 2, "b": 0}
    extremes = R.min_max(spark.createDataFrame([(1, None), (5, None)], "p int, q int"), ["p", "q"]).first()
    assert tuple(extremes) == (1, 5, None, None)
