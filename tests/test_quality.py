"""Quality gates: the report, then the separate failure."""

from __future__ import annotations

import pytest

from epilake.operators import quality as Q


def test_row_count_gate(spark):
    tables = {n: spark.range(k) for n, k in (("zero", 0), ("one", 1), ("two", 2))}
    report = Q.check_row_count(tables)
    assert {r["table_name"]: r["passed"] for r in report.collect()} == {"zero": False, "one": False, "two": True}
    with pytest.raises(Q.QualityCheckFailed, match="zero has 0 rows"):
        Q.raise_on_row_count(report, ["zero", "one", "two"])
    with pytest.raises(Q.QualityCheckFailed, match="one has 1 rows"):
        Q.raise_on_row_count(report, ["one", "zero"])


@pytest.mark.parametrize(
    "years,passed",
    [([2019, 2022], True), ([2018, 2020], False), ([2020, 2023], False), ([], False)],
)
def test_year_range_gate(spark, years, passed):
    time = spark.createDataFrame([(y,) for y in years], "year int")
    report = Q.check_year_range(time)
    assert report.first()["passed"] is passed
    if not passed:
        with pytest.raises(Q.QualityCheckFailed):
            Q.raise_on_year_range(report)


def test_year_gate_names_the_maximum_first(spark):
    report = Q.check_year_range(spark.createDataFrame([(2018,), (2023,)], "year int"))
    with pytest.raises(Q.QualityCheckFailed, match="2023"):
        Q.raise_on_year_range(report)
