"""Column profiles against counting each column on its own."""

from __future__ import annotations

import datetime as dt
import re

from epilake.operators.profiles import profile_tables
from epilake.plans.analyses import FEEDS, feeds_profile
from tests.compare import rows_equal
from tests.conftest import duck


def test_every_column_of_every_feed(spark, odd_feeds):
    con, want = duck(odd_feeds), []
    for table in FEEDS:
        for column, kind, *_ in con.execute(f"DESCRIBE SELECT * FROM {table}").fetchall():
            c = f'"{column}"'
            number = c if kind in ("BIGINT", "INTEGER", "DOUBLE") else "NULL"
            text = c if kind == "VARCHAR" else f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if kind.startswith("TIMESTAMP") else "NULL"
            want += con.execute(
                f"""SELECT '{table}', '{column}', count(*), count(*) - count({c}), count(DISTINCT {c}),
                coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c})), 0),
                CAST(min({number}) AS DOUBLE), CAST(max({number}) AS DOUBLE), min({text}), max({text}) FROM {table}"""
            ).fetchall()
    assert rows_equal(feeds_profile(spark, odd_feeds).collect(), want) is True


def test_odd_values_and_empty_tables(spark):
    t = dt.datetime(2021, 1, 2, 3, 4, 5, 678000)
    rows = [("", None, True, t), ("B", 2, None, t), ("é", 2, False, None), ("a", -1, True, None), ("a ", None, None, None)]
    table = spark.createDataFrame(rows, "name string, n int, flag boolean, at timestamp_ntz")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in profile_tables({"some": table, "none": table.limit(0)}).collect()}
    assert len(found) == 8
    assert found["some", "name"] == (5, 0, 5, 1, None, None, "", "é")
    assert found["some", "n"] == (5, 2, 2, 2, -1.0, 2.0, None, None)
    assert found["some", "flag"] == (5, 2, 2, 2, None, None, None, None)
    assert found["some", "at"] == (5, 3, 1, 2, None, None, "2021-01-02 03:04:05", "2021-01-02 03:04:05")
    assert found["none", "n"] == (0, 0, 0, 0, None, None, None, None)


def test_rows_are_counted_without_sorting_them(spark, capsys):
    table = spark.createDataFrame([("a", 1, 0.5), ("b", None, 0.5)], "name string, n long, share double")
    profile_tables({"some": table}).explain()
    plan = capsys.readouterr().out
    assert re.search(r"HashAggregate\(keys=\[[^]]*value#", plan)
    assert not re.search(r"SortAggregate\(key=\[[^]]*value#", plan)
