"""Lake-table writes: schema modes, staged replacement, create-if-absent,
upsert rules and export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from epilake.sinks import lake as L
from epilake.sources.lake import table_exists


@pytest.fixture
def table(scratch_dir, request):
    return os.path.join(scratch_dir, request.node.name, "t")


def _rows(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=repr)


def test_overwrite_keeps_schema_and_fills_missing(spark, table):
    L.replace_table(spark.createDataFrame([(1, "a", 1.0)], "id int, old string, x double"), table)
    L.write_overwrite(spark.createDataFrame([(2, 5.0)], "ID int, x double"), table)
    df = spark.read.parquet(table)
    assert df.columns == ["id", "old", "x"]
    assert _rows(spark, table) == [(2, None, 5.0)]


def test_overwrite_rejects_new_column_and_type_change(spark, table):
    L.replace_table(spark.createDataFrame([(1, "old")], "id int, old string"), table)
    with pytest.raises(L.SchemaMismatch):
        L.write_overwrite(spark.createDataFrame([(1, "new")], "id int, new string"), table)
    with pytest.raises(L.SchemaMismatch):
        L.write_overwrite(spark.createDataFrame([(1, 2)], "id int, old int"), table)
    assert _rows(spark, table) == [(1, "old")]


def test_overwrite_schema_replaces_and_merge_schema_extends(spark, table):
    L.replace_table(spark.createDataFrame([(1, "old")], "id int, old string"), table)
    L.write_merge_schema(spark.createDataFrame([(2, "new")], "id int, new string"), table)
    assert spark.read.parquet(table).columns == ["id", "old", "new"]
    assert _rows(spark, table) == [(2, None, "new")]
    with pytest.raises(L.SchemaMismatch):
        L.write_merge_schema(spark.createDataFrame([(2, 3)], "id int, new int"), table)
    L.write_overwrite_schema(spark.createDataFrame([(2, "new")], "id int, new string"), table)
    assert spark.read.parquet(table).columns == ["id", "new"]


def test_overwrite_from_the_same_table_loses_nothing(spark, table):
    L.replace_table(spark.range(100).withColumnRenamed("id", "n"), table)
    doubled = spark.read.parquet(table).select((F.col("n") * 2).alias("n"))
    L.write_overwrite(doubled, table)
    assert sorted(r[0] for r in spark.read.parquet(table).collect()) == [2 * i for i in range(100)]


def test_failed_write_leaves_old_table_readable(spark, table):
    L.replace_table(spark.createDataFrame([(1,)], "n int"), table)
    failing = spark.range(10).select(F.when(F.col("id") < 5, F.col("id")).otherwise(F.raise_error(F.lit("boom"))).cast("int").alias("n"))
    with pytest.raises(Exception):
        L.write_overwrite(failing, table)
    assert _rows(spark, table) == [(1,)]


def test_stop_between_renames_is_repaired(spark, table):
    L.replace_table(spark.createDataFrame([(1,)], "n int"), table)
    parent, name = os.path.split(table)
    os.rename(table, os.path.join(parent, f".{name}.previous"))
    assert not table_exists(spark, table)
    L.recover(spark, table)
    assert _rows(spark, table) == [(1,)]


def test_write_if_absent(spark, table):
    assert L.write_if_absent(spark.createDataFrame([(1,)], "n int"), table) is True
    assert L.write_if_absent(spark.createDataFrame([(2,)], "n int"), table) is False
    assert _rows(spark, table) == [(1,)]
    empty = table + "_empty"
    os.makedirs(empty)
    assert L.write_if_absent(spark.createDataFrame([(3,)], "n int"), empty) is True


def test_upsert_cases(spark, table):
    target = [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "n")]
    source = [(2, None), (3, "x"), (4, "y"), (4, "z"), (None, "m")]
    L.replace_table(spark.createDataFrame(target, "id int, value string"), table)
    L.merge_upsert(spark, table, spark.createDataFrame(source, "id int, value string"), ["id"])
    assert _rows(spark, table) == sorted(
        [(1, "a"), (2, None), (3, "x"), (3, "x"), (4, "y"), (4, "z"), (None, "n"), (None, "m")], key=repr
    )


def test_upsert_ambiguous_match_fails_without_change(spark, table):
    L.replace_table(spark.createDataFrame([(5, "e")], "id int, value string"), table)
    with pytest.raises(L.AmbiguousMerge):
        L.merge_upsert(spark, table, spark.createDataFrame([(5, "p"), (5, "q")], "id int, value string"), ["id"])
    assert _rows(spark, table) == [(5, "e")]


def test_upsert_with_unique_keys_is_idempotent(spark, table):
    L.replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "id int, value string"), table)
    source = spark.createDataFrame([(2, "B"), (3, "C")], "id int, value string")
    L.merge_upsert(spark, table, source, ["id"])
    once = _rows(spark, table)
    L.merge_upsert(spark, table, source, ["id"])
    assert _rows(spark, table) == once == [(1, "a"), (2, "B"), (3, "C")]


def test_upsert_keys_default_to_all_columns(spark, table):
    L.replace_table(spark.createDataFrame([(1, "a")], "id int, value string"), table)
    L.merge_upsert(spark, table, spark.createDataFrame([(1, "a"), (1, "b")], "id int, value string"))
    assert _rows(spark, table) == [(1, "a"), (1, "b")]


def test_export_is_plain_parquet_in_order(spark, table):
    L.replace_table(spark.createDataFrame([(1, "a", 2.0)], "a int, b string, c double"), table)
    export = table + "_export"
    L.export_parquet(spark, table, export, {"c": "c", "a": "first"})
    assert spark.read.parquet(export).columns == ["c", "first"]
    assert _rows(spark, table) == [(1, "a", 2.0)]
    with pytest.raises(ValueError):
        L.export_parquet(spark, table, table, ["a"])


def test_upsert_on_a_partitioned_table_rewrites_touched_partitions(spark, table):
    rows = [("2020-03", 1, "a"), ("2020-03", 2, "b"), ("2020-04", 1, "c")]
    L.replace_table(spark.createDataFrame(rows, "month string, id int, value string"), table, partition_by=["month"])
    untouched = sorted(os.listdir(os.path.join(table, "month=2020-04")))
    source = spark.createDataFrame([("2020-03", 2, "B"), ("2020-05", 9, "z")], "month string, id int, value string")
    L.merge_upsert(spark, table, source, ["month", "id"])
    got = sorted(tuple(r) for r in spark.read.parquet(table).select("month", "id", "value").collect())
    assert got == [("2020-03", 1, "a"), ("2020-03", 2, "B"), ("2020-04", 1, "c"), ("2020-05", 9, "z")]
    assert sorted(os.listdir(os.path.join(table, "month=2020-04"))) == untouched


def test_export_holds_only_parquet_data_files(spark, table):
    L.replace_table(spark.createDataFrame([(1, "a")], "a int, b string"), table)
    export = table + "_bulk"
    L.export_parquet(spark, table, export, ["b", "a"])
    names = [n for n in os.listdir(export) if not n.startswith(".")]
    assert names and all(n.endswith(".parquet") for n in names)


def test_newest_version_wins_over_an_outdated_one(spark, table):
    parent, name = os.path.split(table)
    L.replace_table(spark.createDataFrame([(1,)], "n int"), os.path.join(parent, f".{name}.previous"))
    for n in (2, 3):
        L.replace_table(spark.createDataFrame([(n,)], "n int"), table)
    os.rename(table, os.path.join(parent, f".{name}.previous"))
    L.recover(spark, table)
    assert _rows(spark, table) == [(3,)]


def test_upsert_keeps_two_partition_columns(spark, table):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "x int, y int, v string")
    L.replace_table(rows, table, partition_by=["x", "y"])
    L.merge_upsert(spark, table, spark.createDataFrame([("B", 1, 2), ("d", 3, 1)], "v string, x int, y int"), ["x", "y"])
    got = sorted(tuple(r) for r in spark.read.parquet(table).select("x", "y", "v").collect())
    assert got == [(1, 1, "a"), (1, 2, "B"), (2, 1, "c"), (3, 1, "d")]
    assert L.partition_columns(spark, table) == ["x", "y"]


def test_digit_text_is_no_partition(spark, table):
    L.replace_table(spark.createDataFrame([("01001", 1)], "fips string, n int"), table)
    with pytest.raises(L.SchemaMismatch):
        L.replace_table(spark.createDataFrame([("01001", 2)], "fips string, n int"), table, partition_by=["fips"])
    assert [tuple(r) for r in spark.read.parquet(table).collect()] == [("01001", 1)]
