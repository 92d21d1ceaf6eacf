"""Deliveries folded into a month-partitioned table: any order, repeats, stops."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from epilake.plans import ingest
from epilake.sinks import lake as L
from epilake.sources import hadoop


@pytest.fixture()
def states(spark, small_feeds):
    return spark.read.parquet(f"{small_feeds}/state_codes.parquet")


def _table(spark, path):
    return sorted((tuple(r) for r in ingest.ingested_cases(spark, path).collect()), key=repr)


def _files(path):
    return {os.path.join(d, n) for d, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


def test_any_split_order_or_repeat_of_deliveries_gives_one_table(spark, small_feeds, states, scratch_dir):
    root = os.path.join(scratch_dir, "deliveries")
    feed, later = (spark.read.parquet(f"{small_feeds}/{n}.parquet") for n in ("county_cases", "case_corrections"))
    parts = [f"{root}/part-{k}" for k in range(3)]
    for k, path in enumerate(parts):
        feed.where(F.pmod(F.xxhash64(*feed.columns), F.lit(3)) == k).write.parquet(path)
    later.write.parquet(f"{root}/later")
    ingest.ingest_delivery(spark, f"{root}/straight", f"{small_feeds}/county_cases.parquet", states)
    ingest.ingest_delivery(spark, f"{root}/straight", f"{root}/later", states)
    for path in (parts[2], f"{root}/later", parts[0], parts[2], parts[1], f"{root}/later"):
        ingest.ingest_delivery(spark, f"{root}/mixed", path, states)
    whole = _table(spark, f"{root}/straight")
    assert whole and _table(spark, f"{root}/mixed") == whole


def test_months_without_delivered_rows_keep_their_files(spark, small_feeds, states, scratch_dir):
    root = os.path.join(scratch_dir, "months")
    ingest.ingest_delivery(spark, f"{root}/cases", f"{small_feeds}/county_cases.parquet", states)
    before = _files(f"{root}/cases")
    feed = spark.read.parquet(f"{small_feeds}/county_cases.parquet")
    feed.where("date between '2021-03-02' and '2021-03-20'").write.parquet(f"{root}/march")
    assert ingest.ingest_delivery(spark, f"{root}/cases", f"{root}/march", states) == [dt.date(2021, 3, 1)]
    after = _files(f"{root}/cases")
    assert {p for p in before if "month_start=2021-03-01" not in p} == {p for p in after if "month_start=2021-03-01" not in p}
    assert before != after


def test_an_empty_delivery_changes_nothing(spark, small_feeds, states, scratch_dir):
    root = os.path.join(scratch_dir, "nothing")
    spark.read.parquet(f"{small_feeds}/county_cases.parquet").limit(0).write.parquet(f"{root}/empty")
    assert ingest.ingest_delivery(spark, f"{root}/cases", f"{root}/empty", states) == []
    assert _table(spark, f"{root}/cases") == []


class Stopped(Exception):
    """Stands for a run that ends in the middle."""


@pytest.mark.parametrize("renames", range(10))
def test_a_stop_leaves_all_partitions_old_or_all_new(spark, scratch_dir, monkeypatch, renames):
    path = os.path.join(scratch_dir, f"stops-{renames}", "table")
    rows = lambda k, parts: spark.createDataFrame([(p, k) for p in parts], "part int, k int")
    L.replace_partitions(rows(1, [1, 2, 3]), path, "part")
    old, new = {(1, 1), (2, 1), (3, 1)}, {(1, 2), (2, 2), (3, 1), (4, 2)}
    left, real = [renames], hadoop.rename

    def rename(session, source, target):
        if left[0] == 0:
            raise Stopped
        left[0] -= 1
        real(session, source, target)

    monkeypatch.setattr(hadoop, "rename", rename)
    try:
        L.replace_partitions(rows(2, [1, 2, 4]), path, "part")
        stopped = False
    except Stopped:
        stopped = True
    monkeypatch.setattr(hadoop, "rename", real)
    L.recover(spark, path)
    found = {(r["part"], r["k"]) for r in spark.read.parquet(path).collect()}
    assert found == (old if renames == 0 else new)
    assert stopped == (renames < 6)
    L.replace_partitions(rows(3, [3]), path, "part")
    assert {r["k"] for r in spark.read.parquet(path).where("part = 3").collect()} == {3}
