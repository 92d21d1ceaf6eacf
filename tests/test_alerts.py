"""Outbreak alerts: the same for any batches, order and repeats of the delivered rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from epilake.operators.datasets import load_populations
from epilake.operators.revisions import latest_revision
from epilake.streaming.alerts import watch_outbreaks


@pytest.fixture(scope="module")
def feed(spark, small_feeds):
    return spark.read.parquet(f"{small_feeds}/county_cases.parquet")


@pytest.fixture(scope="module")
def populations(spark, small_feeds):
    return load_populations(spark.read.parquet(f"{small_feeds}/county_population.parquet"))


def _watch(spark, feed, populations, root):
    found = watch_outbreaks(spark, f"{root}/landing/*", feed.schema, populations, f"{root}/rows", f"{root}/alerts", f"{root}/progress", 1)
    return sorted(tuple(r) for r in found.collect())


def test_alerts_do_not_depend_on_how_rows_arrive(spark, feed, populations, scratch_dir):
    feed.coalesce(1).write.parquet(f"{scratch_dir}/alerts-once/landing/all")
    once = _watch(spark, feed, populations, f"{scratch_dir}/alerts-once")
    assert once
    root = os.path.join(scratch_dir, "alerts-mixed")
    part = F.pmod(F.xxhash64(*feed.columns), F.lit(3))
    feed.where(part == 2).coalesce(1).write.parquet(f"{root}/landing/a")
    assert _watch(spark, feed, populations, root) != once
    feed.where(part != 1).coalesce(1).write.parquet(f"{root}/landing/b")
    feed.where(part == 1).coalesce(1).write.parquet(f"{root}/landing/c")
    assert _watch(spark, feed, populations, root) == once  # goes on where it stopped
    assert _watch(spark, feed, populations, root) == once


def test_an_alert_says_what_was_known(spark, feed, populations, scratch_dir):
    root = os.path.join(scratch_dir, "alerts-known")
    feed.coalesce(1).write.parquet(f"{root}/landing/all")
    alerts = _watch(spark, feed, populations, root)
    for state, county, moment, date, week_cases, rate in alerts[:3]:
        then = feed.where((F.col("state") == state) & (F.col("county") == county) & (F.col("ingested_at") <= F.lit(moment)))
        known = {r["date"]: r["cases"] for r in latest_revision(then).collect()}
        assert max(known) == date and rate >= 100
        earlier = [d for d in known if (date - d).days >= 7]
        assert week_cases == known[date] - (known[max(earlier)] if earlier else 0)


def test_no_rows_no_alerts(spark, feed, populations, scratch_dir):
    root = os.path.join(scratch_dir, "alerts-none")
    feed.limit(0).coalesce(1).write.parquet(f"{root}/landing/none")
    assert _watch(spark, feed, populations, root) == []
