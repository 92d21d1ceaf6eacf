"""Approximate answers on the sf0.01 feeds stay within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from epilake.functions import month_start, parse_iso_date
from epilake.plans import analyses


def test_distinct_counties_within_bounds(spark, feeds):
    est = {(r["state"], r["month_start"]): (r["rows"], r["counties_estimate"])
           for r in analyses.approx_distinct_counties(spark, feeds).collect()}
    raw = spark.read.parquet(f"{feeds}/county_cases.parquet")
    exact = (
        raw.withColumn("d", parse_iso_date("date")).where(F.col("d").isNotNull())
        .groupBy("state", month_start("d").alias("m"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("county").alias("n"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        rows, got = est[(r["state"], r["m"])]
        assert rows == r["rows"]
        if r["n"] < 10:
            assert got == r["n"]
        else:
            assert abs(got - r["n"]) <= 0.1 * r["n"]


def test_rate_percentiles_within_rank_bounds(spark, feeds):
    latest = analyses.county_latest_per_capita(spark, feeds).where(F.col("cases_per_100k").isNotNull())
    values = {}
    for r in latest.select("state", "cases_per_100k").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in analyses.case_rate_percentiles(spark, feeds).collect():
        ordered = sorted(values[r["state"]])
        n = len(ordered)
        assert r["counties"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert got in ordered
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)
