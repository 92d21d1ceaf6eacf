"""Lake refresh, lake sync and warehouse build on small feeds made up here."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from epilake.operators.quality import QualityCheckFailed
from epilake.plans import lake, warehouse
from epilake.sinks import warehouse as W

CASES = "date string, county string, state string, fips string, cases bigint, deaths bigint, ingested_at timestamp_ntz"


def _feeds(spark, folder, case_dates=("2020-03-01", "2020-03-02")):
    """Write a tiny made-up copy of the eight feeds as Parquet under ``folder``."""
    t = dt.datetime(2020, 3, 5)
    cases = [(d, "Birchdale", "Aldora", "1001", 3 + i, 0, t) for i, d in enumerate(case_dates)]
    cases += [(case_dates[0], "Unknown", "Isla Verdemar", None, 1, 0, t)]
    spark.createDataFrame(cases, CASES).write.parquet(f"{folder}/county_cases.parquet")
    spark.createDataFrame(cases[:1], CASES).write.parquet(f"{folder}/case_corrections.parquet")
    spark.createDataFrame([("Aldora", "Aldo.", "AL")], "State string, Abbrev string, Code string").write.parquet(
        f"{folder}/state_codes.parquet"
    )
    tests = spark.createDataFrame(
        [(20200301, "AL", 5, "1", "x", "3/1/2020 10:00"), (20200302, "AL", 7, "1", "y", "3/2/2020 10:00")],
        "date bigint, state string, positive bigint, fips string, hash string, lastUpdateET string",
    )
    for c in ["negative", "death", "total", "totalTestResults", "deathIncrease", "hospitalizedIncrease",
              "negativeIncrease", "positiveIncrease", "totalTestResultsIncrease", "hospitalized", "pending"]:
        tests = tests.withColumn(c, tests.positive * 0)
    tests.withColumn("dateChecked", tests.hash).write.parquet(f"{folder}/state_tests.parquet")
    spark.createDataFrame(
        [("0500000US01001", 1001, "Birchdale County", "Aldora", 5000), ("0500000US01003", 1003, "Other County", "Aldora", 0)],
        "Id string, Id2 bigint, County string, State string, Population_Estimate_2018 bigint",
    ).write.parquet(f"{folder}/county_population.parquet")
    spark.createDataFrame(
        [("1001", "Birchdale", "2020-03-02", 1.0, 1.0, "Aldora")],
        "countyfips string, countyname string, predicted_date string, predicted_deaths double, "
        "severity_county_5_day double, statename string",
    ).write.parquet(f"{folder}/county_forecasts.parquet")
    spark.createDataFrame([(1001, "AL", "Birchdale", 12.5)], "FIPStxt bigint, Stabr string, Area_name string, PCTPOVALL_2018 double").write.parquet(
        f"{folder}/poverty_estimates.parquet"
    )
    spark.createDataFrame([(1001, "AL", "Birchdale", 30.0)], "FIPS_Code bigint, State string, Area_name string, share double").write.parquet(
        f"{folder}/education_levels.parquet"
    )
    spark.createDataFrame([(1, 10, "11/3/20", "9/5/20 7:04")], "question_id bigint, poll_id bigint, end_date string, created_at string").withColumn(
        "pollster_id", F.lit(3)
    ).write.parquet(f"{folder}/poll_answers.parquet")
    spark.createDataFrame([(50, 1, 1, 1, 0, 5000)], "SUMLEV bigint, STATE bigint, COUNTY bigint, YEAR bigint, AGEGRP bigint, TOT_POP bigint").write.parquet(
        f"{folder}/county_demographics.parquet"
    )
    return folder


@pytest.fixture
def feed_dir(spark, scratch_dir, request):
    return _feeds(spark, os.path.join(scratch_dir, request.node.name, "feeds"))


def test_refresh_report_and_export(spark, feed_dir):
    root = os.path.dirname(feed_dir)
    report = lake.refresh_lake(
        spark,
        *(spark.read.parquet(f"{feed_dir}/{n}.parquet") for n in ("county_cases", "state_codes", "state_tests", "county_population")),
        f"{root}/lake",
        f"{root}/export",
    )
    assert {r["table_name"]: r["rows"] for r in report.collect()} == {"cases": 2, "tests": 2, "populations": 2}
    assert spark.read.parquet(f"{root}/export/tests").columns[:2] == ["date", "state_full"]
    assert "lastUpdateET" not in spark.read.parquet(f"{root}/lake/tests").columns


def test_sync_creates_then_upserts_and_overwrites(spark, feed_dir):
    root = os.path.join(os.path.dirname(feed_dir), "lake")
    first = {r["dataset"]: (r["action"], r["rows"]) for r in lake.sync_lake(spark, feed_dir, root).collect()}
    assert first["cases"] == ("created", 2)
    assert all(action == "created" for action, _ in first.values())
    second = {r["dataset"]: r["action"] for r in lake.sync_lake(spark, feed_dir, root).collect()}
    assert second["polls"] == "overwritten" and second["demographics"] == "overwritten"
    assert second["tests"] == "upserted" and second["populations"] == "upserted"
    assert spark.read.parquet(f"{root}/cases").count() == 2


def test_warehouse_build_twice_gives_same_tables(spark, feed_dir):
    root = os.path.dirname(feed_dir)
    refresh_args = [spark.read.parquet(f"{feed_dir}/{n}.parquet") for n in ("county_cases", "state_codes", "state_tests", "county_population")]
    lake.refresh_lake(spark, *refresh_args, f"{root}/lake", f"{root}/export")
    database = f"epilake_test_{uuid.uuid4().hex[:8]}"
    W.create_database(spark, database, f"{root}/warehouse")
    first = sorted(tuple(r) for r in warehouse.build_warehouse(spark, f"{root}/export", database).collect())
    second = sorted(tuple(r) for r in warehouse.build_warehouse(spark, f"{root}/export", database).collect())
    assert first == second
    assert ("row_count", "covid_cases", 2, True) in first
    assert spark.table(f"{database}.time").count() == 2


def test_failed_gate_fails_the_run_but_keeps_data(spark, scratch_dir):
    folder = _feeds(spark, os.path.join(scratch_dir, "late-years", "feeds"), case_dates=("2023-01-01", "2023-01-02"))
    root = os.path.dirname(folder)
    args = [spark.read.parquet(f"{folder}/{n}.parquet") for n in ("county_cases", "state_codes", "state_tests", "county_population")]
    lake.refresh_lake(spark, *args, f"{root}/lake", f"{root}/export")
    database = f"epilake_test_{uuid.uuid4().hex[:8]}"
    W.create_database(spark, database, f"{root}/warehouse")
    with pytest.raises(QualityCheckFailed, match="year_max"):
        warehouse.build_warehouse(spark, f"{root}/export", database)
    assert spark.table(f"{database}.covid_cases").count() == 2


def test_insert_binds_by_name_and_copy_appends(spark, scratch_dir):
    root = os.path.join(scratch_dir, "insert")
    database = f"epilake_test_{uuid.uuid4().hex[:8]}"
    W.create_database(spark, database, f"{root}/warehouse")
    W.create_tables(spark, database, ["time"])
    rows = spark.createDataFrame([(0, 2020, 3, 10, 1, dt.date(2020, 3, 1), "2020-03-01")],
                                 "weekday int, year int, month int, week int, day int, date_ts date, date string")
    W.insert_select(rows, database, "time")
    assert tuple(spark.table(f"{database}.time").first()) == ("2020-03-01", dt.date(2020, 3, 1), 1, 10, 3, 2020, 0)
    rows.write.parquet(f"{root}/export/time")
    W.copy_parquet(spark, f"{root}/export", database, "time")
    W.copy_parquet(spark, f"{root}/export", database, "time")
    assert spark.table(f"{database}.time").count() == 3


def test_validation_split_holds_every_row_once(spark, scratch_dir):
    from epilake.plans.ingest import validate_cases_feed

    states = spark.createDataFrame([("Aldora", "Aldo.", "AL")], "State string, Abbrev string, Code string")
    t = dt.datetime(2020, 3, 5)
    # Made-up rows: two valid (one repeated) and one of each failure.
    rows = [
        ("2020-03-01", "A", "Aldora", "1001", 1, 0, t),
        ("2020-03-01", "A", "Aldora", "1001", 1, 0, t),
        ("2020-02-30", "A", "Aldora", "1001", 1, 0, t),
        ("2020-03-01", "A", "Nowhere", "1001", 1, 0, t),
        ("2020-03-01", "A", "Aldora", "1001.5", 1, 0, t),
        ("2020-03-01", "A", "Aldora", None, -2, None, t),
    ]
    root = os.path.join(scratch_dir, "validation")
    out = validate_cases_feed(spark, spark.createDataFrame(rows, CASES), states, root)
    reasons = sorted((r["reason"] or "") for r in out.collect())
    assert reasons == ["", "", "bad_date", "bad_fips", "negative_count", "unknown_state"]
    assert spark.read.parquet(f"{root}/clean").columns == ["date", "county", "state", "fips", "cases", "deaths", "ingested_at"]
    assert spark.read.parquet(f"{root}/clean").count() == 2
    assert spark.read.parquet(f"{root}/quarantine").count() == 4
    only_valid = validate_cases_feed(spark, spark.createDataFrame(rows[:1], CASES), states, root + "-valid")
    assert only_valid.count() == 1 and spark.read.parquet(f"{root}-valid/quarantine").count() == 0
    only_bad = validate_cases_feed(spark, spark.createDataFrame(rows[2:3], CASES), states, root + "-bad")
    assert only_bad.count() == 1 and spark.read.parquet(f"{root}-bad/clean").count() == 0


def test_refresh_twice_gives_the_same_tables(spark, feed_dir):
    root = os.path.dirname(feed_dir)
    args = [spark.read.parquet(f"{feed_dir}/{n}.parquet") for n in ("county_cases", "state_codes", "state_tests", "county_population")]

    def snapshot():
        return {
            (kind, name): sorted((tuple(r) for r in spark.read.parquet(f"{root}/{kind}/{name}").collect()), key=repr)
            for kind in ("lake", "export")
            for name in ("cases", "tests", "populations")
        }

    first_report = sorted(tuple(r) for r in lake.refresh_lake(spark, *args, f"{root}/lake", f"{root}/export").collect())
    first = snapshot()
    second_report = sorted(tuple(r) for r in lake.refresh_lake(spark, *args, f"{root}/lake", f"{root}/export").collect())
    assert first_report == second_report
    assert snapshot() == first


def test_sync_on_exists_modes(spark, feed_dir):
    root = os.path.join(os.path.dirname(feed_dir), "lake-modes")
    lake.sync_lake(spark, feed_dir, root)
    skipped = {r["dataset"]: r["action"] for r in lake.sync_lake(spark, feed_dir, root, on_exists="skip").collect()}
    assert set(skipped.values()) == {"skipped"}
    overwritten = {r["dataset"]: r["action"] for r in lake.sync_lake(spark, feed_dir, root, on_exists="overwrite").collect()}
    assert set(overwritten.values()) == {"overwritten"}
    with pytest.raises(ValueError):
        lake.sync_lake(spark, feed_dir, root, on_exists="append")


def test_sync_into_date_partitioned_tables(spark, feed_dir):
    root = os.path.join(os.path.dirname(feed_dir), "lake-parts")
    first = {r["dataset"]: r["rows"] for r in lake.sync_lake(spark, feed_dir, root, partitions=lake.DATE_PARTITIONS).collect()}
    assert sorted(n for n in os.listdir(f"{root}/cases") if n.startswith("date=")) == ["date=2020-03-01", "date=2020-03-02"]
    second = {r["dataset"]: (r["action"], r["rows"]) for r in lake.sync_lake(spark, feed_dir, root, partitions=lake.DATE_PARTITIONS).collect()}
    assert second["tests"] == ("upserted", first["tests"])
    assert spark.read.parquet(f"{root}/tests").count() == first["tests"]


def test_corrections_merge_twice_changes_nothing(spark, small_feeds, scratch_dir):
    from epilake.operators.revisions import latest_revision
    from epilake.plans.ingest import upsert_corrections
    from epilake.sinks.lake import replace_table

    path = os.path.join(scratch_dir, "corrections", "cases")
    replace_table(latest_revision(spark.read.parquet(f"{small_feeds}/county_cases.parquet")), path)
    corrections = spark.read.parquet(f"{small_feeds}/case_corrections.parquet")
    once = sorted((tuple(r) for r in upsert_corrections(spark, path, corrections).collect()), key=repr)
    twice = sorted((tuple(r) for r in upsert_corrections(spark, path, corrections).collect()), key=repr)
    assert once == twice
    keys = [(r[0], r[2], r[1]) for r in once]
    assert len(keys) == len(set(keys))


def test_refresh_into_a_date_partitioned_cases_table(spark, feed_dir):
    root = os.path.join(os.path.dirname(feed_dir), "partitioned-refresh")
    args = [spark.read.parquet(f"{feed_dir}/{n}.parquet") for n in ("county_cases", "state_codes", "state_tests", "county_population")]
    for _ in range(2):
        report = {r["table_name"]: r["rows"] for r in lake.refresh_lake(spark, *args, f"{root}/lake", f"{root}/export", partitions={"cases": "date"}).collect()}
        assert report["cases"] == 2
        assert sorted(n for n in os.listdir(f"{root}/lake/cases") if n.startswith("date=")) == ["date=2020-03-01", "date=2020-03-02"]
    assert spark.read.parquet(f"{root}/export/cases").columns == ["date", "county", "state_full", "fips", "cases", "deaths", "code"]


def test_each_year_check_has_its_own_result(spark, scratch_dir):
    folder = _feeds(spark, os.path.join(scratch_dir, "early-years", "feeds"), case_dates=("2018-01-01", "2020-01-02"))
    root = os.path.dirname(folder)
    args = [spark.read.parquet(f"{folder}/{n}.parquet") for n in ("county_cases", "state_codes", "state_tests", "county_population")]
    lake.refresh_lake(spark, *args, f"{root}/lake", f"{root}/export")
    database = f"epilake_test_{uuid.uuid4().hex[:8]}"
    W.create_database(spark, database, f"{root}/warehouse")
    with pytest.raises(QualityCheckFailed, match=r"year_min .*2018"):
        warehouse.build_warehouse(spark, f"{root}/export", database)


def test_sync_restores_a_stopped_table_and_drops_repeats_only_on_upsert(spark, scratch_dir):
    root = os.path.join(scratch_dir, "resync")
    schema = "fips string, n int"
    old = spark.createDataFrame([("01", 1), ("01", 1)], schema)
    new = spark.createDataFrame([("01", 2), ("01", 2), ("02", 3)], schema)
    unclear = spark.createDataFrame([("01", 4), ("01", 5)], schema)
    sync = lambda rows: [tuple(r) for r in lake.sync_feeds({"poverty": lambda: rows}, root, spark).collect()]
    stored = lambda: sorted(tuple(r) for r in spark.read.parquet(f"{root}/poverty").collect())
    assert sync(old) == [("poverty", "created", 2)]
    os.rename(f"{root}/poverty", f"{root}/.poverty.previous")  # as a run leaves it that stops between its renames
    assert sync(new) == [("poverty", "upserted", 3)]
    assert stored() == [("01", 2), ("01", 2), ("02", 3)]
    assert sync(unclear) == [("poverty", "failed", 0)]
    assert stored() == [("01", 2), ("01", 2), ("02", 3)]


def test_a_later_sync_updates_every_feed(spark, small_feeds, scratch_dir):
    root = os.path.join(scratch_dir, "sync-twice")
    first = {r["dataset"]: (r["action"], r["rows"]) for r in lake.sync_lake(spark, small_feeds, root).collect()}
    counts = {name: spark.read.parquet(f"{root}/{name}").count() for name in first}
    assert first == {name: ("created", n) for name, n in counts.items()}
    second = {r["dataset"]: (r["action"], r["rows"]) for r in lake.sync_lake(spark, small_feeds, root).collect()}
    assert second == {name: ("upserted" if lake.SYNC_KEYS[name] else "overwritten", n) for name, n in counts.items()}
    assert {name: spark.read.parquet(f"{root}/{name}").count() for name in first} == counts
    cases = spark.read.parquet(f"{root}/cases")
    assert cases.count() > cases.select(*lake.SYNC_KEYS["cases"]).distinct().count() == cases.distinct().count()
