"""Streaming ingestion survives stops, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

from epilake.streaming import cases as C

SCHEMA = "date string, county string, state string, fips string, cases bigint, deaths bigint, ingested_at timestamp_ntz"


def _batches():
    t = dt.datetime(2020, 3, 2)
    later = dt.datetime(2020, 4, 20)
    # Made-up deliveries: a first batch, a restatement, a late row for an old day, a repeat.
    return [
        [("2020-03-01", "A", "Aldora", "1001", 5, 0, t), ("2020-03-01", "B", "Aldora", "1003", 2, None, t)],
        [("2020-03-01", "A", "Aldora", "1001", 6, 1, later), ("2020-04-19", "A", "Aldora", "1001", 9, 1, later)],
        [("2020-03-02", "B", "Aldora", "1003", 3, 0, later), ("2020-03-01", "A", "Aldora", "1001", 5, 0, t)],
        [("2020-03-01", "Z", "Isla Verdemar", None, 4, 0, t), ("bad", "A", "Aldora", "1001", 1, 1, t)],
    ]


def _land(spark, folder, batches, first=0):
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"chunk-{i:03d}"))


def _states(spark):
    return spark.createDataFrame([("Aldora", "Aldo.", "AL")], "State string, Abbrev string, Code string")


def _ingest(spark, root, checkpoint):
    return C.ingest_cases_stream(
        spark, f"{root}/landing/*", spark.createDataFrame([], SCHEMA).schema, _states(spark),
        f"{root}/table", checkpoint, files_per_batch=1,
    )


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_restart_and_replay(spark, scratch_dir):
    root = os.path.join(scratch_dir, "ingest")
    batches = _batches()
    _land(spark, f"{root}/landing", batches[:2])
    _ingest(spark, root, f"{root}/ckpt")
    _land(spark, f"{root}/landing", batches[2:], first=2)
    resumed = _sorted(_ingest(spark, root, f"{root}/ckpt"))
    replayed = _sorted(_ingest(spark, root, f"{root}/ckpt-replay"))
    assert resumed == replayed
    keyed = {(r[0], r[1]): (r[4], r[5]) for r in resumed}
    assert keyed == {
        (dt.date(2020, 3, 1), "A"): (6, 1),
        (dt.date(2020, 3, 1), "B"): (2, None),
        (dt.date(2020, 4, 19), "A"): (9, 1),
        (dt.date(2020, 3, 2), "B"): (3, 0),
    }


def test_state_totals_revise_late_days(spark, scratch_dir):
    root = os.path.join(scratch_dir, "totals")
    _land(spark, f"{root}/landing", _batches())
    schema = spark.createDataFrame([], SCHEMA).schema
    out = C.stream_state_totals(
        spark, f"{root}/landing/*", schema, f"{root}/rev", f"{root}/totals", f"{root}/ckpt", files_per_batch=1
    )
    got = {(r["state"], r["date"]): (r["cases"], r["deaths"], r["counties"]) for r in out.collect()}
    assert got == {
        ("Aldora", dt.date(2020, 3, 1)): (8, 1, 2),
        ("Aldora", dt.date(2020, 3, 2)): (3, 0, 1),
        ("Aldora", dt.date(2020, 4, 19)): (9, 1, 1),
        ("Isla Verdemar", dt.date(2020, 3, 1)): (4, 0, 1),
    }


def test_ingest_survives_a_failure_after_a_write(spark, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "crash")
    _land(spark, f"{root}/landing", _batches())
    real = C.write_months
    calls = {"n": 0}

    def write_then_fail(df, path, partition):
        real(df, path, partition)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped after writing, before the batch was committed")

    monkeypatch.setattr(C, "write_months", write_then_fail)
    failed = False
    try:
        _ingest(spark, root, f"{root}/ckpt")
    except Exception:
        failed = True
    assert failed and calls["n"] == 2
    monkeypatch.setattr(C, "write_months", real)
    resumed = _sorted(_ingest(spark, root, f"{root}/ckpt"))
    clean_root = os.path.join(scratch_dir, "no-crash")
    _land(spark, f"{clean_root}/landing", _batches())
    assert resumed == _sorted(_ingest(spark, clean_root, f"{clean_root}/ckpt"))


def test_batches_without_usable_rows_change_nothing(spark, scratch_dir):
    root = os.path.join(scratch_dir, "empty-batches")
    t = dt.datetime(2020, 3, 2)
    # Made-up files: one holds only rows with unusable dates.
    _land(spark, f"{root}/landing", [[("bad", "A", "Aldora", "1001", 1, 0, t)], _batches()[0]])
    schema = spark.createDataFrame([], SCHEMA).schema
    out = C.stream_state_totals(spark, f"{root}/landing/*", schema, f"{root}/rev", f"{root}/totals", f"{root}/ckpt")
    assert sorted(tuple(r) for r in out.collect()) == [("Aldora", dt.date(2020, 3, 1), 7, 0, 2)]


def test_month_reads_prune_partitions(spark, scratch_dir):
    from pyspark.sql import functions as F

    from epilake.sinks.lake import replace_table

    path = os.path.join(scratch_dir, "pruned", "t")
    rows = spark.createDataFrame([(dt.date(2020, m, 1), "x") for m in range(1, 13)], "date date, v string")
    replace_table(rows.withColumn("month", F.trunc("date", "month")), path, partition_by=["month"])
    df = C.read_table(spark, path, ["date", "v"], [dt.date(2020, 3, 1)])
    assert [r["date"] for r in df.collect()] == [dt.date(2020, 3, 1)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert "2020-03-01" in partition_filters


def test_ingest_keeps_rows_of_a_month_left_aside(spark, scratch_dir, monkeypatch):
    from epilake.sinks import lake as L

    root, clean = os.path.join(scratch_dir, "aside"), os.path.join(scratch_dir, "not-aside")
    real, calls = L.hadoop.rename, {"n": 0}
    for stop in (None, 3, 4, 5):
        folder = clean if stop is None else f"{root}-{stop}"
        _land(spark, f"{folder}/landing", _batches())
        calls["n"] = 0

        def rename(session, source, target, stop=stop):
            calls["n"] += 1
            if stop is not None and calls["n"] >= stop:
                raise RuntimeError("stopped")  # every later rename fails too, as in a process that has ended
            real(session, source, target)

        monkeypatch.setattr(L.hadoop, "rename", rename)
        try:
            _ingest(spark, folder, f"{folder}/ckpt")
        except Exception:
            assert stop is not None
        monkeypatch.setattr(L.hadoop, "rename", real)
        assert _sorted(_ingest(spark, folder, f"{folder}/ckpt")) == _sorted(_ingest(spark, clean, f"{clean}/ckpt"))
