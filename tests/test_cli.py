"""The command line runs a job and writes or shows its result."""

from __future__ import annotations

import os

from epilake import cli


def test_list_names_the_jobs(capsys):
    assert cli.main(["--list"]) == 0
    assert "state_monthly_cases_per_100k" in capsys.readouterr().out.split()


def test_run_and_write(spark, small_feeds, scratch_dir):
    out = os.path.join(scratch_dir, "cli", "monthly")
    assert cli.main(["state_monthly_cases_per_100k", small_feeds, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["code", "year", "month", "new_cases", "population", "cases_per_100k"]
