"""Command line: run one named job over a feed folder.

    python -m epilake JOB FEED_DIR [--output PATH] [--show N]
    spark-submit --py-files epilake.zip epilake/cli.py JOB FEED_DIR [--output PATH]

With ``--output`` the result is written as Parquet to PATH (a staged
replacement of whatever table is there); otherwise the first N rows are
printed.  ``python -m epilake --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epilake.plans import analyses, counties, datasets, ingest, lake, warehouse
from epilake.sinks.lake import replace_table

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "lake_refresh": lake.lake_refresh,
    "lake_sync": lake.lake_sync,
    "warehouse_build": warehouse.warehouse_build,
    "check_row_count": warehouse.check_row_count,
    "check_year_range": warehouse.check_year_range,
    "cases_latest_revision": analyses.cases_latest_revision,
    "cases_feed_validation": ingest.cases_feed_validation,
    "cases_upsert_corrections": ingest.cases_upsert_corrections,
    "load_states": datasets.load_states,
    "load_cases": datasets.load_cases,
    "load_tests": datasets.load_tests,
    "load_predictions": datasets.load_predictions,
    "load_populations": datasets.load_populations,
    "load_poverty": datasets.load_poverty,
    "load_education": datasets.load_education,
    "load_polls": datasets.load_polls,
    "load_demographics": datasets.load_demographics,
    "time_dimension": datasets.time_dimension,
    "state_monthly_cases_per_100k": analyses.state_monthly_cases_per_100k,
    "daily_increase": analyses.daily_increase,
    "county_trend": analyses.county_trend,
    "state_trend": analyses.state_trend,
    "per_capita": analyses.per_capita,
    "total_test_results": analyses.total_test_results,
    "cumulative_decrease_report": analyses.cumulative_decrease_report,
    "late_arrivals_by_state": analyses.late_arrivals_by_state,
    "county_rolling_average": analyses.county_rolling_average,
    "county_latest_per_capita": analyses.county_latest_per_capita,
    "top_counties_per_state": analyses.top_counties_per_state,
    "case_rate_percentiles": analyses.case_rate_percentiles,
    "approx_distinct_counties": analyses.approx_distinct_counties,
    "forecast_vs_actual": analyses.forecast_vs_actual,
    "poverty_band_case_rates": analyses.poverty_band_case_rates,
    "education_band_case_rates": analyses.education_band_case_rates,
    "older_population_case_rates": analyses.older_population_case_rates,
    "enrich_facts": analyses.enrich_facts,
    "tests_increase_audit": analyses.tests_increase_audit,
    "tests_weekly_positivity": analyses.tests_weekly_positivity,
    "state_hospital_load_weekly": analyses.state_hospital_load_weekly,
    "poll_weekly_averages": analyses.poll_weekly_averages,
    "poll_weekly_averages_weighted": analyses.poll_weekly_averages_weighted,
    "cases_revision_history": analyses.cases_revision_history,
    "county_cases_partitioned_ingest": ingest.county_cases_partitioned_ingest,
    "county_outbreaks": counties.county_outbreaks,
    "county_profile": counties.county_profile,
    "county_factor_correlations": counties.county_factor_correlations,
    "county_peers": counties.county_peers,
    "county_cases_forecast": counties.county_cases_forecast,
    "polls_with_case_rates": analyses.polls_with_case_rates,
    "state_wave_lags": analyses.state_wave_lags,
    "feeds_profile": analyses.feeds_profile,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="epilake", description="Run one epilake job over a feed folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("feed_dir", nargs="?", help="folder holding <feed>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.job or not args.feed_dir:
        parser.error("job and feed_dir are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = SparkSession.builder.appName(f"epilake-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.feed_dir)
    if args.output:
        replace_table(result, args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
