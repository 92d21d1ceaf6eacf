"""Each job with expected-result SQL gives the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from epilake.plans import analyses, counties, datasets, ingest, lake, relational, scalar, warehouse
from tests.compare import rows_equal
from tests.conftest import duck

CASES = [
    ("state_monthly_cases_per_100k", analyses.state_monthly_cases_per_100k, analyses.STATE_MONTHLY_CASES_PER_100K_SQL),
    ("cases_latest_revision", analyses.cases_latest_revision, analyses.CASES_LATEST_REVISION_SQL),
    ("cases_upsert_corrections", ingest.cases_upsert_corrections, ingest.CASES_UPSERT_CORRECTIONS_SQL),
    ("cases_feed_validation", ingest.cases_feed_validation, ingest.CASES_FEED_VALIDATION_SQL),
    ("forecast_model_comparison", analyses.forecast_model_comparison, analyses.FORECAST_MODEL_COMPARISON_SQL),
    ("load_states", datasets.load_states, datasets.LOAD_STATES_SQL),
    ("load_cases", datasets.load_cases, datasets.LOAD_CASES_SQL),
    ("time_dimension", datasets.time_dimension, datasets.TIME_DIMENSION_SQL),
    ("select_columns", relational.select_columns_job, relational.SELECT_COLUMNS_SQL),
    ("rename_columns", relational.rename_columns_job, relational.RENAME_COLUMNS_SQL),
    ("drop_columns", relational.drop_columns_job, relational.DROP_COLUMNS_SQL),
    ("derive_columns", relational.derive_columns_job, relational.DERIVE_COLUMNS_SQL),
    ("filter_not_null", relational.filter_not_null_job, relational.FILTER_NOT_NULL_SQL),
    ("preview", relational.preview_job, relational.PREVIEW_SQL),
    ("lookup_join", relational.lookup_join_job, relational.LOOKUP_JOIN_SQL),
    ("distinct_values", relational.distinct_values_job, relational.DISTINCT_VALUES_SQL),
    ("count_rows", relational.count_rows_job, relational.COUNT_ROWS_SQL),
    ("min_max", relational.min_max_job, relational.MIN_MAX_SQL),
    ("cast_id_string", scalar.cast_id_string_job, scalar.CAST_ID_STRING_SQL),
    ("fips_string", scalar.fips_string_job, scalar.FIPS_STRING_SQL),
    ("parse_compact_date", scalar.parse_compact_date_job, scalar.PARSE_COMPACT_DATE_SQL),
    ("parse_us_date", scalar.parse_us_date_job, scalar.PARSE_US_DATE_SQL),
    ("parse_us_timestamp", scalar.parse_us_timestamp_job, scalar.PARSE_US_TIMESTAMP_SQL),
    ("parse_iso_date", scalar.parse_iso_date_job, scalar.PARSE_ISO_DATE_SQL),
    ("extract_date_parts", scalar.extract_date_parts_job, scalar.EXTRACT_DATE_PARTS_SQL),
    ("extract_week", scalar.extract_week_job, scalar.EXTRACT_WEEK_SQL),
    ("extract_weekday", scalar.extract_weekday_job, scalar.EXTRACT_WEEKDAY_SQL),
    ("load_tests", datasets.load_tests, datasets.LOAD_TESTS_SQL),
    ("load_predictions", datasets.load_predictions, datasets.LOAD_PREDICTIONS_SQL),
    ("load_populations", datasets.load_populations, datasets.LOAD_POPULATIONS_SQL),
    ("load_poverty", datasets.load_poverty, datasets.LOAD_POVERTY_SQL),
    ("load_education", datasets.load_education, datasets.LOAD_EDUCATION_SQL),
    ("load_polls", datasets.load_polls, datasets.LOAD_POLLS_SQL),
    ("load_demographics", datasets.load_demographics, datasets.LOAD_DEMOGRAPHICS_SQL),
    ("daily_increase", analyses.daily_increase, analyses.DAILY_INCREASE_SQL),
    ("county_trend", analyses.county_trend, analyses.COUNTY_TREND_SQL),
    ("state_trend", analyses.state_trend, analyses.STATE_TREND_SQL),
    ("per_capita", analyses.per_capita, analyses.PER_CAPITA_SQL),
    ("total_test_results", analyses.total_test_results, analyses.TOTAL_TEST_RESULTS_SQL),
    ("cumulative_decrease_report", analyses.cumulative_decrease_report, analyses.CUMULATIVE_DECREASE_REPORT_SQL),
    ("late_arrivals_by_state", analyses.late_arrivals_by_state, analyses.LATE_ARRIVALS_BY_STATE_SQL),
    ("county_rolling_average", analyses.county_rolling_average, analyses.COUNTY_ROLLING_AVERAGE_SQL),
    ("county_latest_per_capita", analyses.county_latest_per_capita, analyses.COUNTY_LATEST_PER_CAPITA_SQL),
    ("top_counties_per_state", analyses.top_counties_per_state, analyses.TOP_COUNTIES_PER_STATE_SQL),
    ("forecast_vs_actual", analyses.forecast_vs_actual, analyses.FORECAST_VS_ACTUAL_SQL),
    ("poverty_band_case_rates", analyses.poverty_band_case_rates, analyses.POVERTY_BAND_CASE_RATES_SQL),
    ("enrich_facts", analyses.enrich_facts, analyses.ENRICH_FACTS_SQL),
    ("tests_increase_audit", analyses.tests_increase_audit, analyses.TESTS_INCREASE_AUDIT_SQL),
    ("tests_weekly_positivity", analyses.tests_weekly_positivity, analyses.TESTS_WEEKLY_POSITIVITY_SQL),
    ("education_band_case_rates", analyses.education_band_case_rates, analyses.EDUCATION_BAND_CASE_RATES_SQL),
    ("poll_weekly_averages", analyses.poll_weekly_averages, analyses.POLL_WEEKLY_AVERAGES_SQL),
    ("poll_weekly_averages_weighted", analyses.poll_weekly_averages_weighted, analyses.POLL_WEEKLY_AVERAGES_WEIGHTED_SQL),
    ("polls_with_case_rates", analyses.polls_with_case_rates, analyses.POLLS_WITH_CASE_RATES_SQL),
    ("state_wave_lags", analyses.state_wave_lags, analyses.STATE_WAVE_LAGS_SQL),
    ("cases_revision_history", analyses.cases_revision_history, analyses.CASES_REVISION_HISTORY_SQL),
    ("county_cases_partitioned_ingest", ingest.county_cases_partitioned_ingest, ingest.COUNTY_CASES_PARTITIONED_INGEST_SQL),
    ("county_outbreaks", counties.county_outbreaks, counties.COUNTY_OUTBREAKS_SQL),
    ("county_profile", counties.county_profile, counties.COUNTY_PROFILE_SQL),
    ("county_factor_correlations", counties.county_factor_correlations, counties.COUNTY_FACTOR_CORRELATIONS_SQL),
    ("older_population_case_rates", analyses.older_population_case_rates, analyses.OLDER_POPULATION_CASE_RATES_SQL),
    ("state_hospital_load_weekly", analyses.state_hospital_load_weekly, analyses.STATE_HOSPITAL_LOAD_WEEKLY_SQL),
    ("check_row_count", warehouse.check_row_count, warehouse.CHECK_ROW_COUNT_SQL),
    ("check_year_range", warehouse.check_year_range, warehouse.CHECK_YEAR_RANGE_SQL),
    ("warehouse_build", warehouse.warehouse_build, warehouse.WAREHOUSE_BUILD_SQL),
    ("lake_refresh", lake.lake_refresh, lake.LAKE_REFRESH_SQL),
    ("lake_sync", lake.lake_sync, lake.LAKE_SYNC_SQL),
]


@pytest.mark.parametrize("feed_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, feeds, odd_feeds, feed_set, name, job, sql):
    feed_dir = feeds if feed_set == "sf0.01" else odd_feeds
    got = job(spark, feed_dir).collect()
    want = duck(feed_dir).execute(sql).fetchall()
    assert rows_equal(got, want) is True, rows_equal(got, want)
