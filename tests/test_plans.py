"""Physical plans: lookups broadcast, filters and columns pushed to the scan,
partial aggregation before shuffles, no Python in the hot path."""

from __future__ import annotations

from epilake.plans import analyses


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_flagship_plan(spark, feeds):
    df = analyses.state_monthly_cases_per_100k(spark, feeds)
    text = _formatted(df)
    assert "BroadcastExchange" in text
    assert "PushedFilters: [IsNotNull(state)]" in text
    assert "ReadSchema: struct<State:string,Code:string>" in text
    assert "partial_max" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_revision_combines_before_the_shuffle(spark, feeds):
    text = _formatted(analyses.cases_latest_revision(spark, feeds))
    assert "partial_max" in text
    assert "Exchange" in text


def test_top_counties_limits_each_group_before_shuffling(spark, feeds):
    text = _formatted(analyses.top_counties_per_state(spark, feeds))
    assert "WindowGroupLimit" in text


def test_sketches_aggregate_partially(spark, feeds):
    text = _formatted(analyses.approx_distinct_counties(spark, feeds))
    assert "partial_hll_sketch_agg" in text
    text = _formatted(analyses.case_rate_percentiles(spark, feeds))
    assert "percentile_approx" in text


def test_no_python_udfs_anywhere(spark, feeds):
    jobs = [
        analyses.state_trend,
        analyses.per_capita,
        analyses.county_rolling_average,
        analyses.forecast_vs_actual,
        analyses.poverty_band_case_rates,
        analyses.tests_increase_audit,
    ]
    for job in jobs:
        text = _formatted(job(spark, feeds))
        assert "EvalPython" not in text, job.__name__


def test_windows_are_partitioned(spark, feeds):
    jobs = [
        analyses.daily_increase,
        analyses.county_trend,
        analyses.state_trend,
        analyses.cumulative_decrease_report,
        analyses.county_rolling_average,
        analyses.top_counties_per_state,
        analyses.tests_increase_audit,
        analyses.tests_weekly_positivity,
    ]
    for job in jobs:
        text = _formatted(job(spark, feeds))
        assert "Window" in text, job.__name__
        assert "SinglePartition" not in text, job.__name__


def test_enrich_scans_the_facts_once(spark, feeds):
    text = _formatted(analyses.enrich_facts(spark, feeds))
    assert text.count("county_cases.parquet") == 1


def test_small_delivery_upsert_streams_the_table(spark, feeds, scratch_dir):
    import os

    from epilake.operators.revisions import latest_revision, typed_cases
    from epilake.sinks import lake as L

    path = os.path.join(scratch_dir, "plan-upsert", "cases")
    L.replace_table(latest_revision(spark.read.parquet(f"{feeds}/county_cases.parquet")), path)
    delivery = typed_cases(spark.read.parquet(f"{feeds}/case_corrections.parquet"))
    merged = L.merged_rows(spark.read.parquet(path), delivery, ["date", "state", "county"])
    merged.write.format("noop").mode("overwrite").save()
    final = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final
    assert "SortMergeJoin" not in final
