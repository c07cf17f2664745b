"""Physical plan checks: pruning and pushdown reach the scan; no Python UDF, cartesian product or nested-loop join."""

import pytest

from sitepulse.plans import tables

CORE = ["cvr", "cvr_excluding_ads", "funnel_report_table", "traffic_sources", "demographics_table", "top_pages", "first_touch"]

# Every query whose DataFrame is built lazily (report runs and streams execute when called).
LAZY = CORE + [
    "cvr_quarterly",
    "total_users",
    "first_acquisition_medium",
    "ad_users",
    "funnel_user_stages",
    "funnel_overall_rate",
    "traffic_source_trend",
    "user_profile",
    "region_breakdown",
    "multi_dataset_scan",
    "dataset_coverage",
    "event_param_flatten",
    "event_param_values",
    "funnel_event_filter",
    "cvr_change",
    "latest_period",
    "performance_tier",
    "cvr_leaderboard",
    "comparison_summary",
    "site_period_scorecard",
    "event_scan",
    "dataset_registry",
    "period_bucket",
    "event_quality_report",
    "run_request_windows",
    "calendar_period_filter",
    "run_request_cvr",
    "approx_active_users",
    "approx_cvr",
    "approx_top_pages",
    "cross_site_audience_overlap",
    "conversion_forecast",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_plans_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(tables, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("name", LAZY)
def test_no_pairs_or_row_udfs_in_any_plan(spark, sf001, name):
    plan = _plan(getattr(tables, name)(spark, sf001))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_window_filter_and_columns_reach_the_scan(spark, sf001):
    df = tables.cvr(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(table_suffix), GreaterThanOrEqual(table_suffix,20240315)" in plan
    assert "ReadSchema: struct<dataset:string,table_suffix:string,event_date:string,event_name:string,user_pseudo_id:string>" in plan


def test_user_grain_aggregation_is_hash_based(spark, sf001):
    plan = _plan(tables.cvr(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_registry_is_broadcast(spark, sf001):
    plan = _plan(tables.cvr(spark, sf001))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name, scans", [("demographics_table", 1), ("cvr_change", 1), ("comparison_summary", 0), ("site_period_scorecard", 2)])
def test_events_are_read_once_per_need(spark, sf001, name, scans):
    """Scans left in the plan; the user activity that several metrics share is already materialised."""
    plan = _plan(getattr(tables, name)(spark, sf001)).split("== Initial Plan ==")[0]
    reads = [line for line in plan.splitlines() if "FileScan" in line and "ga_events" in line]
    assert len(reads) == scans
