"""Tests for physical plan properties that cannot be verified from results on small tables."""

import re

import pytest

from spotrisk.operators import merges
from spotrisk.plans import dashboard, features, loads, preparation, quality, reports
from spotrisk.sources.inputs import Inputs
from spotrisk.warehouse import table
from spotrisk.warehouse.layout import Warehouse
from tests.plans import physical_plan

ONE_SCAN_JOBS = (
    reports.hourly_price_profile,
    reports.monthly_summary,
    reports.price_by_demand_bucket,
    reports.top_days_for_weekday,
    reports.daily_market_summary,
    reports.month_on_month_surge,
    reports.outage_period_impact,
    reports.spike_cost_by_quarter,
    reports.weekday_outlier_effect,
    reports.spike_rate_by_calendar,
    reports.price_percentiles,
    reports.approx_price_percentiles,
    dashboard.market_kpis,
    dashboard.monthly_price_trend,
    dashboard.duck_curve,
    quality.approx_feed_intervals,
)
SERIES_JOBS = (
    features.feature_view,
    features.leak_free_price_history,
    features.rolling_hour_by_clock,
    features.day_ahead_features,
    features.last_known_weather,
    quality.interval_gaps,
    reports.price_autocorrelation,
    preparation.persistence_baseline,
)


@pytest.mark.parametrize("job", ONE_SCAN_JOBS)
def test_report_scans_once_and_partially_aggregates_before_shuffle(
    spark, small_dir, job
):
    plan = physical_plan(job(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert "period_type" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("job", SERIES_JOBS)
def test_only_weekly_summaries_use_region_wide_window(
    spark, small_dir, many_partitions, job
):
    plan = physical_plan(job(spark, small_dir))
    window_keys = re.findall(r"windowspecdefinition\((\w+)#\d+, (\w+)#", plan)
    assert set(window_keys) == {("region", "week")}
    assert not re.search("SinglePartition|Cartesian|Broadcast|Python", plan)


def test_weather_join_reuses_price_window_shuffle(spark, small_dir, many_partitions):
    plan = physical_plan(features.feature_view(spark, small_dir))
    between_join_and_window = plan.partition("SortMergeJoin")[2].partition("Window ")[0]
    assert between_join_and_window and "Exchange" not in between_join_and_window


def test_region_filter_on_feature_view_is_pushed_down_to_every_scan(spark, small_dir):
    plan = physical_plan(
        features.feature_view(spark, small_dir).filter("region = 'A'"), "formatted"
    )
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert len(pushed_filters) == plan.count("ReadSchema")
    assert all("EqualTo(region,A)" in filters for filters in pushed_filters)


def test_feature_view_prunes_weather_scan_when_unused(spark, small_dir):
    assert "nem_hour" not in physical_plan(
        features.feature_view(spark, small_dir).select("rrp_rolling_1hr")
    )


def test_upsert_does_not_broadcast_weather_or_large_revised_key_set(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "BROADCAST_FILE_BYTES", 0)
    plan = physical_plan(loads.upsert_weather(spark, small_dir, str(tmp_path)))
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
    stored_df = Warehouse(spark, str(tmp_path)).weather.read()
    readings_df = merges.clean_weather_readings(
        Inputs(spark, small_dir).table("weather_feed")
    )
    assert "Broadcast" not in physical_plan(
        merges.upsert_weather(stored_df, readings_df, "reading_id")
    )
