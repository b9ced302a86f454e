"""Test price history and weather lookups against a sequential computation over each region's time series."""

from datetime import timedelta
from itertools import accumulate
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotrisk.operators import history, lookups
from spotrisk.operators.weather import join_hourly_weather
from spotrisk.plans import features
from tests.comparison import assert_rows_equal
from tests.tables import STEP, at, make_dataframe, make_price_series

GAPS = st.sampled_from(
    [
        timedelta(seconds=1),
        STEP,
        timedelta(days=3),
        timedelta(weeks=1),
        timedelta(days=45),
    ]
)
PRICES = st.none() | st.integers(-1000, 16000)
HISTORY_COLUMNS = ("settlement_date", "rrp_prev_interval", "rrp_rolling_1hr")


def mean_ignoring_nulls(prices):
    non_null_prices = [price for price in prices if price is not None]
    return fmean(non_null_prices) if non_null_prices else None


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(steps=st.lists(st.tuples(GAPS, PRICES), min_size=15, max_size=60))
def test_history_and_latest_interval_handle_arbitrary_gaps(spark, steps):
    gaps, prices = zip(*steps)
    timestamps = list(accumulate(gaps[1:], initial=at("2025-06-01")))
    df = make_dataframe(
        spark,
        [("A", timestamp, None, price) for timestamp, price in zip(timestamps, prices)],
    ).repartition(3)
    expected = [
        (
            timestamp,
            prices[i - 1] if i else None,
            mean_ignoring_nulls(prices[max(i - 11, 0) : i + 1]),
        )
        for i, timestamp in enumerate(timestamps)
    ]
    assert_rows_equal(history.price_history(df).select(*HISTORY_COLUMNS), expected)
    assert_rows_equal(
        lookups.latest_interval(df).select(*HISTORY_COLUMNS),
        [row for row in expected if row[1] is not None][-1:],
    )


@pytest.mark.parametrize(
    "step", [STEP, timedelta(days=9)], ids=["dense", "a week apart"]
)
@pytest.mark.parametrize("include_current", [True, False])
def test_rolling_price_uses_row_based_window_per_region(spark, step, include_current):
    prices = [10, 20, None, *range(40, 150, 10)]
    df = make_dataframe(
        spark,
        make_price_series(prices, step=step)
        + make_price_series([9000] * 14, "a", step=step),
    )
    rolling_df = (
        history.rolling_price(df, 12, include_current)
        .filter("region = 'A'")
        .orderBy("settlement_date")
    )
    window_ends = [i + include_current for i in range(len(prices))]
    expected = [
        (mean_ignoring_nulls(prices[max(end - 12, 0) : end]),) for end in window_ends
    ]
    assert_rows_equal(rolling_df.select("rrp_rolling_1hr"), expected, ordered=True)


def test_rows_before_since_are_used_only_for_lookback(spark):
    df = make_dataframe(
        spark,
        make_price_series([1, 2, 3, 4], start="2025-01-01", step=timedelta(days=100)),
    )
    lagged_df = history.previous_price(df, offset=2, since=at("2025-07-20"))
    assert_rows_equal(lagged_df.select("rrp", "rrp_prev_interval"), [(3, 1), (4, 2)])


def test_interval_at_returns_exact_match_even_without_history_or_falls_back_to_latest(
    spark,
):
    later_start = "2025-08-01"
    rows = (
        make_price_series([5, 6], "match")
        + make_price_series([1, 2, None, None], "other", later_start)
        + make_price_series([7], "lone", later_start)
    )
    actual_df = lookups.interval_at(make_dataframe(spark, rows), at("2025-07-01"))
    expected = [("match", 5, None, True), ("other", None, 2, False)]
    assert_rows_equal(
        actual_df.select("region", "rrp", "rrp_prev_interval", "is_match"), expected
    )


def test_weather_without_region_column_joins_to_all_regions(spark):
    prices_df = make_dataframe(
        spark,
        [
            ("A", "2025-10-05 02:35"),
            ("B", "2025-10-05 02:00"),
            ("B", "2025-10-05 03:05"),
        ],
    )
    weather_df = make_dataframe(
        spark,
        [("2025-10-05 02:00", 30)],
        "nem_hour timestamp_ntz, temperature_2m decimal(5,2)",
    )
    joined_df = join_hourly_weather(prices_df, weather_df)
    assert_rows_equal(
        joined_df.select("region", "temperature_2m"),
        [("A", 30), ("B", 30), ("B", None)],
    )


def test_feature_view_replaces_existing_view(spark, small_dir, empty_dir):
    features.feature_view(spark, small_dir)
    assert not spark.sql("SELECT * FROM energy_features WHERE is_spike = 1").isEmpty()
    features.feature_view(spark, empty_dir)
    assert spark.sql("SELECT * FROM energy_features").isEmpty()


def test_lookback_filter_excludes_old_rows_with_null_price(spark):
    rows = make_price_series([None, 1] * 100, step=timedelta(days=1))
    assert_rows_equal(
        lookups.filter_lookback_rows(make_dataframe(spark, rows)), rows[177:]
    )
    assert_rows_equal(
        lookups.filter_lookback_rows(make_dataframe(spark, rows), rows[100][1]),
        rows[77:101] + rows[177:],
    )
