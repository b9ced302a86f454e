"""Lag and rolling-window features over each region's price history. All transforms preserve their input columns."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions import ColumnOrName
from spotrisk.functions.clock import DAY, HOUR, WEEK
from spotrisk.functions.labels import is_spike
from spotrisk.functions.measures import to_cents, divide_or_null
from spotrisk.operators.series import (
    time_range_window,
    row_window,
    with_row_window_columns,
    with_time_window_columns,
    with_region_start,
)
from spotrisk.operators.weather import join_hourly_weather

ZERO_OFFSET = timedelta(0)


def previous_price(
    prices: DataFrame, offset: int = 1, since: datetime | None = None
) -> DataFrame:
    """Add ``rrp_prev_interval``: the price ``offset`` rows earlier, regardless of time gaps and even if null."""
    return with_row_window_columns(
        prices, {"rrp_prev_interval": _lag("rrp", offset)}, offset, ["rrp"], since
    )


def rolling_price(
    prices: DataFrame,
    num_rows: int = market.INTERVALS_PER_HOUR,
    include_current: bool = True,
) -> DataFrame:
    """Add ``rrp_rolling_1hr``: the mean price of the last ``num_rows`` rows, regardless of the time they span."""
    return with_row_window_columns(
        prices,
        {"rrp_rolling_1hr": _rolling_mean(num_rows, include_current)},
        num_rows,
        ["rrp"],
    )


def price_history_columns() -> dict[str, Column]:
    """Return the live model's two price features. Both look back at most eleven rows."""
    return {
        "rrp_prev_interval": _lag("rrp", 1),
        "rrp_rolling_1hr": _rolling_mean(
            market.INTERVALS_PER_HOUR, include_current=True
        ),
    }


def price_history(prices: DataFrame, since: datetime | None = None) -> DataFrame:
    """Add the columns of :func:`previous_price` and :func:`rolling_price` with one shuffle."""
    return with_row_window_columns(
        prices, price_history_columns(), market.INTERVALS_PER_HOUR - 1, ["rrp"], since
    )


def leak_free_history(prices: DataFrame) -> DataFrame:
    """Add features from the twelve preceding rows, excluding the current row to avoid target leakage."""
    num_rows = market.INTERVALS_PER_HOUR
    prior_window = row_window().rowsBetween(-num_rows, -1)
    columns = {
        "rrp_lag_1": _lag("rrp", 1),
        "rrp_lag_12": _lag("rrp", num_rows),
        "demand_lag_1": _lag("total_demand", 1),
        "prior_mean": _rolling_mean(num_rows, include_current=False),
        "prior_max": F.max("rrp").over(prior_window),
        "prior_spikes": F.count_if(is_spike()).over(prior_window).cast("int"),
    }
    return with_row_window_columns(prices, columns, num_rows, ["rrp", "total_demand"])


def clock_hour_history(prices: DataFrame) -> DataFrame:
    """Add the mean price of the last 60 minutes, and flag rows whose twelve-row window extends further back."""
    end_window = time_range_window(None, ZERO_OFFSET)
    start_window = time_range_window(None, HOUR)
    columns = {
        "prices_in_hour": _count_between("rrp", start_window, end_window),
        "rrp_clock_1hr": _mean_between(start_window, end_window),
        "rows_in_hour": _count_between("settlement_date", start_window, end_window),
    }
    hourly = with_region_start(with_time_window_columns(prices, columns, HOUR), prices)
    has_older_row = F.col("region_start") <= F.col("settlement_date") - HOUR
    is_partial_hour = F.col("rows_in_hour") < market.INTERVALS_PER_HOUR
    return hourly.withColumn("reaches_further", is_partial_hour & has_older_row).drop(
        "rows_in_hour", "region_start"
    )


def day_ahead_history(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Add features available 24 hours before each interval. Lookups match exactly, with no nearest-row fallback."""
    columns = {
        "rrp_day_ago": F.max("rrp").over(time_range_window(DAY, DAY)),
        "demand_day_ago": F.max("total_demand").over(time_range_window(DAY, DAY)),
        "rrp_week_ago": F.max("rrp").over(time_range_window(WEEK, WEEK)),
        "prior_day_mean": _mean_between(
            time_range_window(None, 2 * DAY), time_range_window(None, DAY)
        ),
    }
    lagged_weather = weather.withColumn("nem_hour", F.col("nem_hour") + DAY)
    return join_hourly_weather(
        with_time_window_columns(prices, columns, WEEK),
        lagged_weather,
        "temperature_day_ago",
    )


def _lag(column: str, offset: int) -> Column:
    return F.lag(column, offset).over(row_window())


def _rolling_mean(num_rows: int, include_current: bool) -> Column:
    frame_end = 0 if include_current else -1
    start_window, end_window = (
        row_window().rowsBetween(Window.unboundedPreceding, end)
        for end in (frame_end - num_rows, frame_end)
    )
    return _mean_between(start_window, end_window)


def _count_between(
    column: ColumnOrName, start_window: WindowSpec, end_window: WindowSpec
) -> Column:
    return F.count(column).over(end_window) - F.count(column).over(start_window)


def _mean_between(start_window: WindowSpec, end_window: WindowSpec) -> Column:
    """Return the mean price of the rows in the cumulative frame ``end_window`` but not in ``start_window``.

    Spark re-aggregates a sliding frame for every row, whereas cumulative frames are updated incrementally.
    """
    total = F.sum(to_cents("rrp")).over(end_window) - F.zeroifnull(
        F.sum(to_cents("rrp")).over(start_window)
    )
    return divide_or_null(total, _count_between("rrp", start_window, end_window) * 100)
