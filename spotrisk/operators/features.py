"""The feature table shared by all models and dashboards."""

from pyspark.sql import DataFrame

from spotrisk.functions import labels
from spotrisk.operators.history import price_history
from spotrisk.operators.weather import join_hourly_weather

FEATURE_TYPES = {
    "settlement_date": "timestamp_ntz",
    "region": "string",
    "total_demand": "decimal(10,2)",
    "rrp": "decimal(10,2)",
    "hour_of_day": "int",
    "month_num": "int",
    "day_type": "string",
    "season": "string",
    "is_peak_hour": "int",
    "rrp_prev_interval": "decimal(10,2)",
    "rrp_rolling_1hr": "double",
    "is_known_outage_period": "int",
    "is_spike": "int",
    "temperature_2m": "decimal(5,2)",
    "is_temp_extreme": "int",
}


def with_labels(prices: DataFrame) -> DataFrame:
    """Add the calendar features and labels derived from each interval's own timestamp and price."""
    return prices.withColumns(
        {
            **labels.calendar_parts(),
            "day_type": labels.day_type(),
            "season": labels.season(),
            "is_peak_hour": labels.peak_flag(),
            "is_known_outage_period": labels.outage_flag(),
            "is_spike": labels.spike_label(),
        }
    )


def with_weather(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the hourly temperature and an extreme-temperature flag."""
    return join_hourly_weather(prices, weather).withColumn(
        "is_temp_extreme", labels.temp_extreme_flag()
    )


def feature_view(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row per price row, with the calendar, price-history, weather and spike columns of ``FEATURE_TYPES``.

    The rolling mean leaks the target: it includes the interval's own price, which also determines ``is_spike``.
    A model that uses it detects an ongoing spike rather than forecasting one.
    """
    return with_labels(with_weather(price_history(prices), weather)).select(
        *FEATURE_TYPES
    )
