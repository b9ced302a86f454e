"""Jobs that derive per-interval features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrisk.operators import history, replay, weather
from spotrisk.schemas import PRICE_KEY
from spotrisk.session import run_concurrently
from spotrisk.sources.inputs import Inputs
from spotrisk.warehouse.derived import FeatureTable
from spotrisk.warehouse.layout import Warehouse
from spotrisk.warehouse.market_data import FEATURE_VIEW, MarketData, publish_features
from spotrisk.warehouse.messages import merge_price_messages, merge_weather_readings
from spotrisk.warehouse.table import ADD


def feature_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = FEATURE_VIEW,
) -> DataFrame:
    """Publish the fifteen feature columns as a named view, so that SQL queries and models read the same rows."""
    publish_features(spark, data_dir, out_dir, name)
    return spark.table(name)


def leak_free_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute features from the twelve preceding prices, excluding the current price to avoid target leakage."""
    return history.leak_free_history(
        MarketData(spark, data_dir, out_dir).prices
    ).select(
        *PRICE_KEY, "rrp_lag_1", "rrp_lag_12", "prior_mean", "prior_max", "prior_spikes"
    )


def rolling_hour_by_clock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average prices over a one-hour time window, and flag rows where gaps make the twelve-row window longer."""
    return history.clock_hour_history(
        MarketData(spark, data_dir, out_dir).prices
    ).select(*PRICE_KEY, "prices_in_hour", "rrp_clock_1hr", "reaches_further")


def day_ahead_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute price, demand and temperature features that are available 24 hours before each interval."""
    data = MarketData(spark, data_dir, out_dir)
    return history.day_ahead_history(data.prices, data.weather).select(
        *PRICE_KEY,
        "rrp_day_ago",
        "demand_day_ago",
        "rrp_week_ago",
        "temperature_day_ago",
        "prior_day_mean"
    )


def last_known_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forward-fill the temperature and report its age, so that intervals with missing weather are not dropped."""
    data = MarketData(spark, data_dir, out_dir)
    return weather.join_weather_asof(data.prices, data.weather)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feeds to compute each interval's features from only the data available when its message arrived."""
    inputs = Inputs(spark, data_dir)
    return replay.point_in_time_features(
        inputs.table("price_feed"), inputs.table("weather_feed")
    )


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge both feeds, recompute only the affected feature rows, and return the rows that changed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    run_concurrently(
        spark,
        [lambda: warehouse.seed_prices(inputs), lambda: warehouse.seed_weather(inputs)],
    )
    feature_table = FeatureTable(warehouse)
    feature_table.refresh()
    start_version = feature_table.table.version
    merge_tasks = [
        lambda: merge_price_messages(warehouse, inputs.table("price_feed")),
        lambda: merge_weather_readings(warehouse, inputs.table("weather_feed")),
    ]
    run_concurrently(spark, merge_tasks)
    feature_table.refresh()
    outcome = F.when(F.col("change") == ADD, "inserted").otherwise("updated")
    return feature_table.table.changes_since(start_version).select(
        *PRICE_KEY,
        outcome.alias("outcome"),
        "rrp",
        "rrp_prev_interval",
        "rrp_rolling_1hr",
        "temperature_2m"
    )
