"""Data quality jobs that validate the inputs before loading or training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrisk.functions.clock import to_market_time
from spotrisk.operators import quality
from spotrisk.operators.keyed import union_all
from spotrisk.warehouse.market_data import MarketData

_TIME_COLUMNS = {
    "spot_prices": "settlement_date",
    "hourly_weather": "nem_hour",
    "price_feed": "settlement_date",
    "weather_feed": "time_utc",
}


def check_constraints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count null and duplicate keys in the stored and feed tables, since Parquet does not enforce constraints."""
    data = MarketData(spark, data_dir, out_dir)
    return union_all(
        _with_table_name(name, quality.check_constraints(data.table(name), time_column))
        for name, time_column in _TIME_COLUMNS.items()
    )


def table_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each table's row count and time range in market time, to verify that a load is complete."""
    data = MarketData(spark, data_dir, out_dir)
    time_columns = _TIME_COLUMNS | {"weather_feed": to_market_time()}
    return union_all(
        _with_table_name(name, quality.table_coverage(data.table(name), ts))
        for name, ts in time_columns.items()
    )


def interval_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the gaps in each region's time series. Lag and rolling features are stale after a gap."""
    return quality.interval_gaps(MarketData(spark, data_dir, out_dir).prices)


def weather_backfill_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the date ranges to backfill from the weather archive and the number of intervals each would fill."""
    data = MarketData(spark, data_dir, out_dir)
    return quality.weather_backfill_requests(data.prices, data.weather)


def ignored_price_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the price corrections dropped by first-write-wins ingestion, and whether they would change a label."""
    data = MarketData(spark, data_dir, out_dir)
    return quality.ignored_price_corrections(data.table("price_feed"), data.prices)


def feed_lateness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure late and out-of-order messages per region, to size the lookback window for reloads."""
    return quality.feed_lateness(
        MarketData(spark, data_dir, out_dir).table("price_feed")
    )


def approx_feed_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the feed's distinct intervals per month. A count far below the row count indicates many duplicates."""
    return quality.approx_feed_intervals(
        MarketData(spark, data_dir, out_dir).table("price_feed")
    )


def _with_table_name(name: str, results_df: DataFrame) -> DataFrame:
    return results_df.select(F.lit(name).alias("table_name"), "*")
