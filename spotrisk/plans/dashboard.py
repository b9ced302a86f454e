"""Jobs that compute the dashboard metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spotrisk import market
from spotrisk.operators import dashboard, lookups
from spotrisk.schemas import INTERVAL_COLUMNS
from spotrisk.session import output_folder
from spotrisk.sources.exports import write_result
from spotrisk.warehouse.market_data import MarketData

_INTERVAL_FEATURE_COLUMNS = [*INTERVAL_COLUMNS, "rrp_prev_interval", "rrp_rolling_1hr"]


def market_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the market-wide mean price, maximum price, spike count and interval count."""
    return dashboard.market_kpis(MarketData(spark, data_dir, out_dir).prices)


def monthly_price_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the market-wide mean price for each complete month."""
    return dashboard.monthly_price_trend(MarketData(spark, data_dir, out_dir).prices)


def duck_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the market-wide mean price by time of day, showing the midday dip and evening peak."""
    return dashboard.duck_curve(MarketData(spark, data_dir, out_dir).prices)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each region's headline, monthly and hourly panels, overwriting the previous refresh."""
    panels = dashboard.regional_panels(MarketData(spark, data_dir, out_dir).prices)
    return write_result(panels, f"{output_folder(spark, out_dir)}/dashboard/panels")


def latest_interval(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each region's latest interval that has the previous price required by the live model."""
    return lookups.latest_interval(MarketData(spark, data_dir, out_dir).prices).select(
        _INTERVAL_FEATURE_COLUMNS
    )


def interval_at(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime = market.KNOWN_SPIKE,
) -> DataFrame:
    """Return each region's interval at the given timestamp, falling back to its latest usable interval."""
    return lookups.interval_at(MarketData(spark, data_dir, out_dir).prices, at).select(
        *_INTERVAL_FEATURE_COLUMNS, "is_match"
    )
