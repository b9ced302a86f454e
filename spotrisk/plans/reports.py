"""Market reporting jobs over the stored price and weather tables."""

from pyspark.sql import DataFrame, SparkSession

from spotrisk.models import day_shapes
from spotrisk.operators import (
    clipping,
    market_reports,
    price_statistics,
    spikes,
    weather_effects,
)
from spotrisk.operators.weather import join_hourly_weather
from spotrisk.session import output_folder
from spotrisk.sources.exports import write_result
from spotrisk.warehouse.market_data import MarketData


def hourly_price_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the hours of the day by mean price to identify peak periods."""
    return market_reports.hourly_price_profile(
        MarketData(spark, data_dir, out_dir).prices
    )


def monthly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize mean price, mean demand, spikes and negative prices by month to show seasonality."""
    return market_reports.monthly_summary(MarketData(spark, data_dir, out_dir).prices)


def price_by_demand_bucket(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare mean prices at low, medium and high demand."""
    return market_reports.price_by_demand_bucket(
        MarketData(spark, data_dir, out_dir).prices
    )


def top_days_for_weekday(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weekday: str = "Thursday",
) -> DataFrame:
    """List the ten highest-priced dates for a weekday, since a few outliers can skew that weekday's mean."""
    return market_reports.top_days_for_weekday(
        MarketData(spark, data_dir, out_dir).prices, weekday
    )


def daily_market_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate counts, price range and demand-weighted price by region and day."""
    return market_reports.daily_market_summary(
        MarketData(spark, data_dir, out_dir).prices
    )


def month_on_month_surge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the month-on-month change in each region's mean price to detect market events."""
    return market_reports.month_on_month_surge(
        MarketData(spark, data_dir, out_dir).prices
    )


def outage_period_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each region's excess cost during the known outage, relative to its baseline for those hours."""
    return market_reports.outage_period_impact(
        MarketData(spark, data_dir, out_dir).prices
    )


def spike_cost_by_quarter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute how much spikes added to each region's quarterly price, which indicates the value of a price cap."""
    return market_reports.spike_cost_by_quarter(
        MarketData(spark, data_dir, out_dir).prices
    )


def weekday_outlier_effect(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure how much outlier days contribute to each weekday's mean price."""
    return market_reports.weekday_outlier_effect(
        MarketData(spark, data_dir, out_dir).prices
    )


def spike_rate_by_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute spike and negative price rates by season, day type and hour, with all subtotals."""
    return market_reports.spike_rate_by_calendar(
        MarketData(spark, data_dir, out_dir).prices
    )


def spike_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group consecutive spike intervals into episodes, with their duration, peak and preceding price."""
    return spikes.spike_episodes(MarketData(spark, data_dir, out_dir).prices)


def price_percentiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact monthly percentiles and the tail mean per region, since the overall mean masks spikes."""
    return price_statistics.price_percentiles(
        MarketData(spark, data_dir, out_dir).prices
    )


def approx_price_percentiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute approximate market-wide price percentiles, by month and overall, without a full sort."""
    return price_statistics.approx_price_percentiles(
        MarketData(spark, data_dir, out_dir).prices
    )


def price_autocorrelation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute price autocorrelation at lags from five minutes to one day."""
    return price_statistics.price_autocorrelation(
        MarketData(spark, data_dir, out_dir).prices
    )


def clipped_price_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each region's baseline price by iteratively clipping outliers until convergence."""
    return clipping.clipped_price_baseline(MarketData(spark, data_dir, out_dir).prices)


def daily_shape_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group region-days into four clusters by price curve, and write each cluster's size and mean curve."""
    assignments_df, summary_df = day_shapes.cluster_curves(
        day_shapes.daily_curves(MarketData(spark, data_dir, out_dir).prices)
    )
    write_result(summary_df, f"{output_folder(spark, out_dir)}/reports/day_shapes")
    return assignments_df


def price_weather_correlations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correlate price, demand and temperature per region, to assess what temperature explains beyond demand."""
    return weather_effects.correlations(
        _read_prices_with_temperature(spark, data_dir, out_dir)
    )


def temperature_response(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the effect of temperature on price, controlling for demand."""
    return weather_effects.temperature_response(
        _read_prices_with_temperature(spark, data_dir, out_dir)
    )


def demand_temperature_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the sensitivity of each region's demand to low and high temperatures."""
    return weather_effects.demand_temperature_fit(
        _read_prices_with_temperature(spark, data_dir, out_dir)
    )


def _read_prices_with_temperature(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    data = MarketData(spark, data_dir, out_dir)
    return join_hourly_weather(data.prices, data.weather)
