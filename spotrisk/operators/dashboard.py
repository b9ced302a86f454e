"""Dashboard metrics aggregated from price or feature rows. Rounding is left to the presentation layer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions.clock import month_of, year_month
from spotrisk.functions.labels import is_peak, is_spike
from spotrisk.functions.measures import mean, mean_from_totals


def market_kpis(prices: DataFrame) -> DataFrame:
    """Return a single row with the mean price, maximum price, spike count and interval count."""
    return prices.agg(
        mean("rrp").alias("avg_price"),
        F.max("rrp").alias("max_price"),
        F.count_if(is_spike()).alias("spike_count"),
        F.count("*").alias("total_intervals"),
    )


def monthly_price_trend(
    prices: DataFrame, exclude: Sequence[str] = market.INCOMPLETE_MONTHS
) -> DataFrame:
    """Return the mean price by month, omitting the months in ``exclude``."""
    return (
        prices.groupBy(month_of().alias("month"))
        .agg(mean("rrp").alias("rrp"))
        .filter(
            ~F.col("month").isin(
                [date.fromisoformat(f"{month}-01") for month in exclude]
            )
        )
        .select(year_month("month").alias("year_month"), "rrp")
        .orderBy("year_month")
    )


def duck_curve(prices: DataFrame) -> DataFrame:
    """Return the mean price by hour of day, with the evening peak flagged."""
    return (
        prices.groupBy(F.hour("settlement_date").alias("hour_of_day"))
        .agg(mean("rrp").alias("rrp"))
        .withColumn("is_peak", is_peak("hour_of_day"))
        .orderBy("hour_of_day")
    )


def regional_panels(
    prices: DataFrame, exclude: Sequence[str] = market.INCOMPLETE_MONTHS
) -> DataFrame:
    """Return the 'kpi', 'monthly' and 'hourly' panels for every region, one row per metric.

    All three are rolled up from a single scan, so they reflect the same snapshot of the input.
    """
    partial_aggs = prices.groupBy(
        "region", month_of().alias("month"), F.hour("settlement_date").alias("hour")
    ).agg(
        F.sum("rrp").alias("price_sum"),
        F.count("rrp").alias("price_count"),
        F.max("rrp").alias("max_price"),
        F.count_if(is_spike()).alias("spike_count"),
        F.count("*").alias("total_intervals"),
    )
    kpis = {
        "avg_price": mean_from_totals(F.sum("price_sum"), F.sum("price_count")),
        "max_price": F.max("max_price"),
        "spike_count": F.sum("spike_count"),
        "total_intervals": F.sum("total_intervals"),
    }
    grouping_sets = [["region"], ["region", "month"], ["region", "hour"]]
    totals = partial_aggs.groupingSets(grouping_sets, "region", "month", "hour").agg(
        *(value.cast("double").alias(name) for name, value in kpis.items())
    )
    month, hour = year_month("month"), F.col("hour")
    metrics = (
        F.when(month.isNotNull(), F.array(_panel_metric("monthly", month, "avg_price")))
        .when(
            hour.isNotNull(),
            F.array(
                _panel_metric("hourly", F.format_string("%02d", hour), "avg_price")
            ),
        )
        .otherwise(F.array(*(_panel_metric("kpi", F.lit(name), name) for name in kpis)))
    )
    return totals.filter(month.isNull() | ~month.isin(*exclude)).select(
        "region", F.inline(metrics), (hour.isNotNull() & is_peak(hour)).alias("is_peak")
    )


def _panel_metric(panel: str, item: Column, value_col: str) -> Column:
    return F.struct(
        F.lit(panel).alias("panel"),
        item.alias("item"),
        F.col(value_col).alias("figure"),
    )
