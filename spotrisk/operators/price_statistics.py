"""Price percentiles and autocorrelation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotrisk.functions.clock import month_of, year_month
from spotrisk.functions.measures import correlation, mean_from_totals
from spotrisk.operators.series import time_range_window, with_time_window_columns

PERCENTILES = (5, 50, 95, 99)
TAIL_PERCENTILE = 95
LAG_MINUTES = (5, 30, 60, 1440)


def price_percentiles(prices: DataFrame) -> DataFrame:
    """Return exact nearest-rank percentiles per region and month, and the mean of prices at or above p95.

    Prices are pre-aggregated into frequencies, so each window partition holds only one region-month's distinct prices.
    """
    frequencies_df = (
        prices.dropna(subset="rrp")
        .groupBy("region", month_of().alias("month"), "rrp")
        .agg(F.count("*").alias("times"))
    )
    price_window = Window.partitionBy("region", "month").orderBy("rrp")
    cumulative_df = frequencies_df.withColumns(
        {
            "place": F.sum("times").over(
                price_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "places": F.sum("times").over(
                price_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    at_or_above = {q: F.col("place") * 100 >= F.col("places") * q for q in PERCENTILES}
    tail_frequency = F.when(at_or_above[TAIL_PERCENTILE], F.col("times"))
    monthly_df = cumulative_df.groupBy("region", "month").agg(
        F.sum("times").alias("price_count"),
        *(
            F.min(F.when(at_or_above[q], F.col("rrp"))).alias(f"p{q:02d}")
            for q in PERCENTILES
        ),
        mean_from_totals(
            F.sum(tail_frequency * F.col("rrp")), F.sum(tail_frequency)
        ).alias("tail_mean"),
    )
    return monthly_df.withColumn("month", year_month("month"))


def approx_price_percentiles(
    prices: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate market-wide percentiles per month and overall ('all'), with a rank error of 1/``accuracy``."""
    estimates = F.percentile_approx("rrp", [q / 100 for q in percentiles], accuracy)
    return (
        prices.dropna(subset="rrp")
        .withColumn("period", month_of())
        .rollup("period")
        .agg(F.count("*").alias("price_count"), estimates.alias("price"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select("period", "price_count", F.inline(F.arrays_zip("percentile", "price")))
        .select("period", "percentile", "price_count", "price")
        .withColumn("period", F.coalesce(year_month("period"), F.lit("all")))
    )


def price_autocorrelation(
    prices: DataFrame, lag_minutes: Sequence[int] = LAG_MINUTES
) -> DataFrame:
    """Return the price autocorrelation per region at each exact time lag. All lags share one shuffle."""
    lags = {minutes: timedelta(minutes=minutes) for minutes in lag_minutes}
    lag_columns = {
        f"rrp_{minutes}": F.max("rrp").over(time_range_window(lag, lag))
        for minutes, lag in lags.items()
    }
    lag_stats = [
        F.struct(
            F.lit(minutes).alias("lag_minutes"),
            F.regr_count("rrp", name).alias("pairs"),
            correlation("rrp", name).alias("correlation"),
        )
        for minutes, name in zip(lags, lag_columns)
    ]
    return (
        with_time_window_columns(prices, lag_columns, max(lags.values()))
        .groupBy("region")
        .agg(F.array(*lag_stats).alias("results"))
        .select("region", F.inline("results"))
    )
