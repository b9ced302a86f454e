"""Join each region's hourly temperatures to its price intervals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk.functions.clock import day_of, hour_floor, micros_between, micros_to_units
from spotrisk.operators.keyed import join_lookup
from spotrisk.operators.series import REGION_WEEK, forward_fill, with_week


def join_hourly_weather(
    prices: DataFrame, weather: DataFrame, output_col: str = "temperature_2m"
) -> DataFrame:
    """Left join the temperature for each interval's hour, leaving null where that hour is missing.

    Prices produced by a time series window are already partitioned by region and week. In that case the weather
    is aggregated into one array per region and week to avoid shuffling the prices again.
    Weather without a ``region`` column is treated as a single station shared by all regions.
    """
    has_regions = "region" in weather.columns
    if has_regions and "week" not in prices.columns:
        hourly_weather = weather.select(
            "region",
            F.col("nem_hour").alias("_hour"),
            F.col("temperature_2m").alias(output_col),
        )
        joined = prices.withColumn("_hour", hour_floor()).join(
            hourly_weather, ["region", "_hour"], "left"
        )
        return joined.select(*prices.columns, output_col)

    aligned_weather = with_week(
        weather.filter(F.col("nem_hour") == hour_floor("nem_hour")), "nem_hour"
    )
    temperature_map = F.map_from_entries(
        F.collect_list(F.struct(_hour_of_week("nem_hour"), "temperature_2m"))
    )
    hour_indices = F.sequence(F.lit(0), F.lit(7 * 24 - 1))
    # The outer transform evaluates the map once instead of once per hour.
    temperature_array = F.transform(
        F.array(temperature_map),
        lambda by_hour: F.transform(hour_indices, lambda hour: by_hour[hour]),
    )[0]
    weekly_weather = aligned_weather.groupBy(
        REGION_WEEK if has_regions else "week"
    ).agg(temperature_array.alias("_hours"))
    if has_regions:
        joined = prices.join(weekly_weather, REGION_WEEK, "left")
    else:
        joined = join_lookup(
            with_week(prices), weekly_weather, "week", "region", "left"
        )
    return joined.select(
        *prices.columns,
        F.col("_hours")[_hour_of_week("settlement_date")].alias(output_col)
    )


def _hour_of_week(timestamp_col: str) -> Column:
    return F.pmod(F.unix_date(day_of(timestamp_col)), F.lit(7)) * 24 + F.hour(
        timestamp_col
    )


def join_weather_asof(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """As-of join each interval to the latest temperature observed at or before it, with the reading's age."""
    readings = weather.filter(F.col("temperature_2m").isNotNull()).select(
        "region",
        F.col("nem_hour").alias("settlement_date"),
        F.struct(F.col("nem_hour").alias("observed_at"), "temperature_2m").alias(
            "reading"
        ),
    )
    timeline = prices.select("region", "settlement_date").unionByName(
        readings, allowMissingColumns=True
    )
    age_minutes = micros_to_units(
        micros_between("known.observed_at", "settlement_date"), timedelta(minutes=1)
    )
    return (
        forward_fill(timeline, "known", F.col("reading"))
        .filter(F.col("reading").isNull())
        .select(
            "region", "settlement_date", "known.*", age_minutes.alias("age_minutes")
        )
    )
