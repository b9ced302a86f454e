"""Data quality checks for stored tables and incoming messages: keys, coverage, gaps, lateness and corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions import ColumnOrName
from spotrisk.functions.clock import (
    day_of,
    epoch_micros,
    hour_floor,
    micros_between,
    month_of,
    micros_to_units,
    year_month,
)
from spotrisk.functions.labels import is_spike
from spotrisk.operators.ordered import running_max
from spotrisk.operators.series import row_window, with_row_window_columns
from spotrisk.schemas import PRICE_KEY, WEATHER_KEY

# 2**14 registers give a standard error below 1%.
HLL_LG_CONFIG_K = 14


def check_constraints(df: DataFrame, time_column: str) -> DataFrame:
    """Count rows with a null region, rows with a null timestamp, and non-null keys that have duplicates."""
    is_region_null = F.col("region").isNull()
    is_time_null = F.col(time_column).isNull()
    return (
        df.groupBy("region", time_column)
        .agg(F.count("*").alias("copies"))
        .agg(
            F.zeroifnull(F.sum(F.when(is_region_null, F.col("copies")))).alias(
                "region_not_null"
            ),
            F.zeroifnull(F.sum(F.when(is_time_null, F.col("copies")))).alias(
                "time_not_null"
            ),
            F.count_if(~is_region_null & ~is_time_null & (F.col("copies") > 1)).alias(
                "key_unique"
            ),
        )
        .unpivot([], None, "rule", "violations")
    )


def table_coverage(df: DataFrame, time_column: ColumnOrName) -> DataFrame:
    """Return a single row with the row count and the earliest and latest timestamps."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.min(time_column).alias("first_ts"),
        F.max(time_column).alias("last_ts"),
    )


def interval_gaps(prices: DataFrame, step: timedelta = market.INTERVAL) -> DataFrame:
    """Find gaps longer than ``step`` in each region's series and count the interval boundaries missing from each."""
    lagged_df = with_row_window_columns(
        prices, {"gap_after": F.lag("settlement_date").over(row_window())}, 1, []
    )
    missing_count = micros_to_units(epoch_micros() - 1, step) - micros_to_units(
        epoch_micros("gap_after"), step
    )
    return lagged_df.filter(
        F.col("settlement_date") > F.col("gap_after") + step
    ).select(
        "region",
        "gap_after",
        F.col("settlement_date").alias("resumes_at"),
        missing_count.alias("missing_intervals"),
    )


def weather_backfill_requests(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each region's ranges of consecutive UTC dates on which an hour has price rows but no temperature."""
    hourly_df = prices.groupBy("region", hour_floor().alias("nem_hour")).agg(
        F.count("*").alias("intervals")
    )
    missing_hours_df = hourly_df.join(
        weather.dropna(subset="temperature_2m"), WEATHER_KEY, "left_anti"
    )
    utc_day = day_of(F.col("nem_hour") - timedelta(hours=market.UTC_OFFSET_HOURS))
    missing_days_df = missing_hours_df.groupBy("region", utc_day.alias("day")).agg(
        F.count("*").alias("missing_hours"), F.sum("intervals").alias("intervals")
    )
    # Gaps and islands: with only one row per region and day, date minus row number is constant across consecutive days.
    island_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("region").orderBy("day")
    )
    return (
        missing_days_df.withColumn("run", island_id)
        .groupBy("region", "run")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.sum("missing_hours").alias("missing_hours"),
            F.sum("intervals").alias("intervals"),
        )
        .drop("run")
    )


def ignored_price_corrections(feed: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return intervals whose latest non-null feed price differs from the price kept by first-write-wins loading."""
    priced_feed_id = F.when(F.col("rrp").isNotNull(), F.col("feed_id"))
    feed_prices_df = (
        feed.dropna(subset=PRICE_KEY)
        .select(*PRICE_KEY, "feed_id", "rrp")
        .distinct()
        .groupBy(PRICE_KEY)
        .agg(
            F.min_by("rrp", "feed_id").alias("first_rrp"),
            F.max_by("rrp", priced_feed_id).alias("latest_rrp"),
            F.max(priced_feed_id).alias("latest_feed_id"),
            F.count("*").alias("messages"),
        )
        .dropna(subset="latest_rrp")
    )
    retained_price = F.when(F.col("is_stored"), F.col("rrp")).otherwise(
        F.col("first_rrp")
    )
    return (
        feed_prices_df.join(
            stored_df.select(*PRICE_KEY, "rrp", F.lit(True).alias("is_stored")),
            PRICE_KEY,
            "left",
        )
        .select(
            *PRICE_KEY,
            retained_price.alias("kept_rrp"),
            "latest_rrp",
            "latest_feed_id",
            "messages"
        )
        .filter(~F.col("kept_rrp").eqNullSafe(F.col("latest_rrp")))
        .withColumn("label_flips", is_spike("kept_rrp") != is_spike("latest_rrp"))
    )


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Return delay statistics per region, with counts of messages resent, out of order or over an hour late."""
    delay_seconds = micros_to_units(
        micros_between("settlement_date", "received_at"), timedelta(seconds=1)
    )
    messages = (
        feed.dropna(subset=PRICE_KEY)
        .select(*PRICE_KEY, "feed_id", "received_at")
        .distinct()
    )
    is_out_of_order = F.col("settlement_date") < F.col("settlement_date_so_far")
    return (
        running_max(messages, "feed_id", "settlement_date", groups=["region"])
        .withColumn("delay", delay_seconds)
        .groupBy("region")
        .agg(
            F.count("*").alias("messages"),
            (F.count("*") - F.count_distinct("settlement_date")).alias("resent"),
            F.count_if(is_out_of_order).alias("out_of_order"),
            F.count_if(F.col("delay") > 3600).alias("over_one_hour"),
            F.max("delay").alias("max_delay_seconds"),
            F.avg("delay").alias("mean_delay_seconds"),
        )
    )


def approx_feed_intervals(feed: DataFrame) -> DataFrame:
    """Estimate distinct intervals and regions per month. The 'all' row merges the monthly HyperLogLog sketches."""
    monthly_sketches_df = (
        feed.dropna(subset=PRICE_KEY)
        .groupBy(month_of().alias("period"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*PRICE_KEY), HLL_LG_CONFIG_K).alias(
                "intervals"
            ),
            F.hll_sketch_agg(F.xxhash64("region"), HLL_LG_CONFIG_K).alias("regions"),
        )
    )
    return (
        monthly_sketches_df.rollup("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("intervals")).alias(
                "distinct_intervals"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("regions")).alias("distinct_regions"),
        )
        .withColumn("period", F.coalesce(year_month("period"), F.lit("all")))
    )
