"""Price reports by hour, day, month and demand level. Reports cover all regions unless grouped by region.

Each report uses partial aggregation before the shuffle, so a task emits only one row per group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions import labels
from spotrisk.functions.clock import day_of, month_of, year_month
from spotrisk.functions.labels import is_spike
from spotrisk.functions.measures import (
    mean,
    mean_from_totals,
    divide_or_null,
    rounded_mean,
)


def hourly_price_profile(prices: DataFrame) -> DataFrame:
    """Return the mean price and spike count per hour of day, sorted by price descending."""
    return (
        prices.groupBy(F.hour("settlement_date").alias("hour_of_day"))
        .agg(rounded_mean("rrp", 2).alias("avg_price"), _spike_count())
        .orderBy(F.desc_nulls_first("avg_price"), "hour_of_day")
    )


def monthly_summary(prices: DataFrame) -> DataFrame:
    """Return the mean price, mean demand, spike count and negative price count per month."""
    return (
        prices.groupBy(month_of().alias("month"))
        .agg(
            rounded_mean("rrp", 2).alias("avg_price"),
            rounded_mean("total_demand", 0).alias("avg_demand"),
            _spike_count(),
            _negative_count(),
        )
        .withColumn("month", year_month("month"))
        .orderBy("month")
    )


def price_by_demand_bucket(prices: DataFrame) -> DataFrame:
    """Return the mean price at low, medium and high demand, sorted by price descending."""
    return (
        prices.groupBy(labels.demand_bucket().alias("demand_bucket"))
        .agg(
            rounded_mean("rrp", 2).alias("avg_price"),
            F.count("*").alias("interval_count"),
        )
        .orderBy(F.desc_nulls_first("avg_price"), "demand_bucket")
    )


def top_days_for_weekday(
    prices: DataFrame,
    weekday: str = "Thursday",
    extreme: int = market.EXTREME_PRICE,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` dates of a weekday by mean price. Nulls sort first to surface dates with no prices."""
    return (
        prices.filter(F.weekday("settlement_date") == market.WEEKDAYS.index(weekday))
        .groupBy(day_of().alias("day"))
        .agg(
            rounded_mean("rrp", 2).alias("avg_price"),
            F.count_if(is_spike(above=extreme)).alias("extreme_spikes"),
        )
        .orderBy(F.desc_nulls_first("avg_price"), "day")
        .limit(k)
    )


def combined_market_report(prices: DataFrame) -> DataFrame:
    """Union the four reports above, keyed by ``report`` and ``item``. Metrics missing from a report are null."""
    item_by_report = {
        hourly_price_profile: F.format_string("%02d", "hour_of_day"),
        monthly_summary: F.col("month"),
        price_by_demand_bucket: F.col("demand_bucket"),
        top_days_for_weekday: F.col("day").cast("string"),
    }
    combined_df, *other_dfs = (
        report(prices).withColumns({"report": F.lit(report.__name__), "item": item})
        for report, item in item_by_report.items()
    )
    for report_df in other_dfs:
        combined_df = combined_df.unionByName(report_df, allowMissingColumns=True)
    metric_columns = (
        "avg_price",
        "avg_demand",
        "spike_count",
        "negative_count",
        "interval_count",
        "extreme_spikes",
    )
    return combined_df.select("report", "item", *metric_columns)


def daily_market_summary(prices: DataFrame) -> DataFrame:
    """Return counts, price statistics, peak time and the demand-weighted price per region and day."""
    rrp, demand = F.col("rrp"), F.col("total_demand")
    peak_sort_key = F.when(rrp.isNotNull(), F.struct(-rrp, "settlement_date"))
    return prices.groupBy("region", day_of().alias("day")).agg(
        F.count("*").alias("interval_count"),
        _spike_count(),
        _negative_count(),
        F.min(rrp).alias("min_price"),
        F.max(rrp).alias("max_price"),
        mean(rrp).alias("avg_price"),
        F.min(peak_sort_key)["settlement_date"].alias("peak_at"),
        divide_or_null(
            F.sum(rrp * demand), F.sum(F.when(rrp.isNotNull(), demand))
        ).alias("weighted_price"),
    )


def month_on_month_surge(prices: DataFrame) -> DataFrame:
    """Return each region's monthly mean price and its percentage change from the previous calendar month."""
    monthly_df = prices.groupBy("region", month_of().alias("first_day")).agg(
        mean("rrp").alias("avg_price")
    )
    month_index = F.year("first_day") * 12 + F.month("first_day")
    previous_month_window = (
        Window.partitionBy("region").orderBy(month_index).rangeBetween(-1, -1)
    )
    previous_price = F.col("previous_avg_price")
    return monthly_df.select(
        "region",
        year_month("first_day").alias("month"),
        "avg_price",
        F.max("avg_price").over(previous_month_window).alias("previous_avg_price"),
    ).withColumn(
        "change_pct",
        divide_or_null(
            100 * (F.col("avg_price") - previous_price), F.abs(previous_price)
        ),
    )


def outage_period_impact(prices: DataFrame) -> DataFrame:
    """Compare each region's mean price during the outage with its baseline for the same hours of the day."""
    in_outage = labels.outage_flag() == 1
    hourly_df = (
        prices.dropna(subset="rrp")
        .groupBy("region", F.hour("settlement_date"))
        .agg(
            F.count_if(in_outage).alias("intervals"),
            F.count_if(in_outage & is_spike()).alias("spike_count"),
            F.sum(F.when(in_outage, F.col("rrp"))).alias("price_sum"),
            mean(F.when(~in_outage, F.col("rrp"))).alias("usual"),
        )
        .filter((F.col("intervals") > 0) & F.col("usual").isNotNull())
    )
    interval_count = F.sum("intervals")
    return (
        hourly_df.groupBy("region")
        .agg(
            interval_count.alias("intervals"),
            F.sum("spike_count").alias("spike_count"),
            mean_from_totals(F.sum("price_sum"), interval_count).alias("outage_price"),
            divide_or_null(
                F.sum(F.col("usual") * F.col("intervals")), interval_count
            ).alias("usual_price"),
        )
        .withColumn("excess_price", F.col("outage_price") - F.col("usual_price"))
    )


def spike_cost_by_quarter(
    prices: DataFrame, cap: int = market.SPIKE_PRICE_THRESHOLD
) -> DataFrame:
    """Split each region's quarterly mean price into the part up to ``cap`` and the excess above it.

    ``cap_payout`` is what a hedge against prices over ``cap`` would have paid per MWh of flat load, and
    ``worst_day_share`` is the largest fraction of that payout contributed by a single day.
    """
    daily_df = (
        prices.dropna(subset="rrp")
        .groupBy("region", day_of().alias("day"))
        .agg(
            *_price_totals(),
            F.sum(F.greatest(F.col("rrp") - cap, F.lit(0))).alias("excess")
        )
    )
    quarter = F.format_string("%04d-Q%d", F.year("day"), F.quarter("day"))
    price_count = F.sum("price_count")
    total_excess = F.sum("excess")
    return daily_df.groupBy("region", quarter.alias("quarter")).agg(
        price_count.alias("price_count"),
        mean_from_totals(F.sum("price_sum") - total_excess, price_count).alias(
            "capped_price"
        ),
        mean_from_totals(total_excess, price_count).alias("cap_payout"),
        divide_or_null(F.max("excess"), total_excess).alias("worst_day_share"),
    )


def weekday_outlier_effect(
    prices: DataFrame, extreme: int = market.EXTREME_PRICE
) -> DataFrame:
    """Return each weekday's mean price, with and without the region-days that contain an extreme price."""
    daily_df = prices.groupBy("region", day_of().alias("day")).agg(
        *_price_totals(), F.bool_or(is_spike(above=extreme)).alias("is_extreme")
    )
    non_extreme_totals = (
        F.sum(F.when(~F.col("is_extreme"), F.col(name)))
        for name in ("price_sum", "price_count")
    )
    return daily_df.groupBy(labels.weekday_name("day").alias("weekday")).agg(
        F.count("*").alias("region_days"),
        F.count_if("is_extreme").alias("extreme_days"),
        mean_from_totals(F.sum("price_sum"), F.sum("price_count")).alias("avg_price"),
        mean_from_totals(*non_extreme_totals).alias("ordinary_avg_price"),
    )


def spike_rate_by_calendar(prices: DataFrame) -> DataFrame:
    """Return spike and negative-price rates by season, day type and peak period, with subtotals labelled 'all'.

    The input is pre-aggregated to sixteen groups because cubing it directly would expand every row eightfold.
    """
    dimensions = {
        "season": labels.season(),
        "day_type": labels.day_type(),
        "day_part": F.when(labels.peak_flag() == 1, "peak").otherwise("off_peak"),
    }
    aggregated_df = (
        prices.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("intervals"),
            _spike_count(),
            _negative_count(),
            *_price_totals()
        )
    )
    interval_count = F.sum("intervals")
    return (
        aggregated_df.cube(*dimensions)
        .agg(
            interval_count.alias("interval_count"),
            divide_or_null(F.sum("spike_count"), interval_count).alias("spike_rate"),
            divide_or_null(F.sum("negative_count"), interval_count).alias(
                "negative_rate"
            ),
            mean_from_totals(F.sum("price_sum"), F.sum("price_count")).alias(
                "avg_price"
            ),
        )
        .fillna("all", list(dimensions))
    )


def _spike_count() -> Column:
    return F.count_if(is_spike()).alias("spike_count")


def _negative_count() -> Column:
    return F.count_if(F.col("rrp") < 0).alias("negative_count")


def _price_totals() -> list[Column]:
    return [F.sum("rrp").alias("price_sum"), F.count("rrp").alias("price_count")]
