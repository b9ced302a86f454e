"""Select the interval each region's gauge displays, without running a window over the full history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions.clock import day_of, moment
from spotrisk.operators.history import price_history
from spotrisk.operators.keyed import join_lookup, last_per_key
from spotrisk.session import checkpoint


def latest_interval(prices: DataFrame) -> DataFrame:
    """Return each region's latest row that has a previous price, with its price-history features."""
    candidates = price_history(checkpoint(filter_lookback_rows(prices)))
    return last_per_key(
        candidates.dropna(subset="rrp_prev_interval"), ["region"], ["settlement_date"]
    )


def interval_at(prices: DataFrame, at: datetime = market.KNOWN_SPIKE) -> DataFrame:
    """Return each region's row at exactly ``at`` (``is_match``), falling back to its :func:`latest_interval`."""
    return gauge_intervals(prices, at).filter(F.col("mode") == "preview").drop("mode")


def gauge_intervals(prices: DataFrame, at: datetime = market.KNOWN_SPIKE) -> DataFrame:
    """Return each region's :func:`latest_interval` (``mode`` 'latest') and :func:`interval_at` ('preview') rows."""
    candidates = price_history(checkpoint(filter_lookback_rows(prices, at)))
    candidates_by_mode = (
        candidates.withColumn("mode", F.explode(F.lit(["latest", "preview"])))
        .withColumn(
            "is_match",
            (F.col("mode") == "preview") & (F.col("settlement_date") == moment(at)),
        )
        .filter(F.col("is_match") | F.col("rrp_prev_interval").isNotNull())
    )
    return last_per_key(
        candidates_by_mode, ["region", "mode"], ["is_match", "settlement_date"]
    )


def filter_lookback_rows(prices: DataFrame, at: datetime | None = None) -> DataFrame:
    """Keep each region's rows from the day of its twelfth-last price onwards, plus the same lookback up to ``at``.

    The latest row with a previous price directly follows the last or second-last non-null price, so it and the
    eleven preceding rows are all retained. Cutoffs are derived from daily counts to avoid sorting the price rows.
    """
    ts = F.col("settlement_date")
    target_ts = moment(at) if at else F.lit(None).cast("timestamp_ntz")
    daily_counts = (
        prices.dropna(subset="rrp")
        .groupBy("region", day_of(), (ts <= target_ts).alias("by_then"))
        .agg(F.count("*").alias("prices"), F.min(ts).alias("start"))
    )
    later_days = (
        Window.partitionBy("region")
        .orderBy(F.desc("start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_lookback_start(is_eligible: Column) -> Column:
        later_price_count = F.zeroifnull(
            F.sum(F.when(is_eligible, F.col("prices"))).over(later_days)
        )
        return F.when(
            is_eligible & (later_price_count < market.INTERVALS_PER_HOUR),
            F.col("start"),
        )

    starts = {
        "latest_from": get_lookback_start(F.lit(True)),
        "preview_from": get_lookback_start(F.col("by_then")),
    }
    cutoffs = (
        daily_counts.withColumns(starts)
        .groupBy("region")
        .agg(*(F.min(name).alias(name) for name in starts))
    )
    in_lookback = (ts >= F.col("latest_from")) | ts.between(
        F.coalesce("preview_from", target_ts), target_ts
    )
    return (
        join_lookup(prices, cutoffs, "region", "settlement_date", "left")
        .filter(in_lookback)
        .select(prices.columns)
    )
