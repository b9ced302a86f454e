"""Sessionize spike intervals into events. An event may span any number of weeks and partitions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions.labels import is_spike
from spotrisk.functions.measures import mean
from spotrisk.operators.series import row_window, forward_fill, with_row_window_columns
from spotrisk.schemas import PRICE_KEY
from spotrisk.session import checkpoint


def spike_episodes(
    prices: DataFrame, max_gap: timedelta = market.INTERVAL
) -> DataFrame:
    """Group consecutive spikes into episodes. A non-spike price, a null price or a gap over ``max_gap`` ends one."""
    spikes_df = _with_previous_row(prices).filter(is_spike())
    is_continuation = is_spike("price_before") & _is_within_gap(max_gap)
    return (
        _with_event_start(spikes_df, "started_at", is_continuation)
        .groupBy("region", "started_at")
        .agg(
            F.max("settlement_date").alias("ended_at"),
            F.count("*").alias("intervals"),
            F.max("rrp").alias("peak_price"),
            F.min_by(
                "settlement_date", F.struct(-F.col("rrp"), "settlement_date")
            ).alias("peak_at"),
            mean("rrp").alias("avg_price"),
            F.min_by("price_before", "settlement_date").alias("price_before"),
        )
    )


def spike_alerts(prices: DataFrame, max_gap: timedelta = market.ALERT_GAP) -> DataFrame:
    """Group successive spikes at most ``max_gap`` apart into alerts, ignoring any prices between them."""
    spikes_df = _with_previous_row(prices.filter(is_spike()))
    return (
        _with_event_start(spikes_df, "opened_at", _is_within_gap(max_gap))
        .groupBy("region", "opened_at")
        .agg(
            F.max("settlement_date").alias("last_spike_at"),
            F.count("*").alias("spike_count"),
            F.max("rrp").alias("peak_price"),
        )
    )


def _with_previous_row(prices: DataFrame) -> DataFrame:
    lag_columns = {
        "time_before": F.lag("settlement_date").over(row_window()),
        "price_before": F.lag("rrp").over(row_window()),
    }
    return with_row_window_columns(
        prices.select(*PRICE_KEY, "rrp"), lag_columns, 1, ["rrp"]
    )


def _is_within_gap(max_gap: timedelta) -> Column:
    return F.col("settlement_date") <= F.col("time_before") + max_gap


def _with_event_start(
    spikes_df: DataFrame, output_column: str, is_continuation: Column
) -> DataFrame:
    """Add ``output_column``, the timestamp of the first spike in each row's event."""
    event_start = F.when(is_continuation, None).otherwise(F.col("settlement_date"))
    return forward_fill(checkpoint(spikes_df), output_column, event_start)
