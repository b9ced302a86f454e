"""Categorical labels and 0/1 flags for intervals. A flag is 0, never null, when its input is null."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions import ColumnOrName, as_column
from spotrisk.functions.clock import moment


def flag(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def calendar_parts(ts: ColumnOrName = "settlement_date") -> dict[str, Column]:
    """Return ``hour_of_day`` (0-23) and ``month_num`` (1-12) as a mapping for ``withColumns``."""
    return {"hour_of_day": F.hour(ts), "month_num": F.month(ts)}


def day_type(ts: ColumnOrName = "settlement_date") -> Column:
    return F.when(
        F.weekday(ts) >= market.WEEKDAYS.index("Saturday"), "weekend"
    ).otherwise("weekday")


def weekday_name(ts: ColumnOrName = "settlement_date") -> Column:
    return F.lit(list(market.WEEKDAYS))[F.weekday(ts)]


def season(ts: ColumnOrName = "settlement_date") -> Column:
    season_by_month = {
        month: name for name, months in market.SEASON_MONTHS.items() for month in months
    }
    return F.element_at(
        F.lit([season_by_month[month] for month in range(1, 13)]), F.month(ts)
    )


def is_peak(
    hour: ColumnOrName, peak_hours: tuple[int, int] = market.PEAK_HOURS
) -> Column:
    """Return whether an hour of day is in the evening peak. Both bounds are inclusive."""
    return as_column(hour).between(*peak_hours)


def peak_flag(
    ts: ColumnOrName = "settlement_date",
    peak_hours: tuple[int, int] = market.PEAK_HOURS,
) -> Column:
    return flag(is_peak(F.hour(ts), peak_hours))


def outage_flag(
    ts: ColumnOrName = "settlement_date",
    period: tuple[datetime, datetime] = market.OUTAGE_PERIOD,
) -> Column:
    """Flag timestamps within ``period`` (start inclusive, end exclusive)."""
    start, end = map(moment, period)
    return flag((as_column(ts) >= start) & (as_column(ts) < end))


def is_spike(
    rrp: ColumnOrName = "rrp", above: int = market.SPIKE_PRICE_THRESHOLD
) -> Column:
    """Return whether a price is strictly above the threshold, or false if the price is null."""
    return (as_column(rrp) > above) & as_column(rrp).isNotNull()


def spike_label(
    rrp: ColumnOrName = "rrp", above: int = market.SPIKE_PRICE_THRESHOLD
) -> Column:
    return flag(is_spike(rrp, above))


def temp_extreme_flag(
    temperature: ColumnOrName = "temperature_2m",
    hot_threshold: int = market.HOT_EXTREME,
    cold_threshold: int = market.COLD_EXTREME,
) -> Column:
    return flag(
        (as_column(temperature) >= hot_threshold)
        | (as_column(temperature) <= cold_threshold)
    )


def demand_bucket(
    demand: ColumnOrName = "total_demand",
    bin_edges: tuple[int, int] = market.DEMAND_EDGES,
) -> Column:
    """Bucket demand as low, medium or high. Null demand fails both comparisons, so it falls through to high."""
    is_low, is_medium = (as_column(demand) < edge for edge in bin_edges)
    return (
        F.when(is_low, "Low demand")
        .when(is_medium, "Medium demand")
        .otherwise("High demand")
    )


def is_training(
    ts: ColumnOrName = "settlement_date", cutoff: datetime = market.TEST_START
) -> Column:
    """Return whether an interval is before the test period."""
    return as_column(ts) < moment(cutoff)


def is_alert(
    risk: ColumnOrName = "risk", above: float = market.ALERT_RISK_THRESHOLD
) -> Column:
    return as_column(risk) > above


def gauge_band(
    risk_pct: ColumnOrName, bin_edges: tuple[int, int] = market.GAUGE_EDGES
) -> Column:
    """Bucket a risk percentage as low, medium or high. Lower bounds are inclusive."""
    is_low, is_medium = (as_column(risk_pct) < edge for edge in bin_edges)
    return F.when(is_low, "low").when(is_medium, "medium").otherwise("high")
