"""Date and time arithmetic in market time, which is time zone naive and has no daylight saving time (DST).

``date_trunc``, ``date_format``, ``timestampdiff`` and Python datetime literals all convert through the
session time zone, which shifts timestamps that fall in a DST gap. These helpers avoid that conversion.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions import ColumnOrName, as_column

EPOCH = date(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def market_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None) + timedelta(
        hours=market.UTC_OFFSET_HOURS
    )


def moment(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in market time. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_market_time(
    time_utc: ColumnOrName = "time_utc", offset_hours: int = market.UTC_OFFSET_HOURS
) -> Column:
    """Convert UTC to market time using a fixed offset, with no DST adjustment."""
    return as_column(time_utc) + timedelta(hours=offset_hours)


def instant_to_market_time(instant: ColumnOrName) -> Column:
    """Convert a time zone aware timestamp, such as a file's modification time, to market time."""
    return to_market_time(moment(EPOCH) + F.unix_micros(instant) * F.lit(MICROSECOND))


def day_of(ts: ColumnOrName = "settlement_date") -> Column:
    return as_column(ts).cast("date")


def week_of(ts: ColumnOrName = "settlement_date") -> Column:
    """Return the number of whole weeks since 1970-01-01."""
    return F.floor(F.unix_date(day_of(ts)) / 7).cast("int")


def month_of(ts: ColumnOrName = "settlement_date") -> Column:
    """Return the first day of the month, a cheaper grouping key for large tables than :func:`year_month`."""
    return F.trunc(day_of(ts), "month")


def year_month(ts: ColumnOrName = "settlement_date") -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.substring_index(day_of(ts).cast("string"), "-", 2)


def hour_floor(ts: ColumnOrName = "settlement_date") -> Column:
    return day_of(ts).cast("timestamp_ntz") + F.hour(ts) * F.lit(HOUR)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.call_function("div", as_column(end) - as_column(start), F.lit(MICROSECOND))


def epoch_micros(ts: ColumnOrName = "settlement_date") -> Column:
    return micros_between(moment(EPOCH), ts)


def micros_to_units(micros: Column, unit: timedelta) -> Column:
    """Convert microseconds to a count of ``unit`` by floor division, so negative values also round down."""
    micros_per_unit = F.lit(unit // MICROSECOND)
    return F.call_function(
        "div", micros - F.pmod(micros, micros_per_unit), micros_per_unit
    )
