"""Market constants. Change them here for another market or period."""

from datetime import datetime, timedelta
from decimal import Decimal

# Market time is UTC+10 all year, with five-minute settlement intervals.
UTC_OFFSET_HOURS = 10
INTERVAL = timedelta(minutes=5)
INTERVALS_PER_HOUR = 12

# Price thresholds in $/MWh. A price must be strictly above a threshold to count.
SPIKE_PRICE_THRESHOLD = 300
EXTREME_PRICE = 1000

# Lower bounds of the medium and high demand buckets, in MW.
DEMAND_EDGES = (4500, 6000)

# Temperatures in degrees Celsius. Both extremes are inclusive; the comfort temperature needs no heating or cooling.
COLD_EXTREME = 5
COMFORT_TEMPERATURE = 18
HOT_EXTREME = 30

# Calendar: the first and last hour of the evening peak, and the southern-hemisphere seasons.
PEAK_HOURS = (17, 20)
SEASON_MONTHS = {
    "summer": (12, 1, 2),
    "autumn": (3, 4, 5),
    "winter": (6, 7, 8),
    "spring": (9, 10, 11),
}
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Key dates: the generator outage (end exclusive), a spike to preview on the gauge,
# the start of the validation period (for tuning and calibration) and of the test period that follows it,
# and the latest month, which has only partial data.
OUTAGE_PERIOD = (datetime(2025, 6, 1), datetime(2025, 7, 1))
KNOWN_SPIKE = datetime(2025, 6, 26, 20)
VALIDATION_START = datetime(2026, 3, 1)
TEST_START = datetime(2026, 5, 1)
INCOMPLETE_MONTHS = ("2026-07",)

# A risk strictly above ALERT_RISK_THRESHOLD triggers an alert.
# GAUGE_EDGES holds the lower bounds of the gauge's medium and high bands, in percent.
ALERT_RISK_THRESHOLD = 0.5
GAUGE_EDGES = (30, 70)
ALERT_THRESHOLDS = tuple(
    map(Decimal, ("0.50", "0.60", "0.70", "0.80", "0.90", "0.95", "0.99"))
)

# Spikes at most this far apart are grouped into one alert.
ALERT_GAP = timedelta(minutes=30)
