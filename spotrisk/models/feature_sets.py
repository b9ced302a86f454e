"""Feature lists and required non-null columns for each spike model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("day_type", "season")


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered ``numeric`` features. Every model also uses the one-hot encoded ``CATEGORICAL`` columns."""

    name: str
    numeric: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> set[str]:
        """The feature columns needed for training and scoring."""
        return {*self.numeric, *self.required, *CATEGORICAL}

    def is_complete(self) -> Column:
        """Return a predicate that all ``required`` columns are non-null. Other features may be null."""
        complete = F.lit(True)
        for name in self.required:
            complete &= F.col(name).isNotNull()
        return complete

    def drop_incomplete(self, features: DataFrame) -> DataFrame:
        return features.filter(self.is_complete())


# Detects an ongoing spike from recent prices.
LIVE = FeatureSet(
    "live",
    numeric=(
        "total_demand",
        "hour_of_day",
        "month_num",
        "is_peak_hour",
        "rrp_prev_interval",
        "rrp_rolling_1hr",
        "is_known_outage_period",
    ),
    required=("rrp_prev_interval",),
)

# Uses no price features, but is restricted to rows the live model can also use, so the two are comparable.
FORECAST_NO_TEMPERATURE = FeatureSet(
    "forecast_no_temperature",
    numeric=(
        "total_demand",
        "hour_of_day",
        "month_num",
        "is_peak_hour",
        "is_known_outage_period",
    ),
    required=("rrp_prev_interval", "temperature_2m"),
)
FORECAST = FeatureSet(
    "forecast",
    numeric=(*FORECAST_NO_TEMPERATURE.numeric, "temperature_2m", "is_temp_extreme"),
    required=FORECAST_NO_TEMPERATURE.required,
)

# These two use only data available one interval, or one day, before the price they predict.
NEXT_INTERVAL = FeatureSet(
    "next_interval",
    numeric=(
        "rrp_lag_1",
        "demand_lag_1",
        "prior_mean",
        "hour_of_day",
        "month_num",
        "is_peak_hour",
    ),
    required=("rrp_lag_1",),
)
DAY_AHEAD = FeatureSet(
    "day_ahead",
    numeric=(
        "rrp_day_ago",
        "demand_day_ago",
        "rrp_week_ago",
        "temperature_day_ago",
        "prior_day_mean",
        "hour_of_day",
        "month_num",
        "is_peak_hour",
    ),
)
