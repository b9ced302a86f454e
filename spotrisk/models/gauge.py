"""The dashboard's spike-risk gauge."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions.labels import gauge_band, is_alert
from spotrisk.models.calibration import CalibratedModel
from spotrisk.models.classifier import SpikeModel
from spotrisk.operators.features import with_labels
from spotrisk.operators.lookups import gauge_intervals
from spotrisk.schemas import INTERVAL_COLUMNS


def risk_gauges(
    prices: DataFrame,
    live_model: SpikeModel | CalibratedModel,
    preview_time: datetime = market.KNOWN_SPIKE,
) -> DataFrame:
    """Return each region's risk percentage, alert flag and band for its 'latest' and 'preview' intervals."""
    scored = live_model.score(
        with_labels(gauge_intervals(prices.select(INTERVAL_COLUMNS), preview_time))
    )
    risk_pct = F.col("risk") * 100
    return scored.select(
        "region",
        "mode",
        "settlement_date",
        "rrp",
        risk_pct.alias("risk_pct"),
        is_alert(risk_pct, above=market.ALERT_RISK_THRESHOLD * 100).alias("is_alert"),
        gauge_band(risk_pct).alias("band"),
    )
