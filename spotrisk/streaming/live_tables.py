"""Derived tables maintained by the stream. Each is defined by a batch transform and updated for late-arriving rows."""

from concurrent.futures import Future

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions.clock import day_of, hour_floor
from spotrisk.functions.labels import is_alert, is_spike, spike_label
from spotrisk.functions.measures import mean, mean_from_totals
from spotrisk.models.classifier import SpikeModel
from spotrisk.operators.features import with_labels, with_weather
from spotrisk.operators.history import price_history
from spotrisk.operators.keyed import join_lookup
from spotrisk.operators.spikes import spike_alerts
from spotrisk.session import checkpoint
from spotrisk.warehouse.derived import REGION_DAY, DerivedTable, region_days
from spotrisk.warehouse.layout import Warehouse
from spotrisk.warehouse.table import ADD, REMOVE, REPLACE, overlaps_days

_INTERVAL_SCHEMA = "region string, settlement_date timestamp_ntz, rrp decimal(10,2)"
_TOTALS_SCHEMA = (
    "total_intervals bigint, spike_count bigint, avg_price double, max_price decimal(10,2), "
    "latest_ts timestamp_ntz, latest_rrp decimal(10,2), price_sum decimal(38,2), price_count bigint"
)


class HourlyPrices(DerivedTable):
    """Price, demand and spike aggregates per region and hour."""

    name = "hourly_prices"
    schema = (
        "region string, hour_start timestamp_ntz, interval_count bigint, spike_count bigint, "
        "avg_price double, max_price decimal(10,2), avg_demand double"
    )
    keys = ["region", "hour_start"]
    time_column = "hour_start"

    def derive(self, prices: DataFrame, weather: DataFrame) -> DataFrame:
        return prices.groupBy("region", hour_floor().alias("hour_start")).agg(
            F.count("*").alias("interval_count"),
            F.count_if(is_spike()).alias("spike_count"),
            mean("rrp").alias("avg_price"),
            F.max("rrp").alias("max_price"),
            mean("total_demand").alias("avg_demand"),
        )


class PriceHistory(DerivedTable):
    """The live model's previous-price and rolling-mean features."""

    name = "price_history"
    schema = f"{_INTERVAL_SCHEMA}, rrp_prev_interval decimal(10,2), rrp_rolling_1hr double, is_spike int"
    depth = market.INTERVALS_PER_HOUR - 1

    def derive(self, prices: DataFrame, weather: DataFrame) -> DataFrame:
        return price_history(prices).withColumn("is_spike", spike_label())


class PricesWithWeather(DerivedTable):
    """Price intervals joined to their hourly temperature, regardless of which arrives first."""

    name = "prices_with_weather"
    schema = f"{_INTERVAL_SCHEMA}, temperature_2m decimal(5,2), is_temp_extreme int"
    reads_weather = True

    def derive(self, prices: DataFrame, weather: DataFrame) -> DataFrame:
        return with_weather(prices, weather)


class SpikeRisk(DerivedTable):
    """The live model's risk score for each interval that has a previous price.

    If the model is still training, pass a future as ``model``. It is awaited once there are prices to score.
    """

    name = "spike_risk"
    schema = f"{_INTERVAL_SCHEMA}, rrp_prev_interval decimal(10,2), risk double, is_alert boolean"
    depth = market.INTERVALS_PER_HOUR - 1

    def __init__(self, warehouse: Warehouse, model: SpikeModel | Future[SpikeModel]):
        super().__init__(warehouse)
        self._model = model

    @property
    def model(self) -> SpikeModel:
        return self._model.result() if isinstance(self._model, Future) else self._model

    @property
    def definition(self) -> str:
        return self.model.ensemble.uid

    def derive(self, prices: DataFrame, weather: DataFrame) -> DataFrame:
        return self.model.score(with_labels(price_history(prices))).withColumn(
            "is_alert", is_alert()
        )

    def read(self) -> DataFrame:
        """Return the intervals that have a previous price.

        A late row can add or remove a previous price, so all intervals are stored and then filtered on read.
        """
        return super().read().dropna(subset="rrp_prev_interval")


class SpikeAlerts(DerivedTable):
    """One row per burst of spikes. A late-arriving spike can extend an alert or merge two alerts."""

    name = "spike_alerts"
    schema = (
        "region string, opened_at timestamp_ntz, last_spike_at timestamp_ntz, spike_count bigint, "
        "peak_price decimal(10,2)"
    )
    keys = ["region", "opened_at"]
    time_column = "opened_at"

    def derive(self, prices: DataFrame, weather: DataFrame) -> DataFrame:
        return spike_alerts(prices)

    def changes(self, new_prices: DataFrame, new_weather: DataFrame) -> DataFrame:
        """Recompute alerts from the spikes on the changed days and in any overlapping or adjacent alert."""
        changed_days = region_days(
            new_prices.filter(is_spike() | (F.col("change") == REPLACE))
        )
        alert_start = F.col("opened_at")
        alert_end = F.col("last_spike_at")
        (days,) = changed_days.agg(F.collect_set("day")).first()
        candidate_alerts = self.read().filter(
            overlaps_days(days, alert_start, alert_end, market.ALERT_GAP)
        )
        alert_days = _explode_days(
            candidate_alerts,
            alert_start - market.ALERT_GAP,
            alert_end + market.ALERT_GAP,
        )
        affected_alerts = checkpoint(
            alert_days.join(changed_days, REGION_DAY, "left_semi")
            .drop("day")
            .distinct()
        )

        spans = (
            _explode_days(affected_alerts, alert_start, alert_end)
            .unionByName(changed_days, allowMissingColumns=True)
            .alias("span")
        )
        spikes = (
            self.warehouse.prices.read_near(spans, "day")
            .filter(is_spike())
            .alias("spike")
        )
        in_span = (
            (F.col("spike.region") == F.col("span.region"))
            & (day_of() == F.col("day"))
            & (
                alert_start.isNull()
                | F.col("settlement_date").between(alert_start, alert_end)
            )
        )
        recomputed = spike_alerts(spikes.join(spans, in_span, "left_semi"))
        deletes = affected_alerts.join(recomputed, self.keys, "left_anti").withColumn(
            "change", F.lit(REMOVE)
        )
        return self.differences(recomputed, affected_alerts).unionByName(deletes)


def _explode_days(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.withColumn("day", F.explode(F.sequence(day_of(start), day_of(end))))


class DailyTotals(DerivedTable):
    """Daily partial aggregates for :class:`RegionKpis`, used to recompute a region without scanning its prices."""

    name = "daily_totals"
    schema = f"region string, day date, {_TOTALS_SCHEMA}"
    keys = REGION_DAY
    time_column = "day"

    def derive(self, prices: DataFrame, weather: DataFrame) -> DataFrame:
        return _combine_totals(
            _as_totals(prices).withColumn("day", day_of("latest_ts")), REGION_DAY
        )


class RegionKpis(DerivedTable):
    """KPIs and latest price per region, with the running totals needed for incremental updates."""

    name = "region_kpis"
    schema = f"region string, {_TOTALS_SCHEMA}"
    keys = ["region"]
    time_column = None

    def derive(self, prices: DataFrame, weather: DataFrame) -> DataFrame:
        return _combine_totals(_as_totals(prices), self.keys)

    def changes(self, new_prices: DataFrame, new_weather: DataFrame) -> DataFrame:
        """Add inserted rows to the totals. An updated row may have held the maximum, so its region is recomputed."""
        existing = self.table.read()
        inserted_totals = _as_totals(new_prices.filter(F.col("change") == ADD))
        recomputed = _combine_totals(
            existing.drop("avg_price").unionByName(inserted_totals), self.keys
        )
        updated_regions = (
            new_prices.filter(F.col("change") == REPLACE).select("region").distinct()
        )
        if not updated_regions.isEmpty():
            daily_table = DailyTotals(self.warehouse)
            daily_table.refresh()
            daily_totals = join_lookup(
                daily_table.read(), updated_regions, "region", "day", "left_semi"
            )
            recomputed = recomputed.join(
                updated_regions, "region", "left_anti"
            ).unionByName(_combine_totals(daily_totals, self.keys))
        return self.differences(recomputed, existing)

    def read(self) -> DataFrame:
        return super().read().drop("price_sum", "price_count")


def _as_totals(prices: DataFrame) -> DataFrame:
    return prices.select(
        "region",
        F.lit(1).alias("total_intervals"),
        spike_label().alias("spike_count"),
        F.col("rrp").alias("max_price"),
        F.col("settlement_date").alias("latest_ts"),
        F.col("rrp").alias("latest_rrp"),
        F.col("rrp").alias("price_sum"),
        F.col("rrp").isNotNull().cast("int").alias("price_count"),
    )


def _combine_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    sum_columns = ("total_intervals", "spike_count", "price_sum", "price_count")
    return (
        totals.groupBy(keys)
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("max_price").alias("max_price"),
            F.max("latest_ts").alias("latest_ts"),
            F.max_by("latest_rrp", "latest_ts").alias("latest_rrp"),
        )
        .withColumn("avg_price", mean_from_totals("price_sum", "price_count"))
        .withColumn("price_sum", F.col("price_sum").cast("decimal(38,2)"))
    )
