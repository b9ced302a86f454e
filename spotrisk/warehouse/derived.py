"""Materialized tables derived from the price and weather tables and refreshed incrementally."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrisk import market
from spotrisk.functions.clock import day_of
from spotrisk.operators.features import FEATURE_TYPES, feature_view
from spotrisk.schemas import INTERVAL_COLUMNS, PRICE_KEY
from spotrisk.session import checkpoint
from spotrisk.warehouse.layout import Warehouse
from spotrisk.warehouse.table import Table, upsert_change_type

REGION_DAY = ["region", "day"]

# Concurrently refreshed tables share the daily counts table, which allows only one writer at a time.
_daily_counts_lock = Lock()


def region_days(df: DataFrame, time_column: str = "settlement_date") -> DataFrame:
    return df.select("region", day_of(time_column).alias("day")).distinct()


def filter_to_region_days(
    df: DataFrame, region_days: DataFrame, time_column: str = "settlement_date"
) -> DataFrame:
    """Return the rows that fall on the given region-days."""
    join_keys = region_days.select("region", F.col("day").alias("_day"))
    return (
        df.withColumn("_day", day_of(time_column))
        .join(join_keys, ["region", "_day"], "left_semi")
        .select(df.columns)
    )


class DerivedTable(ABC):
    """A materialized table that always matches :meth:`derive` applied to the full price and weather tables.

    Each batch records the two source table versions it reflects. A refresh therefore applies every
    change exactly once, regardless of which load or stream made it or where an earlier refresh stopped.
    """

    name: str
    schema: str
    keys = PRICE_KEY
    time_column: str | None = "settlement_date"
    # Lookback: the number of preceding price rows in the same region that an output row depends on.
    depth = 0
    reads_weather = False
    # Identifies any other dependency, such as a model. Changing it triggers a full rebuild.
    definition = "plain"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = self.stored_in(warehouse)

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> Table:
        return warehouse.table(cls.name, cls.schema, cls.keys, cls.time_column)

    @abstractmethod
    def derive(self, prices: DataFrame, weather: DataFrame) -> DataFrame:
        """Compute the table's rows from the given prices and weather."""

    def read(self) -> DataFrame:
        return self.table.read()

    @property
    def is_current(self) -> bool:
        return self.table.note == self._state()

    def refresh(self) -> None:
        """Refresh the table incrementally, or rebuild it if it is new or the source changes cannot be determined."""
        prices = self.warehouse.prices
        weather = self.warehouse.weather
        if not prices.version:
            return
        current_state = self._state()
        applied_state = self.table.note
        if applied_state == current_state:
            return
        changes = self._changes_after(applied_state) if applied_state else None
        if changes is None:
            self.table.replace_all(
                self.derive(prices.read(), weather.read()), current_state
            )
        else:
            self.table.commit(changes, current_state)

    def changes(self, new_prices: DataFrame, new_weather: DataFrame) -> DataFrame:
        """Return the rows that change as a result of the new source rows, each with its ``change`` type."""
        changed_days = region_days(new_prices).union(
            region_days(new_weather, "nem_hour")
        )
        required_days = checkpoint(self._days_in_reach(changed_days))
        read_scope = self.warehouse.prices.touched_by(required_days, "day")
        if read_scope.fits_broadcast:
            required_days = F.broadcast(required_days)
        prices = checkpoint(
            filter_to_region_days(
                self.warehouse.prices.read_near(read_scope).select(INTERVAL_COLUMNS),
                required_days,
            )
        )
        weather = (
            self.warehouse.weather.read_near(read_scope)
            if self.reads_weather
            else new_weather
        )
        recomputed = filter_to_region_days(
            self.derive(prices, weather),
            required_days.filter("is_affected"),
            self.time_column,
        )
        return self.differences(recomputed, self.table.read_near(read_scope))

    def differences(self, recomputed: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the ``recomputed`` rows that are missing from ``existing`` or have different values there."""
        values = F.struct(*(name for name in existing.columns if name not in self.keys))
        return (
            recomputed.join(
                existing.select(*self.keys, values.alias("_stored")), self.keys, "left"
            )
            .filter(~values.eqNullSafe(F.col("_stored")))
            .select(
                *existing.columns,
                upsert_change_type(F.col("_stored").isNotNull()).alias("change"),
            )
        )

    def _state(self) -> str:
        weather_version = self.warehouse.weather.version if self.reads_weather else 0
        return f"{self.warehouse.prices.version}.{weather_version}.{self.definition}"

    def _changes_after(self, applied_state: str) -> DataFrame | None:
        prices = self.warehouse.prices
        weather = self.warehouse.weather
        price_version, weather_version, definition = applied_state.split(".", 2)
        new_prices = prices.changes_since(int(price_version))
        new_weather = weather.changes_since(
            int(weather_version) if self.reads_weather else weather.version
        )
        if new_prices is None or new_weather is None or definition != self.definition:
            return None
        return self.changes(new_prices, new_weather)

    def _days_in_reach(self, changed_days: DataFrame) -> DataFrame:
        if not self.depth:
            return changed_days.distinct().withColumn("is_affected", F.lit(True))
        daily_counts = DailyCounts(self.warehouse)
        with _daily_counts_lock:
            daily_counts.refresh()
        changed_days = checkpoint(changed_days).distinct()
        return find_dependent_days(
            daily_counts.read().join(changed_days, "region", "left_semi"),
            changed_days,
            self.depth,
        )


def find_dependent_days(
    daily_counts: DataFrame, changed_days: DataFrame, depth: int
) -> DataFrame:
    """Return the region-days that contain a row within ``depth`` rows of a changed day, regardless of time gaps.

    ``is_affected`` flags the changed days and those after them; the rest only provide lookback history.
    """

    def is_within_depth_of_change(sort_order: Column) -> Column:
        running_window = (
            Window.partitionBy("region")
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_count = F.sum("intervals").over(running_window)
        count_at_last_change = F.max(F.when(F.col("is_changed"), running_count)).over(
            running_window
        )
        return F.coalesce(
            running_count - F.col("intervals") - count_at_last_change < depth,
            F.lit(False),
        )

    return (
        daily_counts.join(
            changed_days.withColumn("is_changed", F.lit(True)), REGION_DAY, "left"
        )
        .withColumn("is_affected", is_within_depth_of_change(F.asc("day")))
        .withColumn("is_history", is_within_depth_of_change(F.desc("day")))
        .filter("is_affected OR is_history")
        .select(*REGION_DAY, "is_affected")
    )


class DailyCounts(DerivedTable):
    """Row counts per region and day, used to find the days a change affects without scanning the prices."""

    name = "daily_counts"
    schema = "region string, day date, intervals bigint"
    keys = REGION_DAY
    time_column = "day"

    def derive(self, prices: DataFrame, weather: DataFrame) -> DataFrame:
        return prices.groupBy("region", day_of().alias("day")).agg(
            F.count("*").alias("intervals")
        )


class FeatureTable(DerivedTable):
    """The materialized feature view."""

    name = "features"
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in FEATURE_TYPES.items()
    )
    depth = market.INTERVALS_PER_HOUR - 1
    reads_weather = True

    def derive(self, prices: DataFrame, weather: DataFrame) -> DataFrame:
        return feature_view(prices, weather)
