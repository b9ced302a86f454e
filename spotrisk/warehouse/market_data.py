"""Read access to price and weather data for reports, features and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spotrisk.operators.features import feature_view
from spotrisk.schemas import INPUT_SCHEMAS, INTERVAL_COLUMNS
from spotrisk.sources.inputs import Inputs
from spotrisk.warehouse import views
from spotrisk.warehouse.derived import FeatureTable
from spotrisk.warehouse.layout import Warehouse, is_seeded

FEATURE_VIEW = "energy_features"


class MarketData:
    """Reads the warehouse tables in ``out_dir``, falling back to the inputs for tables that do not exist there."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark, self.out_dir = spark, out_dir
        self.inputs = Inputs(spark, data_dir)
        self.warehouse = Warehouse(spark, out_dir) if out_dir else None

    def table(self, name: str) -> DataFrame:
        """Return the named input table, including any rows since loaded into the warehouse."""
        if self.warehouse:
            warehouse_table = {
                "spot_prices": self.warehouse.prices,
                "hourly_weather": self.warehouse.weather,
            }.get(name)
            if warehouse_table and is_seeded(warehouse_table):
                return warehouse_table.read().select(
                    StructType.fromDDL(INPUT_SCHEMAS[name]).names
                )
        return self.inputs.table(name)

    @property
    def prices(self) -> DataFrame:
        """Price intervals, projected to the four columns that features and reports use."""
        return self.table("spot_prices").select(INTERVAL_COLUMNS)

    @property
    def weather(self) -> DataFrame:
        return self.table("hourly_weather")

    @property
    def has_stored_features(self) -> bool:
        """Whether the feature table in ``out_dir`` is up to date with the price and weather tables."""
        if not (
            self.warehouse
            and is_seeded(self.warehouse.prices)
            and is_seeded(self.warehouse.weather)
        ):
            return False
        return FeatureTable(self.warehouse).is_current

    @property
    def features(self) -> DataFrame:
        if self.has_stored_features:
            return FeatureTable(self.warehouse).read()
        return feature_view(self.prices, self.weather)


def publish_features(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str = FEATURE_VIEW
) -> None:
    """Publish the features as a view that reflects all subsequent loads into ``out_dir``."""
    warehouse = MarketData(spark, data_dir, out_dir).warehouse
    tables = (
        [warehouse.prices, warehouse.weather, FeatureTable.stored_in(warehouse)]
        if warehouse
        else []
    )
    paths = [table.path for table in tables]
    views.publish(
        spark,
        name,
        lambda session: MarketData(session, data_dir, out_dir).features,
        paths,
    )
