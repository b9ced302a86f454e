"""Jobs that validate deliveries and load them into the price and weather tables."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotrisk.schemas import WEATHER_KEY
from spotrisk.session import staged
from spotrisk.sources import price_csv, weather_json
from spotrisk.sources.inputs import Inputs
from spotrisk.warehouse.layout import Warehouse
from spotrisk.warehouse.loads import (
    load_price_files,
    load_weather_responses,
    price_load_history,
    weather_load_history,
)
from spotrisk.warehouse.messages import merge_price_messages, merge_weather_readings

# Default load timestamp for a feed merge: the end of the delivery period.
FEED_LOAD_TIME = datetime(2026, 7, 16)


def read_price_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid lines of the price files as typed rows with their source file and line number."""
    validated_lines = staged(
        price_csv.validate_lines(Inputs(spark, data_dir).price_lines())
    )
    return price_csv.stage_valid_rows(
        validated_lines, price_csv.summarize_file_validation(validated_lines)
    )


def price_csv_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the invalid lines that block a price file from loading, so that the sender can correct them."""
    warehouse = Warehouse(spark, out_dir)
    lines = Inputs(spark, data_dir).price_lines(warehouse.number_price_files)
    warehouse.bad_lines.append_missing(
        price_csv.bad_lines(price_csv.validate_lines(lines))
    )
    return warehouse.bad_lines.read()


def price_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each price file atomically, and return the price table with new rows flagged."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.seed_prices(inputs)
    load_price_files(warehouse, inputs.price_lines(warehouse.unfinished_price_files))
    return warehouse.prices.read().select(
        *price_csv.FIELDS, F.col("file_id").isNotNull().alias("is_new")
    )


def price_load_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Load the price files in several runs, each resuming from the persisted load log, and return that log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.seed_prices(inputs)
    for lines in _iter_cumulative_deliveries(
        inputs.price_lines(warehouse.unfinished_price_files), "file_id", runs
    ):
        load_price_files(warehouse, lines)
    return price_load_history(warehouse)


def insert_new_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_at: datetime = FEED_LOAD_TIME,
) -> DataFrame:
    """Insert feed intervals that are not yet in the price table, and return the inserted rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.seed_prices(inputs)
    start_version = warehouse.prices.version
    merge_price_messages(warehouse, inputs.table("price_feed"), loaded_at)
    return warehouse.prices.changes_since(start_version).drop("file_id", "change")


def flatten_weather_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the weather responses into one row per hour, with timestamps in UTC and market time."""
    return weather_json.explode_hourly_rows(
        weather_json.validate_responses(Inputs(spark, data_dir).weather_responses())
    )


def weather_response_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the weather responses that cannot be loaded, so that they can be fetched again."""
    warehouse = Warehouse(spark, out_dir)
    responses = Inputs(spark, data_dir).weather_responses(warehouse.number_responses)
    warehouse.bad_responses.append_missing(
        weather_json.bad_responses(weather_json.validate_responses(responses))
    )
    return warehouse.bad_responses.read().select("response_id", "region", "reason")


def weather_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the weather responses, with later ones taking precedence, and return the weather table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.seed_weather(inputs)
    load_weather_responses(
        warehouse, inputs.weather_responses(warehouse.unfinished_responses)
    )
    return warehouse.weather.read().select(
        *WEATHER_KEY, "temperature_2m", "response_id"
    )


def weather_load_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Load the weather responses in several runs, each resuming from the persisted load log, and return that log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.seed_weather(inputs)
    for responses in _iter_cumulative_deliveries(
        inputs.weather_responses(warehouse.unfinished_responses), "response_id", runs
    ):
        load_weather_responses(warehouse, responses)
    return weather_load_history(warehouse)


def upsert_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's readings into the weather table, and label each row as inserted, updated or unchanged."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.seed_weather(inputs)
    previous_weather = warehouse.weather.read().select(
        *WEATHER_KEY, F.struct("temperature_2m").alias("before")
    )
    merge_weather_readings(warehouse, inputs.table("weather_feed"))
    previous_temperature = F.col("before.temperature_2m")
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(previous_temperature.eqNullSafe(F.col("temperature_2m")), "unchanged")
        .otherwise("updated")
    )
    return (
        warehouse.weather.read()
        .join(previous_weather.hint("merge"), WEATHER_KEY, "left")
        .select(
            *WEATHER_KEY,
            "temperature_2m",
            previous_temperature.alias("previous_temperature"),
            outcome.alias("outcome")
        )
    )


def _iter_cumulative_deliveries(
    deliveries: DataFrame, id_column: str, runs: int
) -> Iterator[DataFrame]:
    """Yield cumulative batches cut at ``runs`` evenly spaced ID quantiles; the last contains all deliveries."""
    quantiles = [run / runs for run in range(1, runs + 1)]
    (upper_bounds,) = deliveries.agg(F.percentile_approx(id_column, quantiles)).first()
    for upper_bound in (upper_bounds or [])[:-1]:
        yield deliveries.filter(F.col(id_column) <= upper_bound)
    yield deliveries
