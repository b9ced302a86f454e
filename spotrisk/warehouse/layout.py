"""Layout of the warehouse tables under a single output directory."""

from pyspark.sql import DataFrame, SparkSession

from spotrisk.schemas import INPUT_SCHEMAS, PRICE_KEY, WEATHER_KEY
from spotrisk.session import output_folder
from spotrisk.sources.deliveries import number_by_name
from spotrisk.sources.inputs import Inputs
from spotrisk.warehouse.table import Table

# Lineage columns record the delivery each row came from. They are all null for seeded rows.
PRICE_TABLE_SCHEMA = f"{INPUT_SCHEMAS['spot_prices']}, file_id bigint, feed_id bigint"
WEATHER_TABLE_SCHEMA = f"{INPUT_SCHEMAS['hourly_weather']}, response_id bigint, reading_id bigint, first_response_id bigint"

# Columns that a load log records for each completed delivery.
LOG_ENTRY_SCHEMA = "status string, rows bigint, inserted bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"
# Commit note that marks a price or weather table as initialized from the historical data.
SEEDED = "seeded"


class Warehouse:
    """Price and weather tables with their load logs and quarantine tables. Each is created on first write.

    If ``root`` is omitted, a new warehouse is created in the session's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = output_folder(spark, root)
        self.prices = self.table(
            "prices", PRICE_TABLE_SCHEMA, PRICE_KEY, "settlement_date"
        )
        self.weather = self.table(
            "weather", WEATHER_TABLE_SCHEMA, WEATHER_KEY, "nem_hour"
        )
        self.price_log = self.table(
            "logs/price_files", f"file_id bigint, {LOG_ENTRY_SCHEMA}", ["file_id"]
        )
        self.weather_log = self.table(
            "logs/weather_responses",
            f"response_id bigint, {LOG_ENTRY_SCHEMA}",
            ["response_id"],
        )
        self.price_paths = self.table(
            "logs/price_file_paths", "delivery bigint, path string", ["path"]
        )
        self.response_paths = self.table(
            "logs/weather_response_paths", "delivery bigint, path string", ["path"]
        )
        self.bad_lines = self._quarantine("price_csv_lines", ["file_id", "line_no"])
        self.bad_responses = self._quarantine("weather_responses", ["response_id"])
        self.bad_messages = self._quarantine("price_feed", ["feed_id"])

    def table(
        self, name: str, schema: str, keys: list[str], time_column: str | None = None
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, keys, time_column)

    def tables(self) -> list[Table]:
        """Return the tables written by loads and merges."""
        logs = [self.price_log, self.weather_log, self.price_paths, self.response_paths]
        return [
            self.prices,
            self.weather,
            *logs,
            self.bad_lines,
            self.bad_responses,
            self.bad_messages,
        ]

    def feed_only(self) -> "Warehouse":
        """Return a nested warehouse for feed-only tables, which must be kept separate from historical data."""
        return Warehouse(self.spark, f"{self.root}/feed_only")

    def seed_prices(self, inputs: Inputs) -> None:
        """Create the price table if it does not exist, seeding it with any historical prices in ``inputs``."""
        _seed_table(self.prices, inputs, "spot_prices")

    def seed_weather(self, inputs: Inputs) -> None:
        """Create the weather table if it does not exist, seeding it with any historical weather in ``inputs``."""
        _seed_table(self.weather, inputs, "hourly_weather")

    def number_price_files(self, paths: DataFrame) -> DataFrame:
        return _assign_file_ids(self.price_paths, paths)

    def number_responses(self, paths: DataFrame) -> DataFrame:
        return _assign_file_ids(self.response_paths, paths)

    def unfinished_price_files(self, paths: DataFrame) -> DataFrame:
        """Like :meth:`number_price_files`, but exclude files that have already been processed."""
        return _exclude_logged_files(self.number_price_files(paths), self.price_log)

    def unfinished_responses(self, paths: DataFrame) -> DataFrame:
        """Like :meth:`number_responses`, but exclude files that have already been processed."""
        return _exclude_logged_files(self.number_responses(paths), self.weather_log)

    def _quarantine(self, source: str, keys: list[str]) -> Table:
        return self.table(
            f"quarantine/{source}", f"{INPUT_SCHEMAS[source]}, reason string", keys
        )


def _assign_file_ids(path_registry: Table, paths: DataFrame) -> DataFrame:
    """Assign stable IDs to delivered files. New files get higher IDs than all registered ones, regardless of name."""
    new_paths = paths.join(path_registry.read(), "path", "left_anti")
    if not new_paths.isEmpty():
        path_registry.append(
            number_by_name(new_paths, first=path_registry.read().count() + 1)
        )
    return path_registry.read()


def _exclude_logged_files(files: DataFrame, load_log: Table) -> DataFrame:
    return files.join(
        load_log.read().select(load_log.keys).toDF("delivery"), "delivery", "left_anti"
    )


def _seed_table(table: Table, inputs: Inputs, name: str) -> None:
    if is_seeded(table):
        return
    # A table is seeded only once, so fail rather than treat a wrong input directory as empty history.
    if not inputs.has_any():
        raise FileNotFoundError(
            f"{inputs.folder} holds no inputs to begin {table.path} from."
        )
    table.replace_all(inputs.table(name) if inputs.has(name) else table.read(), SEEDED)


def is_seeded(table: Table) -> bool:
    """Whether the table exists. One that began without the stored history is refused, as it would hide that."""
    if table.version and table.note != SEEDED:
        raise ValueError(
            f"{table.path} was begun without the stored history. Use another output folder."
        )
    return table.version > 0
