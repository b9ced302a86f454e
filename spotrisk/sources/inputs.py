"""Readers for the input folder, which holds one Parquet file or folder per table, each with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spotrisk.schemas import INPUT_SCHEMAS, INTERVAL_COLUMNS
from spotrisk.sources import folders
from spotrisk.sources.deliveries import (
    FileNumberer,
    number_by_name,
    read_csv_lines,
    read_saved_responses,
)
from spotrisk.sources.parsing import repartition_if_small

# Maximum files per micro-batch, which limits the batch size while a stream processes a backlog.
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        return folders.exists(self.spark, f"{self.folder}/{name}.parquet")

    def has_any(self) -> bool:
        input_names = {
            "price_csv",
            "weather_json",
            *(f"{name}.parquet" for name in INPUT_SCHEMAS),
        }
        return not input_names.isdisjoint(folders.list_names(self.spark, self.folder))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            self._pattern(f"{name}.parquet")
        )

    @property
    def prices(self) -> DataFrame:
        """The stored price intervals, projected to the four columns used by features and reports."""
        return self.table("spot_prices").select(INTERVAL_COLUMNS)

    @property
    def weather(self) -> DataFrame:
        return self.table("hourly_weather")

    def price_lines(self, file_numberer: FileNumberer = number_by_name) -> DataFrame:
        """Read raw CSV lines from ``price_csv/`` if it exists, otherwise from the ``price_csv_lines`` table."""
        if folders.exists(self.spark, f"{self.folder}/price_csv"):
            return read_csv_lines(self.spark, self._pattern("price_csv"), file_numberer)
        return repartition_if_small(self.table("price_csv_lines"), "file_id", "line_no")

    def weather_responses(
        self, file_numberer: FileNumberer = number_by_name
    ) -> DataFrame:
        """Read saved responses from ``weather_json/`` if it exists, otherwise from the ``weather_responses`` table."""
        if folders.exists(self.spark, f"{self.folder}/weather_json"):
            return read_saved_responses(
                self.spark, self._pattern("weather_json"), file_numberer
            )
        return repartition_if_small(self.table("weather_responses"), "response_id")

    def streams(
        self, *names: str, files_per_batch: int = FILES_PER_BATCH
    ) -> dict[str, DataFrame]:
        """Return a streaming DataFrame for each named feed table, covering both existing and new files."""
        # The file stream source rejects a single-file path, but accepts a glob that matches a file or a folder.
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return {
            name: reader.schema(INPUT_SCHEMAS[name]).parquet(
                self._pattern(f"{{{name}.parquet}}")
            )
            for name in names
        }

    def _pattern(self, relative_glob: str) -> str:
        return f"{folders.literal(self.folder)}/{relative_glob}"
