"""Idempotent merges of individual price messages and temperature readings into the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotrisk.functions.clock import market_now
from spotrisk.operators import merges
from spotrisk.session import checkpoint, run_concurrently
from spotrisk.warehouse.layout import Warehouse


def merge_price_messages(
    warehouse: Warehouse, messages: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Insert new intervals, deduplicated by keeping the lowest ``feed_id``, and quarantine messages with null keys."""
    # A single scan of the messages yields both the table days to read and the messages to quarantine.
    message_summary = checkpoint(merges.region_days_and_null_key_messages(messages))

    def insert() -> None:
        accepted = merges.accepted_messages(
            warehouse.prices.read_near(message_summary), messages
        )
        warehouse.prices.upsert(with_ids_and_load_time(warehouse, accepted, loaded_at))

    def quarantine() -> None:
        null_key_messages = merges.messages_with_null_keys(message_summary).withColumn(
            "reason", F.lit("missing_key")
        )
        if not null_key_messages.isEmpty():
            warehouse.bad_messages.append_missing(null_key_messages)

    run_concurrently(warehouse.spark, [insert, quarantine])


def merge_weather_readings(warehouse: Warehouse, readings: DataFrame) -> None:
    """Upsert hourly temperatures, keeping the reading with the highest ``reading_id`` for each hour."""
    valid_readings = merges.clean_weather_readings(readings)
    warehouse.weather.upsert(
        merges.upsert_weather(
            warehouse.weather.read_near(valid_readings), valid_readings, "reading_id"
        )
    )


def with_ids_and_load_time(
    warehouse: Warehouse, new_prices: DataFrame, loaded_at: datetime | None
) -> DataFrame:
    """Add unused IDs and a load time to new price rows. IDs only increase, so the latest batch holds the maximum."""
    (max_id,) = warehouse.prices.read_newest_batch().agg(F.max("id")).first()
    return merges.add_load_metadata(new_prices, max_id or 0, loaded_at or market_now())
