"""Deduplication and merge rules for the price and weather tables.

Prices are first-write-wins and weather is last-write-wins. Both are ordered by delivery id rather than arrival
time, so the result is the same however deliveries are batched, ordered or repeated.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotrisk.functions.clock import day_of, moment, to_market_time
from spotrisk.operators.keyed import first_per_key
from spotrisk.schemas import PRICE_KEY, WEATHER_KEY

NUM_ID_BUCKETS = 65_536


def insert_new_prices(
    stored_df: DataFrame, incoming_df: DataFrame, order_by: list[str]
) -> DataFrame:
    """Return the first incoming row, by ``order_by``, for each interval that is not already stored."""
    return first_per_key(incoming_df, PRICE_KEY, order_by).join(
        stored_df.select(PRICE_KEY), PRICE_KEY, "left_anti"
    )


def accepted_messages(stored_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the first message per interval if it is new or has a lower ``feed_id`` than the stored row.

    ``is_stored`` is true in the latter case.
    """
    deduplicated_df = first_per_key(
        messages.dropna(subset=PRICE_KEY).drop("received_at"), PRICE_KEY, ["feed_id"]
    )
    stored_ids_df = stored_df.select(*PRICE_KEY, F.struct("feed_id").alias("stored"))
    return (
        deduplicated_df.join(stored_ids_df, PRICE_KEY, "left")
        .withColumn("is_stored", F.col("stored").isNotNull())
        .filter(~F.col("is_stored") | (F.col("feed_id") < F.col("stored.feed_id")))
        .drop("stored")
    )


def messages_with_null_keys(messages: DataFrame) -> DataFrame:
    """Return the distinct messages with a null region or settlement date."""
    return messages.filter(_has_null_key()).distinct()


def region_days_and_null_key_messages(messages: DataFrame) -> DataFrame:
    """Return the distinct null-key messages, and reduce all others to one key-only row per region and day."""
    masked_columns = {
        name: F.when(_has_null_key(), F.col(name))
        for name in messages.columns
        if name not in PRICE_KEY
    }
    timestamp = F.when(_has_null_key(), F.col("settlement_date")).otherwise(
        day_of().cast("timestamp_ntz")
    )
    return messages.withColumns(
        {**masked_columns, "settlement_date": timestamp}
    ).distinct()


def _has_null_key() -> Column:
    return F.col("region").isNull() | F.col("settlement_date").isNull()


def add_load_metadata(df: DataFrame, last_id: int, loaded_at: datetime) -> DataFrame:
    """Add a surrogate ``id`` above ``last_id`` and the load's ``created_at`` to price rows with unique keys.

    Rows are hashed into buckets that are numbered independently, with interleaved ids. The ids are not
    consecutive, but they are unique and deterministic across task retries.
    """
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*PRICE_KEY))
        .cast("bigint")
        - 1
    )
    metadata_columns = {
        "id": last_id + 1 + index_in_bucket * NUM_ID_BUCKETS + F.col("_lane"),
        "created_at": moment(loaded_at),
    }
    bucket = F.pmod(F.xxhash64(*PRICE_KEY), F.lit(NUM_ID_BUCKETS))
    return df.withColumn("_lane", bucket).withColumns(metadata_columns).drop("_lane")


def clean_weather_readings(readings: DataFrame) -> DataFrame:
    """Add market time to the readings. Null times and temperatures are dropped so they cannot overwrite data."""
    return readings.dropna(subset=["time_utc", "temperature_2m"]).withColumn(
        "nem_hour", to_market_time()
    )


def upsert_weather(
    stored_df: DataFrame, incoming_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the weather rows to insert or update (``is_stored``), keeping the highest id per region and hour.

    A stored row is updated only if its ``id_column`` is null or lower, and its other columns are preserved.
    ``first_id`` is the lowest incoming id for the region and hour.
    """
    latest_df = incoming_df.groupBy(WEATHER_KEY).agg(
        F.max_by("temperature_2m", id_column).alias("temperature_2m"),
        F.max(id_column).alias(id_column),
        F.min(id_column).alias("first_id"),
    )
    # Force a sort-merge join: weather compresses so well that Spark's file size estimate would broadcast millions of rows.
    existing_df = (
        stored_df.drop("temperature_2m")
        .withColumnRenamed(id_column, "stored_id")
        .hint("merge")
    )
    return (
        latest_df.join(
            existing_df.withColumn("is_stored", F.lit(True)), WEATHER_KEY, "left"
        )
        .filter(F.col("stored_id").isNull() | (F.col("stored_id") < F.col(id_column)))
        .fillna(False, ["is_stored"])
        .drop("stored_id")
    )
