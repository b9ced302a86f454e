"""Validate saved weather API responses and zip their parallel time and temperature arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk.functions.clock import to_market_time
from spotrisk.sources.parsing import with_columns_once

PAYLOAD_SCHEMA = "hourly struct<time: array<string>, temperature_2m: array<decimal(5,2)>>, fault string"
PAYLOAD_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"
MIN_HTTP_ERROR_STATUS = 400


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's first validation error as ``reason`` and its (time_utc, temperature_2m) ``pairs``.

    ``pairs`` is null if the arrays cannot be zipped. The payload is retained only for invalid responses.
    """
    parsed_columns = {
        "parsed": F.from_json("payload", PAYLOAD_SCHEMA, PAYLOAD_OPTIONS),
        "is_strict": _is_strict_json("payload"),
    }
    raw_times = F.col("parsed.hourly.time")
    array_columns = {
        "time_utc": F.transform(raw_times, _parse_timestamp),
        "temperature_2m": F.col("parsed.hourly.temperature_2m"),
    }
    is_well_formed = (
        F.col("is_strict")
        & F.col("parsed.fault").isNull()
        & F.col("time_utc").isNotNull()
        & F.col("temperature_2m").isNotNull()
        & (F.size(F.array_compact("time_utc")) == F.size(F.array_compact(raw_times)))
    )
    response_error = (
        F.when(F.col("http_status") >= MIN_HTTP_ERROR_STATUS, "http_error")
        .when(~is_well_formed, "ill_formed")
        .when(F.size("time_utc") != F.size("temperature_2m"), "unequal_lengths")
    )
    has_duplicate_hours = F.size(F.array_distinct(_non_null_reading_times())) < F.size(
        _non_null_reading_times()
    )
    return (
        responses.transform(with_columns_once, parsed_columns)
        .transform(with_columns_once, array_columns)
        .withColumn("fault", response_error)
        .withColumn(
            "pairs", F.when(F.col("fault").isNull(), F.arrays_zip(*array_columns))
        )
        .transform(
            with_columns_once,
            {
                "reason": F.coalesce(
                    "fault", F.when(has_duplicate_hours, "repeated_hour")
                )
            },
        )
        .withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
        .select(*responses.columns, "reason", "pairs")
    )


def bad_responses(validated: DataFrame) -> DataFrame:
    return validated.dropna(subset="reason").drop("pairs")


def summarize_response_validation(validated: DataFrame) -> DataFrame:
    """Return whether each response is valid (``is_ok``) and, if so, the count and time range of its non-null readings."""
    is_ok = F.col("reason").isNull()
    reading_times = F.when(is_ok, _non_null_reading_times())
    return validated.select(
        "response_id",
        is_ok.alias("is_ok"),
        F.zeroifnull(F.array_size(reading_times)).cast("bigint").alias("rows"),
        to_market_time(F.array_min(reading_times)).alias("first_ts"),
        to_market_time(F.array_max(reading_times)).alias("last_ts"),
    )


def explode_hourly_rows(validated: DataFrame) -> DataFrame:
    """Return one row per response and array position, in UTC and market time. Nulls and duplicates are kept."""
    return validated.select(
        "response_id", "region", F.posexplode("pairs").alias("position", "pair")
    ).select(
        "response_id",
        "position",
        "region",
        "pair.time_utc",
        to_market_time("pair.time_utc").alias("nem_hour"),
        "pair.temperature_2m",
    )


def _non_null_reading_times() -> Column:
    return F.filter(
        "pairs",
        lambda pair: pair.time_utc.isNotNull() & pair.temperature_2m.isNotNull(),
    ).time_utc


def _parse_timestamp(text: Column) -> Column:
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def _is_strict_json(payload_column: str) -> Column:
    """Reject two cases that the main parse accepts: quoted numbers and trailing text after the JSON value.

    Temperatures must be parsed as decimals to round from their exact values, but only parsing as doubles
    rejects strings. Trailing text is detected by wrapping the payload so that another field follows it.
    """
    wrapped = F.concat(F.lit('{"body":['), payload_column, F.lit('],"ended":true}'))
    schema = "body array<struct<hourly: struct<temperature_2m: array<double>>>>, ended boolean, fault string"
    parsed = F.from_json(wrapped, schema, PAYLOAD_OPTIONS)
    return F.exists(
        F.array(parsed),
        lambda x: x.ended.isNotNull() & x.fault.isNull() & (F.size(x.body) == 1),
    )
