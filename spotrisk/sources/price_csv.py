"""Parsing and validation of price CSV lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk.operators.keyed import join_lookup
from spotrisk.sources.parsing import with_columns_once

# The five CSV fields, in order. They are parsed as strings first, so a failed cast can report a specific reason.
FIELDS = ("region", "settlement_date", "total_demand", "rrp", "period_type")
RECORD_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)
RECORD_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV parser and casts tolerate malformed input that must be rejected, so formats are also checked by regex.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"
DATE_PATTERN = r"\A(?!0000)\d{4}([-/])\d\d\1\d\d \d\d:\d\d:\d\d\z"
NUMBER_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"

HEADER_LINE = 1


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each (file_id, line_no, line_text) row without raising on invalid input.

    Invalid lines get their first validation error as ``reason`` and keep their ``line_text``; both are null otherwise.
    The header row is retained so that header-only files are still tracked, but it is never marked invalid.
    """
    raw_fields = {name: F.col("record")[name] for name in FIELDS}
    typed_fields = {
        "region": raw_fields["region"],
        "settlement_date": _parse_timestamp(raw_fields["settlement_date"]),
        "total_demand": _parse_decimal(raw_fields["total_demand"]),
        "rrp": _parse_decimal(raw_fields["rrp"]),
        "period_type": raw_fields["period_type"],
    }
    parse_failed = {
        name: raw_fields[name].isNotNull() & F.col(name).isNull() for name in FIELDS
    }
    reason = (
        F.when(~is_data_line(), None)
        .when(F.col("record").isNull(), "bad_record")
        .when(
            raw_fields["region"].isNull() | raw_fields["settlement_date"].isNull(),
            "missing_key",
        )
        .when(parse_failed["settlement_date"], "bad_date")
        .when(parse_failed["total_demand"] | parse_failed["rrp"], "bad_number")
    )
    record = F.when(
        F.col("line_text").rlike(RECORD_PATTERN),
        F.from_csv("line_text", RECORD_SCHEMA, RECORD_OPTIONS),
    )
    return (
        lines_df.transform(with_columns_once, {"record": record})
        .withColumns(typed_fields)
        .transform(with_columns_once, {"reason": reason})
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .drop("record")
    )


def is_data_line() -> Column:
    return F.col("line_no") != HEADER_LINE


def bad_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.dropna(subset="reason").select(
        "file_id", "line_no", "line_text", "reason"
    )


def summarize_file_validation(validated_df: DataFrame) -> DataFrame:
    """Summarize each file's data lines: whether all are valid (``is_ok``), their count (``rows``) and time range."""
    settlement_ts = F.when(is_data_line(), F.col("settlement_date"))
    return validated_df.groupBy("file_id").agg(
        (F.count("reason") == 0).alias("is_ok"),
        F.count_if(is_data_line()).alias("rows"),
        F.min(settlement_ts).alias("first_ts"),
        F.max(settlement_ts).alias("last_ts"),
    )


def stage_valid_rows(validated_df: DataFrame, file_summary_df: DataFrame) -> DataFrame:
    """Return the valid data lines as typed rows, each with its file's validation status as ``file_ok``."""
    valid_df = validated_df.filter(is_data_line() & F.col("reason").isNull()).select(
        "file_id", "line_no", *FIELDS
    )
    return join_lookup(
        valid_df,
        file_summary_df.select("file_id", F.col("is_ok").alias("file_ok")),
        "file_id",
        "line_no",
    )


def _parse_timestamp(text: Column) -> Column:
    return F.when(
        text.rlike(DATE_PATTERN),
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"),
    )


def _parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(10,2)"))
