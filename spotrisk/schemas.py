"""Schemas and keys of the input tables. All timestamps except ``time_utc`` are in market time."""

PRICE_KEY = ["region", "settlement_date"]
WEATHER_KEY = ["region", "nem_hour"]
# The price columns used by features and reports.
INTERVAL_COLUMNS = [*PRICE_KEY, "total_demand", "rrp"]

PRICE_FIELDS_DDL = (
    "region string, settlement_date timestamp_ntz, total_demand decimal(10,2), rrp decimal(10,2), "
    "period_type string"
)

INPUT_SCHEMAS = {
    "spot_prices": f"id bigint, {PRICE_FIELDS_DDL}, created_at timestamp_ntz",
    "hourly_weather": "region string, nem_hour timestamp_ntz, temperature_2m decimal(5,2)",
    "price_feed": f"feed_id bigint, {PRICE_FIELDS_DDL}, received_at timestamp_ntz",
    "weather_feed": (
        "reading_id bigint, region string, time_utc timestamp_ntz, temperature_2m decimal(5,2), "
        "received_at timestamp_ntz"
    ),
    "price_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "weather_responses": (
        "response_id bigint, region string, fetched_at timestamp_ntz, http_status int, payload string"
    ),
}
