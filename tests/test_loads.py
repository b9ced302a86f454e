"""Test that loads process each file or response exactly once, even when retried after a failure at any write."""

import pytest
from pyspark.sql import functions as F

from spotrisk.plans import loads
from spotrisk.plans.sql import load_statement
from spotrisk.schemas import INPUT_SCHEMAS
from spotrisk.sources import price_csv
from spotrisk.sources.inputs import Inputs
from spotrisk.warehouse.layout import Warehouse
from spotrisk.warehouse.loads import (
    LoadReport,
    load_price_files,
    price_load_history,
    weather_load_history,
)
from spotrisk.warehouse.table import Table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.failures import stopped_before_publishing
from tests.tables import at, make_dataframe


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def get_table_versions(warehouse):
    return [table.version for table in warehouse.tables()]


def assert_ids_are_unique(warehouse):
    row_count, distinct_id_count = (
        warehouse.prices.read().agg(F.count("*"), F.count_distinct("id")).first()
    )
    assert distinct_id_count == row_count


def test_price_load_recovers_from_failure_at_each_write(spark, awkward_dir, warehouse):
    warehouse.seed_prices(Inputs(spark, awkward_dir))
    for table in (warehouse.prices, warehouse.bad_lines, warehouse.price_log):
        with stopped_before_publishing(table.path):
            loads.price_load(spark, awkward_dir, warehouse.root)

    assert_matches_sql(
        loads.price_load(spark, awkward_dir, warehouse.root),
        load_statement("price_load"),
        awkward_dir,
    )
    assert_matches_sql(
        price_load_history(warehouse), load_statement("price_load_log"), awkward_dir
    )
    assert_matches_sql(
        warehouse.bad_lines.read(), load_statement("price_csv_rejects"), awkward_dir
    )
    assert_ids_are_unique(warehouse)


def test_weather_load_recovers_from_failure_at_each_write(
    spark, awkward_dir, warehouse
):
    warehouse.seed_weather(Inputs(spark, awkward_dir))
    for table in (warehouse.weather, warehouse.bad_responses, warehouse.weather_log):
        with stopped_before_publishing(table.path):
            loads.weather_load(spark, awkward_dir, warehouse.root)

    assert_matches_sql(
        loads.weather_load(spark, awkward_dir, warehouse.root),
        load_statement("weather_load"),
        awkward_dir,
    )
    assert_matches_sql(
        weather_load_history(warehouse), load_statement("weather_load_log"), awkward_dir
    )
    rejects_with_payloads_sql = f"FROM weather_responses NATURAL JOIN ({load_statement('weather_response_rejects')}) rejects"
    assert_matches_sql(
        warehouse.bad_responses.read(), rejects_with_payloads_sql, awkward_dir
    )


@pytest.mark.parametrize(
    ("in_runs", "at_once"),
    [
        (loads.price_load_restart, loads.price_load),
        (loads.weather_load_restart, loads.weather_load),
    ],
)
def test_rerun_after_incremental_loads_is_a_no_op(
    spark, awkward_dir, warehouse, in_runs, at_once
):
    in_runs(spark, awkward_dir, warehouse.root, runs=3)
    versions_before_rerun = get_table_versions(warehouse)
    assert_matches_sql(
        at_once(spark, awkward_dir, warehouse.root),
        load_statement(at_once.__name__),
        awkward_dir,
    )
    assert get_table_versions(warehouse) == versions_before_rerun
    assert_ids_are_unique(warehouse)


def test_load_creates_table_and_returns_load_report(spark, warehouse):
    # Two synthetic files; the second contains a malformed line.
    lines = [
        (1, 1, "A,2020-01-01 00:00:00,1,2,TRADE"),
        (1, 2, "A,2025-07-01 00:05:00,1,2,TRADE"),
        (1, 3, "A,2025-07-01 00:05:00,1,3,TRADE"),
        (2, 2, "A,2025-08-01 00:00:00,1,2,TRADE"),
        (2, 3, "broken"),
    ]
    report = load_price_files(
        warehouse,
        make_dataframe(spark, lines, INPUT_SCHEMAS["price_csv_lines"]),
        at("2025-10-05 02:30"),
    )
    timestamp = at("2025-07-01 00:05")
    assert report == LoadReport(
        deliveries=2,
        rejected=1,
        rows=2,
        first_ts=timestamp,
        last_ts=timestamp,
        table_rows=1,
    )
    assert_rows_equal(
        warehouse.prices.read().select("rrp", "created_at"),
        [(2, at("2025-10-05 02:30"))],
    )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_feed_inserts_each_new_interval_exactly_once(spark, request, warehouse, data):
    data_dir = request.getfixturevalue(data)
    inserted_df = loads.insert_new_prices(spark, data_dir, warehouse.root)
    assert_matches_sql(
        inserted_df.select(*price_csv.FIELDS, "feed_id"),
        load_statement("unseen_messages"),
        data_dir,
    )
    assert {row.created_at for row in inserted_df.collect()} <= {loads.FEED_LOAD_TIME}

    assert loads.insert_new_prices(spark, data_dir, warehouse.root).isEmpty()
    assert_ids_are_unique(warehouse)
    existing_df = (
        warehouse.prices.read().filter("feed_id IS NULL").drop("file_id", "feed_id")
    )
    assert_matches_sql(existing_df, "FROM spot_prices", data_dir)
    null_key_sql = "SELECT DISTINCT * FROM price_feed WHERE region IS NULL OR settlement_date IS NULL"
    assert_matches_sql(
        warehouse.bad_messages.read().drop("reason"), null_key_sql, data_dir
    )


def test_weather_load_avoids_full_table_scan(
    spark, awkward_dir, warehouse, monkeypatch
):
    original_read = Table.read

    def read_unless_weather(table):
        assert table.path != warehouse.weather.path
        return original_read(table)

    monkeypatch.setattr(Table, "read", read_unless_weather)
    history_df = loads.weather_load_restart(spark, awkward_dir, warehouse.root)
    assert_matches_sql(history_df, load_statement("weather_load_log"), awkward_dir)
