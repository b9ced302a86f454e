"""Tests that merges and refreshes compute the affected days once without dropping edge-case rows."""

import pytest

from spotrisk.operators.features import feature_view
from spotrisk.schemas import INPUT_SCHEMAS
from spotrisk.warehouse import table
from spotrisk.warehouse.derived import FeatureTable
from spotrisk.warehouse.layout import Warehouse
from spotrisk.warehouse.messages import merge_price_messages, merge_weather_readings
from tests.comparison import assert_rows_equal
from tests.plans import with_row_counter, physical_plan
from tests.tables import STEP, at, make_dataframe, make_price_series

START = at("2025-07-01")


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = Warehouse(spark, str(tmp_path))
    seeded_warehouse.prices.replace_all(
        make_dataframe(spark, make_price_series([10, None, 30]))
    )
    seeded_warehouse.weather.replace_all(
        make_dataframe(spark, [("A", START, 12)], INPUT_SCHEMAS["hourly_weather"])
    )
    return seeded_warehouse


def test_merge_scans_feed_twice_and_quarantines_null_key_messages_unchanged(
    spark, warehouse
):
    keyed_rows = [
        (1, "A", START, 1, 99, "TRADE", START),
        (2, "A", START - STEP, 1, None, None, START),
    ]
    null_key_rows = [
        (3, None, at("2025-10-05 02:30:07"), 1, 3, "TRADE", START),
        (4, "A", None, None, 4, None, START),
    ]
    null_key_rows += [(4, None, None, 1, None, "", START)]
    messages_df, messages_read = with_row_counter(
        make_dataframe(
            spark, (keyed_rows + null_key_rows) * 2, INPUT_SCHEMAS["price_feed"]
        )
    )
    weather_rows = [(1, "A", "2025-06-30 14:00", 20, START), (2, "A", None, 30, START)]
    readings_df, readings_read = with_row_counter(
        make_dataframe(spark, weather_rows * 2, INPUT_SCHEMAS["weather_feed"])
    )
    merge_price_messages(warehouse, messages_df)
    merge_weather_readings(warehouse, readings_df)

    assert_rows_equal(warehouse.bad_messages.read().drop("reason"), null_key_rows)
    assert_rows_equal(
        warehouse.prices.read().select("feed_id", "rrp"),
        [(None, 10), (None, None), (None, 30), (2, None)],
    )
    assert_rows_equal(warehouse.weather.read().select("temperature_2m"), [(20,)])
    assert (messages_read.value, readings_read.value) == (2 * 10, 2 * 4)


@pytest.mark.parametrize("limit", [table.BROADCAST_LIMIT_BYTES, 0])
def test_refresh_computes_affected_days_once_and_respects_broadcast_limit(
    spark, warehouse, many_partitions, monkeypatch, limit
):
    monkeypatch.setattr(table, "BROADCAST_LIMIT_BYTES", limit)
    feature_table = FeatureTable(warehouse)
    feature_table.refresh()
    warehouse.prices.append(
        make_dataframe(spark, make_price_series([50, None], start="2025-05-20"))
    )
    new_prices_df, rows_read = with_row_counter(warehouse.prices.changes_since(1))
    changes_df = feature_table.changes(
        new_prices_df, warehouse.weather.changes_since(1)
    )
    feature_table.table.commit(changes_df)

    assert_rows_equal(
        feature_table.read(),
        feature_view(warehouse.prices.read(), warehouse.weather.read()),
    )
    assert rows_read.value == 2
    day_joins = [
        line for line in physical_plan(changes_df).splitlines() if "LeftSemi" in line
    ]
    assert {"BroadcastHashJoin" in join for join in day_joins} == {limit > 0}
