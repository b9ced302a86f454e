"""Tests for warehouse tables: atomic commits, snapshots, change feeds and compaction."""

import random
import shutil
from datetime import timedelta

import pytest

from spotrisk.schemas import PRICE_KEY
from spotrisk.warehouse import table as tables
from spotrisk.warehouse.table import (
    ADD,
    PART,
    REMOVE,
    REPLACE,
    SINCE,
    Batch,
    Table,
    select_batches_to_compact,
)
from tests.comparison import assert_rows_equal
from tests.failures import stopped_before_publishing
from tests.tables import PRICE_SCHEMA, at, make_dataframe, make_price_series

SCHEMA = "stamp timestamp_ntz, value int"
MAY = at("2025-05-31 23:59:59")
JUNE = at("2025-06-01")
JULY = at("2025-07-15")


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "table [1]"), SCHEMA, ["stamp"], "stamp")
    seeded_table.replace_all(make_dataframe(spark, [(MAY, 1), (JUNE, 2)], SCHEMA))
    return seeded_table


def commit(table, *changes):
    table.commit(make_dataframe(table.spark, changes, f"{SCHEMA}, change string"))


def test_read_applies_latest_change_per_key(table):
    snapshot_df = table.read()
    commit(table, (MAY, None, REPLACE), (JUNE, 2, REMOVE), (JULY, 3, ADD))
    assert_rows_equal(table.read(), [(MAY, None), (JULY, 3)])
    commit(table, (JUNE, 4, ADD), (JULY, 5, REPLACE))
    assert_rows_equal(table.read(), [(MAY, None), (JUNE, 4), (JULY, 5)])
    assert_rows_equal(snapshot_df, [(MAY, 1), (JUNE, 2)])


def test_interrupted_commit_leaves_table_unchanged(table):
    with stopped_before_publishing(table.path):
        commit(table, (MAY, 9, REPLACE), (JULY, 9, ADD))
    assert table.version == 1
    assert_rows_equal(table.read(), [(MAY, 1), (JUNE, 2)])


def test_read_near_prunes_month_partitions(spark, table):
    pruned_df = table.read_near(
        make_dataframe(spark, [("2025-05-31 00:00",), (None,)], SCHEMA)
    )
    assert_rows_equal(pruned_df, [(MAY, 1)])
    assert all("year_month=2025-05" in file for file in pruned_df.inputFiles())
    assert table.read_near(make_dataframe(spark, [(None,)], SCHEMA)).isEmpty()


def test_compaction_emits_no_changes_and_returns_obsolete_dirs(table):
    commit(table, (MAY, 7, REPLACE))
    obsolete_dirs = table.compact()
    assert_rows_equal(table.changes_since(1), [(MAY, 7, REPLACE)])
    assert table.compact() == obsolete_dirs

    for batch_dir in obsolete_dirs:
        shutil.rmtree(batch_dir)
    assert_rows_equal(table.read(), [(MAY, 7), (JUNE, 2)])
    assert table.changes_since(2).isEmpty()
    assert table.changes_since(1) is None


def test_changes_since_returns_none_after_full_overwrite(spark, table):
    table.replace_all(make_dataframe(spark, [(JULY, 3)], SCHEMA))
    assert table.changes_since(1) is None
    assert_rows_equal(table.read(), [(JULY, 3)])


def test_read_near_filters_to_matching_region_days(spark, tmp_path, monkeypatch):
    prices = Table(
        spark, str(tmp_path / "prices"), PRICE_SCHEMA, PRICE_KEY, "settlement_date"
    )
    daily_rows = [
        row
        for region in "AB"
        for row in make_price_series(range(60), region, step=timedelta(days=1))
    ]
    prices.replace_all(make_dataframe(spark, daily_rows))
    prices.commit(
        make_dataframe(
            spark,
            [(*daily_rows[14][:3], 99, REPLACE)],
            f"{PRICE_SCHEMA}, change string",
        )
    )
    late_df = make_dataframe(spark, [daily_rows[0], daily_rows[14]])
    assert_rows_equal(
        prices.read_near(late_df).select("region", "rrp"), [("A", 0), ("A", 99)]
    )
    assert prices.read_near(make_dataframe(spark, daily_rows[:60:2])).count() == 30

    monkeypatch.setattr(tables, "BROADCAST_LIMIT_BYTES", 0)
    assert_rows_equal(
        prices.read_near(late_df).select("region", "rrp"),
        [("A", 0), ("A", 99), ("B", 0), ("B", 14)],
    )


def test_compacting_recent_batches_preserves_rows_and_change_history(
    table, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 3)
    expected = {MAY: 1, JUNE: 2}
    history = []
    choose = random.Random(1).choice
    for value in range(12):
        timestamp = choose([MAY, JUNE, JULY])
        history.append(
            (
                timestamp,
                value,
                choose([REPLACE, REMOVE]) if timestamp in expected else ADD,
            )
        )
        expected[timestamp] = value
        if history[-1][2] == REMOVE:
            del expected[timestamp]
        commit(table, history[-1])
        assert_rows_equal(table.read(), expected.items())
    assert len(table.batches()) < 10 < table.version
    assert_rows_equal(table.changes_since(1), history)

    for batch_dir in table.compact():
        shutil.rmtree(batch_dir)
    assert_rows_equal(table.read(), expected.items())


def test_batch_count_stays_bounded_over_a_month_of_per_minute_commits():
    batches, max_batch_count = [], 0
    for _ in range(30 * 24 * 60):
        batches.append(Batch(batches[-1].number + 1 if batches else 1, PART, ""))
        max_batch_count = max(max_batch_count, len(batches))
        if to_compact := select_batches_to_compact(batches):
            batches[-len(to_compact) :] = [
                Batch(to_compact[-1].number + 1, f"{SINCE}{to_compact[0].first}", "")
            ]
    assert max_batch_count <= 40
