"""Test that operators that split skewed keys across partitions match their unsplit equivalents."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from spotrisk.operators import keyed, ordered
from tests.comparison import assert_rows_equal
from tests.plans import physical_plan
from tests.tables import make_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEWED_ROWS = [
    ("hot" if position % 3 else f"key{position % 7}", position, position * 37 % 101)
    for position in range(300)
]


@pytest.fixture
def rows(spark):
    return make_dataframe(
        spark, SKEWED_ROWS, "key string, place int, value int"
    ).repartition(5)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_limit_uses_salted_join(spark, rows, how):
    lookup_df = make_dataframe(
        spark, [("hot", 1), ("key3", None), ("unused", 3)], "key string, extra int"
    )
    broadcast_join_df = keyed.join_lookup(rows, lookup_df, "key", "place", how)
    salted_join_df = keyed.join_lookup(
        rows, lookup_df, "key", "place", how, broadcast_limit=10
    )
    assert "Broadcast" in physical_plan(broadcast_join_df)
    assert "Broadcast" not in physical_plan(salted_join_df)
    assert_rows_equal(salted_join_df, rows.join(lookup_df, "key", how))
    assert_rows_equal(broadcast_join_df, salted_join_df)


def test_deduplication_preserves_nulls_in_selected_row(spark):
    duplicates_df = make_dataframe(
        spark,
        [("a", 2, 5), ("a", 1, None), ("a", 1, None), ("a", 3, 7)],
        "key string, id int, value int",
    )
    assert_rows_equal(
        keyed.first_per_key(duplicates_df, ["key"], ["id"]), [("a", 1, None)]
    )
    assert_rows_equal(keyed.last_per_key(duplicates_df, ["key"], ["id"]), [("a", 3, 7)])


def test_running_sum_and_max_carry_across_range_partitions(rows):
    expected_sums, expected_maxima = [], []
    for key in {key for key, _, _ in SKEWED_ROWS}:
        positions, values = zip(
            *(
                (position, value)
                for row_key, position, value in SKEWED_ROWS
                if row_key == key
            )
        )
        expected_sums += [
            (position, running_sum, sum(values))
            for position, running_sum in zip(positions, accumulate(values))
        ]
        expected_maxima += zip(positions, accumulate(values, max))
    actual_df = ordered.running_sums(rows, "place", ["value"], ["key"])
    assert_rows_equal(
        actual_df.select("place", "value_so_far", "value_total"), expected_sums
    )
    assert_rows_equal(
        ordered.running_max(rows, "place", "value", ["key"]).select(
            "place", "value_so_far"
        ),
        expected_maxima,
    )


def test_running_sums_without_grouping_keys(rows):
    values = [value for _, _, value in SKEWED_ROWS]
    expected = [
        (position, running_sum, sum(values))
        for position, running_sum in enumerate(accumulate(values))
    ]
    assert_rows_equal(
        ordered.running_sums(rows, "place", ["value"]).select(
            "place", "value_so_far", "value_total"
        ),
        expected,
    )


def test_row_index_is_contiguous_across_partitions(rows):
    indexed_df = ordered.add_row_index(rows, ["key", "place"], "position")
    assert indexed_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows_equal(
        indexed_df,
        [(position, *row) for position, row in enumerate(sorted(SKEWED_ROWS))],
        ordered=True,
    )
