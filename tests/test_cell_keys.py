"""Tests for the lossless packed key used to aggregate and shuffle training cells."""

from spotrisk.models import binning
from spotrisk.models.binning import Binning, TrainingCells
from spotrisk.models.encoding import Layout
from spotrisk.models.feature_sets import FORECAST
from tests.comparison import assert_rows_equal
from tests.tables import make_dataframe


def test_grouping_by_packed_key_matches_grouping_by_bin_columns(trainer):
    cells = TrainingCells.count(trainer.features, FORECAST, 256)
    assert [dtype for _, dtype in cells.keyed.dtypes] == ["bigint", "bigint"]
    expected = (
        cells.binning.with_bins(trainer.features)
        .groupBy(*cells.binning.bin_columns, "is_spike")
        .count()
    )
    assert sorted(cells.placed(3).collect()) == sorted(expected.collect())


def test_wide_key_overflows_into_second_long_and_round_trips(spark):
    feature_names = [f"input_{index}" for index in range(9)]
    wide_binning = Binning(
        Layout(feature_names, {}), dict.fromkeys(feature_names, list(range(254)))
    )
    cells = [(*[255] * 9, 1), (*[0] * 9, 0), (*range(120, 129), 1)]
    schema = ", ".join(
        f"{name} int" for name in (*wide_binning.bin_columns, "is_spike")
    )
    keyed_df = make_dataframe(spark, cells, schema).select(wide_binning.cell_key())
    assert len(keyed_df.columns) == 2
    assert_rows_equal(keyed_df.select(wide_binning.from_cell_key()), cells)


def test_grid_counts_cover_discrete_and_continuous_features(spark):
    rows = [
        (1000.5, 7, "winter", 1),
        (1003.0, 7, "winter", 1),
        (None, 7, "winter", 0),
        (0.0, None, "summer", 0),
    ]
    train_df = make_dataframe(
        spark, rows, "demand double, hour int, season string, is_spike int"
    )
    continuous_counts = [(0, None, 1000.0, 2, 0), (0, None, 0.0, 0, 1)]
    discrete_counts = [
        (1, None, 7.0, 2, 1),
        (2, "winter", 0.0, 2, 1),
        (2, "summer", 0.0, 0, 1),
    ]
    assert_rows_equal(
        binning._count_on_grid(train_df, ["demand", "hour", "season"]),
        continuous_counts + discrete_counts,
    )
