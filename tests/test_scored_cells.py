"""Tests that scoring each cell once produces the same metrics as scoring every row."""

import pytest

from spotrisk.evaluation.alerts import threshold_sweep
from spotrisk.evaluation.ranking import roc_auc


def test_cell_level_auc_matches_row_level_auc(trainer, live_model):
    cells_df = live_model.score_cells(live_model.binning.count_cells(trainer.features))
    assert cells_df.count() < trainer.features.count()
    assert (
        roc_auc(cells_df, counts="count").first()
        == roc_auc(live_model.score(trainer.features)).first()
    )


@pytest.mark.parametrize("kept", ["true", "hour_of_day > 23"])
def test_cell_level_alerts_match_row_level_alerts_at_every_threshold(
    trainer, live_model, kept
):
    features_df = trainer.features.filter(kept)
    cells_df = live_model.score_cells(live_model.binning.count_cells(features_df))
    assert (
        threshold_sweep(cells_df, counts="count").collect()
        == threshold_sweep(live_model.score(features_df)).collect()
    )
