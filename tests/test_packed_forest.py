"""Tests that a random forest on packed cells splits and prunes like MLlib without running MLlib's fit."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from spotrisk.models import classifier, forest
from spotrisk.models.binning import TrainingCells
from spotrisk.models.classifier import Forest, SpikeModel
from spotrisk.models.feature_sets import FORECAST
from spotrisk.plans import models
from spotrisk.schemas import PRICE_KEY
from tests.comparison import assert_rows_equal
from tests.scores import pairwise_auc


def always_pack(monkeypatch):
    monkeypatch.setattr(classifier, "CELLS_WORTH_PACKING", 0)
    monkeypatch.setattr(forest, "FEWEST_CELLS", 9000)
    monkeypatch.setattr(RandomForestClassifier, "fit", None)


def test_single_tree_without_feature_subsampling_matches_mllib_risks(
    trainer, monkeypatch
):
    cells = TrainingCells.count(trainer.features, FORECAST, 256)
    mllib_model = SpikeModel.fit(cells, Forest(trees=1))
    always_pack(monkeypatch)
    packed_model = SpikeModel.fit(cells, Forest(trees=1))
    assert_rows_equal(
        *(
            model.score(trainer.features).select(*PRICE_KEY, "risk")
            for model in (packed_model, mllib_model)
        )
    )


def test_packed_forest_meets_minimum_day_ahead_auc(
    spark, medium_dir, tmp_path, monkeypatch
):
    always_pack(monkeypatch)
    scored_df = models.train_day_ahead_model(spark, medium_dir, str(tmp_path))
    assert pairwise_auc(scored_df.select("is_spike", "risk").collect()) >= 0.7


def test_shared_node_is_aggregated_once_and_its_sibling_is_skipped(
    trainer, monkeypatch
):
    paths_by_level = []
    original_sum_level = forest._sum_level

    def spy_sum_level(blocks, sizes, paths):
        paths_by_level.append(paths)
        return original_sum_level(blocks, sizes, paths)

    monkeypatch.setattr(forest, "_sum_level", spy_sum_level)
    cells = TrainingCells.count(trainer.features, FORECAST, 256)
    assert forest.fit_packed(cells, Forest(max_depth=3).estimator()).getNumTrees == 100
    assert len(paths_by_level) == 3 and len(paths_by_level[1]) <= len(
        cells.binning.sizes
    )
    assert all(
        (*path[:-1], (*path[-1][:2], not path[-1][2])) not in paths
        for paths in paths_by_level[1:]
        for path in paths
    )
