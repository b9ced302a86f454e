"""Test that batch scoring of tree ensembles matches MLlib's row-by-row predictions."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from spotrisk.models import fitted_trees
from spotrisk.models.binning import TrainingCells
from spotrisk.models.classifier import Boosting, Forest, SpikeModel
from spotrisk.models.feature_sets import LIVE
from spotrisk.schemas import PRICE_KEY


@pytest.mark.parametrize(
    "learner",
    [
        Boosting(trees=3),
        Boosting(trees=1, max_depth=0),
        Forest(trees=3, max_depth=10, bins=600),
    ],
    ids=str,
)
def test_batch_scoring_matches_mllib_without_calling_transform(
    trainer, learner, monkeypatch
):
    features_df = trainer.features.coalesce(1)
    model = SpikeModel.fit(
        TrainingCells.count(features_df, LIVE, learner.bins), learner
    )
    mllib_predictions_df = model.ensemble.transform(
        model.binning.with_vector(model.binning.with_bins(features_df))
    )
    expected = (
        mllib_predictions_df.orderBy(PRICE_KEY)
        .select(vector_to_array(F.col("probability"))[1])
        .collect()
    )
    monkeypatch.setattr(type(model.ensemble), "transform", None)
    monkeypatch.setattr(fitted_trees, "ROWS_PER_STEP", 15_000)
    actual = model.score(features_df).orderBy(PRICE_KEY).select("risk").collect()
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-14)
    assert model.score(features_df.filter("hour_of_day > 23")).collect() == []
