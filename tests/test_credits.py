"""Tests for feature contributions: each split's change in node value is attributed to the feature it splits on."""

import numpy as np

from spotrisk.models import fitted_trees
from tests.comparison import assert_rows_equal
from tests.tables import make_dataframe


def test_feature_contributions_sum_over_decision_paths_of_all_trees(spark):
    deep_tree = [(0, 0, 1), (2, 1, 0), (4, 0, 2)], np.array([1.0, -1, 4, 2, 8, 5, 16])
    stump = ([(0, 1, 0)], np.array([0, -0.5, 0.25]))
    single_leaf = ([], np.array([7.0]))
    df = make_dataframe(spark, [(1, 1), (2, 0), (2, 1), (3, 1)], "a int, b int")
    actual = df.withColumn(
        "credits", fitted_trees.credits([deep_tree, stump, single_leaf], ["a", "b"])
    )
    assert_rows_equal(
        actual,
        [(1, 1, [-2, 0.25]), (2, 0, [3, -2.5]), (2, 1, [0, 4.25]), (3, 1, [11, 4.25])],
    )
