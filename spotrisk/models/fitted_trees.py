"""Vectorised inference over an ensemble's trees, represented as arrays.

MLlib traverses every tree row by row. Evaluating each split on a whole batch of rows is many times faster.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spotrisk.models.cell_blocks import Tree, find_leaf_nodes

Ensemble = GBTClassificationModel | RandomForestClassificationModel

# Arrow batches are buffered until they reach this many rows, to amortise the call overhead of each split.
ROWS_PER_STEP = 60_000


def read_trees(spark: SparkSession, ensemble: Ensemble, folder: str) -> list[Tree]:
    """Read the trees of an MLlib ``ensemble`` saved in ``folder``. Tree count and depth bound the collected size.

    Boosted tree outputs sum to log-odds; forest outputs sum to the votes for the spike class.
    """
    is_boosted = isinstance(ensemble, GBTClassificationModel)
    # MLlib's log-odds are twice the weighted sum of the trees' predictions.
    output = (
        "2 * prediction"
        if is_boosted
        else "try_divide(impurityStats[1], impurityStats[0] + impurityStats[1])"
    )
    nodes_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    fields = (
        output,
        "leftChild",
        "rightChild",
        "split.featureIndex",
        "get(split.leftCategoriesOrThreshold, 0)",
    )
    nodes = {
        row[:2]: row[2:]
        for row in nodes_df.selectExpr("treeID", "id", *fields).collect()
    }
    trees = []
    for tree_id, weight in enumerate(ensemble.treeWeights):
        splits, bfs_nodes = [], [nodes[tree_id, 0]]
        for index, (_, left, right, feature, threshold) in enumerate(bfs_nodes):
            if left >= 0:
                splits.append((index, feature, math.floor(threshold)))
                bfs_nodes += [nodes[tree_id, left], nodes[tree_id, right]]
        trees.append(
            (splits, weight * np.array([node[0] or 0.0 for node in bfs_nodes]))
        )
    return trees


def sum_tree_outputs(trees: Sequence[Tree], bin_columns: Sequence[str]) -> Column:
    """Return a column with the sum of each row's leaf outputs across ``trees``."""
    return _apply_batched_udf(
        lambda bins: pa.array(_sum_leaf_values(trees, bins)), "double", bin_columns
    )


def credits(trees: Sequence[Tree], bin_columns: Sequence[str]) -> Column:
    """Return an array column of each feature's contribution to the output, summed over a row's decision paths."""
    contribution_trees = []
    for splits, outputs in trees:
        contributions = np.zeros((len(outputs), len(bin_columns)))
        for index, (node, feature, _) in enumerate(splits):
            children = slice(2 * index + 1, 2 * index + 3)
            contributions[children] = contributions[node]
            contributions[children, feature] += outputs[children] - outputs[node]
        contribution_trees.append((splits, contributions))
    return _apply_batched_udf(
        partial(_sum_leaf_value_lists, contribution_trees), "array<double>", bin_columns
    )


def _sum_leaf_values(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    feature_bins = list(bins)
    sums = np.zeros((bins.shape[1], *trees[0][1].shape[1:]))
    for splits, outputs in trees:
        sums += outputs.take(find_leaf_nodes(feature_bins, splits), 0)
    return sums


def _sum_leaf_value_lists(trees: Sequence[Tree], bins: np.ndarray) -> pa.Array:
    offsets = np.arange(0, bins.size + 1, len(bins), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, _sum_leaf_values(trees, bins).ravel())


def _apply_batched_udf(
    compute: Callable[[np.ndarray], pa.Array],
    result_type: str,
    bin_columns: Sequence[str],
) -> Column:
    """Apply ``compute`` to the bin columns in an Arrow UDF. It receives an array indexed by feature and row."""

    def process_buffer(buffer: list[np.ndarray]) -> pa.Array:
        bins = np.concatenate(buffer, 1)
        return compute(bins.astype(np.min_scalar_type(bins.max(initial=0))))

    @F.arrow_udf(result_type)
    def apply_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(np.array([column.to_numpy() for column in batch.flatten()]))
            num_rows += len(batch)
            if num_rows >= ROWS_PER_STEP:
                yield process_buffer(buffer)
                buffer, num_rows = [], 0
        if buffer:
            yield process_buffer(buffer)

    return apply_trees(
        F.struct(*(F.col(name).cast("int").alias(name) for name in bin_columns))
    )
