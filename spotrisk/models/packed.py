"""Shared utilities for training tree ensembles on many cells, using NumPy blocks and histogram-based splits.

MLlib keeps several objects per cell and iterates over them for every level of every tree. Here the executors
cache the cells as arrays. Each pass is one Spark job that aggregates them by node, feature and bin, and only those
histograms are collected. The fitted trees are converted to MLlib models for persistence and feature importances.

The sums are exact, so a model does not depend on partitioning. Ties between splits go to the first feature.
"""

import json
import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsWriter

from spotrisk.models import cell_blocks
from spotrisk.models.binning import TrainingCells
from spotrisk.session import application_folder
from spotrisk.sources import folders

# Approximate maximum number of cells per task. Larger inputs are split into several tasks per core.
MOST_CELLS = 8_000_000

_TREE_CLASSES = {
    "GBTClassificationModel": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
    "RandomForestClassificationModel": "org.apache.spark.ml.classification.DecisionTreeClassificationModel",
}
_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass(frozen=True)
class Node:
    """A tree node: the ``weight`` of its rows, the weighted ``total`` of their targets, and its split, if any."""

    weight: float
    total: float
    gain: float = -1.0
    children: tuple[int, ...] = ()
    tested: int = -1
    threshold: float | None = None

    @property
    def mean(self) -> float:
        return self.total / self.weight

    def as_saved(
        self, prediction: float, impurity: float, impurity_stats: list[float]
    ) -> tuple:
        """Return the fields of MLlib's node record, excluding the id. ``rawCount`` is -1 (unknown)."""
        split = self.tested, [self.threshold] if self.children else [], -1
        return (
            prediction,
            impurity,
            impurity_stats,
            -1,
            self.gain,
            *(self.children or (-1, -1)),
            split,
        )


class GrowingTree:
    """A least-squares regression tree, built one split at a time from histograms.

    Histograms are indexed by class, statistic (row count first) and bin, with the features' bins concatenated.
    ``root_histogram`` covers all cells and features, and ``scales`` converts each class's statistics into a
    weight and a weighted target.
    """

    def __init__(
        self, root_histogram: np.ndarray, sizes: np.ndarray, scales: np.ndarray
    ):
        self.sizes, self.scales = sizes, scales
        self.nodes = [
            Node(*(root_histogram[..., : sizes[0]].sum(-1) * scales).sum(0).tolist())
        ]
        self.splits: cell_blocks.Splits = []
        self.paths: list[cell_blocks.Path] = [()]
        self._rows_by_input = np.split(root_histogram[:, 0].sum(0), sizes.cumsum()[:-1])

    def split(
        self, node_id: int, features: list[int], histogram: np.ndarray
    ) -> tuple[int, ...]:
        """Split a node on the best of ``features``. Return its child ids, fewer rows first, or () if there is no gain."""
        offsets = np.r_[0, self.sizes[features].cumsum()[:-1]]
        left = np.concatenate(
            [part.cumsum(-1) for part in np.split(histogram, offsets[1:], -1)], -1
        )
        child_stats = np.array([left, left[..., -1:] - left])
        weighted_stats = (child_stats * self.scales[..., None]).sum(1)
        gains = _split_gains(weighted_stats)
        best = gains.argmax()
        if not gains[best]:
            return ()
        feature_pos = offsets.searchsorted(best, "right") - 1
        feature = features[feature_pos]
        split_bin = int(best - offsets[feature_pos])
        empty_bins = int(
            np.flatnonzero(self._rows_by_input[feature][split_bin + 1 :])[0]
        )
        threshold = split_bin + (empty_bins + 1) / 2
        node = self.nodes[node_id]
        children = (len(self.nodes), len(self.nodes) + 1)
        self.nodes[node_id] = Node(
            node.weight, node.total, float(gains[best]), children, feature, threshold
        )
        self.nodes += [Node(*stats) for stats in weighted_stats[..., best].tolist()]
        self.splits.append((node_id, feature, split_bin))
        self.paths += [
            (*self.paths[node_id], (feature, split_bin, goes_right))
            for goes_right in (False, True)
        ]
        left_rows, right_rows = child_stats[:, :, 0, best].sum(1)
        return children if left_rows <= right_rows else children[::-1]


def bin_counts(cells: TrainingCells) -> np.ndarray:
    """Return the number of bins for each feature."""
    return np.array(cells.binning.sizes)


def blocks(cells: TrainingCells, min_cells_per_task: int) -> RDD:
    """Pack the cells into an RDD of blocks.

    Uses one partition per core, or fewer if tasks would otherwise fall well below ``min_cells_per_task``.
    """
    sizes = bin_counts(cells)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ([column.to_numpy() for column in batch.columns] for batch in batches)
        # Emit the smallest block first: a short final block would wait on TCP delayed ACK, adding 40 ms to every pass.
        for block in sorted(
            cell_blocks.pack_blocks(columns, sizes),
            key=lambda block: len(block["counts"]),
        ):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    cores = cells.keyed.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        math.ceil(cells.cells / min_cells_per_task),
        cores * math.ceil(cells.cells / MOST_CELLS / cores),
    )
    return (
        cells.placed(num_tasks)
        .mapInArrow(pack_partition, "block binary")
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def to_mllib_model(
    model_cls: type[Model],
    estimator: Estimator,
    cells: TrainingCells,
    trees: list[list[tuple]],
    weights: Sequence[float],
) -> Model:
    """Build an MLlib ensemble by writing ``trees`` in MLlib's persistence format and loading them back.

    Each tree is a list of :meth:`Node.as_saved` records.
    """
    spark = cells.keyed.sparkSession
    metadata = {
        "numFeatures": len(cells.binning.layout.names),
        "numClasses": 2,
        "numTrees": len(trees),
    }
    metadata["class"] = f"org.apache.spark.ml.classification.{model_cls.__name__}"
    tree_metadata = {
        "class": _TREE_CLASSES[model_cls.__name__],
        "uid": f"{estimator.uid}_tree",
        "timestamp": 0,
    }
    tree_metadata |= {
        "sparkVersion": spark.version,
        "paramMap": {},
        "defaultParamMap": {},
    }
    tree_rows = [
        (tree_id, json.dumps(tree_metadata), weight)
        for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, (i, *node))
        for tree_id, nodes in enumerate(trees)
        for i, node in enumerate(nodes)
    ]
    scratch = folders.Scratch(spark, application_folder(spark))
    try:
        DefaultParamsWriter.saveMetadata(estimator, scratch.path, spark, metadata)
        for name, rows, schema in (
            ("treesMetadata", tree_rows, _TREES_SCHEMA),
            ("data", node_rows, _NODES_SCHEMA),
        ):
            df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
            df.write.parquet(f"{scratch.path}/{name}")
        return model_cls.load(scratch.path)
    finally:
        scratch.release()


def _split_gains(child_stats: np.ndarray) -> np.ndarray:
    """Return each split's variance reduction, or 0 if a child is empty or the means differ only by rounding error."""
    (left_weight, left_total), (right_weight, right_total) = child_stats
    with np.errstate(invalid="ignore"):
        mean_diff = np.abs(left_total / left_weight - right_total / right_weight)
    return np.where(
        mean_diff > 1e-12,
        left_weight * right_weight * (mean_diff / (left_weight + right_weight)) ** 2,
        0,
    )
