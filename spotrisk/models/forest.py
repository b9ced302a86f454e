"""Random forest training on packed cells, matching the splits and leaves of MLlib's ``RandomForestClassifier``.

Each split considers as many features as in MLlib, but NumPy samples them, so the same seed selects different subsets.
"""

import math
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from spotrisk.models import cell_blocks, packed
from spotrisk.models.binning import TrainingCells
from spotrisk.models.cell_blocks import Path
from spotrisk.models.packed import GrowingTree, Node

# Each pass is shared by all trees, so even a partition this small justifies the task overhead.
FEWEST_CELLS = 50_000


def fit_packed(
    cells: TrainingCells, estimator: RandomForestClassifier
) -> RandomForestClassificationModel:
    """Fit a forest with the ``estimator``'s tree count, depth and seed. Every tree is trained on all ``cells``.

    Nodes shared by several trees are aggregated once. Only the smaller sibling's histogram is computed; the larger
    one's is derived by subtracting it from the parent's.
    """
    sizes = packed.bin_counts(cells)
    num_trees = estimator.getNumTrees()
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    features_per_split = (
        math.ceil(math.sqrt(len(sizes))) if num_trees > 1 else len(sizes)
    )
    # The variance of 0/1 targets is half their Gini impurity, so both criteria choose the same splits.
    scales = np.array([[1, 0], [cells.spike_weight, cells.spike_weight]])
    bins_by_feature = np.split(np.arange(sizes.sum()), sizes.cumsum()[:-1])

    def split_node(
        tree: GrowingTree, node: int, histograms: dict[Path, np.ndarray]
    ) -> tuple[int, ...]:
        features = sorted(
            rng.choice(len(sizes), features_per_split, replace=False).tolist()
        )
        bins = np.concatenate([bins_by_feature[feature] for feature in features])
        return tree.split(node, features, histograms[tree.paths[node]].take(bins, -1))

    blocks = packed.blocks(cells, FEWEST_CELLS).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        histograms = _sum_level(blocks, sizes, [()])
        trees = [GrowingTree(histograms[()], sizes, scales) for _ in range(num_trees)]
        level = [(tree, 0) for tree in trees]
        for remaining_depth in reversed(range(estimator.getMaxDepth())):
            child_pairs = [
                (tree, pair)
                for tree, node in level
                if (pair := split_node(tree, node, histograms))
            ]
            if not (child_pairs and remaining_depth):
                break
            level = [(tree, child) for tree, pair in child_pairs for child in pair]
            siblings = {
                tree.paths[smaller]: tree.paths[larger]
                for tree, (smaller, larger) in child_pairs
            }
            computed = _sum_level(blocks, sizes, sorted(siblings))
            histograms = computed | {
                siblings[path]: histograms[path[:-1]] - hist
                for path, hist in computed.items()
            }
    finally:
        blocks.unpersist()
    serialized = [
        [_serialize_node(node) for node in _prune_nodes(tree.nodes)] for tree in trees
    ]
    return packed.to_mllib_model(
        RandomForestClassificationModel, estimator, cells, serialized, [1.0] * num_trees
    )


def _sum_level(
    blocks: RDD, sizes: np.ndarray, paths: list[Path]
) -> dict[Path, np.ndarray]:
    """Aggregate a histogram per path, shaped for :class:`GrowingTree`, with row count as the only statistic."""
    partition_histograms = blocks.mapPartitions(
        partial(cell_blocks.rows_by_bin, sizes=sizes, paths=paths)
    )
    return {
        paths[index]: hist[:, None]
        for index, hist in partition_histograms.reduceByKey(np.add).collect()
    }


def _prune_nodes(nodes: list[Node]) -> list[Node]:
    """Merge sibling leaves that predict the same class, working bottom-up."""
    nodes = list(nodes)
    for index, node in reversed(list(enumerate(nodes))):
        children = [nodes[child] for child in node.children]
        if (
            not any(child.children for child in children)
            and len({child.mean > 0.5 for child in children}) == 1
        ):
            nodes[index] = Node(node.weight, node.total)
    return nodes


def _serialize_node(node: Node) -> tuple:
    non_spike_weight = max(node.weight - node.total, 0.0)
    return node.as_saved(
        float(node.mean > 0.5),
        2 * node.mean * (1 - node.mean),
        [non_spike_weight, node.total],
    )
