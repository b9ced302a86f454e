"""Gradient-boosted trees on packed cells, matching the loss, splits and outputs of MLlib's ``GBTClassifier``."""

import math
import pickle
import zlib
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier

from spotrisk.models import cell_blocks, packed
from spotrisk.models.binning import TrainingCells
from spotrisk.models.cell_blocks import Path, Tree
from spotrisk.models.lookahead import SplitPredictor, sibling_path
from spotrisk.models.packed import GrowingTree, Node

# Launching a task costs about as much as aggregating this many cells.
FEWEST_CELLS = 200_000
# Intervals, in trees, for updating the cached margins and for checkpointing them to truncate their lineage.
CACHE_EVERY, CHECKPOINT_EVERY = 5, 50
# Above this many cells per task, reapplying recent trees in every pass costs more than updating the cache per tree.
MANY_CELLS = 100_000
# A pass that needs fewer nodes than this also prefetches nodes that are likely to be needed.
NODES_PER_PASS = 12


class _PickledOnce:
    """A task function with a cached pickle. It ships with every job, and re-pickling would delay each short pass."""

    def __init__(self, function: Callable):
        self._function = function

    def __call__(self, *args, **kwargs):
        return self._function(*args, **kwargs)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)

    @cached_property
    def _pickled(self) -> bytes:
        return cloudpickle.dumps(self._function)


_advance = _PickledOnce(cell_blocks.advance)
_histograms = _PickledOnce(cell_blocks.zipped_histograms)


def fit_packed(
    cells: TrainingCells, estimator: GBTClassifier
) -> GBTClassificationModel:
    """Fit a model on all ``cells`` using the ``estimator``'s tree count, maximum depth and step size."""
    sizes = packed.bin_counts(cells)
    # Use the finest fixed-point scale at which a double still represents the sum over all rows exactly.
    units = 2.0 ** (53 - cells.rows.bit_length())
    tree_weights = [1.0, *[estimator.getStepSize()] * (estimator.getMaxIter() - 1)]
    cached_rdds = [
        packed.blocks(cells, FEWEST_CELLS).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    ]
    cached_rdds[0].checkpoint()
    cells_per_task = cells.cells / cached_rdds[0].getNumPartitions()
    cache_interval = 1 if cells_per_task > MANY_CELLS else CACHE_EVERY
    serialized_trees = []
    recent = []
    lookahead = SplitPredictor(cells_per_task)
    try:
        for weight in tree_weights:
            if len(recent) == cache_interval:
                updated_blocks = cached_rdds[-1].map(partial(_advance, trees=recent))
                cached_rdds.append(
                    updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                recent = []
                if len(serialized_trees) % CHECKPOINT_EVERY == 0:
                    updated_blocks.checkpoint()
            # The first tree fits the labels -1 and 1 (twice the residual at p = 0.5); later trees fit the loss gradient.
            target_scale = (4 if serialized_trees else 2) / units
            scales = np.array(
                [
                    [1, -target_scale],
                    [cells.spike_weight, cells.spike_weight * target_scale],
                ]
            )
            sum_level = partial(_sum_level, cached_rdds[-1], sizes, recent, units)
            tree = _grow(sum_level, sizes, scales, estimator.getMaxDepth(), lookahead)
            serialized_trees.append([_serialize_node(node) for node in tree.nodes])
            recent.append(
                (tree.splits, weight * np.array([node.mean for node in tree.nodes]))
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return packed.to_mllib_model(
        GBTClassificationModel, estimator, cells, serialized_trees, tree_weights
    )


def _sum_level(
    blocks: RDD, sizes: np.ndarray, recent: list[Tree], units: float, paths: list[Path]
) -> np.ndarray:
    """Sum histograms over all cells, indexed by path, class, statistic (count, residual) and flattened feature bin."""
    compressed = blocks.mapPartitionsWithIndex(
        partial(_histograms, sizes, recent, paths, units)
    )
    return sum(
        np.frombuffer(zlib.decompress(blob)) for blob in compressed.collect()
    ).reshape(len(paths), 2, 2, -1)


def _grow(
    sum_level: Callable[[list[Path]], np.ndarray],
    sizes: np.ndarray,
    scales: np.ndarray,
    depth: int,
    lookahead: SplitPredictor,
) -> GrowingTree:
    """Grow one tree with histogram subtraction: aggregate the smaller sibling and derive the other from the parent."""
    histograms = {}

    def run_pass(required: list[Path]) -> None:
        with_siblings = [*required, *(sibling_path(path) for path in required if path)]
        paths = sorted(
            required
            + lookahead.likely_below(with_siblings, NODES_PER_PASS - len(required))
        )
        histograms.update(zip(paths, sum_level(paths)))
        for path in sorted(filter(None, paths), key=len):
            histograms[sibling_path(path)] = histograms[path[:-1]] - histograms[path]

    run_pass([()])
    tree = GrowingTree(histograms[()], sizes, scales)
    feature_indices = list(range(len(sizes)))
    ready, pending, aggregated_paths = [0] if depth else [], [], []
    while ready:
        node = ready.pop(0)
        children = tree.split(node, feature_indices, histograms[tree.paths[node]])
        if children and len(smaller_path := tree.paths[children[0]]) < depth:
            aggregated_paths.append(smaller_path)
            (ready if smaller_path in histograms else pending).extend(children)
        if pending and not ready:
            run_pass([tree.paths[node] for node in pending[::2]])
            ready, pending = pending, []
    for path in aggregated_paths:
        lookahead.record(
            path, histograms[path][:, 0].sum() / histograms[()][:, 0].sum()
        )
    return tree


def _serialize_node(node: Node) -> tuple:
    """Serialize a node with NaN for its variance and sum of squared targets, which no split, score or importance uses."""
    return node.as_saved(node.mean, math.nan, [node.weight, node.total, math.nan])
