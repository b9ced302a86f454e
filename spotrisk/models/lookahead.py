"""Predict which nodes a boosted tree will need next, based on the splits of earlier trees.

Each pass speculatively computes histograms for these nodes alongside the required ones. A correct prediction saves a
pass. Every split is still chosen from histograms over all cells, so the fitted model is unchanged.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable

from spotrisk.models.cell_blocks import Path

# Each new split of a node multiplies the weights of its earlier splits by this factor.
DECAY_FACTOR = 0.8
# Total prior weight of the splits not yet observed at a node.
UNSEEN_PRIOR = 0.7
# Below this probability of being needed, even an empty node is not worth aggregating.
MIN_PROBABILITY = 0.05
# Break-even point: aggregating this many cells per task takes as long as the pass a correct prediction saves.
CELLS_PER_PASS = 1_000_000


class SplitPredictor:
    """Predicts splits from each node's history. The more cells per task, the higher the probability required."""

    def __init__(self, cells_per_task: float):
        self._cost = cells_per_task / CELLS_PER_PASS
        self._steps: dict[frozenset, dict[tuple, tuple[float, float]]] = defaultdict(
            dict
        )

    def record(self, smaller_child: Path, row_fraction: float) -> None:
        """Record a split, identified by its ``smaller_child``, which holds ``row_fraction`` of all rows."""
        history = self._steps[_node_bounds(smaller_child[:-1])]
        history |= {
            condition: (DECAY_FACTOR * weight, fraction)
            for condition, (weight, fraction) in history.items()
        }
        weight, _ = history.get(smaller_child[-1], (0, row_fraction))
        history[smaller_child[-1]] = weight + 1, row_fraction

    def likely_below(self, paths: Iterable[Path], limit: int) -> list[Path]:
        """Return the smaller children of up to ``limit`` likely splits at or below ``paths``, parents first."""
        predicted, candidates = [], []

        def push_candidates(path: Path, path_prob: float) -> None:
            history = self._steps.get(_node_bounds(path), {})
            total_weight = UNSEEN_PRIOR + sum(weight for weight, _ in history.values())
            for condition, (weight, row_fraction) in history.items():
                if (
                    prob := path_prob * weight / total_weight
                ) > MIN_PROBABILITY + row_fraction * self._cost:
                    heapq.heappush(candidates, (-prob, (*path, condition)))

        for path in paths:
            push_candidates(path, 1)
        while candidates and len(predicted) < limit:
            neg_prob, path = heapq.heappop(candidates)
            predicted.append(path)
            push_candidates(path, -neg_prob)
            push_candidates(sibling_path(path), -neg_prob)
        return predicted


def sibling_path(path: Path) -> Path:
    feature, threshold, goes_right = path[-1]
    return *path[:-1], (feature, threshold, not goes_right)


def _node_bounds(path: Path) -> frozenset:
    """Return a node's depth and tightest feature bounds, as a key that is independent of split order."""
    bounds = {
        (feature, goes_right): threshold for feature, threshold, goes_right in path
    }
    return frozenset([len(path), *bounds.items()])
