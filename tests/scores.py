"""A small boosting configuration for tests and a brute-force reference implementation of ROC AUC."""

from collections.abc import Iterable

import numpy as np

from spotrisk.models.classifier import Boosting

SMALL_LEARNER = Boosting(trees=6)


def pairwise_auc(predictions: Iterable[tuple[int, float]]) -> float | None:
    """Compute the ROC AUC of (is_spike, risk) rows by comparing every spike with every non-spike."""
    labels, risks = np.array(list(predictions), dtype=float).reshape(-1, 2).T
    margins = np.subtract.outer(risks[labels == 1], risks[labels == 0])
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None
