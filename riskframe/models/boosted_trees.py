"""Additive ensemble of small trees over binned features, produced by both AdaBoost and gradient boosting."""

from dataclasses import dataclass

import numpy as np

from riskframe.models.base import CompactClassifier
from riskframe.models.binning import to_bins

MAX_LEAVES = 32

_ROWS_PER_BATCH = 2_048


def logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def find_leaf_indices(masks: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index of each row in each tree, as ``[tree, row]``.

    ``masks[tree, feature, bin]`` is a bitmask of the leaves reachable with that bin, so the bitwise AND over a row's
    bins leaves only its leaf's bit set (based on Lucchese et al., 2015). Threshold splits, categorical splits and
    missing values are all handled the same way.
    """
    masks_by_bin = np.ascontiguousarray(masks.transpose(1, 2, 0))
    leaves = np.empty((len(masks), bins.shape[1]), np.uint8)
    for start in range(0, bins.shape[1], _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        reachable_leaves = masks_by_bin[0].take(bins[0, rows], axis=0)
        for feature_masks, column in zip(masks_by_bin[1:], bins[1:, rows]):
            reachable_leaves &= feature_masks.take(column, axis=0)
        leaves[:, rows] = np.bitwise_count(reachable_leaves - 1).T
    return leaves


def sum_leaf_values(values: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    return sum(map(np.take, values, leaves), np.zeros(leaves.shape[1]))


@dataclass(eq=False)
class BoostedTrees(CompactClassifier):
    """Tree ensemble that models the log-odds of default as ``bias`` plus one leaf value from each tree."""

    edges: np.ndarray
    masks: np.ndarray
    values: np.ndarray
    bias: float

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        leaves = find_leaf_indices(self.masks, to_bins(matrix.T, self.edges))
        return logistic(self.bias + sum_leaf_values(self.values, leaves))
