"""Real AdaBoost on decision stumps (Friedman, Hastie and Tibshirani, 2000), which Spark ML does not provide.

The sum of the stumps is a small lookup table indexed by ``[feature, bin]``. Each block recomputes its sample weights
from that table, so fitting a stump takes a single pass and the weights are never stored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskframe.models.base import Fit, Learner
from riskframe.models.blocks import Block, TrainingSet
from riskframe.models.boosted_trees import BoostedTrees

_EPSILON = 1e-12


class _Stump(NamedTuple):
    feature: int
    goes_right: np.ndarray
    log_odds: np.ndarray
    is_last: bool


@dataclass(frozen=True)
class AdaBoost(Learner):
    """AdaBoost hyperparameters. Training stops before ``n_stumps`` only if a stump is perfect or no better than chance.

    Training is deterministic, so ``seed`` has no effect. It exists because a study sets it on all its learners.
    """

    n_stumps: int = 50
    learning_rate: float = 1.0
    max_bins: int = 255
    seed: int = 1

    @classmethod
    def fit_together(
        cls, train: DataFrame, features: list[str], fits: Sequence[Fit]
    ) -> list[BoostedTrees]:
        ensembles: list[list[_Stump]] = [[] for _ in fits]
        with TrainingSet(
            train, features, fits, min(fit.learner.max_bins for fit in fits)
        ) as dataset:
            edges = dataset.edges
            tables = {
                fit_idx: np.zeros((len(features), edges.shape[1] + 1))
                for fit_idx in range(len(fits))
            }
            while tables:
                mapper = partial(_compute_weight_histograms, fits=fits, tables=tables)
                best_stumps = dataset.gather(
                    mapper,
                    _find_best_stump,
                    report_bytes=2 * sum(t.nbytes for t in tables.values()),
                )
                for fit_idx, stump in best_stumps.items():
                    learner = fits[fit_idx].learner
                    stump = stump._replace(
                        log_odds=learner.learning_rate * stump.log_odds
                    )
                    ensembles[fit_idx].append(stump)
                    tables[fit_idx][stump.feature] += stump.log_odds.take(
                        stump.goes_right
                    )
                    if stump.is_last or len(ensembles[fit_idx]) >= learner.n_stumps:
                        del tables[fit_idx]
        return [
            _as_trees(features, edges, stumps).fitted_in(dataset.seconds(i))
            for i, stumps in enumerate(ensembles)
        ]


def _compute_weight_histograms(
    block: Block, fits: Sequence[Fit], tables: dict[int, np.ndarray]
) -> Iterator[tuple]:
    """Yield a ``[feature, bin, class]`` histogram of the current sample weights for each active model."""
    for fit_idx in sorted(tables.keys() & set(block.fits)):
        rows, table = block.outside(fits[fit_idx].held_out), tables[fit_idx]
        weight = np.exp((0.5 - rows.target) * sum(map(np.take, table, rows.values)))
        sums = [
            np.bincount(
                2 * bins.astype(np.intp) + rows.target, weight, 2 * table.shape[1]
            )
            for bins in rows.values
        ]
        yield fit_idx, np.reshape(sums, (*table.shape, 2))


def _find_best_stump(_: int, weights: np.ndarray) -> _Stump:
    """Find the split with the lowest weighted Gini impurity, sending missing values to the side that minimizes it."""
    weights = weights / weights[0].sum()
    non_missing_left = np.cumsum(weights[:, :-1], axis=1)
    left = np.stack([non_missing_left, non_missing_left + weights[:, -1:]])
    class_totals = weights[0].sum(axis=0)
    # Smooth both sides with the class totals to keep the odds finite and give an empty side the overall odds.
    child_weights = np.maximum([left, class_totals - left], 0) + _EPSILON * (
        class_totals + _EPSILON
    )
    impurity = (child_weights.prod(axis=-1) / child_weights.sum(axis=-1)).sum(axis=0)
    missing_go_left, feature, split_bin = best = np.unravel_index(
        impurity.argmin(), impurity.shape
    )
    neg_weight, pos_weight = child_weights[:, missing_go_left, feature, split_bin].T
    goes_right = np.append(
        np.arange(non_missing_left.shape[1]) > split_bin, not missing_go_left
    )
    is_perfect = impurity[best] < 4 * _EPSILON
    is_uninformative = impurity[best] > 0.25 - _EPSILON
    return _Stump(
        int(feature),
        goes_right,
        np.log(pos_weight / neg_weight),
        bool(is_perfect or is_uninformative),
    )


def _as_trees(
    features: list[str], edges: np.ndarray, stumps: Sequence[_Stump]
) -> BoostedTrees:
    masks = np.full((len(stumps), len(features), edges.shape[1] + 1), 0b11, np.uint8)
    for tree_masks, stump in zip(masks, stumps):
        tree_masks[stump.feature] = np.where(stump.goes_right, 0b10, 0b01)
    return BoostedTrees(
        features, edges, masks, np.array([stump.log_odds for stump in stumps]), 0.0
    )
