"""Feature means and variances of the training data, for learners that require finite inputs."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from riskframe.models.blocks import Block, TrainingSet


class ColumnMoments(NamedTuple):
    """The count, mean and sum of squared deviations of each feature's finite values."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "ColumnMoments":
        is_finite = np.isfinite(block.values)
        values = fill_non_finite(block.values, 0)
        count = is_finite.sum(axis=1)
        mean = (is_finite * values).sum(axis=1) / np.maximum(count, 1)
        return cls(count, mean, (is_finite * (values - mean[:, None]) ** 2).sum(axis=1))

    def plus(self, other: "ColumnMoments") -> "ColumnMoments":
        """Merge two sets of moments with the parallel variance algorithm (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / np.maximum(count, 1)
        return ColumnMoments(
            count,
            self.mean + delta * weight,
            self.squares + other.squares + delta**2 * self.count * weight,
        )

    def deviation(self) -> np.ndarray:
        return np.sqrt(self.squares / np.maximum(self.count, 1))

    def pooled_variance(self) -> float:
        """Return the variance of the values of all features combined."""
        total = max(self.count.sum(), 1)
        return float(
            (
                self.squares
                + self.count * (self.mean - self.count @ self.mean / total) ** 2
            ).sum()
            / total
        )


def fill_non_finite(values: np.ndarray, fill_value: np.ndarray | float) -> np.ndarray:
    return np.where(np.isfinite(values), values, fill_value)


def column_moments(
    dataset: TrainingSet, held_out: Iterable[int | None]
) -> dict[int | None, ColumnMoments]:
    """For each held-out fold, compute the moments of the remaining rows. All folds share a single pass."""
    folds = list(held_out)

    def compute_block_moments(block: Block) -> Iterator[tuple[int, ColumnMoments]]:
        for i, fold in enumerate(folds if block.in_first_lane else ()):
            yield i, ColumnMoments.of(block.outside(fold))

    moments = dataset.gather(
        compute_block_moments, combine=ColumnMoments.plus, fit_of=None
    )
    return {fold: moments[i] for i, fold in enumerate(folds)}
