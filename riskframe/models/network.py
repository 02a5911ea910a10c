"""Distributed log loss of a sigmoid multilayer perceptron, minimised with L-BFGS (Nocedal and Wright, 2006).

Weights use the layout of Spark ML's perceptron, which handles initialization, persistence and inference. Only the
training passes run here, using NumPy's matrix routines, which are several times faster than the JVM's.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.models.blocks import BLOCK_ROWS, Blocks
from riskframe.tasks import (
    Batches,
    coalesce_batches,
    map_batches,
    serialize_payload,
    to_matrix,
)

# As in Spark ML, training loss is averaged over stacks of this many rows. A partition's last stack may be shorter.
STACK_ROWS = 128

_ROWS_PER_BATCH = 256
_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_TRIALS = 10
_MAX_LOSS = -np.log(1e-15)


class _RowBlock(NamedTuple):
    inputs: np.ndarray
    label: np.ndarray
    weight: float
    held_back: bool


def _pack_blocks(batches: Batches) -> Batches:
    def serialize_block(
        rows: pa.Table, stack_size: int, held_back: bool = False
    ) -> Batches:
        if len(rows):
            yield serialize_payload(
                _RowBlock(
                    to_matrix(rows["inputs"]),
                    rows["label"].to_numpy(),
                    1 / stack_size,
                    held_back,
                )
            )

    remainder = []
    for table in coalesce_batches(batches, BLOCK_ROWS):
        is_validation = table["held_back"].to_numpy()
        train_rows = pa.concat_tables([*remainder, table.filter(~is_validation)])
        n_stacked = len(train_rows) - len(train_rows) % STACK_ROWS
        yield from serialize_block(table.filter(is_validation), 1, held_back=True)
        yield from serialize_block(train_rows[:n_stacked], STACK_ROWS)
        remainder = [train_rows[n_stacked:]]
    for rows in remainder:
        yield from serialize_block(rows, len(rows))


def _layer_weights(weights: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Return an ``[input, unit]`` view of ``weights`` for each layer, with the biases in the last row."""
    ends = np.cumsum(
        [(n_inputs + 1) * n_units for n_inputs, n_units in pairwise(sizes)]
    )
    return [
        layer.reshape(-1, n_units)
        for layer, n_units in zip(np.split(weights, ends[:-1]), sizes[1:])
    ]


def _compute_loss_and_gradient(
    rows: _RowBlock, weights: np.ndarray, sizes: Sequence[int], held_back: bool
) -> Iterator[tuple]:
    """Yield the block's total weight, weighted loss and weighted gradient as one vector under key 0."""
    if rows.held_back != held_back:
        return
    sums = np.zeros(2 + len(weights))
    layers = _layer_weights(weights, sizes)
    gradients = _layer_weights(sums[2:], sizes)
    negated_layers = [-layer for layer in layers[:-1]]
    for start in range(0, len(rows.label), _ROWS_PER_BATCH):
        activations = [rows.inputs[start : start + _ROWS_PER_BATCH]]
        label = rows.label[start : start + _ROWS_PER_BATCH]
        for layer in negated_layers:
            activation = activations[-1] @ layer[:-1]
            activation += layer[-1]
            with np.errstate(over="ignore"):
                np.exp(activation, out=activation)
            activation += 1
            activations.append(np.reciprocal(activation, out=activation))
        margin = (activations[-1] @ layers[-1][:-1] + layers[-1][-1]) @ [-1.0, 1.0]
        losses = np.logaddexp(0, margin * (1 - 2 * label))
        sums[:2] += (
            len(label),
            (np.minimum(losses, _MAX_LOSS) if held_back else losses).sum(),
        )
        if held_back:
            continue
        error = np.outer(0.5 + 0.5 * np.tanh(0.5 * margin) - label, [-1.0, 1.0])
        for layer, gradient in zip(reversed(layers), reversed(gradients)):
            activation = activations.pop()
            gradient[:-1] += activation.T @ error
            gradient[-1] += np.ones(len(error)) @ error
            if activations:
                error = error @ layer[:-1].T
                error *= activation
                error *= np.subtract(1, activation, out=activation)
    yield 0, rows.weight * sums


class Point(NamedTuple):
    """A weight vector with its training loss and gradient."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray


class NetworkRows(Blocks):
    """Blocks of ``(inputs, label, held_back)`` rows for a network with the given layer ``sizes``."""

    def __init__(self, rows: DataFrame, sizes: Sequence[int]):
        super().__init__(map_batches(rows, _pack_blocks, "content binary"))
        self.sizes = sizes

    def _means(self, weights: np.ndarray, held_back: bool) -> np.ndarray | None:
        map_fn = partial(
            _compute_loss_and_gradient,
            weights=weights,
            sizes=self.sizes,
            held_back=held_back,
        )
        sums = self.gather(map_fn, report_bytes=weights.nbytes, fit_of=None).get(0)
        return None if sums is None else sums[1:] / sums[0]

    def at(self, weights: np.ndarray) -> Point:
        """Compute the training loss and gradient in one pass. Both are zero if there are no training rows."""
        means = self._means(weights, held_back=False)
        return (
            Point(weights, 0.0, 0 * weights)
            if means is None
            else Point(weights, means[0], means[1:])
        )

    def held_back_loss(self, weights: np.ndarray) -> float | None:
        means = self._means(weights, held_back=True)
        return None if means is None else float(means[0])


def minimise(
    objective: Callable[[np.ndarray], Point], start: Point, max_iter: int
) -> Point:
    """Run up to ``max_iter`` L-BFGS iterations. A failed line search is retried with steepest descent."""
    point, history, n_iter = start, [], 0
    while n_iter < max_iter and np.linalg.norm(point.gradient) > max(
        _TOLERANCE * point.loss, 1e-8
    ):
        direction = _lbfgs_direction(point.gradient, history)
        updated = _line_search(
            objective,
            point,
            direction,
            1.0 if n_iter else 1 / np.linalg.norm(direction),
        )
        if updated is None:
            if not history:
                break
            history = []
            continue
        history = [
            (updated.weights - point.weights, updated.gradient - point.gradient),
            *history,
        ][:_LBFGS_HISTORY_SIZE]
        point, n_iter = updated, n_iter + 1
        if start.loss - point.loss <= _TOLERANCE * start.loss:
            break
    return point


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over weight and gradient deltas ``(s, y)``, newest first."""
    direction, alphas = -gradient, []
    for s, y in history:
        alphas.append(s @ direction / (s @ y))
        direction -= alphas[-1] * y
    for s, y in history[:1]:
        direction *= s @ y / (y @ y)
    for (s, y), alpha in zip(reversed(history), reversed(alphas)):
        direction += (alpha - y @ direction / (s @ y)) * s
    return direction


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float


def _line_search(
    objective: Callable[[np.ndarray], Point],
    start: Point,
    direction: np.ndarray,
    step: float,
) -> Point | None:
    """Return a point along ``direction`` that satisfies the strong Wolfe conditions, or None if the search fails."""
    initial = best = _LineSearchTrial(0.0, start.loss, start.gradient @ direction)
    bracket_end = None
    trials_left = _MAX_LINE_SEARCH_TRIALS
    while trials_left:
        point = objective(start.weights + step * direction)
        trial = _LineSearchTrial(step, point.loss, point.gradient @ direction)
        was_unbracketed = bracket_end is None
        if (
            not trial.loss <= initial.loss + 1e-4 * step * initial.slope
            or trial.loss >= best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= 0.9 * abs(initial.slope):
            return point
        else:
            overshot = (
                trial.slope
                * (1 if was_unbracketed else bracket_end.length - best.length)
                >= 0
            )
            best, bracket_end = trial, best if overshot else bracket_end
        trials_left = (
            _MAX_LINE_SEARCH_TRIALS
            if was_unbracketed and bracket_end
            else trials_left - 1
        )
        step = (
            _cubic_minimum(*sorted([best, bracket_end])) if bracket_end else 1.5 * step
        )
    return None


def _cubic_minimum(lower: _LineSearchTrial, upper: _LineSearchTrial) -> float:
    width = upper.length - lower.length
    d1 = lower.slope + upper.slope - 3 * (upper.loss - lower.loss) / width
    d2 = np.sqrt(max(d1**2 - lower.slope * upper.slope, 0))
    return upper.length - width * np.clip(
        (upper.slope + d2 - d1) / (upper.slope - lower.slope + 2 * d2), 0.1, 0.9
    )
