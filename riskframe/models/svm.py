"""A soft-margin kernel support vector machine that scales with the number of rows.

The kernel is approximated with a fixed number of landmark rows (Nyström; Williams and Seeger, 2001), while every
row contributes to the loss. The hinge loss is slightly smoothed so that Newton's method applies (Chapelle, 2007): a
fit takes about ten passes over the data, versus hundreds for Spark ML's ``LinearSVC``, and all fits in a
hyperparameter search share those passes.
"""

import logging
import math
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from riskframe.functions.draws import splitmix64
from riskframe.models.base import CompactClassifier, Fit, Learner
from riskframe.models.blocks import Block, TrainingSet
from riskframe.models.moments import ColumnMoments, column_moments, fill_non_finite

log = logging.getLogger(__name__)

KERNELS = ("linear", "poly", "rbf", "sigmoid")

# Approximate smoothing width of the hinge loss. It starts wide to approach the optimum in few steps.
_FIRST_SMOOTHING, _LAST_SMOOTHING = 2.0, 0.1
# Line search: each pass evaluates these fractions of the Newton step, in case the full step overshoots.
_STEP_LENGTHS = np.array([1, 1 / 2, 1 / 4, 1 / 16, 1 / 64, 0])
_TOLERANCE = 1e-5
_ROWS_PER_BATCH = 2_048


@dataclass(eq=False)
class KernelMachine(CompactClassifier):
    """A fitted SVM that predicts the signed margin ``kernel(row, landmarks) @ weights + bias``.

    Missing and infinite values are imputed with ``fill``.
    """

    kernel: str
    gamma: float
    coef0: float
    degree: int
    fill: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    gives_probability: ClassVar[bool] = False

    def similarities(
        self, rows: np.ndarray, inner_products: Callable = np.inner
    ) -> np.ndarray:
        """Compute the kernel matrix between ``rows`` and the landmarks."""
        rows = fill_non_finite(rows, self.fill)
        landmarks = self.landmarks
        if self.kernel == "rbf":
            rows = rows - self.fill
            landmarks = landmarks - self.fill
            exponent = inner_products(rows, 2 * self.gamma * landmarks)
            exponent -= self.gamma * (landmarks**2).sum(axis=1)
            exponent -= self.gamma * (rows**2).sum(axis=1, keepdims=True)
            return np.exp(np.minimum(exponent, 0, out=exponent), out=exponent)
        if self.kernel == "linear":
            return inner_products(rows, landmarks)
        inner = inner_products(rows, self.gamma * landmarks)
        inner += self.coef0
        if self.kernel == "sigmoid":
            return np.tanh(inner, out=inner)
        return math.prod([inner] * (self.degree - 1), start=inner)

    def inputs(self, columns: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and ``[input, row]`` design matrix for each batch of a ``[feature, row]`` array.

        The inputs are the kernel values followed by a constant 1 for the bias.
        """
        for batch_slice in _batch_slices(columns.shape[1]):
            similarities = self.similarities(columns[:, batch_slice].T)
            yield batch_slice, np.column_stack(
                [similarities, np.ones(len(similarities))]
            ).T

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        margins = np.empty(len(matrix))
        for batch_slice in _batch_slices(len(matrix)):
            similarities = self.similarities(
                np.ascontiguousarray(matrix[batch_slice]), _rowwise_inner_products
            )
            margins[batch_slice] = _rowwise_inner_products(
                similarities, self.weights[None]
            )[:, 0]
        return margins + self.bias


def _batch_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, n_rows, _ROWS_PER_BATCH)
    )


def _rowwise_inner_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute inner products that are identical for identical rows; matmul rounding depends on row position."""
    return np.einsum(
        "ik,jk->ij", np.ascontiguousarray(rows), np.ascontiguousarray(others)
    )


@dataclass(frozen=True)
class KernelSvm(Learner):
    """Hyperparameters of the support vector machine.

    Attributes:
        c: the penalty for a margin violation.
        gamma: a number, ``"auto"`` for 1/d with d features, or ``"scale"`` for 1/(d * variance of all values).
        coef0, degree: the offset of the ``poly`` and ``sigmoid`` kernels, and the degree of ``poly``.
    """

    c: float = 1.0
    kernel: str = "rbf"
    gamma: float | str = "scale"
    coef0: float = 0.0
    degree: int = 3
    balanced: bool = False
    n_landmarks: int = 128
    max_passes: int = 30
    seed: int = 1

    def __post_init__(self) -> None:
        if self.kernel not in KERNELS:
            raise ValueError(
                f"Unknown kernel {self.kernel!r}; expected one of {KERNELS}."
            )
        if isinstance(self.gamma, str) and self.gamma not in ("auto", "scale"):
            raise ValueError(
                f"gamma must be a number, 'auto' or 'scale', got {self.gamma!r}."
            )

    def essential(self) -> "KernelSvm":
        """Return a copy with ``gamma`` and ``coef0`` reset to their defaults where the kernel ignores them."""
        return replace(
            self,
            **{"linear": {"gamma": "scale", "coef0": 0.0}, "rbf": {"coef0": 0.0}}.get(
                self.kernel, {}
            ),
        )

    @classmethod
    def fit_together(
        cls, train: DataFrame, features: list[str], fits: Sequence[Fit]
    ) -> list[KernelMachine]:
        normalized_fits = [
            Fit(learner.essential(), held_out) for learner, held_out in fits
        ]
        unique_fits = list(dict.fromkeys(normalized_fits))
        models = dict(zip(unique_fits, cls._solve(train, features, unique_fits)))
        return [models[fit] for fit in normalized_fits]

    @staticmethod
    def _solve(
        train: DataFrame, features: list[str], fits: Sequence[Fit]
    ) -> list[KernelMachine]:
        with TrainingSet(train, features, fits) as training_set:
            problems = _build_problems(training_set, features, fits)
            broadcast_problems = train.sparkSession.sparkContext.broadcast(problems)
            sizes = [problem.basis.weights.shape[1] + 1 for problem in problems]
            steps = {
                i: _Step(np.zeros(size), np.zeros(size), _FIRST_SMOOTHING, 0)
                for i, size in enumerate(sizes)
            }
            solutions, seconds = {}, {}
            while steps:
                updates = training_set.gather(
                    partial(
                        _compute_block_losses, problems=broadcast_problems, steps=steps
                    ),
                    partial(_next_step, problems=broadcast_problems, steps=steps),
                    combine=_Loss.plus,
                    report_bytes=sum(
                        8 * fits[fit_id].learner.n_landmarks**2 for fit_id in steps
                    ),
                    fit_of=None,
                )
                solutions.update(
                    {fit_id: step.origin for fit_id, (step, _) in updates.items()}
                )
                seconds.update(
                    {
                        fit_id: float(step.seconds)
                        for fit_id, (step, _) in updates.items()
                    }
                )
                steps = {
                    fit_id: step
                    for fit_id, (step, has_converged) in updates.items()
                    if not has_converged
                }
                for fit_id in [
                    i
                    for i, step in steps.items()
                    if step.n_passes >= fits[i].learner.max_passes
                ]:
                    log.warning(
                        "%s has not converged; raise its max_passes.",
                        fits[fit_id].learner,
                    )
                    del steps[fit_id]
            broadcast_problems.destroy()
        models = [
            replace(
                problem.basis,
                weights=problem.basis.weights @ solutions[i][:-1],
                bias=float(solutions[i][-1]),
            )
            for i, problem in enumerate(problems)
        ]
        return [model.fitted_in(seconds[fit_id]) for fit_id, model in enumerate(models)]


class _Problem(NamedTuple):
    """One fit as a linear problem: the ``weights`` of ``basis`` map kernel values to orthonormal coordinates."""

    fit: Fit
    prices: np.ndarray
    basis: KernelMachine


class _Step(NamedTuple):
    """A candidate update (``move``) to the best coefficients so far (``origin``). The last coefficient is the bias."""

    origin: np.ndarray
    move: np.ndarray
    smoothing: float
    n_passes: int
    seconds: float = 0.0


class _Loss(NamedTuple):
    """The loss at each step length, and its derivatives with respect to the weights and bias at the full step."""

    along: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray
    seconds: float

    def plus(self, other: "_Loss") -> "_Loss":
        return _Loss(*map(np.add, self, other))


def _sample_landmarks(
    rows: TrainingSet, sample_specs: Sequence[tuple]
) -> dict[tuple, np.ndarray]:
    """Take a bottom-k hash sample for each ``(held_out, seed, size)``. Each block emits only its local bottom k."""
    max_size = max(size for _, _, size in sample_specs)

    def select_bottom_k(
        *candidates: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes, values = map(np.concatenate, zip(*candidates))
        indices = np.argsort(hashes)[:max_size]
        return hashes[indices], values[indices]

    def sample_block(block: Block) -> Iterator[tuple]:
        for spec_id, (held_out, seed, _) in enumerate(
            sample_specs if block.in_first_lane else ()
        ):
            train_block = block.outside(held_out)
            yield spec_id, select_bottom_k(
                (splitmix64(train_block.key, seed), train_block.values.T)
            )

    samples = rows.gather(sample_block, combine=select_bottom_k, fit_of=None)
    return {
        spec: samples[spec_id][1][: spec[2]]
        for spec_id, spec in enumerate(sample_specs)
    }


def _gamma(learner: KernelSvm, moments: ColumnMoments) -> float:
    if not isinstance(learner.gamma, str):
        return learner.gamma
    variance = moments.pooled_variance() if learner.gamma == "scale" else 1.0
    return 1 / (len(moments.mean) * (variance or 1.0))


def _build_problems(
    rows: TrainingSet, features: list[str], fits: Sequence[Fit]
) -> list[_Problem]:
    moments = column_moments(rows, {fit.held_out for fit in fits})
    sample_specs = [
        (held_out, learner.seed, learner.n_landmarks) for learner, held_out in fits
    ]
    samples = _sample_landmarks(rows, list(dict.fromkeys(sample_specs)))
    problems = []
    for fit, spec in zip(fits, sample_specs):
        learner, fold_moments = fit.learner, moments[fit.held_out]
        kernel_params = (
            learner.kernel,
            _gamma(learner, fold_moments),
            learner.coef0,
            learner.degree,
        )
        # The linear kernel is exact with the standard basis vectors as landmarks.
        landmarks = (
            np.eye(len(features))
            if learner.kernel == "linear"
            else fill_non_finite(samples[spec], fold_moments.mean)
        )
        model = KernelMachine(
            features, *kernel_params, fold_moments.mean, landmarks, np.empty(0)
        )
        # Drop negative and near-zero eigenvalues, which also makes the sigmoid kernel positive semidefinite.
        eigenvalues, eigenvectors = np.linalg.eigh(model.similarities(model.landmarks))
        is_positive = eigenvalues > 1e-9 * np.abs(eigenvalues).max(initial=0)
        basis = replace(
            model,
            weights=eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive]),
        )
        problems.append(
            _Problem(
                fit,
                learner.c * rows.classes.weights(fit.held_out, learner.balanced),
                basis,
            )
        )
    return problems


def _with_bias(basis: KernelMachine) -> np.ndarray:
    """Return the matrix that maps coordinates to weights, augmented with a row and column for the bias."""
    augmented = np.pad(basis.weights, (0, 1))
    augmented[-1, -1] = 1
    return augmented


def _compute_block_losses(
    block: Block, problems: Broadcast, steps: dict[int, _Step]
) -> Iterator[tuple[int, _Loss]]:
    """Yield each active fit's loss on ``block``. Fits that differ only in their penalties share a kernel matrix."""
    by_fold = defaultdict(lambda: defaultdict(list))
    for fit_id in sorted(steps.keys() & set(block.fits)):
        learner, held_out = problems.value[fit_id].fit
        by_fold[held_out][replace(learner, c=1.0, balanced=False)].append(fit_id)
    for held_out, by_kernel in by_fold.items():
        train_block = block.outside(held_out)
        for fit_ids in by_kernel.values():
            yield from zip(
                fit_ids,
                _compute_shared_basis_losses(
                    train_block,
                    [problems.value[i] for i in fit_ids],
                    [steps[i] for i in fit_ids],
                ),
            )


def _compute_shared_basis_losses(
    block: Block, problems: list[_Problem], steps: list[_Step]
) -> list[_Loss]:
    """Compute the loss for each of ``problems``, which must share the same basis."""
    start_time = time.perf_counter()
    basis = problems[0].basis
    n_inputs = len(problems[0].basis.landmarks) + 1
    candidate_weights = [
        _with_bias(basis) @ (step.origin[:, None] + step.move[:, None] * _STEP_LENGTHS)
        for step in steps
    ]
    accumulators = [
        (
            np.zeros(len(_STEP_LENGTHS)),
            np.zeros(n_inputs),
            np.zeros((n_inputs, n_inputs)),
        )
        for _ in steps
    ]
    for batch_slice, input_columns in basis.inputs(block.values):
        sign = 2.0 * block.target[batch_slice] - 1
        inputs = input_columns.T
        scaled = np.empty_like(inputs) if len(steps) > 1 else inputs
        for problem, step, weights, (losses, gradient, hessian) in zip(
            problems, steps, candidate_weights, accumulators
        ):
            cost = problem.prices[block.target[batch_slice]]
            violation = 1 - sign[:, None] * (inputs @ weights)
            smooth_abs = np.sqrt(violation**2 + step.smoothing**2)
            hinge = (violation + smooth_abs) / 2
            losses += cost @ hinge
            gradient -= (cost * sign * hinge[:, 0] / smooth_abs[:, 0]) @ inputs
            np.multiply(
                inputs,
                (
                    step.smoothing
                    / smooth_abs[:, 0]
                    * np.sqrt(cost / (2 * smooth_abs[:, 0]))
                )[:, None],
                out=scaled,
            )
            hessian += scaled.T @ scaled
    return [
        _Loss(*acc, (time.perf_counter() - start_time) / len(accumulators))
        for acc in accumulators
    ]


def _next_step(
    number: int, loss: _Loss, problems: Broadcast, steps: dict[int, _Step]
) -> tuple[_Step, bool]:
    """Accept the candidate step and compute the next Newton step, or backtrack. Return ``(step, has_converged)``."""
    basis = problems.value[number].basis
    step = steps[number]
    step = step._replace(
        n_passes=step.n_passes + 1, seconds=step.seconds + loss.seconds
    )
    candidates = step.origin[:, None] + step.move[:, None] * _STEP_LENGTHS
    objective = loss.along + (candidates[:-1] ** 2).sum(axis=0) / 2
    if objective[0] > objective[-1] * (1 + _TOLERANCE):
        return (
            step._replace(move=step.move * _STEP_LENGTHS[1 + objective[1:-1].argmin()]),
            False,
        )

    to_weights = _with_bias(basis)
    coefficients = candidates[:, 0]
    penalty = np.append(np.ones(len(coefficients) - 1), 1e-9)
    gradient = to_weights.T @ loss.gradient + penalty * coefficients
    newton_step = -np.linalg.solve(
        to_weights.T @ loss.hessian @ to_weights + np.diag(penalty), gradient
    )
    has_converged = (
        step.smoothing == _LAST_SMOOTHING
        and -(gradient @ newton_step) <= _TOLERANCE * objective[0]
    )
    smoothing = (
        max(step.smoothing / 2.5, _LAST_SMOOTHING)
        if step.move.any() or not newton_step.any()
        else step.smoothing
    )
    return _Step(
        coefficients, newton_step, smoothing, step.n_passes, step.seconds
    ), bool(has_converged)
