"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised across sequences.

Sequences are concatenated into one matrix with a row per item, and ``lengths`` holds the length of each sequence.
"""

from dataclasses import dataclass

import numpy as np

from riskframe.llm.text import positions_in_runs
from riskframe.llm.training import minimize


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Group the row indices of all sequences by timestep, skipping the first timestep."""
    timesteps = positions_in_runs(lengths)
    return np.split(
        np.argsort(timesteps, kind="stable"), np.cumsum(np.bincount(timesteps))[:-1]
    )[1:]


def _sequence_endpoints(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last row index of each non-empty sequence."""
    ends = np.cumsum(lengths)[lengths > 0]
    return ends - lengths[lengths > 0], ends - 1


def _softmax(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))


@dataclass(frozen=True)
class LinearChainCrf:
    """CRF that scores a label sequence by summing ``emissions[feature, label]`` and ``transitions[label, next label]``.

    Label 0 is the implicit start and end state, so the first and last items are scored like any other.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        n_labels: int,
        l2: float,
    ) -> "LinearChainCrf":
        """Maximise the log likelihood of ``labels`` with an L2 penalty of ``l2 * ||weights||^2 / 2``."""

        def build_model(weights: np.ndarray) -> LinearChainCrf:
            return cls(*np.split(weights.reshape(-1, n_labels), [features.shape[1]]))

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(weights).log_loss(features, labels, lengths)
            return loss + l2 * (weights @ weights) / 2, gradient.ravel() + l2 * weights

        return build_model(
            minimize(
                objective,
                np.zeros((features.shape[1] + n_labels) * n_labels),
                tolerance=1e-4,
            )
        )

    def _scores(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        scores, (first, last) = features @ self.emissions, _sequence_endpoints(lengths)
        scores[first] += self.transitions[0]
        scores[last] += self.transitions[:, 0]
        return scores

    def log_loss(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood of ``labels`` and its gradient (emission rows, then transition rows)."""
        scores = self._scores(features, lengths)
        steps = _indices_by_timestep(lengths)
        n_labels = len(self.transitions)
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for indices in steps:
            forward[indices] += np.logaddexp.reduce(
                forward[indices - 1, :, None] + self.transitions, axis=1
            )
        for indices in reversed(steps):
            suffix_scores = scores[indices] + backward[indices]
            backward[indices - 1] = np.logaddexp.reduce(
                self.transitions + suffix_scores[:, None, :], axis=2
            )

        non_first = np.flatnonzero(positions_in_runs(lengths))
        one_hot = np.eye(n_labels)[labels]
        pair_scores = (
            forward[non_first - 1, :, None]
            + self.transitions
            + (scores + backward)[non_first, None, :]
        )
        expected_pairs = (
            _softmax(pair_scores.reshape(-1, n_labels**2))
            .sum(axis=0)
            .reshape(n_labels, n_labels)
        )
        observed_pairs = one_hot[non_first - 1].T @ one_hot[non_first]
        (first, last), residuals = (
            _sequence_endpoints(lengths),
            _softmax(forward + backward) - one_hot,
        )
        transition_gradient = expected_pairs - observed_pairs
        transition_gradient[0] += residuals[first].sum(axis=0)
        transition_gradient[:, 0] += residuals[last].sum(axis=0)
        log_partition = np.logaddexp.reduce(forward[last], axis=1).sum()
        loss = (
            log_partition
            - (scores * one_hot).sum()
            - (self.transitions * observed_pairs).sum()
        )
        return loss, np.vstack([features.T @ residuals, transition_gradient])

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties go to the smaller label."""
        best_scores = self._scores(features, lengths)
        steps = _indices_by_timestep(lengths)
        backpointers = np.zeros(best_scores.shape, np.intp)
        for indices in steps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels
