"""Shared classifier training utilities: size-bounded sampling and an L-BFGS optimizer."""

import logging
from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import random_hash

log = logging.getLogger(__name__)


def labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows of ``labels`` without nulls and join them to their document ``text``.

    The row limit keeps the labels small enough to broadcast.
    """
    sample_df = (
        labels.dropna()
        .distinct()
        .orderBy(F.expr(random_hash("labels", seed, *labels.columns)))
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(F.broadcast(sample_df), "doc_id")
    )


def bounded_sample(
    rows: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample distinct ``rows`` in seeded hash order, up to ``max_rows`` rows and ``max_bytes`` of text in total.

    Only hashes and text lengths are sorted, so text outside the sample is never shuffled.
    """
    row_hash = F.expr(random_hash("sample", seed, *rows.columns))
    rows = rows.where(F.octet_length("text") <= max_bytes)
    sizes_df = rows.select(
        row_hash.alias("ticket"), F.octet_length("text").alias("bytes")
    ).distinct()
    candidates = sizes_df.orderBy("ticket").limit(max_rows).toArrow()
    hashes = candidates["ticket"].to_numpy()[
        np.cumsum(candidates["bytes"].to_numpy(), dtype=np.int64) <= max_bytes
    ]
    return rows.where(
        row_hash <= int(hashes[-1]) if len(hashes) else F.lit(False)
    ).distinct()


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    tolerance: float = 1e-5,
    max_steps: int = 500,
) -> np.ndarray:
    """Minimize ``objective``, which returns a loss and its gradient, with L-BFGS (Liu and Nocedal, 1989).

    Converges once the mean relative decrease in loss over the last five steps is within ``tolerance``.
    """
    x, (loss, gradient), history, losses = (
        start,
        objective(start),
        deque(maxlen=10),
        deque(maxlen=5),
    )
    for _ in range(max_steps):
        direction = _lbfgs_direction(gradient, history)
        step = 1.0
        while not (trial := objective(x + step * direction))[
            0
        ] <= loss + 1e-4 * step * (gradient @ direction):
            if (step := step / 2) < 1e-12:
                return x
        delta_x = step * direction
        delta_grad = trial[1] - gradient
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        losses.append(loss)
        x, (loss, gradient) = x + delta_x, trial
        if len(losses) == losses.maxlen and losses[0] - loss <= len(
            losses
        ) * tolerance * max(abs(loss), 1.0):
            return x
    log.warning(
        "Training stopped after %d steps with its loss still falling.", max_steps
    )
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        direction += (
            alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad)
        ) * delta_x
    return direction
