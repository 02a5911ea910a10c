"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed text features gives each text a latent score ``s``. With ordered thresholds ``t``, the
probability that its grade is above the ``k``-th is ``sigmoid(s - t[k])``. All grades share the weights, so these tail
probabilities are monotonic, and rare grades benefit from the training data of the others.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import splitmix64
from riskframe.llm.text import (
    Words,
    run_indices,
    positions_in_runs,
    run_sums,
    struct_of,
    make_text_udf,
    with_fields,
)
from riskframe.llm.training import bounded_sample, labelled_documents, minimize
from riskframe.tasks import to_lists, to_vectors

TOXIC, JUNK, CLEAN = 0, 1, 2

# A feature is selected if its G statistic reaches _MIN_EVIDENCE (p of about 1e-5) or ranks in the top _MIN_FEATURES.
_MIN_EVIDENCE = 20
_MIN_FEATURES = 64


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Derive a ``grade`` per ``doc_id`` from the 0/1 flags ``quality`` and ``toxic``; null if they are inconclusive."""
    non_toxic_grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, CLEAN
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


class SparseRows(NamedTuple):
    """A sparse matrix stored as flattened ``features`` and ``values``, with each row's entry count in ``sizes``."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return run_sums(weights.take(self.features) * self.values, self.sizes, float)

    def as_struct(self) -> pa.Array:
        return struct_of(
            features=to_lists(self.features, self.sizes),
            values=to_lists(self.values, self.sizes),
        )


@dataclass(frozen=True)
class HashedText:
    """Hash words, their byte prefixes and suffixes, and a repeated-word flag into ``2 ** hash_bits`` features.

    Prefixes approximate stemming, and suffixes capture markup attached to words. A feature's value is the square
    root of its relative frequency: its count divided by the text's word count.
    """

    hash_bits: int = 20
    prefix_bytes: tuple[int, ...] = (4, 6)
    suffix_bytes: tuple[int, ...] = (2,)

    def rows(self, texts: pa.Array) -> SparseRows:
        words = Words(texts)
        starts, ends = words.starts, words.ends
        families = [
            words.hashes,
            (words.hashes == np.roll(words.hashes, 1))
            & (positions_in_runs(words.counts) > 0),
            *(
                words.hash_spans(starts, np.minimum(starts + length, ends))
                for length in self.prefix_bytes
            ),
            *(
                words.hash_spans(np.maximum(ends - length, starts), ends)
                for length in self.suffix_bytes
            ),
        ]
        features = np.array(
            [
                splitmix64(hashes, salt) >> 64 - self.hash_bits
                for salt, hashes in enumerate(families)
            ]
        )
        keys, counts = np.unique(
            run_indices(words.counts) << self.hash_bits | features.view(np.int64),
            return_counts=True,
        )
        sizes = np.bincount(keys >> self.hash_bits, minlength=len(texts))
        values = np.sqrt(counts / np.repeat(words.counts, sizes))
        return SparseRows(
            (keys & (1 << self.hash_bits) - 1).astype(np.int32),
            values.astype(np.float32),
            sizes,
        )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _thresholds(theta: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then the log gaps) to increasing thresholds."""
    return np.cumsum(np.append(theta[:1], np.exp(theta[1:])))


def cumulative_link_loss(
    scores: np.ndarray, theta: np.ndarray, levels: np.ndarray
) -> tuple:
    """Return the negative log likelihood of 0-based ``levels``, and its score and threshold parameter gradients."""
    edges = np.concatenate([[-np.inf], _thresholds(theta), [np.inf]])
    lower = edges[levels] - scores
    upper = edges[levels + 1] - scores
    gaps = np.diff(edges)[levels]
    # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability in the tails.
    loss = np.sum(
        np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-gaps))
    )
    gap_term = np.exp(-gaps) / -np.expm1(-gaps)
    grad_lower = _sigmoid(lower) + gap_term
    grad_upper = -_sigmoid(-upper) - gap_term
    grad_edges = np.bincount(levels, grad_lower, len(edges)) + np.bincount(
        levels + 1, grad_upper, len(edges)
    )
    grad_theta = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.append(
        np.ones(len(theta[:1])), np.exp(theta[1:])
    )
    return loss, -grad_lower - grad_upper, grad_theta


def _feature_scales(
    sample: SparseRows, levels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's largest absolute log-count ratio across thresholds, or 0 if it is not significant.

    Weights are regularised on this scale (Wang and Manning, 2012), so that a few rare words can outweigh many
    uninformative ones.
    """
    total = np.bincount(sample.features, minlength=n_features)
    scales = np.zeros(n_features)
    for level in range(levels.max(initial=0)):
        lower_counts = np.bincount(
            sample.features[np.repeat(levels <= level, sample.sizes)],
            minlength=n_features,
        )
        observed = np.array([lower_counts, total - lower_counts])
        priors = (observed.sum(axis=1, keepdims=True) + 1) / (total.sum() + 2)
        g_statistic = 2 * (
            observed * np.log((observed + 1e-9) / (total * priors + 1e-9))
        ).sum(axis=0)
        cutoff = min(_MIN_EVIDENCE, np.sort(g_statistic)[-_MIN_FEATURES:][0])
        scales = np.maximum(
            scales,
            np.abs(np.subtract(*np.log1p(observed / priors))) * (g_statistic >= cutoff),
        )
    return scales


def _fit_weights(
    sample: SparseRows, levels: np.ndarray, n_features: int, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds and weights that maximise the L2-penalised likelihood."""
    scales = _feature_scales(sample, levels, n_features)
    active = np.flatnonzero(scales)
    is_active = (scales > 0)[sample.features]
    features = sample.features[is_active]
    values = sample.values[is_active] * scales[features]
    scaled = SparseRows(
        active.searchsorted(features), values, run_sums(is_active, sample.sizes)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, theta = np.split(params, [len(active)])
        loss, grad_scores, grad_theta = cumulative_link_loss(
            scaled.times(weights), theta, levels
        )
        grad_weights = np.bincount(
            scaled.features, np.repeat(grad_scores, scaled.sizes) * values, len(active)
        )
        return loss + l2 * (weights @ weights) / 2, np.append(
            grad_weights + l2 * weights, grad_theta
        )

    initial_params = np.zeros(len(active) + levels.max(initial=0))
    weights, theta = np.split(
        minimize(objective, initial_params, tolerance=1e-3), [len(active)]
    )
    scales[active] *= weights
    return _thresholds(theta), scales.astype(np.float32)


@dataclass(frozen=True)
class OrdinalQualityModel:
    """A fitted model: the ``grades`` seen in training, the ``thresholds`` between them, and the shared ``weights``."""

    hashing: HashedText
    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        hashing: HashedText = HashedText(),
        l2: float = 0.03,
        max_rows: int = 8_000,
        max_bytes: int = 24 << 20,
        seed: int = 17,
    ) -> "OrdinalQualityModel":
        """Fit a model predicting the integer ``grade`` in ``ratings`` from ``text`` in ``docs``, joined on ``doc_id``.

        Training uses a seeded sample of at most ``max_rows`` ratings and ``max_bytes`` of text. Ratings with nulls or
        no matching text are ignored, (text, grade) pairs are deduplicated, and conflicting ratings are allowed.
        """
        rated_docs = labelled_documents(
            docs, ratings.selectExpr("doc_id", "int(grade) AS grade"), max_rows, seed
        )
        schema = "struct<features array<int>, values array<float>>"
        features_col = make_text_udf(
            docs.sparkSession, lambda texts: hashing.rows(texts).as_struct(), schema
        )("text")
        train_table = (
            bounded_sample(rated_docs.drop("doc_id"), max_rows, max_bytes, seed)
            .select(
                F.xxhash64("text", "grade").alias("order"),
                "grade",
                features_col.alias("row"),
            )
            .select("order", "grade", "row.*")
            .toArrow()
            .sort_by("order")
        )
        grades, levels = np.unique(train_table["grade"].to_numpy(), return_inverse=True)
        features, values = (
            pc.list_flatten(train_table[name]).to_numpy()
            for name in ("features", "values")
        )
        sample = SparseRows(
            features, values, pc.list_value_length(train_table["features"]).to_numpy()
        )
        return cls(
            hashing, grades, *_fit_weights(sample, levels, 1 << hashing.hash_bits, l2)
        )

    def score(
        self, docs: DataFrame, min_grade: int = CLEAN, min_probability: float = 0.5
    ) -> DataFrame:
        """Score the full ``text`` of each row and add the prediction columns, without a shuffle.

        ``grade_probabilities`` is ordered like ``grades`` and determines ``expected_grade``. ``tail_probability`` is
        the probability of ``min_grade`` or higher, and a row is ``kept`` if that is at least ``min_probability``.

        Null texts and texts without words get the lowest grade with probability 1 and are not kept. If the model was
        fitted on no ratings, the scores are null and every text with a word is kept. Identical texts get identical
        scores, and empty input produces empty output.
        """

        def predict(texts: pa.Array) -> pa.Array:
            rows = self.hashing.rows(texts)
            scores = np.where(rows.sizes > 0, rows.times(self.weights), -np.inf)
            cdf = _sigmoid(self.thresholds - scores[:, None])
            probs = np.diff(cdf, axis=1, prepend=0.0, append=1.0)[:, : len(self.grades)]
            tail = probs[:, self.grades >= min_grade].sum(axis=1)
            untrained = np.full(len(texts), not len(self.grades))
            return struct_of(
                expected_grade=pa.array(
                    (probs * self.grades).sum(axis=1), mask=untrained
                ),
                tail_probability=pa.array(np.minimum(tail, 1), mask=untrained),
                kept=(rows.sizes > 0) & (untrained | (tail >= min_probability)),
                grade_probabilities=to_vectors(probs),
            )

        fields = "expected_grade double, tail_probability double, kept boolean, grade_probabilities array<double>"
        return with_fields(
            docs, make_text_udf(docs.sparkSession, predict, f"struct<{fields}>")("text")
        )
