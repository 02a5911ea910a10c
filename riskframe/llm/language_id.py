"""Language identification with a string kernel, the Nystroem approximation and kernel ridge regression.

The kernel is the blended spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the cosine-normalised number of
character n-grams, of any length up to ``max_ngram``, that two texts share. Training aggregates the normal equations
of all labelled rows against a few landmark texts (Williams and Seeger, 2001), so executors only emit matrices sized by
the number of landmarks. Scoring is one matrix multiplication per batch, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import random_hash
from riskframe.llm.text import iter_text_slices, struct_of, make_text_udf, with_fields
from riskframe.tasks import Batches, map_batches, to_matrix, to_vectors

UNDETERMINED = "und"
MAX_LANDMARKS = 2048

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class PresenceKernel:
    """Binary character n-gram features of lowercased, space-padded text, hashed into ``2 ** hash_bits`` buckets."""

    max_ngram: int = 4
    hash_bits: int = 15

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return one boolean feature vector per text. Texts are right-padded with spaces so no n-gram spans two."""
        pad_width = self.max_ngram - 1
        padded = [
            f" {text} {' ' * pad_width}" for text in pc.utf8_lower(texts).to_pylist()
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(text) for text in padded])
        # N-grams that start in the padding are written to an extra row, which is dropped.
        row_offsets = (
            np.column_stack([np.arange(len(texts)), np.full(len(texts), len(texts))])
            << self.hash_bits
        )
        row_starts = np.repeat(
            row_offsets.ravel(),
            np.column_stack(
                [lengths - pad_width, np.full(len(texts), pad_width)]
            ).ravel(),
        )
        n_starts = len(code_points) - pad_width
        flags = np.zeros((len(texts) + 1) << self.hash_bits, bool)
        hashes = np.ones(n_starts, np.uint32)
        for offset in range(self.max_ngram):
            hashes += code_points[offset : offset + n_starts]
            hashes *= 0x9E3779B1
            flags[row_starts[:n_starts] + (hashes >> 32 - self.hash_bits)] = True
        return flags.reshape(len(texts) + 1, -1)[:-1]


def _project(
    presence: np.ndarray, feature_indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """L2-normalise the rows of ``presence`` and multiply the columns at ``feature_indices`` by ``weights``."""
    norms = np.sqrt([np.count_nonzero(row) for row in presence])
    return (
        presence.take(feature_indices, axis=1).astype(weights.dtype)
        @ weights
        / norms[:, None]
    )


def _sample_landmarks(
    labelled_df: DataFrame, kernel: PresenceKernel, n_landmarks: int, seed: int
) -> tuple[list[str], np.ndarray]:
    """Return the languages and the presence vectors of a sample of distinct texts, roughly balanced by language."""
    languages = sorted(
        row.lang for row in labelled_df.select("lang").distinct().take(n_landmarks + 1)
    )
    if len(languages) > n_landmarks:
        raise ValueError(f"There are more languages than the {n_landmarks} landmarks.")
    if not languages:
        return [], np.zeros((0, 0), bool)
    hashed_df = labelled_df.withColumn(
        "ticket", F.expr(random_hash("landmark", seed, "text"))
    )
    buckets = hashed_df.groupBy(
        "lang", F.pmod("ticket", F.lit(n_landmarks // len(languages)))
    )
    min_hashes = [
        row.winner for row in buckets.agg(F.min("ticket").alias("winner")).collect()
    ]
    landmarks_df = hashed_df.where(F.col("ticket").isin(min_hashes)).dropDuplicates(
        ["ticket"]
    )
    pack_udf = make_text_udf(
        labelled_df.sparkSession,
        lambda texts: to_vectors(
            np.packbits(kernel.presence(texts), axis=1).view(np.int8)
        ),
        "array<byte>",
    )
    packed = (
        landmarks_df.select("ticket", pack_udf("text").alias("presence"))
        .toArrow()
        .sort_by("ticket")["presence"]
    )
    return languages, np.unpackbits(to_matrix(packed).view(np.uint8), axis=1).view(bool)


def _normal_equations(
    labelled_df: DataFrame,
    kernel: PresenceKernel,
    languages: list[str],
    feature_indices: np.ndarray,
    landmarks: np.ndarray,
) -> np.ndarray:
    """Compute ``K'[K Y]`` over all rows, for kernel values ``K`` against the landmarks and one-hot labels ``Y``."""
    n_landmarks = landmarks.shape[1]
    packed = np.packbits(landmarks > 0, axis=1)
    n_cols = n_landmarks + len(languages)

    def compute_partial_sums(batches: Batches) -> Batches:
        total = np.zeros((n_landmarks, n_cols))
        basis = _normalize_columns(np.unpackbits(packed, axis=1, count=n_landmarks))
        for batch in batches:
            kernel_values = np.vstack(
                [
                    _project(kernel.presence(texts), feature_indices, basis)
                    for texts in iter_text_slices(batch["text"])
                ]
            )
            one_hot = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[
                :, None
            ] == np.arange(len(languages))
            total += kernel_values.T @ np.hstack([kernel_values, one_hot])
        yield pa.record_batch(
            {"landmark": np.arange(n_landmarks), "sums": to_vectors(total)}
        )

    entries_df = map_batches(
        labelled_df, compute_partial_sums, "landmark long, sums array<double>"
    ).select("landmark", F.posexplode("sums"))
    totals_df = entries_df.groupBy(
        (F.col("landmark") * n_cols + F.col("pos")).alias("cell")
    ).agg(F.sum("col").alias("sum"))
    return (
        totals_df.toArrow()
        .sort_by("cell")["sum"]
        .to_numpy()
        .reshape(n_landmarks, n_cols)
    )


def _normalize_columns(flags: np.ndarray) -> np.ndarray:
    return flags / np.sqrt(flags.sum(axis=0, dtype=np.float32))


@dataclass(frozen=True)
class LanguageIdentifier:
    """One-vs-rest ridge regression language classifier.

    ``weights`` is the product of the landmarks and their coefficients, restricted to the ``features`` present in at
    least one landmark. Precomputing it avoids evaluating the kernel at prediction time.
    """

    kernel: PresenceKernel
    languages: list[str]
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        kernel: PresenceKernel = PresenceKernel(),
        n_landmarks: int = 128,
        ridge: float = 0.01,
        seed: int = 17,
    ) -> "LanguageIdentifier":
        """Train on every row with a non-null ``lang`` and at least one letter in ``text``, including duplicates.

        ``n_landmarks`` is split evenly across languages; allow at least eight per language.
        """
        if not 1 <= n_landmarks <= MAX_LANDMARKS or ridge <= 0:
            raise ValueError(
                f"n_landmarks must lie between 1 and {MAX_LANDMARKS}, and ridge be positive"
            )
        labelled_df = docs.select("text", "lang").where(
            F.isnotnull("lang") & F.col("text").rlike(_LETTER)
        )
        languages, presence = _sample_landmarks(labelled_df, kernel, n_landmarks, seed)
        feature_indices = np.flatnonzero(presence.any(axis=0))
        if not languages:
            return cls(kernel, [UNDETERMINED], feature_indices, np.zeros((0, 1)))
        landmarks = _normalize_columns(presence[:, feature_indices].T).astype(float)
        gram, targets = np.hsplit(
            _normal_equations(
                labelled_df, kernel, languages, feature_indices, landmarks
            ),
            [len(presence)],
        )

        # Nystroem features are the kernel values times the inverse square root of the landmark kernel matrix.
        eigenvalues, eigenvectors = np.linalg.eigh(landmarks.T @ landmarks)
        above_tol = eigenvalues > 1e-6 * eigenvalues.max()
        whitening = eigenvectors[:, above_tol] / np.sqrt(eigenvalues[above_tol])
        coefficients = np.linalg.solve(
            whitening.T @ gram @ whitening + ridge * np.eye(above_tol.sum()),
            whitening.T @ targets,
        )
        return cls(
            kernel, languages, feature_indices, landmarks @ (whitening @ coefficients)
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (its regression output clipped to [0, 1]), using only the full ``text``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if there was no training data.
        Ties are broken by language in code point order. Identical texts get identical predictions, and empty input
        gives an empty result.
        """
        identify_udf = make_text_udf(
            docs.sparkSession, self._identify, "struct<lang_pred string, score double>"
        )
        return with_fields(docs, identify_udf("text"))

    def _identify(self, texts: pa.Array) -> pa.Array:
        # Round away floating-point noise: the matrix product's summation order depends on the batch shape.
        scores = _project(
            self.kernel.presence(texts), self.features, self.weights
        ).round(9)
        has_letter = pc.match_substring_regex(texts, _LETTER)
        return struct_of(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(scores.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
        )
