"""Base classes and helpers for fitting, scoring and persisting classifiers."""

import io
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from typing import Any, ClassVar, NamedTuple, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import as_vector, stack
from riskframe.schema import feature_columns, require_columns
from riskframe.sources.storage import read_bytes, write_bytes
from riskframe.tasks import make_arrow_udf, to_matrix, to_vectors

T = TypeVar("T")

# Maximum size of the model data broadcast to the executors at once.
BROADCAST_MODEL_BYTES = 128 << 20


@dataclass(eq=False)
class Classifier(ABC):
    """A model trained on ``features``. It scores every row, including rows with missing or infinite values."""

    features: list[str]

    # If true, scores are probabilities and predict a default at >= 0.5. Otherwise they are margins and do so at > 0.
    gives_probability: ClassVar[bool] = True

    # Fraction of a scoring pass's capacity that this model uses when batched with other models.
    share_of_pass = 1 / 16

    # Training time for this model, excluding work shared with other models. Not persisted.
    fit_seconds = 0.0

    def fitted_in(self, seconds: float) -> Self:
        self.fit_seconds = seconds
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``score`` and the 0/1 ``prediction``."""
        require_columns(df, self.features, "the model")
        return self.with_score(df).withColumn(
            "prediction", F.expr(_prediction_expr(str(self.gives_probability)))
        )

    @abstractmethod
    def with_score(self, rows: DataFrame) -> DataFrame:
        """Append ``score``."""

    @classmethod
    def with_scores(cls, rows: DataFrame, models: Sequence[Self]) -> DataFrame:
        """Append a ``_scores`` array with one score per model. All ``models`` must be of this type."""
        for i, model in enumerate(models):
            rows = model.with_score(rows).withColumnRenamed("score", f"_score{i}")
        return combine_score_columns(rows, len(models))

    @abstractmethod
    def save(self, spark: SparkSession, folder: str) -> None:
        """Write everything needed for scoring to a new ``folder``."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`."""


@dataclass(eq=False)
class CompactClassifier(Classifier):
    """An array-backed model that is small enough to broadcast (at most :data:`BROADCAST_MODEL_BYTES`)."""

    @abstractmethod
    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Score a matrix with one row per account and one column per feature. NaN marks a missing value."""

    def arrays(self) -> dict[str, Any]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @classmethod
    def from_arrays(cls, features: np.ndarray, **arrays: Any) -> Self:
        return cls(features.tolist(), **arrays)

    @property
    def share_of_pass(self) -> float:
        return (
            sum(np.asarray(array).nbytes for array in self.arrays().values())
            / BROADCAST_MODEL_BYTES
        )

    def with_score(self, rows: DataFrame) -> DataFrame:
        udf = make_arrow_udf(
            rows.sparkSession,
            lambda vectors: pa.array(self.predict(to_matrix(vectors))),
            "double",
        )
        return rows.withColumn("score", udf(F.expr(as_vector(self.features))))

    @classmethod
    def with_scores(cls, rows: DataFrame, models: Sequence[Self]) -> DataFrame:
        columns = list(
            dict.fromkeys(feature for model in models for feature in model.features)
        )
        inputs = [
            (model, [columns.index(feature) for feature in model.features])
            for model in models
        ]

        def predict_all(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            return to_vectors(
                np.column_stack(
                    [model.predict(matrix[:, indices]) for model, indices in inputs]
                )
            )

        udf = make_arrow_udf(rows.sparkSession, predict_all, "array<double>")
        return rows.withColumn("_scores", udf(F.expr(as_vector(columns))))

    def save(self, spark: SparkSession, folder: str) -> None:
        write_arrays(spark, f"{folder}/weights.npz", self.arrays())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls.from_arrays(**read_arrays(spark, f"{folder}/weights.npz"))


def combine_score_columns(df: DataFrame, n_models: int) -> DataFrame:
    score_columns = [f"_score{i}" for i in range(n_models)]
    return df.withColumn("_scores", F.array(*score_columns)).drop(*score_columns)


def _prediction_expr(is_probability: str) -> str:
    return f"int(if({is_probability}, score >= 0.5D, score > 0))"


def write_arrays(spark: SparkSession, path: str, arrays: Mapping[str, Any]) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, allow_pickle=False, **arrays)
    write_bytes(spark, path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, Any]:
    with np.load(io.BytesIO(read_bytes(spark, path))) as archive:
        return {
            name: array if array.ndim else array.item()
            for name, array in archive.items()
        }


def in_batches(
    items: Iterable[T], size_fn: Callable[[T], float], limit: float
) -> Iterator[list[T]]:
    """Group consecutive ``items`` into batches of total size at most ``limit``. Oversized items get their own batch."""
    batch, remaining = [], limit
    for item in items:
        if batch and size_fn(item) > remaining:
            yield batch
            batch, remaining = [], limit
        batch.append(item)
        remaining -= size_fn(item)
    if batch:
        yield batch


def _score_in_one_pass(
    df: DataFrame, model_cls: type[Classifier], models: Mapping, name: str
) -> DataFrame:
    require_columns(
        df,
        dict.fromkeys(
            feature for model in models.values() for feature in model.features
        ),
        "the models",
    )
    is_probability = f"array({', '.join(str(model.gives_probability) for model in models.values())})[_model]"
    # Use an outer explode: with an inner one, Catalyst would infer a filter that evaluates the models a second time.
    return (
        model_cls.with_scores(df, list(models.values()))
        .select("*", F.posexplode_outer("_scores").alias("_model", "score"))
        .withColumns(
            {
                "prediction": F.expr(_prediction_expr(is_probability)),
                name: F.lit(list(models))[F.col("_model")],
            }
        )
        .drop("_model", "_scores")
    )


def score_with_all(
    df: DataFrame, models: Mapping[Any, Classifier], name: str = "model"
) -> DataFrame:
    """Return one row per input row and model, with ``score``, ``prediction`` and the model key in column ``name``.

    Models are batched so that as many as can be broadcast together are scored in a single pass.
    """
    if not models:
        return df.where("false").selectExpr(
            "*", "0D AS score", "0 AS prediction", f"'' AS {name}"
        )
    keys_by_class = defaultdict(list)
    for key, model in models.items():
        keys_by_class[
            CompactClassifier if isinstance(model, CompactClassifier) else type(model)
        ].append(key)
    return stack(
        _score_in_one_pass(
            df, model_cls, {key: models[key] for key in batch_keys}, name
        )
        for model_cls, model_keys in keys_by_class.items()
        for batch_keys in in_batches(
            model_keys, lambda key: models[key].share_of_pass, 1
        )
    )


class Fit(NamedTuple):
    """One model to train, either on all rows or on those whose ``fold`` is not ``held_out``."""

    learner: "Learner"
    held_out: int | None = None


@dataclass(frozen=True)
class Learner(ABC):
    """An estimator holding a classifier's hyperparameters. Trains on the features and 0/1 ``target``, never the id."""

    def fit(
        self, train: DataFrame, features: Sequence[str] | None = None
    ) -> Classifier:
        """Train on all of ``train``, using every feature column by default."""
        return self.fit_together(
            train, list(features or feature_columns(train)), [Fit(self)]
        )[0]

    @classmethod
    @abstractmethod
    def fit_together(
        cls, train: DataFrame, features: list[str], fits: Sequence[Fit]
    ) -> list[Classifier]:
        """Train several models of this type at the same time."""

    def with_settings(self, **overrides: Any) -> Self:
        """Return a copy with the given hyperparameters overridden."""
        field_names = [field.name for field in fields(self)]
        if unknown := [name for name in overrides if name not in field_names]:
            raise ValueError(
                f"{type(self).__name__} has no settings {unknown}; it has {field_names}."
            )
        return replace(self, **overrides)

    def settings(self) -> dict[str, Any]:
        """Return the learner's class name and hyperparameters, as persisted with a model."""
        return {"learner": type(self).__name__, **asdict(self)}
