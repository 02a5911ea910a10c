"""Adapters that expose Spark ML estimators through this library's learner interface.

Spark ML rejects missing values and samples by row position. Each model therefore stores the expressions that encode
account features as its inputs, and training rows are sorted deterministically by a content-based key.
"""

import math
import time
from abc import abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    array_of,
    double,
    is_finite,
    quoted,
    apply_column_exprs,
)
from riskframe.functions.draws import uniform
from riskframe.models.base import Classifier, Fit, Learner, combine_score_columns
from riskframe.models.binning import fit_bin_edges
from riskframe.models.blocks import ClassCounts, keyed_by_content, training_rows
from riskframe.models.ml_trees import MlEnsemble, MlTrees
from riskframe.models.network import NetworkRows, minimise
from riskframe.models.sharing import compute_once
from riskframe.operators.scaling import fit_scaler
from riskframe.session import MAX_CONCURRENT_JOBS, run_concurrently, task_slots
from riskframe.sources.storage import (
    cached,
    materialize,
    read_json,
    small_table,
    write_json,
)
from riskframe.tasks import make_arrow_udf, to_matrix

PARTITION_ROWS = 1 << 20
MAX_CODES = 16
MAX_CONCURRENT_FITS = 32

_OUTPUT_COLUMNS = {
    "rawPredictionCol": "_margins",
    "probabilityCol": "_probabilities",
    "predictionCol": "_class",
}
# Declare both classes so that a forest trained on data with no defaults still outputs a probability of default.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Tree inputs, including infinities, are clipped to this magnitude. Missing values are encoded above it.
_MAX_ABS_VALUE = 1e300


@dataclass(eq=False)
class MlClassifier(Classifier):
    """A Spark ML model and the SQL expression for each of its ``inputs``."""

    inputs: list[str]
    model: Model

    def with_score(self, rows: DataFrame) -> DataFrame:
        return self._scored(self._with_inputs(rows), "score").drop("_inputs")

    @classmethod
    def with_scores(cls, rows: DataFrame, models: Sequence[Self]) -> DataFrame:
        for i, model in enumerate(models):
            reuse_inputs = i and model.inputs == models[i - 1].inputs
            rows = model._scored(
                rows if reuse_inputs else model._with_inputs(rows), f"_score{i}"
            )
        return combine_score_columns(rows.drop("_inputs"), len(models))

    def _with_inputs(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "_inputs", array_to_vector(F.expr(array_of(self.inputs)))
        )

    def _scored(self, rows: DataFrame, name: str) -> DataFrame:
        score = vector_to_array(
            _OUTPUT_COLUMNS[
                "probabilityCol" if self.gives_probability else "rawPredictionCol"
            ]
        )[1]
        return (
            self.model.transform(rows)
            .withColumn(name, score)
            .drop(*_OUTPUT_COLUMNS.values())
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        PipelineModel([self.model]).save(f"{folder}/pipeline")
        write_json(
            spark,
            f"{folder}/inputs.json",
            {"features": self.features, "inputs": self.inputs},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        (model,) = PipelineModel.load(f"{folder}/pipeline").stages
        return cls(**read_json(spark, f"{folder}/inputs.json"), model=model)


class MlMarginClassifier(MlClassifier):
    """A Spark ML model that outputs raw margins instead of probabilities."""

    gives_probability = False


@dataclass(eq=False)
class MlTreeClassifier(MlClassifier):
    """A Spark ML random forest or boosted model whose ``trees`` score rows in batches through an Arrow UDF."""

    trees: MlTrees

    def _with_inputs(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_inputs", F.expr(array_of(self.inputs)))

    def _scored(self, rows: DataFrame, name: str) -> DataFrame:
        trees = self.trees
        score_udf = make_arrow_udf(
            rows.sparkSession,
            lambda batch: pa.array(trees.predict(to_matrix(batch))),
            "double",
        )
        return rows.withColumn(name, score_udf("_inputs"))

    @classmethod
    def of(cls, spark: SparkSession, plain: MlClassifier) -> Self:
        return cls(
            plain.features, plain.inputs, plain.model, MlTrees.of(spark, plain.model)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls.of(spark, MlClassifier.load(spark, folder))


class _Input(NamedTuple):
    """The SQL expression for one model input, and its cardinality if it is categorical."""

    sql: str
    n_categories: int = 0


def _ordered(_: DataFrame, features: Sequence[str]) -> list[_Input]:
    exprs = [f"nanvl(double({quoted(name)}), NULL)" for name in features]
    bound = f"{_MAX_ABS_VALUE}D"
    return [
        _Input(
            f"if({expr} IS NULL, 2 * {bound}, least(greatest({expr}, -{bound}), {bound}))"
        )
        for expr in exprs
    ]


def _ordered_or_coded(train: DataFrame, features: Sequence[str]) -> list[_Input]:
    """Encode low-cardinality features as categorical so that each value gets its own bin.

    Spark ML picks continuous split thresholds from a sample, which can miss rare values.
    """
    inputs = _ordered(train, features)
    for i, edges in enumerate(fit_bin_edges(train, features, 255)):
        if len(thresholds := edges[np.isfinite(edges)]) < MAX_CODES:
            value_expr = f"nanvl(double({quoted(features[i])}), NULL)"
            code_expr = " + ".join(
                f"int({value_expr} > {double(threshold)})"
                for threshold in [*thresholds, math.inf]
            )
            inputs[i] = _Input(
                f"double(coalesce({code_expr}, {len(thresholds) + 1}))",
                len(thresholds) + 2,
            )
    return inputs


def _zero_filled(_: DataFrame, features: Sequence[str]) -> list[_Input]:
    return [
        _Input(f"if({is_finite(expr)}, {expr}, 0D)")
        for expr in (f"double({quoted(n)})" for n in features)
    ]


def _standardised(train: DataFrame, features: Sequence[str]) -> list[_Input]:
    scaler = fit_scaler(train, features)
    exprs = [
        f"(double({quoted(name)}) - {double(stats.mean)}) / {double(stats.scale)}"
        for name, stats in scaler.items()
    ]
    return [_Input(f"if({is_finite(expr)}, {expr}, 0D)") for expr in exprs]


INPUT_ENCODERS = {
    "ordered": _ordered,
    "coded": _ordered_or_coded,
    "zero_filled": _zero_filled,
    "standardised": _standardised,
}


@dataclass(frozen=True, kw_only=True)
class MlLearner(Learner):
    """Base class for Spark ML learners.

    Attributes:
        inputs: The feature encoding. ``ordered`` preserves sort order with missing values last, which suits trees.
            ``coded`` also treats features with at most :data:`MAX_CODES` distinct values as categorical.
            ``zero_filled`` imputes missing and infinite values with 0, and ``standardised`` with the mean.
    """

    balanced: bool = False
    inputs: str = "coded"
    seed: int = 1

    # Each training iteration launches one task per partition, so partitions must be large enough to justify a task.
    min_partition_rows: ClassVar[int] = 8_192
    caches_table: ClassVar[bool] = True

    @abstractmethod
    def fit_model(self, rows: DataFrame, n_features: int, n_rows: int) -> Model:
        """Train on ``(_inputs, label, weight, key)`` rows. The weights balance the classes."""

    def classifier_of(self, spark: SparkSession, fitted: MlClassifier) -> MlClassifier:
        """Return the classifier used to score with a fitted model."""
        return fitted

    def estimator_of(self, kind: type[Estimator], **params: Any) -> Estimator:
        """Build an estimator configured to read the columns passed to :meth:`fit_model`."""
        estimator = kind()
        if self.balanced and not estimator.hasParam("weightCol"):
            raise ValueError(f"{kind.__name__} cannot weight classes.")
        defaults = {"featuresCol": "_inputs", "seed": self.seed, **_OUTPUT_COLUMNS}
        defaults |= {"weightCol": "weight"} if self.balanced else {}
        merged_params = {
            name: value for name, value in defaults.items() if estimator.hasParam(name)
        } | params
        for name, value in merged_params.items():
            estimator.set(estimator.getParam(name), value)
        return estimator

    def is_held_back(self, fraction: float) -> Column:
        return F.expr(f"{uniform('holdback', self.seed, 'key')} < {double(fraction)}")

    @classmethod
    def fit_together(
        cls, train: DataFrame, features: list[str], fits: Sequence[Fit]
    ) -> list[MlClassifier]:
        """Run the fits concurrently, sharing one prepared table per input encoding."""
        spark = train.sparkSession
        encodings = {fit.learner.inputs for fit in fits}
        if unknown := encodings - set(INPUT_ENCODERS):
            raise ValueError(
                f"Unknown inputs {sorted(unknown)}; expected one of {list(INPUT_ENCODERS)}."
            )
        tables = {
            encoding: _Table.of(train, features, fits, encoding)
            for encoding in encodings
        }
        with ExitStack() as stack:
            for table in tables.values() if cls.caches_table else ():
                # With only a few cached partitions, data locality would schedule all the fits on one executor.
                if len(fits) == 1 or table.rows.rdd.getNumPartitions() >= task_slots(
                    spark
                ):
                    stack.enter_context(cached(table.rows))
            jobs = [partial(tables[fit.learner.inputs].fit, *fit) for fit in fits]
            return run_concurrently(
                spark,
                jobs,
                max(MAX_CONCURRENT_JOBS, min(task_slots(spark), MAX_CONCURRENT_FITS)),
            )


class _Table(NamedTuple):
    """Training rows with their input vectors, partitioned by key and sorted within each partition."""

    rows: DataFrame
    classes: ClassCounts
    features: list[str]
    inputs: list[str]

    @classmethod
    def of(
        cls, train: DataFrame, features: list[str], fits: Sequence[Fit], kind: str
    ) -> "_Table":
        class_counts, inputs = run_concurrently(
            train.sparkSession,
            [
                lambda: ClassCounts(training_rows(train, features, fits)),
                lambda: INPUT_ENCODERS[kind](train, features),
            ],
        )
        # Spark ML rejects features with more categories than rows. It does not sample datasets that small, so the
        # category codes can be treated as continuous.
        min_rows = min(class_counts.outside(fit.held_out).sum() for fit in fits)
        nominal_attrs = [
            {"idx": i, "num_vals": n}
            for i, (_, n) in enumerate(inputs)
            if 0 < n <= min_rows
        ]
        metadata = (
            {"ml_attr": {"num_attrs": len(inputs), "attrs": {"nominal": nominal_attrs}}}
            if nominal_attrs
            else {}
        )
        n_slots = task_slots(train.sparkSession)
        partition_cap = class_counts.n_rows // fits[0].learner.min_partition_rows
        n_partitions = max(
            math.ceil(class_counts.n_rows / PARTITION_ROWS),
            min(n_slots // len(fits), partition_cap),
        )
        exprs = [model_input.sql for model_input in inputs]

        def repartition_by_key(keyed_df: DataFrame) -> DataFrame:
            return keyed_df.repartition(n_partitions, "key").sortWithinPartitions("key")

        def build_table() -> DataFrame:
            df = keyed_by_content(
                training_rows(
                    apply_column_exprs(train, dict(zip(features, exprs))),
                    features,
                    fits,
                )
            )
            return materialize(
                repartition_by_key(df).select(
                    array_to_vector("vector").alias("_inputs"), "target", "fold", "key"
                )
            )

        rows = compute_once(
            train,
            ("inputs", tuple(exprs), any(fit.held_out is not None for fit in fits)),
            build_table,
        )
        if rows.rdd.getNumPartitions() != n_partitions:
            rows = materialize(repartition_by_key(rows))
        return cls(
            rows.withMetadata("_inputs", metadata), class_counts, features, exprs
        )

    def fit(self, learner: MlLearner, held_out: int | None) -> MlClassifier:
        start_time = time.perf_counter()
        rows = self.rows.where(~F.col("fold").eqNullSafe(held_out))
        weight = F.lit(self.classes.weights(held_out, balanced=True).tolist())[
            F.col("target")
        ]
        rows = rows.select(
            "_inputs",
            F.col("target").cast("double").alias("label"),
            weight.alias("weight"),
            "key",
        )
        model = learner.fit_model(
            rows, len(self.features), int(self.classes.outside(held_out).sum())
        )
        wrapper_cls = (
            MlClassifier if model.hasParam("probabilityCol") else MlMarginClassifier
        )
        seconds = time.perf_counter() - start_time
        return learner.classifier_of(
            rows.sparkSession, wrapper_cls(self.features, self.inputs, model)
        ).fitted_in(seconds)


@dataclass(frozen=True)
class AnyEstimator(MlLearner):
    """Wraps any Spark ML binary classifier, e.g. ``AnyEstimator(LogisticRegression, {"regParam": 0.01})``."""

    kind: type[Estimator]
    params: dict[str, Any] = field(default_factory=dict)
    inputs: str = field(default="standardised", kw_only=True)

    def fit_model(self, rows: DataFrame, n_features: int, n_rows: int) -> Model:
        return self.estimator_of(self.kind, **self.params).fit(rows)

    def with_settings(self, **overrides: Any) -> Self:
        """Return a copy with the given estimator parameters overridden."""
        return replace(self, params=self.params | overrides)

    def settings(self) -> dict[str, Any]:
        return super().settings() | {"kind": self.kind.__name__}


class MlTreeLearner(MlLearner):
    """Base class for Spark ML tree ensemble learners."""

    # Spark ML trains on its own cached, binned copy of the data. Caching the table would only compete for memory.
    caches_table: ClassVar[bool] = False

    def classifier_of(self, spark: SparkSession, fitted: MlClassifier) -> MlClassifier:
        return (
            MlTreeClassifier.of(spark, fitted)
            if isinstance(fitted.model, MlEnsemble)
            else fitted
        )


@dataclass(frozen=True)
class RandomForest(MlTreeLearner):
    """Depth-limited random forest with bootstrap sampling and ``sqrt(n_features)`` candidate features per node."""

    n_trees: int = 100
    max_depth: int = 8
    criterion: str = "gini"
    sample_share: float = 1.0

    min_partition_rows: ClassVar[int] = 2_048

    def fit_model(self, rows: DataFrame, n_features: int, n_rows: int) -> Model:
        return self.estimator_of(
            RandomForestClassifier,
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            impurity=self.criterion,
            subsamplingRate=self.sample_share,
            featureSubsetStrategy="sqrt",
        ).fit(rows.withMetadata("label", _BINARY_LABEL_METADATA))


@dataclass(frozen=True)
class DepthwiseBoosting(MlTreeLearner):
    """Gradient boosting on log loss with depth-limited trees.

    A non-zero ``holdback`` reserves that fraction of the rows for early stopping: training ends at the first tree
    that does not reduce the validation loss.
    """

    max_rounds: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    max_bins: int = 32
    min_leaf: int = 1
    holdback: float = 0.0

    @property
    def min_partition_rows(self) -> int:
        """Minimum rows per partition, set well above the number of open-node bins that a task shuffles per pass."""
        return max(MlLearner.min_partition_rows, 4 * 2**self.max_depth * self.max_bins)

    def fit_model(self, rows: DataFrame, n_features: int, n_rows: int) -> Model:
        estimator = self.estimator_of(
            GBTClassifier,
            maxIter=self.max_rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf,
            validationTol=0.0,
        )
        rows = rows.withColumn("held_back", self.is_held_back(self.holdback))
        if self.holdback and 0 < rows.where("held_back").count() < n_rows - MAX_CODES:
            estimator.setValidationIndicatorCol("held_back")
        return estimator.fit(rows)


@dataclass(frozen=True)
class Logistic(MlLearner):
    """Logistic regression that minimises ``c`` times the total log loss plus a regularisation penalty.

    ``penalty`` is ``l1`` (sum of absolute coefficients) or ``l2`` (half the sum of squared coefficients); the
    intercept is not regularised. ``class_weight`` is ``none`` or ``balanced``. Training converges once the gradient,
    or the improvement over 20 iterations, is less than ``tolerance`` times the objective.
    """

    c: float = 1.0
    penalty: str = "l2"
    class_weight: str = "none"
    max_passes: int = 300
    tolerance: float = 1e-8
    inputs: str = field(default="zero_filled", kw_only=True)

    def __post_init__(self) -> None:
        if (
            self.c <= 0
            or self.penalty not in ("l1", "l2")
            or self.class_weight not in ("none", "balanced")
        ):
            raise ValueError(
                f"c must be positive, penalty l1 or l2, and class_weight none or balanced: {self}."
            )

    def fit_model(self, rows: DataFrame, n_features: int, n_rows: int) -> Model:
        learner = replace(
            self, balanced=self.balanced or self.class_weight == "balanced"
        )
        # Scale regParam by the row count because Spark ML regularises the mean loss. Balanced weights also sum to
        # the row count, so the same scaling applies.
        return learner.estimator_of(
            LogisticRegression,
            family="binomial",
            regParam=1 / (self.c * n_rows),
            elasticNetParam=float(self.penalty == "l1"),
            standardization=False,
            maxIter=self.max_passes,
            tol=self.tolerance,
        ).fit(rows)


@dataclass(frozen=True)
class NeuralNetwork(MlLearner):
    """Multilayer perceptron with sigmoid activations, trained on log loss with L-BFGS.

    Validation loss is evaluated on a ``holdback`` fraction of the rows every ``patience`` iterations, and training
    stops early when it no longer improves. The model with the lowest validation loss is returned.
    """

    hidden: tuple[int, ...] = (96, 32)
    max_passes: int = 250
    holdback: float = 0.2
    patience: int = 10
    inputs: str = field(default="standardised", kw_only=True)

    min_partition_rows: ClassVar[int] = 1_024

    def fit_model(self, rows: DataFrame, n_features: int, n_rows: int) -> Model:
        sizes = [n_features, *self.hidden, 2]
        best_model = None
        best_loss = math.inf
        columns = {
            "inputs": vector_to_array("_inputs"),
            "held_back": self.is_held_back(self.holdback),
        }
        initial_model = self._network(rows.sparkSession, sizes)
        with NetworkRows(
            rows.withColumns(columns).select("label", *columns), sizes
        ) as blocks:
            point = blocks.at(initial_model.weights.toArray())
            for n_passes in range(0, self.max_passes, self.patience):
                point = minimise(
                    blocks.at, point, min(self.patience, self.max_passes - n_passes)
                )
                model = self._network(
                    rows.sparkSession, sizes, initialWeights=point.weights
                )
                val_loss = self.log_loss(model, blocks)
                if val_loss is not None and val_loss >= best_loss:
                    break
                best_model, best_loss = model, val_loss
        return best_model

    def _network(
        self, spark: SparkSession, sizes: list[int], **start: np.ndarray
    ) -> Model:
        """Build a model with the given weights, or with seeded random weights.

        Spark ML only creates models through ``fit``, so this runs zero iterations on a dummy row.
        """
        dummy_df = small_table(
            spark, [([0.0] * sizes[0], 0.0)], "_inputs array<double>, label double"
        )
        estimator = self.estimator_of(
            MultilayerPerceptronClassifier, layers=sizes, maxIter=0, **start
        )
        return estimator.fit(dummy_df.withColumn("_inputs", array_to_vector("_inputs")))

    @staticmethod
    def log_loss(model: Model, rows: NetworkRows) -> float | None:
        return rows.held_back_loss(model.weights.toArray())
