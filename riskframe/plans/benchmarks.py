"""End-to-end benchmarks comparing classifiers, feature sets and class balancing strategies.

Each job saves its models by name with their feature lists, writes a classification report per model and split, and
merges its results into the ``results`` table in its output directory. It returns one result row per model and split.
For jobs that oversample, ``recall`` is the recall of the nearest-neighbour search.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.metrics import COUNTS, METRICS
from riskframe.models.base import Learner
from riskframe.models.catalog import CLASSIFIERS, TUNABLE_FOREST
from riskframe.models.experiment import Experiment, PreparedSets
from riskframe.operators.evaluation import confusion_matrix
from riskframe.operators.oversampling import PARENTAGE, balance_train_set
from riskframe.operators.preparation import (
    BASELINE,
    ENGINEERED,
    MANUAL,
    REMAPPED,
    REMAPPED_DERIVED,
    Preparation,
    Recipe,
)
from riskframe.operators.profiling import class_distribution
from riskframe.plans.loading import normalize_schema
from riskframe.plans.preparation import TREATED_SUFFIX, prepare_engineered_features
from riskframe.plans.sampling import split_cohort
from riskframe.schema import SPLITS
from riskframe.session import run_concurrently
from riskframe.sources.csv_sets import CsvSets
from riskframe.sources.storage import Outputs, materialize

__all__ = [
    "baseline_benchmark",
    "engineered_benchmark",
    "feature_selection_benchmark",
    "oversampled_benchmark",
    "oversampled_svm_experiments",
    "train_from_exported_sets",
]

# The top four classifiers from the baseline benchmark, keyed by the aliases used in later experiments.
BENCHMARK_MODELS = {
    "hgb": "hist_gradient_boosting",
    "rf": "random_forest",
    "leafwise": "leafwise_gradient_boosting",
    "svm": "svm_kernel",
}

# The oversampling experiments hold out 20% of the accounts for testing and 20% of the remainder for validation.
_SPLIT_OPTIONS = {"test_size": 0.2, "val_size": 0.2, "val_of_rest": True}

# Takes an experiment, a cohort and a seed, and returns the ranked results.
Comparison = Callable[[Experiment, DataFrame, int], DataFrame]


def _build_learners(
    model_types: Mapping[str, str], seed: int, **settings: Any
) -> dict[str, Learner]:
    return {
        name: CLASSIFIERS[key].with_settings(seed=seed, **settings)
        for name, key in model_types.items()
    }


def compare_classifiers(
    experiment: Experiment, cohort: DataFrame, seed: int
) -> DataFrame:
    """Compare seven classifiers on the original features."""
    model_types = {
        name: name
        for name in ("adaboost", "bagging", "mlp", *BENCHMARK_MODELS.values())
    }
    return experiment.compare(
        [(PreparedSets.of(cohort, BASELINE), _build_learners(model_types, seed))]
    ).drop("features")


def compare_on_engineered(
    experiment: Experiment, cohort: DataFrame, seed: int
) -> DataFrame:
    """Compare the :data:`BENCHMARK_MODELS` on the engineered features."""
    model_types = {f"{name}_fe": name for name in BENCHMARK_MODELS.values()}
    return experiment.compare(
        [(PreparedSets.of(cohort, ENGINEERED), _build_learners(model_types, seed))]
    ).drop("features")


def compare_selections(
    experiment: Experiment, cohort: DataFrame, seed: int
) -> DataFrame:
    """Compare feature selection by mutual information with manual selection."""
    engineered, baseline, manual = run_concurrently(
        experiment.spark,
        [
            lambda: PreparedSets.of(cohort, ENGINEERED).with_best(
                25, "mutual_information"
            ),
            lambda: PreparedSets.of(cohort, BASELINE).with_best(
                15, "mutual_information"
            ),
            lambda: PreparedSets.of(cohort, MANUAL),
        ],
    )
    runs = [
        (engineered, ["hgb"], "fe_25"),
        (baseline, ["hgb", "svm"], "15"),
        (manual, BENCHMARK_MODELS, "manual"),
    ]
    return experiment.compare(
        [
            (
                datasets,
                _build_learners(
                    {f"{alias}_{suffix}": BENCHMARK_MODELS[alias] for alias in aliases},
                    seed,
                ),
            )
            for datasets, aliases, suffix in runs
        ]
    )


def _prepare_oversampled_sets(
    cohort: DataFrame, recipe: Recipe, scale: bool, seed: int, recall: float
) -> PreparedSets:
    """Apply the stateless steps and oversample the training set, then fit the scaler so it includes synthetic rows."""
    scaling_options = {"scale": scale, "unscaled": ()}
    balanced_df = balance_train_set(
        recipe.reshape(cohort), seed=seed, recall=recall
    ).drop(*PARENTAGE)
    datasets = PreparedSets.of(materialize(balanced_df), Recipe(**scaling_options))
    return datasets._replace(
        preparation=Preparation(
            replace(recipe, **scaling_options), scaler=datasets.preparation.scaler
        )
    )


def compare_oversampled(
    experiment: Experiment, cohort: DataFrame, seed: int, recall: float
) -> DataFrame:
    """Compare five classifiers without class weights on a training set balanced with synthetic rows."""
    model_types = {
        name: name
        for name in ("decision_tree", "extra_trees", "gradient_boosting", "svm_kernel")
    }
    deep_forest = TUNABLE_FOREST.with_settings(max_depth=30, balanced=False, seed=seed)
    learners = _build_learners(model_types, seed, balanced=False) | {
        "random_forest": deep_forest
    }
    datasets = _prepare_oversampled_sets(cohort, REMAPPED, False, seed, recall)
    return experiment.compare([(datasets, learners)], SPLITS, "test_recall_score").drop(
        "features"
    )


def compare_oversampled_svms(
    experiment: Experiment, cohort: DataFrame, seed: int, recall: float
) -> DataFrame:
    """Compare SVMs on oversampled data using all engineered features and the top 15 by ANOVA or mutual information."""
    datasets = _prepare_oversampled_sets(cohort, REMAPPED_DERIVED, True, seed, recall)
    anova_datasets, mi_datasets = run_concurrently(
        experiment.spark,
        [
            lambda: datasets.with_best(15, "anova"),
            lambda: datasets.with_best(15, "mutual_information"),
        ],
    )
    variants = {
        "svm_fe": datasets,
        "svm_anova_15": anova_datasets,
        "svm_mi_15": mi_datasets,
    }
    runs = [
        (data, _build_learners({name: "svm_kernel"}, seed, balanced=False))
        for name, data in variants.items()
    ]
    results_df = experiment.compare(runs, SPLITS, "test_recall_score")
    counts_df = results_df.where("model = 'svm_fe' AND split = 'test'").select(
        "model", "split", *COUNTS
    )
    experiment.outputs.reports({"svm_fe_confusion_matrix": confusion_matrix(counts_df)})
    return results_df


def _run_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    compare: Comparison,
    seed: int,
    **sizes: Any,
) -> DataFrame:
    outputs = Outputs(spark, output_dir)
    cohort = split_cohort(
        normalize_schema(spark, data_dir), outputs, seed=seed, **sizes
    )
    outputs.reports({"class_distribution": class_distribution(cohort)})
    return compare(Experiment(outputs), cohort, seed)


def baseline_benchmark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Train seven classifiers on the original features and rank them by validation F1."""
    return _run_comparison(spark, data_dir, output_dir, compare_classifiers, seed)


def engineered_benchmark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Retrain the four best classifiers on the engineered features and rank them by validation F1."""
    return _run_comparison(spark, data_dir, output_dir, compare_on_engineered, seed)


def feature_selection_benchmark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Compare models trained on features selected by mutual information with those using manually selected features."""
    return _run_comparison(spark, data_dir, output_dir, compare_selections, seed)


def oversampled_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 17,
    recall: float = 0.9,
) -> DataFrame:
    """Oversample the defaulters, train five classifiers and rank them by test recall."""
    compare = partial(compare_oversampled, recall=recall)
    return _run_comparison(spark, data_dir, output_dir, compare, seed, **_SPLIT_OPTIONS)


def oversampled_svm_experiments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 17,
    recall: float = 0.9,
) -> DataFrame:
    """Train the SVM on engineered, oversampled, standardised features, with and without top-15 feature selection."""
    compare = partial(compare_oversampled_svms, recall=recall)
    return _run_comparison(spark, data_dir, output_dir, compare, seed, **_SPLIT_OPTIONS)


def train_from_exported_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    suffix: str = TREATED_SUFFIX,
    prepare: bool | None = None,
    seed: int = 17,
) -> DataFrame:
    """Train AdaBoost using only the three exported CSV splits, save it, and return its train and val results.

    If ``prepare`` is true, the splits are generated and exported first. By default this happens only when none of
    them exists, so a rerun resumes from the files and a missing split raises an error.
    """
    experiment = Experiment(Outputs(spark, output_dir))
    csv_sets = CsvSets(spark, experiment.outputs.root, suffix)
    if prepare or (prepare is None and not any(map(csv_sets.has, SPLITS))):
        csv_sets.write(prepare_engineered_features(spark, data_dir))
    results_df = experiment.compare(
        [
            (
                PreparedSets.of(csv_sets.read(), Recipe()),
                _build_learners({"adaboost": "adaboost"}, seed),
            )
        ]
    )
    return results_df.selectExpr(
        "model", "split", "n_rows", "tp + fn AS n_defaults", *COUNTS, *METRICS
    )
