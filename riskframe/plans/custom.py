"""Experiments and hyperparameter searches with a user-supplied classifier.

Any :class:`riskframe.models.base.Learner` is supported, and ``AnyEstimator`` adapts any Spark ML classifier to that
interface. The default is logistic regression.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.base import Learner
from riskframe.models.experiment import Experiment, PreparedSets
from riskframe.models.search import HalvingSearch
from riskframe.models.spark_ml import Logistic
from riskframe.operators.features import split_features_and_label
from riskframe.operators.oversampling import PARENTAGE, balance_train_set
from riskframe.operators.preparation import BASELINE
from riskframe.operators.profiling import class_distribution
from riskframe.plans.loading import normalize_schema
from riskframe.plans.sampling import split_cohort
from riskframe.plans.tuning import manual_sets, tune
from riskframe.sources.storage import Outputs, materialize

__all__ = ["custom_experiment", "custom_search"]

LOGISTIC_SPACE = {
    "c": (0.001, 0.01, 0.1, 1.0, 10.0, 100.0),
    "penalty": ("l1", "l2"),
    "class_weight": ("none", "balanced"),
}

_ROW_KEY = ["synthetic", "id"]


def custom_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = Logistic(),
    name: str = "logistic",
    test_size: float = 0.15,
    val_size: float | None = 0.15,
    shuffle: bool = False,
    stratify: bool = False,
    ratio: float = 0.5,
    neighbors: int = 5,
    recall: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """Split and preprocess the raw accounts, oversample to ``ratio``, then train ``learner`` and save the model.

    The preprocessed splits are written to the ``features`` and ``labels`` tables, which are then used for training.
    Returns each account's score, with the neighbour IDs and interpolation gaps of the synthetic rows generated from it.
    """
    outputs = Outputs(spark, output_dir)
    split_options = {
        "test_size": test_size,
        "val_size": val_size,
        "shuffle": shuffle,
        "stratify": stratify,
    }
    cohort = split_cohort(
        normalize_schema(spark, data_dir), outputs, seed=seed, **split_options
    )
    outputs.reports({"class_distribution": class_distribution(cohort)})
    datasets = PreparedSets.of(cohort, BASELINE)

    balanced_df = materialize(
        balance_train_set(
            datasets.rows, k=neighbors, seed=seed, recall=recall, ratio=ratio
        )
    )
    dfs = split_features_and_label(balanced_df.drop(*PARENTAGE), ["split", *_ROW_KEY])
    features_df, labels_df = (
        outputs.table(table, df, ["split"])
        for table, df in zip(("features", "labels"), dfs)
    )
    exported_datasets = datasets._replace(
        rows=materialize(features_df.join(labels_df, ["split", *_ROW_KEY]))
    )
    experiment = Experiment(outputs)
    models = experiment.train(exported_datasets, {name: learner})
    experiment.record(experiment.count(exported_datasets, models, ("train", "val")))

    draws = F.sort_array(F.collect_list(F.struct("id", "neighbor_id", "gap"))).alias(
        "draws"
    )
    lineage_df = (
        balanced_df.where("synthetic")
        .groupBy("base_id")
        .agg(draws)
        .withColumnRenamed("base_id", "id")
    )
    return (
        models[name]
        .transform(datasets.rows)
        .join(lineage_df, "id", "left")
        .selectExpr(
            *("id", "split", "target"),
            "coalesce(draws.neighbor_id, array()) AS neighbor_ids",
            "coalesce(draws.gap, array()) AS gaps",
            *("score", "prediction"),
        )
    )


def custom_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = Logistic(tolerance=1e-3),
    name: str = "logistic_searched",
    space: Mapping[str, Sequence[Any]] = LOGISTIC_SPACE,
    scoring: str = "balanced_accuracy_score",
    n_candidates: int | None = 18,
    refit: bool = True,
    **options: Any,
) -> DataFrame:
    """Tune ``learner`` over the search ``space`` by successive halving, using the manually selected features.

    ``options`` are passed to :class:`HalvingSearch`, for example ``seed``, ``resource`` and the resource range.
    """
    search = HalvingSearch(learner, space, n_candidates, scoring=scoring, **options)
    return tune(
        Experiment(Outputs(spark, output_dir)),
        manual_sets(spark, data_dir),
        name,
        search,
        refit,
    )[1]
