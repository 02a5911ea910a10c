"""Model deployment jobs: evaluate saved models by name, batch-score new extracts and publish model trees.

``evaluate_models`` and ``score_extracts`` load from the output directory of any job that saved a model. The other
jobs train their models first.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.metrics import COUNTS, METRICS
from riskframe.models import stored_trees
from riskframe.models.catalog import CLASSIFIERS
from riskframe.models.experiment import Experiment, PreparedSets
from riskframe.operators.preparation import BASELINE, DERIVED, REMAPPED
from riskframe.operators.splitting import balanced_weights, class_counts
from riskframe.plans.loading import read_validated_extracts
from riskframe.plans.tuning import FINAL_MODEL, TUNED_SAMPLED, final_sets, manual_sets
from riskframe.schema import FEATURES, filter_splits
from riskframe.session import run_concurrently, ensure_parallelism
from riskframe.sources import extracts
from riskframe.sources.storage import Outputs
from riskframe.sources.tables import read_cohort

__all__ = [
    "evaluate_by_name",
    "evaluate_models",
    "publish_trained_forest",
    "score_extracts",
    "score_extracts_with_final_model",
]


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    experiment_dir: str,
    names: Sequence[str],
    use_val: bool = True,
    use_test: bool = False,
    store_results: bool = True,
    write_reports: bool = True,
) -> DataFrame:
    """Evaluate saved models on the raw train split and optionally val and test, applying each model's preprocessing."""
    splits = ["train", *["val"] * use_val, *["test"] * use_test]
    results_df = Experiment(Outputs(spark, experiment_dir)).evaluate(
        ensure_parallelism(read_cohort(spark, data_dir)),
        dict.fromkeys(names, splits),
        store_results,
        write_reports,
    )
    return _select_result_columns(results_df)


def _select_result_columns(results_df: DataFrame) -> DataFrame:
    return results_df.selectExpr(
        "model",
        "split",
        "n_features",
        "n_rows",
        "tp + fn AS n_defaults",
        *COUNTS,
        *METRICS
    )


def evaluate_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save three models with different preprocessing, then load each by name and evaluate its splits."""
    experiment = Experiment(Outputs(spark, output_dir))
    cohort = read_cohort(spark, data_dir)
    prepare = partial(PreparedSets.of, cohort)
    adaboost = CLASSIFIERS["adaboost"]
    run_concurrently(
        spark,
        [
            lambda: experiment.train(
                prepare(DERIVED).with_best(15, "anova"), {"selected_training": adaboost}
            ),
            lambda: experiment.train(
                prepare(BASELINE), {"svm_kernel": CLASSIFIERS["svm_kernel"]}
            ),
            lambda: experiment.train(
                prepare(REMAPPED),
                {"gradient_boosting": CLASSIFIERS["gradient_boosting"]},
            ),
        ],
    )
    splits_by_model = {
        "selected_training": ("train", "val"),
        "svm_kernel": ("train", "val", "test"),
        "gradient_boosting": ("train", "test"),
    }
    return _select_result_columns(
        experiment.evaluate(ensure_parallelism(cohort), splits_by_model)
    )


def score_extracts(
    spark: SparkSession,
    data_dir: str,
    experiment_dir: str,
    model_name: str = FINAL_MODEL,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Score valid extract records with a saved model, writing them to ``scores`` and invalid records to ``quarantine``.

    A rerun overwrites both tables.
    """
    model = Experiment(Outputs(spark, experiment_dir)).store.load(model_name)
    outputs = Outputs(spark, output_dir)
    validated_df = read_validated_extracts(spark, data_dir, csv_path)
    outputs.table("quarantine", extracts.rejected_lines(validated_df))
    scored_df = model.transform(extracts.accepted_lines(validated_df))
    return outputs.table(
        "scores",
        scored_df.select("line_id", "file_name", "id", "target", "score", "prediction"),
    )


def score_extracts_with_final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the final forest, then score the extracts using only the saved model artifacts."""
    outputs, (_, sampled_datasets) = Outputs(spark, output_dir), final_sets(
        manual_sets(spark, data_dir)
    )
    Experiment(outputs).train(
        sampled_datasets, {FINAL_MODEL: TUNED_SAMPLED[FINAL_MODEL]}
    )
    return score_extracts(spark, data_dir, outputs.root, FINAL_MODEL, outputs.root)


def publish_trained_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "forest",
    **settings: object
) -> DataFrame:
    """Train a random forest on the raw features and publish it to the ``stored_trees`` table in ``output_dir``.

    The scoring, streaming and explanation jobs can read it from there. Existing trees for ``model_name`` are replaced.
    """
    train_df = filter_splits(read_cohort(spark, data_dir), "train")
    learner = CLASSIFIERS["random_forest"].with_settings(**settings, inputs="ordered")
    class_weights = (
        balanced_weights(class_counts(train_df)) if learner.balanced else [1.0, 1.0]
    )
    trees = stored_trees.extract_forest_trees(
        spark, learner.fit(train_df, FEATURES), class_weights
    )
    return stored_trees.publish_model(
        trees, model_name, Outputs(spark, output_dir).path("stored_trees.parquet")
    )
