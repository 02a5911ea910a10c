"""Model serving jobs: batch scoring with stored models, evaluation against outcomes and model registry updates."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.metrics import COUNTS
from riskframe.models.base import score_with_all
from riskframe.models.registry import ModelRegistry
from riskframe.models.stored_trees import load_forests
from riskframe.operators.evaluation import confusion_counts, with_metrics
from riskframe.operators.snapshots import OUTCOMES, latest_snapshots, with_outcomes
from riskframe.session import run_concurrently, ensure_parallelism
from riskframe.sources.storage import Outputs, materialize, small_table
from riskframe.sources.tables import read_cohort, read_table

__all__ = ["evaluate_stored_models", "model_registry_upsert", "predict_scores"]


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's probability of default and predicted label from every stored tree model."""
    models = load_forests(read_table(spark, data_dir, "stored_trees"))
    scored_df = score_with_all(
        ensure_parallelism(read_cohort(spark, data_dir)), models, "model_name"
    )
    return scored_df.select("model_name", "id", "split", "score", "prediction")


def evaluate_stored_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each active account's latest snapshot with every stored model and evaluate against its outcome.

    Accounts with missing or conflicting outcomes are excluded, and their counts are reported.
    """
    feed_df = read_table(spark, data_dir, "account_feed")
    outcomes_df = read_table(spark, data_dir, "account_outcomes")
    accounts_df, models = run_concurrently(
        spark,
        [
            lambda: materialize(with_outcomes(latest_snapshots(feed_df), outcomes_df)),
            lambda: load_forests(read_table(spark, data_dir, "stored_trees")),
        ],
    )
    outcome_counts = dict(accounts_df.groupBy("outcome").count().collect())
    Outputs(spark, output_dir).figures(
        "outcomes", {outcome: outcome_counts.get(outcome, 0) for outcome in OUTCOMES}
    )
    scored_df = score_with_all(
        ensure_parallelism(accounts_df).where("target IS NOT NULL"),
        models,
        "model_name",
    )
    confusion_df = confusion_counts(scored_df, ["model_name"])
    all_models_df = small_table(spark, zip(models), "model_name string").join(
        confusion_df, "model_name", "left"
    )
    return with_metrics(all_models_df.select("model_name", "n_rows", *COUNTS).fillna(0))


def model_registry_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert saved model notes and logged validation results into the registry and return its contents."""
    registry = ModelRegistry(spark, Outputs(spark, output_dir).path("registry"))
    run_concurrently(
        spark,
        [
            lambda: registry.merge_notes(read_table(spark, data_dir, "model_notes")),
            lambda: registry.merge_results(read_table(spark, data_dir, "model_scores")),
        ],
    )
    return registry.read()
