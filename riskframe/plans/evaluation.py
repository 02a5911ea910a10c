"""Evaluation jobs for logged predictions and hyperparameter searches.

Predictions with a missing target or score are excluded, rows are not deduplicated, and a score of 0.5 or more
predicts a default.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.metrics import COUNTS, METRICS
from riskframe.operators import curves, evaluation, search_log, thresholds
from riskframe.sources.tables import read_table

__all__ = [
    "best_search_candidate",
    "calibration_curve",
    "classification_report",
    "confusion_matrix",
    "cv_results",
    "leaderboard",
    "precision_recall_curve",
    "ranking_metrics",
    "ranking_metrics_approx",
    "roc_curve",
    "split_metrics",
    "threshold_labels",
    "threshold_sweep",
]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores").select(
        "model_name", "id", "split", "target", "score"
    )


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model and split."""
    matrix_df = evaluation.confusion_matrix(_counts(spark, data_dir))
    return matrix_df.select(
        "model_name", "split", *COUNTS, "predicted_1", "predicted_0", "n_skipped"
    )


def split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded F1, recall, precision and balanced accuracy for each model and split."""
    return evaluation.with_metrics(_counts(spark, data_dir)).select(
        "model_name", "split", "n_rows", *METRICS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, with accuracy and averages, for each model and split."""
    return evaluation.classification_report(_counts(spark, data_dir))


def leaderboard(
    spark: SparkSession, data_dir: str, rank_by: str = "val_f1_score"
) -> DataFrame:
    """Return rounded metrics for all models, ranked by ``rank_by``."""
    return evaluation.leaderboard(_counts(spark, data_dir), rank_by)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each model and split, with one point per distinct score."""
    return curves.roc_curve(curves.operating_points(_scores(spark, data_dir)))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each model and split, with one point per distinct score."""
    return curves.precision_recall_curve(
        curves.operating_points(_scores(spark, data_dir))
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for each model and split."""
    return curves.ranking_metrics(curves.operating_points(_scores(spark, data_dir)))


def ranking_metrics_approx(
    spark: SparkSession,
    data_dir: str,
    auc_error: float = 0.002,
    precision_error: float = 0.01,
) -> DataFrame:
    """Estimate ROC AUC and average precision within the given error bounds, for logs too large to sort."""
    return curves.estimate_ranking_metrics(
        _scores(spark, data_dir), auc_error=auc_error, precision_error=precision_error
    )


def calibration_curve(spark: SparkSession, data_dir: str, n_bins: int = 5) -> DataFrame:
    """Compare predicted and observed default rates in equal-width score bins for each model and split."""
    return curves.calibration_curve(_scores(spark, data_dir), n_bins=n_bins)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 at the 100 thresholds from 0.00 to 0.99 for each model and split, and flag the best one."""
    return thresholds.threshold_sweep(_scores(spark, data_dir))


def threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged score to a binary prediction using its model's best validation threshold."""
    return thresholds.threshold_labels(_scores(spark, data_dir))


def cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation score mean, spread and rank for each candidate in each logged search."""
    return search_log.cv_results(read_table(spark, data_dir, "search_folds"))


def best_search_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters from the final iteration of each logged search."""
    return search_log.best_candidates(read_table(spark, data_dir, "search_folds"))
