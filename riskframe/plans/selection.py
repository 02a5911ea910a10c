"""Feature selection jobs: score features against the default label, using only the training set."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import selection
from riskframe.operators.features import select_features
from riskframe.operators.preparation import DERIVED
from riskframe.schema import filter_splits
from riskframe.sources.storage import Outputs
from riskframe.sources.tables import read_cohort

__all__ = [
    "anova_f_score",
    "mutual_information",
    "mutual_information_binned",
    "select_k_best_anova",
    "select_k_best_mutual_information",
]


def anova_f_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's one-way ANOVA F-score between defaulters and non-defaulters."""
    return selection.anova_f_scores(
        filter_splits(read_cohort(spark, data_dir), "train")
    )


def mutual_information(
    spark: SparkSession, data_dir: str, neighbors: int = 3
) -> DataFrame:
    """Estimate each feature's mutual information with the label using nearest neighbours."""
    return selection.mutual_information(
        filter_splits(read_cohort(spark, data_dir), "train"), neighbors
    )


def mutual_information_binned(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compute mutual information between each quantile-binned feature and the label, for very large training sets."""
    return selection.binned_mutual_information(
        filter_splits(read_cohort(spark, data_dir), "train"), n_bins
    )


def _select_engineered(
    spark: SparkSession, data_dir: str, output_dir: str | None, k: int, method: str
) -> DataFrame:
    candidates_df = DERIVED.reshape(read_cohort(spark, data_dir))
    top_k = selection.select_k_best(filter_splits(candidates_df, "train"), k, method)
    Outputs(spark, output_dir).table(
        "selected",
        select_features(candidates_df, top_k.features),
        partition_by=["split"],
    )
    return top_k.ranking


def select_k_best_anova(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 15,
    method: str = "anova",
) -> DataFrame:
    """Rank the engineered features by ANOVA F-score and write all splits with the top ``k`` to ``selected``."""
    return _select_engineered(spark, data_dir, output_dir, k, method).drop("n_values")


def select_k_best_mutual_information(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 20,
    method: str = "mutual_information",
) -> DataFrame:
    """Rank the engineered features by mutual information and write all splits with the top ``k`` to ``selected``."""
    return _select_engineered(spark, data_dir, output_dir, k, method)
