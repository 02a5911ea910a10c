"""Sampling jobs: dataset splits, cross-validation folds, class weights, oversampling and undersampling."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import features, splitting
from riskframe.operators.oversampling import smote
from riskframe.operators.preparation import REMAPPED
from riskframe.operators.profiling import split_sizes
from riskframe.plans.loading import normalize_schema
from riskframe.schema import filter_splits
from riskframe.session import run_concurrently
from riskframe.sources.storage import Outputs, materialize
from riskframe.sources.tables import read_cohort

__all__ = [
    "balanced_class_weight",
    "holdout_split",
    "ordered_split",
    "random_split",
    "random_undersample",
    "smote_oversample",
    "smote_oversample_approx",
    "stratified_kfold",
    "three_way_split",
    "train_val_union",
]


def split_cohort(accounts_df: DataFrame, outputs: Outputs, **how: Any) -> DataFrame:
    """Split the labelled accounts, write unlabelled ones to a separate table and report the split sizes."""
    accounts_df = materialize(accounts_df)
    split_result, _ = run_concurrently(
        outputs.spark,
        [
            lambda: splitting.split_rows(features.filter_labelled(accounts_df), **how),
            lambda: outputs.table(
                "unlabelled", features.filter_unlabelled(accounts_df)
            ),
        ],
    )
    outputs.figures("split_sizes", split_result.sizes)
    return split_result.rows


def _assign_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None, **how: Any
) -> DataFrame:
    labels_df = materialize(
        features.filter_labelled(normalize_schema(spark, data_dir)).select(
            "id", "target"
        )
    )
    split_result = splitting.split_rows(labels_df, **how)
    Outputs(spark, output_dir).figures("split_sizes", split_result.sizes)
    return split_result.rows


def three_way_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = 0.15,
    val_size: float | None = 0.15,
    seed: int = 17,
) -> DataFrame:
    """Randomly assign labelled accounts to train, val or test, with exact split sizes and stratified by label."""
    return _assign_splits(
        spark, data_dir, output_dir, test_size=test_size, val_size=val_size, seed=seed
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = 0.2,
    seed: int = 17,
) -> DataFrame:
    """Assign labelled accounts to train or test, stratified by label, with no validation set."""
    return three_way_split(spark, data_dir, output_dir, test_size, None, seed)


def random_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = 0.15,
    val_size: float | None = 0.15,
    seed: int = 17,
) -> DataFrame:
    """Randomly assign labelled accounts to train, val or test, with exact split sizes and no stratification."""
    return _assign_splits(
        spark,
        data_dir,
        output_dir,
        test_size=test_size,
        val_size=val_size,
        seed=seed,
        stratify=False,
    )


def ordered_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = 0.15,
    val_size: float | None = None,
    seed: int = 17,
) -> DataFrame:
    """Assign the labelled accounts with the highest ids to test. Any validation set is sampled from the rest."""
    sizes = {"test_size": test_size, "val_size": val_size}
    return _assign_splits(
        spark, data_dir, output_dir, **sizes, seed=seed, shuffle=False, stratify=False
    )


def _read_train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_splits(read_cohort(spark, data_dir), "train").select("id", "target")


def stratified_kfold(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Assign training rows to equal-sized stratified folds for both 3-fold and 5-fold cross-validation."""
    return splitting.with_folds(
        _read_train_labels(spark, data_dir), {"fold_of_3": 3, "fold_of_5": 5}, seed
    )


def balanced_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training row so that both classes have the same total weight."""
    return splitting.with_class_weight(_read_train_labels(spark, data_dir))


def train_val_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the validation set into the training set for a final fit and report the new split sizes."""
    merged_df = splitting.merge_val_into_train(read_cohort(spark, data_dir))
    Outputs(spark, output_dir).figures("split_sizes", split_sizes(merged_df))
    return merged_df


def random_undersample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.33,
    seed: int = 1,
) -> DataFrame:
    """Drop a random fraction ``share`` of non-defaulters from train and validation; return each row's ``kept`` flag.

    Retained rows are written with their features to ``undersampled``, and their count and default rate are reported.
    """
    outputs = Outputs(spark, output_dir)
    flagged_df = splitting.mark_undersampled(
        filter_splits(read_cohort(spark, data_dir), "train", "val"), share, seed
    )
    n_non_defaults, n_defaults = splitting.class_counts(
        outputs.table("undersampled", flagged_df.where("kept").drop("kept"))
    )
    n_rows = n_non_defaults + n_defaults
    outputs.figures(
        "undersampled",
        {"n_rows": n_rows, "default_rate": n_defaults / n_rows if n_rows else None},
    )
    return flagged_df.select("id", "split", "target", "kept")


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    neighbors: int = 5,
    seed: int = 17,
    ratio: float = 1.0,
) -> DataFrame:
    """Balance the training set with SMOTE, interpolating between minority rows and their exact nearest neighbours.

    The minority class is oversampled to ``ratio`` times the size of the majority class.
    """
    return smote_oversample_approx(spark, data_dir, neighbors, seed, 1.0, ratio)


def smote_oversample_approx(
    spark: SparkSession,
    data_dir: str,
    neighbors: int = 5,
    seed: int = 17,
    recall: float = 0.9,
    ratio: float = 1.0,
) -> DataFrame:
    """Apply SMOTE using approximate nearest neighbours at the given ``recall``, for very large training sets."""
    return smote(
        REMAPPED.reshape(filter_splits(read_cohort(spark, data_dir), "train")),
        neighbors,
        seed,
        recall,
        ratio,
    )
