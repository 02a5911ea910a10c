"""Feature engineering jobs: encoding, derived columns, outlier capping and scaling, fitted on training rows only."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.account_features import FEATURE_GROUPS
from riskframe.operators import features, outliers, scaling
from riskframe.operators.preparation import (
    BASELINE,
    ENGINEERED,
    MANUAL_FEATURES,
    Recipe,
    build_manual_recipe,
)
from riskframe.plans.loading import normalize_schema
from riskframe.plans.sampling import split_cohort
from riskframe.schema import AMOUNTS, BILLS, PAYMENTS, STATUSES, filter_splits
from riskframe.session import run_concurrently
from riskframe.sources.csv_sets import CsvSets
from riskframe.sources.storage import Outputs
from riskframe.sources.tables import read_cohort

__all__ = [
    "category_flags",
    "category_remap_flags",
    "engineered_features",
    "export_treated_sets",
    "outlier_cap",
    "outlier_fences",
    "outlier_fences_approx",
    "outlier_report",
    "prepare_baseline_features",
    "prepare_engineered_features",
    "prepare_manual_features",
    "scaler_fit",
    "standardize",
]

CAPPED_COLUMNS = ("limit_bal", *PAYMENTS)
SCALED_COLUMNS = ("limit_bal", *STATUSES, *BILLS, *PAYMENTS)
TREATED_SUFFIX = "treated_v2"


def category_flags(
    spark: SparkSession, data_dir: str, keep_original: bool = False
) -> DataFrame:
    """Encode sex, marriage and education as six binary flags in all three splits."""
    return features.category_flags(
        read_cohort(spark, data_dir), keep_original=keep_original
    )


def category_remap_flags(
    spark: SparkSession,
    data_dir: str,
    mappings: Mapping[str, Mapping[int, int]] = features.CODE_MAPPINGS,
) -> DataFrame:
    """Recode education using ``mappings`` and replace sex and marriage with three flags in all three splits."""
    return features.category_remap_flags(read_cohort(spark, data_dir), mappings)


def engineered_features(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] = tuple(FEATURE_GROUPS),
    drop: Sequence[str] = BILLS + PAYMENTS,
) -> DataFrame:
    """Replace the twelve monthly amounts with 30 ratios, delays, change rates and totals in all three splits."""
    return features.derive_features(read_cohort(spark, data_dir), groups, drop)


def outlier_fences(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = CAPPED_COLUMNS,
    exclude: bool = False,
) -> DataFrame:
    """Compute exact quartiles and outlier fences for the credit limit and each payment on the training set."""
    train_df = filter_splits(read_cohort(spark, data_dir), "train")
    return outliers.fence_table(spark, outliers.fit_fences(train_df, columns, exclude))


def outlier_fences_approx(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = AMOUNTS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate outlier fences for all amount columns in one scan of the training set, within ``rank_error``."""
    return outliers.sketch_fences(
        filter_splits(read_cohort(spark, data_dir), "train"),
        columns,
        rank_error=rank_error,
    )


def outlier_report(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = CAPPED_COLUMNS,
    exclude: bool = False,
) -> DataFrame:
    """Count outliers per column and split, using fences fitted on the training set."""
    cohort_df = read_cohort(spark, data_dir)
    return outliers.outlier_report(
        cohort_df,
        outliers.fit_fences(filter_splits(cohort_df, "train"), columns, exclude),
    )


def outlier_cap(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = CAPPED_COLUMNS,
    exclude: bool = False,
) -> DataFrame:
    """Cap the credit limit and payments in all three splits, using fences fitted on the training set."""
    cohort_df = read_cohort(spark, data_dir)
    return outliers.cap_outliers(
        cohort_df,
        outliers.fit_fences(filter_splits(cohort_df, "train"), columns, exclude),
    )


def scaler_fit(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SCALED_COLUMNS,
    exclude: bool = False,
) -> DataFrame:
    """Compute the mean and population standard deviation of each numeric feature on the training set."""
    train_df = filter_splits(read_cohort(spark, data_dir), "train")
    return scaling.scaler_table(spark, scaling.fit_scaler(train_df, columns, exclude))


def standardize(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SCALED_COLUMNS,
    exclude: bool = False,
) -> DataFrame:
    """Standardise the numeric features in all three splits, using training set statistics."""
    cohort_df = read_cohort(spark, data_dir)
    return scaling.standardize(
        cohort_df,
        scaling.fit_scaler(filter_splits(cohort_df, "train"), columns, exclude),
    )


def _prepare_cohort(cohort_df: DataFrame, recipe: Recipe) -> DataFrame:
    return recipe.fit(filter_splits(cohort_df, "train")).transform(cohort_df)


def prepare_baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the 26 baseline features for modelling: flags, capped amounts and standardised numeric columns."""
    return _prepare_cohort(read_cohort(spark, data_dir), BASELINE)


def prepare_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the 44 engineered features for modelling: flags and derived columns, capped and standardised."""
    return _prepare_cohort(read_cohort(spark, data_dir), ENGINEERED)


def prepare_manual_features(
    spark: SparkSession, data_dir: str, names: Sequence[str] = MANUAL_FEATURES
) -> DataFrame:
    """Prepare manually selected original and engineered features, by default the 17 used in the final models."""
    return _prepare_cohort(
        read_cohort(spark, data_dir), build_manual_recipe(tuple(names))
    )


def export_treated_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    suffix: str = TREATED_SUFFIX,
    seed: int = 17,
    scale: bool = True,
) -> DataFrame:
    """Split the raw accounts, compute the engineered features, export the three splits as CSV and return their rows.

    Unlabelled accounts go to a separate table. Split sizes and outlier counts before capping are reported.
    If ``scale`` is false, the features are capped but not standardised.
    """
    outputs = Outputs(spark, output_dir)
    cohort_df = split_cohort(normalize_schema(spark, data_dir), outputs, seed=seed)
    preparation = replace(ENGINEERED, scale=scale).fit(
        filter_splits(cohort_df, "train")
    )
    csv_sets = CsvSets(spark, outputs.root, suffix)
    report_df = outliers.outlier_report(
        ENGINEERED.reshape(cohort_df), preparation.fences
    )
    run_concurrently(
        spark,
        [
            lambda: csv_sets.write(preparation.transform(cohort_df)),
            lambda: outputs.reports({"outliers": report_df}),
        ],
    )
    return csv_sets.read()
