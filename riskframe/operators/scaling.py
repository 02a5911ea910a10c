"""Standardisation using the mean and population standard deviation of the training set.

Spark ML's ``StandardScaler`` divides by the sample standard deviation and cannot pass missing values through.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import double, melt_finite, quoted, apply_column_exprs
from riskframe.schema import resolve_columns
from riskframe.sources.storage import small_table


class Moments(NamedTuple):
    """The count, mean and population standard deviation of a column's finite values."""

    n_values: int = 0
    mean: float | None = None
    std: float | None = None

    @property
    def scale(self) -> float | None:
        """The scaling divisor: the standard deviation, or 1 for a constant column so that it is only centred."""
        return 1.0 if self.std == 0 else self.std


def fit_scaler(
    train: DataFrame, columns: Iterable[str], exclude: bool = False
) -> dict[str, Moments]:
    """Compute the moments of ``columns`` (or of all other features if ``exclude`` is set) in a single scan."""
    feature_cols = resolve_columns(train, columns, exclude)
    if not feature_cols:
        return {}
    # Detect constant columns with min = max, because summing equal values accumulates floating-point error.
    moments_df = (
        melt_finite(train, feature_cols)
        .groupBy("series")
        .agg(
            F.count("*"),
            F.expr("if(min(value) = max(value), min(value), avg(value))"),
            F.expr("if(min(value) = max(value), 0D, stddev_pop(value))"),
        )
    )
    moments_by_col = {
        feature_cols[series]: Moments(*stats) for series, *stats in moments_df.collect()
    }
    return {name: moments_by_col.get(name, Moments()) for name in feature_cols}


def scaler_table(spark: SparkSession, scaler: Mapping[str, Moments]) -> DataFrame:
    records = [(name, *moments, moments.scale) for name, moments in scaler.items()]
    return small_table(
        spark,
        records,
        "feature string, n_values bigint, mean double, std double, scale double",
    )


def standardize(df: DataFrame, scaler: Mapping[str, Moments]) -> DataFrame:
    """Centre and scale the fitted columns. Null and NaN values yield null, and infinite values are preserved."""
    column_exprs = {
        name: f"(nanvl({quoted(name)}, NULL) - {double(moments.mean)}) / {double(moments.scale)}"
        for name, moments in scaler.items()
    }
    return apply_column_exprs(df, column_exprs)
