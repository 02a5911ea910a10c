"""Fit outlier fences on the training set, then use them to count or cap outliers in any dataset."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    double,
    melt,
    nan_to_null,
    quoted,
    apply_column_exprs,
)
from riskframe.operators.order_statistics import SortedValues
from riskframe.schema import resolve_columns
from riskframe.sources.storage import small_table

# Tukey's rule: the cutoff is this many interquartile ranges above the third quartile.
IQR_MULTIPLIER = 1.5


class Fence(NamedTuple):
    """The quartiles and outlier cutoff of one column. The bounds, ``-cut`` and ``cut``, are symmetric about 0."""

    n_values: int = 0
    q1: float | None = None
    q3: float | None = None

    @property
    def cut(self) -> float | None:
        return self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1) if self.n_values else None


def fit_fences(
    train_df: DataFrame, columns: Iterable[str], exclude: bool = False
) -> dict[str, Fence]:
    """Compute exact fences for ``columns``, or for all other features if ``exclude`` is set. Ignores null and NaN."""
    feature_names = resolve_columns(train_df, columns, exclude)
    if not feature_names:
        return {}
    values = SortedValues(
        melt(train_df, feature_names).where("value IS NOT NULL AND NOT isnan(value)")
    )
    quartiles = values.quantiles([0.25, 0.75])
    return {
        name: Fence(values.sizes.get(index, 0), *quartiles.get(index, ()))
        for index, name in enumerate(feature_names)
    }


def fence_table(spark: SparkSession, fences: Mapping[str, Fence]) -> DataFrame:
    records = [(name, *fence, fence.cut) for name, fence in fences.items()]
    return small_table(
        spark,
        records,
        "feature string, n_values bigint, q1 double, q3 double, cut double",
    )


def sketch_fences(
    train_df: DataFrame,
    columns: Iterable[str],
    exclude: bool = False,
    rank_error: float = 0.001,
) -> DataFrame:
    """Build a fence table in one scan, using approximate quartiles with relative rank error at most ``rank_error``."""
    feature_names = resolve_columns(train_df, columns, exclude)
    quartiles = F.percentile_approx("value", [0.25, 0.75], round(2 / rank_error))
    all_series_df = small_table(
        train_df.sparkSession, zip(range(len(feature_names))), "series int"
    )
    return (
        melt(train_df, feature_names)
        .selectExpr("series", "nanvl(value, NULL) AS value")
        .unionByName(all_series_df, allowMissingColumns=True)
        .groupBy("series")
        .agg(
            F.count("value").alias("n_values"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
        .withColumn("feature", F.lit(feature_names)[F.col("series")])
        .selectExpr(
            "feature",
            "n_values",
            "q1",
            "q3",
            f"q3 + {double(IQR_MULTIPLIER)} * (q3 - q1) AS cut",
        )
    )


def cap_outliers(df: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    """Clip values to their column's fence. The upper bound is checked first, which matters for a negative cutoff."""
    exprs = {}
    for name, fence in fences.items():
        value = f"nanvl({quoted(name)}, NULL)"
        cutoff = double(fence.cut)
        exprs[name] = (
            f"CASE WHEN {value} > {cutoff} THEN {cutoff} WHEN {value} < -{cutoff} THEN 0D - {cutoff} ELSE {value} END"
        )
    return apply_column_exprs(df, exprs)


def outlier_report(df: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    """Report outliers per feature and split, as a count and as a percentage of the split's rows."""
    outlier_stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.expr(f"{cutoff} AS cut"),
            F.expr(
                f"count_if({quoted(name)} > {cutoff} OR {quoted(name)} < -{cutoff}) AS n_outliers"
            ),
        )
        for name, cutoff in (
            (name, double(fence.cut)) for name, fence in fences.items()
        )
    ]
    return (
        nan_to_null(df)
        .groupBy("split")
        .agg(F.count("*").alias("n_rows"), F.array(*outlier_stats).alias("findings"))
        .selectExpr("split", "n_rows", "inline(findings)")
        .selectExpr(
            "feature",
            "split",
            "cut",
            "n_rows",
            "n_outliers",
            "100 * n_outliers / n_rows AS outlier_pct",
        )
    )
