"""Tune and apply the decision threshold at which an account is predicted to default."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import nan_to_null
from riskframe.functions.metrics import metric_expr
from riskframe.operators.evaluation import (
    DEFAULT_THRESHOLD,
    VALID_PREDICTION_FILTER,
    DEFAULT_GROUP_COLUMNS,
)
from riskframe.operators.joins import look_up
from riskframe.schema import filter_splits

STEPS = 100


def threshold_sweep(
    df: DataFrame, by: Sequence[str] = DEFAULT_GROUP_COLUMNS, steps: int = STEPS
) -> DataFrame:
    """Compute F1 per group at thresholds 0, 1/steps, 2/steps, ...; ``is_best`` marks the first with the highest F1.

    Each row is counted once, in the bin of the highest threshold it meets, and the counts are summed cumulatively.
    Only these counts, one pair per bin, are collected for each group.
    """
    # Multiplying by ``steps`` can round a score across a threshold, so the nearest step is checked by division.
    nearest_step = f"int(least(greatest(score, -1D), 1D) * {steps} + 0.5D)"
    bin_expr = (
        f"least({nearest_step} - int(score < {nearest_step} / {steps}D), {steps - 1})"
    )
    bin_counts_df = (
        df.where(VALID_PREDICTION_FILTER)
        .groupBy(*by, F.expr(bin_expr).alias("step"))
        .agg(
            F.expr(
                "struct(count_if(target = 1) AS pos, count_if(target = 0) AS neg) AS tally"
            )
        )
        .groupBy(*by)
        .agg(
            F.expr("map_from_entries(collect_list(struct(step, tally))) AS tallies"),
            F.sum("tally.pos").alias("n_pos"),
        )
        .selectExpr("*", f"explode(sequence(0, {steps - 1})) AS step")
        .selectExpr(*by, "n_pos", "step", "try_element_at(tallies, step) AS tally")
    )
    window = Window.partitionBy(*by)
    tp, fp = (
        F.expr(f"sum(coalesce(tally.{label}, 0))").over(window.orderBy(F.desc("step")))
        for label in ("pos", "neg")
    )
    return (
        bin_counts_df.withColumns({"tp": tp, "fp": fp})
        .selectExpr(
            *by, "step", f"step / {steps}D AS threshold", "tp", "fp", "n_pos - tp AS fn"
        )
        .withColumn("f1_score", F.expr(metric_expr("f1_score")))
        .withColumn(
            "is_best",
            F.row_number().over(window.orderBy(F.desc("f1_score"), "step")) == 1,
        )
    )


def best_thresholds(
    df: DataFrame, by: Sequence[str] = DEFAULT_GROUP_COLUMNS
) -> DataFrame:
    """Return each group's best threshold, its F1, and the F1 at 0.5 for comparison."""
    return (
        threshold_sweep(df, by)
        .groupBy(*by)
        .agg(
            F.expr("max(if(is_best, threshold, NULL)) AS best_threshold"),
            F.expr("max(f1_score) AS best_f1"),
            F.expr(
                f"max(if(threshold = {DEFAULT_THRESHOLD}D, f1_score, NULL)) AS f1_at_half"
            ),
        )
    )


def threshold_labels(
    df: DataFrame, model_col: str = "model_name", tuning_split: str = "val"
) -> DataFrame:
    """Add each model's best ``threshold`` on ``tuning_split`` and the resulting ``prediction`` to every row.

    Models that cannot be tuned fall back to 0.5, and rows with a missing score are predicted as 0.
    """
    best_df = best_thresholds(filter_splits(df, tuning_split), [model_col]).select(
        model_col, F.col("best_threshold").alias("threshold")
    )
    return (
        look_up(nan_to_null(df), best_df, [model_col])
        .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
        .withColumn("prediction", F.expr("if(score >= threshold, 1, 0)"))
    )
