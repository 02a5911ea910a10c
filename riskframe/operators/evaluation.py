"""Confusion counts and the metrics, reports and leaderboards derived from them.

A *scored table* has ``target``, ``score`` and the grouping columns. Its ``prediction`` column, if present, is the
predicted class; otherwise a score of 0.5 or more predicts a default. A single aggregation reduces the table to four
counts per group, and everything else is derived from those.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.metrics import COUNTS, METRICS, metric_expr, share
from riskframe.schema import SPLITS
from riskframe.sources.storage import materialize

DEFAULT_GROUP_COLUMNS = ("model_name", "split")
VALID_PREDICTION_FILTER = (
    "target IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)"
)
DEFAULT_THRESHOLD = 0.5


def count_predictions(
    scored_df: DataFrame, group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn``, ``tp``, their total (``n_rows``) and invalid rows (``n_skipped``) per group."""
    prediction = (
        "prediction"
        if "prediction" in scored_df.columns
        else f"int(score >= {DEFAULT_THRESHOLD}D)"
    )
    return (
        scored_df.withColumn(
            "_cell",
            F.expr(f"if({VALID_PREDICTION_FILTER}, 2 * target + {prediction}, NULL)"),
        )
        .groupBy(*group_cols)
        .agg(
            F.count("_cell").alias("n_rows"),
            *(
                F.expr(f"count_if(_cell = {cell}) AS {name}")
                for cell, name in enumerate(COUNTS)
            ),
            F.expr("count_if(_cell IS NULL) AS n_skipped"),
        )
    )


def confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS
) -> DataFrame:
    """Return :func:`count_predictions` for groups with at least one valid row."""
    return count_predictions(scored_df, group_cols).where("n_rows > 0")


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Append the number of rows predicted as each class."""
    return counts_df.selectExpr("*", "tp + fp AS predicted_1", "tn + fn AS predicted_0")


def with_metrics(counts_df: DataFrame, rounded: bool = False) -> DataFrame:
    """Append F1, recall, precision and balanced accuracy. Undefined metrics are set to 0."""
    return counts_df.selectExpr(
        "*", *(f"{metric_expr(name, rounded)} AS {name}" for name in METRICS)
    )


def classification_report(
    counts_df: DataFrame, group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS
) -> DataFrame:
    """Report precision, recall, F1 and support for each class present, plus accuracy, macro and weighted averages."""
    metric_names = ("precision_score", "recall_score", "f1_score")

    def build_row_expr(
        label: str,
        values: Sequence[str],
        support: str = "n_rows",
        is_present: str = "true",
    ) -> str:
        metric_fields = ", ".join(
            f"{value} AS {name}" for name, value in zip(metric_names, values)
        )
        return f"struct('{label}' AS label, {metric_fields}, {support} AS support, {is_present} AS occurs)"

    def build_class_row_expr(
        label: str, true_positives: str, false_positives: str, false_negatives: str
    ) -> str:
        support = f"{true_positives} + {false_negatives}"
        precision = share(true_positives, f"{true_positives} + {false_positives}")
        recall = share(true_positives, support)
        f1 = share(f"2 * {true_positives}", f"2 * {true_positives} + fp + fn")
        return build_row_expr(
            label, [precision, recall, f1], support, f"{true_positives} + fp + fn > 0"
        )

    summary_exprs = [
        build_row_expr(
            "accuracy", ["double(NULL)", "double(NULL)", "(tn + tp) / n_rows"]
        ),
        build_row_expr(
            "macro avg",
            [
                f"(c0.{name} + c1.{name}) / (int(c0.occurs) + int(c1.occurs))"
                for name in metric_names
            ],
        ),
        build_row_expr(
            "weighted avg",
            [
                f"(c0.{name} * c0.support + c1.{name} * c1.support) / n_rows"
                for name in metric_names
            ],
        ),
    ]
    class_exprs = [
        f"{build_class_row_expr('0', 'tn', 'fn', 'fp')} AS c0",
        f"{build_class_row_expr('1', 'tp', 'fp', 'fn')} AS c1",
    ]
    return (
        counts_df.selectExpr("*", *class_exprs)
        .selectExpr(*group_cols, f"inline(array(c0, c1, {', '.join(summary_exprs)}))")
        .where("occurs")
        .drop("occurs")
    )


def leaderboard(
    counts_df: DataFrame, rank_by: str = "val_f1_score", model_col: str = "model_name"
) -> DataFrame:
    """Return one row per model with its rounded metrics for every split and a ``model_rank`` based on ``rank_by``.

    Ties share a rank, and models missing that metric tie for last place.
    """
    metric_exprs = {
        f"{split}_{name}": f"max(if(split = '{split}', {name}, NULL))"
        for split in SPLITS
        for name in METRICS
    }
    if rank_by not in metric_exprs:
        raise ValueError(
            f"Cannot rank by {rank_by!r}; expected one of {list(metric_exprs)}."
        )
    pivot_cols = [F.expr(expr).alias(name) for name, expr in metric_exprs.items()]
    leaderboard_df = materialize(
        with_metrics(counts_df, rounded=True).groupBy(model_col).agg(*pivot_cols)
    )
    # A rounded metric has only 101 possible values, so derive ranks from a histogram to avoid sorting the models.
    metric_bin = F.expr(f"coalesce(int(round({rank_by} * 100)) + 1, 0)")
    histogram = leaderboard_df.groupBy(metric_bin).count().collect()
    ranks = [
        1 + sum(count for other_bin, count in histogram if other_bin > current_bin)
        for current_bin in range(102)
    ]
    return leaderboard_df.withColumn(
        "model_rank", F.expr(f"array({', '.join(map(str, ranks))})")[metric_bin]
    )
