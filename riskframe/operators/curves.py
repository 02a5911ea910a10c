"""Ranking and calibration metrics: ROC and precision-recall curves, their areas, and calibration curves.

All are computed from a scored table (see :mod:`riskframe.operators.evaluation`) and skip rows with no target or score.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import INFINITY, double
from riskframe.functions.metrics import share
from riskframe.operators.bands import band_edges, running_totals
from riskframe.operators.evaluation import (
    VALID_PREDICTION_FILTER,
    DEFAULT_GROUP_COLUMNS,
)
from riskframe.operators.joins import look_up
from riskframe.sources.storage import materialize

# Equal-width bins in log-odds preserve resolution for scores near 0 and 1. At most 2 * 21 * 256 bins per group.
_GRID_CELL = (
    "floor(256 * (ln(greatest(score, 1e-9D)) - ln(greatest(1 - score, 1e-9D))))"
)

_CLASS_COUNTS = ("count_if(target = 1) AS pos", "count_if(target = 0) AS neg")

# Area-under-curve aggregates. Each step has ``pos`` and ``neg`` tied rows and cumulative counts ``tp`` and ``fp``.
_AREAS = (
    "sum(pos) AS n_pos",
    "sum(neg) AS n_neg",
    "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc",
    f"{share('sum(pos * (tp / (tp + fp)))', 'sum(pos)')} AS average_precision",
)


def operating_points(
    scored_df: DataFrame, group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS
) -> DataFrame:
    """Return class counts for each group and distinct score (``threshold``).

    ``pos`` and ``neg`` count rows at the threshold, ``tp`` and ``fp`` count rows at or above it, and ``n_pos`` and
    ``n_neg`` are the group totals.
    """
    valid_df = scored_df.where(VALID_PREDICTION_FILTER).selectExpr(
        *group_cols, "score AS threshold", "target AS pos", "1 - target AS neg"
    )
    return running_totals(
        valid_df,
        group_cols,
        "threshold",
        ["pos", "neg"],
        band_edges(scored_df, "score"),
    ).withColumnsRenamed(
        {
            "pos_so_far": "tp",
            "neg_so_far": "fp",
            "pos_total": "n_pos",
            "neg_total": "n_neg",
        }
    )


def _add_origin_point(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a point per group with an infinite threshold, at which no row is predicted positive."""
    point = "struct(threshold, tp, fp)"
    origin = f"struct({INFINITY} AS threshold, 0L AS tp, 0L AS fp)"
    is_highest = "tp = pos AND fp = neg"
    return points_df.selectExpr(
        *group_cols,
        "n_pos",
        "n_neg",
        f"inline(if({is_highest}, array({origin}, {point}), array({point})))",
    )


def roc_curve(
    points_df: DataFrame, group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS
) -> DataFrame:
    """Compute TPR and FPR at each of the :func:`operating_points`. A rate is null if its class is absent."""
    return _add_origin_point(points_df, group_cols).selectExpr(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, n_pos) AS tpr",
        "try_divide(fp, n_neg) AS fpr",
    )


def precision_recall_curve(
    points_df: DataFrame, group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS
) -> DataFrame:
    """Compute precision and recall at each of the :func:`operating_points`, starting from precision 1."""
    return _add_origin_point(points_df, group_cols).selectExpr(
        *group_cols,
        "threshold",
        "tp + fp AS n_predicted",
        "coalesce(try_divide(tp, tp + fp), 1D) AS precision_score",
        f"{share('tp', 'n_pos')} AS recall_score",
    )


def ranking_metrics(
    points_df: DataFrame, group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS
) -> DataFrame:
    """Compute exact ROC AUC, with half credit for ties, and non-interpolated average precision."""
    return points_df.groupBy(*group_cols).agg(*map(F.expr, _AREAS))


def estimate_ranking_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS,
    auc_error: float = 0.002,
    precision_error: float = 0.01,
) -> DataFrame:
    """Approximate :func:`ranking_metrics` within the given absolute errors, usually with one scan and no sort.

    Scores are counted in fixed bins, and rows in the same bin are treated as ties. The counts also bound the error
    from ignoring the order within each bin. Groups whose scores are so concentrated that a bound exceeds its
    tolerance fall back to the exact computation.
    """
    cumulative_window = Window.partitionBy(*group_cols).orderBy(F.desc("cell"))
    bins_df = (
        scored_df.where(VALID_PREDICTION_FILTER)
        .groupBy(*group_cols, F.expr(_GRID_CELL).alias("cell"))
        .agg(*map(F.expr, _CLASS_COUNTS), F.expr("min(score) < max(score) AS mixed"))
        .withColumns(
            {
                "tp": F.sum("pos").over(cumulative_window),
                "fp": F.sum("neg").over(cumulative_window),
            }
        )
    )
    max_precision = "tp / (tp + fp - neg)"
    min_precision = "(tp - pos + 1) / (tp - pos + 1 + fp)"
    within_tolerance = f"""
        sum(if(mixed, double(pos) * neg / 2, 0)) <= {double(auc_error)} * sum(pos) * sum(neg)
        AND sum(if(mixed AND pos > 0, pos * ({max_precision} - {min_precision}), 0)) <= {double(precision_error)} * sum(pos)"""
    estimates_df = materialize(
        bins_df.groupBy(*group_cols).agg(
            *map(F.expr, _AREAS), F.expr(within_tolerance).alias("settled")
        )
    )
    accepted_df = estimates_df.where("settled").drop("settled")
    fallback_groups_df = estimates_df.where("NOT settled").select(*group_cols)
    if fallback_groups_df.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        ranking_metrics(
            operating_points(
                look_up(scored_df, fallback_groups_df, group_cols, "semi"), group_cols
            ),
            group_cols,
        )
    )


def calibration_curve(
    scored_df: DataFrame,
    group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS,
    n_bins: int = 5,
) -> DataFrame:
    """Compute the mean score and observed default rate per equal-width score bin. Upper bin edges are inclusive."""
    bin_expr = " + ".join(
        ["0", *(f"int(score > {double(edge / n_bins)})" for edge in range(1, n_bins))]
    )
    return (
        scored_df.where(VALID_PREDICTION_FILTER)
        .groupBy(*group_cols, F.expr(bin_expr).alias("bin"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("score").alias("mean_score"),
            F.avg("target").alias("positive_rate"),
        )
    )
