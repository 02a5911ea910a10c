"""Univariate feature scoring and top-k feature selection.

Each scoring function takes the training set, excludes missing and infinite values per feature, and returns one row
per feature with ``n_values``, the number of values used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import INFINITY, double, melt_finite
from riskframe.operators.mutual_information import neighbor_information
from riskframe.operators.order_statistics import SortedValues
from riskframe.schema import feature_columns
from riskframe.sources.storage import small_table


def _include_all_features(
    scores: DataFrame, feature_cols: Sequence[str], *exprs: str
) -> DataFrame:
    """Map series indices to feature names, using a left join to retain features that have no values."""
    features_df = small_table(
        scores.sparkSession, enumerate(feature_cols), "series int, feature string"
    )
    return features_df.join(scores, "series", "left").selectExpr(
        "feature", "coalesce(n_values, 0) AS n_values", *exprs
    )


def anova_f_scores(train: DataFrame) -> DataFrame:
    """Compute the one-way ANOVA ``f_score``, the ratio of between-class to within-class variance.

    It is null for a constant feature, fewer than three values or a single class, and infinite for a feature that is
    constant within each class.
    """
    feature_cols = feature_columns(train)
    ss_between_expr = "double(min(n)) * max(n) / sum(n) * pow(max(mean) - min(mean), 2)"
    f_score_expr = f"""CASE
        WHEN count(*) < 2 OR sum(n) < 3 OR min(lowest) = max(highest) THEN NULL
        WHEN sum(within) = 0 THEN {INFINITY}
        ELSE {ss_between_expr} / (sum(within) / (sum(n) - 2))
    END"""
    scores = (
        melt_finite(train, feature_cols, "target")
        .groupBy("series", "target")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.expr(
                "if(min(value) = max(value), 0, var_pop(value) * count(*)) AS within"
            ),
        )
        .groupBy("series")
        .agg(F.sum("n").alias("n_values"), F.expr(f_score_expr).alias("f_score"))
    )
    return _include_all_features(scores, feature_cols, "f_score")


def mutual_information(train: DataFrame, neighbors: int = 3) -> DataFrame:
    """Estimate each feature's mutual information with the label (``mi``, in nats) using nearest neighbours."""
    feature_cols = feature_columns(train)
    return _include_all_features(
        neighbor_information(train, feature_cols, neighbors), feature_cols, "mi"
    )


def binned_mutual_information(train: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute ``mi`` between the label and each feature's exact quantile bin in a few scans, shuffling only counts."""
    feature_cols = feature_columns(train)
    melted_df = melt_finite(train, feature_cols, "target")
    sorted_values = SortedValues(melted_df)
    ranks = {
        series: [(j * n - 1) // n_bins for j in range(1, n_bins)]
        for series, n in sorted_values.sizes.items()
    }
    bin_edges = sorted_values.at(ranks)
    edges_by_quantile = zip(
        *(
            bin_edges.get(series, [None] * (n_bins - 1))
            for series in range(len(feature_cols))
        )
    )
    bin_expr = " + ".join(
        f"int(array({', '.join(map(double, edges))})[series] < value)"
        for edges in edges_by_quantile
    )

    def mi_term(count: str, total: str) -> str:
        return f"if({count} = 0, 0, {count} * ln(double({count}) * (n_pos + n_neg) / (double(pos + neg) * {total})))"

    feature_window = Window.partitionBy("series")
    scores = (
        melted_df.groupBy("series", F.expr(bin_expr).alias("bin"))
        .agg(
            F.expr("count_if(target = 1) AS pos"), F.expr("count_if(target = 0) AS neg")
        )
        .withColumns(
            {
                "n_pos": F.sum("pos").over(feature_window),
                "n_neg": F.sum("neg").over(feature_window),
            }
        )
        .groupBy("series")
        .agg(
            F.expr("sum(pos + neg) AS n_values"),
            F.expr("int(count(*)) AS n_bins"),
            F.expr(
                f"greatest(sum({mi_term('pos', 'n_pos')} + {mi_term('neg', 'n_neg')}) / sum(pos + neg), 0) AS mi"
            ),
        )
    )
    return _include_all_features(
        scores, feature_cols, "coalesce(n_bins, 0) AS n_bins", "mi"
    )


# Maps each method name to its scoring function and score column.
METHODS = {
    "anova": (anova_f_scores, "f_score"),
    "mutual_information": (mutual_information, "mi"),
    "mutual_information_binned": (binned_mutual_information, "mi"),
}


class Selection(NamedTuple):
    """The selected features in their original order, and the ranking of all candidates."""

    features: list[str]
    ranking: DataFrame


def select_k_best(
    train: DataFrame, k: int = 20, method: str = "mutual_information"
) -> Selection:
    """Select the ``k`` highest-scoring features. Null scores rank last, and ties favour the later column."""
    if method not in METHODS:
        raise ValueError(
            f"Unknown scoring method {method!r}; expected one of {list(METHODS)}."
        )
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}.")
    scorer, score_col = METHODS[method]
    positions = {
        name: position for position, name in enumerate(feature_columns(train), start=1)
    }
    ranked_rows = sorted(
        scorer(train).select("feature", "n_values", score_col).collect(),
        key=lambda row: (
            row[score_col] is not None,
            row[score_col] or 0,
            positions[row.feature],
        ),
        reverse=True,
    )
    ranking_df = small_table(
        train.sparkSession,
        [
            (name, positions[name], n, score, rank, rank <= k)
            for rank, (name, n, score) in enumerate(ranked_rows, 1)
        ],
        f"feature string, position int, n_values bigint, {score_col} double, score_rank int, selected boolean",
    )
    return Selection(
        sorted((row.feature for row in ranked_rows[:k]), key=positions.get), ranking_df
    )
