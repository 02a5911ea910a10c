"""Bin edges for tree learners, computed from counts over the full dataset.

A single aggregation buckets each feature's values into a fine logarithmic grid centered on its median, recording the
count, minimum and maximum of each cell. Edges are placed between cells. Rare values are never missed, each value of a
flag or categorical code gets its own bin, and the result does not depend on how the rows are partitioned.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import melt_finite
from riskframe.models.sharing import compute_once
from riskframe.operators.order_statistics import SortedValues, logarithmic_cell
from riskframe.tasks import iter_key_slices

_CELLS_PER_DOUBLING = 128


def fit_bin_edges(
    rows: DataFrame, features: Sequence[str], max_bins: int
) -> np.ndarray:
    """Compute the upper edges of ``max_bins`` roughly equal-frequency bins, indexed by ``[feature, bin]``.

    Unused edges are infinite.
    """
    if not 2 <= max_bins <= 255:
        raise ValueError(f"max_bins must be from 2 to 255, got {max_bins}.")
    return compute_once(
        rows,
        ("edges", tuple(features), max_bins),
        lambda: _count_edges(rows, features, max_bins),
    )


def _count_edges(rows: DataFrame, features: Sequence[str], max_bins: int) -> np.ndarray:
    values = melt_finite(rows, features)
    medians = SortedValues(values).rough_medians()
    centers = F.lit(
        [medians.get(feature_idx, 0.0) for feature_idx in range(len(features))]
    )
    cells = (
        values.withColumn("offset", F.col("value") - centers[F.col("series")])
        .groupBy(
            "series",
            F.expr(logarithmic_cell("offset", _CELLS_PER_DOUBLING)).alias("cell"),
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("n"),
        )
        .toArrow()
        .sort_by([("series", "ascending"), ("cell", "ascending")])
    )
    low, high, counts = (cells[name].to_numpy() for name in ("low", "high", "n"))
    edges = np.full((len(features), max_bins), np.inf)
    for feature_idx, cell_slice in iter_key_slices(cells["series"].to_numpy()):
        last_cells = cell_slice.start + _last_cells_of_bins(
            counts[cell_slice], max_bins
        )
        edges[feature_idx, : len(last_cells)] = (
            high[last_cells] / 2 + low[last_cells + 1] / 2
        )
    return edges


def _last_cells_of_bins(counts: np.ndarray, max_bins: int) -> np.ndarray:
    if len(counts) <= max_bins:
        return np.arange(len(counts) - 1)
    # A very frequent value needs only one bin. Cap its count at the bin size to leave more bins for the other values.
    sorted_counts = np.sort(counts)
    n_capped = np.arange(max_bins)
    bin_size = np.min(np.cumsum(sorted_counts)[::-1][n_capped] / (max_bins - n_capped))
    cumulative_counts = np.cumsum(np.minimum(counts, bin_size))
    cell_indices = np.searchsorted(
        cumulative_counts, bin_size * np.arange(1, max_bins) * (1 - 1e-12)
    )
    return np.unique(np.minimum(cell_indices, len(counts) - 2))


def to_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each feature value to the first bin whose edge it does not exceed. Missing values go in an extra last bin."""
    return np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, values)
        ],
        np.uint8,
    )


def from_bins(bins: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map bins to representative values on the same side of every edge as the inputs to :func:`to_bins`."""
    values = np.empty(bins.shape)
    for feature_edges, column, out in zip(edges, bins, values):
        np.append(feature_edges, np.nan).take(column, out=out, mode="clip")
    return values
