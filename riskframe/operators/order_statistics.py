"""Exact order statistics, computed without sorting or shuffling the rows.

Spark's ``percentile`` collects every distinct value of a column in one task. This module builds a histogram instead
and subdivides only the cells that contain a requested rank. Each pass is a scan with a small aggregation and narrows
the search about 4,000-fold, so a million rows take two passes and a trillion take four. The search stops early when
all values in a cell are equal, regardless of their count.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.storage import small_table

MAX_CELLS = 4_000_000

_SUBDIVISIONS = 4096
_SUB_CELL = f"floor(double(value - low) / double(high - low) * {_SUBDIVISIONS})"


def logarithmic_cell(value: str, cells_per_doubling: int) -> str:
    """Return SQL for a log-scale cell index that is monotonic in ``value`` and needs no known value range."""
    shifted_log2 = f"least(log2(abs(double({value}))), 1025) + 1080"
    return f"if({value} = 0, 0, int(signum({value})) * floor({cells_per_doubling} * ({shifted_log2})))"


class _Cell(NamedTuple):
    low: float
    high: float
    first_rank: int
    size: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the cell's bounds determine it, otherwise None."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


def _count_cells(
    values: DataFrame, group_col: str, cell_expr: str
) -> dict[Hashable, list[tuple]]:
    histogram_df = values.groupBy(group_col, F.expr(cell_expr).alias("cell")).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    cell_stats = histogram_df.drop("cell").take(MAX_CELLS + 1)
    if len(cell_stats) > MAX_CELLS:
        raise ValueError(
            "Too many series to rank at once; a series should be a column or a class."
        )
    cells = defaultdict(list)
    for key, *bounds_and_size in cell_stats:
        cells[key].append(tuple(bounds_and_size))
    return cells


def _rank_cells(cells: Iterable[tuple], first_rank: int) -> list[_Cell]:
    cells = sorted(cells)
    start_ranks = accumulate((size for _, _, size in cells), initial=first_rank)
    return [
        _Cell(low, high, start, size)
        for (low, high, size), start in zip(cells, start_ranks)
    ]


def _find_cell_by_rank(cells: Sequence[_Cell], rank: int) -> _Cell:
    return cells[bisect_right(cells, rank, key=lambda cell: cell.first_rank) - 1]


class SortedValues:
    """Per-series rank and quantile lookups on a ``(series, value)`` table. Values must be numeric, not null or NaN."""

    def __init__(self, values: DataFrame):
        self._values = values
        histograms = _count_cells(values, "series", logarithmic_cell("value", 16))
        self._cells = {key: _rank_cells(cells, 0) for key, cells in histograms.items()}
        self.sizes = {
            key: cells[-1].first_rank + cells[-1].size
            for key, cells in self._cells.items()
        }

    def rough_medians(self) -> dict[Hashable, float]:
        """Return an observed value within 5% of the median for each series, without another scan."""
        return {
            key: _find_cell_by_rank(self._cells[key], size // 2).low
            for key, size in self.sizes.items()
        }

    def at(
        self, ranks: Mapping[Hashable, Sequence[int]]
    ) -> dict[Hashable, list[float]]:
        """Return the values at the given zero-based ranks for each series."""
        cell_by_rank = {
            (key, rank): _find_cell_by_rank(self._cells[key], rank)
            for key, series_ranks in ranks.items()
            for rank in series_ranks
        }
        while unresolved := {
            (key, rank): cell
            for (key, rank), cell in cell_by_rank.items()
            if cell.value_at(rank) is None
        }:
            subcells = self._divide(
                list({(key, cell) for (key, _), cell in unresolved.items()})
            )
            cell_by_rank.update(
                {
                    (key, rank): _find_cell_by_rank(subcells[key, cell], rank)
                    for (key, rank), cell in unresolved.items()
                }
            )
        return {
            key: [cell_by_rank[key, rank].value_at(rank) for rank in series_ranks]
            for key, series_ranks in ranks.items()
        }

    def quantiles(self, probabilities: Sequence[float]) -> dict[Hashable, list[float]]:
        """Return the quantiles of each series, interpolating linearly between adjacent values."""
        positions = {
            key: [divmod(probability * (size - 1), 1) for probability in probabilities]
            for key, size in self.sizes.items()
        }
        values = self.at(
            {
                key: [
                    int(rank) + step
                    for rank, fraction in series_positions
                    for step in (0, fraction > 0)
                ]
                for key, series_positions in positions.items()
            }
        )
        return {
            key: [
                lower if lower == upper else lower + (upper - lower) * fraction
                for (_, fraction), lower, upper in zip(
                    series_positions, values[key][::2], values[key][1::2]
                )
            ]
            for key, series_positions in positions.items()
        }

    def _divide(
        self, parents: Sequence[tuple[Hashable, _Cell]]
    ) -> dict[tuple[Hashable, _Cell], list[_Cell]]:
        dtypes = dict(self._values.dtypes)
        # Small enough to broadcast: at most one row per requested rank.
        bounds_df = small_table(
            self._values.sparkSession,
            [
                (parent_id, key, cell.low, cell.high)
                for parent_id, (key, cell) in enumerate(parents)
            ],
            f"parent int, owner {dtypes['series']}, low {dtypes['value']}, high {dtypes['value']}",
        )
        in_bounds_df = self._values.join(
            F.broadcast(bounds_df),
            F.expr("series <=> owner AND value BETWEEN low AND high"),
        )
        histograms = _count_cells(in_bounds_df, "parent", _SUB_CELL)
        return {
            (key, cell): _rank_cells(histograms[parent_id], cell.first_rank)
            for parent_id, (key, cell) in enumerate(parents)
        }
