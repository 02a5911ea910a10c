"""Nearest-neighbor estimate of the mutual information between a numeric feature and a class label (Ross, 2014).

For each row, the estimator needs a *neighbor digamma* term (the ``crowding`` column): the digamma of the number of
rows of any class that are closer than its k-th nearest same-class neighbor. Ties are usually broken with random
jitter. This implementation counts tied values instead and uses the term's expected value over all such jitter, so
the result is deterministic and frequent values add no cost:

* A value with more than k rows in a class has all its neighbors among those rows, so its term has a closed form.
* Distinct values are shuffled as arrays into sorted ranges of bounded size (indexed by ``run``), with boundaries
  estimated from a sample. A rarer value is resolved within its range if that has k same-class values on each side.
* The few values at the edge of a range get their neighbors from the edge values of all ranges, and their term from
  two rank lookups.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import quoted
from riskframe.operators.joins import look_up
from riskframe.session import full_shuffle_partitions, task_slots
from riskframe.sources.storage import materialize
from riskframe.tasks import (
    Batches,
    deserialize_payloads,
    repartition_and_sort_groups,
    unpack_records,
    coalesce_batches,
    map_batches,
    iter_key_indices,
    serialize_payload,
    sorted_groups,
    pack_records_by_key,
)

ROWS_PER_RANGE = 2_000_000

_SAMPLES_PER_RANGE = 128
_CELLS_PER_CHUNK = 1 << 22
_VALUES_AT_ONCE = 16_384
_VALUE_COUNT_DTYPE = np.dtype(
    [("value", np.float64), ("n_rows", np.int32), ("target", np.int8)]
)
_RANK_RESPONSE_COLUMNS = [
    "series",
    "asker",
    "n_rows",
    "own",
    "needed",
    "inside",
    "at_ends",
]

Numbers = TypeVar("Numbers", np.ndarray, Column, float)


def digamma(x: Numbers, log: Callable[[Numbers], Numbers] = np.log) -> Numbers:
    """Approximate digamma for x >= 1 to about nine decimals, using its recurrence relation and asymptotic series."""
    shifted = x + 6.0
    inv_square = 1 / (shifted * shifted)
    series = (
        log(shifted)
        - 0.5 / shifted
        - inv_square * (1 / 12 - inv_square * (1 / 120 - inv_square / 252))
    )
    return series - sum(1 / (x + step) for step in range(6))


def _expected_neighbor_digamma(
    n_inside: Numbers,
    n_ties: Numbers,
    n_class_ties: Numbers,
    n_needed: Numbers,
    log: Callable = np.log,
) -> Numbers:
    """Approximate the expected neighbor digamma term to second order under random tie-breaking.

    Of the ``n_ties`` rows on the neighborhood's endpoints, ``n_class_ties`` share the query row's class. The
    neighborhood ends once ``n_needed`` of those have been reached.
    """
    expected_rank = n_needed * (n_ties + 1) / (n_class_ties + 1)
    variance = (
        expected_rank
        * (n_ties - n_class_ties)
        * (n_class_ties + 1 - n_needed)
        / ((n_class_ties + 1) * (n_class_ties + 2))
    )
    n_closer = n_inside + expected_rank - 1
    return digamma(n_closer, log) - variance / (2 * (n_closer - 0.5) * (n_closer - 0.5))


class _Neighborhoods(NamedTuple):
    """The k-nearest-neighbor intervals of selected values in one class.

    Holds their endpoints, row counts and the inputs to :func:`_expected_neighbor_digamma` that need no rank lookup.
    """

    low: np.ndarray
    high: np.ndarray
    n_rows: np.ndarray
    own: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(
        cls, values: np.ndarray, counts: np.ndarray, query_mask: np.ndarray, k: int
    ) -> "_Neighborhoods":
        """Build neighborhoods for the sorted ``values`` selected by ``query_mask``. Each must have at most k rows."""
        candidate_indices = (
            np.flatnonzero(query_mask) + np.delete(np.arange(2 * k + 1), k)[:, None]
        )
        candidates = np.pad(values, k, constant_values=(-np.inf, np.inf))[
            candidate_indices
        ]
        candidate_counts = np.pad(counts, k)[candidate_indices]
        query_values = values[query_mask]
        n_remaining = k + 1 - counts[query_mask]
        distances = np.abs(candidates - query_values)
        cumulative_counts = np.array(
            [
                (candidate_counts * (distances <= distance)).sum(axis=0)
                for distance in distances
            ]
        )
        radius = np.where(cumulative_counts >= n_remaining, distances, np.inf).min(
            axis=0
        )
        is_endpoint = distances == radius

        def find_endpoint(side: slice, direction: int) -> np.ndarray:
            """Find the endpoint on one side, using the neighbor's exact value if it is there to avoid rounding error."""
            mirrored = query_values + direction * np.maximum(
                radius, np.abs(np.spacing(query_values))
            )
            neighbor = np.where(is_endpoint[side], candidates[side], -np.inf).max(
                axis=0
            )
            return np.where(is_endpoint[side].any(axis=0), neighbor, mirrored)

        n_needed = n_remaining - (candidate_counts * (distances < radius)).sum(axis=0)
        return cls(
            find_endpoint(slice(k), -1),
            find_endpoint(slice(k, None), 1),
            counts[query_mask],
            (candidate_counts * is_endpoint).sum(axis=0),
            n_needed,
        )


def _inner_neighborhoods(
    values: np.ndarray, counts: np.ndarray, k: int
) -> Iterator[_Neighborhoods]:
    """Yield neighborhoods for values with at most k rows and at least k other values on each side.

    Each value needs dozens of intermediate numbers, so they are processed in chunks to limit memory use.
    """
    for start in range(k, len(values) - k, _VALUES_AT_ONCE):
        chunk = slice(start - k, start + _VALUES_AT_ONCE + k)
        yield _Neighborhoods.of(
            values[chunk], counts[chunk], np.pad(counts[chunk][k:-k] <= k, k), k
        )


def _ranks(
    values: np.ndarray, rows_below: np.ndarray, endpoints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the rows in a range that are less than, and equal to, each of ``endpoints``."""
    indices = np.searchsorted(values, endpoints)
    is_match = values.take(indices, mode="clip") == endpoints
    return rows_below[indices], rows_below[indices + is_match] - rows_below[indices]


def _summarize_range(
    series: int, run: int, values: np.ndarray, counts_by_class: np.ndarray, k: int
) -> pa.RecordBatch:
    """Summarize a range in one row: its values and ranks, edge values, and the digamma sum of locally resolved rows."""
    totals = counts_by_class.sum(axis=0)
    rows_below = np.append(0, np.cumsum(totals))
    digamma_sum = 0.0
    edges = []
    for class_counts in counts_by_class:
        is_frequent = class_counts > k
        digamma_sum += class_counts[is_frequent] @ (
            digamma(k)
            - digamma(class_counts[is_frequent])
            + digamma(totals[is_frequent])
        )
        class_values, counts = values[class_counts > 0], class_counts[class_counts > 0]
        edge_distance = np.minimum(np.arange(len(counts)), np.arange(len(counts))[::-1])
        for neighborhoods in _inner_neighborhoods(class_values, counts, k):
            (below_low, ties_low), (below_high, ties_high) = (
                _ranks(values, rows_below, endpoints) for endpoints in neighborhoods[:2]
            )
            n_inside = below_high - below_low - ties_low
            digamma_sum += neighborhoods.n_rows @ _expected_neighbor_digamma(
                n_inside, ties_low + ties_high, neighborhoods.own, neighborhoods.needed
            )
        edges.append(
            [
                column[edge_distance < 2 * k]
                for column in (
                    class_values,
                    counts,
                    (counts <= k) & (edge_distance < k),
                )
            ]
        )
    return (
        serialize_payload(
            (values, rows_below),
            series=series,
            run=run,
            n_values=totals.sum(),
            n_pos=counts_by_class[1].sum(),
        )
        .append_column(
            "rims", serialize_payload((values[0], totals.sum(), *edges))["content"]
        )
        .append_column("crowding", pa.array([digamma_sum]))
    )


def _estimate_range_boundaries(
    columns: DataFrame, n_rows: int, n_runs: int
) -> list[np.ndarray]:
    """Estimate boundaries that split each column into ``n_runs`` ranges of roughly equal size.

    The boundaries only affect partitioning, never the result.
    """
    if n_runs == 1:
        return [np.empty(0)] * len(columns.columns)
    sample = columns.sample(
        min(1.0, _SAMPLES_PER_RANGE * n_runs / n_rows), seed=0
    ).toArrow()
    sorted_samples = (
        np.sort(values[np.isfinite(values)])
        for values in (column.to_numpy() for column in sample.columns)
    )
    return [
        values[np.arange(1, n_runs) * len(values) // n_runs] if len(values) else values
        for values in sorted_samples
    ]


def _partition_by_range(
    batches: Batches, borders: list[np.ndarray], n_runs: int
) -> Batches:
    """Pre-aggregate each chunk into per-class value counts and pack them into one row per range."""
    for table in coalesce_batches(batches, _CELLS_PER_CHUNK / len(borders)):
        indices_by_class = list(iter_key_indices(table["target"].to_numpy()))
        for series, boundaries in enumerate(borders):
            column = table.column(series).to_numpy() + 0.0
            value_counts = []
            for target, row_indices in indices_by_class:
                values = column.take(row_indices)
                values, n_rows = np.unique(
                    values[np.isfinite(values)], return_counts=True
                )
                value_counts.append(
                    np.rec.fromarrays(
                        [values, n_rows, np.full(len(values), target)],
                        _VALUE_COUNT_DTYPE,
                    )
                )
            if len(value_counts := np.concatenate(value_counts)):
                yield pack_records_by_key(
                    series * n_runs
                    + np.searchsorted(boundaries, value_counts["value"]),
                    value_counts,
                )


def _summarize_ranges(batches: Batches, k: int, n_runs: int) -> Batches:
    for key, group in sorted_groups(batches, "key"):
        yield _summarize_range(
            *divmod(key, n_runs),
            *_merge_value_counts(unpack_records(group, _VALUE_COUNT_DTYPE)),
            k,
        )


def _merge_value_counts(value_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their row counts, indexed by ``[class, value]``."""
    values, inverse_indices = np.unique(value_counts["value"], return_inverse=True)
    return values, np.array(
        [
            np.bincount(
                inverse_indices, value_counts["n_rows"] * (value_counts["target"] == c)
            )
            for c in (0, 1)
        ],
        int,
    )


def _build_rank_requests(batches: Batches, k: int) -> Batches:
    """Find the neighborhoods of unresolved edge values and request each endpoint's rank from the range it falls in."""
    for series, group in sorted_groups(batches, "series"):
        table = pa.Table.from_batches(group)
        range_starts, range_sizes, *edges = zip(*deserialize_payloads([table], "rims"))
        neighborhoods_by_class = [
            _Neighborhoods.of(*map(np.concatenate, zip(*class_edges)), k)
            for class_edges in edges
        ]
        low, high, *terms = map(np.concatenate, zip(*neighborhoods_by_class))
        endpoints = np.column_stack([low, high]).ravel()
        row_offsets = np.cumsum([0, *range_sizes])
        for range_index, endpoint_indices in iter_key_indices(
            np.maximum(np.searchsorted(range_starts, endpoints, "right") - 1, 0)
        ):
            request = (
                endpoint_indices,
                endpoints[endpoint_indices],
                row_offsets[range_index],
                [term[endpoint_indices // 2] for term in terms],
            )
            yield serialize_payload(
                request, series=series, run=table["run"][range_index].as_py()
            )


def _resolve_rank_requests(batches: Batches) -> Batches:
    """Look up endpoint ranks, negating the lower one so that each pair sums to the number of rows between them."""
    for batch in batches:
        requests = zip(
            batch["series"].to_pylist(),
            deserialize_payloads([batch]),
            deserialize_payloads([batch], "questions"),
        )
        for (
            series,
            range_data,
            (endpoint_indices, endpoints, row_offset, terms),
        ) in requests:
            n_below, n_ties = _ranks(*range_data, endpoints)
            signed_ranks = np.where(
                endpoint_indices % 2,
                row_offset + n_below,
                -(row_offset + n_below + n_ties),
            )
            yield pa.record_batch(
                [
                    np.full(len(endpoint_indices), series),
                    endpoint_indices // 2,
                    *terms,
                    signed_ranks,
                    n_ties,
                ],
                _RANK_RESPONSE_COLUMNS,
            )


def neighbor_information(
    train: DataFrame,
    feature_names: Sequence[str],
    k: int = 3,
    run_length: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Estimate the mutual information between each feature and the target.

    Returns ``(series, n_values, mi)`` for each feature that has values. ``mi`` is null if either class has ``k`` or
    fewer values.
    """
    slots = task_slots(train.sparkSession)
    n_rows = train.count()
    n_ranges = max(1, math.ceil(n_rows / run_length))
    value_exprs = [
        f"double({quoted(name)}) AS value{series}"
        for series, name in enumerate(feature_names)
    ]
    input_df = train.selectExpr(
        *value_exprs, "CASE target WHEN 0 THEN 0Y WHEN 1 THEN 1Y ELSE -1Y END AS target"
    )
    partition_fn = partial(
        _partition_by_range,
        borders=_estimate_range_boundaries(input_df.drop("target"), n_rows, n_ranges),
        n_runs=n_ranges,
    )
    n_partitions = min(
        max(slots, math.ceil(n_rows * len(feature_names) / run_length)),
        4 * full_shuffle_partitions(train.sparkSession),
    )
    value_counts_df = repartition_and_sort_groups(
        map_batches(input_df, partition_fn, "key long, content binary"),
        n_partitions,
        "key",
    )
    summarize_fn = partial(_summarize_ranges, k=k, n_runs=n_ranges)
    range_schema = "series long, run long, n_values long, n_pos long, content binary, rims binary, crowding double"
    ranges_df = materialize(map_batches(value_counts_df, summarize_fn, range_schema))

    edges_df = repartition_and_sort_groups(
        ranges_df.select("series", "run", "rims"),
        min(slots, len(feature_names)),
        "series",
        "run",
    )
    requests_df = map_batches(
        edges_df,
        partial(_build_rank_requests, k=k),
        "series long, run long, content binary",
    )
    range_requests_df = look_up(
        ranges_df,
        requests_df.withColumnRenamed("content", "questions"),
        ["series", "run"],
        "inner",
    )
    terms = (
        F.col(name).cast("double") for name in ("inside", "at_ends", "own", "needed")
    )
    edge_digamma_df = (
        map_batches(
            range_requests_df.select("series", "content", "questions"),
            _resolve_rank_requests,
            " long, ".join(_RANK_RESPONSE_COLUMNS) + " long",
        )
        .groupBy("series", "asker", "n_rows", "own", "needed")
        .agg(F.sum("inside").alias("inside"), F.sum("at_ends").alias("at_ends"))
        .select(
            "series",
            (F.col("n_rows") * _expected_neighbor_digamma(*terms, F.log)).alias(
                "crowding"
            ),
        )
    )

    n, n_pos = F.col("n_values"), F.col("n_pos")
    class_digamma_sum = n_pos * digamma(n_pos, F.log) + (n - n_pos) * digamma(
        n - n_pos, F.log
    )
    estimate = (
        digamma(n, F.log)
        + float(digamma(k))
        - (class_digamma_sum + F.col("crowding")) / n
    )
    return (
        ranges_df.select("series", "crowding", "n_values", "n_pos")
        .unionByName(edge_digamma_df, allowMissingColumns=True)
        .groupBy("series")
        .agg(*(F.sum(name).alias(name) for name in ("crowding", "n_values", "n_pos")))
        .select(
            "series",
            n,
            F.when(
                F.least(n_pos, n - n_pos) > k, F.greatest(estimate, F.lit(0.0))
            ).alias("mi"),
        )
    )
