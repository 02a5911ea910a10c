"""BagMinHash (Ertl, 2018): multiset signatures whose per-slot collision probability is the weighted Jaccard similarity.

Weights are discretised into unit levels, which is exact for counts. Each level of an element generates points from a
Poisson process and assigns them to random slots. A slot stores the earliest point over all levels that the bag covers.
Two bags match in a slot if and only if the earliest point of their union comes from a level that both cover.

Levels are expanded lazily: one process represents a range of levels and is split in two only if its next point is
early enough to matter, so the cost of an element grows only slightly with its weight.
"""

from typing import NamedTuple

import numpy as np

from riskframe.functions.draws import splitmix64
from riskframe.llm.text import run_indices, positions_in_runs

EMPTY_SLOT = np.iinfo(np.int64).max

# Store times as integer ticks so that a point's time does not depend on how waiting times are batched and summed.
_TICKS_PER_UNIT = 2.0**40
_BRANCH, _FIRST_POINT = -2, -3


class _Processes(NamedTuple):
    """A batch of Poisson processes. Each covers an element's levels ``(low, high]``; its next point is at ``time``."""

    bag: np.ndarray
    weight: np.ndarray
    seed: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        return self if mask.all() else _Processes(*(column[mask] for column in self))


def _exponential_wait_times(hashes: np.ndarray, rate: np.ndarray | int) -> np.ndarray:
    """Sample exponential waiting times from the high 48 bits of ``hashes``."""
    return (
        np.log(((hashes >> 16).view(np.int64) + 0.5) * 2.0**-48)
        * (-_TICKS_PER_UNIT / rate)
    ).astype(np.int64)


def _init_root_processes(
    bags: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> _Processes:
    """Create a root process for each level range (ending at 1, 2, 4, 8, ...) that an element's weight overlaps."""
    n_ranges = np.frexp(weights - 1)[1].astype(np.int64) + 1
    indices = run_indices(n_ranges)
    high = 1 << positions_in_runs(n_ranges)
    seed = splitmix64(elements[indices], high)
    low = high // 2
    return _Processes(
        bags[indices],
        weights[indices],
        seed,
        low,
        high,
        _exponential_wait_times(seed, high - low),
    )


def _split_processes(parents: _Processes) -> _Processes:
    """Split each level range in half. One child inherits the parent's point; the other samples a later first point."""
    midpoint = (parents.low + parents.high) // 2
    upper_inherits = splitmix64(parents.seed, _BRANCH) >> 63 == 1
    children = []
    for is_upper, (low, high) in enumerate(
        [(parents.low, midpoint), (midpoint, parents.high)]
    ):
        seed = splitmix64(parents.seed, is_upper)
        wait = np.where(
            upper_inherits == is_upper,
            0,
            _exponential_wait_times(splitmix64(seed, _FIRST_POINT), high - low),
        )
        children.append(
            (parents.bag, parents.weight, seed, low, high, parents.time + wait)
        )
    return _Processes(*map(np.concatenate, zip(*children)))


def _update_signatures(
    leaves: _Processes, cutoffs: np.ndarray, signatures: np.ndarray
) -> None:
    """Update ``signatures`` in place with single-level points up to each bag's cutoff, batched by expected count."""
    n_slots = signatures.shape[1]
    bag = leaves.bag
    seed = leaves.seed
    time = leaves.time
    n_emitted = np.zeros(len(bag), np.int64)
    while len(bag):
        n_points = (cutoffs[bag] - time) // int(_TICKS_PER_UNIT) + 1
        ends = np.cumsum(n_points)
        starts = ends - n_points
        hashes = splitmix64(
            np.repeat(seed, n_points),
            np.arange(ends[-1]) + np.repeat(n_emitted - starts, n_points),
        )
        elapsed = np.append(0, np.cumsum(_exponential_wait_times(hashes, 1)))
        slots = np.repeat(bag * n_slots, n_points) + (
            (hashes & 0xFFFF).view(np.int64) * n_slots >> 16
        )
        np.minimum.at(
            signatures.reshape(-1),
            slots,
            np.repeat(time - elapsed[starts], n_points) + elapsed[:-1],
        )
        time = time + (elapsed[ends] - elapsed[starts])
        active = np.flatnonzero(time <= cutoffs[bag])
        bag = bag[active]
        seed = seed[active]
        time = time[active]
        n_emitted = (n_emitted + n_points)[active]


def bag_signatures(
    bags: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    n_slots: int,
) -> np.ndarray:
    """Compute an ``n_slots`` signature per bag from its distinct 64-bit ``elements`` and positive integer ``weights``.

    Points are sampled up to a cutoff time by which nearly every bag has filled all slots. Incomplete bags are retried
    with a later cutoff, so signatures never depend on the cutoff or on other bags. Empty bags are all ``EMPTY_SLOT``.
    """
    signatures = np.full((n_bags, n_slots), EMPTY_SLOT)
    total_weights = np.maximum(np.bincount(bags, weights, n_bags), 1)
    cutoffs = np.ceil(
        _TICKS_PER_UNIT * n_slots * (np.log(n_slots) + 2.5) / total_weights
    ).astype(np.int64)
    roots = _init_root_processes(bags, elements, weights)
    while len(roots.bag):
        processes = roots
        while len(processes.bag):
            within_cutoff = processes.time <= cutoffs[processes.bag]
            processes = processes.where(
                within_cutoff & (processes.low < processes.weight)
            )
            is_leaf = processes.high - processes.low == 1
            _update_signatures(processes.where(is_leaf), cutoffs, signatures)
            processes = _split_processes(processes.where(~is_leaf))
        roots = roots.where((signatures.max(axis=1) > cutoffs)[roots.bag])
        cutoffs += cutoffs // 2
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band to a 64-bit key."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    return splitmix64(
        np.broadcast_to(np.arange(n_bands), bands.shape[:2]), *bands.transpose(2, 0, 1)
    ).view(np.int64)
