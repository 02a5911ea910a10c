"""Deterministic random values derived from a seed and a row key, independent of row order.

Results are therefore reproducible across task retries and repartitioning.
"""

import math
from functools import cache

import numpy as np

_FRACTION_BITS = 53
_QUANTILE_BITS = 16


def random_hash(namespace: str, seed: int, *keys: str) -> str:
    """Return SQL for a random bigint per key. Each ``namespace`` gives independent values for the same seed.

    XXH64 is one-to-one on a single bigint, so distinct ids never collide.
    """
    return f"xxhash64('{namespace}', {int(seed)}L, {', '.join(keys)})"


def uniform(namespace: str, seed: int, *keys: str) -> str:
    """Return SQL for a uniform random double in [0, 1) per key."""
    return f"(shiftrightunsigned({random_hash(namespace, seed, *keys)}, {64 - _FRACTION_BITS}) / {2**_FRACTION_BITS}D)"


def splitmix64(keys: np.ndarray, *salts: int | np.ndarray) -> np.ndarray:
    """Mix ``salts`` into an array of 64-bit keys with the SplitMix64 finaliser (Steele et al., 2014)."""
    hashes = np.atleast_1d(keys).astype(np.uint64)
    for salt in salts:
        hashes = (
            hashes + (np.atleast_1d(salt).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
        )
        hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
        hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
        hashes ^= hashes >> 31
    return hashes


def uniforms(keys: np.ndarray, *salts: int | np.ndarray) -> np.ndarray:
    """Return a uniform random double in [0, 1) for each key."""
    return (splitmix64(keys, *salts) >> (64 - _FRACTION_BITS)) * 2.0**-_FRACTION_BITS


@cache
def _poisson_quantiles(mean: float) -> np.ndarray:
    cdf = np.cumsum(
        [math.exp(-mean) * mean**count / math.factorial(count) for count in range(16)]
    )
    return np.searchsorted(
        cdf, (np.arange(2**_QUANTILE_BITS) + 0.5) / 2**_QUANTILE_BITS
    ).astype(np.uint8)


def poisson_counts(keys: np.ndarray, mean: float, *salts: int) -> np.ndarray:
    """Return each row's count in a Poisson bootstrap sample with sampling fraction ``mean`` (at most 1)."""
    quantile_indices = splitmix64(keys, splitmix64(np.zeros(1), *salts)) >> (
        64 - _QUANTILE_BITS
    )
    return _poisson_quantiles(mean).take(quantile_indices.view(np.int64))
