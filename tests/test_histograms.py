"""Tests for class-count histograms per node, feature and bin."""

import tracemalloc

import numpy as np

from riskframe.models.splits import Limits, Rules, Sapling


def test_block_histogram_peak_memory_is_under_four_bytes_per_value():
    bins = np.random.default_rng(0).integers(0, 256, (40, 50_000), np.uint8)
    target = (bins[7] > 99).astype(np.int8)
    rules = Rules("gini", np.ones(2), 40, 40, 256, False, [Limits(1, 2, 0, 0)])
    tree = Sapling.plant(rules, 1, np.bincount(target))
    tracemalloc.start()
    tree.finish(bins, target, np.ones(len(target)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        tree.nodes[["feature", "cut"]][0].tolist() == (7, 99)
        and peak_bytes < 4 * bins.nbytes
    )
