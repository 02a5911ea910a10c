"""Tests for assigning and counting rows in open tree nodes (nodes that can still be split)."""

import numpy as np
import pytest

from riskframe.models.splits import Cells, Limits, Rules, Sapling

N_ROWS = 3_000


def _build_tree_with_open_nodes(depth, random_cuts=False):
    """Return a tree with its impure leaves reopened, its training data, and each row's open node index (-1 if none)."""
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, [[256], [256], [3], [1]], (4, N_ROWS)).astype(np.uint8)
    target = rng.integers(0, 2, N_ROWS, np.int8)
    weights = rng.integers(1, 17, N_ROWS, np.uint8)
    rules = Rules("gini", np.ones(2), 4, 2, 256, random_cuts, [Limits(depth, 2, 0, 0)])
    tree = Sapling.plant(rules, 5, np.bincount(target, weights))
    tree.finish(bins, target, weights)
    tree.open = np.flatnonzero(
        (tree.nodes["feature"] < 0) & tree.nodes["counts"].all(axis=1)
    )
    return (
        tree,
        (bins, target, weights),
        next(tree.as_tree()._replace(value=tree.slots()).values_reached(bins.T)),
    )


@pytest.mark.parametrize("depth", [0, 3, 14])
def test_mask_based_node_assignment_matches_tree_traversal(depth):
    tree, (bins, _, weights), slots = _build_tree_with_open_nodes(
        depth, random_cuts=True
    )
    assigned_nodes = tree.open_nodes_reached(tree.above_open(), bins, weights > 4)
    assert assigned_nodes.tolist() == np.where(weights > 4, slots + 1, 0).tolist()


@pytest.mark.parametrize("depth", [0, 3, 10])
def test_range_endpoints_give_same_random_splits_as_full_histogram(depth):
    tree, sample, slots = _build_tree_with_open_nodes(depth, random_cuts=True)
    rules = tree.rules
    nodes = tree.nodes[tree.open]
    rows = np.flatnonzero(slots >= 0)
    endpoints, cells = (
        count_fn(nodes, rows, slots[rows], *sample)
        for count_fn in (rules.ends_of_ranges, rules.occupied_cells)
    )
    assert len(endpoints.number) <= 2 * rules.n_tried * len(nodes)
    assert all(
        map(
            np.array_equal,
            rules.best_splits(nodes, endpoints),
            rules.best_splits(nodes, cells),
        )
    )


def test_sort_based_counts_match_histogram():
    tree, (bins, target, weights), slots = _build_tree_with_open_nodes(12)
    rules = tree.rules
    nodes = tree.nodes[tree.open]
    rows = np.flatnonzero(slots >= 0)
    candidate_bins = rules.tried_bins(nodes, bins, rows, slots[rows])
    expected = Cells.of(
        rules.histogram(
            len(nodes), candidate_bins, slots[rows], target[rows], weights[rows]
        )
    )
    assert len(nodes) * rules.n_bins > len(rows)
    assert all(
        map(
            np.array_equal,
            rules.occupied_cells(nodes, rows, slots[rows], bins, target, weights),
            expected,
        )
    )
