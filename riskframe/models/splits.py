"""Split selection for classification trees from class counts per node, feature and bin (Breiman et al., 1984).

The counts may be computed within one task or aggregated across the cluster. Both produce the same tree, because
every random draw is seeded by the node's path.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskframe.functions.draws import splitmix64, uniforms
from riskframe.models.trees import LEAF, Trees

MAX_LIMITS = 63

_EPSILON = 1e-300


def _gini(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    return 2 * good * bad / (good + bad + _EPSILON)


def _entropy(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    total = good + bad + _EPSILON
    return -good * np.log2(good / total + _EPSILON) - bad * np.log2(
        bad / total + _EPSILON
    )


# Each criterion maps a node's weighted class counts to its impurity multiplied by its total weight.
CRITERIA = {"gini": _gini, "entropy": _entropy, "log_loss": _entropy}

# A node of a tree under construction. ``key`` is a hash of its path, the right child is stored at ``left + 1``, and
# ``wanted_by`` is a bitmask of the :class:`Limits` under which the node exists.
NODE_DTYPE = np.dtype(
    [
        ("key", np.uint64),
        ("wanted_by", np.int64),
        ("depth", np.int16),
        ("n_tried", np.int16),
        ("counts", np.float64, 2),
        ("parent", np.int32),
        ("feature", np.int16),
        ("cut", np.int16),
        ("left", np.int32),
    ]
)


class Cells(NamedTuple):
    """A sparse histogram: the sorted IDs of the non-empty cells, and their class counts.

    A cell's ID is ``(node * n_tried + candidate) * n_bins + bin``, where ``candidate`` indexes the node's candidate
    features.
    """

    number: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray) -> "Cells":
        good, bad = histogram.reshape(2, -1)
        cell_ids = np.flatnonzero(good + bad > 0)
        return cls(cell_ids, good.take(cell_ids), bad.take(cell_ids))

    def plus(self, other: "Cells") -> "Cells":
        cell_ids, *class_counts = map(np.append, self, other)
        order = cell_ids.argsort(kind="stable")
        starts, _ = _starts_and_lengths(cell_ids := cell_ids.take(order))
        return Cells(
            cell_ids.take(starts),
            *(np.add.reduceat(counts.take(order), starts) for counts in class_counts),
        )


class Splits(NamedTuple):
    """The best split per node: the feature (or :data:`LEAF`), the last bin that goes left, and left class counts."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray


class Turn(NamedTuple):
    """One step of a decision path."""

    feature: int
    cut: int
    goes_right: bool
    cover_before: float
    cover_after: float


class Limits(NamedTuple):
    """Stopping and pruning criteria. ``min_gain`` and ``leaf_price`` (per-leaf penalty) are in weighted impurity units."""

    max_depth: float
    min_split: int
    min_gain: float
    leaf_price: float


class Rules(NamedTuple):
    """Tree growth settings. A node is split if any of ``limits`` allows it, so the tree can be pruned to each one."""

    criterion: str
    class_weights: np.ndarray
    n_features: int
    n_tried: int
    n_bins: int
    random_cuts: bool
    limits: list[Limits]

    def impurity(self, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        return CRITERIA[self.criterion](
            good * self.class_weights[0], bad * self.class_weights[1]
        )

    def allowing(
        self, nodes: np.ndarray, gain: np.ndarray | float = np.inf
    ) -> np.ndarray:
        """Return a bitmask per node of the limits under which it may be split.

        A split's gain cannot exceed its node's impurity, so nodes that are certain to be pruned are never opened.
        """
        good, bad = nodes["counts"].T
        impurity, bitmask = self.impurity(good, bad), 0
        for i, limits in enumerate(self.limits):
            within_limits = (nodes["depth"] < limits.max_depth) & (
                good + bad >= limits.min_split
            )
            can_gain_enough = (np.minimum(gain, impurity) >= limits.min_gain) & (
                impurity >= limits.leaf_price
            )
            bitmask |= (within_limits & can_gain_enough).astype(np.int64) << i
        return (nodes["wanted_by"] & bitmask) * (
            (good > 0) & (bad > 0) & (nodes["n_tried"] < self.n_features)
        )

    def features_to_try(self, nodes: np.ndarray) -> np.ndarray:
        """Return the next candidate features from each node's random permutation, indexed ``[node, candidate]``."""
        all_features = np.arange(self.n_features)
        if self.n_tried == self.n_features:
            return np.broadcast_to(all_features, (len(nodes), self.n_features))
        order = np.argsort(splitmix64(nodes["key"][:, None], all_features + 2), axis=1)
        return np.take_along_axis(
            order,
            (nodes["n_tried"][:, None] + np.arange(self.n_tried)) % self.n_features,
            1,
        )

    def tried_bins(
        self,
        nodes: np.ndarray,
        bins: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
    ) -> np.ndarray:
        """Gather each row's bins for its node's candidate features, indexed ``[candidate, row]``.

        ``rows`` indexes into ``bins[feature, row]``, and ``nodes[node_idx]`` gives the node of each row.
        """
        if self.n_tried == self.n_features:
            return bins if len(rows) == bins.shape[1] else bins.take(rows, axis=1)
        row_bins = np.empty((self.n_tried, len(rows)), bins.dtype)
        flat_bins = bins.ravel()
        for feature_bins, features in zip(row_bins, self.features_to_try(nodes).T):
            offsets = (features * bins.shape[1]).take(node_idx)
            offsets += rows
            feature_bins[:] = flat_bins.take(offsets)
        return row_bins

    def histogram(
        self,
        n_nodes: int,
        row_bins: np.ndarray,
        node_idx: np.ndarray,
        target: np.ndarray,
        frequencies: np.ndarray,
    ) -> np.ndarray:
        """Build a dense histogram indexed ``[class, node, candidate, bin]``.

        Candidate features are processed one at a time for CPU cache locality.
        """
        counts = np.empty((2, n_nodes, self.n_tried, self.n_bins))
        offsets = (node_idx + target * np.intp(n_nodes)) * self.n_bins
        for i, feature_bins in enumerate(row_bins):
            feature_counts = np.bincount(
                offsets + feature_bins, frequencies, 2 * n_nodes * self.n_bins
            )
            counts[:, :, i] = feature_counts.reshape(2, n_nodes, self.n_bins)
        return counts

    def occupied_cells(
        self,
        nodes: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
        bins: np.ndarray,
        target: np.ndarray,
        frequencies: np.ndarray,
    ) -> Cells:
        """Build the sparse histogram of ``rows``, given as ascending row indices assigned to ``nodes[node_idx]``."""
        row_bins = self.tried_bins(nodes, bins, rows, node_idx)
        target = target.take(rows)
        frequencies = frequencies.take(rows)
        if len(nodes) * self.n_bins <= len(target):
            return Cells.of(
                self.histogram(
                    len(nodes), row_bins, node_idx, target, frequencies.astype(float)
                )
            )
        # Deep in a tree nearly all cells are empty, so sorting the rows is cheaper than building a dense histogram.
        # Each row's frequency and class are packed into the low bits of its sort key.
        shift = int(frequencies.max()).bit_length() + 1
        dtype = np.promote_types(
            np.uint32,
            np.min_scalar_type(len(nodes) * self.n_tried * self.n_bins << shift),
        )
        keys = (
            row_bins + np.arange(self.n_tried, dtype=dtype)[:, None] * self.n_bins
        ).astype(dtype, copy=False)
        keys <<= shift
        keys += (
            node_idx * (self.n_tried * self.n_bins << shift)
            + 2 * frequencies.astype(np.intp)
            + target
        ).astype(dtype)
        sorted_keys = np.sort(keys, axis=None)
        cell_ids = sorted_keys >> shift
        weight = (sorted_keys & (1 << shift) - 1) >> 1
        run_ends = np.flatnonzero(np.append(cell_ids[1:] != cell_ids[:-1], True))
        bad = weight * (sorted_keys & 1)
        counts = (
            np.diff(np.cumsum(w, dtype=int).take(run_ends), prepend=0).astype(float)
            for w in (weight - bad, bad)
        )
        return Cells(cell_ids.take(run_ends).astype(np.intp), *counts)

    def ends_of_ranges(
        self,
        nodes: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
        bins: np.ndarray,
        target: np.ndarray,
        frequencies: np.ndarray,
    ) -> Cells:
        """Build a reduced histogram that yields the same random splits as :meth:`occupied_cells`.

        ``rows`` must include every row of the nodes. A random split depends only on its feature's range, so rows
        that go left are counted in the lowest bin and rows that go right in the highest.
        """
        row_bins = self.tried_bins(nodes, bins, rows, node_idx)
        frequencies = frequencies.take(rows).astype(float)
        low, high = (
            np.full((self.n_tried, len(nodes)), initial, row_bins.dtype)
            for initial in (self.n_bins - 1, 0)
        )
        counts = np.empty((len(nodes), self.n_tried, 4))
        offsets = 4 * node_idx + 2 * target.take(rows)
        for i, feature_bins in enumerate(row_bins):
            np.minimum.at(low[i], node_idx, feature_bins)
            np.maximum.at(high[i], node_idx, feature_bins)
            cut = _random_split_bin(nodes["key"], i, low[i], high[i]).astype(
                row_bins.dtype
            )
            counts[:, i] = np.bincount(
                offsets + (feature_bins > cut.take(node_idx)),
                frequencies,
                4 * len(nodes),
            ).reshape(-1, 4)
        good, bad = counts.reshape(-1, 2, 2).transpose(1, 0, 2).reshape(2, -1)
        non_empty = np.flatnonzero(good + bad > 0)
        cell_ids = non_empty // 2 * self.n_bins + np.stack(
            [low.T, high.T], axis=2
        ).take(non_empty)
        return Cells(cell_ids, good.take(non_empty), bad.take(non_empty))

    def best_splits(self, nodes: np.ndarray, cells: Cells) -> Splits:
        """Find each node's best split, evaluating candidate features at every non-empty bin or at one random bin."""
        group_ids = cells.number // self.n_bins
        boundaries = np.flatnonzero(group_ids[:-1] == group_ids[1:])
        if self.random_cuts:
            boundaries, cut = self._draw_cuts(nodes, cells, boundaries)
        else:
            # The optimal cut point never lies between rows of the same class (Fayyad and Irani, 1992).
            has_class = [(counts[:-1] > 0) | (counts[1:] > 0) for counts in cells[1:]]
            boundaries = boundaries[(has_class[0] & has_class[1]).take(boundaries)]
            cut = (
                cells.number.take(boundaries) + cells.number.take(boundaries + 1) - 1
            ) // 2
        group_ids = group_ids.take(boundaries)
        node_idx = group_ids // self.n_tried

        left, right = [], []
        for counts, totals in zip(cells[1:], nodes["counts"].T):
            group_totals = np.repeat(totals, self.n_tried)
            left.append(
                np.cumsum(counts).take(boundaries)
                - (np.cumsum(group_totals) - group_totals).take(group_ids)
            )
            right.append(totals.take(node_idx) - left[-1])
        child_impurity = self.impurity(*left) + self.impurity(*right)
        starts, lengths = _starts_and_lengths(node_idx)
        tied = np.flatnonzero(
            child_impurity
            == np.repeat(np.minimum.reduceat(child_impurity, starts), lengths)
        )
        # Ties are common in small nodes. Break them randomly to avoid inflating the importance of the first features.
        starts, lengths = _starts_and_lengths(node_idx.take(tied))
        split_nodes = node_idx.take(tied.take(starts))
        best = tied.take(
            starts
            + (uniforms(nodes["key"].take(split_nodes), -2) * lengths).astype(np.intp)
        )

        splits = Splits(
            np.full(len(nodes), LEAF),
            np.zeros(len(nodes), np.intp),
            np.zeros((len(nodes), 2)),
        )
        splits.feature[split_nodes] = self.features_to_try(nodes)[
            split_nodes, group_ids[best] % self.n_tried
        ]
        splits.cut[split_nodes], splits.left[split_nodes] = cut[
            best
        ] % self.n_bins, np.column_stack([c[best] for c in left])
        return splits

    def _draw_cuts(
        self, nodes: np.ndarray, cells: Cells, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a cut point within each candidate feature's range.

        Return the entries of ``boundaries`` that the cut points follow, and the sampled cell IDs.
        """
        low = cells.number.take(boundaries)
        high = cells.number.take(boundaries + 1)
        starts, lengths = _starts_and_lengths(low // self.n_bins)
        node_idx, candidate_idx = np.divmod(low[starts] // self.n_bins, self.n_tried)
        cut = _random_split_bin(
            nodes["key"].take(node_idx),
            candidate_idx,
            low[starts],
            high[starts + lengths - 1],
        )
        return boundaries.take(np.searchsorted(low, cut, "right") - 1), cut


def _random_split_bin(
    keys: np.ndarray, candidate_idx: np.ndarray | int, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return low + (uniforms(keys, -1, candidate_idx) * (high - low)).astype(np.intp)


def _starts_and_lengths(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1) != 0)
    return starts, np.diff(starts, append=len(sorted_values))


@dataclass
class Sapling:
    """A tree or subtree under construction. ``open`` holds the IDs of the nodes that may still be split."""

    rules: Rules
    nodes: np.ndarray
    open: np.ndarray

    @classmethod
    def plant(cls, rules: Rules, key: int, counts: np.ndarray) -> "Sapling":
        root = np.array(
            [(key, (1 << len(rules.limits)) - 1, 0, 0, counts, LEAF, LEAF, 0, 0)],
            NODE_DTYPE,
        )
        return cls(rules, root, np.flatnonzero(rules.allowing(root)))

    def cutting(self, node_id: int) -> "Sapling":
        """Create a new subtree rooted at the given open node."""
        return Sapling(self.rules, self.nodes[[node_id]], np.zeros(1, np.intp))

    def within(self, limits_idx: int) -> "Sapling | None":
        """Return the tree restricted to ``rules.limits[limits_idx]``, or None if those limits exclude its root."""
        nodes = self.nodes.copy()
        exists = nodes["wanted_by"] = nodes["wanted_by"] >> limits_idx & 1
        nodes["feature"][exists[nodes["left"]] == 0] = LEAF
        rules = self.rules._replace(limits=[self.rules.limits[limits_idx]])
        return (
            Sapling(rules, nodes, self.open[exists[self.open] == 1])
            if exists[0]
            else None
        )

    @property
    def leaf_price(self) -> float:
        return min(limits.leaf_price for limits in self.rules.limits)

    def extend(self, splits: Splits) -> None:
        """Split the open nodes. A node whose candidate features were all constant stays open to try the rest."""
        rules = self.rules
        nodes = self.nodes
        open_nodes = self.nodes.take(self.open)
        nodes["n_tried"][self.open] += rules.n_tried
        child_counts = np.stack(
            [splits.left, open_nodes["counts"] - splits.left], axis=1
        )
        gain = rules.impurity(*open_nodes["counts"].T) - rules.impurity(
            *child_counts.T
        ).sum(axis=0)
        bitmask = rules.allowing(open_nodes, np.maximum(gain, 0))
        is_split = (splits.feature != LEAF) & (bitmask != 0)
        parents = self.open[is_split]
        retry_ids = self.open[splits.feature == LEAF]
        nodes["feature"][parents], nodes["cut"][parents] = (
            splits.feature[is_split],
            splits.cut[is_split],
        )
        nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))

        children = np.zeros((len(parents), 2), NODE_DTYPE)
        children["key"] = splitmix64(nodes["key"][parents, None], np.arange(2))
        children["depth"], children["parent"] = (
            nodes["depth"][parents, None] + 1,
            parents[:, None],
        )
        children["counts"], children["feature"], children["wanted_by"] = (
            child_counts[is_split],
            LEAF,
            bitmask[is_split, None],
        )
        self.nodes = np.concatenate(
            [nodes.view(np.uint8), children.ravel().view(np.uint8)]
        ).view(NODE_DTYPE)
        pending_ids = np.append(retry_ids, np.arange(len(nodes), len(self.nodes)))
        self.open = pending_ids[rules.allowing(self.nodes.take(pending_ids)) != 0]

    def slots(self) -> np.ndarray:
        """Return each node's index in ``open``, or -1 if it is not open."""
        open_idx = np.full(len(self.nodes), -1)
        open_idx[self.open] = np.arange(len(self.open))
        return open_idx

    def above_open(self) -> np.ndarray:
        """Return the ancestors of the open nodes, parents before children."""
        is_ancestor = np.zeros(len(self.nodes), bool)
        level = self.open
        while len(level := self.nodes["parent"][level[level > 0]]):
            level = level[~is_ancestor[level]]
            is_ancestor[level] = True
        return np.flatnonzero(is_ancestor)

    def open_nodes_reached(
        self, ancestors: np.ndarray, bins: np.ndarray, row_mask: np.ndarray
    ) -> np.ndarray:
        """Return the 1-based index in ``open`` of the node each row reaches, or 0 if it reaches none.

        ``ancestors`` is the result of :meth:`above_open`.
        """
        assignments = np.zeros(len(row_mask), np.min_scalar_type(len(self.open)))
        open_idx = self.slots()
        splits = dict(
            zip(
                ancestors.tolist(),
                self.nodes.take(ancestors)[["feature", "cut", "left"]].tolist(),
            )
        )
        stack = [(0, row_mask)]
        while stack:
            node_id, in_node = stack.pop()
            if node_id in splits:
                feature, cut, left = splits[node_id]
                goes_left = in_node & (bins[feature] <= cut)
                stack += [(left, goes_left), (left + 1, in_node ^ goes_left)]
            elif open_idx[node_id] >= 0:
                assignments += in_node.view(np.uint8) * assignments.dtype.type(
                    open_idx[node_id] + 1
                )
        return assignments

    def finish(
        self, bins: np.ndarray, target: np.ndarray, frequencies: np.ndarray
    ) -> None:
        """Grow the tree to completion locally, given all the rows of its root node."""
        count_cells = (
            self.rules.ends_of_ranges
            if self.rules.random_cuts
            else self.rules.occupied_cells
        )
        rows = np.arange(len(target))
        node_idx = np.zeros(len(target), np.intp)
        while len(open_ids := self.open):
            nodes = self.nodes.take(open_ids)
            self.extend(
                self.rules.best_splits(
                    nodes, count_cells(nodes, rows, node_idx, bins, target, frequencies)
                )
            )
            feature, cut, left = (
                self.nodes[name][open_ids] for name in ("feature", "cut", "left")
            )
            next_idx = self.slots().take(
                np.where(feature == LEAF, open_ids, [left, left + 1]).T
            )
            offsets = np.maximum(feature, 0).astype(np.intp) * len(target)
            node_idx = next_idx.take(
                2 * node_idx
                + (
                    bins.ravel().take(offsets.take(node_idx) + rows)
                    > cut.take(node_idx)
                )
            )
            active = np.flatnonzero(node_idx >= 0)
            rows = rows.take(active)
            node_idx = node_idx.take(active)

    def prune(self, subtree_costs: dict[int, float]) -> float:
        """Apply cost-complexity pruning in place and return the cost of the pruned tree.

        ``subtree_costs`` maps node IDs to the costs of the subtrees grown from them in other tasks.
        """
        nodes = self.nodes
        cost = self.rules.impurity(*nodes["counts"].T) + self.leaf_price
        cost[list(subtree_costs)] = list(subtree_costs.values())
        for depth in np.unique(nodes["depth"])[::-1]:
            internal_ids = np.flatnonzero(
                (nodes["depth"] == depth) & (nodes["feature"] != LEAF)
            )
            children_cost = (
                cost[nodes["left"][internal_ids]]
                + cost[nodes["left"][internal_ids] + 1]
            )
            nodes["feature"][internal_ids[cost[internal_ids] <= children_cost]] = LEAF
            cost[internal_ids] = np.minimum(cost[internal_ids], children_cost)
        return float(cost[0])

    def living(self) -> np.ndarray:
        """Return the sorted IDs of the nodes still reachable from the root after pruning."""
        levels = [np.zeros(1, np.intp)]
        while len(
            internal_ids := levels[-1][self.nodes["feature"][levels[-1]] != LEAF]
        ):
            levels.append(
                (self.nodes["left"][internal_ids, None] + np.arange(2)).ravel()
            )
        return np.sort(np.concatenate(levels))

    def as_tree(self, edges: np.ndarray | None = None) -> Trees:
        """Convert the reachable nodes to :class:`Trees`. Thresholds are bin ``edges`` if given, else bin indices."""
        reachable_ids = self.living()
        nodes = self.nodes.take(reachable_ids)
        new_ids = np.arange(len(reachable_ids))
        is_leaf = nodes["feature"] == LEAF
        weights = nodes["counts"] * self.rules.class_weights
        left = np.where(is_leaf, new_ids, np.searchsorted(reachable_ids, nodes["left"]))
        right = left + ~is_leaf
        cover = weights.sum(axis=1) + _EPSILON
        threshold = (
            nodes["cut"] if edges is None else edges[nodes["feature"], nodes["cut"]]
        )
        impurity = self.rules.impurity(*nodes["counts"].T)
        gain = np.where(
            is_leaf, 0, np.maximum(impurity - impurity[left] - impurity[right], 0)
        )
        return Trees.of(
            [len(nodes)],
            nodes["feature"],
            threshold,
            left,
            right,
            cover,
            weights[:, 1] / cover,
            gain,
        )

    def path_to(self, node_id: int) -> list[Turn]:
        """Return the decision path from the root to a node."""
        path = []
        while node_id:
            node = self.nodes[node_id]
            parent = self.nodes[node["parent"]]
            covers = (
                counts @ self.rules.class_weights
                for counts in (parent["counts"], node["counts"])
            )
            path.append(
                Turn(
                    parent["feature"], parent["cut"], node_id != parent["left"], *covers
                )
            )
            node_id = node["parent"]
        return path[::-1]


def attach_ancestor_path(path: list[Turn], subtree: Trees, edges: np.ndarray) -> Trees:
    """Make ``subtree`` a standalone tree by prepending its ancestors. Rows that leave the path score 0."""
    if not path:
        return subtree
    nodes = []
    for step in path:
        leaf_id, next_id = len(nodes) + 1, len(nodes) + 2
        children = (leaf_id, next_id) if step.goes_right else (next_id, leaf_id)
        nodes.append(
            (
                step.feature,
                edges[step.feature, step.cut],
                *children,
                step.cover_before,
                0,
                0,
            )
        )
        nodes.append(
            (LEAF, 0, leaf_id, leaf_id, step.cover_before - step.cover_after, 0, 0)
        )
    reindexed = subtree._replace(
        left=subtree.left + len(nodes), right=subtree.right + len(nodes)
    )
    return Trees.joined([Trees.of([0], *zip(*nodes)), reindexed])._replace(
        sizes=subtree.sizes + len(nodes)
    )
