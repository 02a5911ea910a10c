"""Distributed training of decision trees, bagged trees, random forests and extra trees.

Spark ML holds a whole forest in one JVM, and lacks random thresholds, cost-complexity pruning and a minimum split
size. This module follows PLANET (Panda et al., 2009), so model size is not limited by one machine. It has two phases:

1. The *top tree* (or crown), the nodes with too many rows for one task, grows one level per pass from histograms of
   all rows. A tree whose hyperparameters keep it small is built entirely in this phase, without shuffling any rows.
2. The rows of each smaller node are shuffled to one task, which builds that subtree. Trees are processed in batches.

Trees in a hyperparameter search that differ only in their stopping criteria form a *family*, which is grown once and
truncated for each member. Top trees and subtrees (*fragments*, keyed by ``piece``) are written to a table, and
collected only if the forest is small enough to broadcast.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import stack
from riskframe.functions.draws import poisson_counts, splitmix64
from riskframe.models.base import BROADCAST_MODEL_BYTES, Fit, Learner, in_batches
from riskframe.models.blocks import BLOCK_ROWS, Block, TrainingSet
from riskframe.models.splits import (
    CRITERIA,
    MAX_LIMITS,
    NODE_DTYPE,
    Cells,
    Limits,
    Rules,
    Sapling,
    Splits,
    Turn,
    attach_ancestor_path,
)
from riskframe.models.trees import (
    LEAF,
    TREE_COLUMNS,
    Forest,
    ShardedForest,
    TreeModel,
    Trees,
    fetch_forests_within_budget,
)
from riskframe.sources.storage import materialize, small_table
from riskframe.tasks import iter_key_indices, to_lists

# The row limit per subtree is raised above one block if a tree would otherwise exceed this many subtrees.
MAX_SUBTREES = 1 << 18
# Approximate number of training rows covered by a bundle of subtrees, which has at most twice as many nodes.
BUNDLE_ROWS = 2_000_000
# Histogram memory budget per task for one pass.
HISTOGRAM_BYTES = 192 << 20
# Trees limited to at most this many leaves are grown from histograms alone.
MAX_CROWN_LEAVES = 4_096
# Maximum rows per subtree shuffle, unless a single copy of the table is larger.
SHUFFLED_ROWS = 32_000_000

_NODES_PER_HISTOGRAM = 256
# Up to this many splits, evaluating each split on the whole block is cheaper than traversing the tree per row.
_MASKED_SPLITS = 255
_FRAGMENT_COLUMNS = f"model long, piece long, bundle long, cost double, {TREE_COLUMNS}"


@dataclass(frozen=True)
class TreeEnsemble(Learner):
    """Hyperparameters for an averaging ensemble of classification trees. The defaults give one unpruned tree.

    Attributes:
        criterion: ``gini``, ``entropy`` or ``log_loss`` (an alias of ``entropy``).
        max_depth: maximum tree depth; None grows until leaves are pure or cannot be split.
        sample_share: bootstrap sample size per tree, as a fraction of the training set; None uses every row once.
        all_features: whether each node considers all d features, rather than a random subset of sqrt(d).
        random_cuts: split each candidate feature at a random threshold instead of the best one.
        min_split: minimum number of rows required to split a node.
        min_gain: minimum impurity decrease for a split, weighted by the node's fraction of the rows.
        prune_alpha: per-leaf penalty for cost-complexity pruning, in the same unit as ``min_gain``.
        broadcast_bytes: maximum size of a broadcast model; larger models stay in their table.
    """

    n_trees: int = 1
    criterion: str = "gini"
    max_depth: int | None = 30
    sample_share: float | None = None
    all_features: bool = True
    random_cuts: bool = False
    min_split: int = 2
    min_gain: float = 0.0
    prune_alpha: float = 0.0
    balanced: bool = False
    max_bins: int = 255
    seed: int = 1
    broadcast_bytes: int = BROADCAST_MODEL_BYTES

    def __post_init__(self) -> None:
        if self.criterion not in CRITERIA:
            raise ValueError(
                f"Unknown criterion {self.criterion!r}; expected one of {list(CRITERIA)}."
            )
        if self.n_trees < 1 or not (
            self.sample_share is None or 0 < self.sample_share <= 1
        ):
            raise ValueError(
                f"n_trees must be at least 1 and sample_share above 0 and at most 1: {self}."
            )

    def limits(self, total_weight: float) -> Limits:
        depth = math.inf if self.max_depth is None else self.max_depth
        return Limits(
            depth,
            self.min_split,
            self.min_gain * total_weight,
            self.prune_alpha * total_weight,
        )

    @property
    def max_leaves(self) -> float:
        """Upper bound on the leaf count, from the depth limit and the fact that split gains sum to at most 1."""
        gain_threshold = max(self.min_gain, self.prune_alpha)
        depth_bound = math.inf if self.max_depth is None else 2**self.max_depth
        return min(depth_bound, 2 / gain_threshold if gain_threshold else math.inf)

    @classmethod
    def fit_together(
        cls, train: DataFrame, features: list[str], fits: Sequence[Fit]
    ) -> list[TreeModel]:
        specs = [
            _TreeSpec(model_id, i, fit)
            for model_id, fit in enumerate(fits)
            for i in range(fit.learner.n_trees)
        ]
        families = _group_tree_specs(specs)
        max_bins = min(fit.learner.max_bins for fit in fits)
        with TrainingSet(
            train, features, [specs[first].fit for first, *_ in families], max_bins
        ) as rows:
            class_weights = [
                rows.classes.weights(fit.held_out, fit.learner.balanced) for fit in fits
            ]
            batches = list(
                _grow_tree_batches(
                    rows, _TreeBuilder(specs, families, rows.edges, class_weights)
                )
            )
        fragments = stack(batch.pieces for batch in batches)
        n_nodes = dict(
            fragments.groupBy("model").agg(F.sum(F.size("feature"))).collect()
        )
        collected = fetch_forests_within_budget(
            fragments, n_nodes, min(fit.learner.broadcast_bytes for fit in fits)
        )

        # Allocate each family's training time to its models in proportion to their average tree size.
        seconds = np.zeros(len(fits))
        for family, tree_ids in enumerate(families):
            sizes = np.array(
                [
                    n_nodes[specs[i].model] / specs[i].fit.learner.n_trees
                    for i in tree_ids
                ]
            )
            seconds[[specs[i].model for i in tree_ids]] += (
                rows.seconds(family) * sizes / sizes.sum()
            )

        def build_model(model_id: int, n_trees: int) -> TreeModel:
            if model_id in collected:
                return Forest(features, n_trees, _assemble_trees(collected[model_id]))
            in_model = F.col("model") == model_id
            routes = [
                batch.signposts.where(in_model)
                for batch in batches
                if model_id in batch.models
            ]
            return ShardedForest(
                features,
                n_trees,
                fragments.where(in_model).drop("model", "cost"),
                routes,
                rows.edges,
            )

        return [
            build_model(i, fit.learner.n_trees).fitted_in(seconds[i])
            for i, fit in enumerate(fits)
        ]


class _Sample(NamedTuple):
    """Binned rows and the number of times each was sampled for a tree, which may be zero."""

    bins: np.ndarray
    target: np.ndarray
    copies: np.ndarray

    def class_counts(self) -> np.ndarray:
        return np.bincount(self.target, self.copies, 2).astype(float)


class _TreeSpec(NamedTuple):
    """A tree to train: ``model`` is the index of its fit and ``place`` is its index within that ensemble."""

    model: int
    place: int
    fit: Fit


def _group_tree_specs(specs: Sequence[_TreeSpec]) -> list[tuple[int, ...]]:
    """Group tree IDs into families whose members differ only in their stopping and pruning criteria."""
    groups = defaultdict(list)
    for tree_id, (_, tree_index, (params, held_out)) in enumerate(specs):
        base = replace(
            params,
            n_trees=1,
            criterion="gini",
            max_depth=None,
            min_split=2,
            min_gain=0,
            prune_alpha=0,
        )
        groups[base, CRITERIA[params.criterion], held_out, tree_index].append(tree_id)
    return [
        family
        for tree_ids in groups.values()
        for family in batched(tree_ids, MAX_LIMITS)
    ]


class _TreeBuilder(NamedTuple):
    """Tree training context sent to every task. Tree IDs are indices into ``specs``."""

    specs: list[_TreeSpec]
    families: list[tuple[int, ...]]
    edges: np.ndarray
    class_weights: list[np.ndarray]

    def sample(self, family: int, block: Block) -> _Sample:
        _, tree_index, (params, held_out) = self.specs[self.families[family][0]]
        counts = (
            np.ones(len(block.fold), bool)
            if held_out is None
            else block.fold != held_out
        ).view(np.uint8)
        if params.sample_share:
            counts = counts * poisson_counts(
                block.key, params.sample_share, params.seed, tree_index
            )
        return _Sample(block.values, block.target, counts)

    def plant(self, family: int, counts: np.ndarray) -> Sapling:
        model_id, tree_index, (params, _) = self.specs[self.families[family][0]]
        (n_features, n_edges), total_weight = self.edges.shape, float(
            counts @ self.class_weights[model_id]
        )
        rules = Rules(
            criterion=params.criterion,
            class_weights=self.class_weights[model_id],
            n_features=n_features,
            n_tried=n_features if params.all_features else round(math.sqrt(n_features)),
            n_bins=n_edges + 1,
            random_cuts=params.random_cuts,
            limits=[
                self.specs[tree_id].fit.learner.limits(total_weight)
                for tree_id in self.families[family]
            ],
        )
        return Sapling.plant(
            rules, splitmix64(np.array([tree_index]), params.seed)[0], counts
        )

    def max_leaves(self, family: int) -> float:
        return max(
            self.specs[tree_id].fit.learner.max_leaves
            for tree_id in self.families[family]
        )

    def trees_of(self, family: int, shared_tree: Sapling) -> dict[int, Sapling]:
        return {
            tree_id: tree
            for i, tree_id in enumerate(self.families[family])
            if (tree := shared_tree.within(i))
        }

    def finished_row(
        self, piece: int, bundle: int, subtree: Sapling, path: list[Turn]
    ) -> pa.RecordBatch:
        cost = pa.array(
            [subtree.prune({}) if subtree.leaf_price else None], pa.float64()
        )
        keys = {
            "model": [self.specs[_decode_tree_id(piece)].model],
            "piece": [piece],
            "bundle": [int(bundle)],
            "cost": cost,
        }
        return pa.record_batch(
            keys
            | attach_ancestor_path(
                path, subtree.as_tree(self.edges), self.edges
            ).to_columns()
        )


def _encode_fragment_id(tree_id: int, node: int) -> int:
    """Pack a tree or family ID and a top-tree node index into one integer."""
    return tree_id << 32 | int(node)


def _decode_tree_id(piece: int) -> int:
    return piece >> 32


def _decode_node_id(piece: int) -> int:
    return piece & 0xFFFFFFFF


class _TreeBatch(NamedTuple):
    """Trees trained together: their model IDs, their fragments, and the table that routes rows to their bundles."""

    models: set[int]
    pieces: DataFrame
    signposts: DataFrame


def _grow_tree_batches(rows: TrainingSet, grower: _TreeBuilder) -> Iterator[_TreeBatch]:
    """Train trees in batches sized to fit one broadcast of their top trees and one shuffle of their rows.

    Each batch is materialized, so the driver memory used by top trees is bounded regardless of the number of trees.
    """
    task_rows = max(
        min(rows.n_rows / rows.shards, BLOCK_ROWS), rows.n_rows / MAX_SUBTREES
    )
    all_families = range(len(grower.families))
    max_subtree_rows = [
        0 if grower.max_leaves(family) <= MAX_CROWN_LEAVES else task_rows
        for family in all_families
    ]

    def estimate_batch_fraction(family: int) -> float:
        n_leaves = (
            4 * rows.n_rows / task_rows + 64
            if max_subtree_rows[family]
            else grower.max_leaves(family)
        )
        top_tree_bytes = (
            2
            * min(n_leaves, rows.n_rows)
            * NODE_DTYPE.itemsize
            * len(grower.families[family])
        )
        return max(
            top_tree_bytes / BROADCAST_MODEL_BYTES,
            bool(max_subtree_rows[family]) * rows.n_rows / SHUFFLED_ROWS,
        )

    for families in in_batches(all_families, estimate_batch_fraction, 1):
        counts = rows.gather(
            partial(_compute_class_counts, grower=grower, families=families)
        )
        shared = {family: grower.plant(family, counts[family]) for family in families}
        _grow_top_trees(rows, grower, shared, max_subtree_rows)
        top_trees = {
            i: tree
            for family in families
            for i, tree in grower.trees_of(family, shared[family]).items()
        }
        bundles = _assign_bundles(top_trees)
        subtrees = _grow_subtrees(rows, grower, shared, bundles)
        yield _merge_top_trees(
            grower, top_trees, bundles, _prune_top_trees(top_trees, subtrees)
        )


def _iter_samples(
    block: Block, grower: _TreeBuilder, families: Iterable[int]
) -> Iterator[tuple[int, _Sample]]:
    return (
        (family, grower.sample(family, block))
        for family in families
        if family in block.fits
    )


def _compute_class_counts(
    block: Block, grower: _TreeBuilder, families: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (family, sample.class_counts())
        for family, sample in _iter_samples(block, grower, families)
    )


def _rows_in_open_nodes(
    top_tree: Sapling, sample: _Sample
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of sampled rows that reach an open node, and that node's slot (index among open nodes)."""
    ancestors = top_tree.above_open()
    is_sampled = sample.copies > 0
    if len(ancestors) < _MASKED_SPLITS:
        one_based_slots = top_tree.open_nodes_reached(
            ancestors, sample.bins, is_sampled
        )
        return (rows := np.flatnonzero(one_based_slots > 0)), one_based_slots.take(
            rows
        ).astype(np.intp) - 1
    if not len(rows := np.flatnonzero(is_sampled)):
        return rows, rows
    slots = next(
        top_tree.as_tree()
        ._replace(value=top_tree.slots())
        .values_reached(sample.bins.take(rows, axis=1).T)
    )
    return rows.compress(slots >= 0), slots.compress(slots >= 0)


def _grow_top_trees(
    rows: TrainingSet,
    grower: _TreeBuilder,
    crowns: dict[int, Sapling],
    max_subtree_rows: list[float],
) -> None:
    """Split every node with more rows than its family's ``max_subtree_rows``, leaving smaller nodes open."""
    deferred_nodes = {family: [] for family in crowns}

    def estimate_histogram_bytes(key: int) -> float:
        """Estimate a histogram's size per task: an index and two counts for each non-empty cell."""
        top_tree = crowns[_decode_tree_id(key)]
        n_cells = np.minimum(
            _get_histogram_nodes(top_tree, _decode_node_id(key))["counts"].sum(axis=1),
            top_tree.rules.n_bins,
        ).sum()
        return 24 * n_cells * top_tree.rules.n_tried / rows.lanes

    while True:
        keys = []
        for family, top_tree in crowns.items():
            is_large = (
                top_tree.nodes["counts"][top_tree.open].sum(axis=1)
                > max_subtree_rows[family]
            )
            deferred_nodes[family].append(top_tree.open[~is_large])
            top_tree.open = top_tree.open[is_large]
            keys += [
                _encode_fragment_id(family, start)
                for start in range(0, len(top_tree.open), _NODES_PER_HISTOGRAM)
            ]
        if not keys:
            break
        best_splits = {}
        sizes = {key: estimate_histogram_bytes(key) for key in keys}
        for batch_keys in in_batches(keys, sizes.get, HISTOGRAM_BYTES):
            batch_trees = {
                family: crowns[family] for family in map(_decode_tree_id, batch_keys)
            }
            map_fn = partial(
                _compute_histograms,
                grower=grower,
                crowns=batch_trees,
                wanted=set(batch_keys),
            )
            split_fn = partial(_choose_splits, crowns=batch_trees)
            best_splits |= rows.gather(
                map_fn,
                split_fn,
                Cells.plus,
                sum(map(sizes.get, batch_keys)),
                _decode_tree_id,
            )
        for family, family_keys in groupby(keys, key=_decode_tree_id):
            crowns[family].extend(
                Splits(*map(np.concatenate, zip(*map(best_splits.get, family_keys))))
            )
    for family, top_tree in crowns.items():
        top_tree.open = np.sort(np.concatenate(deferred_nodes[family]))


def _get_histogram_nodes(top_tree: Sapling, first_slot: int) -> np.ndarray:
    return top_tree.nodes[top_tree.open[first_slot : first_slot + _NODES_PER_HISTOGRAM]]


def _compute_histograms(
    block: Block, grower: _TreeBuilder, crowns: dict[int, Sapling], wanted: set[int]
) -> Iterator[tuple[int, Cells]]:
    for family, sample in _iter_samples(block, grower, crowns):
        top_tree = crowns[family]
        rows, slots = _rows_in_open_nodes(top_tree, sample)
        for start, hist_rows, hist_slots in _group_rows_by_histogram(
            rows, slots, len(top_tree.open)
        ):
            if (key := _encode_fragment_id(family, start)) in wanted:
                yield key, top_tree.rules.occupied_cells(
                    _get_histogram_nodes(top_tree, start),
                    hist_rows,
                    hist_slots,
                    *sample,
                )


def _group_rows_by_histogram(
    rows: np.ndarray, slots: np.ndarray, n_open: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return the first slot, row indices and relative slots of each non-empty histogram."""
    if len(rows) and n_open <= _NODES_PER_HISTOGRAM:
        return [(0, rows, slots)]
    # Downcast the keys, as 8- and 16-bit integers can be radix sorted.
    groups = iter_key_indices(
        (slots // _NODES_PER_HISTOGRAM).astype(np.min_scalar_type(-2 - n_open))
    )
    return [
        (start := group * _NODES_PER_HISTOGRAM, rows.take(idx), slots.take(idx) - start)
        for group, idx in groups
    ]


def _choose_splits(key: int, cells: Cells, crowns: dict[int, Sapling]) -> Splits:
    top_tree = crowns[_decode_tree_id(key)]
    return top_tree.rules.best_splits(
        _get_histogram_nodes(top_tree, _decode_node_id(key)), cells
    )


def _assign_bundles(crowns: dict[int, Sapling]) -> dict[int, np.ndarray]:
    """Map each top-tree node to the bundle that will store its leaves. The top tree goes in its root's bundle."""
    bundles, row_offset = {}, 0.0
    for tree_id, top_tree in sorted(crowns.items()):
        n_rows = np.where(
            top_tree.slots() >= 0, top_tree.nodes["counts"].sum(axis=1), 0
        )
        start = row_offset + np.where(n_rows > 0, np.cumsum(n_rows) - n_rows, 0)
        bundles[tree_id] = _encode_fragment_id(min(crowns), 0) + (
            start // BUNDLE_ROWS
        ).astype(np.int64)
        row_offset += n_rows.sum() + len(n_rows)
    return bundles


def _grow_subtrees(
    rows: TrainingSet,
    grower: _TreeBuilder,
    crowns: dict[int, Sapling],
    bundles: dict[int, np.ndarray],
) -> DataFrame:
    unfinished = {
        family: top_tree for family, top_tree in crowns.items() if len(top_tree.open)
    }
    if not unfinished:
        return small_table(rows.spark, [], _FRAGMENT_COLUMNS)
    record_dtype = np.dtype(
        [
            ("bins", np.uint8, (len(grower.edges),)),
            ("target", np.int8),
            ("copies", np.uint8),
        ]
    )

    def key_rows_by_subtree(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for family, sample in _iter_samples(block, grower, unfinished):
            row_indices, slots = _rows_in_open_nodes(unfinished[family], sample)
            records = np.empty(len(row_indices), record_dtype)
            for name, column in sample._asdict().items():
                records[name] = column.take(row_indices, axis=-1).T
            yield _encode_fragment_id(family, 0) + unfinished[family].open[
                slots
            ], records

    def build_subtree(key: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        family = _decode_tree_id(key)
        node = _decode_node_id(key)
        shared_subtree = unfinished[family].cutting(node)
        path = unfinished[family].path_to(node)
        shared_subtree.finish(
            *(np.ascontiguousarray(records[name].T) for name in _Sample._fields)
        )
        for tree_id, subtree in grower.trees_of(family, shared_subtree).items():
            yield grower.finished_row(
                _encode_fragment_id(tree_id, node),
                bundles[tree_id][node],
                subtree,
                path,
            )

    return materialize(
        rows.regroup(
            key_rows_by_subtree,
            record_dtype,
            build_subtree,
            _FRAGMENT_COLUMNS,
            _decode_tree_id,
        )
    )


def _prune_top_trees(crowns: dict[int, Sapling], subtrees: DataFrame) -> DataFrame:
    """Prune the top trees in place, collecting only one cost per subtree, and return the subtrees still reachable."""
    trees_to_prune = {
        tree_id: top_tree for tree_id, top_tree in crowns.items() if top_tree.leaf_price
    }
    costs = (
        dict(subtrees.where("cost IS NOT NULL").select("piece", "cost").collect())
        if trees_to_prune
        else {}
    )
    pruned_ids = []
    for tree_id, top_tree in trees_to_prune.items():
        top_tree.prune(
            {node: costs[_encode_fragment_id(tree_id, node)] for node in top_tree.open}
        )
        pruned_ids += [
            _encode_fragment_id(tree_id, node)
            for node in np.setdiff1d(top_tree.open, top_tree.living())
        ]
    return subtrees.join(
        small_table(subtrees.sparkSession, zip(pruned_ids), "piece long"),
        "piece",
        "anti",
    )


def _merge_top_trees(
    grower: _TreeBuilder,
    crowns: dict[int, Sapling],
    bundles: dict[int, np.ndarray],
    subtrees: DataFrame,
) -> _TreeBatch:
    """Add each top tree as a fragment that predicts 0 where a subtree continues it, and build the routing table."""
    top_trees, bundle_ids = [], []
    for tree_id, top_tree in crowns.items():
        tree = top_tree.as_tree(grower.edges)
        reachable = top_tree.living()
        top_trees.append(
            tree._replace(
                value=np.where(top_tree.slots()[reachable] < 0, tree.value, 0)
            )
        )
        bundle_ids.append(bundles[tree_id][reachable])
    top_trees = Trees.joined(top_trees)
    model_ids = [grower.specs[tree_id].model for tree_id in crowns]
    columns = {
        "model": model_ids,
        "piece": [
            _encode_fragment_id(tree_id, len(top_tree.nodes))
            for tree_id, top_tree in crowns.items()
        ],
        "bundle": [int(bundles[tree_id][0]) for tree_id in crowns],
        "leads_to": to_lists(np.concatenate(bundle_ids).astype(float), top_trees.sizes),
    }
    top_trees_df = materialize(
        subtrees.sparkSession.createDataFrame(
            pa.table(columns | top_trees.to_columns())
        )
    )
    fragments = subtrees.unionByName(
        top_trees_df.drop("leads_to"), allowMissingColumns=True
    )
    return _TreeBatch(
        set(model_ids),
        fragments,
        top_trees_df.drop("value").withColumnRenamed("leads_to", "value"),
    )


def _assemble_trees(table: pa.Table) -> Trees:
    """Assemble full trees from fragments by replacing top-tree leaves with the roots of their subtrees."""
    # The top tree has the highest fragment ID within its tree and must sort first.
    table = table.take(
        np.lexsort(
            (-table["piece"].to_numpy(), _decode_tree_id(table["piece"].to_numpy()))
        )
    )
    trees = Trees(*map(np.array, Trees.from_table(table)))
    tree_ids = _decode_tree_id(table["piece"].to_numpy())
    roots = trees.roots()
    children = trees.children()
    is_top_tree = np.diff(tree_ids, prepend=-1) > 0
    for top_node, path_node in zip(
        roots[np.searchsorted(tree_ids, tree_ids)][~is_top_tree], roots[~is_top_tree]
    ):
        while trees.feature[top_node] != LEAF:
            side = children[path_node].argmax()
            top_node = children[top_node, side]
            path_node = children[path_node, side]
        if trees.feature[path_node] != LEAF:
            children[top_node] = children[path_node]
        # The swap leaves the top tree's zero-valued leaf at the end of an unreachable path.
        for column in (trees.feature, trees.threshold, trees.value, trees.gain):
            column[[top_node, path_node]] = column[[path_node, top_node]]
    sizes = np.diff(roots[is_top_tree], append=len(children))
    left, right = (children - np.repeat(roots[is_top_tree], sizes)[:, None]).T
    return Trees.of(*trees._replace(sizes=sizes, left=left, right=right))
