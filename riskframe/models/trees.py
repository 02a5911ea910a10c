"""Decision trees stored as a table with one row per tree, and the forest models that score with them.

Small forests are broadcast. Unpruned trees grow with their training set, so a large forest stays distributed,
sharded into bundles, and each account is routed only to the bundles that contain its leaves.
"""

import threading
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import as_vector, stack
from riskframe.models.base import (
    BROADCAST_MODEL_BYTES,
    Classifier,
    CompactClassifier,
    in_batches,
    read_arrays,
    write_arrays,
)
from riskframe.models.binning import from_bins, to_bins
from riskframe.operators.joins import balanced_join, look_up
from riskframe.session import full_shuffle_partitions, task_slots
from riskframe.sources.storage import materialize, read_json, write_json
from riskframe.tasks import (
    Batches,
    make_arrow_udf,
    deserialize_payloads,
    map_batches,
    map_cogroups,
    iter_key_indices,
    serialize_payload,
    ship_library,
    sorted_groups,
    to_lists,
    to_matrix,
    to_vectors,
)

TREE_COLUMNS = (
    "feature array<smallint>, threshold array<double>, left array<int>, right array<int>, "
    "cover array<double>, value array<double>, gain array<float>"
)
NODE_BYTES = 38
LEAF = -1

# Target number of accounts that one task evaluates against one bundle.
ROWS_PER_VISIT = 100_000
# For scoring, accounts are packed, and a bundle is replicated only when its requests exceed this many bytes.
BYTES_PER_VISIT = 96 << 20

# Maximum amount of model data that one call collects to the driver.
MAX_FETCHED_BYTES = 2 * BROADCAST_MODEL_BYTES

_PATHS_PER_BATCH = 16_384
_ROW_INDEX_BITS = 16
_REQUEST_ROWS_PER_BATCH = 1 << 18
_REQUEST_SCHEMA = "bundle long, pack long, content binary"
_fetch_lock = threading.Lock()


class Trees(NamedTuple):
    """Trees stored as flat node arrays. Each tree's root comes first, and child indices are relative to it.

    Attributes:
        sizes: the number of nodes in each tree.
        feature: the index of the split feature, or :data:`LEAF`. A leaf is its own left and right child.
        threshold: values less than or equal to it go left; larger and missing values go right.
        cover: the training weight that reached the node.
        value: a leaf's contribution to the sum over the trees.
        gain: the weighted impurity decrease of the node's split.
    """

    sizes: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, sizes: Sequence[int], *nodes: Sequence[float]) -> "Trees":
        """Build trees from numeric sequences, cast to the types in :data:`TREE_COLUMNS`."""
        dtypes = (
            np.int16,
            np.float64,
            np.int32,
            np.int32,
            np.float64,
            np.float64,
            np.float32,
        )
        return cls(np.asarray(sizes, np.int64), *map(np.asarray, nodes, dtypes))

    @classmethod
    def lone_leaves(cls, values: Sequence[float]) -> "Trees":
        zeros = np.zeros(len(values))
        return cls.of(
            zeros + 1, zeros + LEAF, zeros, zeros, zeros, zeros + 1, values, zeros
        )

    @classmethod
    def joined(cls, parts: Sequence["Trees"]) -> "Trees":
        return cls(*map(np.concatenate, zip(*parts)))

    @classmethod
    def from_table(cls, table: pa.Table) -> "Trees":
        list_arrays = [table[name].combine_chunks() for name in cls._fields[1:]]
        return cls.of(
            list_arrays[0].value_lengths().to_numpy(),
            *(column.flatten().to_numpy() for column in list_arrays),
        )

    def to_columns(self) -> dict[str, pa.Array]:
        return {
            name: to_lists(nodes, self.sizes)
            for name, nodes in zip(self._fields[1:], self[1:])
        }

    def roots(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def children(self) -> np.ndarray:
        """Return each node's left and right child as absolute indices into the node arrays."""
        return (
            np.column_stack([self.left, self.right])
            + np.repeat(self.roots(), self.sizes)[:, None]
        )

    def in_groups(self, n_trees: int) -> Iterator["Trees"]:
        roots = self.roots()
        for start in range(0, len(roots), n_trees):
            sizes = self.sizes[start : start + n_trees]
            yield Trees(
                sizes,
                *(
                    column[roots[start] : roots[start] + sizes.sum()]
                    for column in self[1:]
                ),
            )

    def values_reached(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with the value of the leaf that each row reaches."""
        flat_values = np.ascontiguousarray(matrix.T).ravel()
        n_rows = len(matrix)
        for tree_batch in self.in_groups(max(1, _PATHS_PER_BATCH // n_rows)):
            yield from tree_batch.value.take(
                _traverse_trees(tree_batch, flat_values, n_rows)
            ).reshape(-1, n_rows)


def _traverse_trees(trees: Trees, flat_values: np.ndarray, n_rows: int) -> np.ndarray:
    """Find the leaf index for each tree and row, level by level, dropping finished paths once enough accumulate."""
    is_internal = trees.feature != LEAF
    right_then_left = trees.children()[:, ::-1].ravel()
    column_start = np.maximum(trees.feature, 0).astype(np.intp) * n_rows
    node = np.repeat(trees.roots(), n_rows)
    leaf_indices = node.copy()
    path = np.arange(len(node))
    row = np.tile(np.arange(n_rows), len(trees.sizes))
    while len(node):
        is_active = is_internal.take(node)
        if np.count_nonzero(is_active) < 0.6 * len(node):
            leaf_indices[path] = node
            active_indices = np.flatnonzero(is_active)
            node = node.take(active_indices)
            path = path.take(active_indices)
            row = row.take(active_indices)
        goes_left = flat_values.take(
            column_start.take(node) + row
        ) <= trees.threshold.take(node)
        node = right_then_left.take(2 * node + goes_left)
    return leaf_indices


# Maps trees and a feature matrix to a ``[row, output]`` array that is additive across trees.
TreeSum = Callable[[Trees, np.ndarray], np.ndarray]


@dataclass(eq=False)
class TreeModel(Classifier):
    """Scores an account as the default rate of the leaf it reaches, averaged over ``n_trees`` trees."""

    n_trees: int

    @abstractmethod
    def with_sums(self, rows: DataFrame, sum_fn: TreeSum, n_outputs: int) -> DataFrame:
        """Add a ``sums`` column with the ``n_outputs`` values of ``sum_fn`` for each row, summed over all trees."""

    @abstractmethod
    def gains(self) -> np.ndarray:
        """Return the total impurity decrease for each feature."""

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the impurity decrease; all 0 for a model without splits."""
        gains = self.gains()
        return dict(zip(self.features, (gains / (gains.sum() or 1)).tolist()))


@dataclass(eq=False)
class Forest(TreeModel, CompactClassifier):
    """A tree model small enough to broadcast to every executor."""

    trees: Trees

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return _sum_leaf_values(self.trees, matrix)[:, 0] / self.n_trees

    def with_sums(self, rows: DataFrame, sum_fn: TreeSum, n_outputs: int) -> DataFrame:
        """Add the ``sums`` column using an Arrow UDF.

        Every leaf is evaluated for every row, so repartition first: a filter may leave the rows in a few partitions.
        """

        def compute_sums(vectors: pa.Array) -> pa.Array:
            return to_vectors(sum_fn(self.trees, to_matrix(vectors)))

        rows = rows.repartition(task_slots(rows.sparkSession))
        vector = F.expr(as_vector(self.features))
        return rows.withColumn(
            "sums",
            make_arrow_udf(rows.sparkSession, compute_sums, "array<double>")(vector),
        )

    def gains(self) -> np.ndarray:
        return np.bincount(
            np.maximum(self.trees.feature, 0), self.trees.gain, len(self.features)
        )

    def arrays(self) -> dict:
        return {
            "features": self.features,
            "n_trees": self.n_trees,
            **self.trees._asdict(),
        }

    @classmethod
    def from_arrays(
        cls, features: np.ndarray, n_trees: int, **nodes: np.ndarray
    ) -> Self:
        return cls(features.tolist(), n_trees, Trees(**nodes))


def _sum_leaf_values(trees: Trees, matrix: np.ndarray) -> np.ndarray:
    return sum(trees.values_reached(matrix))[:, None]


@dataclass(eq=False)
class ShardedForest(TreeModel):
    """A tree model too large to broadcast.

    Attributes:
        pieces: tree fragments, each in a ``bundle`` of bounded size, whose leaf values sum to those of the full trees.
        signposts: tables of small routing trees whose leaf values are the IDs of the bundles that contribute to a row.
            Each table is small enough to broadcast, and they are collected one at a time.
        edges: bin edges that include every threshold, if known. Accounts are then shuffled as one byte per feature.
    """

    pieces: DataFrame
    signposts: list[DataFrame]
    edges: np.ndarray | None = None

    # Scoring triggers Spark jobs on the input, which would recompute any earlier model in the same query plan.
    share_of_pass = 1.0

    def with_score(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` by routing packs of accounts to bundles and summing the partial scores in bundle order."""
        n_partitions = full_shuffle_partitions(rows.sparkSession)
        edges = self.edges
        rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
        vectors = rows.selectExpr(
            "_row",
            f"_row >> {_ROW_INDEX_BITS} AS pack",
            f"{as_vector(self.features)} AS vector",
        )
        packs = materialize(
            map_batches(
                vectors,
                partial(_pack_accounts, edges=edges),
                "pack long, content binary",
            )
        )
        requests = stack(
            map_batches(
                packs,
                partial(
                    _route_to_bundles, Trees.from_table(routing_df.toArrow()), edges
                ),
                _REQUEST_SCHEMA,
            )
            for routing_df in self.signposts
        )
        n_salts = F.ceil(F.sum(F.length("content")) / BYTES_PER_VISIT)
        salt_counts = F.broadcast(
            materialize(requests.groupBy("bundle").agg(n_salts.alias("lanes")))
        )
        salted_requests = requests.join(salt_counts, "bundle").withColumn(
            "lane", F.expr("pmod(xxhash64(pack), lanes)")
        )
        replicas = self.pieces.join(salt_counts, "bundle").withColumn(
            "lane", F.expr("explode(sequence(0, lanes - 1))")
        )
        replicas = replicas.withColumns(
            {unused: F.slice(unused, 1, 0) for unused in ("cover", "gain")}
        )
        grouped = (
            df.repartition(4 * n_partitions, "bundle", "lane").groupBy("bundle", "lane")
            for df in (salted_requests, replicas)
        )
        partial_scores = map_cogroups(
            *grouped, partial(_score_requests, edges), _REQUEST_SCHEMA
        )
        partial_scores = partial_scores.repartition(
            n_partitions, "pack"
        ).sortWithinPartitions("pack", "bundle")
        totals = map_batches(
            partial_scores, _sum_partial_scores, "_row long, _total double"
        ).hint("merge")
        return (
            rows.join(totals, "_row")
            .withColumn("score", F.col("_total") / self.n_trees)
            .drop("_row", "_total")
        )

    def with_sums(self, rows: DataFrame, sum_fn: TreeSum, n_outputs: int) -> DataFrame:
        """Add the ``sums`` column. Every leaf contributes to every row, so each distinct row goes to all bundles."""
        bundles = self.pieces.select("bundle").distinct().toArrow()["bundle"].to_numpy()
        return self._visit(rows, [Trees.lone_leaves(bundles)], sum_fn, n_outputs)

    def _visit(
        self,
        rows: DataFrame,
        signposts: Iterable[Trees],
        sum_fn: TreeSum,
        n_outputs: int,
    ) -> DataFrame:
        """Sum ``sum_fn`` over the bundles that each row is routed to.

        Feature vectors are deduplicated first, and hot bundles are salted and replicated in proportion to their load.
        """
        spark = rows.sparkSession
        # With a hash as their first key, sorts rarely have to compare whole vectors.
        join_keys = ["_hash", "_vector"]
        rows = rows.withColumn("_vector", F.expr(as_vector(self.features))).withColumn(
            "_hash", F.xxhash64("_vector")
        )
        vectors = materialize(
            rows.select(*join_keys)
            .distinct()
            .withColumn("_row", F.monotonically_increasing_id())
        )
        requests = stack(_explode_by_bundle(vectors, trees) for trees in signposts)
        salt_counts = materialize(
            requests.groupBy("bundle").agg(
                F.ceil(F.count("*") / ROWS_PER_VISIT).alias("lanes")
            )
        )
        salted_requests = look_up(requests, salt_counts, ["bundle"]).withColumn(
            "lane", F.expr("pmod(xxhash64(_row), lanes)")
        )
        replicas = self.pieces.join(salt_counts, "bundle").withColumn(
            "lane", F.expr("explode(sequence(0, lanes - 1))")
        )

        def evaluate_bundle(bundle_requests: pa.Table, pieces: pa.Table) -> pa.Table:
            matrix = to_matrix(bundle_requests["_vector"])
            return pa.table(
                {
                    "_row": bundle_requests["_row"],
                    "sums": to_vectors(sum_fn(Trees.from_table(pieces), matrix)),
                }
            )

        ship_library(spark)
        salted_requests, replicas = (
            df.repartition(
                4 * full_shuffle_partitions(spark), "bundle", "lane"
            ).groupBy("bundle", "lane")
            for df in (salted_requests, replicas)
        )
        totals = (
            salted_requests.cogroup(replicas)
            .applyInArrow(evaluate_bundle, "_row long, sums array<double>")
            .groupBy("_row")
            .agg(
                F.expr(
                    f"array({', '.join(f'sum(sums[{i}])' for i in range(n_outputs))}) AS sums"
                )
            )
        )
        return balanced_join(
            rows, vectors.join(totals, "_row").drop("_row"), join_keys
        ).drop(*join_keys)

    def gains(self) -> np.ndarray:
        nodes = self.pieces.selectExpr("inline(arrays_zip(feature, gain))")
        gains = dict(nodes.groupBy("feature").sum("gain").collect())
        return np.array([gains.get(i, 0.0) for i in range(len(self.features))])

    def save(self, spark: SparkSession, folder: str) -> None:
        self.pieces.write.parquet(f"{folder}/pieces")
        for i, routing_df in enumerate(self.signposts):
            routing_df.write.parquet(f"{folder}/signposts-{i}")
        layout = {
            "features": self.features,
            "n_trees": self.n_trees,
            "n_signposts": len(self.signposts),
        }
        if self.edges is not None:
            write_arrays(spark, f"{folder}/edges.npz", {"edges": self.edges})
        write_json(
            spark,
            f"{folder}/layout.json",
            layout | {"has_edges": self.edges is not None},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        layout = read_json(spark, f"{folder}/layout.json")
        routing_dfs = [
            spark.read.parquet(f"{folder}/signposts-{i}")
            for i in range(layout["n_signposts"])
        ]
        edges = (
            read_arrays(spark, f"{folder}/edges.npz")["edges"]
            if layout.get("has_edges")
            else None
        )
        return cls(
            layout["features"],
            layout["n_trees"],
            spark.read.parquet(f"{folder}/pieces"),
            routing_dfs,
            edges,
        )


def _pack_accounts(batches: Batches, edges: np.ndarray | None) -> Batches:
    """Serialize each pack as its accounts' row indices and their values or bins as ``[feature, account]``."""
    for pack, group in sorted_groups(batches, "pack"):
        accounts = pa.Table.from_batches(group)
        indices = accounts["_row"].to_numpy().astype(np.uint16)
        values = to_matrix(accounts["vector"]).T
        yield serialize_payload(
            (indices, values.copy() if edges is None else to_bins(values, edges)),
            pack=pack,
        )


def _decode_features(columns: np.ndarray, edges: np.ndarray | None) -> np.ndarray:
    return columns if edges is None else from_bins(columns, edges)


def _route_to_bundles(
    signposts: Trees, edges: np.ndarray | None, batches: Batches
) -> Batches:
    for batch in batches:
        for pack, (indices, columns) in zip(
            batch["pack"].to_pylist(), deserialize_payloads([batch])
        ):
            bundle_masks = defaultdict(partial(np.zeros, len(indices), bool))
            for bundle_ids in signposts.values_reached(
                _decode_features(columns, edges).T
            ):
                for bundle in np.unique(bundle_ids):
                    bundle_masks[bundle] |= bundle_ids == bundle
            for bundle, mask in bundle_masks.items():
                yield serialize_payload(
                    (indices[mask], columns.compress(mask, axis=1)),
                    bundle=bundle,
                    pack=pack,
                )


def _score_requests(
    edges: np.ndarray | None, visits: pa.Table, pieces: pa.Table
) -> pa.Table:
    trees, results = Trees.from_table(pieces), []
    requests = zip(visits["pack"].to_pylist(), deserialize_payloads([visits]))
    for batch in in_batches(
        requests, lambda request: len(request[1][0]), _REQUEST_ROWS_PER_BATCH
    ):
        totals = _sum_fragment_values(
            trees,
            _decode_features(np.hstack([columns for _, (_, columns) in batch]), edges),
        )
        for pack, (indices, _) in batch:
            results.append(
                serialize_payload(
                    (indices, totals[: len(indices)]),
                    bundle=visits["bundle"][0].as_py(),
                    pack=pack,
                )
            )
            totals = totals[len(indices) :]
    return (
        pa.Table.from_batches(results)
        if results
        else visits.select(["bundle", "pack", "content"])
    )


def _sum_fragment_values(pieces: Trees, columns: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values over the tree fragments.

    A fragment may start with a path whose side branches are all zero-valued leaves; rows that leave it are skipped.
    """
    totals = np.zeros(columns.shape[1])
    for piece in pieces.in_groups(1):
        is_zero_leaf = (piece.feature == LEAF) & (piece.value == 0)
        node = 0
        on_path = np.ones(len(totals), bool)
        while piece.feature[node] != LEAF and (
            is_zero_leaf[piece.left[node]] or is_zero_leaf[piece.right[node]]
        ):
            goes_left = is_zero_leaf[piece.right[node]]
            on_path &= (
                columns[piece.feature[node]] <= piece.threshold[node]
            ) == goes_left
            node = (piece.left if goes_left else piece.right)[node]
        if len(rows := np.flatnonzero(on_path)):
            totals[rows] += next(piece.values_reached(columns.take(rows, axis=1).T))
    return totals


def _sum_partial_scores(batches: Batches) -> Batches:
    for pack, group in sorted_groups(batches, "pack"):
        totals = np.zeros(1 << _ROW_INDEX_BITS)
        has_score = np.zeros(1 << _ROW_INDEX_BITS, bool)
        for indices, partial_scores in deserialize_payloads(group):
            totals[indices] += partial_scores
            has_score[indices] = True
        yield pa.record_batch(
            {
                "_row": pack << _ROW_INDEX_BITS | np.flatnonzero(has_score),
                "_total": totals[has_score],
            }
        )


def _explode_by_bundle(vectors: DataFrame, signposts: Trees) -> DataFrame:
    def find_bundles(batch: pa.Array) -> pa.Array:
        return to_vectors(
            np.array(list(signposts.values_reached(to_matrix(batch))), np.int64).T
        )

    bundle_ids = make_arrow_udf(vectors.sparkSession, find_bundles, "array<long>")(
        "_vector"
    )
    return vectors.withColumn("bundle", F.explode(F.array_distinct(bundle_ids)))


def fetch_forests_within_budget(
    pieces: DataFrame, node_counts: Mapping[int, int], max_bytes: int
) -> dict[int, pa.Table]:
    """Collect the fragments of each model no larger than ``max_bytes``, keyed by ``model`` ID.

    Models are selected smallest first, up to :data:`MAX_FETCHED_BYTES` in total. Only one thread collects at a time.
    """
    by_size = sorted(node_counts, key=node_counts.get)
    selected_ids = [
        model_id
        for model_id, cumulative_nodes in zip(
            by_size, accumulate(map(node_counts.get, by_size))
        )
        if node_counts[model_id] * NODE_BYTES <= max_bytes
        and cumulative_nodes * NODE_BYTES <= MAX_FETCHED_BYTES
    ]
    if not selected_ids:
        return {}
    with _fetch_lock:
        table = (
            pieces.where(F.col("model").isin(selected_ids)).toArrow().sort_by("piece")
        )
        return {
            model_id: table.take(indices)
            for model_id, indices in iter_key_indices(table["model"].to_numpy())
        }
