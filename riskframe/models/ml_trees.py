"""Vectorized batch inference for Spark ML random forests and gradient-boosted trees.

Spark ML scores one row at a time across all trees, which causes a cache miss at most nodes of a large model.
Scoring a whole batch one tree at a time keeps that tree in the CPU cache.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from riskframe.sources.storage import unique_temp_path
from riskframe.tasks import iter_key_indices, to_matrix

MlEnsemble = RandomForestClassificationModel | GBTClassificationModel


class MlTrees(NamedTuple):
    """The nodes of all trees in a model, stored as flat arrays.

    Attributes:
        edges: upper bin edges per feature. Values in the same bin take the same branch at every node.
        goes_right: flattened lookup table of whether each node sends each bin right, with offsets in ``first_bin``.
        children: the left and right child of each node. Leaves point to themselves.
        values: each leaf's contribution to the class votes (random forest) or the margin (boosted trees).
    """

    edges: list[np.ndarray]
    roots: np.ndarray
    depth: int
    feature: np.ndarray
    first_bin: np.ndarray
    goes_right: np.ndarray
    children: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, model: MlEnsemble) -> "MlTrees":
        """Save the model to a temporary path and build the arrays from its node table."""
        model.save(path := unique_temp_path(spark, "trees"))
        columns = (
            "id",
            "prediction",
            "impurityStats",
            "leftChild",
            "rightChild",
            "split.*",
        )
        nodes = spark.read.parquet(f"{path}/data").select(
            "treeID", *(f"nodeData.{name}" for name in columns)
        )
        nodes = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_id, node_id, left, right = (
            nodes[name].to_numpy()
            for name in ("treeID", "id", "leftChild", "rightChild")
        )
        roots = np.flatnonzero(node_id == 0)
        is_leaf = left < 0
        children = np.column_stack(
            [
                roots[tree_id] + np.where(is_leaf, node_id, child)
                for child in (left, right)
            ]
        )
        level, depth = roots, 0
        while len(level := children[level[~is_leaf[level]]].ravel()):
            depth += 1
        if isinstance(model, GBTClassificationModel):
            values = (
                nodes["prediction"].to_numpy() * np.array(model.treeWeights)[tree_id]
            )[:, None]
        else:
            totals = (weights := to_matrix(nodes["impurityStats"])).sum(
                axis=1, keepdims=True
            )
            values = np.divide(
                weights, totals, out=np.zeros(weights.shape), where=totals != 0
            )
        edges, first_bin, goes_right = _binned_splits(nodes, model.numFeatures)
        feature = np.maximum(nodes["featureIndex"].to_numpy(), 0).astype(np.intp)
        return cls(
            edges, roots, depth, feature, first_bin, goes_right, children, values
        )

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the probability of default for each row of a feature matrix, which must have no missing values."""
        totals = np.zeros((len(matrix), self.values.shape[1]))
        for leaves in self._leaves_reached(matrix):
            totals += self.values.take(leaves, axis=0)
        if totals.shape[1] > 1:
            return totals[:, 1] / totals.sum(axis=1)
        with np.errstate(over="ignore"):
            return 1 - 1 / (1 + np.exp(2 * totals[:, 0]))

    def _leaves_reached(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        bins = np.concatenate(list(map(np.searchsorted, self.edges, matrix.T)))
        bins = bins.astype(np.min_scalar_type(bins.max()))
        row_indices = np.arange(len(matrix))
        column_offsets = self.feature * len(matrix)
        children = self.children.ravel()
        for node in self.roots:
            for _ in range(self.depth):
                lookup_indices = self.first_bin.take(node) + bins.take(
                    column_offsets.take(node) + row_indices
                )
                node = children.take(2 * node + self.goes_right.take(lookup_indices))
            yield node


def _binned_splits(
    nodes: pa.Table, n_features: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Convert continuous and categorical splits to a common lookup table indexed by node and bin."""
    edges = [np.empty(0)] * n_features
    first_bin = np.zeros(len(nodes), np.intp)
    tables = [np.empty(0, bool)]
    for feature, node_indices in iter_key_indices(nodes["featureIndex"].to_numpy()):
        if feature < 0:
            continue
        split_lists = (
            nodes["leftCategoriesOrThreshold"].take(node_indices).combine_chunks()
        )
        split_values = split_lists.flatten().to_numpy()
        if (n_categories := nodes["numCategories"][node_indices[0]].as_py()) > 0:
            edges[feature], table = np.arange(n_categories - 1.0), np.ones(
                (len(node_indices), n_categories), bool
            )
            table[
                split_lists.value_parent_indices().to_numpy(),
                split_values.astype(np.intp),
            ] = False
        else:
            edges[feature], last_left_bin = np.unique(split_values, return_inverse=True)
            table = np.arange(len(edges[feature]) + 1) > last_left_bin[:, None]
        first_bin[node_indices] = sum(map(len, tables)) + table.shape[1] * np.arange(
            len(node_indices)
        )
        tables.append(table.ravel())
    return edges, first_bin, np.concatenate(tables)
