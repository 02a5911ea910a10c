"""Distributed connected components, labelling each node with the smallest node id in its component."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import balanced_join
from riskframe.sources.storage import materialize
from riskframe.tasks import Batches, coalesce_batches, map_batches

EDGE_SCHEMA = "node long, component long"
EDGES_PER_CONTRACTION = 1 << 20


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Contract in-memory edges to a star forest that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    is_non_root = parents != np.arange(len(nodes))
    return pa.table(
        {"node": nodes[is_non_root], "component": nodes[parents[is_non_root]]}
    )


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(batches: Batches) -> Batches:
        for chunk in coalesce_batches(batches, edges_per_task):
            yield from to_star_edges(
                *(column.to_numpy() for column in chunk.columns)
            ).to_batches()

    edges = materialize(edges)
    # Larger partitions allow more local contraction, so coalesce to as few as the edge count requires.
    coalesced_df = edges.coalesce(max(1, math.ceil(edges.count() / edges_per_task)))
    return materialize(
        map_batches(coalesced_df, contract_partition, EDGE_SCHEMA).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and no node has both incoming and outgoing edges."""
    endpoints_df = edges.selectExpr("stack(2, node, 1, component, 0) AS (node, points)")
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("sum(points) > 0 AND count(*) > 1").alias("loose"))
        .where("loose")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("least"))


def connected_components(
    edges: DataFrame, edges_per_contraction: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Return ``(node, component)`` for each node in the two-column ``edges``, except each component's smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) converge in a polylogarithmic number of rounds. Before each
    round, edges are contracted within each partition. Joins spread high-degree nodes across tasks to avoid skew.
    """
    while not _is_star_forest(edges := _contract_edges(edges, edges_per_contraction)):
        large_star_df = balanced_join(
            edges,
            _min_neighbours(edges).toDF("component", "least"),
            ["component"],
            "left",
        )
        large_star_df = materialize(
            large_star_df.select(
                "node", F.coalesce("least", "component").alias("component")
            )
        )
        min_edges_df = _min_neighbours(large_star_df)
        edges = (
            balanced_join(large_star_df, min_edges_df, ["node"])
            .select("component", "least")
            .union(min_edges_df)
        )
    return edges
