"""Near-duplicate clustering with BagMinHash: LSH banding, weighted Jaccard verification and connected components.

Exact duplicates are collapsed into one node first. Buckets are never exploded into all pairs, and never truncated:

1. Verify each node against its *hub*, the smallest node id that shares a bucket with it. This resolves a cluster of
   near duplicates in linear time, regardless of its size.
2. A bucket is unresolved if its nodes still span several components. Prune nodes whose component shares too few
   shingles with all other unresolved components combined to reach the threshold. This eliminates buckets caused by
   a passage quoted in many otherwise different documents.
3. Verify the remaining candidates exactly, in tiles of bounded size, skipping pairs within a group's largest component.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.bag_minhash import bag_signatures, band_keys
from riskframe.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from riskframe.llm.shingles import Bags, similarities
from riskframe.llm.text import document_key, iter_text_slices, struct_of, make_text_udf
from riskframe.operators.joins import balanced_join, look_up
from riskframe.session import task_slots
from riskframe.sources.storage import materialize
from riskframe.tasks import map_groups, to_vectors

# Minimum size assumed for a bag when tiling, which caps the number of rows per tile.
_MIN_TILE_WEIGHT = 512
# A text needed by more tiles than this, such as the hub of a skewed group, is replicated by several tasks.
_COPIES_PER_TASK = 10_000


@dataclass(frozen=True)
class NearDuplicates:
    """Cluster texts whose shingle bags have a weighted Jaccard similarity of at least ``threshold``.

    Every edge is verified, so there are no false positives. A pair with similarity ``s`` shares no bucket with
    probability ``(1 - s ** band_size) ** n_bands``: by default 5e-6 at the threshold and 6e-9 at 0.85.
    ``tile_shingles`` is the approximate number of shingles a task holds per side of a comparison; it does not affect
    the result.

    Null texts and texts without words are never duplicates. Ids may be null or shared by several texts, and rows
    with the same id and text count as one document. Empty input produces empty output.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 40
    band_size: int = 6
    tile_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_size) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and the sizes of shingles and bands be at least 1"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``kept`` for each row of ``docs``.

        A class is a connected component of the similarity graph, identified by its smallest document id. That
        document is marked as ``kept``.
        """
        classified = _DuplicateSearch(self, docs).classified()
        return classified.selectExpr(
            "key.doc_id", "first.doc_id AS class_id", "key = first AS kept"
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping one unmodified row per class."""
        kept_keys = (
            _DuplicateSearch(self, docs)
            .classified()
            .where("key = first")
            .select("key")
            .distinct()
        )
        unique_docs = docs.select(
            document_key().alias("key"), F.struct("*").alias("row")
        ).dropDuplicates(["key"])
        return unique_docs.join(kept_keys, "key", "semi").select("row.*")

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the bag ``size`` and the LSH ``buckets``, one per band, for each text."""
        bags = Bags.of(texts, self.shingle_words)
        signatures = bag_signatures(
            bags.texts,
            bags.shingles,
            bags.counts,
            len(texts),
            self.n_bands * self.band_size,
        )
        return struct_of(
            size=bags.sizes, buckets=to_vectors(band_keys(signatures, self.n_bands))
        )

    def shingle(self, texts: pa.Array) -> pa.Array:
        return Bags.of(texts, self.shingle_words).occurrences()

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return a minimal set of edges connecting a tile's ``is_probe`` rows to all similar non-probe rows."""
        bags = pa.chunked_array(
            [
                self.shingle(batch)
                for chunk in tile["text"].chunks
                for batch in iter_text_slices(chunk)
            ]
        )
        nodes = tile["node"].to_numpy()
        is_probe = tile["is_probe"].to_numpy()
        probe_idx, match_idx = np.nonzero(
            similarities(bags.filter(is_probe), bags.filter(~is_probe))
            >= self.threshold
        )
        return to_star_edges(nodes[is_probe][probe_idx], nodes[~is_probe][match_idx])


class _DuplicateSearch:
    """Intermediate DataFrames for one deduplication run over a corpus."""

    def __init__(self, settings: NearDuplicates, docs: DataFrame):
        self.settings = settings
        self.spark = docs.sparkSession
        self.texts = docs.select(document_key().alias("key"), "text")
        sketch_udf = make_text_udf(
            self.spark, settings.sketch, "struct<size long, buckets array<long>>"
        )
        self.rows = materialize(
            self.texts.select("key", "key.digest", sketch_udf("text").alias("sketch"))
        )
        self.n_partitions = max(
            self.rows.rdd.getNumPartitions(), task_slots(self.spark)
        )
        self.nodes = self._stored(
            self.rows.where("sketch.size > 0")
            .groupBy("digest")
            .agg(
                _first("key").alias("key"),
                F.count("*").alias("n_rows"),
                F.first("sketch").alias("sketch"),
            )
            .select(
                F.monotonically_increasing_id().alias("node"),
                "digest",
                "key",
                "n_rows",
                "sketch.*",
            )
        )

    def _stored(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` and coalesce them: being smaller than the corpus, they never need more partitions."""
        return materialize(rows).coalesce(self.n_partitions)

    def classified(self) -> DataFrame:
        """Return each row's ``key``, with the canonical key of its class as ``first``."""
        components = self._components()
        assignments = components.union(
            components.select("component", "component").distinct()
        )
        nodes = self.nodes.select("node", "digest", "key", "n_rows").join(
            assignments, "node", "left"
        )
        dup_nodes = nodes.where("n_rows > 1 OR component IS NOT NULL")
        dup_nodes = self._stored(
            dup_nodes.select(
                "digest", "key", F.coalesce("component", "node").alias("component")
            )
        )
        canonical_keys = dup_nodes.groupBy("component").agg(
            _first("key").alias("first")
        )
        key_map = look_up(dup_nodes, canonical_keys, ["component"]).select(
            "digest", "first"
        )
        return look_up(self.rows.drop("sketch"), key_map, ["digest"]).selectExpr(
            "key", "coalesce(first, key) AS first"
        )

    def _components(self) -> DataFrame:
        node_buckets = self.nodes.select(
            "node", "size", F.explode("buckets").alias("bucket")
        )
        members = self._stored(_filter_mixed_buckets(node_buckets, "node"))
        hubs = members.groupBy("node").agg(F.min("hub").alias("hub"))
        node_hubs = hubs.join(self.nodes.select("node", "key", "size"), "node")
        candidates = self._stored(
            look_up(self.texts, node_hubs, ["key"], "inner")
            .dropDuplicates(["key"])
            .drop("key")
        )
        texts = candidates.select("node", "text")

        spokes = candidates.where("node != hub").select(
            "hub", "node", "size", F.lit(False).alias("is_probe")
        )
        hub_probes = spokes.selectExpr(
            "hub", "hub AS node", "0 AS size", "true AS is_probe"
        ).distinct()
        components = connected_components(
            self._verified(spokes.union(hub_probes), texts)
        )

        labelled = members.drop("hub").join(components, "node", "left")
        labelled = self._stored(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        unresolved = self._stored(
            _filter_mixed_buckets(labelled, "component").drop("hub")
        )
        eligible = self._stored(
            unresolved.join(self._within_reach(unresolved, texts), "node", "semi")
        )
        groups = self._stored(
            _filter_mixed_buckets(eligible, "component").drop("bucket").distinct()
        )
        if groups.isEmpty():
            return components
        return connected_components(
            components.union(self._verified(_add_probe_nodes(groups), texts))
        )

    def _within_reach(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return nodes in ``members`` whose component shares enough shingles with the others to reach the threshold."""
        nodes = self._stored(members.select("node", "size", "component").distinct())
        shingles = F.explode(
            make_text_udf(self.spark, self.settings.shingle, "array<long>")("text")
        )
        postings = (
            texts.join(nodes, "node")
            .select("component", shingles.alias("shingle"))
            .distinct()
        )
        counts = postings.groupBy("shingle").agg(
            F.min("component").alias("component"), F.count("*").alias("n_holders")
        )
        exclusive = counts.where("n_holders = 1").select(
            "component", F.lit(-1).alias("shared")
        )
        deltas = postings.select("component", F.lit(1).alias("shared")).union(exclusive)
        overlap_bounds = look_up(
            nodes,
            deltas.groupBy("component").agg(F.sum("shared").alias("shared")),
            ["component"],
        )
        return overlap_bounds.where(
            F.col("shared") / F.col("size") >= self.settings.threshold
        ).select("node")

    def _verified(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges connecting the probe and non-probe nodes of each ``hub`` that meet the similarity threshold.

        Both sides of a group are split into chunks, and each tile compares one chunk from each side.
        """
        groups = self._stored(groups)
        is_probe = F.col("is_probe")
        chunk_share = F.least(
            F.greatest("size", F.lit(_MIN_TILE_WEIGHT)) / self.settings.tile_shingles,
            F.lit(1.0),
        )
        grid_sizes = groups.groupBy("hub").agg(
            F.ceil(F.sum(F.when(is_probe, chunk_share))).alias("n_rows"),
            F.ceil(F.sum(F.when(~is_probe, chunk_share))).alias("n_columns"),
        )
        tile_assignments = (
            look_up(groups, grid_sizes, ["hub"])
            .withColumn(
                "own", F.expr("pmod(xxhash64(node), if(is_probe, n_rows, n_columns))")
            )
            .withColumn(
                "other",
                F.expr("explode(sequence(0L, if(is_probe, n_columns, n_rows) - 1))"),
            )
            .withColumn(
                "tile",
                F.expr(
                    "if(is_probe, own * n_columns + other, other * n_columns + own)"
                ),
            )
            .select("hub", "tile", "is_probe", "node")
        )
        tiles = balanced_join(
            tile_assignments, texts, ["node"], rows_per_lane=_COPIES_PER_TASK
        )
        return map_groups(
            tiles.groupBy("hub", "tile"), self.settings.verify, EDGE_SCHEMA
        )


def _first(key: str) -> Column:
    """Return an aggregate that selects the key with the smallest ``doc_id``, nulls last."""
    return F.min(F.struct(F.isnull(f"{key}.doc_id"), key))[key]


def _filter_mixed_buckets(rows: DataFrame, label: str) -> DataFrame:
    """Keep rows whose bucket has several distinct ``label`` values, adding the bucket's smallest node as ``hub``."""
    buckets = rows.groupBy("bucket").agg(
        F.min("node").alias("hub"), (F.min(label) < F.max(label)).alias("mixed")
    )
    return look_up(rows, buckets.where("mixed").drop("mixed"), ["bucket"], "inner")


def _add_probe_nodes(groups: DataFrame) -> DataFrame:
    """Add the nodes outside each hub's largest component as probes, to be compared with the whole group."""
    sizes = groups.groupBy("hub", "component").agg(F.sum("size").alias("size"))
    largest = sizes.groupBy("hub").agg(F.max_by("component", "size").alias("largest"))
    probes = (
        look_up(groups, largest, ["hub"]).where("component != largest").drop("largest")
    )
    return probes.withColumn("is_probe", F.lit(True)).unionByName(
        groups.withColumn("is_probe", F.lit(False))
    )
