"""Exact top-k inner product search using term-at-a-time scoring over an inverted index.

Sparse vectors have the columns ``id``, ``terms`` and ``weights``. All hold integers, so scores and ties are exact.
The corpus is partitioned into shards and the queries into blocks, both of bounded size. A task indexes one shard and
searches it with one query block, and only each query's top ``k`` hits per shard are shuffled for the final merge.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.text import run_indices, run_sums
from riskframe.session import task_slots
from riskframe.tasks import map_cogroups

POSTINGS_PER_TASK = 1 << 20

# Fixed overhead per vector, measured in postings.
_ROW_POSTINGS = 16
_MAX_TASKS_PER_SLOT = 64
_HIT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)


def quantize_vectors(
    rows: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    """Quantize dense vectors to sparse ones, with each component's index as term and ``floor(scale * x)`` as weight.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    weights = F.transform(
        vector, lambda x, i: F.struct(i.cast("long"), F.floor(x * scale))
    )
    postings = F.filter(
        weights.cast("array<struct<term long, weight long>>"),
        lambda posting: posting["weight"] != 0,
    )
    return (
        rows.where(F.forall(vector, lambda x: F.abs(x) < math.inf))
        .select(F.col(id_column).alias("id"), postings.alias("postings"))
        .selectExpr("id", "postings.term AS terms", "postings.weight AS weights")
    )


class _SparseVectors:
    """Sparse vectors sorted by id and flattened into contiguous arrays."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("id")
        self.ids = rows["id"].to_numpy()
        self.sizes = pc.list_value_length(rows["terms"]).to_numpy()
        self.terms, self.weights = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "weights")
        )
        self.norms = np.sqrt(
            run_sums(self.weights.astype(float) ** 2, self.sizes, float)
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without a full sort, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.append(
        above_threshold, np.flatnonzero(scores == threshold)[: k - len(above_threshold)]
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    if not len(query_block) or not len(shard):
        return _HIT_SCHEMA.empty_table()
    queries = _SparseVectors(query_block)
    corpus = _SparseVectors(shard)
    term_order = corpus.terms.argsort(kind="stable")
    terms = corpus.terms[term_order]
    rows = run_indices(corpus.sizes)[term_order]
    weights = corpus.weights[term_order]
    starts, stops = (
        terms.searchsorted(queries.terms, side) for side in ("left", "right")
    )
    ranges_by_query = np.split(
        np.column_stack([starts, stops, queries.weights]), np.cumsum(queries.sizes)[:-1]
    )

    hits = []
    for query_id, norm, posting_ranges in zip(
        queries.ids, queries.norms, ranges_by_query
    ):
        candidates = corpus.ids != query_id if exclude_own_id else slice(None)
        if norm * corpus.norms[candidates].max(initial=0) >= 2.0**63:
            raise OverflowError(
                f"The weights are so large that a score of query {query_id} could exceed 64 bits."
            )
        scores = np.zeros(len(corpus.ids), np.int64)
        for start, stop, weight in posting_ranges.tolist():
            np.add.at(scores, rows[start:stop], weights[start:stop] * weight)
        scores = scores[candidates]
        ids = corpus.ids[candidates]
        top_indices = _top_k_indices(scores, k)
        hits.append(
            (np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices])
        )
    return pa.table([np.concatenate(column) for column in zip(*hits)], _HIT_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(id) AS id", "CAST(terms AS ARRAY<LONG>)", "CAST(weights AS ARRAY<LONG>)"
    )
    is_valid = "size(array_compact(terms)) = size(weights) AND size(array_compact(weights)) = size(terms)"
    return typed_df.where(f"id IS NOT NULL AND {is_valid}")


def _estimate_partition_count(
    vectors: DataFrame, row_cost: int, postings_per_task: int
) -> int:
    return max(
        1,
        math.ceil(
            (vectors.agg(F.sum(F.size("terms") + row_cost)).first()[0] or 0)
            / postings_per_task
        ),
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id", "terms", "weights"), F.lit(n_partitions))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    postings_per_task: int = POSTINGS_PER_TASK,
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product, as ``query_id``, ``rank``, ``id`` and ``score``.

    Every corpus row is scored, with 0 if it shares no term with the query, and ties are broken by ascending id. Rows
    with any null, or with mismatched term and weight counts, are dropped. Duplicate corpus rows are separate
    candidates, queries are deduplicated, and different queries with the same id share one ranking. If either input is
    empty, so is the result. Weights large enough that a score could overflow 64 bits raise an error instead of
    wrapping around. Neither input is broadcast, so both may be of any size.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus, slots = (
        _filter_valid_vectors(queries).distinct(),
        _filter_valid_vectors(corpus),
        task_slots(corpus.sparkSession),
    )
    n_blocks = _estimate_partition_count(queries, _ROW_POSTINGS + k, postings_per_task)
    n_shards = max(
        _estimate_partition_count(corpus, _ROW_POSTINGS, postings_per_task),
        math.ceil(slots / n_blocks),
    )
    n_tasks = min(n_blocks * n_shards, _MAX_TASKS_PER_SLOT * slots)

    def replicate_to_tiles(
        vectors: DataFrame, first_tile: Column, n_tiles: int, step: int
    ):
        tile = F.explode(
            F.sequence(first_tile, first_tile + (n_tiles - 1) * step, F.lit(step))
        )
        tiled_df = vectors.withColumn("tile", tile).withColumn(
            "task", (F.col("tile") % n_tasks).cast("int")
        )
        return tiled_df.repartitionById(n_tasks, "task").groupBy("task", "tile")

    hits_df = map_cogroups(
        replicate_to_tiles(
            queries, _hash_partition_id(n_blocks) * n_shards, n_shards, 1
        ),
        replicate_to_tiles(corpus, _hash_partition_id(n_shards), n_blocks, n_shards),
        lambda query_block, shard: _search_shard(query_block, shard, k, exclude_own_id),
        "query_id long, id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )
