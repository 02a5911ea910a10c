"""Length bucketing: choose bucket boundaries that minimise padding, then batch each bucket under a token budget."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import random_hash
from riskframe.llm.text import document_key
from riskframe.llm.tokenizer import Tokenizer
from riskframe.operators.joins import balanced_join
from riskframe.operators.numbering import with_duplicate_index, with_position
from riskframe.sources.storage import materialize


def optimal_boundaries(
    lengths: Sequence[int], counts: Sequence[int], n_buckets: int
) -> list[int]:
    """Return up to ``n_buckets`` bucket boundaries that minimise padding for a histogram of ascending ``lengths``.

    Uses dynamic programming: ``cost[j]`` is the minimum padded size of the first ``j`` lengths with the buckets used
    so far. The optimal start of a final bucket ending at ``j`` is non-decreasing in ``j``, so each bucket is added by
    divide and conquer.
    """
    lengths, cum_counts = np.append(0, lengths).astype(np.int64), np.append(
        0, np.cumsum(counts, dtype=np.int64)
    )
    cost, backpointers = lengths * cum_counts, []
    for _ in range(min(n_buckets, len(counts)) - 1):
        starts = np.zeros(len(lengths), np.intp)
        stack = [(1, len(counts), 0, len(counts) - 1)]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                starts[end] = min_start + np.argmin(
                    cost[candidates] - lengths[end] * cum_counts[candidates]
                )
                stack += [
                    (min_end, end - 1, min_start, starts[end]),
                    (end + 1, max_end, starts[end], max_start),
                ]
        cost = cost[starts] + lengths * (cum_counts - cum_counts[starts])
        backpointers.append(starts)
    ends = [len(counts)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return sorted({int(lengths[end]) for end in ends if end})


def _build_bucket_lookup(
    sequences_df: DataFrame, n_buckets: int, token_budget: int
) -> DataFrame:
    """Build the length-to-bucket lookup table. Collects only a histogram, with at most one row per possible length."""
    histogram = sequences_df.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths = histogram["n_tokens"].to_numpy()
    counts = histogram["count"].to_numpy()
    boundaries = np.array(optimal_boundaries(lengths, counts, n_buckets), np.int32)
    buckets = boundaries.searchsorted(lengths).astype(np.int32)
    batch_sizes = token_budget // boundaries
    bucket_sizes = np.array(
        [counts[buckets == bucket].sum() for bucket in range(len(boundaries))], np.int64
    )
    n_batches = -(-bucket_sizes // batch_sizes)
    per_bucket = {
        "padded_length": boundaries,
        "batch_size": batch_sizes,
        "first_position": np.cumsum(bucket_sizes) - bucket_sizes,
        "first_batch": np.cumsum(n_batches) - n_batches,
    }
    columns = {
        "n_tokens": lengths,
        "bucket": buckets,
        **{name: values[buckets] for name, values in per_bucket.items()},
    }
    return sequences_df.sparkSession.createDataFrame(pa.table(columns))


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 17,
) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id``, ``text``) to a batch, without sending text through a shuffle.

    Documents are split into sequences of at most ``max_length`` tokens. Each is padded up to the next of ``n_buckets``
    boundaries, which are optimal for the overall length distribution. Each bucket's sequences are randomly ordered and
    packed into batches of at most ``token_budget`` tokens, including padding; only its last batch may be partial.

    Returns one row per sequence: ``batch_id`` (consecutive from 0), ``slot``, ``bucket``, ``padded_length``,
    ``doc_id``, ``digest`` (of the text), ``copy``, ``token_start`` and ``n_tokens``. Use :func:`collate` to convert
    them to token ids.

    Null or empty texts produce no sequences. Every duplicate row is batched, as ``copy`` 0, 1 and so on, which
    preserves the repeats in a mix. Ids may be null. The plan is deterministic for the same rows and ``seed``, and
    empty input gives an empty plan.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "max_length must lie between 1 and token_budget, and n_buckets be at least 1"
        )
    token_counts_df = docs.select(
        document_key().alias("key"),
        tokenizer.counter(docs.sparkSession)("text").alias("size"),
    )
    start_offsets = F.when(
        F.col("size") > 0, F.sequence(F.lit(0), F.col("size") - 1, F.lit(max_length))
    )
    sequences_df = materialize(
        with_duplicate_index(materialize(token_counts_df))
        .withColumn("token_start", F.explode(start_offsets))
        .withColumn(
            "n_tokens",
            F.least(F.col("size") - F.col("token_start"), F.lit(max_length)).cast(
                "int"
            ),
        )
    )
    bucketed_df = sequences_df.join(
        F.broadcast(_build_bucket_lookup(sequences_df, n_buckets, token_budget)),
        "n_tokens",
    )
    key_cols = ["key", "copy", "token_start"]
    ordered_df = with_position(
        bucketed_df,
        ["bucket", F.expr(random_hash("batch", seed, *key_cols)), *key_cols],
    )
    return ordered_df.selectExpr(
        "first_batch + (position - first_position) div batch_size AS batch_id",
        "int((position - first_position) % batch_size) AS slot",
        *("bucket", "padded_length", "key.*", "copy", "token_start", "n_tokens"),
    )


def collate(plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per batch of ``plan``: ``batch_id``, ``doc_ids``, ``lengths`` and the matrix ``input_ids``.

    Matrix rows are padded with the id ``tokenizer.size``. Each distinct text is encoded once.
    """
    texts_df = docs.select(document_key().alias("key"), "text").dropDuplicates(["key"])
    encoded_df = texts_df.select(
        "key", tokenizer.encoder(docs.sparkSession)("text").alias("ids")
    )
    tokens = F.slice("ids", F.col("token_start").cast("int") + 1, F.col("n_tokens"))
    padding = F.array_repeat(
        F.lit(tokenizer.size), F.col("padded_length") - F.col("n_tokens")
    )
    sequence = F.struct(
        "slot", "doc_id", "n_tokens", F.concat(tokens, padding).alias("ids")
    )
    return (
        balanced_join(
            plan.withColumn("key", F.struct("doc_id", "digest")), encoded_df, ["key"]
        )
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(sequence)).alias("batch"))
        .selectExpr(
            "batch_id",
            "batch.doc_id AS doc_ids",
            "batch.n_tokens AS lengths",
            "batch.ids AS input_ids",
        )
    )
