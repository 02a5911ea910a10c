"""Mix data sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents in random order. A document's virtual finish time is its source's cumulative word
count through that document, divided by the source's target. Sorting all queues by finish time interleaves them so that
every contiguous range of the mix is close to the target proportions; the mix is truncated at the word budget.

Planning uses only keys and sizes. Both sorts are range-partitioned, so a large source does not cause skew.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import random_hash
from riskframe.llm.text import document_key, word_count
from riskframe.operators.joins import balanced_join, look_up
from riskframe.operators.numbering import with_duplicate_index, with_position
from riskframe.sources.storage import materialize, small_table

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A planned mix: ``documents`` with their word counts, and a ``schedule`` with one row per sampled occurrence."""

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``size``, ``source_size``, its source's ``target``, ``taken``
        (words sampled, including repeats), ``source``, and its ``positions`` in the mix.
        """
        positions_df = self.schedule.groupBy("key").agg(
            F.sort_array(F.collect_list("position")).alias("positions")
        )
        positions = F.coalesce("positions", F.array().cast("array<long>"))
        return self.documents.join(positions_df, "key", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(positions)).alias("taken"),
            "queue.source",
            positions.alias("positions"),
        )

    def take(self, docs: DataFrame, position: str | None = "position") -> DataFrame:
        """Return each row of ``docs`` once per scheduled occurrence, with its index in the mix as ``position``.

        Rows are deduplicated by id, source and text before the join, so a heavily duplicated text is shuffled once.
        """
        deduped_df = docs.select(_key(), F.struct("*").alias("row")).dropDuplicates(
            ["key"]
        )
        schedule_df = self.schedule.select(
            F.col("key").dropFields("copy").alias("key"), "position"
        )
        mixed_df = balanced_join(schedule_df, deduped_df, ["key"])
        if position is not None:
            mixed_df = mixed_df.withColumn(
                "row", F.col("row").withField(position, F.col("position"))
            )
        return mixed_df.select("row.*")


def _key() -> Column:
    return document_key().withField("source", F.col("source")).alias("key")


def _weighted_sources(documents_df: DataFrame, weights: Weights) -> DataFrame:
    sizes_df = materialize(
        documents_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    )
    sources_df = with_position(
        sizes_df, [F.asc_nulls_last("queue.source")], "source_size"
    )
    if isinstance(weights, Mapping):
        weights_df = small_table(
            documents_df.sparkSession, weights.items(), "name string, weight double"
        )
        sources_df = sources_df.join(
            F.broadcast(weights_df),
            F.col("queue.source").eqNullSafe(F.col("name")),
            "left",
        )
        weight = F.coalesce("weight", F.lit(0.0))
    else:
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("position") % len(weights)).cast("int"),
        )
    start_offset = F.col("total_before").alias("start")
    return materialize(
        sources_df.select("queue", "source_size", start_offset, weight.alias("weight"))
    )


def _words_per_weight(sources_df: DataFrame, budget: float, max_epochs: float) -> float:
    """Compute the words allocated per unit of weight, redistributing the excess of capped sources (water-filling)."""
    allocation = 0.0
    source_cap = max_epochs * F.col("source_size")
    while True:
        is_capped = source_cap <= allocation * F.col("weight")
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, source_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or (
            next_allocation := (budget - (capped_words or 0)) / uncapped_weight
        ) <= allocation * (1 + 1e-14):
            return allocation
        allocation = next_allocation


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 17,
) -> Mix:
    """Plan a mix of ``budget_share`` times the total word count of ``docs`` (``doc_id``, ``source``, ``text``).

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin
    to the sources in code point order, nulls last. A source's target is its share of the budget, capped at
    ``max_epochs`` times its size; the excess is redistributed to the other sources by weight. Documents are never
    split, the mix never exceeds the budget, and each source ends within one document of its target. No document is
    repeated until its source is exhausted. The mix is deterministic for the same rows and ``seed``, regardless of
    partitioning.

    Null is a valid source and id. Null texts and texts without words have size 0 and are never sampled. Each duplicate
    row is a separate document and counts towards its source's size. Ties in finish time are broken by id, then text
    digest, then source. Empty input gives an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs <= 0
    ):
        raise ValueError(
            "weights must be given; they and budget_share may not be negative, and max_epochs not 0"
        )
    word_counts_df = with_duplicate_index(
        docs.select(_key(), word_count("text").alias("size"))
    )
    unique_key = F.col("key").withField("copy", F.col("copy")).alias("key")
    documents_df = materialize(
        word_counts_df.select(unique_key, "size", F.struct("key.source").alias("queue"))
    )
    sources_df = _weighted_sources(documents_df, weights)
    budget = budget_share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = _words_per_weight(sources_df, budget, float(max_epochs))
    sources_df = sources_df.withColumn(
        "target",
        F.least(
            float(max_epochs) * F.col("source_size"), words_per_weight * F.col("weight")
        ),
    )

    sort_keys = [
        F.asc_nulls_last("queue.source"),
        F.expr(random_hash("mix", seed, "key")),
        "key",
    ]
    documents_df = materialize(
        look_up(with_position(documents_df, sort_keys, "size"), sources_df, ["queue"])
    )
    word_offset = (
        F.col("epoch") * F.col("source_size") + F.col("total_before") - F.col("start")
    )
    queued_df = (
        documents_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1)))
        )
        .where((F.col("size") > 0) & (word_offset < F.col("target")))
        .select(
            "key",
            "epoch",
            "size",
            ((word_offset + F.col("size")) / F.col("target")).alias("finish"),
        )
    )
    schedule_df = with_position(queued_df, ["finish", "key"], "size")
    return Mix(
        documents_df, schedule_df.where(F.col("total_before") + F.col("size") <= budget)
    )
