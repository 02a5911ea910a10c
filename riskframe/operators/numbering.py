"""Global row numbering that avoids sending the whole table, or all duplicates of a row, to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.storage import materialize, small_table

COPIES_PER_RUN = 4_096


def with_position(
    rows: DataFrame, order: Sequence[Column | str], amount: str | None = None
) -> DataFrame:
    """Add a zero-based ``position`` by ``order`` and, if ``amount`` is set, its sum over prior rows (``total_before``).

    Rows are range-partitioned, numbered within each partition, then offset by the totals of preceding partitions.
    The partitions are checkpointed because their boundaries are sampled and would change on recomputation.
    Sampling scans ``rows`` a second time, so the input should be cheap to read. A null amount counts as 0.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(id_cols)
    )
    amount_sum = F.sum(F.coalesce(amount, F.lit(0)) if amount else F.lit(0))
    partition_stats = sorted(
        partitioned_df.groupBy("_range")
        .agg(F.min("_serial"), F.count("*"), amount_sum)
        .collect()
    )
    prefix_sums = (
        accumulate([stats[i] for stats in partition_stats], initial=0) for i in (2, 3)
    )
    offsets_df = small_table(
        rows.sparkSession,
        [
            (partition_id, row_offset - first_id, amount_offset)
            for (partition_id, first_id, *_), row_offset, amount_offset in zip(
                partition_stats, *prefix_sums
            )
        ],
        "_range int, _shift long, _amount_before long",
    )
    output_cols = {"position": F.col("_serial") + F.col("_shift")}
    if amount:
        # Partition by ID, since hash partitioning would put several ranges in one task and leave other tasks empty.
        partitioned_df = partitioned_df.repartitionById(
            max(1, len(partition_stats)), "_range"
        )
        preceding_window = (
            Window.partitionBy("_range")
            .orderBy("_serial")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        output_cols["total_before"] = F.col("_amount_before") + F.coalesce(
            amount_sum.over(preceding_window), F.lit(0)
        )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumns(output_cols)
        .drop("_serial", *offsets_df.columns)
    )


def with_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index within each group of identical rows.

    Duplicates are counted before the shuffle. Large groups are then spread across tasks in chunks and exploded.
    """
    groups_df = rows.groupBy(*rows.columns).agg((F.count("*") - 1).alias("_last"))
    last_index = F.col("_last")
    small_groups_df = groups_df.where(last_index < COPIES_PER_RUN).withColumn(
        "_first", F.lit(0).cast("long")
    )
    chunk_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_RUN)))
    large_groups_df = (
        groups_df.where(last_index >= COPIES_PER_RUN)
        .withColumn("_first", chunk_starts)
        .repartition(*rows.columns, "_first")
    )
    duplicate_indices = F.sequence(
        "_first", F.least(F.col("_first") + COPIES_PER_RUN - 1, last_index)
    )
    return (
        small_groups_df.unionByName(large_groups_df)
        .withColumn("copy", F.explode(duplicate_indices))
        .drop("_first", "_last")
    )
