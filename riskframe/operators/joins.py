"""Equi-joins that handle data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import shuffle_partitions, full_shuffle_partitions, task_slots
from riskframe.sources.storage import materialize

ROWS_PER_SALT_BUCKET = 200_000
MAX_SALT_BUCKETS = 1_000_000
BROADCAST_BYTES = 32 << 20

# Hot keys are detected from a sample sized to contain about this many rows per full salt bucket.
_SAMPLES_PER_SALT_BUCKET = 200
_PARTITIONS_PER_TASK = 16


def estimate_salt_buckets(
    rows: DataFrame, keys: Sequence[str], rows_per_lane: int = ROWS_PER_SALT_BUCKET
) -> DataFrame | None:
    """Return each hot key's hash (``_key``) and salt bucket count (``_lanes``), or None if there are no hot keys.

    Sampling only affects partitioning; every row still takes part in the join. The bucket size grows if the table
    would need more than ``MAX_SALT_BUCKETS`` buckets, which keeps the result small enough to broadcast.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_lane)
    key_counts_df = (
        rows.select(F.xxhash64(*keys).alias("_key"))
        .sample(sample_fraction, seed=0)
        .groupBy("_key")
        .count()
    )
    hot_keys_df = materialize(
        key_counts_df.where(F.col("count") > rows_per_lane * sample_fraction)
    )
    n_sampled = hot_keys_df.agg(F.sum("count")).first()[0]
    if n_sampled is None:
        return None
    required_buckets = F.ceil(
        F.col("count")
        / max(rows_per_lane * sample_fraction, n_sampled / MAX_SALT_BUCKETS)
    )
    n_buckets = F.least(
        required_buckets, F.lit(4 * full_shuffle_partitions(rows.sparkSession))
    ).cast("int")
    return hot_keys_df.select("_key", n_buckets.alias("_lanes")).where("_lanes > 1")


def _with_salt_bucket_count(
    rows: DataFrame, keys: Sequence[str], lanes: DataFrame | None, output_col: str
) -> DataFrame:
    if lanes is None:
        return rows.withColumn(output_col, F.lit(1))
    joined_df = rows.withColumn("_key", F.xxhash64(*keys)).join(
        F.broadcast(lanes), "_key", "left"
    )
    return joined_df.withColumn(output_col, F.coalesce("_lanes", F.lit(1))).drop(
        "_key", "_lanes"
    )


def _salt_and_replicate(
    rows: DataFrame,
    keys: Sequence[str],
    buckets_df: DataFrame | None,
    other_buckets_df: DataFrame | None,
) -> DataFrame:
    """Assign each row a salt (``_own``) and replicate it for each salt bucket of the other join side (``_other``)."""
    with_counts_df = _with_salt_bucket_count(
        _with_salt_bucket_count(rows, keys, buckets_df, "_own"),
        keys,
        other_buckets_df,
        "_copies",
    )
    n_replicas = F.col("_copies")
    for key in keys:
        n_replicas = F.when(F.isnull(key), 1).otherwise(n_replicas)
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    # Hashing the partition ID spreads exact duplicates; unlike a random salt, it is stable across task retries.
    salt = (
        F.lit(0)
        if buckets_df is None
        else F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), "_own").cast(
            "int"
        )
    )
    return with_counts_df.withColumns({"_own": salt, "_copies": n_replicas}).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_other")
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys in ``left``. ``right`` must have one row per key."""
    buckets_df = estimate_salt_buckets(left, keys, rows_per_lane)
    if buckets_df is None:
        return left.join(right, list(keys), how)
    right = right.withColumns(
        {key: F.col(key).cast(left.schema[key].dataType) for key in keys}
    )
    salted_df = (
        _salt_and_replicate(left, keys, buckets_df, None)
        .withColumnRenamed("_own", "_lane")
        .drop("_copies", "_other")
    )
    replicated_df = (
        _salt_and_replicate(right, keys, None, buckets_df)
        .withColumnRenamed("_other", "_lane")
        .drop("_copies", "_own")
    )
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")


def salted_full_outer_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    indicator_cols: tuple[str, str],
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a full outer join, adding boolean ``indicator_cols`` that mark whether each side is present.

    Adaptive query execution cannot split skewed partitions in a full outer join, so hot keys on either side,
    including null, are spread over a two-dimensional grid of salt buckets.
    """
    right = right.withColumn(
        join_key, F.col(join_key).cast(left.schema[join_key].dataType)
    )
    left_buckets_df, right_buckets_df = (
        estimate_salt_buckets(side, [join_key], rows_per_lane) for side in (left, right)
    )
    salted_left_df = _salt_and_replicate(
        left, [join_key], left_buckets_df, right_buckets_df
    ).withColumnsRenamed(
        {"_own": "_row", "_other": "_column", "_copies": "_left_copies"}
    )
    salted_right_df = _salt_and_replicate(
        right, [join_key], right_buckets_df, left_buckets_df
    ).withColumnsRenamed(
        {"_own": "_column", "_other": "_row", "_copies": "_right_copies"}
    )
    # A row is replicated only if its key exists on the other side, so drop unmatched replicas as salting artifacts.
    return (
        salted_left_df.join(salted_right_df, [join_key, "_row", "_column"], "full")
        .where(
            "_left_copies + _right_copies IS NOT NULL OR coalesce(_left_copies, _right_copies) = 1"
        )
        .withColumns(
            {
                indicator_cols[0]: F.isnotnull("_left_copies"),
                indicator_cols[1]: F.isnotnull("_right_copies"),
            }
        )
        .drop("_row", "_column", "_left_copies", "_right_copies")
    )


def skew_aware_anti_join(
    rows: DataFrame,
    exclusions_df: DataFrame,
    join_key: str = "id",
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return the rows whose ``join_key`` is not in ``exclusions_df``. Rows with a null key are always kept."""
    return balanced_join(
        rows,
        exclusions_df.select(join_key).distinct(),
        [join_key],
        "anti",
        rows_per_lane,
    ).select(*rows.columns)


def fits_broadcast(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Check whether the JSON-serialized size of ``rows`` is at most ``max_bytes``."""
    return (
        rows.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= max_bytes
    )


def look_up(
    rows: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``entries`` (one row per key) to ``rows``, using a broadcast join if it fits and a salted join otherwise."""
    entries = materialize(entries)
    spark = rows.sparkSession
    # Lookup tables are usually small, so scheduling a task per partition would cost more than reading the data.
    coalesced_df = entries.coalesce(
        max(task_slots(spark), shuffle_partitions(spark) // _PARTITIONS_PER_TASK)
    )
    if fits_broadcast(coalesced_df, max_bytes):
        return rows.join(F.broadcast(coalesced_df), list(keys), how)
    return balanced_join(rows, entries, keys, how)
