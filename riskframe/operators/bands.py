"""Running totals and ranks within groups of any size.

A window over a whole group sorts that group in one task. Here the sort column is bucketed into ranges (bands) of
roughly equal size; the window runs within each band, and the totals of the higher bands are joined in as an offset.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import double
from riskframe.session import full_shuffle_partitions

MAX_BANDS = 8192

_SAMPLES_PER_BAND = 200


def band_edges(df: DataFrame, column: str) -> list[float]:
    """Return approximate quantiles that split ``column`` into a few bands per shuffle partition.

    The edges affect only how work is distributed, never the results.
    """
    n_bands = min(MAX_BANDS, 8 * full_shuffle_partitions(df.sparkSession))
    sample = df.select(column).sample(
        min(1.0, _SAMPLES_PER_BAND * n_bands / max(df.count(), 1)), seed=0
    )
    return sample.approxQuantile(
        column, [band / n_bands for band in range(1, n_bands)], 0.25 / n_bands
    )


def _with_band(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    splits = sorted({-math.inf, 0.0, *edges, math.inf})
    zero_normalized_df = df.withColumn("_sort", F.col(column) + 0.0)
    return (
        Bucketizer(splits=splits, inputCol="_sort", outputCol="_band")
        .transform(zero_normalized_df)
        .drop("_sort")
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    edges: Sequence[float],
) -> DataFrame:
    """Return one row per group and value of ``order_col``, with three sums for each of ``sum_cols``.

    ``<name>`` sums the rows at that value, ``<name>_so_far`` the rows at or above it, and ``<name>_total``
    the whole group. Group keys must not be null.
    """
    sums = [F.sum(name).alias(name) for name in sum_cols]
    # Both branches below reuse this shuffle, so the input is scanned once.
    value_totals = (
        _with_band(df, order_col, edges)
        .groupBy(*group_cols, "_band", order_col)
        .agg(*sums)
    )
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy(F.desc("_band"))
    band_offsets = (
        value_totals.groupBy(*group_cols, "_band")
        .agg(*sums)
        .select(
            *group_cols,
            "_band",
            *(
                (F.sum(name).over(offset_window) - F.col(name)).alias(f"_{name}_above")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    # With a hash as its first key, the sort avoids string comparisons for most rows.
    band_window = Window.partitionBy(
        F.xxhash64(*group_cols, "_band"), *group_cols, "_band"
    )
    running_window = band_window.orderBy(F.desc(order_col)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        value_totals.withColumns(
            {f"_{name}_within": F.sum(name).over(running_window) for name in sum_cols}
        )
        .join(band_offsets, [*group_cols, "_band"])
        .selectExpr(
            *group_cols,
            order_col,
            *sum_cols,
            *(f"_{name}_above + _{name}_within AS {name}_so_far" for name in sum_cols),
            *(f"{name}_total" for name in sum_cols),
        )
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    rank_col: str,
    edges: Sequence[float],
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a higher ``order_col``. Nulls rank last.

    Any value frequent enough to overload a task appears in ``edges``. Each edge gets its own band, whose rows all
    tie and can therefore be salted across any number of tasks.
    """
    hot_values = {-math.inf, *edges}
    filled_df = df.withColumn("_value", F.coalesce(order_col, F.lit(-math.inf)))
    banded_df = _with_band(
        filled_df,
        "_value",
        [*hot_values, *(math.nextafter(edge, math.inf) for edge in hot_values)],
    )
    offset_window = Window.partitionBy(*group_cols).orderBy(F.desc("_band"))
    band_offsets = banded_df.groupBy(*group_cols, "_band").count()
    band_offsets = band_offsets.select(
        *group_cols,
        "_band",
        (F.sum("count").over(offset_window) - F.col("count")).alias("_above"),
    )
    salt = F.pmod(
        F.xxhash64(*df.columns), F.lit(full_shuffle_partitions(df.sparkSession))
    )
    is_hot_value = F.expr(
        "_value IN (" + ", ".join(double(edge) for edge in hot_values) + ")"
    )
    band_window = Window.partitionBy(
        *group_cols, "_band", F.when(is_hot_value, salt)
    ).orderBy(F.desc("_value"))
    return (
        banded_df.join(band_offsets, [*group_cols, "_band"])
        .withColumn(
            rank_col, (F.rank().over(band_window) + F.col("_above")).cast("int")
        )
        .select(*df.columns, rank_col)
    )
