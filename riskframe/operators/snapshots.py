"""Deduplicate live account snapshots and join them to recorded outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Snapshots are ordered by event time, with nulls treated as oldest. Arrival order breaks ties.
SNAPSHOT_ORDER_COLUMNS = ("event_at", "event_id")

OUTCOMES = ("known", "missing", "conflicting")


def latest_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest snapshot for each account. Each task drops its older snapshots before the shuffle."""
    recency_window = Window.partitionBy("id").orderBy(
        *map(F.desc_nulls_last, SNAPSHOT_ORDER_COLUMNS)
    )
    valid_df = snapshots_df.where("id IS NOT NULL")
    return (
        valid_df.withColumn("_age", F.row_number().over(recency_window))
        .where("_age = 1")
        .drop("_age")
    )


def with_outcomes(accounts_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Add ``outcome`` (one of :data:`OUTCOMES`) and ``target`` (null unless the outcome is known) to each account."""
    target_range_df = outcomes_df.groupBy("id").agg(
        F.min("target").alias("_lowest"), F.max("target").alias("_highest")
    )
    return accounts_df.join(target_range_df, "id", "left").selectExpr(
        *accounts_df.columns,
        "CASE WHEN _lowest IS NULL THEN 'missing' WHEN _lowest = _highest THEN 'known' ELSE 'conflicting' END outcome",
        "if(_lowest = _highest, _lowest, NULL) AS target",
    )
