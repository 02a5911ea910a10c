"""Streaming sinks that update tables incrementally.

Each sink starts and returns a streaming query. With an ``interval`` such as ``"1 minute"`` it runs indefinitely;
without one it processes the available data and stops. A query restarted with the same ``checkpoint`` resumes where it
left off, and table writes are idempotent per batch, so no rows are lost or duplicated. Late data must always be
included, so the queries use no watermarks and therefore keep no per-row state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions.metrics import COUNTS, METRICS
from riskframe.models.base import Classifier
from riskframe.models.store import TrainedModel
from riskframe.operators.evaluation import (
    DEFAULT_GROUP_COLUMNS,
    confusion_counts,
    with_metrics,
)
from riskframe.operators.preparation import Preparation
from riskframe.operators.snapshots import SNAPSHOT_ORDER_COLUMNS, latest_snapshots
from riskframe.session import run_concurrently, ensure_parallelism
from riskframe.sources import extracts
from riskframe.sources.batch_tables import AppendTable, UpsertTable, latest_by
from riskframe.sources.storage import cached

EVENT_PART = "event_part"
EVENTS_PER_PART = 1 << 26


def _start_query(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def ingest_lines(
    lines_df: DataFrame,
    accounts: AppendTable,
    quarantine: AppendTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate CSV extract lines, appending accepted lines to ``accounts`` and rejected lines to ``quarantine``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            extracts.without_accepted_text(
                extracts.check_lines(ensure_parallelism(batch_df))
            )
        ) as checked_df:
            run_concurrently(
                checked_df.sparkSession,
                [
                    lambda: accounts.append(
                        extracts.accepted_lines(checked_df), batch_id
                    ),
                    lambda: quarantine.append(
                        extracts.rejected_lines(checked_df), batch_id
                    ),
                ],
            )

    return _start_query(lines_df, write_batch, checkpoint, interval)


def feature_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of preprocessed snapshots, partitioned by event id range."""
    return AppendTable(spark, path, partition_by=[EVENT_PART])


def _with_event_partition(events_df: DataFrame) -> DataFrame:
    return events_df.withColumn(EVENT_PART, F.expr(f"event_id div {EVENTS_PER_PART}"))


def read_existing_event_ids(features: AppendTable, events_df: DataFrame) -> DataFrame:
    """Read event ids from a :func:`feature_table`, scanning only the partitions that ``events_df`` maps to."""
    partitions = [
        part
        for (part,) in _with_event_partition(events_df)
        .select(EVENT_PART)
        .distinct()
        .collect()
    ]
    return features.read().where(F.col(EVENT_PART).isin(partitions)).select("event_id")


def prepare_snapshots(
    feed_df: DataFrame,
    preparation: Preparation,
    features: AppendTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate events by ``event_id`` and append their preprocessed features to a :func:`feature_table`.

    An anti join against the target table drops redelivered events. Event ids increase in arrival order, so each batch
    scans only a few partitions.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = batch_df.drop("event_at", "arrived_at").dropDuplicates(
            ["event_id"]
        )
        if features.exists():
            new_events_df = new_events_df.join(
                read_existing_event_ids(features, batch_df), "event_id", "anti"
            )
        features.append(
            _with_event_partition(preparation.transform(new_events_df)), batch_id
        )

    return _start_query(feed_df, write_batch, checkpoint, interval)


def score_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of latest account scores. A late snapshot replaces a score only if it is newer by event time."""
    return UpsertTable(
        spark,
        path,
        latest_by("id", newest=list(map(F.desc_nulls_last, SNAPSHOT_ORDER_COLUMNS))),
    )


def score_snapshots(
    feed_df: DataFrame,
    model: Classifier | TrainedModel,
    scores: UpsertTable,
    quarantine: AppendTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each account's latest snapshot and upsert into a :func:`score_table`. Quarantine events with a null id."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scored_df = model.transform(latest_snapshots(batch_df)).select(
                "id", *SNAPSHOT_ORDER_COLUMNS, "score", "prediction"
            )
            scores.upsert(scored_df, batch_id)
            quarantine.append(batch_df.where("id IS NULL"), batch_id)

    return _start_query(feed_df, write_batch, checkpoint, interval)


def results_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of current confusion counts and metrics per model and split."""
    return UpsertTable(spark, path, latest_by(*DEFAULT_GROUP_COLUMNS))


def track_results(
    predictions_df: DataFrame,
    results: UpsertTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert running metrics into a :func:`results_table`. State is limited to a few counts per model and split."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state store only advances when the batch is evaluated, so force an action even if the upsert is skipped.
        with cached(batch_df):
            batch_df.count()
            results.upsert(batch_df, batch_id)

    metrics_df = with_metrics(confusion_counts(predictions_df)).select(
        *DEFAULT_GROUP_COLUMNS, *COUNTS, *METRICS
    )
    return _start_query(metrics_df, write_batch, checkpoint, interval)
