"""Streaming jobs that update tables incrementally as files arrive.

Each job processes the files added since its last run with the same ``output_dir``, at most ``files_per_batch`` per
micro-batch, and returns its table. For long-running queries, see :mod:`riskframe.streaming.sinks`.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.stored_trees import load_forest
from riskframe.operators.preparation import ENGINEERED, Preparation
from riskframe.schema import filter_splits
from riskframe.sources.batch_tables import AppendTable
from riskframe.sources.storage import Outputs, exists, read_json, write_json
from riskframe.sources.tables import read_cohort, read_stream, read_table
from riskframe.streaming import sinks

__all__ = [
    "stream_ingest_csv",
    "stream_prepare_features",
    "stream_score_upsert",
    "stream_split_metrics",
]


def stream_ingest_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append valid lines from incoming CSV extracts to a typed table and invalid lines to a quarantine table."""
    outputs = Outputs(spark, output_dir)
    accounts, quarantine = (
        AppendTable(spark, outputs.path(name))
        for name in ("accepted_lines", "rejected_lines")
    )
    lines_df = read_stream(spark, data_dir, "account_csv_lines", files_per_batch)
    sinks.ingest_lines(
        lines_df, accounts, quarantine, outputs.path("checkpoints/lines")
    ).awaitTermination()
    return accounts.read()


def stream_prepare_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute the 44 engineered features for incoming snapshots, reusing the preparation fitted on the first run."""
    outputs = Outputs(spark, output_dir)
    preparation_path = outputs.path("preparation.json")
    features = sinks.feature_table(spark, outputs.path("features"))
    if not exists(spark, preparation_path):
        write_json(
            spark,
            preparation_path,
            ENGINEERED.fit(
                filter_splits(read_cohort(spark, data_dir), "train")
            ).to_document(),
        )
    preparation = Preparation.from_document(read_json(spark, preparation_path))
    feed_df = read_stream(spark, data_dir, "account_feed", files_per_batch)
    sinks.prepare_snapshots(
        feed_df, preparation, features, outputs.path("checkpoints/features")
    ).awaitTermination()
    return features.read().drop(sinks.EVENT_PART)


def stream_score_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_name: str = "forest",
) -> DataFrame:
    """Upsert each account's default score from its latest snapshot. Events without an id go to a separate table."""
    outputs = Outputs(spark, output_dir)
    model = load_forest(read_table(spark, data_dir, "stored_trees"), model_name)
    scores = sinks.score_table(spark, outputs.path("scores"))
    unidentified = AppendTable(spark, outputs.path("unidentified"))
    feed_df = read_stream(spark, data_dir, "account_feed", files_per_batch)
    sinks.score_snapshots(
        feed_df, model, scores, unidentified, outputs.path("checkpoints/scores")
    ).awaitTermination()
    return scores.read().drop("event_at")


def stream_split_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each model's confusion counts and metrics as its predictions are logged."""
    outputs = Outputs(spark, output_dir)
    results = sinks.results_table(spark, outputs.path("live_results"))
    predictions_df = read_stream(spark, data_dir, "model_scores", files_per_batch)
    sinks.track_results(
        predictions_df, results, outputs.path("checkpoints/live_results")
    ).awaitTermination()
    return results.read()
