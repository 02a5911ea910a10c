"""Tests that streams and upserts produce the same tables regardless of arrival order, batching or restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from riskframe.models.registry import ModelRegistry
from riskframe.sources.batch_tables import AppendTable, UpsertTable, latest_by
from riskframe.sources.tables import read_table
from riskframe.streaming import sinks
from tests.helpers import assert_same_rows, make_df, run_reference_sql

STREAM_JOB_SOURCES = {
    "stream_ingest_csv": "account_csv_lines",
    "stream_prepare_features": "account_feed",
    "stream_score_upsert": "account_feed",
    "stream_split_metrics": "model_scores",
}


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="Nothing has been written"):
        table.read()
    table.append(make_df(spark, n=[1]), 0)
    make_df(spark, n=[99]).write.parquet(str(tmp_path / "batch=1"))
    assert table.read().collect() == [(1,)]
    table.append(make_df(spark, n=[2]), 1)
    assert sorted(table.read().collect()) == [(1,), (2,)]


def test_upsert_table_compacts_accumulated_batches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), latest_by("key"), fan_in=2)
    for batch in range(5):
        table.upsert(make_df(spark, key=["shared", f"own {batch}"], n=[batch, batch]))
    assert dict(table.read().collect()) == {
        "shared": 4,
        **{f"own {batch}": batch for batch in range(5)},
    }
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_registry_merges_are_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    notes_df, scores_df = (
        read_table(spark, odd_dir, name) for name in ("model_notes", "model_scores")
    )
    registry = ModelRegistry(spark, str(tmp_path))
    registry.merge_results(scores_df.withColumn("score", 1 - scores_df.score))
    for predicate in (
        "month(saved_at) >= 3",
        "month(saved_at) <= 3",
        "month(saved_at) = 1",
    ):
        registry.merge_notes(notes_df.where(predicate))
    registry.merge_results(scores_df)
    assert_same_rows(
        registry.read().toArrow(), run_reference_sql("model_registry_upsert", odd_dir)
    )


def test_replayed_results_do_not_overwrite_newer_results(spark, tmp_path):
    def make_batch(score, split="val"):
        return make_df(
            spark, model_name=["m"], id=[1], split=[split], target=[1], score=[score]
        )

    registry = ModelRegistry(spark, str(tmp_path))
    f1_scores = []
    for batch_df in (
        make_batch(0.1),
        make_batch(0.9),
        make_batch(0.1),
        make_batch(0.2, "test"),
        make_batch(0.2),
    ):
        registry.merge_results(batch_df)
        f1_scores.append(registry.read().first().val_f1_score)
    assert f1_scores == [0, 1, 1, 1, 0]


def test_redelivered_event_lookup_prunes_unrelated_partitions(spark, tmp_path):
    table = sinks.feature_table(spark, str(tmp_path))
    event_ids = [partition * sinks.EVENTS_PER_PART for partition in range(3)]
    table.append(make_df(spark, event_id=event_ids, **{sinks.EVENT_PART: range(3)}), 0)
    # Corrupt the middle partition so the read fails unless that partition is pruned.
    for file in tmp_path.glob(f"*/{sinks.EVENT_PART}=1/*.parquet"):
        file.write_bytes(b"unreadable")
    assert sorted(
        sinks.read_existing_event_ids(
            table, make_df(spark, event_id=event_ids[::2])
        ).collect()
    ) == list(zip(event_ids[::2]))
