"""Tests that jobs push down filters, prune columns and leave the session config unchanged."""

import pytest

from riskframe.cli import JOBS
from riskframe.session import WIDE_TABLE_SETTINGS

SCORING_JOBS = {"predict_scores", "evaluate_stored_models"}


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    JOBS["balanced_class_weight"](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(split,train)" in plan
    assert "ReadSchema: struct<id:bigint,split:string,target:int>" in plan


def test_reading_table_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    for name in WIDE_TABLE_SETTINGS:
        session.conf.unset(name)
    original_conf = session.conf.getAll
    JOBS["engineered_features"](session, small_dir).count()
    assert session.conf.getAll == original_conf
