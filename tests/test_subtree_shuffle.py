"""Tests for the records shuffled to finish growing unpruned trees."""

import numpy as np

from riskframe.models import blocks, ensembles
from riskframe.models.ensembles import TreeEnsemble
from tests.helpers import make_df, make_training_data


def test_subtree_shuffle_record_contains_bins_plus_two_bytes(spark, monkeypatch):
    columns = make_training_data(500)
    feature_cols = ["trend", "noise", "code"]
    train_df = make_df(spark, **columns)
    learner = TreeEnsemble(2, max_depth=3, sample_share=1.0)
    unshuffled_model = learner.fit(train_df, feature_cols)
    record_sizes = []
    original_regroup = blocks.TrainingSet.regroup

    def regroup_spy(training_set, map_fn, record_dtype, *args):
        record_sizes.append(record_dtype.itemsize)
        return original_regroup(training_set, map_fn, record_dtype, *args)

    monkeypatch.setattr(blocks.TrainingSet, "regroup", regroup_spy)
    monkeypatch.setattr(ensembles, "MAX_CROWN_LEAVES", 0)
    matrix = np.column_stack([columns[name] for name in feature_cols])
    assert (
        learner.fit(train_df, feature_cols).predict(matrix).tolist()
        == unshuffled_model.predict(matrix).tolist()
    )
    assert record_sizes == [len(feature_cols) + 2]
