"""Tests for computations shared between learners in the same experiment."""

import pytest

from riskframe.models import binning, spark_ml
from riskframe.models.adaboost import AdaBoost
from riskframe.models.base import score_with_all
from riskframe.models.experiment import Experiment, PreparedSets
from riskframe.models.sharing import compute_once, sharing
from riskframe.models.spark_ml import DepthwiseBoosting, RandomForest
from riskframe.operators.preparation import Preparation
from riskframe.sources.storage import Outputs
from tests.helpers import to_pandas, make_df, make_training_data


@pytest.fixture(scope="module")
def sets(spark):
    df = make_df(spark, **make_training_data(4_500), split=["train"] * 4_500)
    return PreparedSets(df, Preparation(), ["trend", "bend", "code"])


def record_calls(monkeypatch, module, name):
    calls, original_fn = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(name) or original_fn(*args)
    )
    return calls


def assert_matches_independent_training(models, learners, sets):
    independent_models = {
        name: learner.fit(sets.train, sets.features)
        for name, learner in learners.items()
    }
    actual, expected = (
        to_pandas(score_with_all(sets.rows, fitted), "model", "id").score
        for fitted in (models, independent_models)
    )
    assert actual.equals(expected)


def test_bin_edges_are_computed_once_across_learner_types(
    spark, sets, monkeypatch, tmp_path
):
    scans = record_calls(monkeypatch, binning, "melt_finite")
    learners = {"stumps": AdaBoost(2), "forest": RandomForest(2, max_depth=2)}
    models = Experiment(Outputs(spark, str(tmp_path))).train(sets, learners)
    assert len(scans) == 1
    assert_matches_independent_training(models, learners, sets)


def test_errors_propagate_to_all_callers_and_cache_is_cleared_on_exit(spark):
    with sharing(spark.range(1)) as df:
        for compute_fn in (lambda: 1 / 0, lambda: 1):
            with pytest.raises(ZeroDivisionError):
                compute_once(df, "ratio", compute_fn)
    assert compute_once(df, "ratio", lambda: 2) == 2


def test_forest_and_booster_share_row_keys_but_partition_independently(
    spark, sets, monkeypatch, tmp_path
):
    key_calls = record_calls(monkeypatch, spark_ml, "keyed_by_content")
    learners = {
        "forest": RandomForest(2, max_depth=3),
        "booster": DepthwiseBoosting(2, max_depth=2),
    }
    models = Experiment(Outputs(spark, str(tmp_path))).train(sets, learners)
    assert len(key_calls) == 1
    with sharing(sets.train) as train_df:
        booster_first = {
            name: learners[name].fit(train_df, sets.features)
            for name in ("booster", "forest")
        }
    learners["late forest"] = learners["forest"]
    assert_matches_independent_training(
        models | {"late forest": booster_first["forest"]}, learners, sets
    )
