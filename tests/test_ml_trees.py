"""Tests for batch scoring of tree models trained with Spark ML."""

import numpy as np
import pytest

from riskframe.models import spark_ml
from riskframe.models.spark_ml import DepthwiseBoosting, MlClassifier, RandomForest
from riskframe.models.store import ModelStore, TrainedModel
from tests.helpers import to_pandas, make_df, make_training_data

LEARNERS = [
    RandomForest(6, balanced=True),
    DepthwiseBoosting(
        4, max_depth=5, max_bins=255, min_leaf=20, holdback=0.1, balanced=True
    ),
]


@pytest.mark.parametrize("learner", LEARNERS, ids=type)
def test_batch_scores_match_spark_ml_row_by_row_scores(
    spark, monkeypatch, tmp_path, learner
):
    model = learner.fit(make_df(spark, **make_training_data(2_000)))
    store = ModelStore(spark, str(tmp_path))
    test_df = make_df(
        spark,
        **make_training_data(1_500, seed=1)
        | {"code": np.resize([-9, -2, -1, 0, 1, 7, np.nan], 1_500)},
    )
    expected = to_pandas(
        MlClassifier(model.features, model.inputs, model.model).transform(test_df), "id"
    )
    store.save("trees", TrainedModel(model))
    monkeypatch.setattr(
        type(model.model),
        "transform",
        lambda *_: pytest.fail("Rows were scored one by one."),
    )
    for scorer in (model, store.load("trees")):
        actual = to_pandas(scorer.transform(test_df), "id")
        np.testing.assert_allclose(actual.score, expected.score, rtol=0, atol=1e-14)
        assert actual.drop(columns="score").equals(expected.drop(columns="score"))


@pytest.mark.parametrize(
    "learner",
    [RandomForest(2, max_depth=1), DepthwiseBoosting(1, max_depth=1)],
    ids=type,
)
def test_tree_training_does_not_cache_unbinned_rows(spark, monkeypatch, learner):
    monkeypatch.setattr(
        spark_ml,
        "cached",
        lambda _: pytest.fail("The unbinned rows were cached as well."),
    )
    model = learner.fit(make_df(spark, x=[0.0, 1.0] * 20, target=[0, 1] * 20))
    assert to_pandas(
        model.transform(make_df(spark, x=[0.0, 1.0])), "x"
    ).prediction.tolist() == [0, 1]
