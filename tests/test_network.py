"""Tests that block-based neural network training matches Spark ML's optimizer."""

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector

from riskframe.models.spark_ml import NeuralNetwork
from tests.helpers import make_df


def test_weights_match_spark_ml_without_running_its_optimizer(spark, monkeypatch):
    inputs = np.random.default_rng(0).normal(size=(900, 3))
    df = make_df(
        spark,
        key=range(900),
        inputs=inputs.tolist(),
        label=1.0 * (inputs[:, 0] * inputs[:, 1] > 0.2),
    )
    df = df.select(
        "key", "label", array_to_vector("inputs").alias("_inputs")
    ).checkpoint()
    learner = NeuralNetwork((6, 4), max_passes=10)
    original_fit = MultilayerPerceptronClassifier.fit
    max_iters = []
    estimator = learner.estimator_of(
        MultilayerPerceptronClassifier, layers=[3, 6, 4, 2], maxIter=10
    )
    expected = estimator.fit(df.where(~learner.is_held_back(learner.holdback)))

    monkeypatch.setattr(
        type(estimator),
        "fit",
        lambda self, dataset: max_iters.append(self.getMaxIter())
        or original_fit(self, dataset),
    )
    np.testing.assert_allclose(
        learner.fit_model(df, 3, 900).weights, expected.weights, atol=1e-8
    )
    assert not any(max_iters)
