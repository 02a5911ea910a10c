"""Tests for kernel SVMs trained together in shared passes over the data."""

import numpy as np
import pytest

from riskframe.models.base import Fit
from riskframe.models.svm import KERNELS, KernelMachine, KernelSvm
from tests.helpers import make_df, make_training_data


@pytest.mark.parametrize("kernel", KERNELS)
def test_training_inputs_are_kernel_similarities_plus_bias_term(kernel):
    rows, landmarks = np.split(
        np.random.default_rng(0).normal(size=(1_210, 3)), [1_200]
    )
    rows[::7, 0], rows[::9, 1] = np.nan, np.inf
    model = KernelMachine(
        list("abc"), kernel, 0.3, 0.5, 3, np.ones(3), landmarks, np.empty(0)
    )
    inputs = np.hstack([batch for _, batch in model.inputs(rows.T)])
    np.testing.assert_allclose(
        inputs, [*model.similarities(rows).T, np.ones(1_200)], atol=1e-12
    )


def test_joint_fit_with_shared_kernel_matches_individual_fit(spark):
    train_df = make_df(spark, **make_training_data(700))
    feature_cols = ["trend", "bend"]
    fit_specs = [
        Fit(KernelSvm(c=c, n_landmarks=8, max_passes=3))
        for c in (0.01, 0.03, 0.1, 0.3, 1.0)
    ]
    low_c_svm, *_, high_c_svm = KernelSvm.fit_together(
        train_df, feature_cols, fit_specs
    )
    np.testing.assert_allclose(
        high_c_svm.weights,
        fit_specs[-1].learner.fit(train_df, feature_cols).weights,
        atol=1e-8,
    )
    assert (
        not np.allclose(low_c_svm.weights, high_c_svm.weights)
        and min(low_c_svm.fit_seconds, high_c_svm.fit_seconds) > 0
    )
