"""Full-scale tests for jobs that train a single classifier."""

import math

import numpy as np
import pytest

from riskframe.cli import JOBS
from riskframe.models.store import ModelStore
from tests.helpers import to_pandas, read


@pytest.fixture(scope="module")
def cohort(medium_dir):
    return read(f"{medium_dir}/split_accounts.parquet").sort_values(
        "id", ignore_index=True
    )


def test_custom_experiment_matches_reference_logistic_fit_on_exported_splits(
    spark, odd_dir, tmp_path
):
    scored_pdf = to_pandas(
        JOBS["custom_experiment"](spark, odd_dir, str(tmp_path)), "id"
    )
    n_test = math.ceil(15 * len(scored_pdf) / 100)
    assert (scored_pdf.split == "test").tolist() == [False] * (
        len(scored_pdf) - n_test
    ) + [True] * n_test

    dataset_pdf = (
        read(tmp_path / "features").merge(read(tmp_path / "labels")).sort_values("id")
    )
    feature_names = (
        ModelStore(spark, str(tmp_path / "models")).load("logistic").classifier.features
    )
    design_matrix = np.column_stack(
        [dataset_pdf[feature_names].fillna(0), np.ones(len(dataset_pdf))]
    )
    is_train = (dataset_pdf.split == "train").to_numpy()
    x_train = design_matrix[is_train]
    y_train = dataset_pdf.target[is_train].to_numpy()
    weights = np.zeros(27)
    assert len(feature_names) == 26 and y_train.sum() == (y_train == 0).sum() // 2
    assert (
        scored_pdf.gaps.map(len).sum()
        == scored_pdf.neighbor_ids.map(len).sum()
        == dataset_pdf.synthetic.sum()
        > 0
    )
    penalty = np.diag([1.0] * 26 + [0.0])
    for _ in range(20):
        probabilities = 0.5 + np.tanh(x_train @ weights / 2) / 2
        hessian = x_train.T * (probabilities * (1 - probabilities)) @ x_train + penalty
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probabilities - y_train) + penalty @ weights
        )
    np.testing.assert_allclose(
        scored_pdf.score,
        0.5 + np.tanh(design_matrix[~dataset_pdf.synthetic] @ weights / 2) / 2,
        atol=0.01,
    )
