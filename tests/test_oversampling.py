import numpy as np
import pytest
from riskframe.plans import sampling
from riskframe.schema import NON_FEATURE_COLUMNS
from tests.helpers import to_pandas


def pairwise_distances(points):
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


@pytest.mark.parametrize(
    "job", [sampling.smote_oversample, sampling.smote_oversample_approx]
)
def test_smote_interpolates_between_nearest_neighbors_without_nulls(
    spark, odd_dir, job
):
    result_df = job(spark, odd_dir)
    pdf = to_pandas(result_df, "id")
    dtypes = dict(result_df.dtypes)
    feature_cols = [name for name in pdf if name not in NON_FEATURE_COLUMNS]
    synthetic = pdf[pdf.synthetic]
    minority = (
        pdf[~pdf.synthetic & (pdf.target == 1)].set_index("id")[feature_cols].dropna()
    )
    assert pdf.target.mean() == 0.5 and synthetic.id.tolist() == list(
        range(1, len(synthetic) + 1)
    )

    base_idx, neighbor_idx = (
        minority.index.get_indexer(synthetic[column].astype(int))
        for column in ("base_id", "neighbor_id")
    )
    points = minority.to_numpy(float)
    distances = pairwise_distances(points)
    assert (
        min(base_idx.min(), neighbor_idx.min()) >= 0
        and (distances[base_idx, neighbor_idx] <= np.sort(distances)[base_idx, 4]).all()
    )
    interpolated = points[base_idx] + synthetic.gap.to_numpy()[:, None] * (
        points[neighbor_idx] - points[base_idx]
    )
    expected = np.where(
        [dtypes[name] == "int" for name in feature_cols],
        np.trunc(interpolated),
        interpolated,
    )
    np.testing.assert_allclose(
        synthetic[feature_cols].to_numpy(float), expected, rtol=1e-12
    )
    assert abs(synthetic.gap.mean() - 0.5) < 0.08 and len(set(base_idx)) > 0.7 * len(
        minority
    )


def test_approximate_smote_meets_target_ratio_and_neighbor_recall(spark, medium_dir):
    pdf = to_pandas(sampling.smote_oversample_approx(spark, medium_dir, ratio=0.6))
    assert pdf.target.sum() == int(0.6 * (pdf.target == 0).sum())
    feature_cols = [name for name in pdf if name not in NON_FEATURE_COLUMNS]
    synthetic = pdf[pdf.synthetic]
    minority = (
        pdf[~pdf.synthetic & (pdf.target == 1)].set_index("id")[feature_cols].dropna()
    )
    base_idx, neighbor_idx = (
        minority.index.get_indexer(synthetic[column].astype(int))
        for column in ("base_id", "neighbor_id")
    )
    distances = pairwise_distances(minority.to_numpy(float))
    assert (
        np.mean(distances[base_idx, neighbor_idx] <= np.sort(distances)[base_idx, 4])
        >= 0.9
    )
