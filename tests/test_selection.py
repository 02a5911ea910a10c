import math

import numpy as np
import pyarrow as pa
import pytest

from riskframe.operators import selection
from riskframe.operators.mutual_information import digamma, neighbor_information
from riskframe.plans.selection import (
    mutual_information,
    select_k_best_mutual_information,
)
from tests.helpers import to_pandas, make_df, read, setting

EULER = 0.5772156649015329


def psi(integers):
    return (
        np.append(0, np.cumsum(1 / np.arange(1, np.max(integers))))[
            np.asarray(integers) - 1
        ]
        - EULER
    )


def brute_force_mutual_information(values, target, rng):
    jittered = values + 1e-7 * rng.normal(size=len(values))
    distances = np.abs(jittered[:, None] - jittered)
    radius = np.partition(np.where(target[:, None] == target, distances, np.inf), 3)[
        :, 3:4
    ]
    return (
        psi(len(values))
        + psi(3)
        - psi(np.bincount(target)[target]).mean()
        - psi((distances < radius).sum(1)).mean()
    )


def test_digamma():
    np.testing.assert_allclose(
        digamma(np.arange(1, 500)), psi(np.arange(1, 500)), atol=1e-8
    )


def test_knn_mutual_information_matches_mean_over_jitter_regardless_of_chunking(spark):
    rng = np.random.default_rng(3)
    target = (rng.random(600) < 0.3).astype(np.int32)
    continuous = rng.normal(1.5 * target, 1)
    columns = {
        "distinct": continuous * 1e4,
        "few_ties": (continuous * 60).round(),
        "coded": continuous.round(),
        "mostly_zero": np.maximum(continuous * 500, 0).round(),
    }
    df = make_df(spark, **columns, target=target)
    unchunked = to_pandas(neighbor_information(df, list(columns)), "series").mi
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        chunked = to_pandas(
            neighbor_information(df, list(columns), run_length=20), "series"
        ).mi
    expected = [
        np.mean([brute_force_mutual_information(v, target, rng) for _ in range(60)])
        for v in columns.values()
    ]
    np.testing.assert_allclose(chunked, unchunked, atol=1e-12)
    np.testing.assert_allclose(unchunked, expected, atol=0.008)
    assert unchunked[0] == pytest.approx(expected[0], abs=1e-7)


def test_scoring_handles_degenerate_features(spark):
    df = make_df(
        spark,
        constant=[0.1] * 10,
        separating=[0.1] * 5 + [0.7] * 5,
        sparse=[1.0, 2, 3, 4, 5, 6, 7, 8, math.inf, math.nan],
        empty=pa.nulls(10, pa.float64()),
        target=[0] * 5 + [1] * 5,
    )
    f_scores = {
        row.feature: row.f_score for row in selection.anova_f_scores(df).collect()
    }
    assert f_scores == {
        "constant": None,
        "separating": math.inf,
        "sparse": pytest.approx(15),
        "empty": None,
    }
    mi_stats = {
        row.feature: (row.n_values, row.mi)
        for row in selection.mutual_information(df).collect()
    }
    assert (
        mi_stats["constant"] == (10, pytest.approx(0))
        and mi_stats["sparse"] == (8, None)
        and mi_stats["empty"] == (0, None)
    )
    assert selection.select_k_best(df, 3, "anova").features == [
        "separating",
        "sparse",
        "empty",
    ]
    with pytest.raises(ValueError, match="Unknown scoring method"):
        selection.select_k_best(df, 3, "chi2")


def test_selected_features_are_written_for_all_splits(spark, odd_dir, tmp_path):
    ranking = to_pandas(
        select_k_best_mutual_information(spark, odd_dir, str(tmp_path)), "score_rank"
    )
    assert (
        ranking.score_rank.tolist() == list(range(1, 42))
        and ranking.mi.is_monotonic_decreasing
    )
    output_pdf = read(tmp_path / "selected")
    assert list(output_pdf) == [
        "id",
        *ranking[:20].sort_values("position").feature,
        "target",
        "split",
    ]
    assert len(output_pdf) == len(read(f"{odd_dir}/split_accounts.parquet"))


def test_mutual_information_job_matches_brute_force(spark, small_dir):
    actual = to_pandas(mutual_information(spark, small_dir)).set_index("feature")
    rng = np.random.default_rng(0)
    train_pdf = read(f"{small_dir}/split_accounts.parquet").query("split == 'train'")
    for name in ("pay_1", "limit_bal", "age"):
        values, target = train_pdf[[name, "target"]].dropna().to_numpy().T
        expected = np.mean(
            [
                brute_force_mutual_information(values, target.astype(int), rng)
                for _ in range(100)
            ]
        )
        assert actual.n_values[name] == len(values) and actual.mi[
            name
        ] == pytest.approx(max(expected, 0), abs=0.01)
