"""Jobs of many models from end to end. These get few trees and passes, unless ``--full-size-models`` is given."""

import json
import math

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from riskframe.cli import JOBS
from riskframe.models.spark_ml import AnyEstimator, RandomForest
from riskframe.models.store import ModelStore
from riskframe.plans import benchmarks
from riskframe.sources.tables import read_cohort
from tests.helpers import to_pandas, read, roc_auc, run_reference_sql


@pytest.fixture(scope="module")
def cohort(medium_dir):
    return read(f"{medium_dir}/split_accounts.parquet").sort_values(
        "id", ignore_index=True
    )


def assert_metrics_match_counts(results):
    assert (results.tn + results.fp + results.fn + results.tp).equals(results.n_rows)
    f1 = 2 * results.tp / (2 * results.tp + results.fp + results.fn)
    np.testing.assert_allclose(results.f1_score, f1, atol=0.00501)


def assert_ranked_by(results, split, metric):
    scores = results[results.split == split].set_index("model")[metric]
    assert (
        results.model_rank.tolist()
        == results.model.map(scores.rank(method="min", ascending=False)).tolist()
    )


@pytest.mark.parametrize(
    ("job", "n_features", "split", "score", "floor"),
    [
        ("baseline_benchmark", [26] * 7, "val", "f1_score", 0.55),
        ("engineered_benchmark", [44] * 4, "val", "f1_score", 0.55),
        (
            "feature_selection_benchmark",
            [15, 15, 17, 17, 17, 17, 25],
            "val",
            "f1_score",
            0.55,
        ),
        ("oversampled_benchmark", [24] * 5, "test", "recall_score", 0.52),
        ("oversampled_svm_experiments", [15, 15, 42], "test", "recall_score", 0.55),
    ],
)
def test_benchmark_ranks_and_stores_its_models(
    spark, medium_dir, tmp_path, job, n_features, split, score, floor
):
    results = to_pandas(JOBS[job](spark, medium_dir, str(tmp_path)))
    eval_results = results[results.split == split]
    train_results = results[results.split == "train"]
    assert (
        sorted(eval_results.n_features) == n_features
        and eval_results.balanced_accuracy_score.min() > floor
    )
    assert_metrics_match_counts(results)
    assert_ranked_by(results, split, score)
    assert (train_results.tp + train_results.fn).equals(
        train_results.tn + train_results.fp
    ) == job.startswith("oversampled")

    store = ModelStore(spark, str(tmp_path / "models"))
    assert store.names() == sorted(eval_results.model) and len(
        read(tmp_path / "results")
    ) == len(results)
    assert len(read(tmp_path / "classification_reports")) == 5 * len(results)
    best_model_name = eval_results.model[eval_results.balanced_accuracy_score.idxmax()]
    predictions = to_pandas(
        store.load(best_model_name).transform(read_cohort(spark, medium_dir))
    )
    assert roc_auc(predictions.target, predictions.score) > 0.65


def test_restart_trains_from_exported_files_without_source_data(
    spark, medium_dir, cohort, tmp_path
):
    first_run = to_pandas(
        benchmarks.train_from_exported_sets(spark, medium_dir, str(tmp_path)), "split"
    )
    assert (
        first_run.n_defaults.tolist()
        == cohort.groupby("split").target.sum()[["train", "val"]].tolist()
    )
    assert first_run.balanced_accuracy_score[1] > 0.55
    assert first_run.equals(
        to_pandas(
            benchmarks.train_from_exported_sets(spark, "nowhere", str(tmp_path)),
            "split",
        )
    )
    with pytest.raises(FileNotFoundError, match="set is missing"):
        benchmarks.train_from_exported_sets(
            spark, medium_dir, str(tmp_path), suffix="other", prepare=False
        )


def test_custom_search_uses_successive_halving(spark, medium_dir, cohort, tmp_path):
    results = to_pandas(
        JOBS["custom_search"](spark, medium_dir, str(tmp_path)), "candidate"
    )
    min_resources = (cohort.split == "train").sum() // 9
    params = results[["c", "penalty", "class_weight"]]
    assert (
        results.n_resources.tolist()
        == [min_resources] * 18 + [3 * min_resources] * 6 + [9 * min_resources] * 2
    )
    top_candidates = (
        results[:18].sort_values("mean_score", ascending=False, kind="stable").index[:6]
    )
    assert not params[:18].duplicated().any() and np.array_equal(
        params[18:24], params.loc[top_candidates]
    )
    best_idx = results.mean_score[24:].idxmax()
    assert (
        results.val_score.dropna().index.tolist() == [best_idx]
        and results.val_score[best_idx] > 0.6
    )
    stored_model = ModelStore(spark, str(tmp_path / "models")).load("logistic_searched")
    assert params.loc[best_idx].to_dict().items() <= stored_model.settings.items()


def test_search_without_refit_only_reports_best_params(spark, small_dir, tmp_path):
    options = {
        "space": {"maxDepth": (1, 2)},
        "scoring": "recall_score",
        "n_folds": 2,
        "seed": 3,
        "refit": False,
    }
    learner = AnyEstimator(DecisionTreeClassifier)
    results = to_pandas(
        JOBS["custom_search"](spark, small_dir, str(tmp_path), learner, **options)
    )
    report = json.loads((tmp_path / "reports/logistic_searched_best.json").read_text())
    assert report["params"] == {
        "maxDepth": results.maxDepth[results.mean_score.idxmax()]
    }
    assert results.val_score.isna().all() and not (tmp_path / "models").exists()


def test_stored_model_scores_extracts_without_training_data(
    spark, medium_dir, tmp_path
):
    scored = to_pandas(
        JOBS["score_extracts_with_final_model"](spark, medium_dir, str(tmp_path)),
        "line_id",
    )
    assert scored.line_id.tolist() == sorted(
        run_reference_sql("ingest_account_csv", medium_dir)["line_id"].to_pylist()
    )
    labelled = scored.dropna()
    assert (
        scored.score.between(0, 1).all()
        and roc_auc(labelled.target, labelled.score) > 0.68
    )

    (tmp_path / "account_csv_lines.parquet").symlink_to(
        f"{medium_dir}/account_csv_lines.parquet"
    )
    rescored_df = JOBS["score_extracts"](
        spark, str(tmp_path), str(tmp_path), output_dir=str(tmp_path)
    )
    assert (
        to_pandas(rescored_df, "line_id").equals(scored)
        and read(tmp_path / "quarantine").reason.notna().all()
    )
