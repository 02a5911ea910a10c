"""Tests that tree models are consistent across training and storage strategies."""

import numpy as np
import pytest
from riskframe.models import blocks, ensembles, trees
from riskframe.models.ensembles import TreeEnsemble
from riskframe.models.stored_trees import load_forest, load_forests
from riskframe.sources.tables import read_cohort, read_table
from tests.helpers import to_pandas, make_df, make_training_data


def impurity(target, criterion):
    class_probs = np.bincount(target) / len(target)
    class_probs = class_probs[class_probs > 0]
    return len(target) * (
        1 - (class_probs**2).sum()
        if criterion == "gini"
        else -(class_probs * np.log2(class_probs)).sum()
    )


def fit_reference_tree(features, target, learner, total_rows, depth=0):
    """Fit a pruned tree by exhaustive split search and return its per-row scores and cost."""
    node_impurity = impurity(target, learner.criterion)
    leaf_result = (
        np.full(len(target), target.mean()),
        node_impurity + learner.prune_alpha * total_rows,
    )
    split_masks = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column[~np.isnan(column)])
    ]
    split_masks = [left for left in split_masks if not left.all()]
    if (
        depth == learner.max_depth
        or len(target) < learner.min_split
        or not node_impurity
        or not split_masks
    ):
        return leaf_result
    split_impurities = [
        sum(impurity(target[mask], learner.criterion) for mask in (left, ~left))
        for left in split_masks
    ]
    if node_impurity - min(split_impurities) < learner.min_gain * total_rows:
        return leaf_result
    left = split_masks[np.argmin(split_impurities)]
    scores = np.empty(len(target))
    cost = 0
    for mask in (left, ~left):
        scores[mask], child_cost = fit_reference_tree(
            features[mask], target[mask], learner, total_rows, depth + 1
        )
        cost += child_cost
    return (scores, cost) if cost < leaf_result[1] else leaf_result


@pytest.fixture
def small_blocks(monkeypatch):
    """Return a function that lowers size limits so a few thousand rows trigger the distributed code path."""

    def lower_limits(max_crown_leaves=0):
        for module in (blocks, ensembles):
            monkeypatch.setattr(module, "BLOCK_ROWS", 250)
        monkeypatch.setattr(blocks, "MERGE_FAN_IN", 3)
        monkeypatch.setattr(ensembles, "BUNDLE_ROWS", 700)
        monkeypatch.setattr(ensembles, "HISTOGRAM_BYTES", 200_000)
        monkeypatch.setattr(ensembles, "MAX_CROWN_LEAVES", max_crown_leaves)
        monkeypatch.setattr(ensembles, "SHUFFLED_ROWS", 3_000)
        monkeypatch.setattr(trees, "ROWS_PER_VISIT", 100)

    return lower_limits


def test_trees_match_exhaustive_split_search(spark):
    rng = np.random.default_rng(5)
    features = rng.integers(0, 25, (2_000, 3)).astype(float)
    target = (
        rng.random(2_000) < (features[:, 0] * features[:, 1] + 5 * features[:, 2]) / 700
    ).astype(np.int32)
    features[::11, 1] = np.nan
    train_df = make_df(
        spark, id=range(2_000), **dict(zip("abc", features.T)), target=target
    )
    learners = [
        TreeEnsemble(max_depth=3),
        TreeEnsemble(criterion="entropy", min_split=200),
        TreeEnsemble(min_gain=0.003),
        TreeEnsemble(criterion="log_loss", max_depth=6, prune_alpha=0.006),
    ]
    models = TreeEnsemble.fit_together(
        train_df, list("abc"), [ensembles.Fit(learner) for learner in learners]
    )
    for learner, model in zip(learners, models):
        np.testing.assert_allclose(
            model.predict(features),
            fit_reference_tree(features, target, learner, 2_000)[0],
        )
        assert sum(model.importances().values()) == pytest.approx(1)


@pytest.mark.parametrize("random_cuts", [False, True])
def test_unpruned_trees_end_in_pure_leaves_despite_constant_features(
    spark, random_cuts
):
    bits = np.array(
        [[number >> bit & 1 for number in range(64)] for bit in range(6)], float
    )
    constants = {f"constant{i}": np.zeros(64) for i in range(10)}
    train_df = make_df(
        spark,
        **dict(zip("abcdef", bits)),
        **constants,
        target=(bits.sum(axis=0) % 2).astype(np.int32),
    )
    scored_pdf = to_pandas(
        TreeEnsemble(3, all_features=False, random_cuts=random_cuts)
        .fit(train_df)
        .transform(train_df)
    )
    assert scored_pdf.score.tolist() == scored_pdf.target.tolist()


def test_depth_limited_trees_fit_without_shuffling_rows(
    spark, small_blocks, monkeypatch
):
    train_df = make_df(spark, **make_training_data(1_500))
    learner = TreeEnsemble(2, max_depth=5, sample_share=1.0)
    single_task_model = learner.fit(train_df)
    small_blocks(ensembles.MAX_CROWN_LEAVES)
    monkeypatch.delattr(blocks.TrainingSet, "regroup")
    np.testing.assert_equal(learner.fit(train_df).trees, single_task_model.trees)


def test_stored_forests_over_broadcast_limit_load_as_sharded(spark, small_dir):
    trees_df = read_table(spark, small_dir, "stored_trees")
    accounts_df = read_cohort(spark, small_dir)
    models = load_forests(trees_df, broadcast_bytes=100_000)["forest"], load_forest(
        trees_df, "forest"
    )
    assert [type(model) for model in models] == [trees.ShardedForest, trees.Forest]
    np.testing.assert_allclose(
        *(to_pandas(model.transform(accounts_df), "id").score for model in models)
    )


def test_unknown_models_and_missing_features_fail_clearly(spark, small_dir):
    trees_df = read_table(spark, small_dir, "stored_trees")
    with pytest.raises(KeyError, match="No stored model is named 'FOREST'"):
        load_forest(trees_df, "FOREST")
    with pytest.raises(ValueError, match=r"Missing columns \['pay_1'\]"):
        load_forest(trees_df, "tree").transform(
            read_cohort(spark, small_dir).drop("pay_1")
        )


def test_sharded_forest_scoring_encodes_one_byte_per_feature(
    spark, small_blocks, monkeypatch, tmp_path
):
    train_df = make_df(spark, **make_training_data(600))
    learner = TreeEnsemble(2, max_depth=9, sample_share=1.0)
    accounts_df = make_df(spark, **make_training_data(2_000, seed=1))
    unsharded = learner.fit(train_df)
    small_blocks()
    monkeypatch.setattr(trees, "BYTES_PER_VISIT", 2_000)
    learner.with_settings(broadcast_bytes=0).fit(train_df).save(spark, str(tmp_path))
    sharded = trees.ShardedForest.load(spark, str(tmp_path))
    captured_dfs = []
    original_stack = trees.stack
    monkeypatch.setattr(
        trees,
        "stack",
        lambda dfs: captured_dfs.append(original_stack(dfs)) or captured_dfs[-1],
    )

    np.testing.assert_allclose(
        *(
            to_pandas(model.transform(accounts_df), "id").score
            for model in (sharded, unsharded)
        )
    )
    assert captured_dfs[0].selectExpr("sum(length(content))").first()[0] < 2 * 2_000 * (
        len(unsharded.features) + 4
    )
    assert sharded.transform(accounts_df.where("id < 0")).count() == 0
