import json
import math
from collections import Counter

import numpy as np
import pytest

from riskframe.operators import splitting
from riskframe.plans import loading, sampling
from tests.helpers import to_pandas, make_df, read


def make_labels_df(spark, n_rows):
    return make_df(
        spark,
        id=np.arange(n_rows) * 7 - 50,
        target=(np.arange(n_rows) % 9 < 2).astype(np.int32),
    )


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(30_000, (21_000, 4_500, 4_500)), (30, (21, 4, 5)), (1, (0, 0, 1))],
)
def test_splits_have_exact_sizes_and_are_stratified(spark, n_rows, sizes):
    split = splitting.split_rows(make_labels_df(spark, n_rows))
    pdf = to_pandas(split.rows)
    assert (
        Counter(pdf.split)
        == Counter(split.sizes)
        == Counter(dict(zip(("train", "val", "test"), sizes)))
    )
    for name, population in (("test", pdf), ("val", pdf[pdf.split != "test"])):
        subset = pdf[pdf.split == name]
        assert (
            abs(
                subset.target.sum()
                - len(subset) * population.target.sum() / max(len(population), 1)
            )
            < 1
        )


def test_split_depends_on_seed_not_row_order_or_id(spark):
    df = make_labels_df(spark, 3_000)
    baseline, reordered, reseeded = (
        to_pandas(splitting.split_rows(input_df, seed=seed).rows, "id").split
        for input_df, seed in ((df, 17), (df.repartition(5), 17), (df, 18))
    )
    assert baseline.equals(reordered) and not baseline.equals(reseeded)
    assert abs(np.flatnonzero(baseline == "test").mean() / 3_000 - 0.5) < 0.06


def test_unstratified_split_ignores_labels(spark):
    df = make_labels_df(spark, 200)
    baseline, flipped = (
        to_pandas(splitting.split_rows(input_df, stratify=False).rows, "id").split
        for input_df in (df, df.selectExpr("id", "1 - target AS target"))
    )
    assert baseline.equals(flipped)


def test_unshuffled_split_randomly_samples_only_validation_set(spark):
    split = to_pandas(
        splitting.split_rows(
            make_labels_df(spark, 200), shuffle=False, stratify=False
        ).rows,
        "id",
    ).split
    assert set(split[170:]) == {"test"} and Counter(split[:170]) == {
        "train": 140,
        "val": 30,
    }
    assert "val" in set(split[:100])
    with pytest.raises(ValueError, match="stratified without shuffling"):
        splitting.split_rows(make_labels_df(spark, 9), shuffle=False)


@pytest.mark.parametrize(
    "job", [sampling.three_way_split, sampling.holdout_split, sampling.random_split]
)
def test_split_jobs_cover_each_labelled_account_once_and_report_sizes(
    spark, odd_dir, tmp_path, job
):
    pdf = to_pandas(job(spark, odd_dir, str(tmp_path)), "id")
    source_pdf = read(f"{odd_dir}/card_accounts.parquet").query(
        "default_payment_next_month in (0, 1)"
    )
    assert pdf.id.tolist() == sorted(set(source_pdf.id))
    assert json.loads((tmp_path / "reports/split_sizes.json").read_text()) == Counter(
        pdf.split
    )


def test_holdout_split_is_20_percent_and_preserves_default_rate(spark, odd_dir):
    pdf = to_pandas(sampling.holdout_split(spark, odd_dir))
    n_test = math.ceil(len(pdf) / 5)
    assert Counter(pdf.split) == {"train": len(pdf) - n_test, "test": n_test}
    assert abs(pdf.target[pdf.split == "test"].sum() - n_test * pdf.target.mean()) < 1


def test_ordered_split_supports_random_validation_set(spark, odd_dir):
    split = to_pandas(sampling.ordered_split(spark, odd_dir, val_size=0.2), "id").split
    n_test = math.ceil(15 * len(split) / 100)
    assert set(split[-n_test:]) == {"test"} and Counter(split[:-n_test])[
        "val"
    ] == round(len(split) / 5)


def test_stratified_kfold_divides_train_set_evenly(spark, odd_dir):
    pdf = to_pandas(sampling.stratified_kfold(spark, odd_dir), "id")
    assert pdf.id.tolist() == sorted(
        read(f"{odd_dir}/split_accounts.parquet").query("split == 'train'").id
    )
    for n_folds in (3, 5):
        sizes = pdf.groupby([f"fold_of_{n_folds}", "target"]).size().unstack()
        assert sizes.index.tolist() == list(range(n_folds))
        assert (
            np.ptp(sizes.to_numpy(), axis=0).max() <= 1
            and np.ptp(sizes.sum(axis=1)) <= 1
        )


@pytest.mark.parametrize("n_rows", [3, 1_003])
def test_fold_sizes_differ_by_at_most_one_overall_and_per_class(spark, n_rows):
    pdf = to_pandas(
        splitting.with_folds(make_labels_df(spark, n_rows), {"of_3": 3, "of_5": 5})
    )
    for column, n_folds in (("of_3", 3), ("of_5", 5)):
        for subset in (pdf, pdf[pdf.target == 0], pdf[pdf.target == 1]):
            sizes = np.bincount(subset[column], minlength=n_folds)
            assert len(sizes) == n_folds and np.ptp(sizes) <= 1


def test_undersampling_removes_exact_fraction_of_majority_class(
    spark, odd_dir, tmp_path
):
    pdf = to_pandas(sampling.random_undersample(spark, odd_dir, str(tmp_path)))
    assert set(pdf.split) == {"train", "val"} and pdf[pdf.target == 1].kept.all()
    assert (~pdf.kept).sum() == math.floor(33 * (pdf.target == 0).sum() / 100)
    assert set(read(tmp_path / "undersampled").id) == set(pdf[pdf.kept].id)


def test_row_sample_is_reproducible(spark, odd_dir):
    baseline, repeated, reseeded = (
        set(to_pandas(loading.row_sample(spark, odd_dir, seed=seed)).id)
        for seed in (17, 17, 18)
    )
    assert baseline == repeated != reseeded
