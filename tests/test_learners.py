import numpy as np
import pytest

from riskframe.models import blocks
from riskframe.models.adaboost import AdaBoost
from riskframe.models.base import Fit
from riskframe.models.binning import fit_bin_edges, to_bins
from riskframe.models.ensembles import TreeEnsemble
from riskframe.models.spark_ml import Logistic, NeuralNetwork, RandomForest
from riskframe.models.store import ModelStore, TrainedModel
from riskframe.models.svm import KERNELS, KernelSvm
from riskframe.operators import numbering
from tests.helpers import to_pandas, make_df, make_training_data


@pytest.fixture(scope="module")
def train(spark):
    return make_df(spark, **make_training_data(2_000))


@pytest.fixture(scope="module")
def unseen(spark):
    return make_df(spark, **make_training_data(1_500, seed=1))


def test_heavily_duplicated_rows_keep_full_weight(spark, monkeypatch):
    monkeypatch.setattr(numbering, "COPIES_PER_RUN", 7)
    df = make_df(
        spark, x=np.zeros(1_000), target=(np.arange(1_000) < 123).astype(np.int32)
    )
    assert TreeEnsemble().fit(df).predict(np.zeros((1, 1))) == pytest.approx(0.123)


def test_duplicate_rows_get_distinct_sampling_keys(spark):
    df = blocks.training_rows(
        spark.range(20_000).selectExpr("0D AS x", "0 AS target"), ["x"], []
    )
    assert blocks.keyed_by_content(df).select("key").distinct().count() == 20_000


@pytest.mark.parametrize("learner", [TreeEnsemble(), RandomForest(3)], ids=type)
def test_trees_split_on_rare_binary_feature(spark, learner):
    df = spark.range(400_000).selectExpr(
        "int(id % 40000 = 7) AS flag", "int(id % 40000 = 7) AS target"
    )
    assert to_pandas(
        learner.fit(df).transform(make_df(spark, flag=[0, 1])), "flag"
    ).score.tolist() == [0, 1]


def test_bin_edges_use_all_rows_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    columns = {
        "year": 2_000.0 + np.minimum(np.arange(30_000), 19),
        "amount": rng.lognormal(8, 2, 30_000) * (np.arange(30_000) % 3 == 0),
        "empty": np.full(30_000, np.nan),
    }
    edges, repartitioned_edges = (
        fit_bin_edges(make_df(spark, **columns).repartition(n), list(columns), 50)
        for n in (1, 7)
    )
    assert np.array_equal(edges, repartitioned_edges) and np.isinf(edges[2]).all()
    assert edges[0, :20].tolist() == [*np.arange(2_000.5, 2_019), np.inf]
    n_zeros, *bin_sizes = np.bincount(to_bins(columns["amount"][None], edges[1:2])[0])
    assert (
        n_zeros == 20_000
        and len(bin_sizes) == 49
        and max(bin_sizes) < 1.3 * min(bin_sizes)
    )


def test_network_stops_early_when_validation_loss_plateaus(train, monkeypatch):
    losses = iter([0.5, 0.4, 0.39999, 0.39998, 0.39998, 0.1])
    networks = []
    monkeypatch.setattr(
        NeuralNetwork,
        "log_loss",
        lambda _, model, df: networks.append(model) or next(losses),
    )
    assert (
        NeuralNetwork((2,), patience=1).fit(train).model is networks[3]
        and len(networks) == 5
    )


@pytest.mark.parametrize(
    ("penalty", "class_weight"), [("l2", "none"), ("l1", "balanced")]
)
def test_logistic_regression_converges_to_optimum(train, penalty, class_weight):
    feature_cols = ["trend", "bend", "noise", "code"]
    columns = make_training_data(2_000)
    model = Logistic(0.01, penalty, class_weight).fit(train, feature_cols).model
    values = np.nan_to_num(
        [np.asarray(columns[name], float) for name in feature_cols], posinf=0, neginf=0
    )
    target = columns["target"]
    coefficients = model.coefficients.toArray()
    weight = 1_000 / np.bincount(target)[target] if class_weight == "balanced" else 1
    gradient = (
        0.01
        * values
        @ (
            weight
            * (target - 1 / (1 + np.exp(-coefficients @ values - model.intercept)))
        )
    )
    expected = (
        coefficients
        if penalty == "l2"
        else np.where(coefficients, np.sign(coefficients), gradient.clip(-1, 1))
    )
    np.testing.assert_allclose(gradient, expected, atol=0.01)


def test_svm_warns_when_not_converged(train, caplog):
    KernelSvm(max_passes=2).fit(train)
    assert "has not converged" in caplog.text


def test_linear_svm_maximizes_margin(spark):
    df = make_df(spark, x=[-3.0, -2, 0, 4, 5, 9], target=[0, 0, 0, 1, 1, 1])
    margins = (
        KernelSvm(c=10, kernel="linear")
        .fit(df)
        .predict(np.array([[0.0], [2.0], [4.0]]))
    )
    assert margins[0] < -1 and abs(margins[1]) < 0.1 and margins[2] > 1


def test_svm_batch_predictions_match_single_row_predictions(train):
    feature_cols = ["trend", "bend", "noise", "code", "constant"]
    rows = np.random.default_rng(0).normal(size=(1_003, len(feature_cols)))
    for model in KernelSvm.fit_together(
        train, feature_cols, [Fit(KernelSvm(kernel=k, max_passes=4)) for k in KERNELS]
    ):
        assert model.predict(np.asfortranarray(rows)).tolist() == [
            model.predict(row[None])[0] for row in rows
        ]


def test_invalid_settings_and_labels_raise_clear_errors(spark, train):
    with pytest.raises(ValueError, match=r"no settings \['depth'\]"):
        TreeEnsemble().with_settings(depth=3)
    with pytest.raises(ValueError, match="Unknown kernel"):
        KernelSvm(kernel="cosine")
    with pytest.raises(ValueError, match="cannot weight classes"):
        NeuralNetwork(balanced=True).fit(train)
    with pytest.raises(ValueError, match="target of 0 or 1"):
        AdaBoost().fit(make_df(spark, x=[1.0, 2.0], target=[0, 2]))


def test_model_store_updates_similarly_named_models_independently(spark, tmp_path):
    models = [
        TreeEnsemble().fit(make_df(spark, x=[1.0], target=[target]))
        for target in (0, 1)
    ]
    store = ModelStore(spark, str(tmp_path))
    names = ["", "../up", "Twin", "twin", "twin "]
    for name in names:
        store.save(name, TrainedModel(models[0], notes={"name": name}))
    store.save("twin", TrainedModel(models[1]))
    store.annotate("Twin", "checked")
    assert store.names() == names
    assert [
        store.load(name).classifier.predict(np.ones((1, 1)))[0] for name in names
    ] == [0, 0, 0, 1, 0]
    assert [store.load(name).notes for name in names[1:4]] == [
        {"name": "../up"},
        "checked",
        None,
    ]
    with pytest.raises(KeyError, match="No model named 'TWIN'"):
        store.load("TWIN")
