"""Tests for input vector assembly in models with many features."""

import numpy as np

from riskframe.functions.columns import as_vector, apply_column_exprs
from riskframe.models.blocks import training_rows
from riskframe.models.spark_ml import RandomForest
from tests.helpers import HUGE_METHOD_LIMIT, to_pandas, make_df, max_codegen_method_size

NAMES = [f"status {i}" for i in range(16)]


def test_encoding_many_features_stays_within_jvm_huge_method_limit(spark):
    codes = np.random.default_rng(0).integers(-2, 9, (len(NAMES), 300)).astype(float)
    train_df = make_df(
        spark, **dict(zip(NAMES, codes)), target=np.arange(300) % 2
    ).checkpoint()
    model = RandomForest(1, max_depth=1).fit(train_df)
    encoded_df = training_rows(
        apply_column_exprs(train_df, dict(zip(NAMES, model.inputs))), NAMES, []
    )
    assert max_codegen_method_size(encoded_df) <= HUGE_METHOD_LIMIT
    assert max_codegen_method_size(model._with_inputs(train_df)) <= HUGE_METHOD_LIMIT


def test_wide_vector_preserves_special_float_values(spark):
    values = [None, np.nan, np.inf, -np.inf, -0.0, 0.1]
    df = make_df(
        spark, id=range(len(values)), **dict.fromkeys(NAMES, values)
    ).checkpoint()
    actual = np.stack(
        to_pandas(df.selectExpr("id", f"{as_vector(NAMES)} AS vector"), "id").vector
    )
    np.testing.assert_array_equal(actual.T, np.array([values] * len(NAMES), float))
    assert np.signbit(actual[4]).all()
