import json
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.operators import features, outliers, scaling
from riskframe.operators.preparation import ENGINEERED, Preparation, build_manual_recipe
from riskframe.plans import preparation
from riskframe.schema import ACCOUNT_SCHEMA, AMOUNTS
from tests.helpers import make_df, read
from tests.odd_tables import ACCOUNTS, DEFAULT_FEATURE_VALUES

EDGE_CASES = [
    ({"limit_bal": 0.0, "bill_amt1": 10.0}, "bill_amt1_limit_bal_ratio", math.inf),
    ({"limit_bal": 0.0, "bill_amt1": -10.0}, "bill_amt1_limit_bal_ratio", -math.inf),
    ({"limit_bal": 0.0, "bill_amt1": 0.0}, "bill_amt1_limit_bal_ratio", None),
    ({"bill_amt1": 0.0, "pay_amt1": 5.0}, "pay_amt1_bill_amt1_ratio", -5.0),
    ({"bill_amt1": 0.0, "pay_amt1": 0.0}, "pay_amt1_bill_amt1_ratio", 0.0),
    ({"bill_amt1": None, "pay_amt1": 0.0}, "pay_amt1_bill_amt1_ratio", 0.0),
    ({"bill_amt1": math.nan, "pay_amt1": 2.0}, "pay_amt1_bill_amt1_ratio", None),
    ({"bill_amt1": math.nan}, "payment_delay_amt1", 0.0),
    ({"bill_amt1": -3.0, "pay_amt1": 2.0}, "payment_delay_amt1", 0.0),
    ({"bill_amt1": -3.0, "bill_amt2": None}, "num_overpays", 1),
    ({"pay_amt1": 0.0, "pay_amt2": 9.0}, "payment_change_rate_amt1_amt2", 0.0),
    ({"bill_amt1": -4.0, "bill_amt2": -4.0}, "bill_change_rate_amt1_amt2", 0.0),
    ({"bill_amt1": 4.0, "bill_amt2": 5.0}, "bill_change_rate_amt1_amt2", 0.25),
    ({"pay_amt1": None, "pay_amt2": math.nan}, "total_payment", 4000.0),
]


def make_accounts_df(spark, rows):
    records = [
        row | {"id": index, "target": index % 2} for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(ACCOUNT_SCHEMA))
    )


def test_derived_features_handle_edge_cases(spark):
    derived_df = features.derive_features(
        make_accounts_df(
            spark,
            [DEFAULT_FEATURE_VALUES | overrides for overrides, _, _ in EDGE_CASES],
        )
    )
    for row, (overrides, column, expected) in zip(
        derived_df.orderBy("id").collect(), EDGE_CASES
    ):
        assert repr(row[column]) == repr(expected), overrides


def test_preparation_steps_are_configurable(spark):
    df = make_accounts_df(spark, [DEFAULT_FEATURE_VALUES])
    total_only_df = features.derive_features(df, ["total_payment"], drop=["age"])
    assert set(total_only_df.columns) ^ set(df.columns) == {"total_payment", "age"}
    assert set(df.columns) < set(
        features.category_flags(df, keep_original=True).columns
    )
    assert (
        features.category_remap_flags(df, {"education": {1: 8}}).first().education == 8
    )
    assert list(
        outliers.fit_fences(
            df.select("id", "age", "sex", "target"), ["age"], exclude=True
        )
    ) == ["sex"]
    assert [view.columns[-1] for view in features.split_features_and_label(df)] == [
        "pay_amt6",
        "target",
    ]


@pytest.mark.parametrize(
    ("step", "message"),
    [
        (
            lambda df: features.normalize_schema(df.drop("age")),
            r"Missing columns \['age'\]",
        ),
        (
            lambda df: features.category_remap_flags(df, {"sex": {1: 1}}),
            "no entry for 'education'",
        ),
        (lambda df: features.derive_features(df, ["luck"]), "Unknown feature groups"),
        (
            lambda df: build_manual_recipe(("age", "luck")).fit(df),
            r"Unknown features \['luck'\]",
        ),
        (lambda df: scaling.fit_scaler(df, ["luck"]), "Missing columns"),
    ],
)
def test_invalid_inputs_raise_clear_errors(spark, step, message):
    with pytest.raises(ValueError, match=message):
        step(make_accounts_df(spark, [DEFAULT_FEATURE_VALUES]))


def test_normalize_schema_accepts_uppercase_and_dotted_column_names(spark):
    source_df = make_accounts_df(spark, [DEFAULT_FEATURE_VALUES]).withColumnsRenamed(
        {"pay_1": "PAY_0", "target": "default.payment.next.month"}
    )
    assert (
        features.normalize_schema(source_df.withColumnRenamed("id", "ID")).columns
        == ACCOUNT_SCHEMA.names
    )


def test_capping_and_scaling_handle_nonpositive_thresholds_and_constant_columns(spark):
    df = make_df(
        spark,
        zero=[0.0, 0, 0, 0, 8],
        negative=[-12.0, -11, -10, -10, -10],
        constant=[0.1] * 5,
        empty=pa.nulls(5, pa.float64()),
    )
    capped_df = outliers.cap_outliers(df, outliers.fit_fences(df, df.columns))
    assert set(capped_df.collect()) == {(0.0, 8.5, 0.1, None)}
    assert set(
        scaling.standardize(
            capped_df, scaling.fit_scaler(capped_df, df.columns)
        ).collect()
    ) == {(0, 0, 0, None)}


def test_preparation_round_trips_through_json(spark):
    df = make_accounts_df(spark, ACCOUNTS[:12])
    fitted = ENGINEERED.fit(df)
    assert (
        Preparation.from_document(json.loads(json.dumps(fitted.to_document())))
        == fitted
    )


def test_approximate_quartiles_stay_within_rank_error_bound(spark, medium_dir):
    train_pdf = read(f"{medium_dir}/split_accounts.parquet").query("split == 'train'")
    fences = preparation.outlier_fences_approx(spark, medium_dir).collect()
    assert sorted(fence.feature for fence in fences) == sorted(AMOUNTS)
    for fence in fences:
        values = np.sort(train_pdf[fence.feature].dropna())
        assert fence.n_values == len(values) and fence.cut == fence.q3 + 1.5 * (
            fence.q3 - fence.q1
        )
        for quantile, estimate in ((0.25, fence.q1), (0.75, fence.q3)):
            low = math.floor((quantile - 0.001) * len(values))
            high = math.ceil((quantile + 0.001) * len(values))
            assert values[low - 1] <= estimate <= values[high]
