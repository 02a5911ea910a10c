"""Tests for shuffling values into sorted runs for mutual information estimation."""

import numpy as np

from riskframe.operators import mutual_information
from tests.helpers import to_pandas, make_df, make_training_data


def test_values_are_shuffled_as_arrays_and_run_boundaries_do_not_affect_results(
    spark, monkeypatch
):
    train_df = make_df(spark, **make_training_data(2_000)).repartition(2)
    feature_names = ["trend", "bend", "noise", "code", "empty"]
    shuffled_row_counts = []
    original_map_batches = mutual_information.map_batches

    def spy_map_batches(df, func, schema_ddl):
        if "crowding" in schema_ddl:
            shuffled_row_counts.append(df.count())
        return original_map_batches(df, func, schema_ddl)

    monkeypatch.setattr(mutual_information, "map_batches", spy_map_batches)
    single_run_pdf, multi_run_pdf = (
        to_pandas(
            mutual_information.neighbor_information(train_df, feature_names, 3, n),
            "series",
        )
        for n in (2_000, 200)
    )
    assert shuffled_row_counts[0] == 2 * 4 and shuffled_row_counts[1] <= 2 * 4 * 10
    assert single_run_pdf.series.tolist() == [
        0,
        1,
        2,
        3,
    ] and single_run_pdf.n_values.equals(multi_run_pdf.n_values)
    np.testing.assert_allclose(single_run_pdf.mi, multi_run_pdf.mi, atol=1e-12)
