"""Performance checks for the one-time preprocessing of all accounts."""

import numpy as np
import pyarrow.parquet as pq

from riskframe.models.experiment import PreparedSets
from riskframe.operators.features import derive_features
from riskframe.operators.preparation import Recipe
from riskframe.schema import FEATURES
from riskframe.sources.tables import read_cohort
from tests.helpers import HUGE_METHOD_LIMIT, to_pandas, make_df, max_codegen_method_size


def test_derived_feature_codegen_stays_within_jit_method_size_limit(spark, tmp_path):
    make_df(spark, **dict.fromkeys(FEATURES, [1.0, None])).write.parquet(
        str(tmp_path / "split_accounts.parquet")
    )
    assert (
        max_codegen_method_size(derive_features(read_cohort(spark, str(tmp_path))))
        <= HUGE_METHOD_LIMIT
    )


def test_high_cardinality_amounts_are_not_dictionary_encoded(spark):
    amounts = np.arange(80_000) // 4 * 1.5
    cohort_df = make_df(
        spark,
        id=np.arange(len(amounts)),
        split=["train"] * len(amounts),
        amount=amounts,
    )
    sets = PreparedSets.of(cohort_df.repartition(4, "amount").checkpoint(), Recipe())
    for path in sets.rows.inputFiles():
        column_metadata = pq.read_metadata(path).row_group(0).column(1)
        assert (
            column_metadata.path_in_schema == "amount"
            and not column_metadata.has_dictionary_page
        )
    np.testing.assert_array_equal(to_pandas(sets.rows, "id").amount, amounts)
