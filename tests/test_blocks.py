"""Tests for aggregating the results of passes over row blocks."""

from pyspark import TaskContext

from riskframe.models import blocks
from riskframe.models.adaboost import AdaBoost
from riskframe.models.base import Fit
from tests.helpers import make_df, make_training_data


def test_aggregation_moves_to_executors_as_cumulative_result_size_grows(
    spark, monkeypatch
):
    def count_rows_and_detect_executor(training_set):
        def finalize(_, n_rows):
            return n_rows, TaskContext.get() is not None

        return training_set.gather(
            lambda block: [(0, len(block.target))], finalize, report_bytes=10 << 20
        )[0]

    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    with blocks.TrainingSet(
        make_df(spark, **make_training_data(200)), ["trend"], [Fit(AdaBoost())]
    ) as training_set:
        assert [count_rows_and_detect_executor(training_set) for _ in range(4)] == [
            (200, False)
        ] * 2 + [(200, True)] * 2
