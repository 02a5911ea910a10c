"""Tests for concurrent Spark ML fits on the same DataFrame."""

from threading import Barrier

from pyspark.ml.classification import RandomForestClassifier

from riskframe.models import spark_ml
from riskframe.models.base import Fit
from tests.helpers import make_df


def test_single_partition_fits_use_all_task_slots_without_executor_affinity(
    spark, monkeypatch
):
    barrier = Barrier(12, timeout=60)
    cached_dfs = []
    original_cached = spark_ml.cached

    def wait_for_all_fits(*_):
        barrier.wait()
        return RandomForestClassifier()

    monkeypatch.setattr(spark_ml, "task_slots", lambda _: 12)
    monkeypatch.setattr(
        spark_ml, "cached", lambda df: cached_dfs.append(df) or original_cached(df)
    )
    monkeypatch.setattr(spark_ml.RandomForest, "fit_model", wait_for_all_fits)
    fit_specs = [Fit(spark_ml.RandomForest(inputs="ordered"))] * 12
    models = spark_ml.RandomForest.fit_together(
        make_df(spark, x=[0.0, 1.0], target=[0, 1]), ["x"], fit_specs
    )
    assert len(models) == 12 and not cached_dfs
