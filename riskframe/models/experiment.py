"""Train named models on preprocessed data, save them, and compare them in one results table."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskframe.functions.metrics import COUNTS
from riskframe.models.base import Classifier, Fit, Learner, score_with_all
from riskframe.models.sharing import sharing
from riskframe.models.store import ModelStore, TrainedModel
from riskframe.operators import curves, evaluation
from riskframe.operators.preparation import Preparation, Recipe
from riskframe.operators.selection import select_k_best
from riskframe.operators.thresholds import best_thresholds
from riskframe.schema import feature_columns, filter_splits
from riskframe.session import run_concurrently, ensure_parallelism
from riskframe.sources.batch_tables import UpsertTable, latest_by
from riskframe.sources.storage import (
    Outputs,
    unique_temp_path,
    materialize,
    small_table,
    write_table,
)

BY_MODEL_AND_SPLIT = ("model", "split")
_COUNT_COLUMNS = "model string, split string, n_features int, n_rows bigint, tn bigint, fp bigint, fn bigint, tp bigint"
# Flags and codes fit in a small dictionary. Amounts quickly fall back to plain encoding, avoiding slow lookups.
_SMALL_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": 8_192}


class PreparedSets(NamedTuple):
    """The preprocessed rows of all splits, the fitted preprocessing, and the features available to models."""

    rows: DataFrame
    preparation: Preparation
    features: list[str]

    @classmethod
    def of(cls, cohort: DataFrame, recipe: Recipe) -> "PreparedSets":
        """Fit ``recipe`` on the training split, transform all rows once, and write them partitioned by split."""
        preparation = recipe.fit(filter_splits(cohort, "train"))
        path = unique_temp_path(cohort.sparkSession, "sets")
        prepared_df = write_table(
            preparation.transform(ensure_parallelism(cohort)),
            path,
            ["split"],
            **_SMALL_DICTIONARY_OPTIONS,
        )
        return cls(prepared_df, preparation, feature_columns(prepared_df))

    @property
    def train(self) -> DataFrame:
        return filter_splits(self.rows, "train")

    def with_best(self, k: int, method: str) -> "PreparedSets":
        """Return a copy that uses only the ``k`` highest-scoring features on the training split."""
        return self._replace(features=select_k_best(self.train, k, method).features)


class Experiment:
    """Manages ``models/``, ``results/`` and ``classification_reports/`` in a job's output directory.

    Entries are upserted by model name, leaving other models untouched, so several jobs can share a directory.
    """

    def __init__(self, outputs: Outputs):
        self.spark, self.outputs = outputs.spark, outputs
        self.store = ModelStore(self.spark, outputs.path("models"))
        self.results = UpsertTable(
            self.spark, outputs.path("results"), latest_by("model")
        )
        self.class_reports = UpsertTable(
            self.spark, outputs.path("classification_reports"), latest_by("model")
        )

    def train(
        self, data: PreparedSets, learners: Mapping[str, Learner]
    ) -> dict[str, Classifier]:
        """Fit on the training split and save the models. Learners share bin edges and, within a type, data passes."""

        def train_group(train_df: DataFrame, names: list[str]) -> dict[str, Classifier]:
            fitted = learners[names[0]].fit_together(
                train_df, data.features, [Fit(learners[n]) for n in names]
            )
            for name, model in zip(names, fitted):
                self.store.save(
                    name,
                    TrainedModel(model, data.preparation, learners[name].settings()),
                )
            return dict(zip(names, fitted))

        names_by_type = defaultdict(list)
        for name, learner in learners.items():
            names_by_type[type(learner)].append(name)
        with sharing(data.train) as df:
            groups = run_concurrently(
                self.spark,
                [partial(train_group, df, names) for names in names_by_type.values()],
            )
        return {name: model for group in groups for name, model in group.items()}

    def load(self, names: Iterable[str]) -> dict[str, Classifier]:
        """Load saved classifiers by name. They expect rows preprocessed the same way as their training data."""
        return {name: self.store.load(name).classifier for name in names}

    def count(
        self,
        data: PreparedSets,
        models: Mapping[str, Classifier],
        splits: Sequence[str],
    ) -> list[Row]:
        """Return the confusion matrix counts for each model on each of ``splits``."""
        counts = evaluation.confusion_counts(
            score_with_all(filter_splits(data.rows, *splits), models),
            BY_MODEL_AND_SPLIT,
        )
        n_features = F.lit(len(data.features)).alias("n_features")
        return counts.select(
            *BY_MODEL_AND_SPLIT, n_features, "n_rows", *COUNTS
        ).collect()

    def record(
        self,
        counts: Sequence[Row],
        rank_by: str = "val_f1_score",
        store_results: bool = True,
        write_reports: bool = True,
    ) -> DataFrame:
        """Upsert the rounded metrics and classification reports, and return the metrics with each model's rank."""
        counts_df = small_table(self.spark, counts, _COUNT_COLUMNS)
        results = evaluation.with_metrics(counts_df, rounded=True)
        jobs = [lambda: evaluation.leaderboard(counts_df, rank_by, "model")]
        if store_results:
            jobs.append(lambda: self.results.upsert(results))
        if write_reports:
            jobs.append(
                lambda: self.class_reports.upsert(
                    evaluation.classification_report(counts_df, BY_MODEL_AND_SPLIT)
                )
            )
        leaderboard, *_ = run_concurrently(self.spark, jobs)
        return results.join(leaderboard.select("model", "model_rank"), "model")

    def evaluate(
        self,
        cohort: DataFrame,
        splits_by_model: Mapping[str, Sequence[str]],
        store_results: bool = True,
        write_reports: bool = True,
    ) -> DataFrame:
        """Evaluate saved models on splits of the raw ``cohort`` and :meth:`record` the results, without refitting."""

        def evaluate_model(name: str, model: TrainedModel) -> list[Row]:
            data = PreparedSets(
                model.preparation.transform(cohort),
                model.preparation,
                model.classifier.features,
            )
            return self.count(data, {name: model.classifier}, splits_by_model[name])

        results = run_concurrently(
            self.spark,
            [
                partial(evaluate_model, name, self.store.load(name))
                for name in splits_by_model
            ],
        )
        counts = [row for rows in results for row in rows]
        return self.record(
            counts, store_results=store_results, write_reports=write_reports
        )

    def compare(
        self,
        entries: Sequence[tuple[PreparedSets, Mapping[str, Learner]]],
        splits: Sequence[str] = ("train", "val"),
        rank_by: str = "val_f1_score",
    ) -> DataFrame:
        """Train each entry's learners on its data, :meth:`record` the results, and add a ``features`` column."""

        def train_and_evaluate(
            data: PreparedSets, learners: Mapping[str, Learner]
        ) -> list[Row]:
            return self.count(data, self.train(data, learners), splits)

        results = run_concurrently(
            self.spark, [partial(train_and_evaluate, *entry) for entry in entries]
        )
        model_features = [
            (name, ",".join(data.features))
            for data, learners in entries
            for name in learners
        ]
        features = F.create_map(
            *(F.lit(text) for pair in model_features for text in pair)
        )[F.col("model")]
        return self.record(
            [row for rows in results for row in rows], rank_by
        ).withColumn("features", features)

    def inspect(
        self,
        data: PreparedSets,
        models: Mapping[str, Classifier],
        split: str,
        prefix: str,
    ) -> DataFrame:
        """Write one split's scores, curves and best thresholds as ``<prefix>_*``, and return a summary per model.

        Calibration curves and thresholds are skipped for models that do not output probabilities.
        """
        scores = score_with_all(filter_splits(data.rows, split), models).select(
            "model", "id", "target", "score"
        )
        scores = self.outputs.table(f"{prefix}_scores", scores)
        group_cols = ["model"]
        probabilities = scores.where(
            F.col("model").isin(
                [n for n, model in models.items() if model.gives_probability]
            )
        )
        points = materialize(curves.operating_points(scores, group_cols))
        *_, ranking, thresholds = self.outputs.reports(
            {
                f"{prefix}_roc": curves.roc_curve(points, group_cols),
                f"{prefix}_precision_recall": curves.precision_recall_curve(
                    points, group_cols
                ),
                f"{prefix}_calibration": curves.calibration_curve(
                    probabilities, group_cols
                ),
                f"{prefix}_ranking": curves.ranking_metrics(points, group_cols),
                f"{prefix}_thresholds": best_thresholds(probabilities, group_cols),
            }
        ).values()
        return ranking.selectExpr(
            "model",
            "n_pos + n_neg AS n_rows",
            "n_pos AS n_defaults",
            "roc_auc",
            "average_precision",
        ).join(thresholds, "model", "left")
