"""Storage for trained models by name, along with their feature preprocessing and free-form notes."""

import hashlib
import re
import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.base import Classifier
from riskframe.models.boosted_trees import BoostedTrees
from riskframe.models.spark_ml import MlClassifier, MlMarginClassifier, MlTreeClassifier
from riskframe.models.svm import KernelMachine
from riskframe.models.trees import Forest, ShardedForest
from riskframe.operators.preparation import Preparation
from riskframe.sources.storage import (
    exists,
    list_folders_with_marker,
    read_json,
    write_json,
)

_MODEL_CARD_FILE = "model.json"
_KINDS = {
    classifier_cls.__name__: classifier_cls
    for classifier_cls in (
        BoostedTrees,
        Forest,
        ShardedForest,
        KernelMachine,
        MlClassifier,
        MlMarginClassifier,
        MlTreeClassifier,
    )
}


class TrainedModel(NamedTuple):
    """A classifier with its preprocessing and metadata. ``settings`` and ``notes`` must be JSON-serialisable."""

    classifier: Classifier
    preparation: Preparation = Preparation()
    settings: dict[str, Any] | None = None
    notes: Any = None

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Apply the training-time preprocessing to raw accounts, then append ``score`` and ``prediction``."""
        return self.classifier.transform(self.preparation.transform(raw_df))


class ModelStore:
    """Stores each model in its own folder, with a model card that points to the current weights.

    Saving writes new weights alongside the old ones and replaces the model card last, so a failed save leaves the
    previous model usable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _folder(self, name: str) -> str:
        """Return the folder path for a model.

        Names that are empty or need sanitising get a hash suffix to avoid collisions on any file system.
        """
        slug = re.sub(r"[^a-z0-9_]", "_", name.lower()).lstrip("_")[:80]
        suffix = (
            ""
            if name and slug == name
            else "-" + hashlib.sha256(name.encode()).hexdigest()[:16]
        )
        return f"{self.root}/{slug}{suffix}"

    def _card(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise KeyError(
                f"No model named {name!r} in {self.root}; it holds {self.names()}."
            )
        return read_json(self.spark, f"{self._folder(name)}/{_MODEL_CARD_FILE}")

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, f"{self._folder(name)}/{_MODEL_CARD_FILE}")

    def names(self) -> list[str]:
        folders = list_folders_with_marker(self.spark, self.root, _MODEL_CARD_FILE)
        return sorted(
            read_json(self.spark, f"{self.root}/{folder}/{_MODEL_CARD_FILE}")["name"]
            for folder in folders
        )

    def save(self, name: str, model: TrainedModel) -> None:
        """Save ``model`` under ``name``, replacing any existing model with that name."""
        weights_folder = f"weights-{uuid.uuid4().hex}"
        model.classifier.save(self.spark, f"{self._folder(name)}/{weights_folder}")
        card = {
            "name": name,
            "kind": type(model.classifier).__name__,
            "weights": weights_folder,
            "features": model.classifier.features,
            "settings": model.settings,
            "notes": model.notes,
            "preparation": model.preparation.to_document(),
        }
        write_json(self.spark, f"{self._folder(name)}/{_MODEL_CARD_FILE}", card)

    def annotate(self, name: str, notes: Any) -> None:
        """Replace the notes of a stored model."""
        write_json(
            self.spark,
            f"{self._folder(name)}/{_MODEL_CARD_FILE}",
            self._card(name) | {"notes": notes},
        )

    def load(self, name: str) -> TrainedModel:
        card = self._card(name)
        classifier = _KINDS[card["kind"]].load(
            self.spark, f"{self._folder(name)}/{card['weights']}"
        )
        return TrainedModel(
            classifier,
            Preparation.from_document(card["preparation"]),
            card["settings"],
            card["notes"],
        )
