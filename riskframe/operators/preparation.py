"""Feature preprocessing: categorical encoding, feature derivation, outlier capping and standardisation.

A :class:`Recipe` configures the steps. Fitting it on the training set returns a :class:`Preparation`, which holds
per-column statistics, transforms batch or streaming DataFrames using only projections, and is serialised as JSON.
"""

from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from riskframe.functions.account_features import FEATURE_GROUPS
from riskframe.operators.features import (
    FLAGS,
    category_flags,
    category_remap_flags,
    derive_features,
    select_features,
)
from riskframe.operators.outliers import Fence, cap_outliers, fit_fences
from riskframe.operators.scaling import Moments, fit_scaler, standardize
from riskframe.schema import BILLS, PAYMENTS, STATUSES

ENCODINGS = {"flags": category_flags, "remap": category_remap_flags}


@dataclass(frozen=True)
class Recipe:
    """Configuration of the preprocessing steps, listed in execution order.

    Attributes:
        encoding: a key of :data:`ENCODINGS`, or None to leave the category codes unchanged.
        derive: the feature groups to add.
        drop: columns to remove once the features are derived.
        keep: if given, the only features to keep, in this order.
        cap: columns to clip to their outlier bounds.
        scale: whether to standardise.
        unscaled: features excluded from standardisation.
    """

    encoding: str | None = None
    derive: tuple[str, ...] = ()
    drop: tuple[str, ...] = ()
    keep: tuple[str, ...] | None = None
    cap: tuple[str, ...] = ()
    scale: bool = False
    unscaled: tuple[str, ...] = ("age", *FLAGS)

    def __post_init__(self) -> None:
        if self.encoding is not None and self.encoding not in ENCODINGS:
            raise ValueError(
                f"Unknown encoding {self.encoding!r}; expected one of {list(ENCODINGS)}."
            )

    def reshape(self, df: DataFrame) -> DataFrame:
        """Apply the stateless steps: encoding, feature derivation and column selection."""
        encoded_df = ENCODINGS[self.encoding](df) if self.encoding else df
        derived_df = derive_features(encoded_df, self.derive, self.drop)
        return (
            derived_df if self.keep is None else select_features(derived_df, self.keep)
        )

    def fit(self, train: DataFrame) -> "Preparation":
        """Fit outlier bounds, means and standard deviations on ``train``, which must contain only training rows."""
        features_df = self.reshape(train)
        fences = fit_fences(features_df, self.cap)
        scaler = (
            fit_scaler(cap_outliers(features_df, fences), self.unscaled, exclude=True)
            if self.scale
            else {}
        )
        return Preparation(self, fences, scaler)


@dataclass(frozen=True)
class Preparation:
    """A fitted :class:`Recipe`."""

    recipe: Recipe = Recipe()
    fences: dict[str, Fence] = field(default_factory=dict)
    scaler: dict[str, Moments] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        return standardize(
            cap_outliers(self.recipe.reshape(df), self.fences), self.scaler
        )

    def to_document(self) -> dict[str, Any]:
        return {
            "recipe": asdict(self.recipe),
            "fences": {name: fence._asdict() for name, fence in self.fences.items()},
            "scaler": {
                name: moments._asdict() for name, moments in self.scaler.items()
            },
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "Preparation":
        steps = {
            step: tuple(value) if isinstance(value, list) else value
            for step, value in document["recipe"].items()
        }
        return cls(
            Recipe(**steps),
            {name: Fence(**fence) for name, fence in document["fences"].items()},
            {name: Moments(**moments) for name, moments in document["scaler"].items()},
        )


_ALL_GROUPS = tuple(FEATURE_GROUPS)
_CAPPED_WITH_DERIVED = ("limit_bal", "total_payment", *FEATURE_GROUPS["payment_delay"])

# Manually selected features used to train the final models.
MANUAL_FEATURES = (
    "limit_bal",
    *STATUSES,
    "bill_amt1",
    "bill_amt2",
    "bill_amt4",
    "pay_amt1",
    "pay_amt2",
    "pay_amt3",
    "num_overpays",
    "total_payment",
    "payment_delay_amt1",
    "payment_delay_amt2",
)


def build_manual_recipe(features: tuple[str, ...] = MANUAL_FEATURES) -> Recipe:
    """Build a recipe for any mix of original and derived features, preprocessed as in :data:`ENGINEERED`."""
    capped_cols = tuple(name for name in _CAPPED_WITH_DERIVED if name in features)
    return Recipe(
        "flags", _ALL_GROUPS, keep=tuple(features), cap=capped_cols, scale=True
    )


# Bills are not capped: a negative (overpaid) bill indicates a low-risk account.
BASELINE = Recipe("flags", cap=("limit_bal", *PAYMENTS), scale=True)
ENGINEERED = Recipe(
    "flags", _ALL_GROUPS, BILLS + PAYMENTS, cap=_CAPPED_WITH_DERIVED, scale=True
)
MANUAL = build_manual_recipe()

# Stateless recipes, which need no fitting.
DERIVED = Recipe(None, _ALL_GROUPS, BILLS + PAYMENTS)
REMAPPED = Recipe("remap")
REMAPPED_DERIVED = Recipe("remap", _ALL_GROUPS, BILLS + PAYMENTS)
