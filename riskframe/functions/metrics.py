"""Classification metrics as SQL expressions over the confusion matrix columns ``tn``, ``fp``, ``fn`` and ``tp``."""

COUNTS = ("tn", "fp", "fn", "tp")

# Cast to decimal because the product of two row counts overflows a bigint at a few billion rows.
_POSITIVES = "CAST(tp + fn AS DECIMAL(18))"
_NEGATIVES = "CAST(tn + fp AS DECIMAL(18))"
_BOTH_CLASSES = "tp + fn > 0 AND tn + fp > 0"

# Each metric is an integer (numerator, denominator) pair, so it can be rounded without floating-point error.
FRACTIONS = {
    "f1_score": ("2 * tp", "2 * tp + fp + fn"),
    "recall_score": ("tp", "tp + fn"),
    "precision_score": ("tp", "tp + fp"),
    "balanced_accuracy_score": (
        f"if({_BOTH_CLASSES}, tp * {_NEGATIVES} + tn * {_POSITIVES}, tp + tn)",
        f"if({_BOTH_CLASSES}, 2 * {_POSITIVES} * {_NEGATIVES}, tn + fp + fn + tp)",
    ),
}
METRICS = tuple(FRACTIONS)


def share(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio as a double, or 0 if it is undefined."""
    return f"coalesce(try_divide(double({numerator}), double({denominator})), 0D)"


def rounded_share(numerator: str, denominator: str) -> str:
    """Return SQL for the exact ratio of two integers, rounded half-even to two decimals, or 0 on division by zero."""
    hundredths = f"(100 * ({numerator})) div ({denominator})"
    twice_remainder = f"2 * ((100 * ({numerator})) % ({denominator}))"
    should_round_up = f"{twice_remainder} + ({hundredths}) % 2 > ({denominator})"
    return f"if(({denominator}) = 0, 0D, ({hundredths} + if({should_round_up}, 1, 0)) / 100D)"


def metric_expr(name: str, rounded: bool = False) -> str:
    """Return the SQL expression for the metric ``name``."""
    if name not in FRACTIONS:
        raise ValueError(f"Unknown score {name!r}; expected one of {METRICS}.")
    return (rounded_share if rounded else share)(*FRACTIONS[name])
