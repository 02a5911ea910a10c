"""Column names and types of the account table, and checks on column lists."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

SPLITS = ("train", "val", "test")

# Month 1 is the latest statement, month 6 the oldest.
MONTHS = range(1, 7)
CATEGORIES = ("sex", "education", "marriage")
STATUSES = tuple(f"pay_{month}" for month in MONTHS)
BILLS = tuple(f"bill_amt{month}" for month in MONTHS)
PAYMENTS = tuple(f"pay_amt{month}" for month in MONTHS)
AMOUNTS = ("limit_bal", *BILLS, *PAYMENTS)
FEATURES = ("limit_bal", *CATEGORIES, "age", *STATUSES, *BILLS, *PAYMENTS)

FEATURE_FIELDS = [
    StructField(name, DoubleType() if name in AMOUNTS else IntegerType())
    for name in FEATURES
]
ACCOUNT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        *FEATURE_FIELDS,
        StructField("target", IntegerType()),
    ]
)

# Columns that identify, label or route a row. They travel with the features but never reach a model.
NON_FEATURE_COLUMNS = frozenset(
    "id split origin fold target weight line_id file_name event_id event_at arrived_at "
    "synthetic base_id neighbor_id gap kept score prediction".split()
)


def feature_columns(rows: DataFrame) -> list[str]:
    """The columns of ``rows`` that a model may learn from, in table order."""
    return [name for name in rows.columns if name not in NON_FEATURE_COLUMNS]


def require_columns(
    rows: DataFrame, names: Iterable[str], needed_by: str = "this step"
) -> None:
    """Fail before any job runs if ``rows`` lacks one of ``names``."""
    present = rows.columns
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(
            f"Missing columns {missing}, needed by {needed_by}; the table has {present}."
        )


def resolve_columns(
    rows: DataFrame, names: Iterable[str], exclude: bool = False
) -> list[str]:
    """``names`` themselves, or with ``exclude`` every feature of ``rows`` other than ``names``."""
    names = list(names)
    if exclude:
        return [name for name in feature_columns(rows) if name not in names]
    require_columns(rows, names)
    return names


def require_splits(*names: str) -> None:
    """Fail if a name is not that of one of the three sets."""
    for name in names:
        if name not in SPLITS:
            raise ValueError(f"Unknown set {name!r}; expected one of {SPLITS}.")


def filter_splits(rows: DataFrame, *splits: str) -> DataFrame:
    """The rows that belong to the named sets."""
    require_splits(*splits)
    return rows.where(rows["split"].isin(*splits))
