"""Row-level transformations of account tables: column renaming, categorical encoding and derived features.

Except for deduplication, every step is a single projection and also works on streaming DataFrames.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from riskframe.functions.account_features import FEATURE_GROUPS
from riskframe.functions.columns import (
    nan_to_null,
    quoted,
    apply_column_exprs,
    prevent_codegen_fusion,
)
from riskframe.schema import (
    ACCOUNT_SCHEMA,
    BILLS,
    NON_FEATURE_COLUMNS,
    PAYMENTS,
    feature_columns,
    require_columns,
)

# Maps lowercased source column names to their names in the working schema, where they differ.
SOURCE_COLUMN_RENAMES = {
    "pay_0": "pay_1",
    "default.payment.next.month": "target",
    "default_payment_next_month": "target",
}

# Maps each flag to its source column and the category code that sets it to 1.
FLAGS = {
    "is_male": ("sex", 1),
    "is_married": ("marriage", 1),
    "is_single": ("marriage", 2),
    "graduate_school_education": ("education", 1),
    "university_education": ("education", 2),
    "high_school_education": ("education", 3),
}

# Education codes 1 (graduate school), 2 (university) and 3 (high school) are kept; "other" and unknown map to 4.
CODE_MAPPINGS = {"education": {0: 4, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 4}}


def normalize_schema(source_df: DataFrame) -> DataFrame:
    """Rename and select the columns of the working schema, replace NaN with null and deduplicate by ``id``.

    Rows with the same id are assumed to be identical.
    """
    renamed_df = source_df.toDF(
        *(
            SOURCE_COLUMN_RENAMES.get(name.lower(), name.lower())
            for name in source_df.columns
        )
    )
    require_columns(renamed_df, ACCOUNT_SCHEMA.names, "the working schema")
    return nan_to_null(renamed_df.select(*ACCOUNT_SCHEMA.names)).dropDuplicates(["id"])


def filter_labelled(accounts_df: DataFrame) -> DataFrame:
    """Return the accounts with a valid training label (0 or 1)."""
    return accounts_df.where("target IN (0, 1)")


def filter_unlabelled(accounts_df: DataFrame) -> DataFrame:
    """Return the accounts whose label is null or neither 0 nor 1."""
    return accounts_df.where("target IS NULL OR target NOT IN (0, 1)")


def category_flags(
    rows: DataFrame,
    columns: Iterable[str] = ("sex", "marriage", "education"),
    keep_original: bool = False,
) -> DataFrame:
    """Encode categorical ``columns`` as 0/1 flags. A null or unknown code sets all of that column's flags to 0."""
    columns = list(columns)
    require_columns(rows, columns, "the category flags")
    exprs = {
        flag: f"if({column} = {code}, 1, 0)"
        for flag, (column, code) in FLAGS.items()
        if column in columns
    }
    return apply_column_exprs(rows, exprs, drop=() if keep_original else columns)


def recode(rows: DataFrame, mappings: Mapping[str, Mapping[int, int]]) -> DataFrame:
    """Remap the integer codes of each column in ``mappings``. Unmapped codes become null."""
    require_columns(rows, mappings, "the code mappings")
    exprs = {}
    for column, mapping in mappings.items():
        when_clauses = " ".join(
            f"WHEN {int(old)} THEN {int(new)}" for old, new in mapping.items()
        )
        exprs[column] = (
            f"CASE {quoted(column)} {when_clauses} END" if when_clauses else "int(NULL)"
        )
    return apply_column_exprs(rows, exprs)


def category_remap_flags(
    rows: DataFrame,
    mappings: Mapping[str, Mapping[int, int]] = CODE_MAPPINGS,
    keep_original: bool = False,
) -> DataFrame:
    """Apply the compact encoding: recode education as a single column and encode sex and marriage as flags."""
    if "education" not in mappings:
        raise ValueError(
            f"The mappings have no entry for 'education'; they cover {list(mappings)}."
        )
    return recode(category_flags(rows, ("sex", "marriage"), keep_original), mappings)


def derive_features(
    rows: DataFrame,
    groups: Iterable[str] = tuple(FEATURE_GROUPS),
    drop: Iterable[str] = BILLS + PAYMENTS,
) -> DataFrame:
    """Append the selected :data:`FEATURE_GROUPS`, then remove the columns in ``drop``."""
    groups, drop = list(groups), list(drop)
    if unknown := [group for group in groups if group not in FEATURE_GROUPS]:
        raise ValueError(
            f"Unknown feature groups {unknown}; expected some of {list(FEATURE_GROUPS)}."
        )
    exprs = {
        name: expr
        for group, group_exprs in FEATURE_GROUPS.items()
        if group in groups
        for name, expr in group_exprs.items()
    }
    derived_df = apply_column_exprs(
        nan_to_null(rows), dict(zip(exprs, prevent_codegen_fusion(exprs.values())))
    )
    require_columns(derived_df, drop, "the list of columns to drop")
    return derived_df.drop(*drop)


def select_features(rows: DataFrame, feature_names: Iterable[str]) -> DataFrame:
    """Select the key columns, then ``feature_names`` in the given order, then the label if present."""
    feature_names = list(feature_names)
    if unknown := [name for name in feature_names if name not in feature_columns(rows)]:
        raise ValueError(
            f"Unknown features {unknown}; the table has {feature_columns(rows)}."
        )
    key_cols = [
        name
        for name in rows.columns
        if name in NON_FEATURE_COLUMNS and name != "target"
    ]
    return rows.selectExpr(
        *map(quoted, key_cols + feature_names), *({"target"} & set(rows.columns))
    )


def split_features_and_label(
    rows: DataFrame, key_cols: Iterable[str] = ("id",)
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into feature and label DataFrames that share ``key_cols``. The last column is the label."""
    label_col = rows.columns[-1]
    return rows.drop(label_col), rows.selectExpr(
        *map(quoted, key_cols), quoted(label_col)
    )
