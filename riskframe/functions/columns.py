"""Helpers for wide projections.

Column expressions are built as SQL strings and applied in a single ``selectExpr``, so each step adds one projection
to the query plan regardless of how many columns it changes.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

MAX_FUSED_VALUES = 12


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Return a SQL double literal that round-trips ``value`` exactly."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


INFINITY = double(float("inf"))


def is_finite(value: str) -> str:
    """Return a SQL predicate for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) < {INFINITY}"


def prevent_codegen_fusion(exprs: Iterable[str]) -> list[str]:
    """Return equivalent SQL expressions that exclude a wide projection from whole-stage codegen.

    Whole-stage codegen turns a wide projection into one method of over 8,000 bytes, which the JVM never JIT-compiles.
    Spark does not fuse a projection containing a lambda and generates small methods for it, regardless of config.
    """
    exprs = list(exprs)
    if len(exprs) > MAX_FUSED_VALUES:
        exprs[-1] = f"transform(array({exprs[-1]}), _value -> _value)[0]"
    return exprs


def array_of(exprs: Iterable[str]) -> str:
    """Return SQL for an array of any number of expressions."""
    return f"array({', '.join(prevent_codegen_fusion(exprs))})"


def as_vector(columns: Iterable[str]) -> str:
    """Return SQL for an array of ``columns`` cast to double, with nulls replaced by NaN."""
    return array_of(
        f"coalesce(double({quoted(name)}), double('NaN'))" for name in columns
    )


def apply_column_exprs(
    df: DataFrame, exprs: Mapping[str, str], drop: Iterable[str] = ()
) -> DataFrame:
    """Apply ``{column: SQL}``, replacing existing columns in place, appending new ones and keeping ``target`` last."""
    drop_cols = set(drop)
    columns = [
        name for name in dict.fromkeys([*df.columns, *exprs]) if name not in drop_cols
    ]
    columns.sort(key=lambda name: name == "target")
    return df.selectExpr(
        *(
            f"{exprs[name]} AS {quoted(name)}" if name in exprs else quoted(name)
            for name in columns
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    return df.selectExpr(
        *(
            f"nanvl({quoted(c)}, NULL) AS {quoted(c)}" if c in float_cols else quoted(c)
            for c in df.columns
        )
    )


def melt(df: DataFrame, value_cols: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot to long format: ``series`` is the column's index in ``value_cols``, ``value`` its value as a double."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in value_cols)
    # Build the array first so that the row is narrow and per-value operations use whole-stage codegen. Use an outer
    # explode because Catalyst would infer a filter from an inner one, evaluating every value twice.
    packed_df = df.selectExpr(
        *id_cols, f"CAST(array({values_sql}) AS ARRAY<DOUBLE>) AS _cells"
    )
    return packed_df.selectExpr(*id_cols, "posexplode_outer(_cells) AS (series, value)")


def melt_finite(df: DataFrame, value_cols: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot with :func:`melt`, dropping null, NaN and infinite values."""
    return melt(df, value_cols, *id_cols).where(is_finite("value"))


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)
