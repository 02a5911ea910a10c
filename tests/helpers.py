"""Helpers for building test DataFrames and comparing results."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.plans.statements import expected_sql

# The JVM does not JIT-compile methods with more bytes of bytecode than this.
HUGE_METHOD_LIMIT = 8_000


@contextmanager
def setting(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def max_codegen_method_size(df):
    """Return the size in bytes of the largest method that whole-stage codegen produces for ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())))


def make_df(spark, **columns):
    """Create a DataFrame via Arrow, preserving the distinction between NaN and null."""
    return spark.createDataFrame(pa.table(columns))


def to_pandas(df, *sort_columns):
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def read(path):
    return pq.read_table(path).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]

    def to_sorted_pandas(table):
        pdf = table.to_pandas(integer_object_nulls=True)
        return pdf.sort_values(
            sorted(pdf, key=lambda name: pdf[name].dtype.kind == "f"), ignore_index=True
        )

    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    pd.testing.assert_frame_equal(
        to_sorted_pandas(actual), to_sorted_pandas(expected), rtol=1e-9, atol=1e-11
    )


def assert_contributions_sum_to_score(pdf, *keys):
    """Assert that each account's base value and feature contributions sum to its score."""
    accounts = pdf.groupby(list(keys)).agg(
        {"phi": "sum", "base_value": "first", "score": "first"}
    )
    np.testing.assert_allclose(
        accounts.base_value + accounts.phi, accounts.score, atol=1e-12
    )


def run_reference_sql(job, data_dir, **table_overrides):
    """Run the job's reference SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in table_overrides:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        for name, table in table_overrides.items():
            conn.register(name, table)
        return conn.sql(expected_sql(job)).to_arrow_table()


def roc_auc(target, score):
    ranks = pd.Series(np.asarray(score)).rank().to_numpy()
    n_pos = np.sum(target)
    return (ranks[np.asarray(target) == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(ranks) - n_pos)
    )


def make_training_data(n_rows, seed=0):
    """Generate training columns where the probability of default depends on ``trend`` and ``bend`` squared.

    The features include NaN, null and infinite values, a constant column and an all-null column.
    """
    rng = np.random.default_rng(seed)
    trend, bend, noise = rng.normal(size=(3, n_rows))
    target = rng.random(n_rows) < 1 / (1 + np.exp(3 - 1.5 * trend - 1.2 * bend**2))
    trend[::50], noise[::31], noise[1::31], noise[2::97] = (
        np.nan,
        np.inf,
        -np.inf,
        np.nan,
    )
    return {
        "id": np.arange(n_rows) + 2**40,
        "trend": trend,
        "bend": pa.array(bend, mask=np.arange(n_rows) % 67 == 0),
        "noise": noise,
        "code": rng.integers(-2, 3, n_rows, np.int32),
        "constant": np.ones(n_rows),
        "empty": pa.nulls(n_rows, pa.float64()),
        "target": target.astype(np.int32),
    }
