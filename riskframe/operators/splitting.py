"""Exact-size random sampling: hold-out splits, cross-validation folds and undersampling.

Each row gets a seeded hash of its key. The hashes at the split boundaries are looked up by rank with
:class:`SortedValues`, and each row is assigned by comparing its hash with those boundaries. The rows are never
sorted or shuffled, and the result does not depend on partitioning or row order. Keys must be unique.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import quoted
from riskframe.functions.draws import random_hash
from riskframe.operators.order_statistics import SortedValues
from riskframe.schema import require_columns

Sizes = Mapping[Hashable, int]


class StratifiedSampler:
    """Assigns each stratum's rows to buckets by ``order``, a SQL expression that must be unique per row."""

    def __init__(self, rows: DataFrame, order: str, stratum: str = "0"):
        self._order, self._stratum = order, stratum
        self._tickets = SortedValues(
            rows.selectExpr(f"{stratum} AS series", f"{order} AS value")
        )
        self.sizes: Sizes = dict(
            sorted(self._tickets.sizes.items(), key=lambda item: str(item[0]))
        )

    def portion(self, quotas: Sequence[Sizes]) -> Column:
        """Return a column with each row's bucket index.

        Within each stratum, the first ``quotas[0][stratum]`` rows get 0, the next ``quotas[1][stratum]`` get 1,
        and so on. Any remaining rows get ``len(quotas)``.
        """
        end_ranks = {
            stratum: list(accumulate(quota[stratum] for quota in quotas))
            for stratum in self.sizes
        }
        bounds_by_stratum = self._tickets.at(
            {
                stratum: [rank for rank in end_ranks[stratum] if rank < size]
                for stratum, size in self.sizes.items()
            }
        )
        bucket = F.lit(0)
        for stratum, bounds in bounds_by_stratum.items():
            bucket_expr = " + ".join(
                ["0", *(f"int({self._order} >= bigint('{bound}'))" for bound in bounds)]
            )
            bucket = F.when(
                F.expr(self._stratum).eqNullSafe(stratum), F.expr(bucket_expr)
            ).otherwise(bucket)
        return bucket


def apportion(total: int, sizes: Sizes) -> Sizes:
    """Allocate ``total`` across strata in proportion to their sizes, using the largest remainder method."""
    population_size = sum(sizes.values()) or 1
    quotas = {
        stratum: total * size // population_size for stratum, size in sizes.items()
    }
    by_remainder = sorted(
        sizes, key=lambda stratum: -(total * sizes[stratum] % population_size)
    )
    for stratum in by_remainder[: total - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _to_exact_fraction(value: float, param_name: str) -> Fraction:
    """Convert a value in [0, 1) to an exact fraction: 0.15 becomes 15/100, not its floating-point approximation."""
    if not 0 <= value < 1:
        raise ValueError(f"{param_name} must be at least 0 and below 1, got {value}.")
    return Fraction(str(value))


class Split(NamedTuple):
    """A DataFrame with a ``split`` column after the key column, and the row count of each split."""

    rows: DataFrame
    sizes: dict[str, int]


def split_rows(
    rows: DataFrame,
    test_size: float = 0.15,
    val_size: float | None = 0.15,
    *,
    seed: int = 17,
    shuffle: bool = True,
    stratify: bool = True,
    val_of_rest: bool = False,
    key: str = "id",
) -> Split:
    """Split ``rows`` into training, validation and test sets of exact sizes.

    Args:
        test_size: fraction of the rows for the test set, rounded up.
        val_size: fraction of all rows for the validation set, rounded half to even; None for no validation set.
        shuffle: if false, the rows with the highest keys form the test set. The validation set is always random.
        stratify: whether to preserve class proportions in each split. Requires ``shuffle``.
        val_of_rest: apply ``val_size`` to the non-test rows instead, rounded up.
    """
    if stratify and not shuffle:
        raise ValueError("A split cannot be stratified without shuffling.")
    require_columns(rows, [key, "target"] if stratify else [key], "the split")
    test_frac = _to_exact_fraction(test_size, "test_size")
    val_frac = _to_exact_fraction(val_size or 0, "val_size")
    if not val_of_rest and test_frac + val_frac >= 1:
        raise ValueError("test_size and val_size leave no rows to train on.")

    key_hash = random_hash("split", seed, quoted(key))
    sampler = StratifiedSampler(
        rows,
        key_hash if shuffle else f"~bigint({quoted(key)})",
        "target" if stratify else "0",
    )
    n_rows = sum(sampler.sizes.values())
    n_test = math.ceil(test_frac * n_rows)
    n_train_val = n_rows - n_test
    n_val = (
        math.ceil(val_frac * n_train_val)
        if val_of_rest
        else min(n_train_val, round(val_frac * n_rows))
    )
    test_quota = apportion(n_test, sampler.sizes)
    val_quota = apportion(
        n_val,
        {
            stratum: size - test_quota[stratum]
            for stratum, size in sampler.sizes.items()
        },
    )

    if shuffle or not n_val:
        bucket = sampler.portion([test_quota, val_quota])
    else:
        is_test = sampler.portion([test_quota]) == 0
        bucket = F.when(is_test, 0).otherwise(
            1 + StratifiedSampler(rows.where(~is_test), key_hash).portion([val_quota])
        )

    other_cols = [quoted(name) for name in rows.columns if name not in (key, "split")]
    sizes = {"train": n_train_val - n_val, "val": n_val, "test": n_test}
    return Split(
        rows.select(
            key, F.lit(["test", "val", "train"])[bucket].alias("split"), *other_cols
        ),
        {
            name: size
            for name, size in sizes.items()
            if name != "val" or val_size is not None
        },
    )


def _fold_quotas(sizes: Sizes, n_folds: int) -> list[Sizes]:
    """Allocate row counts to folds round-robin, with each stratum continuing where the previous one ended."""
    offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    return [
        {
            stratum: len(range((fold - offsets[stratum]) % n_folds, size, n_folds))
            for stratum, size in sizes.items()
        }
        for fold in range(n_folds)
    ]


def with_folds(
    rows: DataFrame, folds: Mapping[str, int], seed: int = 17, key: str = "id"
) -> DataFrame:
    """Add a stratified fold column for each ``{column name: number of folds}`` entry in ``folds``.

    Fold sizes differ by at most one row, both overall and per class.
    """
    if min(folds.values()) < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    sampler = StratifiedSampler(rows, random_hash("fold", seed, quoted(key)), "target")
    return rows.withColumns(
        {
            name: sampler.portion(_fold_quotas(sampler.sizes, n))
            for name, n in folds.items()
        }
    )


def stratified_sample(
    rows: DataFrame, size: int, seed: int = 17, key: str = "id"
) -> DataFrame:
    """Sample exactly ``size`` random rows, preserving class proportions."""
    sampler = StratifiedSampler(rows, random_hash("draw", seed, quoted(key)), "target")
    return rows.where(sampler.portion([apportion(size, sampler.sizes)]) == 0)


def mark_undersampled(
    rows: DataFrame, frac: float = 0.33, seed: int = 1, key: str = "id"
) -> DataFrame:
    """Add a ``kept`` flag that is false for a random fraction ``frac`` of the rows with target 0, rounded down."""
    sampler = StratifiedSampler(
        rows.where("target = 0"), random_hash("undersample", seed, quoted(key))
    )
    drop_quota = {
        stratum: math.floor(_to_exact_fraction(frac, "share") * n)
        for stratum, n in sampler.sizes.items()
    }
    return rows.withColumn(
        "kept", (F.col("target") != 0) | (sampler.portion([drop_quota]) > 0)
    )


def merge_val_into_train(rows: DataFrame) -> DataFrame:
    """Relabel the validation rows as train for a final fit; ``origin`` records each row's original split."""
    overrides = {
        "split": ["if(split = 'val', 'train', split) AS split", "split AS origin"]
    }
    return rows.selectExpr(
        *(expr for name in rows.columns for expr in overrides.get(name, [quoted(name)]))
    )


def class_counts(rows: DataFrame) -> tuple[int, int]:
    """Return the row counts for target 0 and target 1."""
    return tuple(
        rows.selectExpr("count_if(target = 0)", "count_if(target = 1)").first()
    )


def balanced_weights(counts: Sequence[float]) -> list[float]:
    """Compute class weights so that row weights sum to the row count and each non-empty class has the same total."""
    n_classes = sum(count > 0 for count in counts)
    return [sum(counts) / (n_classes * count) if count else 0.0 for count in counts]


def with_class_weight(rows: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances the two classes during training."""
    return rows.withColumn(
        "weight", F.lit(balanced_weights(class_counts(rows)))[F.col("target")]
    )
