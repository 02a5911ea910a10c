"""Tests that salting skewed join keys produces the same rows as an unsalted join."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe.operators import joins
from tests.helpers import make_df


def count_row_occurrences(df):
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def left(spark):
    keys = [1] * 60 + [2] * 40 + [None] * 40 + [3, 4, 5, 5]
    return make_df(spark, id=keys, a=[i % 25 for i in range(len(keys))])


@pytest.fixture(scope="module")
def right(spark):
    keys = [1] * 30 + [3] * 40 + [6] * 40 + [None] * 20 + [5, 7]
    return make_df(spark, id=keys, b=[i % 3 for i in range(len(keys))])


def test_full_join_with_skewed_keys_on_both_sides(left, right):
    expected_df = (
        left.withColumn("l", F.lit(True))
        .join(right.withColumn("r", F.lit(True)), "id", "full")
        .fillna(False)
    )
    assert count_row_occurrences(
        joins.salted_full_outer_join(left, right, "id", ("l", "r"), rows_per_lane=5)
    ) == count_row_occurrences(expected_df)


def test_skew_aware_anti_join_matches_builtin_anti_join(left, right):
    assert count_row_occurrences(
        joins.skew_aware_anti_join(left, right, rows_per_lane=5)
    ) == count_row_occurrences(left.join(right, "id", "anti"))


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookups_with_and_without_broadcast(left, right, how):
    lookup_df = right.groupBy("id").agg(F.max("b").alias("b"))
    expected = count_row_occurrences(left.join(lookup_df, "id", how))
    assert (
        count_row_occurrences(
            joins.balanced_join(left, lookup_df, ["id"], how, rows_per_lane=5)
        )
        == expected
    )
    assert (
        count_row_occurrences(joins.look_up(left, lookup_df, ["id"], how)) == expected
    )
    assert (
        count_row_occurrences(joins.look_up(left, lookup_df, ["id"], how, max_bytes=0))
        == expected
    )


def test_every_skewed_key_gets_salt_buckets(spark):
    salt_buckets_df = joins.estimate_salt_buckets(
        spark.range(300 * 20).selectExpr("id % 300 AS id"), ["id"], rows_per_lane=5
    )
    assert count_row_occurrences(salt_buckets_df.drop("_key")) == {(4,): 300}
